"""Keeping the written factor panel up to date as raw rows land in successive loads.

A load is a set of new raw rows in any of the tables. After each load:

* new quote batches are merged into the curated quotes (latest delivery wins,
  see ``streaming.quotes``), and the other feeds are landed if they changed;
* every factor is a function of one symbol's own series, so only the buckets of
  symbols that the load touched are recomputed and replaced in the panel.

A ledger records applied batches, and a signature per table and symbol the rows
of the other feeds, so a stopped refresh resumes where it was and a load that
adds nothing changes nothing. The panel then equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphapanel.plans import factors, ingest
from alphapanel.plans.factors import FACTOR_PANEL_COLUMNS, FACTOR_PANEL_SCHEMA
from alphapanel.plans.inputs import CuratedInputs
from alphapanel.plans.monthly import MonthlyTables
from alphapanel.session import tune
from alphapanel.sources.raw import read_raw
from alphapanel.sources.store import TableStore
from alphapanel.streaming.quotes import DEFAULT_RUN, BatchLedger, QuoteMerger, bucket_sql

OTHER_TABLES = ["daily_basic", "price_limits", "adj_factors", "money_flows", "fin_indicators", "income_statements",
                "balance_sheets", "cash_flows", "index_members"]


def refresh_buckets(merger: QuoteMerger, input_dir: str, buckets: set[int]) -> None:
    """Recompute the factor panel of all symbols in ``buckets`` from the curated tables."""
    if not buckets:
        return
    spark, store = merger.spark, merger.store
    inputs = CuratedInputs(spark, input_dir, store=store, overrides={"daily_quotes": merger.curated()})
    chosen = spark.sql(f"SELECT * FROM {{u}} WHERE {bucket_sql()} IN ({', '.join(map(str, sorted(buckets)))})",
                       u=ingest.universe(inputs.table("index_members")))
    panel = factors.factor_panel_of(factors.align_panel(MonthlyTables(inputs, chosen).frames()))
    store.replace_partitions(spark.sql(f"SELECT *, {bucket_sql()} AS bucket FROM {{p}}", p=panel), "factor_panel",
                             "bucket", sorted(buckets))


def symbol_signatures(tables: CuratedInputs) -> DataFrame:
    """(source, ts_code, n, mark): changes whenever rows of a symbol change in one of the other tables."""
    parts, frames = [], {}
    for table in OTHER_TABLES:
        frames[table] = tables.table(table)
        columns = ", ".join(frames[table].columns)
        parts.append(f"SELECT '{table}' AS source, ts_code, count(1) AS n, bit_xor(xxhash64({columns})) AS mark "
                     f"FROM {{{table}}} GROUP BY ts_code")
    return tables.spark.sql(" UNION ALL ".join(parts), **frames)


def incremental_factor_refresh(spark: SparkSession, input_dir: str, run: str | None = None, loads: int = 4,
                               stop_after: int | None = None) -> DataFrame:
    """Bring the written factor panel up to date with all rows landed since the run last stopped.

    New quote batches are applied in up to ``loads`` steps, the panel refreshed
    after each. Rows new to any other table count from the first step, and the
    symbols that they belong to are recomputed too.
    """
    tune(spark)
    base = TableStore.for_inputs(spark, input_dir)
    store = TableStore(spark, f"{base.root}/refresh/{run or DEFAULT_RUN}")
    landed = CuratedInputs(spark, input_dir)
    ledger = BatchLedger(store, "applied_batches")
    merger = QuoteMerger(store, "curated")
    signatures = store.write(symbol_signatures(landed), "staging/signatures")
    changed = signatures
    if store.exists("signatures"):
        changed = spark.sql("SELECT * FROM {s} EXCEPT SELECT * FROM {o} UNION ALL (SELECT * FROM {o} EXCEPT SELECT * FROM {s})",
                            s=signatures, o=store.read("signatures"))
    waiting = {r["bucket"] for r in spark.sql(f"SELECT DISTINCT {bucket_sql()} AS bucket FROM {{c}}", c=changed).collect()}
    if waiting:
        for table in OTHER_TABLES:
            store.write(landed.table(table), f"curated/{table}")
    steps = ledger.pending(read_raw(spark, input_dir, "daily_quotes"), loads)[:stop_after]
    for name, rows, ids in steps:
        ledger.begin(name, ids)
        refresh_buckets(merger, input_dir, waiting | set(merger.merge(rows, name)["buckets"]))
        ledger.record(ids)
        if waiting:
            store.write(signatures, "signatures")
            waiting = set()
    if waiting and ledger.applied:
        refresh_buckets(merger, input_dir, waiting)
        store.write(signatures, "signatures")
    if not store.exists("factor_panel/index"):  # nothing has landed yet
        return spark.createDataFrame([], FACTOR_PANEL_SCHEMA)
    return spark.sql(f"SELECT {', '.join(FACTOR_PANEL_COLUMNS)} FROM {{p}}", p=store.read_partitions("factor_panel", "bucket"))
