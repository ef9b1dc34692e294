"""Merging quote deliveries into curated tables, from a stream or from load batches.

The choice of a quote row is a max: the greatest ``loaded_at`` wins and rows
tied on it take each column's greatest non-null value. That choice is
associative, commutative and idempotent, so merging deliveries in any order and
any split, or merging one twice, ends at the table a full rebuild gives. Each
merge therefore:

1. validates and normalises the incoming rows and writes the bad ones to a
   quarantine partition named after the delivery (rewriting it on a replay);
2. chooses one row per (ts_code, trade_date) key of the incoming rows and adds them
   to the curated table as a layer of their own, so that a merge costs no more than
   its delivery; readers choose among the layers by the same rule, and once
   ``MOST_LAYERS`` wait, they are folded into the months that they touch;
3. optionally chooses the last values of every touched month anew. The monthly
   series is filled forward from these few rows when it is read.

A Structured Streaming query drives the merge with ``foreachBatch``; its
checkpoint records the files already merged, so a restart neither loses nor
repeats rows, and no row is ever dropped for arriving late. Load batches are
merged in ascending order with a ledger of applied batches, so a stopped job
resumes with the first batch it lacks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alphapanel.plans import ingest
from alphapanel.plans.ingest import QUOTE_COLUMNS, QUOTE_VALUES
from alphapanel.plans.monthly import monthly_quotes_of
from alphapanel.operators.dedup import latest_per_key
from alphapanel.session import tune
from alphapanel.sources.raw import RAW_SCHEMAS, raw_path, read_raw
from alphapanel.sources.store import TableStore


SYMBOL_BUCKETS = 64
MOST_LAYERS = 16  # deliveries that readers merge with the folded table
CATCH_UP_BATCHES = 4  # micro-batches for the files that wait when a stream starts


def bucket_sql(symbol: str = "ts_code") -> str:
    """The bucket that holds a symbol in tables partitioned by symbol."""
    return f"CAST(pmod(xxhash64({symbol}), {SYMBOL_BUCKETS}) AS INT)"


class QuoteMerger:
    """Curated quotes (by yyyyMM month, newest deliveries apart) and optional monthly quotes under one prefix."""

    def __init__(self, store: TableStore, prefix: str, monthly: bool = False):
        self.store = store
        self.spark = store.spark
        self.prefix = prefix
        self.monthly = monthly

    @property
    def curated_name(self) -> str:
        return f"{self.prefix}/daily_quotes"

    @property
    def monthly_name(self) -> str:
        return f"{self.prefix}/month_values"

    @property
    def layers_name(self) -> str:
        return f"{self.prefix}/layers"

    def merge(self, raw: DataFrame, tag: str) -> Row:
        """Merge one delivery; returns the ``months`` and ``buckets`` of symbols that it has rows of."""
        # Land the delivery first: it is then a durable input, read back in this job's session.
        with self.store.staged(raw, f"{self.prefix}/staging/delivery") as delivered:
            good, bad = ingest.split_valid(ingest.validate_quotes(delivered))
            self.store.write(bad, f"{self.prefix}/quarantine/delivery={tag}")
            incoming = self.spark.sql("SELECT *, year(trade_date) * 100 + month(trade_date) AS month FROM {g}",
                                      g=ingest.curate_quotes(good.drop("raw_trade_date")))
            return self._apply(self.store.write(incoming, f"{self.layers_name}/delivery={tag}"))

    def _apply(self, incoming: DataFrame) -> Row:
        touched = self.spark.sql(f"SELECT collect_set(month) AS months, collect_set({bucket_sql()}) AS buckets FROM {{i}}",
                                 i=incoming).first()
        if len(self._layers()) > MOST_LAYERS:
            self.fold()
        if self.monthly:
            days, months = self._stored(), touched["months"]
            if self.store.exists(f"{self.monthly_name}/index"):
                days = days.where(F.col("month").isin(months))
            self.store.replace_partitions(last_values(days), self.monthly_name, "month", months)
        return touched

    def _folded(self) -> set[str]:
        name = f"{self.layers_name}/folded"
        return {r["delivery"] for r in self.store.read(name).collect()} if self.store.exists(name) else set()

    def _layers(self) -> dict[str, str]:
        """Folders of the deliveries that are not folded into the months yet."""
        folded = self._folded()
        return {tag: path for tag, path in self.store.parts(self.layers_name, "delivery").items() if tag not in folded}

    def fold(self) -> None:
        """Fold all layers into the months that they touch. A layer that is folded twice, after a stop, changes nothing."""
        layers = self._layers()
        months = [r["month"] for r in self.spark.read.parquet(*layers.values()).select("month").distinct().collect()]
        self.store.replace_partitions(self._stored().where(F.col("month").isin(months)), self.curated_name, "month", months)
        self.store.write(self.spark.createDataFrame([(t,) for t in sorted({*layers, *self._folded()})], "delivery string"),
                         f"{self.layers_name}/folded")

    def _stored(self) -> DataFrame:
        columns = [*QUOTE_COLUMNS, "month"]
        found = [self.spark.read.parquet(path).select(*columns) for path in self._layers().values()]
        if self.store.exists(f"{self.curated_name}/index"):
            found.append(self.store.read_partitions(self.curated_name, "month").select(*columns))
        if not found:  # nothing has been merged yet
            none = self.spark.createDataFrame([], RAW_SCHEMAS["daily_quotes"])
            return ingest.curated_quotes(none).selectExpr("*", "0 AS month")
        if len(found) == 1:
            return found[0]
        return latest_per_key(reduce(DataFrame.unionAll, found), ["ts_code", "trade_date", "month"], "loaded_at",
                              [*QUOTE_VALUES, "batch_id"]).select(*columns)

    def curated(self) -> DataFrame:
        return self.spark.sql(f"SELECT {', '.join(QUOTE_COLUMNS)} FROM {{c}}", c=self._stored())

    def quarantined(self) -> DataFrame:
        """The rejected rows of all deliveries, each delivery once."""
        none = ingest.quote_quarantine(self.spark.createDataFrame([], RAW_SCHEMAS["daily_quotes"]))
        columns = ", ".join(f"{c} {kind}" for c, kind in none.dtypes)
        return self.store.read_parts(f"{self.prefix}/quarantine", "delivery", f"{columns}, delivery string")

    def monthly_quotes(self) -> DataFrame:
        if not self.store.exists(f"{self.monthly_name}/index"):
            return monthly_quotes_of(self.curated())
        return monthly_quotes_of(self.store.read_partitions(self.monthly_name, "month"))


def last_values(days: DataFrame) -> DataFrame:
    """Last non-null value of each column per symbol and ``month``, dated on the month's last quote."""
    values = ", ".join(f"max_by({c}, CASE WHEN {c} IS NOT NULL THEN trade_date END) AS {c}" for c in QUOTE_VALUES)
    return days.sparkSession.sql(f"SELECT ts_code, max(trade_date) AS trade_date, {values}, month FROM {{d}} GROUP BY ts_code, month", d=days)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _file_count(spark: SparkSession, path: str) -> int:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(jpath).getFileCount()


def start_quote_stream(spark: SparkSession, source: str, merger: QuoteMerger, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream raw quote files from ``source`` into the merger, one micro-batch per trigger.

    ``source`` is a folder that new files land in, or a single file, which is
    then picked out of its folder by name. Each micro-batch rewrites the months it
    touches, so files that wait at the start are taken in a few large micro-batches
    rather than one by one: the work then grows with the rows, not with rows times files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["daily_quotes"])
    if max_files_per_trigger is None and available_now:
        max_files_per_trigger = max(1, -(-_file_count(spark, source) // CATCH_UP_BATCHES))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        reader, source = reader.option("pathGlobFilter", name), folder
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: merger.merge(df, f"epoch-{epoch}"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _stream_source(input_dir: str) -> str:
    return raw_path(input_dir, "daily_quotes")


# Run that the jobs go on with unless another is named.
DEFAULT_RUN = "current"


def stream_daily_quotes(spark: SparkSession, input_dir: str, run: str | None = None) -> DataFrame:
    """Ingest daily quotes as a stream into the curated quotes table, late rows and revisions applied.

    ``run`` names the stream's tables and checkpoint; a new name starts from an
    empty table, a known one, like the default, resumes from its checkpoint.
    """
    tune(spark)
    store = TableStore.for_inputs(spark, input_dir)
    prefix = f"stream/{run or DEFAULT_RUN}"
    merger = QuoteMerger(store, prefix)
    start_quote_stream(spark, _stream_source(input_dir), merger, store.path(f"{prefix}/_checkpoint")).awaitTermination()
    return merger.curated()


def stream_monthly_quotes(spark: SparkSession, input_dir: str, run: str | None = None) -> DataFrame:
    """Maintain monthly quotes while daily quotes stream in, updating months already emitted."""
    tune(spark)
    store = TableStore.for_inputs(spark, input_dir)
    prefix = f"stream_monthly/{run or DEFAULT_RUN}"
    merger = QuoteMerger(store, prefix, monthly=True)
    start_quote_stream(spark, _stream_source(input_dir), merger,
                       store.path(f"{prefix}/_checkpoint")).awaitTermination()
    return merger.monthly_quotes()


def batch_ranges(batch_ids: list[int], steps: int) -> list[tuple[int, int]]:
    """Split ascending batch ids into consecutive, non-overlapping inclusive ranges."""
    ids = sorted(set(batch_ids))
    if not ids:
        return []
    size = max(1, -(-len(ids) // max(1, steps)))
    return [(ids[i], ids[min(i + size, len(ids)) - 1]) for i in range(0, len(ids), size)]


class BatchLedger:
    """The load batches that a job has applied, written after each step.

    A step is also written down before it begins. If it stops half-way, the next
    run takes the same batches under the same name, so what the stopped step had
    written under that name is replaced.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name
        self.applied: set[int] = set()
        if store.exists(name):
            self.applied = {r["batch_id"] for r in store.read(name).collect()}

    def begin(self, step: str, ids: list[int]) -> None:
        """Write down which batches a step is about to apply."""
        rows = [(step, i) for i in ids]
        self.store.write(self.store.spark.createDataFrame(rows, "step string, batch_id long"), f"{self.name}_begun")

    def stopped(self) -> tuple[str, list[int]] | None:
        """The step that began last, if it wasn't finished."""
        if not self.store.exists(f"{self.name}_begun"):
            return None
        rows = self.store.read(f"{self.name}_begun").collect()
        ids = sorted(r["batch_id"] for r in rows)
        return None if set(ids) <= self.applied else (rows[0]["step"], ids)

    def pending(self, raw: DataFrame, steps: int) -> list[tuple[str, DataFrame, list[int]]]:
        """Name, rows and ids of each of ``steps`` ranges of the batches not applied yet, in ascending order."""
        spark = self.store.spark
        ids = {r["batch_id"] for r in spark.sql("SELECT DISTINCT batch_id FROM {r} WHERE batch_id IS NOT NULL", r=raw).collect()}
        stopped = self.stopped()
        waiting = sorted(ids - self.applied - set(stopped[1] if stopped else ()))
        planned = [stopped] if stopped else []
        for lo, hi in batch_ranges(waiting, steps):
            own = [i for i in waiting if lo <= i <= hi]
            planned.append((f"batches-{lo}-{hi}-of-{len(own)}", own))
        out = []
        for name, own in planned:
            wanted = spark.createDataFrame([(i,) for i in own], "batch_id long")
            rows = spark.sql("SELECT * FROM {r} LEFT SEMI JOIN {w} USING (batch_id) "
                             f"WHERE batch_id BETWEEN {own[0]} AND {own[-1]}", r=raw, w=wanted).select(*raw.columns)
            out.append((name, rows, own))
        return out

    def record(self, ids: list[int]) -> None:
        self.applied.update(ids)
        self.store.write(self.store.spark.createDataFrame([(i,) for i in sorted(self.applied)], "batch_id long"), self.name)


def upsert_batches(spark: SparkSession, raw: DataFrame, merger: QuoteMerger, steps: int = 8,
                   stop_after: int | None = None) -> DataFrame:
    """Merge the load batches that are not applied yet, in ascending batch_id order.

    The ledger holds single batch ids, so batches that land later are picked up
    whatever their number, and none is applied twice. ``steps`` only says in how
    many merges; ``stop_after`` applies at most that many (a planned stop).
    """
    ledger = BatchLedger(merger.store, f"{merger.prefix}/applied_batches")
    for name, rows, ids in ledger.pending(raw, steps)[:stop_after]:
        ledger.begin(name, ids)
        merger.merge(rows, name)
        ledger.record(ids)
    return merger.curated()


def upsert_daily_quotes(spark: SparkSession, input_dir: str, run: str | None = None) -> DataFrame:
    """Merge quote load batches in ascending order into the curated table; restartable by run name."""
    tune(spark)
    store = TableStore.for_inputs(spark, input_dir)
    merger = QuoteMerger(store, f"upsert/{run or DEFAULT_RUN}")
    return upsert_batches(spark, read_raw(spark, input_dir, "daily_quotes"), merger)
