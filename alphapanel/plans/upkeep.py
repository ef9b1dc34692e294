"""Upkeep of written tables: repeated loads leave outdated versions and small files behind."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from alphapanel.plans import ingest
from alphapanel.session import tune
from alphapanel.sources.raw import RAW_SCHEMAS, read_raw
from alphapanel.sources.store import TableStore

LOADS = 3


def table_upkeep(spark: SparkSession, input_dir: str, loads: int = LOADS) -> DataFrame:
    """Load every feed several times, tidy its tables, and report files and bytes before and after.

    Each call loads into a folder of its own, so that it only removes versions that it wrote itself.
    """
    tune(spark)
    store = TableStore(spark, TableStore.for_inputs(spark, input_dir).path(f"upkeep/{uuid.uuid4().hex}"))
    report = []
    for table in RAW_SCHEMAS:
        for _ in range(loads):
            ingest.land_feed(read_raw(spark, input_dir, table), table, store)
        name = f"curated/{table}"
        before = store.size(name)
        store.tidy(name)
        store.tidy(f"quarantine/{table}")
        after = store.size(name)
        report.append((table, store.read(name).count(), before[0], after[0], before[1], after[1]))
    return spark.createDataFrame(report, "table_name string, n_rows long, files_before long, files_after long, "
                                         "bytes_before long, bytes_after long")
