"""Curated inputs of the monthly study, computed from a landing folder.

``CuratedInputs`` hands out the curated table of each raw feed as a lazy
DataFrame. By default each is planned straight from the raw files, so a query
is one Catalyst plan from scan to result; a store holding tables written by the
ingest jobs can be given instead, which is how the full research run reuses its
own stages.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from alphapanel.plans import ingest
from alphapanel.sources.raw import read_raw
from alphapanel.sources.store import TableStore


class CuratedInputs:
    def __init__(self, spark: SparkSession, input_dir: str, store: TableStore | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.input_dir = input_dir
        self.store = store
        self.overrides = overrides or {}

    def _raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.input_dir, table)

    def _written(self, table: str) -> DataFrame | None:
        if self.store is not None and self.store.exists(f"curated/{table}"):
            return self.store.read(f"curated/{table}")
        return None

    def table(self, table: str) -> DataFrame:
        if table in self.overrides:
            return self.overrides[table]
        written = self._written(table)
        if written is not None:
            return written
        raw = self._raw(table)
        if table == "daily_quotes":
            return ingest.curated_quotes(raw)
        if table in ingest.DAILY_VALUES:
            return ingest.curated_daily(raw, table)
        if table in ingest.STATEMENT_VALUES:
            return ingest.statement_versions(raw, table)
        if table == "index_members":
            return ingest.curated_members(raw)
        if table == "suspensions":
            return ingest.curated_suspensions(raw)
        if table == "target_weights":
            return ingest.curated_target_weights(raw)
        raise KeyError(table)

    @cached_property
    def universe(self) -> DataFrame:
        if self.store is not None and self.store.exists("universe"):
            return self.store.read("universe")
        return ingest.universe(self.table("index_members"))
