"""Helpers shared by the corpus operators: shared-folder checkpoints and Arrow batch handling."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's spark.checkpoint.dir; only a local session without one gets a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
    elif context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the ``with`` block as soon as the write is done."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write the rows as a table in the shared checkpoint folder and go on from there.

    A lost executor then costs a reread, plans in loops stay short, and values
    that depend on how rows were dealt (such as row numbers) stay the same for
    every later use.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    with shuffles_dropped(spark):
        df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._checkpoint_path = path
    return out


def discard(df: DataFrame) -> None:
    """Delete the table that ``checkpointed`` wrote for this very frame, once nothing reads it any more."""
    path = getattr(df, "_checkpoint_path", None)
    if path:
        hadoop_path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def read_table(spark: SparkSession, input_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table under ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet").select(*columns)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        sizes = batch.column(at).nbytes
        if sizes <= max_bytes:
            if batch.num_rows:
                yield batch
            continue
        lengths = [len(v.as_buffer()) if v.is_valid else 0 for v in batch.column(at)]
        start, held = 0, 0
        for row, length in enumerate(lengths):
            if row > start and held + length > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        yield batch.slice(start)


def least_places(values: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest value among every ``span`` neighbours, by the upper half of its bits; ties go to the first.

    Ranges of doubled width share their minima, so a place costs a few steps whatever the span.
    """
    keys = values & _HIGH | np.arange(len(values), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < span:
        keys = np.minimum(keys[:width - span], keys[span - width:])
    return (keys & _LOW).astype(np.int64)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 200_000) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` into tables that never cut a group of equal keys."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < min_rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            rows -= cut
    if held:
        yield pa.Table.from_batches(held)


def deal_buckets(keyed: DataFrame, key: str, member: str, bucket_rows: int) -> DataFrame:
    """Add ``bucket`` so that any two rows with an equal ``key`` share a bucket of bounded size.

    Keys with up to ``bucket_rows`` rows are one bucket. Larger ones are dealt into
    chunks by a hash of ``member``, and every pair of chunks becomes a bucket, so
    that a crowded key is spread over many tasks and no pair is left out.
    """
    crowded = keyed.groupBy(key).count().where(F.col("count") > bucket_rows).select(
        F.col(key).alias("_key"), F.ceil(F.col("count") / bucket_rows).cast("int").alias("_chunks"))
    chunks = F.coalesce("_chunks", F.lit(1))
    return keyed.join(crowded, keyed[key] == crowded["_key"], "left").withColumn(
        "_own", F.pmod(F.xxhash64(member), chunks).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), chunks - 1))).withColumn(
        "bucket", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop(
        "_key", "_chunks", "_own", "_other")
