"""Training-corpus pipeline: raw documents to packed training sequences.

Each stage takes (spark, docs, input_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents. All stages but
the last return the columns of the documents table. Documents without an id, and
different ones that share an id, are each judged on their own. As a stage's result
is written before the next one begins, each stage deletes the numbered copy of the
documents that an earlier one in the same session worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphapanel.llm import contamination, fertility, packing, passages, simhash, tokens
from alphapanel.llm.runtime import checkpointed, discard, read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


_numbered: list[DataFrame] = []


def drop_numbered() -> None:
    """Delete the numbered documents of earlier stages."""
    while _numbered:
        discard(_numbered.pop())


def number_rows(docs: DataFrame) -> DataFrame:
    """The documents with ``row``, a number of their own that is written with them and so stays the same."""
    drop_numbered()
    _numbered.append(checkpointed(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row"))))
    return _numbered[-1]


def keep_fluent(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that the fertility rules reject."""
    marked = docs.withColumn("text_hash", F.xxhash64("text"))
    scored = checkpointed(fertility.score_fertility(
        marked, fertility.default_vocabulary(), columns=("doc_id", "text_hash", "lang")))
    rejected = fertility.reject_outliers(scored).where("not kept").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = marked["doc_id"].eqNullSafe(F.col("_id")) & (marked["text_hash"] == F.col("_hash"))
    return marked.join(rejected, same, "left_anti").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: that with the smallest id, one without an id only if none has any."""
    rows = number_rows(docs)
    groups = simhash.group_near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("least"))
    return rows.join(kept.select("least.row"), "row").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Cut passages that earlier documents already have; documents left without a word go."""
    drop_numbered()
    cut = passages.remove_repeats(docs.select(*COLUMNS))
    return cut.where(F.col("text").rlike("[^ \\t-\\r]")).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = number_rows(docs)
    leaks = contamination.find_leaks(rows.select(F.col("row").alias("doc_id"), "text"),
                                     read_table(spark, input_dir, "benchmark", "item_id", "text"))
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Place every remaining document in training sequences of 1,024 tokens."""
    drop_numbered()
    return packing.pack_documents(docs, tokens.default_ranks())


STAGES = [
    ("quality rules", keep_fluent),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``input_dir``."""
    docs = read_table(spark, input_dir, "documents", *COLUMNS)
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, input_dir))
    return docs
