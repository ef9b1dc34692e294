"""Delimited-text sources and sinks for panels kept as one file per symbol.

Some feeds arrive as one CSV per symbol, the symbol being the file name
(``000123.XH.csv``), with a header row and compact or ISO dates. These are read
as one directory scan, never a loop over files: the symbol comes from each
row's ``_metadata.file_name``. Written panels are partitioned by symbol (one
folder per symbol) in Parquet by default, or CSV with a header for exchange.
``read_feed`` takes files that already name their symbol and may order their columns differently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTED_EMPTY = "\x00"  # stands for a quoted empty cell while a file is parsed
SYMBOL_FROM_FILE = r"^(.*?)\.(?:csv|CSV)$"


def _by_header(spark: SparkSession, path: str, schema: T.StructType, as_text: tuple[str, ...] = (),
               date_format: str = "yyyy-MM-dd") -> DataFrame:
    """CSV columns picked by their header names, in any order; files whose headers differ from each other fail."""
    rows = spark.read.option("header", True).option("enforceSchema", False).csv(path)

    def typed(f: T.StructField):
        if f.name in as_text:
            return F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            return F.try_to_date(F.col(f.name), date_format).alias(f.name)
        return F.col(f.name).try_cast(f.dataType).alias(f.name)

    return rows.select(*[typed(f) for f in schema.fields])


def read_feed(spark: SparkSession, path: str, schema: T.StructType, extra_columns: int = 8) -> DataFrame:
    """CSV files of one feed, each value in the column that its own file's header names.

    Files may list their columns in any order, miss some (those are NULL) or have
    up to ``extra_columns`` that the schema doesn't know. A header is a row
    whose cells hold at least half of the schema's column names. Where each file has
    its columns, one short row per file, is sent to all tasks, so any number of files is
    one scan plan and their rows are not shuffled. Text keeps its white space; an empty cell is NULL unless it is quoted.
    """
    names = [f.name for f in schema.fields]
    cells = [f"c{i}" for i in range(len(names) + extra_columns)]
    # Folders may be nested, one per symbol for instance; their names are no columns.
    rows = spark.read.schema(", ".join(f"{c} string" for c in cells)).options(
        header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"', emptyValue=QUOTED_EMPTY,
        recursiveFileLookup=True).csv(path).select(
        F.array(*[F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)) for c in cells]).alias("cells"),
        reduce(Column.__add__, [F.when(F.col(c).isin(names), 1).otherwise(0) for c in cells]).alias("known"),
        F.col("_metadata.file_path").alias("file"))
    # Counting cells is quick and never too low; only rows that pass are searched for different names.
    is_header = (F.col("known") * 2 >= len(names)) & (F.size(F.array_intersect("cells", F.array(*map(F.lit, names)))) * 2 >= len(names))
    headers = rows.where(is_header).groupBy("file").agg(F.min("cells").alias("header")).select(
        "file", *[(F.nullif(F.array_position("header", F.lit(n)), F.lit(0)) - 1).cast("int").alias(f"at_{i}") for i, n in enumerate(names)])
    named = rows.where(~is_header).join(F.broadcast(headers), "file")
    return named.select(*[F.get("cells", F.col(f"at_{i}")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def read_symbol_files(spark: SparkSession, folder: str, schema: T.StructType, date_columns: tuple[str, ...] = (),
                      date_format: str = "yyyyMMdd", key: str = "ts_code") -> DataFrame:
    """Scan every per-symbol CSV in ``folder``; add the symbol taken from the file name.

    Dates in ``date_columns`` are read as text and parsed with ``date_format``;
    a value that does not parse becomes NULL.
    """
    df = _by_header(spark, folder, schema, date_columns).withColumn("_file", F.col("_metadata.file_name"))
    df = df.withColumn(key, F.regexp_extract("_file", SYMBOL_FROM_FILE, 1)).drop("_file")
    for c in date_columns:
        df = df.withColumn(c, F.try_to_date(F.col(c), date_format))
    return df


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv",
               date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Scan one table (CSV with a header, or Parquet) with a declared schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return _by_header(spark, path, schema, date_format=date_format)


def write_panel(df: DataFrame, path: str, fmt: str = "parquet", key: str = "ts_code") -> None:
    """Overwrite a panel partitioned by symbol: one folder per symbol."""
    writer = df.repartition(key).write.mode("overwrite").partitionBy(key)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a whole table (a universe, rebalance table or bars) as CSV with a header or Parquet."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
