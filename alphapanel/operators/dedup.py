"""Collapsing repeated deliveries of a key into one row.

Both operators are single hash aggregations, so Spark combines repeats map-side
before the shuffle; a symbol that is re-delivered in every load batch shrinks to
one row per key before it reaches any per-symbol window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def greatest_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key; each column takes its greatest non-null value among the key's rows."""
    k = ", ".join(keys)
    aggs = ", ".join(f"max({c}) AS {c}" for c in columns)
    return df.sparkSession.sql(f"SELECT {k}, {aggs} FROM {{src}} GROUP BY {k}", src=df)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str]) -> DataFrame:
    """One row per key from the rows with the greatest ``version``.

    Among rows tied on the greatest version, each column takes its greatest
    non-null value: ``max(struct(version, c))`` orders by version first and, as
    NULL sorts below any value, then by the greatest non-null ``c``.
    """
    k = ", ".join(keys)
    aggs = ", ".join(f"max(struct({version} AS v, {c} AS x)) AS _m_{c}" for c in columns)
    outs = ", ".join(f"_m_{c}.x AS {c}" for c in columns)
    return df.sparkSession.sql(
        f"SELECT {k}, {outs}, {version} FROM (SELECT {k}, max({version}) AS {version}, {aggs} "
        f"FROM {{src}} GROUP BY {k})", src=df)
