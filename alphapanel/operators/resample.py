"""Resampling irregular per-symbol series onto a gap-free calendar-month grid.

The grid runs per symbol from the month of its first date to the month of its
last date, optionally extended. Each value column independently takes its last
non-null value within the month and then carries forward without limit, so one
monthly row can mix values of different days.

Physical plan: one scan. Rows combine to months before they are shuffled, the
monthly rows are filled forward by a window, and each is then repeated up to the
month before the symbol's next row, so no grid has to be joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from alphapanel.functions.expressions import cumulative


def spine_sql(bounds: str, key: str, first: str, last: str, extend_months: int = 0,
              out: str = "month_end") -> str:
    """SELECT of one row per key and calendar month end between two dates of that key."""
    return (f"SELECT {key}, last_day(_m) AS {out} FROM {bounds} LATERAL VIEW "
            f"explode(sequence(trunc({first}, 'MM'), add_months(trunc({last}, 'MM'), {extend_months}), "
            f"INTERVAL 1 MONTH)) _s AS _m")


def repeat_months_sql(source: str, key: str, columns: Sequence[str], extend_months: int = 0,
                      out: str = "month_end") -> str:
    """SELECT that repeats each monthly row up to the month before ``_next``, the month of the key's next row."""
    last = f"coalesce(add_months(trunc(_next, 'MM'), -1), add_months(trunc({out}, 'MM'), {extend_months}))"
    return (f"SELECT {key}, last_day(_m) AS {out}, {', '.join(columns)} FROM {source} LATERAL VIEW "
            f"explode(sequence(trunc({out}, 'MM'), {last}, INTERVAL 1 MONTH)) _s AS _m")


def resample_monthly(df: DataFrame, key: str, date: str, columns: Sequence[str],
                     order: Sequence[str] | None = None, extend_months: int = 0, out: str = "month_end") -> DataFrame:
    """Gap-free monthly series per key: last non-null value per column, then forward fill.

    ``order`` ranks rows within a month (default: the date); extra entries break
    ties, e.g. a delivery sequence number for restated statements.
    ``extend_months`` lengthens each key's grid past the month of its last date.
    """
    rank = f"struct({', '.join(order or [date])})"
    aggs = ", ".join(f"max_by({c}, CASE WHEN {c} IS NOT NULL THEN {rank} END) AS {c}" for c in columns)
    fills = ", ".join(f"last({c}, true) {cumulative(key, out)} AS {c}" for c in columns)
    text = (
        f"WITH m AS (SELECT {key}, last_day({date}) AS {out}, {aggs} FROM {{src}} WHERE {date} IS NOT NULL "
        f"GROUP BY {key}, last_day({date})), "
        f"f AS (SELECT {key}, {out}, {fills}, lead({out}) OVER (PARTITION BY {key} ORDER BY {out}) AS _next FROM m) "
        + repeat_months_sql("f", key, columns, extend_months, out))
    return df.sparkSession.sql(text, src=df)


def month_grid(df: DataFrame, key: str, date: str, extend_months: int = 0,
               out: str = "month_end") -> DataFrame:
    """Only the month grid of each key: the months a table covers, gaps included."""
    text = (f"WITH b AS (SELECT {key}, min({date}) AS _f, max({date}) AS _l FROM {{src}} GROUP BY {key}) "
            f"{spine_sql('b', key, '_f', '_l', extend_months, out)}")
    return df.sparkSession.sql(text, src=df)
