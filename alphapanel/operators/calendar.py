"""Trading-calendar operators: grids of keys x market days and next/previous-day lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


def month_starts(first: str, last: str) -> tuple[str, str]:
    """First days of the months of two ISO dates."""
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return a.replace(day=1).isoformat(), b.replace(day=1).isoformat()


def month_numbers(first: str, last: str) -> list[int]:
    """The months from one ISO date to another as yyyyMM numbers."""
    a, b = (int(d[:4]) * 12 + int(d[5:7]) - 1 for d in (first, last))
    return [m // 12 * 100 + m % 12 + 1 for m in range(a, b + 1)]


def key_day_grid(keys: DataFrame, key: str, days: DataFrame, day: str, first: str, last: str) -> DataFrame:
    """Every key on every market day in [first, last]: an equi-join on the month.

    Each key is expanded into the months of the range (a fixed, small number) and
    joined to the market days of each month, so the grid is built by a hash join
    on (month) rather than by pairing every key with every day.
    """
    m0, m1 = month_starts(first, last)
    text = (
        f"WITH km AS (SELECT {key}, _m FROM (SELECT DISTINCT {key} FROM {{k}}) LATERAL VIEW "
        f"explode(sequence(DATE '{m0}', DATE '{m1}', INTERVAL 1 MONTH)) t AS _m), "
        f"dm AS (SELECT DISTINCT {day}, trunc({day}, 'MM') AS _m FROM {{d}} "
        f"WHERE {day} BETWEEN DATE '{first}' AND DATE '{last}') "
        f"SELECT km.{key}, dm.{day} FROM km JOIN dm ON km._m = dm._m")
    return keys.sparkSession.sql(text, k=keys, d=days)


def next_market_day(dates: DataFrame, date: str, days: DataFrame, day: str, out: str) -> DataFrame:
    """For each distinct ``date``: the first market day strictly after it (NULL if none).

    A window over the union of distinct probe dates and market days, both
    bounded by the number of calendar days, never by the number of rows.
    """
    text = (
        f"WITH u AS (SELECT DISTINCT {date} AS _d, 1 AS _side, CAST(NULL AS DATE) AS _ref FROM {{p}} "
        f"UNION ALL SELECT DISTINCT {day} AS _d, 0 AS _side, {day} AS _ref FROM {{c}}) "
        f"SELECT _d AS {date}, {out} FROM (SELECT *, first(_ref, true) OVER (ORDER BY _d, _side "
        f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS {out} FROM u) WHERE _side = 1")
    return dates.sparkSession.sql(text, p=dates, c=days)


def previous_market_day(dates: DataFrame, date: str, days: DataFrame, day: str, out: str) -> DataFrame:
    """For each distinct ``date``: the latest market day on or before it (NULL if none)."""
    text = (
        f"WITH u AS (SELECT DISTINCT {date} AS _d, 1 AS _side, CAST(NULL AS DATE) AS _ref FROM {{p}} "
        f"UNION ALL SELECT DISTINCT {day} AS _d, 0 AS _side, {day} AS _ref FROM {{c}}) "
        f"SELECT _d AS {date}, {out} FROM (SELECT *, last(_ref, true) OVER (ORDER BY _d, _side "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {out} FROM u) WHERE _side = 1")
    return dates.sparkSession.sql(text, p=dates, c=days)
