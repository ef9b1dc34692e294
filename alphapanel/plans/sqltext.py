"""Fragments for the DuckDB reference SQL that tests compare the Spark plans with.

The reference SQL states each query's result declaratively over the raw tables
(registered as views under their own names), independently of the Spark plans.
"""

from __future__ import annotations


def code(c: str) -> str:
    return f"upper(trim({c}))"


def compact_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END")


def no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) END"
