"""Spark SQL expression text shared by the plans.

Plans are written as Spark SQL over DataFrame parameters
(``spark.sql(text, src=df)``): Catalyst builds the same logical plan as with
Column objects, while the plan is assembled in a few calls instead of one per
expression node.
"""

from __future__ import annotations


def code(c: str) -> str:
    """Symbol or index code trimmed of surrounding white space and upper-cased."""
    return f"upper(trim(BOTH ' \\t\\n\\r' FROM {c}))"


def compact_date(c: str) -> str:
    """Date from an 8-digit yyyyMMdd string naming a real calendar day, else NULL."""
    return f"CASE WHEN length({c}) = 8 AND {c} RLIKE '^[0-9]+$' THEN try_to_date({c}, 'yyyyMMdd') END"


def no_nan(c: str) -> str:
    """NaN becomes NULL, so every aggregate treats it as missing."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def div(a: str, b: str) -> str:
    """a / b; NULL when either is NULL or the divisor is 0."""
    return f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) END"


def reasons(*checks: tuple[str, str]) -> str:
    """Array of the names of the checks a row fails."""
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for cond, name in checks)
    return f"filter(array({items}), r -> r IS NOT NULL)"


def cumulative(key: str, order: str) -> str:
    return f"OVER (PARTITION BY {key} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def trailing(key: str, order: str, n: int) -> str:
    return f"OVER (PARTITION BY {key} ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def ordered(key: str, order: str) -> str:
    return f"OVER (PARTITION BY {key} ORDER BY {order})"


def cols(names, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in names)
