"""Shared test helpers: locating test tables and comparing Spark with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["daily_quotes", "daily_basic", "price_limits", "adj_factors", "money_flows",
              "fin_indicators", "income_statements", "balance_sheets", "cash_flows",
              "index_members", "suspensions", "target_weights"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(input_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{input_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "date") and type(v).__name__ in ("datetime", "Timestamp") and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
        return v.date()
    if hasattr(v, "item"):
        v = v.item()
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def assert_matches_sql(df, sql: str, input_dir: str, key: list[str], rel: float = 1e-9) -> int:
    """Spark result equals the DuckDB reference SQL over the raw tables, row for row."""
    got = df.toPandas()
    want = duck(input_dir).execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = sorted(rows_of(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    w = sorted(rows_of(want, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            assert _same(a, b, rel), f"column {c}: {a!r} != {b!r} in row {rg} vs {rw}"
    return len(g)
