"""Declared schemas of the raw vendor feeds and a reader that applies them.

Raw feeds land as one Parquet file or folder per table. Schemas are declared,
never inferred, so a feed that changes type fails loudly at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, TS, DT = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STATEMENT_HEAD = [("ts_code", S), ("ann_date", S), ("f_ann_date", S), ("end_date", S),
                  ("report_type", S), ("comp_type", S)]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "daily_quotes": _schema(
        ("ts_code", S), ("trade_date", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("pre_close", D), ("change", D), ("pct_chg", D), ("vol", D), ("amount", D),
        ("loaded_at", TS), ("batch_id", L)),
    "daily_basic": _schema(
        ("ts_code", S), ("trade_date", S), ("close", D), ("turnover_rate", D), ("volume_ratio", D),
        ("pe", D), ("pe_ttm", D), ("pb", D), ("ps_ttm", D), ("dv_ratio", D), ("total_share", D),
        ("float_share", D), ("total_mv", D)),
    "price_limits": _schema(
        ("ts_code", S), ("trade_date", S), ("pre_close", D), ("up_limit", D), ("down_limit", D)),
    "adj_factors": _schema(("ts_code", S), ("trade_date", S), ("adj_factor", D)),
    "money_flows": _schema(
        ("ts_code", S), ("trade_date", S), ("buy_sm_vol", L), ("sell_sm_vol", L), ("buy_md_vol", L),
        ("sell_md_vol", L), ("buy_lg_vol", L), ("sell_lg_vol", L), ("net_mf_vol", L),
        ("net_mf_amount", D)),
    "fin_indicators": _schema(
        ("ts_code", S), ("ann_date", S), ("end_date", S), ("eps", D), ("roe", D), ("roa", D),
        ("netprofit_yoy", D), ("basic_eps_yoy", D), ("current_ratio", D), ("quick_ratio", D),
        ("grossprofit_margin", D), ("netprofit_margin", D), ("debt_to_assets", D),
        ("debt_to_eqt", D), ("update_flag", S), ("seq", L)),
    "income_statements": _schema(
        *STATEMENT_HEAD, ("basic_eps", D), ("total_revenue", D), ("revenue", D),
        ("operate_profit", D), ("total_profit", D), ("n_income", D), ("n_income_attr_p", D),
        ("update_flag", S), ("seq", L)),
    "balance_sheets": _schema(
        *STATEMENT_HEAD, ("total_assets", D), ("total_liab", D), ("total_cur_assets", D),
        ("total_cur_liab", D), ("total_hldr_eqy_exc_min_int", D), ("money_cap", D),
        ("update_flag", S), ("seq", L)),
    "cash_flows": _schema(
        *STATEMENT_HEAD, ("n_cashflow_act", D), ("n_cashflow_inv_act", D),
        ("n_cash_flows_fnc_act", D), ("free_cashflow", D), ("update_flag", S), ("seq", L)),
    "index_members": _schema(("index_code", S), ("con_code", S), ("trade_date", S), ("weight", D)),
    "suspensions": _schema(
        ("ts_code", S), ("trade_date", S), ("suspend_timing", S), ("suspend_type", S),
        ("suspend_reason", S)),
    "target_weights": _schema(("portfolio_id", S), ("trade_date", DT), ("ts_code", S), ("weight", D)),
}


def raw_path(input_dir: str, table: str) -> str:
    """Location of a raw table inside a landing folder."""
    return os.path.join(input_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Scan one raw feed with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(input_dir, table))
