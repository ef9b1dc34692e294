"""Landing the raw vendor feeds as curated tables, with quarantines of bad rows.

Every feed gets the same treatment: symbols trimmed and upper-cased, compact
``yyyyMMdd`` dates parsed strictly (8 digits naming a real day), NaN turned into
NULL, and repeated deliveries collapsed to one row per key. Rows that fail
validation are written to a quarantine with the reasons they fail instead of
being silently dropped.

Quotes keep the latest delivery of each (symbol, day), so revisions that load
weeks late still replace the first delivery. Quarterly statements keep every
delivered version, one row per delivery sequence number, so that restatements
can be ordered later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from alphapanel.functions import expressions as X
from alphapanel.operators.dedup import greatest_per_key, latest_per_key
from alphapanel.plans.sqltext import code, compact_date, no_nan
from alphapanel.session import tune
from alphapanel.sources.raw import RAW_SCHEMAS, read_raw
from alphapanel.sources.store import TableStore

QUOTE_VALUES = ["open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount"]
QUOTE_COLUMNS = ["ts_code", "trade_date", *QUOTE_VALUES, "loaded_at", "batch_id"]

# Daily tables keyed by (ts_code, trade_date): value columns as delivered.
DAILY_VALUES = {
    "daily_basic": ["close", "turnover_rate", "volume_ratio", "pe", "pe_ttm", "pb", "ps_ttm",
                    "dv_ratio", "total_share", "float_share", "total_mv"],
    "price_limits": ["pre_close", "up_limit", "down_limit"],
    "adj_factors": ["adj_factor"],
    "money_flows": ["buy_sm_vol", "sell_sm_vol", "buy_md_vol", "sell_md_vol", "buy_lg_vol",
                    "sell_lg_vol", "net_mf_vol", "net_mf_amount"],
}

# Quarterly tables: dated columns, text columns and value columns of each version.
STATEMENT_DATES = {
    "fin_indicators": ["ann_date", "end_date"],
    "income_statements": ["ann_date", "f_ann_date", "end_date"],
    "balance_sheets": ["ann_date", "f_ann_date", "end_date"],
    "cash_flows": ["ann_date", "f_ann_date", "end_date"],
}
STATEMENT_TEXT = {
    "fin_indicators": ["update_flag"],
    "income_statements": ["report_type", "comp_type", "update_flag"],
    "balance_sheets": ["report_type", "comp_type", "update_flag"],
    "cash_flows": ["report_type", "comp_type", "update_flag"],
}
STATEMENT_VALUES = {
    "fin_indicators": ["eps", "roe", "roa", "netprofit_yoy", "basic_eps_yoy", "current_ratio",
                       "quick_ratio", "grossprofit_margin", "netprofit_margin", "debt_to_assets",
                       "debt_to_eqt"],
    "income_statements": ["basic_eps", "total_revenue", "revenue", "operate_profit",
                          "total_profit", "n_income", "n_income_attr_p"],
    "balance_sheets": ["total_assets", "total_liab", "total_cur_assets", "total_cur_liab",
                       "total_hldr_eqy_exc_min_int", "money_cap"],
    "cash_flows": ["n_cashflow_act", "n_cashflow_inv_act", "n_cash_flows_fnc_act", "free_cashflow"],
}

# The main index and the study period of the symbol universe.
MAIN_INDEX = "IX0001.XI"
STUDY_START = "2010-01-01"
STUDY_END = "2023-10-30"


def _value(table: str, c: str) -> str:
    """Doubles lose NaN; other types pass through."""
    dtype = RAW_SCHEMAS[table][c].dataType.typeName()
    return f"{X.no_nan(c)} AS {c}" if dtype == "double" else c


def _sql(df: DataFrame, text: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(text, src=df, **frames)


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows without the ``reasons`` column, bad rows with it)."""
    good = _sql(df, "SELECT * EXCEPT (reasons) FROM {src} WHERE size(reasons) = 0")
    bad = _sql(df, "SELECT * FROM {src} WHERE size(reasons) > 0")
    return good, bad


# ---------------------------------------------------------------- daily quotes

def validate_quotes(raw: DataFrame) -> DataFrame:
    """Normalise quote rows and attach the list of reasons each row is bad for."""
    values = ", ".join(f"{X.no_nan(c)} AS {c}" for c in QUOTE_VALUES)
    checks = X.reasons(("trade_date IS NULL", "bad_date"), ("close IS NULL", "null_close"),
                       ("high < low", "high_below_low"))
    return _sql(raw, f"SELECT *, {checks} AS reasons FROM (SELECT {X.code('ts_code')} AS ts_code, "
                     f"trade_date AS raw_trade_date, {X.compact_date('trade_date')} AS trade_date, {values}, "
                     f"loaded_at, batch_id FROM {{src}})")


def curate_quotes(good: DataFrame) -> DataFrame:
    """One current row per (ts_code, trade_date): latest loaded_at, ties by greatest value."""
    latest = latest_per_key(good, ["ts_code", "trade_date"], "loaded_at", [*QUOTE_VALUES, "batch_id"])
    return _sql(latest, f"SELECT {', '.join(QUOTE_COLUMNS)} FROM {{src}}")


def curated_quotes(raw: DataFrame) -> DataFrame:
    good, _ = split_valid(validate_quotes(raw))
    return curate_quotes(good.drop("raw_trade_date"))


def quote_quarantine(raw: DataFrame) -> DataFrame:
    _, bad = split_valid(validate_quotes(raw))
    return bad


# ---------------------------------------------------------------- other daily feeds

def validate_daily(raw: DataFrame, table: str) -> DataFrame:
    values = ", ".join(_value(table, c) for c in DAILY_VALUES[table])
    checks = X.reasons(("trade_date IS NULL", "bad_date"))
    return _sql(raw, f"SELECT *, {checks} AS reasons FROM (SELECT {X.code('ts_code')} AS ts_code, "
                     f"trade_date AS raw_trade_date, {X.compact_date('trade_date')} AS trade_date, {values} "
                     f"FROM {{src}})")


def curated_daily(raw: DataFrame, table: str) -> DataFrame:
    """One row per (ts_code, trade_date); each column its greatest non-null value."""
    good, _ = split_valid(validate_daily(raw, table))
    return greatest_per_key(good, ["ts_code", "trade_date"], DAILY_VALUES[table])


# ---------------------------------------------------------------- quarterly statements

def statement_output_columns(table: str) -> list[str]:
    """Column order of a landed statement table."""
    return ["seq", "ts_code", *STATEMENT_DATES[table], *STATEMENT_TEXT[table], *STATEMENT_VALUES[table]]


def validate_statements(raw: DataFrame, table: str) -> DataFrame:
    dates = STATEMENT_DATES[table]
    parsed = ", ".join(f"{X.compact_date(d)} AS {d}, {d} AS raw_{d}" for d in dates)
    values = ", ".join(_value(table, c) for c in STATEMENT_VALUES[table])
    bad = " OR ".join(f"{d} IS NULL" for d in dates)
    checks = X.reasons((f"({bad})", "bad_date"))
    return _sql(raw, f"SELECT *, {checks} AS reasons FROM (SELECT seq, {X.code('ts_code')} AS ts_code, "
                     f"{parsed}, {', '.join(STATEMENT_TEXT[table])}, {values} FROM {{src}})")


def statement_versions(raw: DataFrame, table: str) -> DataFrame:
    """Every delivered version once: rows equal in ``seq`` are repeats of one delivery."""
    good, _ = split_valid(validate_statements(raw, table))
    cols = statement_output_columns(table)
    return greatest_per_key(good, ["seq"], [c for c in cols if c != "seq"])


# ---------------------------------------------------------------- membership, events, weights

def validate_members(raw: DataFrame) -> DataFrame:
    checks = X.reasons(("trade_date IS NULL", "bad_date"))
    return _sql(raw, f"SELECT *, {checks} AS reasons FROM (SELECT {X.code('index_code')} AS index_code, "
                     f"{X.code('con_code')} AS ts_code, trade_date AS raw_trade_date, "
                     f"{X.compact_date('trade_date')} AS trade_date, {X.no_nan('weight')} AS weight FROM {{src}})")


def curated_members(raw: DataFrame) -> DataFrame:
    good, _ = split_valid(validate_members(raw))
    return greatest_per_key(good, ["index_code", "ts_code", "trade_date"], ["weight"])


def universe(members: DataFrame, index_code: str = MAIN_INDEX, start: str = STUDY_START,
             end: str = STUDY_END) -> DataFrame:
    """Distinct symbols that were members of an index on any date in [start, end]."""
    return _sql(members, f"SELECT DISTINCT ts_code FROM {{src}} WHERE index_code = '{index_code}' "
                         f"AND trade_date BETWEEN DATE '{start}' AND DATE '{end}'")


SUSPENSION_COLUMNS = ["ts_code", "trade_date", "suspend_timing", "suspend_type", "suspend_reason"]


def validate_suspensions(raw: DataFrame) -> DataFrame:
    checks = X.reasons(("trade_date IS NULL", "bad_date"),
                       ("NOT coalesce(suspend_type IN ('S', 'R'), false)", "bad_type"))
    return _sql(raw, f"SELECT *, {checks} AS reasons FROM (SELECT {X.code('ts_code')} AS ts_code, "
                     f"trade_date AS raw_trade_date, {X.compact_date('trade_date')} AS trade_date, "
                     f"suspend_timing, {X.code('suspend_type')} AS suspend_type, suspend_reason, "
                     f"suspend_type AS raw_suspend_type FROM {{src}})")


def curated_suspensions(raw: DataFrame) -> DataFrame:
    good, _ = split_valid(validate_suspensions(raw))
    return _sql(good, f"SELECT DISTINCT {', '.join(SUSPENSION_COLUMNS)} FROM {{src}}")


def curated_target_weights(raw: DataFrame) -> DataFrame:
    """One weight per (portfolio, date, symbol): the greatest delivered, NULL/NaN dropped."""
    return _sql(raw, f"SELECT portfolio_id, trade_date, {X.code('ts_code')} AS ts_code, "
                     f"max({X.no_nan('weight')}) AS weight FROM {{src}} WHERE {X.no_nan('weight')} IS NOT NULL "
                     f"GROUP BY portfolio_id, trade_date, {X.code('ts_code')}")


# ---------------------------------------------------------------- jobs

def _land(spark: SparkSession, input_dir: str, table: str, curated: DataFrame, bad: DataFrame | None) -> DataFrame:
    """Write the quarantine and the curated table, each from its own filtered scan of the feed."""
    store = TableStore.for_inputs(spark, input_dir)
    if bad is not None:
        store.write(bad, f"quarantine/{table}")
    return store.write(curated, f"curated/{table}")


def land_feed(raw: DataFrame, table: str, store: TableStore) -> DataFrame:
    """Write the curated table and the quarantine of one raw feed, wherever its rows come from."""
    if table == "daily_quotes":
        good, bad = split_valid(validate_quotes(raw))
        curated = curate_quotes(good.drop("raw_trade_date"))
    elif table in DAILY_VALUES:
        good, bad = split_valid(validate_daily(raw, table))
        curated = greatest_per_key(good, ["ts_code", "trade_date"], DAILY_VALUES[table])
    elif table in STATEMENT_VALUES:
        _, bad = split_valid(validate_statements(raw, table))
        curated = statement_versions(raw, table)
    elif table == "index_members":
        _, bad = split_valid(validate_members(raw))
        curated = curated_members(raw)
    elif table == "suspensions":
        _, bad = split_valid(validate_suspensions(raw))
        curated = curated_suspensions(raw)
    elif table == "target_weights":
        bad, curated = None, curated_target_weights(raw)
    else:
        raise KeyError(table)
    if bad is not None:
        store.write(bad, f"quarantine/{table}")
    return store.write(curated, f"curated/{table}")


def ingest_daily_quotes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land daily quotes: latest delivery per symbol and day; bad rows quarantined."""
    tune(spark)
    good, bad = split_valid(validate_quotes(read_raw(spark, input_dir, "daily_quotes")))
    return _land(spark, input_dir, "daily_quotes", curate_quotes(good.drop("raw_trade_date")), bad)


def _ingest_daily(table: str):
    def job(spark: SparkSession, input_dir: str) -> DataFrame:
        tune(spark)
        good, bad = split_valid(validate_daily(read_raw(spark, input_dir, table), table))
        curated = greatest_per_key(good, ["ts_code", "trade_date"], DAILY_VALUES[table])
        return _land(spark, input_dir, table, curated, bad)
    job.__name__ = f"ingest_{table}"
    job.__doc__ = f"Land {table}: one row per symbol and day; rows with bad dates quarantined."
    return job


ingest_daily_basic = _ingest_daily("daily_basic")
ingest_price_limits = _ingest_daily("price_limits")
ingest_adj_factors = _ingest_daily("adj_factors")
ingest_money_flows = _ingest_daily("money_flows")


def _ingest_statements(table: str):
    def job(spark: SparkSession, input_dir: str) -> DataFrame:
        tune(spark)
        good, bad = split_valid(validate_statements(read_raw(spark, input_dir, table), table))
        cols = statement_output_columns(table)
        versions = greatest_per_key(good, ["seq"], [c for c in cols if c != "seq"])
        return _land(spark, input_dir, table, versions, bad)
    job.__name__ = f"ingest_{table}"
    job.__doc__ = f"Land {table}: every delivered version once; rows with bad dates quarantined."
    return job


ingest_fin_indicators = _ingest_statements("fin_indicators")
ingest_income_statements = _ingest_statements("income_statements")
ingest_balance_sheets = _ingest_statements("balance_sheets")
ingest_cash_flows = _ingest_statements("cash_flows")


def ingest_index_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land index membership snapshots: one row per index, member and date."""
    tune(spark)
    good, bad = split_valid(validate_members(read_raw(spark, input_dir, "index_members")))
    curated = greatest_per_key(good, ["index_code", "ts_code", "trade_date"], ["weight"])
    return _land(spark, input_dir, "index_members", curated, bad)


def ingest_suspensions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land suspension and resumption events, free text kept exactly as delivered."""
    tune(spark)
    good, bad = split_valid(validate_suspensions(read_raw(spark, input_dir, "suspensions")))
    events = _sql(good, f"SELECT DISTINCT {', '.join(SUSPENSION_COLUMNS)} FROM {{src}}")
    return _land(spark, input_dir, "suspensions", events, bad)


def ingest_target_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land submitted target weights: one weight per portfolio, date and symbol."""
    tune(spark)
    curated = curated_target_weights(read_raw(spark, input_dir, "target_weights"))
    return _land(spark, input_dir, "target_weights", curated, None)


def build_universe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct constituents of the main index over the study period, written."""
    tune(spark)
    store = TableStore.for_inputs(spark, input_dir)
    members = curated_members(read_raw(spark, input_dir, "index_members"))
    return store.write(universe(members), "universe")


# ---------------------------------------------------------------- reference SQL

def _clean_select(table: str, keep: Sequence[str], dates: Sequence[str]) -> str:
    cols = []
    for name, field in ((f.name, f) for f in RAW_SCHEMAS[table].fields):
        if name not in keep:
            continue
        if name in ("ts_code", "con_code", "index_code"):
            cols.append(f"{code(name)} AS {'ts_code' if name == 'con_code' else name}")
        elif name in dates:
            cols.append(f"{compact_date(name)} AS {name}")
        elif field.dataType.typeName() == "double":
            cols.append(f"{no_nan(name)} AS {name}")
        else:
            cols.append(name)
    return f"SELECT {', '.join(cols)} FROM {table}"


def _daily_sql(table: str) -> str:
    values = DAILY_VALUES[table]
    src = _clean_select(table, ["ts_code", "trade_date", *values], ["trade_date"])
    aggs = ", ".join(f"max({c}) AS {c}" for c in values)
    return (f"WITH src AS ({src}) SELECT ts_code, trade_date, {aggs} FROM src "
            f"WHERE trade_date IS NOT NULL GROUP BY ts_code, trade_date")


def _statement_sql(table: str) -> str:
    cols = statement_output_columns(table)
    dates = STATEMENT_DATES[table]
    src = _clean_select(table, cols, dates)
    valid = " AND ".join(f"{d} IS NOT NULL" for d in dates)
    aggs = ", ".join(f"max({c}) AS {c}" for c in cols if c != "seq")
    return f"WITH src AS ({src}) SELECT seq, {aggs} FROM src WHERE {valid} GROUP BY seq"


CURATED_QUOTES_SQL = (
    "WITH src AS (" + _clean_select("daily_quotes", QUOTE_COLUMNS, ["trade_date"]) + "), "
    "good AS (SELECT * FROM src WHERE trade_date IS NOT NULL AND close IS NOT NULL "
    "AND NOT coalesce(high < low, false)), "
    "top AS (SELECT ts_code, trade_date, max(loaded_at) AS loaded_at FROM good GROUP BY ts_code, trade_date) "
    "SELECT g.ts_code, g.trade_date, "
    + ", ".join(f"max(g.{c}) AS {c}" for c in QUOTE_VALUES)
    + ", t.loaded_at, max(g.batch_id) AS batch_id "
    "FROM good g JOIN top t ON g.ts_code = t.ts_code AND g.trade_date = t.trade_date "
    "AND g.loaded_at = t.loaded_at GROUP BY g.ts_code, g.trade_date, t.loaded_at")

CURATED_DAILY_BASIC_SQL = _daily_sql("daily_basic")
CURATED_PRICE_LIMITS_SQL = _daily_sql("price_limits")
CURATED_ADJ_FACTORS_SQL = _daily_sql("adj_factors")
CURATED_MONEY_FLOWS_SQL = _daily_sql("money_flows")
FIN_INDICATOR_VERSIONS_SQL = _statement_sql("fin_indicators")
INCOME_STATEMENT_VERSIONS_SQL = _statement_sql("income_statements")
BALANCE_SHEET_VERSIONS_SQL = _statement_sql("balance_sheets")
CASH_FLOW_VERSIONS_SQL = _statement_sql("cash_flows")

CURATED_INDEX_MEMBERS_SQL = (
    "WITH src AS (" + _clean_select("index_members", ["index_code", "con_code", "trade_date", "weight"],
                                    ["trade_date"]) + ") "
    "SELECT index_code, ts_code, trade_date, max(weight) AS weight FROM src "
    "WHERE trade_date IS NOT NULL GROUP BY index_code, ts_code, trade_date")

UNIVERSE_SQL = (
    f"SELECT DISTINCT ts_code FROM ({CURATED_INDEX_MEMBERS_SQL}) m "
    f"WHERE index_code = '{MAIN_INDEX}' AND trade_date BETWEEN DATE '{STUDY_START}' AND DATE '{STUDY_END}'")

CURATED_SUSPENSIONS_SQL = (
    "SELECT DISTINCT * FROM (SELECT upper(trim(ts_code)) AS ts_code, "
    + compact_date("trade_date") + " AS trade_date, suspend_timing, "
    "upper(trim(suspend_type)) AS suspend_type, suspend_reason FROM suspensions) s "
    "WHERE trade_date IS NOT NULL AND suspend_type IN ('S', 'R')")

CURATED_TARGET_WEIGHTS_SQL = (
    "SELECT portfolio_id, trade_date, upper(trim(ts_code)) AS ts_code, max(" + no_nan("weight")
    + ") AS weight FROM target_weights WHERE " + no_nan("weight") + " IS NOT NULL "
    "GROUP BY portfolio_id, trade_date, upper(trim(ts_code))")
