"""Monthly resampling of the daily and quarterly feeds.

Daily feeds are resampled by trade date; quarterly statements by period end,
with restated versions ordered by delivery sequence and the grid extended two
months past each symbol's last period, so a statement keeps applying while the
next one is not yet out. ``point_in_time_fundamentals`` is the look-ahead-free
variant: each version applies from the month it was announced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphapanel.functions.expressions import cumulative
from alphapanel.operators.resample import month_grid, repeat_months_sql, resample_monthly
from alphapanel.plans import ingest
from alphapanel.plans.inputs import CuratedInputs
from alphapanel.session import tune
from alphapanel.sources.store import TableStore

MONTHLY_QUOTE_COLUMNS = ["open", "high", "low", "close", "pre_close", "vol", "amount"]
MONTHLY_BASIC_COLUMNS = ["close", "pe", "pe_ttm", "pb", "ps_ttm", "dv_ratio", "turnover_rate", "total_mv"]
MONTHLY_FIN_COLUMNS = ["netprofit_yoy", "basic_eps_yoy", "roe", "roa", "current_ratio",
                       "grossprofit_margin", "netprofit_margin", "debt_to_assets", "debt_to_eqt"]
MONTHLY_INCOME_COLUMNS = ["n_income", "operate_profit", "revenue"]
MONTHLY_BALANCE_COLUMNS = ["total_assets", "total_liab", "total_cur_assets", "total_cur_liab"]

# Months a quarterly statement keeps applying past its symbol's last period.
STATEMENT_EXTENSION = 2
AUX_TABLES = ["price_limits", "adj_factors", "money_flows", "cash_flows"]


def restrict(df: DataFrame, symbols: DataFrame | None) -> DataFrame:
    if symbols is None:
        return df
    return df.sparkSession.sql("SELECT * FROM {src} LEFT SEMI JOIN {u} USING (ts_code)", src=df, u=symbols)


def monthly_quotes_of(quotes: DataFrame) -> DataFrame:
    return resample_monthly(quotes, "ts_code", "trade_date", MONTHLY_QUOTE_COLUMNS)


def monthly_daily_basic_of(basic: DataFrame) -> DataFrame:
    return resample_monthly(basic, "ts_code", "trade_date", MONTHLY_BASIC_COLUMNS)


def monthly_statement_of(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Statement versions placed at period end; later period, then later delivery, wins."""
    return resample_monthly(versions, "ts_code", "end_date", columns,
                            order=["end_date", "seq"], extend_months=STATEMENT_EXTENSION)


def aux_grid_of(df: DataFrame, table: str) -> DataFrame:
    """Month grid of a table that only decides which panel months exist."""
    if table == "cash_flows":
        return month_grid(df, "ts_code", "end_date", STATEMENT_EXTENSION)
    return month_grid(df, "ts_code", "trade_date")


def point_in_time_of(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Per month end, each column from the latest-period version announced by then.

    Versions are bucketed by announcement month; a running maximum over
    ``struct(rank, value)``, with rank = (end_date, seq) and NULL when the value
    is missing, picks the value of the best version announced so far.
    """
    aggs = ", ".join(f"max(struct(CASE WHEN {c} IS NOT NULL THEN struct(end_date, seq) END AS r, {c} AS x)) "
                     f"AS {c}" for c in columns)
    best = ", ".join(f"max({c}) {cumulative('ts_code', 'month_end')} AS {c}" for c in columns)
    picked = [f"{c}.x AS {c}" for c in columns]
    text = (
        f"WITH m AS (SELECT ts_code, last_day(ann_date) AS month_end, {aggs} FROM {{src}} WHERE ann_date IS NOT NULL "
        "GROUP BY ts_code, last_day(ann_date)), "
        f"f AS (SELECT ts_code, month_end, {best}, lead(month_end) OVER (PARTITION BY ts_code ORDER BY month_end) AS _next "
        "FROM m) " + repeat_months_sql("f", "ts_code", picked, STATEMENT_EXTENSION))
    return versions.sparkSession.sql(text, src=versions)


class MonthlyTables:
    """The nine monthly inputs of the panel, optionally restricted to a universe.

    With ``as_announced``, statements count from the month they were announced
    instead of the period they report on.
    """

    def __init__(self, inputs: CuratedInputs, symbols: DataFrame | None = None, as_announced: bool = False):
        self.inputs = inputs
        self.symbols = symbols
        self.as_announced = as_announced

    def _cur(self, table: str) -> DataFrame:
        return restrict(self.inputs.table(table), self.symbols)

    def quotes(self) -> DataFrame:
        return monthly_quotes_of(self._cur("daily_quotes"))

    def daily_basic(self) -> DataFrame:
        return monthly_daily_basic_of(self._cur("daily_basic"))

    def _statements(self, table: str, columns: list[str]) -> DataFrame:
        return (point_in_time_of if self.as_announced else monthly_statement_of)(self._cur(table), columns)

    def fin_indicators(self) -> DataFrame:
        return self._statements("fin_indicators", MONTHLY_FIN_COLUMNS)

    def income(self) -> DataFrame:
        return self._statements("income_statements", MONTHLY_INCOME_COLUMNS)

    def balance(self) -> DataFrame:
        return self._statements("balance_sheets", MONTHLY_BALANCE_COLUMNS)

    def aux(self, table: str) -> DataFrame:
        if self.as_announced and table == "cash_flows":
            return month_grid(self._cur(table), "ts_code", "ann_date", STATEMENT_EXTENSION)
        return aux_grid_of(self._cur(table), table)

    def frames(self) -> dict[str, DataFrame]:
        """All nine by name."""
        return {"quotes": self.quotes(), "daily_basic": self.daily_basic(), "fin_indicators": self.fin_indicators(),
                "income": self.income(), "balance": self.balance(), **{t: self.aux(t) for t in AUX_TABLES}}


def _monthly_job(name: str, build):
    def job(spark: SparkSession, input_dir: str) -> DataFrame:
        tune(spark)
        store = TableStore.for_inputs(spark, input_dir)
        return store.write(build(MonthlyTables(CuratedInputs(spark, input_dir))), f"monthly/{name}")
    job.__name__ = name
    return job


monthly_quotes = _monthly_job("monthly_quotes", lambda t: t.quotes())
monthly_quotes.__doc__ = "Gap-free monthly quotes per symbol: last non-null value of each column."
monthly_daily_basic = _monthly_job("monthly_daily_basic", lambda t: t.daily_basic())
monthly_daily_basic.__doc__ = "Gap-free monthly valuation indicators per symbol."
monthly_fin_indicators = _monthly_job("monthly_fin_indicators", lambda t: t.fin_indicators())
monthly_fin_indicators.__doc__ = "Monthly financial ratios by period end, extended two months."
monthly_income = _monthly_job("monthly_income", lambda t: t.income())
monthly_income.__doc__ = "Monthly income statement items by period end, extended two months."
monthly_balance = _monthly_job("monthly_balance", lambda t: t.balance())
monthly_balance.__doc__ = "Monthly balance sheet items by period end, extended two months."


def monthly_aux_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month grids of the tables that supply no factor but decide which months the panel keeps."""
    tune(spark)
    tables = MonthlyTables(CuratedInputs(spark, input_dir))
    frames = {t: tables.aux(t) for t in AUX_TABLES}
    text = " UNION ALL ".join(f"SELECT '{t}' AS table_name, ts_code, month_end FROM {{{t}}}" for t in AUX_TABLES)
    grids = spark.sql(text, **frames)
    store = TableStore.for_inputs(spark, input_dir)
    return store.write(grids, "monthly/aux_coverage")


def point_in_time_fundamentals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly financial ratios as known at each month end, without look-ahead."""
    tune(spark)
    return point_in_time_of(CuratedInputs(spark, input_dir).table("fin_indicators"), MONTHLY_FIN_COLUMNS)


# ---------------------------------------------------------------- reference SQL

def monthly_sql(source: str, date: str, columns: list[str], order: str, extend: int = 0) -> str:
    """Reference SQL of a monthly resample of ``source`` (a SELECT with ts_code and ``date``)."""
    aggs = ", ".join(f"arg_max({c}, {order}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in columns)
    fills = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY ts_code ORDER BY month_end "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in columns)
    return (
        f"WITH src AS ({source}), "
        f"agg AS (SELECT ts_code, last_day({date}) AS month_end, {aggs} FROM src GROUP BY ALL), "
        f"{grid_sql_ctes('src', date, extend)}, "
        f"g AS (SELECT spine.ts_code, spine.month_end, {', '.join('agg.' + c for c in columns)} "
        f"FROM spine LEFT JOIN agg USING (ts_code, month_end)) "
        f"SELECT ts_code, month_end, {fills} FROM g")


def grid_sql_ctes(src: str, date: str, extend: int = 0) -> str:
    """CTEs ``bounds`` and ``spine``: every month end between a symbol's first and last date."""
    return (
        f"bounds AS (SELECT ts_code, min({date}) AS f, max({date}) AS l FROM {src} GROUP BY ts_code), "
        f"spine AS (SELECT ts_code, CAST(last_day(m) AS DATE) AS month_end FROM (SELECT ts_code, "
        f"unnest(generate_series(date_trunc('month', f), date_trunc('month', l) + INTERVAL {extend} MONTH, "
        f"INTERVAL 1 MONTH)) AS m FROM bounds))")


MONTHLY_QUOTES_SQL = monthly_sql(ingest.CURATED_QUOTES_SQL, "trade_date", MONTHLY_QUOTE_COLUMNS, "trade_date")
MONTHLY_DAILY_BASIC_SQL = monthly_sql(ingest.CURATED_DAILY_BASIC_SQL, "trade_date", MONTHLY_BASIC_COLUMNS,
                                      "trade_date")
_STATEMENT_ORDER = "{'d': end_date, 's': seq}"
MONTHLY_FIN_INDICATORS_SQL = monthly_sql(ingest.FIN_INDICATOR_VERSIONS_SQL, "end_date", MONTHLY_FIN_COLUMNS,
                                         _STATEMENT_ORDER, STATEMENT_EXTENSION)
MONTHLY_INCOME_SQL = monthly_sql(ingest.INCOME_STATEMENT_VERSIONS_SQL, "end_date", MONTHLY_INCOME_COLUMNS,
                                 _STATEMENT_ORDER, STATEMENT_EXTENSION)
MONTHLY_BALANCE_SQL = monthly_sql(ingest.BALANCE_SHEET_VERSIONS_SQL, "end_date", MONTHLY_BALANCE_COLUMNS,
                                  _STATEMENT_ORDER, STATEMENT_EXTENSION)


def aux_grid_sql(source: str, date: str, extend: int = 0) -> str:
    return f"WITH src AS ({source}), {grid_sql_ctes('src', date, extend)} SELECT ts_code, month_end FROM spine"


AUX_GRID_SQL = {
    "price_limits": aux_grid_sql(ingest.CURATED_PRICE_LIMITS_SQL, "trade_date"),
    "adj_factors": aux_grid_sql(ingest.CURATED_ADJ_FACTORS_SQL, "trade_date"),
    "money_flows": aux_grid_sql(ingest.CURATED_MONEY_FLOWS_SQL, "trade_date"),
    "cash_flows": aux_grid_sql(ingest.CASH_FLOW_VERSIONS_SQL, "end_date", STATEMENT_EXTENSION),
}

MONTHLY_AUX_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ts_code, month_end FROM ({sql}) x" for t, sql in AUX_GRID_SQL.items())

POINT_IN_TIME_FUNDAMENTALS_SQL = (
    f"WITH v AS ({ingest.FIN_INDICATOR_VERSIONS_SQL}), "
    f"{grid_sql_ctes('v', 'ann_date', STATEMENT_EXTENSION)} "
    "SELECT s.ts_code, s.month_end, "
    + ", ".join(f"arg_max(v.{c}, {{'d': v.end_date, 's': v.seq}}) FILTER (WHERE v.{c} IS NOT NULL) AS {c}"
                for c in MONTHLY_FIN_COLUMNS)
    + " FROM spine s LEFT JOIN v ON v.ts_code = s.ts_code AND v.ann_date <= s.month_end "
    "GROUP BY s.ts_code, s.month_end")
