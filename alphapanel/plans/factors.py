"""The monthly panel and the factor families computed on it.

``monthly_panel`` aligns the nine monthly tables of the universe symbols by
(ts_code, month_end) and keeps only months present in all nine: the four tables
that supply no column still remove months, as semi-joins. Where two inputs
share a column name the earlier input wins, so ``close`` comes from the quotes.

Factors are plain column expressions and windows over each symbol's panel rows:

* value: earnings, book and sales yields, dividend yield, growth times PE;
* growth and profitability, balance-sheet, and leverage factors, where a
  delivered ratio falls back to one computed from statement items. The default
  decides the fallback for a symbol's whole series: one NULL trigger in any
  month switches every month. ``fallback="row"`` decides per row, and
  ``corrected=True`` fixes the trigger of roe, the inverted current ratio and
  the units of percent fallbacks;
* technical: moving averages, momentum, volatility, RSI and moving-average
  state flags;
* labels: forward and trailing one-row returns in percent of raw close.

All windows are partitioned by ts_code, the partitioning the panel already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphapanel.functions.expressions import div
from alphapanel.operators.asof import asof_backward
from alphapanel.operators.calendar import previous_market_day
from alphapanel.operators.windows import full_frame_mean, full_frame_stddev
from alphapanel.plans import ingest, monthly
from alphapanel.plans.inputs import CuratedInputs
from alphapanel.plans.monthly import MonthlyTables
from alphapanel.session import tune
from alphapanel.sources.files import read_feed
from alphapanel.sources.raw import RAW_SCHEMAS, raw_path
from alphapanel.sources.store import TableStore

PANEL_COLUMNS = ["close", "pe", "pe_ttm", "pb", "ps_ttm", "dv_ratio", "netprofit_yoy", "basic_eps_yoy",
                 "roe", "roa", "current_ratio", "grossprofit_margin", "netprofit_margin", "debt_to_assets",
                 "debt_to_eqt", "n_income", "operate_profit", "revenue", "total_assets", "total_liab",
                 "total_cur_assets", "total_cur_liab"]

VALUE_COLUMNS = ["ep", "ep_cut", "bp", "sp", "dp", "g_pe"]
GROWTH_COLUMNS = ["netprofit_yoy", "eps_yoy", "roe", "roa"]
FINANCIAL_COLUMNS = ["total_assets", "total_liabilities", "equity", "current_ratio", "grossprofit_margin",
                     "netprofit_margin"]
LEVERAGE_COLUMNS = ["debt_ratio", "debt_to_equity_ratio"]
TECHNICAL_COLUMNS = ["ma3", "ma6", "ma9", "ma12", "momentum", "volatility", "rsi", "ma3_cross_ma9",
                     "ma3_cross_ma12"]
LABEL_COLUMNS = ["predict_value", "shift_predict_value"]
FUNDAMENTAL_COLUMNS = ["roe", "roa", "current_ratio", "grossprofit_margin", "netprofit_margin", "debt_ratio",
                       "debt_to_equity_ratio"]

FACTOR_PANEL_COLUMNS = ["trade_date", *VALUE_COLUMNS, *GROWTH_COLUMNS, *FINANCIAL_COLUMNS, *LEVERAGE_COLUMNS,
                        *TECHNICAL_COLUMNS, *LABEL_COLUMNS, "close", "ts_code"]
FLAG_COLUMNS = ["ma3_cross_ma9", "ma3_cross_ma12"]
FACTOR_DOUBLE_COLUMNS = [c for c in FACTOR_PANEL_COLUMNS if c not in ("trade_date", "ts_code", *FLAG_COLUMNS)]
FACTOR_PANEL_SCHEMA = ", ".join(
    f"{c} " + ("date" if c == "trade_date" else "string" if c == "ts_code" else "int" if c in FLAG_COLUMNS else "double")
    for c in FACTOR_PANEL_COLUMNS)

MA_WINDOWS = (3, 6, 9, 12)
VOLATILITY_WINDOW = 24
RSI_WINDOW = 14
KEY, ORDER = "ts_code", "month_end"
_W = f"OVER (PARTITION BY {KEY} ORDER BY {ORDER})"


# ---------------------------------------------------------------- panel

def align_panel(frames: dict[str, DataFrame]) -> DataFrame:
    """Nine-way inner alignment on (ts_code, month_end) of ``MonthlyTables.frames``; the first table wins shared names.

    The four tables that supply no column are semi-joins: they only remove months.
    """
    owner = {"close": "quotes"}
    for name, columns in (("daily_basic", ["pe", "pe_ttm", "pb", "ps_ttm", "dv_ratio"]),
                          ("fin_indicators", monthly.MONTHLY_FIN_COLUMNS), ("income", monthly.MONTHLY_INCOME_COLUMNS),
                          ("balance", monthly.MONTHLY_BALANCE_COLUMNS)):
        owner.update({c: name for c in columns})
    select = ", ".join(f"{owner[c]}.{c}" for c in PANEL_COLUMNS)

    def join(kind: str, name: str) -> str:
        return (f"{kind} JOIN {{{name}}} {name} ON {name}.ts_code = quotes.ts_code "
                f"AND {name}.month_end = quotes.month_end")

    text = (f"SELECT quotes.ts_code, quotes.month_end, {select} FROM {{quotes}} quotes "
            + " ".join(join("INNER", n) for n in ("daily_basic", "fin_indicators", "income", "balance"))
            + " " + " ".join(join("LEFT SEMI", n) for n in monthly.AUX_TABLES))
    return frames["quotes"].sparkSession.sql(text, **frames)


def panel_of(spark: SparkSession, input_dir: str, index_code: str = ingest.MAIN_INDEX,
             inputs: CuratedInputs | None = None) -> DataFrame:
    inputs = inputs or CuratedInputs(spark, input_dir)
    symbols = ingest.universe(inputs.table("index_members"), index_code)
    return align_panel(MonthlyTables(inputs, symbols).frames())


# ---------------------------------------------------------------- factor expressions (SQL text)

def value_exprs() -> dict[str, str]:
    return {"ep": div("1.0", "pe"), "ep_cut": div("1.0", "pe_ttm"), "bp": div("1.0", "pb"),
            "sp": div("1.0", "ps_ttm"), "dp": "dv_ratio", "g_pe": "netprofit_yoy * pe"}


def _fallback(primary: str, fallback: str, trigger: str, mode: str) -> str:
    switch = (f"max(CAST({trigger} IS NULL AS INT)) OVER (PARTITION BY {KEY}) = 1" if mode == "series"
              else f"{trigger} IS NULL")
    return f"CASE WHEN {switch} THEN {fallback} ELSE {primary} END"


def fundamental_exprs(mode: str = "series", corrected: bool = False) -> dict[str, str]:
    """roe, roa, current_ratio, margins and debt ratios with their fallbacks.

    ``mode`` is "series" (a trigger NULL anywhere switches the symbol's whole
    series) or "row" (only rows whose trigger is NULL). ``corrected`` makes roe
    switch on its own NULLs, uses current assets over current liabilities and
    expresses the fallbacks of percent ratios in percent.
    """
    pct = "100.0 * " if corrected else ""
    equity = "total_assets - total_liab"
    current = div("total_cur_assets", "total_cur_liab") if corrected else div("total_cur_liab", "total_cur_assets")
    return {
        "roe": _fallback("roe", pct + div("n_income", equity), "roe" if corrected else "roa", mode),
        "roa": _fallback("roa", pct + div("n_income", "total_assets"), "roa", mode),
        "current_ratio": _fallback("current_ratio", current, "current_ratio", mode),
        "grossprofit_margin": _fallback("grossprofit_margin", pct + div("operate_profit", "revenue"),
                                        "grossprofit_margin", mode),
        "netprofit_margin": _fallback("netprofit_margin", pct + div("n_income", "revenue"), "netprofit_margin",
                                      mode),
        "debt_ratio": _fallback("debt_to_assets", pct + div("total_liab", "total_assets"), "debt_to_assets", mode),
        "debt_to_equity_ratio": _fallback("debt_to_eqt", div("total_liab", equity), "debt_to_eqt", mode),
    }


def growth_exprs(mode: str = "series") -> dict[str, str]:
    f = fundamental_exprs(mode)
    return {"netprofit_yoy": "netprofit_yoy", "eps_yoy": "basic_eps_yoy", "roe": f["roe"], "roa": f["roa"]}


def financial_exprs(mode: str = "series") -> dict[str, str]:
    f = fundamental_exprs(mode)
    return {"total_assets": "total_assets", "total_liabilities": "total_liab",
            "equity": "total_assets - total_liab", "current_ratio": f["current_ratio"],
            "grossprofit_margin": f["grossprofit_margin"], "netprofit_margin": f["netprofit_margin"]}


def leverage_exprs(mode: str = "series") -> dict[str, str]:
    f = fundamental_exprs(mode)
    return {"debt_ratio": f["debt_ratio"], "debt_to_equity_ratio": f["debt_to_equity_ratio"]}


def label_exprs(price: str = "close") -> dict[str, str]:
    nxt, prev = f"lead({price}) {_W}", f"lag({price}) {_W}"
    return {"predict_value": div(f"100.0 * ({nxt} - {price})", price),
            "shift_predict_value": div(f"100.0 * ({price} - {prev})", prev)}


def technicals_sql(src: str = "{src}", price: str = "close") -> str:
    """SELECT adding the technical factors (and helper columns _d, _g, _l, _rn)."""
    ma = ", ".join(f"{full_frame_mean(price, KEY, ORDER, n)} AS ma{n}" for n in MA_WINDOWS)
    vol = full_frame_stddev(price, KEY, ORDER, VOLATILITY_WINDOW)
    rsi_frame = f"OVER (PARTITION BY {KEY} ORDER BY {ORDER} ROWS BETWEEN {RSI_WINDOW - 1} PRECEDING AND CURRENT ROW)"
    step = (f"SELECT *, coalesce({price} - lag({price}) {_W}, CASE WHEN row_number() {_W} = 1 THEN 0.0 END) AS _d "
            f"FROM {src}")
    sums = (f"SELECT *, sum(greatest(_d, 0.0)) {rsi_frame} AS _g, sum(greatest(-_d, 0.0)) {rsi_frame} AS _l, "
            f"row_number() {_W} AS _rn FROM ({step})")
    tech = (f"SELECT *, {ma}, {price} - lag({price}) {_W} AS momentum, {vol} AS volatility, "
            f"CASE WHEN _rn >= {RSI_WINDOW} AND _g + _l <> 0 THEN 100.0 * _g / (_g + _l) END AS rsi FROM ({sums})")
    flags = ", ".join(f"CAST(CASE WHEN ma3 > ma{n} THEN 1 ELSE 0 END AS INT) AS ma3_cross_ma{n}" for n in (9, 12))
    return f"SELECT * EXCEPT (_d, _g, _l, _rn), {flags} FROM ({tech})"


def factor_panel_of(panel: DataFrame, mode: str = "series") -> DataFrame:
    """The 32-column factor panel, in modelling column order; ``mode`` is that of ``fundamental_exprs``."""
    exprs = {**value_exprs(), **growth_exprs(mode), **financial_exprs(mode), **leverage_exprs(mode), **label_exprs()}
    computed = ", ".join(f"{e} AS _f_{n}" for n, e in exprs.items())
    final = []
    for c in FACTOR_PANEL_COLUMNS:
        if c == "trade_date":
            final.append("month_end AS trade_date")
        elif c in exprs:
            final.append(f"_f_{c} AS {c}")
        else:
            final.append(c)
    text = f"SELECT {', '.join(final)} FROM (SELECT *, {computed} FROM ({technicals_sql()}))"
    return panel.sparkSession.sql(text, src=panel)


def select_exprs(panel: DataFrame, exprs: dict[str, str], columns: list[str]) -> DataFrame:
    items = ", ".join(f"{exprs[c]} AS {c}" for c in columns)
    return panel.sparkSession.sql(f"SELECT ts_code, month_end, {items} FROM {{src}}", src=panel)


# ---------------------------------------------------------------- jobs and queries

def monthly_panel(spark: SparkSession, input_dir: str, index_code: str = ingest.MAIN_INDEX) -> DataFrame:
    """An index's symbols' months present in all nine monthly tables, one wide row each.

    The panel is written once for unchanged raw files and code; all factor jobs read it.
    """
    tune(spark)
    return TableStore.for_inputs(spark, input_dir).materialize(
        f"monthly_panel/{index_code}", lambda: panel_of(spark, input_dir, index_code),
        [raw_path(input_dir, t) for t in PANEL_INPUTS])


def _family(name: str, exprs_of, columns: list[str]):
    def query(spark: SparkSession, input_dir: str) -> DataFrame:
        return select_exprs(monthly_panel(spark, input_dir), exprs_of(), columns)
    query.__name__ = name
    return query


value_factors = _family("value_factors", value_exprs, VALUE_COLUMNS)
value_factors.__doc__ = "Earnings, book and sales yields, dividend yield and growth times PE per panel row."
growth_factors = _family("growth_factors", growth_exprs, GROWTH_COLUMNS)
growth_factors.__doc__ = "Growth and profitability factors with whole-series fallbacks."
financial_factors = _family("financial_factors", financial_exprs, FINANCIAL_COLUMNS)
financial_factors.__doc__ = "Balance-sheet size, liquidity and margin factors with whole-series fallbacks."
leverage_factors = _family("leverage_factors", leverage_exprs, LEVERAGE_COLUMNS)
leverage_factors.__doc__ = "Debt to assets and debt to equity with whole-series fallbacks."
fundamental_factors_row_fallback = _family("fundamental_factors_row_fallback",
                                           lambda: fundamental_exprs("row"), FUNDAMENTAL_COLUMNS)
fundamental_factors_row_fallback.__doc__ = "Fundamental factors whose fallbacks apply only where the trigger is NULL."
fundamental_factors_corrected = _family("fundamental_factors_corrected",
                                        lambda: fundamental_exprs("series", corrected=True), FUNDAMENTAL_COLUMNS)
fundamental_factors_corrected.__doc__ = "Fundamental factors with corrected triggers, ratios and units."
return_labels = _family("return_labels", label_exprs, LABEL_COLUMNS)
return_labels.__doc__ = "Forward (the training label) and trailing one-row returns in percent of raw close."


def technical_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Moving averages, momentum, volatility, RSI and state flags per panel row."""
    panel = monthly_panel(spark, input_dir)
    return spark.sql(f"SELECT ts_code, month_end, {', '.join(TECHNICAL_COLUMNS)} FROM ({technicals_sql()})",
                     src=panel)


def adjusted_return_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward and trailing returns on closes scaled by the cumulative adjustment factor.

    Each panel month takes the symbol's adjustment factor on its latest trade
    date on or before the month end: a per-symbol as-of lookup.
    """
    inputs = CuratedInputs(spark, input_dir)
    panel = spark.sql("SELECT ts_code, month_end, close FROM {src}", src=monthly_panel(spark, input_dir))
    adj = spark.sql("SELECT * FROM {a} LEFT SEMI JOIN (SELECT DISTINCT ts_code FROM {p}) USING (ts_code)",
                    a=inputs.table("adj_factors"), p=panel)
    snapped = asof_backward(panel, adj, "month_end", "trade_date", "_adj_date", keys=["ts_code"])
    labels = label_exprs("adj_close")
    text = (f"SELECT ts_code, month_end, adj_close, {labels['predict_value']} AS predict_value, "
            f"{labels['shift_predict_value']} AS shift_predict_value FROM ("
            "SELECT s.ts_code, s.month_end, s.close * a.adj_factor AS adj_close FROM {s} s LEFT JOIN {a} a "
            "ON a.ts_code = s.ts_code AND a.trade_date = s._adj_date)")
    return spark.sql(text, s=snapped, a=adj)


PANEL_INPUTS = ["index_members", "daily_quotes", "daily_basic", "price_limits", "adj_factors", "money_flows",
                "fin_indicators", "income_statements", "balance_sheets", "cash_flows"]


def factor_panel(spark: SparkSession, input_dir: str, index_code: str = ingest.MAIN_INDEX) -> DataFrame:
    """The factor job: raw feeds to the written 32-column monthly factor panel of one index.

    The panel is rebuilt whenever the raw files or the code change; otherwise
    the table already written for them is read.
    """
    tune(spark)
    store = TableStore.for_inputs(spark, input_dir)
    return store.materialize(f"factor_panel/{index_code}", lambda: clustered_panel(
        factor_panel_of(monthly_panel(spark, input_dir, index_code))),
                             [raw_path(input_dir, t) for t in PANEL_INPUTS])


def clustered_panel(panel: DataFrame) -> DataFrame:
    """A factor panel clustered and sorted by symbol and date, ready to write."""
    return panel.sparkSession.sql(
        "SELECT /*+ REPARTITION(ts_code) */ * FROM {src} SORT BY ts_code, trade_date", src=panel)


def factor_panel_from_csv(spark: SparkSession, folder: str, index_code: str = ingest.MAIN_INDEX) -> DataFrame:
    """The factor panel from feeds kept as CSV: one folder per table in ``folder``, any number of files in each.

    Each file's header says which column a value belongs to. The feeds are landed
    first, bad rows in quarantine, and the panel is then built from the landed tables and written.
    """
    tune(spark)
    store = TableStore.for_inputs(spark, folder, "alphapanel-csv")
    for table in PANEL_INPUTS:
        raw = store.write(read_feed(spark, f"{folder}/{table}", RAW_SCHEMAS[table]), f"delivered/{table}")
        ingest.land_feed(raw, table, store)
    panel = panel_of(spark, folder, index_code, CuratedInputs(spark, folder, store))
    return store.write(clustered_panel(factor_panel_of(panel)), f"factor_panel/{index_code}")


def members_as_of(panel: DataFrame, members: DataFrame, index_code: str = ingest.MAIN_INDEX) -> DataFrame:
    """Panel rows of symbols in the index's latest membership snapshot on or before their trade_date.

    Each date is matched to one whole snapshot, so a symbol that leaves the index
    and returns has a gap. Dates before the first snapshot keep nothing.
    """
    spark = panel.sparkSession
    own = spark.sql(f"SELECT ts_code, trade_date FROM {{m}} WHERE index_code = '{index_code}'", m=members)
    snapshots = previous_market_day(panel, "trade_date", own, "trade_date", "snapshot")
    known = spark.sql("SELECT s.trade_date, o.ts_code FROM {s} s JOIN {o} o ON o.trade_date = s.snapshot", s=snapshots, o=own)
    return spark.sql("SELECT * FROM {p} LEFT SEMI JOIN {k} USING (ts_code, trade_date)", p=panel, k=known).select(*panel.columns)


def point_in_time_factor_panel(spark: SparkSession, input_dir: str, index_code: str = ingest.MAIN_INDEX) -> DataFrame:
    """The factor panel as it could have been known at each month end, written.

    Statements count from their announcement, a missing ratio falls back in its own
    month only, and rows stay while their symbol is in the index. Windows and
    labels are computed before rows of other months go.
    """
    tune(spark)

    def build() -> DataFrame:
        inputs = CuratedInputs(spark, input_dir)
        members = inputs.table("index_members")
        tables = MonthlyTables(inputs, ingest.universe(members, index_code), as_announced=True)
        return clustered_panel(members_as_of(factor_panel_of(align_panel(tables.frames()), "row"), members, index_code))

    return TableStore.for_inputs(spark, input_dir).materialize(
        f"point_in_time_factor_panel/{index_code}", build, [raw_path(input_dir, t) for t in PANEL_INPUTS])


def factor_panel_by_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Factor panels of every index's ever-members at once, one row per index, symbol and month.

    Factors depend only on a symbol's own series, so the panel is computed once
    over the symbols of any index and then paired with each index the symbol
    belongs to: one plan instead of one per index.
    """
    tune(spark)
    inputs = CuratedInputs(spark, input_dir)
    membership = spark.sql(
        f"SELECT DISTINCT index_code, ts_code FROM {{m}} WHERE trade_date BETWEEN DATE '{ingest.STUDY_START}' "
        f"AND DATE '{ingest.STUDY_END}'", m=inputs.table("index_members"))
    symbols = spark.sql("SELECT DISTINCT ts_code FROM {m}", m=membership)
    panel = factor_panel_of(align_panel(MonthlyTables(inputs, symbols).frames()))
    return spark.sql(f"SELECT m.index_code, {', '.join('f.' + c for c in FACTOR_PANEL_COLUMNS)} "
                     "FROM {f} f JOIN {m} m ON f.ts_code = m.ts_code", f=panel, m=membership)


# ---------------------------------------------------------------- reference SQL

def _universe_monthly(sql: str) -> str:
    return f"(SELECT * FROM ({sql}) m WHERE ts_code IN (SELECT ts_code FROM u))"


def _panel_sql(universe_sql: str) -> str:
    cols = ", ".join(f"{src}.{c}" for src, c in
                     [("q", "close")] + [("b", c) for c in ["pe", "pe_ttm", "pb", "ps_ttm", "dv_ratio"]]
                     + [("f", c) for c in monthly.MONTHLY_FIN_COLUMNS]
                     + [("i", c) for c in monthly.MONTHLY_INCOME_COLUMNS]
                     + [("bs", c) for c in monthly.MONTHLY_BALANCE_COLUMNS])
    grids = monthly.AUX_GRID_SQL
    return (
        f"WITH u AS ({universe_sql}), "
        f"q AS {_universe_monthly(monthly.MONTHLY_QUOTES_SQL)}, "
        f"b AS {_universe_monthly(monthly.MONTHLY_DAILY_BASIC_SQL)}, "
        f"pl AS {_universe_monthly(grids['price_limits'])}, "
        f"af AS {_universe_monthly(grids['adj_factors'])}, "
        f"mf AS {_universe_monthly(grids['money_flows'])}, "
        f"f AS {_universe_monthly(monthly.MONTHLY_FIN_INDICATORS_SQL)}, "
        f"i AS {_universe_monthly(monthly.MONTHLY_INCOME_SQL)}, "
        f"bs AS {_universe_monthly(monthly.MONTHLY_BALANCE_SQL)}, "
        f"cf AS {_universe_monthly(grids['cash_flows'])} "
        f"SELECT q.ts_code, q.month_end, {cols} FROM q "
        "JOIN b USING (ts_code, month_end) JOIN pl USING (ts_code, month_end) "
        "JOIN af USING (ts_code, month_end) JOIN mf USING (ts_code, month_end) "
        "JOIN f USING (ts_code, month_end) JOIN i USING (ts_code, month_end) "
        "JOIN bs USING (ts_code, month_end) JOIN cf USING (ts_code, month_end)")


MONTHLY_PANEL_SQL = _panel_sql(ingest.UNIVERSE_SQL)


def _any_null_sql(c: str) -> str:
    return f"bool_or({c} IS NULL) OVER (PARTITION BY ts_code)"


def _fb_sql(primary: str, fallback: str, trigger: str) -> str:
    return f"CASE WHEN {_any_null_sql(trigger)} THEN {fallback} ELSE {primary} END"


_DW = "OVER (PARTITION BY ts_code ORDER BY month_end"


def _ma_sql(n: int) -> str:
    frame = f"{_DW} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(close) {frame} = {n} THEN avg(close) {frame} END"


FACTOR_EXPRESSIONS_SQL = {
    "ep": div("1.0", "pe"), "ep_cut": div("1.0", "pe_ttm"), "bp": div("1.0", "pb"),
    "sp": div("1.0", "ps_ttm"), "dp": "dv_ratio", "g_pe": "netprofit_yoy * pe",
    "netprofit_yoy": "netprofit_yoy", "eps_yoy": "basic_eps_yoy",
    "roe": _fb_sql("roe", div("n_income", "total_assets - total_liab"), "roa"),
    "roa": _fb_sql("roa", div("n_income", "total_assets"), "roa"),
    "total_assets": "total_assets", "total_liabilities": "total_liab", "equity": "total_assets - total_liab",
    "current_ratio": _fb_sql("current_ratio", div("total_cur_liab", "total_cur_assets"), "current_ratio"),
    "grossprofit_margin": _fb_sql("grossprofit_margin", div("operate_profit", "revenue"), "grossprofit_margin"),
    "netprofit_margin": _fb_sql("netprofit_margin", div("n_income", "revenue"), "netprofit_margin"),
    "debt_ratio": _fb_sql("debt_to_assets", div("total_liab", "total_assets"), "debt_to_assets"),
    "debt_to_equity_ratio": _fb_sql("debt_to_eqt", div("total_liab", "total_assets - total_liab"), "debt_to_eqt"),
    "ma3": _ma_sql(3), "ma6": _ma_sql(6), "ma9": _ma_sql(9), "ma12": _ma_sql(12),
    "momentum": f"close - lag(close) {_DW})",
    "volatility": (f"CASE WHEN count(close) {_DW} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24 "
                   f"THEN stddev_samp(close) {_DW} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END"),
    "predict_value": div(f"100.0 * (lead(close) {_DW}) - close)", "close"),
    "shift_predict_value": div(f"100.0 * (close - lag(close) {_DW}))", f"lag(close) {_DW})"),
}

_RSI_SQL = (
    f"SELECT *, CASE WHEN row_number() {_DW}) >= 14 AND g + l <> 0 THEN 100.0 * g / (g + l) END AS rsi FROM ("
    f"SELECT *, sum(greatest(d, 0.0)) {_DW} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g, "
    f"sum(greatest(-d, 0.0)) {_DW} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l FROM ("
    f"SELECT *, coalesce(close - lag(close) {_DW}), 0.0) AS d FROM panel) x) y")


def factor_panel_sql(panel_sql: str) -> str:
    """Reference SQL of the factor panel over a panel SELECT."""
    exprs = ", ".join(f"{e} AS {c}" for c, e in FACTOR_EXPRESSIONS_SQL.items())
    cols = []
    for c in FACTOR_PANEL_COLUMNS:
        if c == "trade_date":
            cols.append("month_end AS trade_date")
        elif c in FLAG_COLUMNS:
            slow = c.split("_")[-1]
            cols.append(f"CAST(CASE WHEN ma3 > {slow} THEN 1 ELSE 0 END AS INTEGER) AS {c}")
        else:
            cols.append(c)
    return (f"WITH panel AS ({panel_sql}), r AS ({_RSI_SQL}), "
            f"fx AS (SELECT ts_code, month_end, close, rsi, {exprs} FROM r) "
            f"SELECT {', '.join(cols)} FROM fx")


FACTOR_PANEL_SQL = factor_panel_sql(MONTHLY_PANEL_SQL)


def _family_sql(columns: list[str]) -> str:
    return (f"SELECT ts_code, trade_date AS month_end, {', '.join(columns)} FROM ({FACTOR_PANEL_SQL}) fp")


VALUE_FACTORS_SQL = _family_sql(VALUE_COLUMNS)
GROWTH_FACTORS_SQL = _family_sql(GROWTH_COLUMNS)
FINANCIAL_FACTORS_SQL = _family_sql(FINANCIAL_COLUMNS)
LEVERAGE_FACTORS_SQL = _family_sql(LEVERAGE_COLUMNS)
TECHNICAL_FACTORS_SQL = _family_sql(TECHNICAL_COLUMNS)
RETURN_LABELS_SQL = _family_sql(LABEL_COLUMNS)


def _row_fb_sql(primary: str, fallback: str, trigger: str) -> str:
    return f"CASE WHEN {trigger} IS NULL THEN {fallback} ELSE {primary} END"


FUNDAMENTAL_ROW_FALLBACK_SQL = (
    f"WITH panel AS ({MONTHLY_PANEL_SQL}) SELECT ts_code, month_end, "
    f"{_row_fb_sql('roe', div('n_income', 'total_assets - total_liab'), 'roa')} AS roe, "
    f"{_row_fb_sql('roa', div('n_income', 'total_assets'), 'roa')} AS roa, "
    f"{_row_fb_sql('current_ratio', div('total_cur_liab', 'total_cur_assets'), 'current_ratio')} AS current_ratio, "
    f"{_row_fb_sql('grossprofit_margin', div('operate_profit', 'revenue'), 'grossprofit_margin')} AS grossprofit_margin, "
    f"{_row_fb_sql('netprofit_margin', div('n_income', 'revenue'), 'netprofit_margin')} AS netprofit_margin, "
    f"{_row_fb_sql('debt_to_assets', div('total_liab', 'total_assets'), 'debt_to_assets')} AS debt_ratio, "
    f"{_row_fb_sql('debt_to_eqt', div('total_liab', 'total_assets - total_liab'), 'debt_to_eqt')} AS debt_to_equity_ratio "
    "FROM panel")

FUNDAMENTAL_CORRECTED_SQL = (
    f"WITH panel AS ({MONTHLY_PANEL_SQL}) SELECT ts_code, month_end, "
    f"{_fb_sql('roe', '100.0 * ' + div('n_income', 'total_assets - total_liab'), 'roe')} AS roe, "
    f"{_fb_sql('roa', '100.0 * ' + div('n_income', 'total_assets'), 'roa')} AS roa, "
    f"{_fb_sql('current_ratio', div('total_cur_assets', 'total_cur_liab'), 'current_ratio')} AS current_ratio, "
    f"{_fb_sql('grossprofit_margin', '100.0 * ' + div('operate_profit', 'revenue'), 'grossprofit_margin')} AS grossprofit_margin, "
    f"{_fb_sql('netprofit_margin', '100.0 * ' + div('n_income', 'revenue'), 'netprofit_margin')} AS netprofit_margin, "
    f"{_fb_sql('debt_to_assets', '100.0 * ' + div('total_liab', 'total_assets'), 'debt_to_assets')} AS debt_ratio, "
    f"{_fb_sql('debt_to_eqt', div('total_liab', 'total_assets - total_liab'), 'debt_to_eqt')} AS debt_to_equity_ratio "
    "FROM panel")

ADJUSTED_RETURN_LABELS_SQL = (
    f"WITH panel AS ({MONTHLY_PANEL_SQL}), adj AS ({ingest.CURATED_ADJ_FACTORS_SQL}), "
    "p AS (SELECT panel.ts_code, panel.month_end, panel.close * (SELECT arg_max(a.adj_factor, a.trade_date) "
    "FROM adj a WHERE a.ts_code = panel.ts_code AND a.trade_date <= panel.month_end) AS adj_close FROM panel) "
    f"SELECT ts_code, month_end, adj_close, "
    f"{div(f'100.0 * (lead(adj_close) {_DW}) - adj_close)', 'adj_close')} AS predict_value, "
    f"{div(f'100.0 * (adj_close - lag(adj_close) {_DW}))', f'lag(adj_close) {_DW})')} AS shift_predict_value "
    "FROM p")

FACTOR_PANEL_BY_INDEX_SQL = (
    f"WITH mem AS (SELECT DISTINCT index_code, ts_code FROM ({ingest.CURATED_INDEX_MEMBERS_SQL}) m "
    f"WHERE trade_date BETWEEN DATE '{ingest.STUDY_START}' AND DATE '{ingest.STUDY_END}'), "
    f"fp AS ({factor_panel_sql(_panel_sql('SELECT DISTINCT ts_code FROM mem'))}) "
    f"SELECT mem.index_code, {', '.join('fp.' + c for c in FACTOR_PANEL_COLUMNS)} FROM fp JOIN mem USING (ts_code)")
