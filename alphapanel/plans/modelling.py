"""From the factor panel to model matrices: warm-up trim, imputation, scaling, folds.

* ``trim_warmup`` drops each symbol's first 24 rows (incomplete windows) and its
  last row (no forward label), counted before any date filter.
* ``model_matrix`` keeps trimmed rows with a close inside a date window, fills
  NULLs with the window's column means (label included) and z-scores the 27
  factors and the label with population statistics; the two flags pass through.
* Walk-forward folds expand monthly: fold i trains on [start, m(i-1)] and tests
  on (m(i-1), m(i)]. Each fold's matrix is scaled on its own window, test month
  and labels included.

Fold statistics are merged from per-month central moments, so no fold needs a
rescan; the fold matrix expands each row into the folds that contain it with
``explode(sequence(...))``, never a join of every row with every fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphapanel.operators.asof import asof_backward
from alphapanel.operators.calendar import previous_market_day
from alphapanel.operators.scaling import (distributed_quantiles, impute_and_standardize, merged_stats_sql,
                                          period_moments_sql, zscore_sql)
from alphapanel.plans import factors
from alphapanel.plans import ingest as ingest_sql
from alphapanel.plans.factors import FACTOR_DOUBLE_COLUMNS, FACTOR_PANEL_COLUMNS, FLAG_COLUMNS
from alphapanel.plans.inputs import CuratedInputs
from alphapanel.session import tune
from alphapanel.sources.raw import raw_path
from alphapanel.sources.store import TableStore

WARMUP_ROWS = 24
TRAIN_START = "2013-01-31"
WINDOW_END = "2023-08-31"
FIRST_CUT = "2021-01-31"
N_FOLDS = 31

SCALED_FACTORS = ["close", "shift_predict_value", "ep", "ep_cut", "bp", "sp", "dp", "g_pe", "netprofit_yoy",
                  "eps_yoy", "roe", "roa", "total_assets", "total_liabilities", "equity", "current_ratio",
                  "grossprofit_margin", "netprofit_margin", "debt_ratio", "debt_to_equity_ratio", "ma3", "ma6",
                  "ma9", "ma12", "momentum", "volatility", "rsi"]
LABEL = "predict_value"
SCALED_COLUMNS = [*SCALED_FACTORS, LABEL]
MODEL_MATRIX_COLUMNS = ["trade_date", "ts_code", *SCALED_FACTORS, LABEL, *FLAG_COLUMNS]
MODEL_INPUTS = [c for c in SCALED_FACTORS if c != "debt_to_equity_ratio"]
FOLD_MATRIX_COLUMNS = ["fold", "role", *MODEL_MATRIX_COLUMNS]
PROFILE_PROBS = (0.25, 0.5, 0.75)
PROFILE_MONTHS = (3, 12, 36)
SKETCH_SIZE = 800  # values a quantile sketch holds on to; ranks are then off by about half a percent


def _sql(df: DataFrame, text: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(text, src=df, **frames)


def trim_warmup_of(panel: DataFrame, head: int = WARMUP_ROWS, tail: int = 1) -> DataFrame:
    """Drop each symbol's first ``head`` and last ``tail`` rows by trade_date."""
    return _sql(panel, f"SELECT * EXCEPT (_rn, _n) FROM (SELECT *, row_number() OVER (PARTITION BY ts_code "
                       f"ORDER BY trade_date) AS _rn, count(1) OVER (PARTITION BY ts_code) AS _n FROM {{src}}) "
                       f"WHERE _rn > {head} AND _rn <= _n - {tail}")


def modelling_rows(panel: DataFrame) -> DataFrame:
    """Trimmed factor-panel rows that have a close."""
    return _sql(trim_warmup_of(panel), "SELECT * FROM {src} WHERE close IS NOT NULL")


def in_window(df: DataFrame, start: str, end: str) -> DataFrame:
    return _sql(df, f"SELECT * FROM {{src}} WHERE trade_date BETWEEN DATE '{start}' AND DATE '{end}'")


def imputed_window(panel: DataFrame, start: str = TRAIN_START, end: str = WINDOW_END) -> DataFrame:
    """Modelling-window rows in panel layout with NULLs filled by column means."""
    rows = in_window(modelling_rows(panel), start, end)
    imputed, _ = impute_and_standardize(rows, FACTOR_DOUBLE_COLUMNS, SCALED_COLUMNS, FACTOR_PANEL_COLUMNS)
    return imputed


def model_matrix_of(panel: DataFrame, start: str = TRAIN_START, end: str = WINDOW_END) -> DataFrame:
    rows = in_window(modelling_rows(panel), start, end)
    return impute_and_standardize(rows, FACTOR_DOUBLE_COLUMNS, SCALED_COLUMNS, MODEL_MATRIX_COLUMNS)[1]


# ---------------------------------------------------------------- folds

def _cut(i: str) -> str:
    """Month end number ``i`` of the fold calendar (m0 is the first cut)."""
    return f"last_day(add_months(DATE '{FIRST_CUT}', {i}))"


def fold_table_sql(n: int = N_FOLDS) -> str:
    """One row per fold: train_start, train_end = m(i-1), test_end = m(i)."""
    return (f"SELECT CAST(id AS INT) AS fold, DATE '{TRAIN_START}' AS train_start, "
            f"{_cut('CAST(id AS INT) - 1')} AS train_end, {_cut('CAST(id AS INT)')} AS test_end "
            f"FROM range(1, {n + 1})")


def fold_counts(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Train and test row counts per fold, from per-month counts (a table of months, not rows)."""
    return spark.sql(
        f"WITH f AS ({fold_table_sql()}), pm AS (SELECT trade_date, count(1) AS c FROM {{src}} GROUP BY trade_date) "
        "SELECT f.fold, f.train_start, f.train_end, f.test_end, "
        "CAST(sum(CASE WHEN pm.trade_date <= f.train_end THEN c ELSE 0 END) AS BIGINT) AS n_train, "
        "CAST(sum(CASE WHEN pm.trade_date > f.train_end THEN c ELSE 0 END) AS BIGINT) AS n_test "
        "FROM f JOIN pm ON pm.trade_date >= f.train_start AND pm.trade_date <= f.test_end "
        "GROUP BY f.fold, f.train_start, f.train_end, f.test_end "
        "HAVING sum(CASE WHEN pm.trade_date > f.train_end THEN c ELSE 0 END) > 0", src=rows)


def fold_matrix_of(spark: SparkSession, panel: DataFrame, fit_on: str = "window") -> DataFrame:
    """Per-fold model matrix, each fold imputed and scaled on its own window.

    ``fit_on="train"`` takes the statistics from the train rows alone, so that
    nothing of the test months enters them; "window" takes both.

    Statistics: per-month central moments merged per fold. Rows: each row is
    exploded into the folds whose window contains it (its first fold through
    the last), then scaled with that fold's statistics.
    """
    rows = _sql(modelling_rows(panel), f"SELECT * FROM {{src}} WHERE trade_date >= DATE '{TRAIN_START}' "
                                       f"AND trade_date <= {_cut(N_FOLDS)}")
    folds = fold_counts(spark, rows)
    last = {"window": "test_end", "train": "train_end"}[fit_on]
    coverage = spark.sql("SELECT f.fold, m.trade_date FROM {f} f JOIN (SELECT DISTINCT trade_date FROM {r}) m "
                         f"ON m.trade_date >= f.train_start AND m.trade_date <= f.{last}", f=folds, r=rows)
    moments = spark.sql(period_moments_sql("{r}", FACTOR_DOUBLE_COLUMNS, "trade_date"), r=rows)
    stats = spark.sql(merged_stats_sql("{mo}", "{cv}", "fold", "trade_date", FACTOR_DOUBLE_COLUMNS),
                      mo=moments, cv=coverage)
    first = f"greatest(CAST(months_between(last_day(trade_date), DATE '{FIRST_CUT}') AS INT), 1)"
    expanded = (f"SELECT r.*, fold FROM {{r}} r LATERAL VIEW explode(sequence({first}, {N_FOLDS})) t AS fold")
    cols = []
    for c in MODEL_MATRIX_COLUMNS:
        if c in SCALED_COLUMNS:
            cols.append(zscore_sql(f"coalesce(e.{c}, s.mean_{c})", f"s.mean_{c}", f"s.sd_{c}") + f" AS {c}")
        else:
            cols.append(f"e.{c}")
    role = f"CASE WHEN e.trade_date <= {_cut('e.fold - 1')} THEN 'train' ELSE 'test' END"
    # Folds without a test row are left out; those without a train row have no statistics to learn from it.
    text = (f"SELECT /*+ BROADCAST(s), BROADCAST(f) */ CAST(e.fold AS INT) AS fold, {role} AS role, {', '.join(cols)} "
            f"FROM ({expanded}) e JOIN {{f}} f ON e.fold = f.fold LEFT JOIN {{s}} s ON e.fold = s.fold")
    return spark.sql(text, r=rows, s=stats, f=folds)


# ---------------------------------------------------------------- profiles

def profile_of(panel: DataFrame, exact: bool = True) -> DataFrame:
    """Per double column: n, mean, sample sd, min, quartiles and max of non-null values."""
    spark = panel.sparkSession
    stack = ", ".join(f"'{c}', {c}" for c in FACTOR_DOUBLE_COLUMNS)
    long = _sql(panel, f"SELECT stack({len(FACTOR_DOUBLE_COLUMNS)}, {stack}) AS (column, value) FROM {{src}}")
    names = ", ".join(f"('{c}')" for c in FACTOR_DOUBLE_COLUMNS)
    basic = ("SELECT column, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min, "
             "max(value) AS max FROM {l} WHERE value IS NOT NULL GROUP BY column")
    if exact:
        q = distributed_quantiles(long, "column", "value", PROFILE_PROBS)
        quart = ("SELECT column, " + ", ".join(
            f"max(CASE WHEN p = {p!r} THEN q END) AS q{int(p * 100)}" for p in PROFILE_PROBS)
            + " FROM {q} GROUP BY column")
        frames = {"l": long, "q": q}
    else:
        quart = ("SELECT column, _q[0] AS q25, _q[1] AS q50, _q[2] AS q75 FROM (SELECT column, "
                 "percentile_approx(value, array(0.25, 0.5, 0.75), 10000) AS _q FROM {l} "
                 "WHERE value IS NOT NULL GROUP BY column)")
        frames = {"l": long}
    text = (f"WITH names AS (SELECT * FROM VALUES {names} AS t(column)), b AS ({basic}), qt AS ({quart}) "
            "SELECT names.column, CAST(coalesce(b.n, 0) AS BIGINT) AS n, b.mean, b.sd, b.min, qt.q25, qt.q50, "
            "qt.q75, b.max FROM names LEFT JOIN b ON names.column = b.column "
            "LEFT JOIN qt ON names.column = qt.column")
    return spark.sql(text, **frames)


def monthly_summaries(panel: DataFrame) -> DataFrame:
    """Per double column and month: count, mean, squared deviations, extremes and a quantile sketch of its values.

    Summaries of any set of months merge into those of the whole, without the rows.
    """
    stack = ", ".join(f"'{c}', {c}" for c in FACTOR_DOUBLE_COLUMNS)
    return _sql(panel, f"""
    SELECT column, trunc(trade_date, 'MM') AS month, count(value) AS n, avg(value) AS mean, var_pop(value) * count(value) AS squares,
           min(value) AS min, max(value) AS max, kll_sketch_agg_double(value, {SKETCH_SIZE}) AS sketch
    FROM (SELECT trade_date, stack({len(FACTOR_DOUBLE_COLUMNS)}, {stack}) AS (column, value) FROM {{src}})
    WHERE value IS NOT NULL GROUP BY column, trunc(trade_date, 'MM')""")


def profile_of_months(summaries: DataFrame, windows: DataFrame) -> DataFrame:
    """Statistics of every column over each of ``windows`` (trade_date, months), answered from monthly summaries."""
    names = ", ".join(f"'{c}'" for c in FACTOR_DOUBLE_COLUMNS)
    quartiles = ", ".join(f"CASE WHEN n > 0 THEN kll_sketch_get_quantile_double(sketch, {p}D) END AS q{int(100 * p)}"
                          for p in PROFILE_PROBS)
    text = f"""
    WITH w AS (SELECT trade_date, months, column, explode(sequence(add_months(trunc(trade_date, 'MM'), 1 - months),
                      trunc(trade_date, 'MM'), INTERVAL 1 MONTH)) AS month
               FROM {{w}} LATERAL VIEW explode(array({names})) t AS column),
    j AS (SELECT w.column, w.trade_date, w.months, s.n, s.mean, s.squares, s.min, s.max, s.sketch FROM w
          LEFT JOIN {{s}} s ON s.column = w.column AND s.month = w.month),
    g AS (SELECT column, trade_date, months, coalesce(sum(n), 0) AS n, sum(n * mean) / sum(n) AS mean, min(min) AS min, max(max) AS max,
                 sum(squares) AS within, collect_list(struct(n, mean)) AS parts, kll_merge_agg_double(sketch) FILTER (WHERE n > 0) AS sketch
          FROM j GROUP BY column, trade_date, months)
    SELECT column, trade_date, months, n, mean,
           CASE WHEN n < 2 THEN NULL WHEN min = max THEN 0.0D ELSE sqrt((within + aggregate(parts, 0.0D,
               (total, p) -> total + coalesce(p.n * pow(p.mean - g.mean, 2), 0.0D))) / (n - 1)) END AS sd,
           min, {quartiles}, max
    FROM g"""
    return summaries.sparkSession.sql(text, s=summaries, w=windows)


# ---------------------------------------------------------------- jobs and queries

def _panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """The factor panel, computed from raw feeds and written once.

    Downstream plans read several aggregates and branches off the panel; reading
    the written table keeps each of them from re-planning the raw-to-panel chain.
    """
    return factors.factor_panel(spark, input_dir)


def rolling_factor_profile(spark: SparkSession, input_dir: str, months: tuple[int, ...] = PROFILE_MONTHS) -> DataFrame:
    """Statistics of every factor over trailing windows of months.

    The monthly summaries are written once for unchanged inputs; further window
    lengths are answered from them, without reading the panel again.
    """
    tune(spark)
    inputs = [raw_path(input_dir, t) for t in factors.PANEL_INPUTS]
    store = TableStore.for_inputs(spark, input_dir)
    dates = store.materialize("profile/dates", lambda: _sql(_panel(spark, input_dir), "SELECT DISTINCT trade_date FROM {src}"), inputs)
    summaries = store.materialize("profile/months", lambda: monthly_summaries(_panel(spark, input_dir)), inputs)
    lengths = ", ".join(map(str, months))
    windows = _sql(dates, f"SELECT trade_date, months FROM {{src}} LATERAL VIEW explode(array({lengths})) t AS months")
    return profile_of_months(summaries, windows)


def trim_warmup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Factor-panel rows left after dropping each symbol's warm-up and last row."""
    tune(spark)
    return _sql(trim_warmup_of(_panel(spark, input_dir)), "SELECT ts_code, trade_date, close FROM {src}")


def impute_factor_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Modelling-window rows with NULL factors replaced by pooled column means."""
    tune(spark)
    return imputed_window(_panel(spark, input_dir))


def standardize_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Population z-scores of the 27 factors and the label over the imputed window."""
    tune(spark)
    return model_matrix_of(_panel(spark, input_dir))


def model_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """The written model matrix of the modelling window."""
    tune(spark)
    store = TableStore.for_inputs(spark, input_dir)
    return store.write(model_matrix_of(_panel(spark, input_dir)), "model_matrix")


def walk_forward_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expanding monthly folds with their train and test row counts."""
    tune(spark)
    return fold_counts(spark, modelling_rows(_panel(spark, input_dir)))


def fold_model_matrix(spark: SparkSession, input_dir: str, fit_on: str = "window") -> DataFrame:
    """Every fold's model matrix, rows marked train or test, written for the fits."""
    tune(spark)
    store = TableStore.for_inputs(spark, input_dir)
    name = {"window": "fold_model_matrix", "train": "train_scaled_fold_matrix"}[fit_on]
    written = store.write(fold_matrix_of(spark, _panel(spark, input_dir), fit_on), name, ["fold"])
    return written.select(*FOLD_MATRIX_COLUMNS)


def train_scaled_fold_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every fold's model matrix without look-ahead: means and deviations come from its train rows alone."""
    return fold_model_matrix(spark, input_dir, fit_on="train")


def month_end_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """The folds' cut points m0 to m31: each month end with the market's last trading day by then."""
    tune(spark)
    cuts = spark.sql(f"SELECT CAST(id AS INT) AS m, {_cut('CAST(id AS INT)')} AS month_end FROM range(0, {N_FOLDS + 1})")
    days = spark.sql("SELECT DISTINCT trade_date FROM {q}", q=CuratedInputs(spark, input_dir).table("daily_quotes"))
    found = previous_market_day(cuts, "month_end", days, "trade_date", "last_trade_date")
    return spark.sql("SELECT c.m, c.month_end, f.last_trade_date FROM {c} c JOIN {f} f ON c.month_end = f.month_end", c=cuts, f=found)


def factor_quantile_returns(spark: SparkSession, input_dir: str, groups: int = 5) -> DataFrame:
    """Mean next-month return of groups of symbols sorted by each factor, per month; equal values share a group."""
    tune(spark)
    stack = ", ".join(f"'{c}', {c}" for c in SCALED_FACTORS)
    text = f"""
    WITH l AS (SELECT trade_date, {LABEL}, stack({len(SCALED_FACTORS)}, {stack}) AS (factor, value) FROM {{src}}),
    r AS (SELECT *, rank() OVER (PARTITION BY factor, trade_date ORDER BY value) - 1 AS lower,
                 count(1) OVER (PARTITION BY factor, trade_date) AS n
          FROM l WHERE value IS NOT NULL AND {LABEL} IS NOT NULL)
    SELECT factor, trade_date, CAST(1 + {groups} * lower DIV n AS INT) AS quantile, count(1) AS n_symbols, avg({LABEL}) AS mean_return
    FROM r WHERE n >= {groups} GROUP BY factor, trade_date, 1 + {groups} * lower DIV n"""
    return _sql(_panel(spark, input_dir), text)


def forecast_accuracy_of(fold_matrix: DataFrame, forecast: str = "shift_predict_value",
                         label: str = LABEL) -> DataFrame:
    """Per fold: test rows, mean squared forecast error and direction hits (zero is a hit)."""
    return _sql(fold_matrix, f"SELECT CAST(fold AS INT) AS fold, count(1) AS n_test, "
                             f"avg(pow({label} - {forecast}, 2)) AS msfe, "
                             f"count_if({forecast} * {label} >= 0) AS hits FROM {{src}} WHERE role = 'test' "
                             "GROUP BY fold")


def forecast_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accuracy of last month's scaled return as the forecast of next month's, per fold."""
    tune(spark)
    return forecast_accuracy_of(fold_model_matrix(spark, input_dir))


def factor_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, mean, sd, extremes and exact quartiles of every factor column."""
    tune(spark)
    return profile_of(_panel(spark, input_dir), exact=True)


def approx_factor_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """The factor profile with approximate quartiles, for panels too large for exact ones."""
    tune(spark)
    return profile_of(_panel(spark, input_dir), exact=False)


# ---------------------------------------------------------------- reference SQL


_FP = factors.FACTOR_PANEL_SQL

TRIM_WARMUP_ROWS_SQL = (
    f"SELECT * EXCLUDE (_rn, _n) FROM (SELECT *, row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) "
    f"AS _rn, count(*) OVER (PARTITION BY ts_code) AS _n FROM ({_FP}) fp) t "
    f"WHERE _rn > {WARMUP_ROWS} AND _rn <= _n - 1")
TRIM_WARMUP_SQL = f"SELECT ts_code, trade_date, close FROM ({TRIM_WARMUP_ROWS_SQL}) t"


def _window_rows_sql(end: str) -> str:
    return (f"SELECT * FROM ({TRIM_WARMUP_ROWS_SQL}) t WHERE close IS NOT NULL "
            f"AND trade_date BETWEEN DATE '{TRAIN_START}' AND DATE '{end}'")


def _imputed_sql(rows_sql: str, part: str = "") -> str:
    fills = ", ".join(f"coalesce({c}, avg({c}) OVER ({part})) AS {c}" for c in FACTOR_DOUBLE_COLUMNS)
    keep = [c for c in FACTOR_PANEL_COLUMNS if c not in FACTOR_DOUBLE_COLUMNS]
    extra = ["fold", "role"] if part else []
    return f"SELECT {', '.join(extra + keep)}, {fills} FROM ({rows_sql}) r"


def _scaled_sql(imputed_sql: str, part: str = "") -> str:
    def z(c: str) -> str:
        sd = f"stddev_pop({c}) OVER ({part})"
        return f"CASE WHEN {sd} = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ({part})) / {sd} END AS {c}"
    cols = [z(c) if c in SCALED_COLUMNS else c for c in MODEL_MATRIX_COLUMNS]
    extra = ["fold", "role"] if part else []
    return f"SELECT {', '.join(extra + cols)} FROM ({imputed_sql}) i"


IMPUTE_FACTOR_MEANS_SQL = _imputed_sql(_window_rows_sql(WINDOW_END))
STANDARDIZE_FACTORS_SQL = _scaled_sql(IMPUTE_FACTOR_MEANS_SQL)
MODEL_MATRIX_SQL = STANDARDIZE_FACTORS_SQL

FOLDS_SQL = (
    f"SELECT CAST(i AS INTEGER) AS fold, DATE '{TRAIN_START}' AS train_start, "
    f"CAST(last_day(DATE '{FIRST_CUT}' + INTERVAL (i - 1) MONTH) AS DATE) AS train_end, "
    f"CAST(last_day(DATE '{FIRST_CUT}' + INTERVAL (i) MONTH) AS DATE) AS test_end "
    f"FROM range(1, {N_FOLDS + 1}) t(i)")

_MODEL_ROWS_SQL = f"SELECT * FROM ({TRIM_WARMUP_ROWS_SQL}) t WHERE close IS NOT NULL"

WALK_FORWARD_FOLDS_SQL = (
    f"WITH f AS ({FOLDS_SQL}), r AS ({_MODEL_ROWS_SQL}) "
    "SELECT f.fold, f.train_start, f.train_end, f.test_end, "
    "CAST(count(*) FILTER (WHERE r.trade_date <= f.train_end) AS BIGINT) AS n_train, "
    "CAST(count(*) FILTER (WHERE r.trade_date > f.train_end) AS BIGINT) AS n_test "
    "FROM f JOIN r ON r.trade_date >= f.train_start AND r.trade_date <= f.test_end "
    "GROUP BY ALL HAVING count(*) FILTER (WHERE r.trade_date > f.train_end) > 0")

_FOLD_ROWS_SQL = (
    f"SELECT f.fold, CASE WHEN r.trade_date <= f.train_end THEN 'train' ELSE 'test' END AS role, r.* "
    f"FROM ({WALK_FORWARD_FOLDS_SQL}) f JOIN ({_MODEL_ROWS_SQL}) r "
    "ON r.trade_date >= f.train_start AND r.trade_date <= f.test_end")

FOLD_MODEL_MATRIX_SQL = _scaled_sql(_imputed_sql(_FOLD_ROWS_SQL, "PARTITION BY fold"), "PARTITION BY fold")

FORECAST_ACCURACY_SQL = (
    f"SELECT fold, count(*) AS n_test, avg(power(predict_value - shift_predict_value, 2)) AS msfe, "
    f"CAST(count(*) FILTER (WHERE shift_predict_value * predict_value >= 0) AS BIGINT) AS hits "
    f"FROM ({FOLD_MODEL_MATRIX_SQL}) m WHERE role = 'test' GROUP BY fold")

FACTOR_PROFILE_SQL = (
    f"WITH fp AS ({_FP}), names AS (SELECT unnest([{', '.join(repr(c) for c in FACTOR_DOUBLE_COLUMNS)}]) AS col), "
    f"l AS (UNPIVOT (SELECT {', '.join(FACTOR_DOUBLE_COLUMNS)} FROM fp) ON {', '.join(FACTOR_DOUBLE_COLUMNS)} "
    "INTO NAME col VALUE v), "
    "s AS (SELECT col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min, "
    "quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    "FROM l WHERE v IS NOT NULL GROUP BY col) "
    "SELECT names.col AS \"column\", CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.mean, s.sd, s.min, s.q25, s.q50, "
    "s.q75, s.max FROM names LEFT JOIN s USING (col)")


def snap_symbol_calendar_of(panel: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each panel month end with that symbol's latest quote date on or before it (NULL if none)."""
    probes = _sql(panel, "SELECT ts_code, trade_date FROM {src}")
    dates = panel.sparkSession.sql("SELECT q.ts_code, q.trade_date AS quote_date FROM {q} q LEFT SEMI JOIN "
                                   "(SELECT DISTINCT ts_code FROM {p}) p ON q.ts_code = p.ts_code", q=quotes, p=probes)
    return asof_backward(probes, dates, "trade_date", "quote_date", "snapped_date", keys=["ts_code"])


def snap_symbol_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every factor-panel month end mapped to the symbol's own latest trading day on or before it."""
    tune(spark)
    return snap_symbol_calendar_of(_panel(spark, input_dir), CuratedInputs(spark, input_dir).table("daily_quotes"))


SNAP_SYMBOL_CALENDAR_SQL = (
    f"WITH fp AS ({_FP}), q AS ({ingest_sql.CURATED_QUOTES_SQL}) "
    "SELECT fp.ts_code, fp.trade_date, (SELECT max(q.trade_date) FROM q WHERE q.ts_code = fp.ts_code "
    "AND q.trade_date <= fp.trade_date) AS snapped_date FROM fp")


# ---------------------------------------------------------------- factor information coefficients

IC_FACTORS = [c for c in FACTOR_DOUBLE_COLUMNS if c not in ("predict_value", "close")]


def factor_ic_of(panel: DataFrame) -> DataFrame:
    """Per month and factor: Spearman rank correlation of the factor with the next-month return.

    Ranks are taken across the month's symbols with ties at their average rank;
    rows missing the factor or the label are left out; NULL when either rank
    column is constant in the month. Windows are partitioned
    by (month, factor), whose size is bounded by the number of symbols.
    """
    stack = ", ".join(f"'{c}', {c}" for c in IC_FACTORS)
    text = f"""
    WITH l AS (SELECT trade_date, ts_code, predict_value AS y, stack({len(IC_FACTORS)}, {stack}) AS (factor, x)
               FROM {{src}}),
    v AS (SELECT * FROM l WHERE x IS NOT NULL AND y IS NOT NULL),
    r AS (SELECT trade_date, factor,
                 rank() OVER (PARTITION BY trade_date, factor ORDER BY x)
                   + (count(1) OVER (PARTITION BY trade_date, factor, x) - 1) / 2.0 AS rx,
                 rank() OVER (PARTITION BY trade_date, factor ORDER BY y)
                   + (count(1) OVER (PARTITION BY trade_date, factor, y) - 1) / 2.0 AS ry
          FROM v)
    SELECT trade_date, factor, count(1) AS n,
           CASE WHEN stddev_pop(rx) > 0 AND stddev_pop(ry) > 0
                THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS ic
    FROM r GROUP BY trade_date, factor"""
    return panel.sparkSession.sql(text, src=panel)


def factor_ic_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly rank information coefficient of every factor against the next-month return."""
    tune(spark)
    return factor_ic_of(_panel(spark, input_dir))


FACTOR_IC_REPORT_SQL = (
    f"WITH fp AS ({_FP}), l AS (UNPIVOT (SELECT trade_date, ts_code, predict_value AS y, {', '.join(IC_FACTORS)} "
    f"FROM fp) ON {', '.join(IC_FACTORS)} INTO NAME factor VALUE x), "
    "v AS (SELECT * FROM l WHERE x IS NOT NULL AND y IS NOT NULL), "
    "r AS (SELECT trade_date, factor, "
    "rank() OVER (PARTITION BY trade_date, factor ORDER BY x) + (count(*) OVER (PARTITION BY trade_date, factor, x) - 1) / 2.0 AS rx, "
    "rank() OVER (PARTITION BY trade_date, factor ORDER BY y) + (count(*) OVER (PARTITION BY trade_date, factor, y) - 1) / 2.0 AS ry "
    "FROM v) "
    "SELECT trade_date, factor, count(*) AS n, CASE WHEN stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 "
    "THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS ic FROM r GROUP BY trade_date, factor")


MONTH_END_CALENDAR_SQL = f"""
SELECT m, month_end, (SELECT max(trade_date) FROM ({ingest_sql.CURATED_QUOTES_SQL}) q WHERE trade_date <= month_end) AS last_trade_date
FROM (SELECT CAST(i AS INTEGER) AS m, last_day(date_trunc('month', DATE '{FIRST_CUT}') + to_months(CAST(i AS INTEGER))) AS month_end
      FROM range(0, {N_FOLDS + 1}) t(i)) c"""

FACTOR_QUANTILE_RETURNS_SQL = f"""
WITH p AS ({factors.FACTOR_PANEL_SQL}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS factor, trade_date, {c} AS value, {LABEL} AS y FROM p" for c in SCALED_FACTORS)}),
k AS (SELECT * FROM l WHERE value IS NOT NULL AND y IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY factor, trade_date ORDER BY value) - 1 AS lower,
             count(*) OVER (PARTITION BY factor, trade_date) AS n FROM k)
SELECT factor, trade_date, CAST(1 + (5 * lower) // n AS INTEGER) AS quantile, count(*) AS n_symbols, avg(y) AS mean_return
FROM r WHERE n >= 5 GROUP BY ALL"""
