"""Data-quality and coverage reports over the raw and curated feeds.

* ``quote_quality_report``: per load batch, delivered rows and each kind of bad
  or suspicious row, to monitor the daily feed.
* ``data_coverage_report``: per symbol and input table, first and last date and
  the number of dates, showing where the panel join will drop months.
* ``restatement_audit``: statement periods delivered in more than one version.
* ``suspension_days_monthly``: market days without a quote while listed, and
  suspension and resumption events, per symbol and month.
* ``feed_repair_plan``: ranges of trading dates that a daily feed lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphapanel.functions import expressions as X
from alphapanel.operators.resample import spine_sql
from alphapanel.plans import ingest
from alphapanel.plans.backtest import trading_calendar_of
from alphapanel.plans.inputs import CuratedInputs
from alphapanel.plans.sqltext import compact_date
from alphapanel.session import tune
from alphapanel.sources.raw import RAW_SCHEMAS, read_raw

DAILY_TABLES = ["daily_quotes", "daily_basic", "price_limits", "adj_factors", "money_flows"]
STATEMENT_TABLES = ["fin_indicators", "income_statements", "balance_sheets", "cash_flows"]
RAW_QUOTE_COLUMNS = [f.name for f in RAW_SCHEMAS["daily_quotes"].fields]


def quote_quality_of(raw: DataFrame) -> DataFrame:
    """Per batch: rows, bad dates, null closes, high below low, exact repeats and late rows."""
    d = X.compact_date("trade_date")
    cols = ", ".join(RAW_QUOTE_COLUMNS)
    text = f"""
    WITH r AS (SELECT *, {d} AS _d FROM {{src}}),
    counts AS (SELECT batch_id, count(1) AS rows,
                      count_if(_d IS NULL) AS bad_date,
                      count_if(close IS NULL OR isnan(close)) AS null_close,
                      count_if(high IS NOT NULL AND low IS NOT NULL AND high < low) AS high_below_low,
                      count_if(_d IS NOT NULL AND to_date(loaded_at) > date_add(_d, 1)) AS late
               FROM r GROUP BY batch_id),
    distinct_rows AS (SELECT batch_id, count(1) AS n FROM (SELECT DISTINCT {cols} FROM {{src}}) GROUP BY batch_id)
    SELECT c.batch_id, c.rows, c.bad_date, c.null_close, c.high_below_low, c.rows - d.n AS repeats, c.late
    FROM counts c JOIN distinct_rows d ON c.batch_id = d.batch_id"""
    return raw.sparkSession.sql(text, src=raw)


def quote_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivered rows and bad or suspicious rows of each quote load batch."""
    tune(spark)
    return quote_quality_of(read_raw(spark, input_dir, "daily_quotes"))


def data_coverage_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table_name, ts_code): first and last date and number of distinct dates."""
    parts = []
    for name in tables:
        date = "end_date" if name in STATEMENT_TABLES else "trade_date"
        parts.append(f"SELECT '{name}' AS table_name, ts_code, min({date}) AS first_date, max({date}) AS last_date, "
                     f"count(DISTINCT {date}) AS n_dates FROM {{{name}}} GROUP BY ts_code")
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(" UNION ALL ".join(parts), **tables)


def data_coverage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Date coverage of every curated input table per symbol."""
    tune(spark)
    inputs = CuratedInputs(spark, input_dir)
    return data_coverage_of({t: inputs.table(t) for t in DAILY_TABLES + STATEMENT_TABLES})


def restatement_audit_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Statement periods with at least two delivered versions."""
    parts = [f"SELECT '{name}' AS table_name, ts_code, end_date, count(DISTINCT seq) AS versions, "
             f"count_if(update_flag = '1') AS restated, min(ann_date) AS first_ann_date, "
             f"max(ann_date) AS last_ann_date FROM {{{name}}} GROUP BY ts_code, end_date "
             f"HAVING count(DISTINCT seq) >= 2" for name in tables]
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(" UNION ALL ".join(parts), **tables)


def restatement_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Statement periods delivered in more than one version, per table and symbol."""
    tune(spark)
    inputs = CuratedInputs(spark, input_dir)
    return restatement_audit_of({t: inputs.table(t) for t in STATEMENT_TABLES})


def suspension_days_of(quotes: DataFrame, suspensions: DataFrame) -> DataFrame:
    """Per symbol and month of its quote span: market, quoted and missing days; suspension events."""
    spark = quotes.sparkSession
    calendar = trading_calendar_of(quotes)
    text = f"""
    WITH q AS (SELECT /*+ REPARTITION(ts_code) */ ts_code, trade_date FROM {{q}}),
    b AS (SELECT ts_code, min(trade_date) AS _f, max(trade_date) AS _l FROM q GROUP BY ts_code),
    s AS ({spine_sql('b', 'ts_code', '_f', '_l')}),
    md AS (SELECT /*+ BROADCAST(c) */ b.ts_code, last_day(c.trade_date) AS month_end, count(1) AS market_days
           FROM b JOIN {{c}} c ON c.trade_date BETWEEN b._f AND b._l GROUP BY b.ts_code, last_day(c.trade_date)),
    qd AS (SELECT ts_code, last_day(trade_date) AS month_end, count(1) AS quoted_days FROM q
           GROUP BY ts_code, last_day(trade_date)),
    ev AS (SELECT ts_code, last_day(trade_date) AS month_end,
                  count(DISTINCT CASE WHEN suspend_type = 'S' AND suspend_timing IS NULL THEN trade_date END) AS sus,
                  count(DISTINCT CASE WHEN suspend_type = 'R' THEN trade_date END) AS res
           FROM {{e}} GROUP BY ts_code, last_day(trade_date))
    SELECT s.ts_code, s.month_end, CAST(coalesce(md.market_days, 0) AS INT) AS market_days,
           CAST(coalesce(qd.quoted_days, 0) AS INT) AS quoted_days,
           CAST(coalesce(md.market_days, 0) - coalesce(qd.quoted_days, 0) AS INT) AS missing_days,
           CAST(coalesce(ev.sus, 0) AS INT) AS suspend_events, CAST(coalesce(ev.res, 0) AS INT) AS resume_events
    FROM s LEFT JOIN md ON md.ts_code = s.ts_code AND md.month_end = s.month_end
    LEFT JOIN qd ON qd.ts_code = s.ts_code AND qd.month_end = s.month_end
    LEFT JOIN ev ON ev.ts_code = s.ts_code AND ev.month_end = s.month_end"""
    return spark.sql(text, q=quotes, c=calendar, e=suspensions)


def suspension_days_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suspended days and suspension events per symbol and month."""
    tune(spark)
    inputs = CuratedInputs(spark, input_dir)
    return suspension_days_of(inputs.table("daily_quotes"), inputs.table("suspensions"))


# Feeds whose rows prove that a symbol traded on a day.
PROOFS_OF_TRADING = ["daily_quotes", "daily_basic", "money_flows"]


def missing_ranges_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed and symbol, each run of the symbol's own trading dates on which the feed has no row."""
    spark = next(iter(tables.values())).sparkSession
    rows = " UNION ALL ".join(f"SELECT ts_code, trade_date, '{t}' AS feed FROM {{{t}}}" for t in tables)
    proofs, names = (", ".join(f"'{t}'" for t in some) for some in (PROOFS_OF_TRADING, tables))
    text = f"""
    WITH d AS (SELECT ts_code, trade_date, collect_set(feed) AS held FROM ({rows}) GROUP BY ts_code, trade_date),
    t AS (SELECT *, row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) AS place FROM d
          WHERE arrays_overlap(held, array({proofs}))),
    m AS (SELECT ts_code, trade_date, place, explode(array_except(array({names}), held)) AS table_name FROM t),
    g AS (SELECT *, place - row_number() OVER (PARTITION BY ts_code, table_name ORDER BY place) AS run FROM m)
    SELECT table_name, ts_code, min(trade_date) AS first_date, max(trade_date) AS last_date, CAST(count(1) AS INT) AS n_days
    FROM g GROUP BY table_name, ts_code, run"""
    return spark.sql(text, **tables)


def feed_repair_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """What to deliver again: ranges of trading dates that a daily feed lacks although the symbol traded."""
    tune(spark)
    inputs = CuratedInputs(spark, input_dir)
    return missing_ranges_of({t: inputs.table(t) for t in DAILY_TABLES})


# ---------------------------------------------------------------- reference SQL

QUOTE_QUALITY_REPORT_SQL = (
    f"WITH r AS (SELECT *, {compact_date('trade_date')} AS _d FROM daily_quotes), "
    "c AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE _d IS NULL) AS bad_date, "
    "count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS null_close, "
    "count(*) FILTER (WHERE high IS NOT NULL AND low IS NOT NULL AND high < low) AS high_below_low, "
    "count(*) FILTER (WHERE _d IS NOT NULL AND CAST(loaded_at AS DATE) > _d + INTERVAL 1 DAY) AS late "
    "FROM r GROUP BY batch_id), "
    f"d AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT {', '.join(RAW_QUOTE_COLUMNS)} FROM daily_quotes) x "
    "GROUP BY batch_id) "
    "SELECT c.batch_id, c.rows, c.bad_date, c.null_close, c.high_below_low, c.rows - d.n AS repeats, c.late "
    "FROM c JOIN d USING (batch_id)")

_CURATED_SQL = {
    "daily_quotes": ingest.CURATED_QUOTES_SQL, "daily_basic": ingest.CURATED_DAILY_BASIC_SQL,
    "price_limits": ingest.CURATED_PRICE_LIMITS_SQL, "adj_factors": ingest.CURATED_ADJ_FACTORS_SQL,
    "money_flows": ingest.CURATED_MONEY_FLOWS_SQL, "fin_indicators": ingest.FIN_INDICATOR_VERSIONS_SQL,
    "income_statements": ingest.INCOME_STATEMENT_VERSIONS_SQL, "balance_sheets": ingest.BALANCE_SHEET_VERSIONS_SQL,
    "cash_flows": ingest.CASH_FLOW_VERSIONS_SQL,
}

DATA_COVERAGE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ts_code, min({d}) AS first_date, max({d}) AS last_date, "
    f"count(DISTINCT {d}) AS n_dates FROM ({sql}) x GROUP BY ts_code"
    for t, sql in _CURATED_SQL.items() for d in ["end_date" if t in STATEMENT_TABLES else "trade_date"])

RESTATEMENT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ts_code, end_date, count(DISTINCT seq) AS versions, "
    f"count(*) FILTER (WHERE update_flag = '1') AS restated, min(ann_date) AS first_ann_date, "
    f"max(ann_date) AS last_ann_date FROM ({_CURATED_SQL[t]}) x GROUP BY ts_code, end_date "
    f"HAVING count(DISTINCT seq) >= 2" for t in STATEMENT_TABLES)

SUSPENSION_DAYS_MONTHLY_SQL = (
    f"WITH q AS ({ingest.CURATED_QUOTES_SQL}), cal AS (SELECT DISTINCT trade_date FROM q), "
    f"e AS ({ingest.CURATED_SUSPENSIONS_SQL}), "
    "b AS (SELECT ts_code, min(trade_date) AS f, max(trade_date) AS l FROM q GROUP BY ts_code), "
    "s AS (SELECT ts_code, CAST(last_day(m) AS DATE) AS month_end, f, l FROM (SELECT ts_code, f, l, "
    "unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH)) AS m FROM b)) "
    "SELECT s.ts_code, s.month_end, "
    "CAST((SELECT count(*) FROM cal WHERE last_day(cal.trade_date) = s.month_end AND cal.trade_date BETWEEN s.f AND s.l) AS INTEGER) AS market_days, "
    "CAST((SELECT count(*) FROM q WHERE q.ts_code = s.ts_code AND last_day(q.trade_date) = s.month_end) AS INTEGER) AS quoted_days, "
    "CAST((SELECT count(*) FROM cal WHERE last_day(cal.trade_date) = s.month_end AND cal.trade_date BETWEEN s.f AND s.l) "
    "- (SELECT count(*) FROM q WHERE q.ts_code = s.ts_code AND last_day(q.trade_date) = s.month_end) AS INTEGER) AS missing_days, "
    "CAST((SELECT count(DISTINCT trade_date) FROM e WHERE e.ts_code = s.ts_code AND last_day(e.trade_date) = s.month_end "
    "AND e.suspend_type = 'S' AND e.suspend_timing IS NULL) AS INTEGER) AS suspend_events, "
    "CAST((SELECT count(DISTINCT trade_date) FROM e WHERE e.ts_code = s.ts_code AND last_day(e.trade_date) = s.month_end "
    "AND e.suspend_type = 'R') AS INTEGER) AS resume_events FROM s")

FEED_REPAIR_PLAN_SQL = f"""
WITH h AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, ts_code, trade_date FROM ({_CURATED_SQL[t]}) x" for t in DAILY_TABLES)}),
t AS (SELECT ts_code, trade_date, row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) AS place
      FROM (SELECT DISTINCT ts_code, trade_date FROM h WHERE table_name IN ('daily_quotes', 'daily_basic', 'money_flows')) u),
n AS (SELECT DISTINCT n.table_name, t.* FROM t, (SELECT unnest({DAILY_TABLES!r}) AS table_name) n
      ANTI JOIN h ON h.table_name = n.table_name AND h.ts_code = t.ts_code AND h.trade_date = t.trade_date),
g AS (SELECT *, place - row_number() OVER (PARTITION BY table_name, ts_code ORDER BY place) AS run FROM n)
SELECT table_name, ts_code, min(trade_date) AS first_date, max(trade_date) AS last_date, CAST(count(*) AS INTEGER) AS n_days
FROM g GROUP BY table_name, ts_code, run"""
