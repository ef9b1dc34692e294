"""Physical-plan properties: pushdown, pruning and map-side combining before shuffles."""

from alphapanel.plans import backtest, ingest
from alphapanel.sources.raw import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(backtest.weights_on_date(spark, sf001))
    assert "PushedFilters: [IsNotNull(trade_date), EqualTo(trade_date,2022-06-30)" in plan


def test_unused_quote_columns_are_not_read(spark, sf001):
    quotes = ingest.curated_quotes(read_raw(spark, sf001, "daily_quotes"))
    plan = _plan(spark.sql("SELECT ts_code, trade_date, close FROM {q}", q=quotes))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "close" in scan and "pct_chg" not in scan and "amount" not in scan


def test_repeated_deliveries_combine_before_the_shuffle(spark, sf001):
    plan = _plan(ingest.curated_quotes(read_raw(spark, sf001, "daily_quotes")))
    partial = plan.find("partial_max")
    exchange = plan.find("Exchange hashpartitioning(ts_code")
    assert partial > exchange > 0  # printed top-down: the partial aggregate sits below the exchange


def test_monthly_quotes_read_the_feed_once(spark, sf001):
    from alphapanel.plans.monthly import monthly_quotes_of

    plan = _plan(monthly_quotes_of(ingest.curated_quotes(read_raw(spark, sf001, "daily_quotes"))))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_factor_families_read_the_written_panel(spark, sf001):
    from alphapanel.plans import factors

    plan = _plan(factors.value_factors(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "daily_quotes" not in plan
