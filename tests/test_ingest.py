import pytest
from pyspark.sql import functions as F

from alphapanel.plans import ingest
from tests.support import assert_matches_sql

CASES = [
    (ingest.ingest_daily_quotes, ingest.CURATED_QUOTES_SQL, ["ts_code", "trade_date"]),
    (ingest.ingest_daily_basic, ingest.CURATED_DAILY_BASIC_SQL, ["ts_code", "trade_date"]),
    (ingest.ingest_price_limits, ingest.CURATED_PRICE_LIMITS_SQL, ["ts_code", "trade_date"]),
    (ingest.ingest_adj_factors, ingest.CURATED_ADJ_FACTORS_SQL, ["ts_code", "trade_date"]),
    (ingest.ingest_money_flows, ingest.CURATED_MONEY_FLOWS_SQL, ["ts_code", "trade_date"]),
    (ingest.ingest_fin_indicators, ingest.FIN_INDICATOR_VERSIONS_SQL, ["seq"]),
    (ingest.ingest_income_statements, ingest.INCOME_STATEMENT_VERSIONS_SQL, ["seq"]),
    (ingest.ingest_balance_sheets, ingest.BALANCE_SHEET_VERSIONS_SQL, ["seq"]),
    (ingest.ingest_cash_flows, ingest.CASH_FLOW_VERSIONS_SQL, ["seq"]),
    (ingest.ingest_index_members, ingest.CURATED_INDEX_MEMBERS_SQL, ["index_code", "ts_code", "trade_date"]),
    (ingest.ingest_suspensions, ingest.CURATED_SUSPENSIONS_SQL,
     ["ts_code", "trade_date", "suspend_type", "suspend_timing", "suspend_reason"]),
    (ingest.ingest_target_weights, ingest.CURATED_TARGET_WEIGHTS_SQL, ["portfolio_id", "trade_date", "ts_code"]),
    (ingest.build_universe, ingest.UNIVERSE_SQL, ["ts_code"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_ingest_matches_reference_sql(spark, request, scale, job, sql, key):
    input_dir = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, input_dir), sql, input_dir, key)


def test_quote_dedup_rules(spark):
    # Made-up deliveries of one key: a late revision and a tie on loaded_at.
    rows = [
        (" abc.xh", "20200102", 1.0, 2.0, 1.0, 10.0, None, None, None, 5.0, None, "2020-01-02 18:00:00", 1),
        ("ABC.XH", "20200102", 1.0, 2.5, 1.0, 11.0, None, None, None, None, None, "2020-01-09 18:00:00", 7),
        ("abc.XH", "20200102", None, 2.0, 1.0, 12.0, None, None, None, 6.0, None, "2020-01-09 18:00:00", 7),
        ("ABC.XH", "20200230", 1.0, 2.0, 1.0, 10.0, None, None, None, 5.0, None, "2020-01-02 18:00:00", 1),
        ("ABC.XH", "20200103", 1.0, 1.0, 2.0, 10.0, None, None, None, 5.0, None, "2020-01-03 18:00:00", 1),
        ("ABC.XH", "20200106", 1.0, 2.0, 1.0, float("nan"), None, None, None, 5.0, None, "2020-01-06 18:00:00", 1),
    ]
    schema = ("ts_code string, trade_date string, open double, high double, low double, close double, "
              "pre_close double, change double, pct_chg double, vol double, amount double, "
              "loaded_at string, batch_id long")
    raw = spark.createDataFrame(rows, schema).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    cur = ingest.curated_quotes(raw).collect()
    assert len(cur) == 1
    r = cur[0]
    assert (r.ts_code, str(r.trade_date), r.open, r.high, r.close, r.vol, r.batch_id) == \
        ("ABC.XH", "2020-01-02", 1.0, 2.5, 12.0, 6.0, 7)
    bad = {tuple(b.reasons) for b in ingest.quote_quarantine(raw).collect()}
    assert bad == {("bad_date",), ("high_below_low",), ("null_close",)}
