"""Small hand-computed cases for the operators, on rows built here."""

import datetime as dt
import math

from alphapanel.operators.resample import resample_monthly
from alphapanel.plans import factors
from alphapanel.plans.backtest import rebalance_changes_of
from alphapanel.plans.modelling import trim_warmup_of

D = dt.date


def test_last_non_null_per_column_and_gap_months(spark):
    df = spark.createDataFrame([("s", D(2020, 1, 30), 1.0, 5.0), ("s", D(2020, 1, 31), 2.0, None),
                                ("s", D(2020, 3, 2), 3.0, 6.0)], "ts_code string, d date, a double, b double")
    got = [(r.month_end, r.a, r.b) for r in resample_monthly(df, "ts_code", "d", ["a", "b"]).orderBy("month_end").collect()]
    assert got == [(D(2020, 1, 31), 2.0, 5.0), (D(2020, 2, 29), 2.0, 5.0), (D(2020, 3, 31), 3.0, 6.0)]


def test_statement_extension_two_months(spark):
    df = spark.createDataFrame([("s", D(2020, 3, 31), 1, 1.0), ("s", D(2020, 6, 30), 2, 2.0)],
                               "ts_code string, end_date date, seq long, x double")
    out = resample_monthly(df, "ts_code", "end_date", ["x"], order=["end_date", "seq"], extend_months=2)
    got = [(r.month_end.month, r.x) for r in out.orderBy("month_end").collect()]
    assert got == [(3, 1.0), (4, 1.0), (5, 1.0), (6, 2.0), (7, 2.0), (8, 2.0)]


def _series(spark, closes, code="s"):
    rows = [(code, D(2000 + i // 12, i % 12 + 1, 1), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ts_code string, month_end date, close double")


def test_moving_average_flags_and_returns(spark):
    out = spark.sql(f"SELECT * FROM ({factors.technicals_sql()})", src=_series(spark, [1, 2, 3, 4])).orderBy("month_end").collect()
    assert [r.ma3 for r in out] == [None, None, 2.0, 3.0]
    assert [r.ma3_cross_ma9 for r in out] == [0, 0, 0, 0]
    labels = factors.label_exprs()
    lab = spark.sql(f"SELECT {labels['predict_value']} AS f, {labels['shift_predict_value']} AS t FROM {{src}} "
                    "ORDER BY month_end", src=_series(spark, [100, 110, 99])).collect()
    assert [(r.f, r.t) for r in lab] == [(10.0, None), (-10.0, 10.0), (None, -10.0)]


def test_rsi_warmup_and_extremes(spark):
    def rsi(closes):
        return [r.rsi for r in spark.sql(f"SELECT * FROM ({factors.technicals_sql()})", src=_series(spark, closes))
                .orderBy("month_end").collect()]
    up, down, flat = rsi(range(1, 15)), rsi(range(14, 0, -1)), rsi([5] * 14)
    assert up[:13] == [None] * 13 and up[13] == 100.0
    assert down[13] == 0.0 and flat[13] is None


def test_trim_warmup_counts(spark):
    rows = [(c, D(2000 + i // 12, i % 12 + 1, 28), 1.0) for c, n in (("a", 25), ("b", 26)) for i in range(n)]
    df = spark.createDataFrame(rows, "ts_code string, trade_date date, close double")
    got = {r.ts_code: r.n for r in trim_warmup_of(df).groupBy("ts_code").count().withColumnRenamed("count", "n").collect()}
    assert got == {"b": 1}


def test_value_and_corrected_fallbacks(spark):
    panel = spark.createDataFrame(
        [("s", D(2020, 1, 31), 0.0, None, 200.0, 100.0), ("s", D(2020, 2, 29), 10.0, 1.5, 200.0, 100.0)],
        "ts_code string, month_end date, pe double, current_ratio double, total_cur_assets double, total_cur_liab double")
    ep = factors.value_exprs()["ep"]
    assert [r.ep for r in spark.sql(f"SELECT {ep} AS ep FROM {{src}} ORDER BY month_end", src=panel).collect()] == [None, 0.1]
    plain = factors.fundamental_exprs()["current_ratio"]
    fixed = factors.fundamental_exprs(corrected=True)["current_ratio"]
    rows = spark.sql(f"SELECT {plain} AS a, {fixed} AS b FROM {{src}}", src=panel).collect()
    assert {(r.a, r.b) for r in rows} == {(0.5, 2.0)}


def test_rebalance_changes(spark):
    w = spark.createDataFrame([("p", D(2021, 1, 29), "A", 0.5), ("p", D(2021, 1, 29), "B", 0.5),
                               ("p", D(2021, 2, 26), "B", 0.5), ("p", D(2021, 2, 26), "C", 0.5)],
                              "portfolio_id string, trade_date date, ts_code string, weight double")
    got = {(r.trade_date.month, r.ts_code, r.status) for r in rebalance_changes_of(w).collect()}
    assert got == {(1, "A", "enter"), (1, "B", "enter"), (2, "A", "exit"), (2, "B", "keep"), (2, "C", "enter")}


def test_point_in_time_restatement_applies_from_announcement(spark):
    from alphapanel.plans.monthly import point_in_time_of

    # Made-up versions: the March quarter reported in April, restated in June.
    versions = spark.createDataFrame(
        [(1, "s", D(2020, 4, 20), D(2020, 3, 31), 5.0), (2, "s", D(2020, 6, 10), D(2020, 3, 31), 7.0)],
        "seq long, ts_code string, ann_date date, end_date date, roe double")
    got = [(r.month_end.month, r.roe) for r in point_in_time_of(versions, ["roe"]).orderBy("month_end").collect()]
    assert got == [(4, 5.0), (5, 5.0), (6, 7.0), (7, 7.0), (8, 7.0)]


def test_suspension_events_keep_text_and_quarantine_bad_types(spark):
    from alphapanel.plans import ingest

    # Made-up events, including free text with padding, mixed case and non-ASCII characters.
    raw = spark.createDataFrame(
        [(" abc.xh", "20200102", None, "s", "  Major Asset Restructuring ✓ "),
         ("ABC.XH", "20200102", None, "S", "  Major Asset Restructuring ✓ "),
         ("ABC.XH", "20200103", "10:30-11:00", " r", None),
         ("ABC.XH", "20200104", None, "X", "unknown"),
         ("ABC.XH", "2020-01-05", None, "S", None)],
        "ts_code string, trade_date string, suspend_timing string, suspend_type string, suspend_reason string")
    got = sorted((r.ts_code, str(r.trade_date), r.suspend_timing, r.suspend_type, r.suspend_reason)
                 for r in ingest.curated_suspensions(raw).collect())
    assert got == [("ABC.XH", "2020-01-02", None, "S", "  Major Asset Restructuring ✓ "),
                   ("ABC.XH", "2020-01-03", "10:30-11:00", "R", None)]
    _, bad = ingest.split_valid(ingest.validate_suspensions(raw))
    assert sorted(tuple(r.reasons) for r in bad.collect()) == [("bad_date",), ("bad_type",)]


def test_target_weights_landing_rules(spark):
    from alphapanel.plans import ingest

    raw = spark.createDataFrame(
        [("P1", D(2021, 1, 31), " a.xh", 0.2), ("P1", D(2021, 1, 31), "A.XH", 0.3), ("p1", D(2021, 1, 31), "A.XH", 0.1),
         ("P1", D(2021, 1, 31), "B.XH", 0.0), ("P1", D(2021, 1, 31), "C.XH", None),
         ("P1", D(2021, 1, 31), "D.XH", float("nan"))],
        "portfolio_id string, trade_date date, ts_code string, weight double")
    got = sorted((r.portfolio_id, r.ts_code, r.weight) for r in ingest.curated_target_weights(raw).collect())
    assert got == [("P1", "A.XH", 0.3), ("P1", "B.XH", 0.0), ("p1", "A.XH", 0.1)]
