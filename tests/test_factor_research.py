"""Factor research: quantile groups, drifting profiles, look-ahead-free matrices and panels, feed gaps."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from alphapanel.plans import factors, modelling, reports
from alphapanel.plans.modelling import FACTOR_DOUBLE_COLUMNS, SCALED_COLUMNS
from tests.support import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_month_end_calendar(spark, sf001, odd, scale):
    folder = {"sf0.01": sf001, "odd": odd}[scale]
    assert assert_matches_sql(modelling.month_end_calendar(spark, folder), modelling.MONTH_END_CALENDAR_SQL, folder, ["m"]) == 32


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_factor_quantile_returns(spark, sf001, odd, scale):
    folder = {"sf0.01": sf001, "odd": odd}[scale]
    assert_matches_sql(modelling.factor_quantile_returns(spark, folder), modelling.FACTOR_QUANTILE_RETURNS_SQL, folder,
                       ["factor", "trade_date", "quantile"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_repair_plan(spark, sf001, odd, scale):
    folder = {"sf0.01": sf001, "odd": odd}[scale]
    assert assert_matches_sql(reports.feed_repair_plan(spark, folder), reports.FEED_REPAIR_PLAN_SQL, folder,
                              ["table_name", "ts_code", "first_date"]) > 0


def test_train_scaled_folds_learn_from_train_rows_alone(spark, sf001):
    matrix = modelling.train_scaled_fold_matrix(spark, sf001)
    assert matrix.columns == modelling.FOLD_MATRIX_COLUMNS
    keys = ["fold", "role", "ts_code", "trade_date"]
    assert matrix.select(keys).exceptAll(modelling.fold_model_matrix(spark, sf001).select(keys)).isEmpty()
    train = matrix.where("role = 'train'").groupBy("fold").agg(
        *[F.avg(c).alias(f"m_{c}") for c in SCALED_COLUMNS], *[F.stddev_pop(c).alias(f"s_{c}") for c in SCALED_COLUMNS])
    for row in train.collect():
        for c in SCALED_COLUMNS:
            if row[f"m_{c}"] is not None:
                assert abs(row[f"m_{c}"]) < 1e-8 and (row[f"s_{c}"] == 0 or row[f"s_{c}"] == pytest.approx(1, abs=1e-8))


def test_profiles_over_windows_of_months(spark, sf001):
    panel = factors.factor_panel(spark, sf001).toPandas()
    rows = modelling.rolling_factor_profile(spark, sf001).collect()
    assert len(rows) == len(FACTOR_DOUBLE_COLUMNS) * 3 * panel["trade_date"].nunique()
    month = {d: d.year * 12 + d.month for d in panel["trade_date"].unique()}
    at = panel["trade_date"].map(month)
    worst = 0.0
    for r in rows[::7]:
        last = month[r.trade_date]
        held = panel[r.column][(at <= last) & (at > last - r.months)].dropna().sort_values()
        assert r.n == len(held)
        if not r.n:
            assert r.mean is r.sd is r.min is r.q50 is None
            continue
        assert (r.min, r.max) == (held.iloc[0], held.iloc[-1]) and r.mean == pytest.approx(held.mean(), rel=1e-9, abs=1e-12)
        assert r.sd is None if r.n < 2 else r.sd == pytest.approx(held.std(), rel=1e-7, abs=1e-9)
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert (held == q).any()
            worst = max(worst, (held < q).sum() / r.n - p, (held > q).sum() / r.n - (1 - p))
    assert worst <= 0.02


def test_members_as_of_each_date(spark):
    # Made-up index: B leaves in February and returns in April.
    day = lambda month, n: dt.date(2022, month, n)
    snapshots = {day(1, 28): "AB", day(2, 25): "A", day(4, 29): "AB"}
    members = spark.createDataFrame([("IX0001.XI", c, d) for d, held in snapshots.items() for c in held] + [("IX0002.XI", "B", day(3, 31))],
                                    "index_code string, ts_code string, trade_date date")
    ends = [dt.date(2021, 12, 31), day(1, 31), day(2, 28), day(3, 31), day(4, 30), day(5, 31)]
    panel = spark.createDataFrame([(c, d, 1.0) for c in "ABC" for d in ends], "ts_code string, trade_date date, close double")
    got = sorted((r.ts_code, r.trade_date) for r in factors.members_as_of(panel, members).collect())
    assert got == [("A", d) for d in ends[1:]] + [("B", ends[1]), ("B", ends[4]), ("B", ends[5])]


def test_point_in_time_panel_has_no_look_ahead(spark, sf001, tmp_path):
    """Cutting all tables off at a date leaves the earlier rows as they were, but for the label."""
    cut = "20190630"
    for table in factors.PANEL_INPUTS:
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        date = "ann_date" if "ann_date" in rows.columns else "trade_date"
        rows.where(F.col(date) <= cut).write.parquet(str(tmp_path / f"{table}.parquet"))
    columns = [c for c in factors.FACTOR_PANEL_COLUMNS if c != "predict_value"]
    whole, early = ({(r.ts_code, r.trade_date): r for r in factors.point_in_time_factor_panel(spark, folder).where(
        "trade_date <= '2019-06-30'").select(columns).collect()} for folder in (sf001, str(tmp_path)))
    assert whole.keys() == early.keys() and len(whole) > 100
    for key, row in whole.items():
        for c in columns:
            a, b = row[c], early[key][c]
            assert a == b or isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, c)
