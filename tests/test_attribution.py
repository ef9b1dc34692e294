"""Attribution, settings, blocked trades and the index, against the backtest they explain."""

import datetime as dt
from collections import defaultdict

import pytest

from alphapanel.operators.portfolio import INITIAL_CASH
from alphapanel.plans import attribution, backtest


@pytest.fixture(scope="module")
def report(spark, sf001):
    return {r.portfolio_id: r for r in backtest.backtest_report(spark, sf001).collect()}


def test_profits_less_costs_add_up_to_the_gain(spark, sf001, report):
    gain, cost = defaultdict(float), defaultdict(float)
    rows = attribution.profit_by_name(spark, sf001).collect()
    assert len({(r.portfolio_id, r.ts_code) for r in rows}) == len(rows) > 0
    for r in rows:
        gain[r.portfolio_id] += r.profit - r.cost
        cost[r.portfolio_id] += r.cost
        assert 0 < r.days_held <= report[r.portfolio_id].n_days
    paid = defaultdict(float)
    for r in backtest.trade_costs(spark, sf001).collect():
        paid[r.portfolio_id] += r.cost
    for name, row in report.items():
        assert gain[name] == pytest.approx(row.final_value - INITIAL_CASH, abs=0.01)
        assert cost[name] == pytest.approx(paid[name])


def test_profit_of_a_name_sold_and_bought_again(spark):
    # Made-up trades: 10 shares bought at 10, sold at 12, bought again at 11, last close 13.
    day = lambda n: dt.date(2022, 1, n)
    trades = [("p", 1, day(3), "A", 10.0, False, 0.0, 100.0), ("p", 2, day(5), "A", 12.0, False, 120.0, 0.0),
              ("p", 2, day(5), "B", 5.0, False, 0.0, 50.0), ("p", 3, day(6), "A", 11.0, False, 0.0, 110.0),
              ("p", 3, day(6), "B", 6.0, False, 60.0, 60.0)]
    ledger = spark.createDataFrame(trades, "portfolio_id string, k int, exec_date date, ts_code string, open double, "
                                           "is_filled boolean, value_before double, value_after double")
    bars = spark.createDataFrame([("A", day(7), 13.0), ("B", day(7), 7.0)], "ts_code string, trade_date date, close double")
    days = spark.createDataFrame([(day(n),) for n in range(3, 8)], "trade_date date")
    got = {r.ts_code: (r.profit, r.cost, r.days_held) for r in attribution.profit_by_name_of(ledger, bars, days, 0.1).collect()}
    assert got == {"A": (pytest.approx(40.0), pytest.approx(33.0), 4), "B": (pytest.approx(20.0), pytest.approx(5.0), 3)}


def test_blocked_trades(spark):
    day = dt.date(2022, 1, 3)  # made-up trades at made-up limits
    rows = [("A", 11.0, False, 0.0, 5.0), ("B", 11.0, False, 5.0, 0.0), ("C", 9.0, False, 5.0, 2.0), ("D", 10.0, True, 0.0, 5.0),
            ("E", 11.0, False, 5.0, 5.0 + 1e-15), ("F", 11.0, False, 0.0, 5.0), ("G", 10.0, False, 0.0, 5.0)]
    ledger = spark.createDataFrame([("p", 1, day, *r) for r in rows], "portfolio_id string, k int, exec_date date, ts_code string, "
                                   "open double, is_filled boolean, value_before double, value_after double")
    limits = spark.createDataFrame([(c, day, 11.0, 9.0) for c in "ABCDEG"], "ts_code string, trade_date date, up_limit double, "
                                                                            "down_limit double")
    got = {r.ts_code: (r.side, r.reason, r.traded_value) for r in attribution.blocked_trades_of(ledger, limits).collect()}
    assert got == {"A": ("buy", "limit_up", 5.0), "C": ("sell", "limit_down", 3.0), "D": ("buy", "no_quote", 5.0)}


def test_blocked_trades_run_on_the_backtest(spark, sf001):
    rows = attribution.blocked_trades(spark, sf001).collect()
    assert {r.reason for r in rows} <= {"no_quote", "limit_up", "limit_down"}


def test_sweep_holds_the_default_backtest(spark, sf001, report):
    rows = attribution.backtest_settings_sweep(spark, sf001).collect()
    assert len(rows) == 12 * len(report)
    for r in rows:
        own = report[r.portfolio_id]
        if (r.cost_rate, r.invested) == (0.0004, 0.95):
            for column in ("final_value", "rnorm", "max_drawdown", "sharpe_daily"):
                assert r[column] == pytest.approx(own[column], rel=1e-9)
        assert (r.total_cost == 0) == (r.cost_rate == 0 or own.n_rebalances == 0)


def test_index_follows_whole_snapshots(spark):
    # Made-up index: B leaves in February, so March counts A alone.
    day = dt.date
    months = spark.createDataFrame([(day(2022, 2, 1), day(2022, 2, 28), day(2022, 1, 31)), (day(2022, 3, 1), day(2022, 3, 31), day(2022, 2, 28)),
                                    (day(2021, 1, 1), day(2022, 1, 31), day(2022, 1, 31))], "month date, last_day date, previous_day date")
    members = spark.createDataFrame([("A", day(2022, 1, 31), 1.0), ("B", day(2022, 1, 31), 3.0), ("C", day(2022, 1, 31), None),
                                     ("A", day(2022, 2, 28), 2.0), ("B", day(2022, 3, 1), 5.0)], "ts_code string, trade_date date, weight double")
    closes = {"A": (10.0, 11.0, 22.0), "B": (10.0, 9.0, 90.0), "C": (10.0, 99.0, 99.0)}
    bars = spark.createDataFrame([(c, d, p) for c, prices in closes.items() for d, p in zip(
        (day(2022, 1, 31), day(2022, 2, 28), day(2022, 3, 31)), prices)], "ts_code string, trade_date date, close double")
    got = {r.month: r.index_return for r in attribution.index_returns_of(months, members, bars).collect()}
    assert got == {day(2022, 2, 1): pytest.approx((0.1 - 3 * 0.1) / 4), day(2022, 3, 1): pytest.approx(1.0)}


def test_index_relative_report(spark, sf001, report):
    rows = {r.portfolio_id: r for r in attribution.index_relative_report(spark, sf001).collect()}
    assert rows.keys() == report.keys()
    assert all(0 <= r.months_ahead <= r.n_months <= 31 and r.tracking_error >= 0 for r in rows.values())
