"""The report queries, recomputed in plain Python from the daily values."""

import math
from collections import defaultdict
from statistics import fmean, pstdev

import pytest

from alphapanel.operators.portfolio import COST_RATE, INITIAL_CASH
from alphapanel.plans import backtest


@pytest.fixture(scope="module")
def values(spark, sf001):
    out = defaultdict(list)
    for r in backtest.portfolio_value(spark, sf001).orderBy("trade_date").collect():
        out[r.portfolio_id].append((r.trade_date, r.value))
    assert out
    return out


def _returns(series):
    before = [INITIAL_CASH] + [v for _, v in series]
    return [v / p - 1 for (_, v), p in zip(series, before)]


def _annual(series):
    last, out = INITIAL_CASH, []
    for year, value in {d.year: v for d, v in series}.items():
        out.append((year, value / last - 1))
        last = value
    return out


def test_returns_and_growth(spark, sf001, values):
    rows = defaultdict(list)
    for r in backtest.portfolio_returns(spark, sf001).orderBy("trade_date").collect():
        rows[r.portfolio_id].append(r)
    for name, series in values.items():
        assert [r.daily_return for r in rows[name]] == pytest.approx(_returns(series), abs=1e-12)
        assert [r.growth for r in rows[name]] == pytest.approx([v / INITIAL_CASH for _, v in series])


def test_annual_returns_multiply_to_the_whole(spark, sf001, values):
    rows = {(r.portfolio_id, r.year): r.annual_return for r in backtest.annual_returns(spark, sf001).collect()}
    expected = {(name, year): x for name, series in values.items() for year, x in _annual(series)}
    assert rows == pytest.approx(expected, abs=1e-12)


def test_report_figures(spark, sf001, values):
    rows = {r.portfolio_id: r for r in backtest.backtest_report(spark, sf001).collect()}
    assert rows.keys() == values.keys()
    for name, series in values.items():
        got, returns, peak, worst = rows[name], _returns(series), -math.inf, 0.0
        for _, value in series:
            peak = max(peak, value)
            worst = max(worst, 100 * (peak - value) / peak)
        annual = [x for _, x in _annual(series)]
        assert got.n_days == len(series) and got.final_value == pytest.approx(series[-1][1])
        assert got.rtot == pytest.approx(math.log(series[-1][1] / INITIAL_CASH))
        assert got.max_drawdown == pytest.approx(worst)
        if pstdev(returns):
            assert got.sharpe_daily == pytest.approx(math.sqrt(252) * fmean(returns) / pstdev(returns))
            assert got.sharpe_annual == pytest.approx((fmean(annual) - 0.01) / pstdev(annual))


def test_costs_follow_traded_value(spark, sf001):
    rows = backtest.trade_costs(spark, sf001).collect()
    first = {}
    for r in sorted(rows, key=lambda r: r.exec_date):
        assert r.cost == pytest.approx(COST_RATE * r.traded_value) and 0 <= r.turnover <= 2
        first.setdefault(r.portfolio_id, r)
    # The first rebalance buys out of cash, at most the invested share.
    assert all(r.traded_value <= 0.95 * INITIAL_CASH * (1 + 1e-9) for r in first.values())


def test_settings_take_effect(spark, sf001, values):
    def final(**settings):
        return {r.portfolio_id: r.final_value for r in backtest.backtest_report(spark, sf001, **settings).collect()}

    usual = {name: series[-1][1] for name, series in values.items()}
    assert final(cash=1000.0) == pytest.approx({n: v * 1000 / INITIAL_CASH for n, v in usual.items()})
    assert set(final(invested=0.0).values()) == {INITIAL_CASH}
    free = final(cost_rate=0.0)
    assert all(free[n] >= v for n, v in usual.items()) and free != usual
    assert {r.trade_date.year for r in backtest.portfolio_value(spark, sf001, last="2021-12-31").collect()} == {2021}
