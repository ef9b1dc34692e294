import datetime as dt
import math

import pytest

from alphapanel.operators import metrics
from alphapanel.operators.portfolio import daily_values, rebalance_positions, solve_rebalances
from alphapanel.plans.backtest import entry_prices_of
from alphapanel.sources.store import TableStore, session_root


# Made-up market: three trading names and one never quoted, ten market days.
DAYS = [dt.date(2021, 2, d) for d in (1, 2, 3, 4, 5, 8, 9, 10, 11, 12)]
OPEN = {
    "A": [10, 11, 12, 11, 13, 14, 13, 15, 16, 15],
    "B": [20, 19, None, None, 21, 22, 23, 22, 21, 24],   # suspended on two days
    "C": [None, None, None, 5, 6, 5, 7, 6, 8, 9],        # listed on the fourth day
}
CLOSE = {k: [None if v is None else v + 0.5 for v in vals] for k, vals in OPEN.items()}
WEIGHTS = [  # (portfolio, signal date, name, weight)
    ("p1", dt.date(2021, 1, 29), "A", 0.6), ("p1", dt.date(2021, 1, 29), "B", 0.4),
    ("p1", dt.date(2021, 2, 3), "A", 0.3), ("p1", dt.date(2021, 2, 3), "C", 0.7),
    ("p1", dt.date(2021, 2, 8), "B", 0.5), ("p1", dt.date(2021, 2, 8), "Z", 0.5),
    ("p2", dt.date(2021, 2, 2), "C", 1.0), ("p2", dt.date(2021, 2, 5), "A", 1.0),
]


def _aligned_rows():
    rows = []
    for name in OPEN:
        last_o = last_c = None
        for i, d in enumerate(DAYS):
            filled = OPEN[name][i] is None
            last_o = OPEN[name][i] if OPEN[name][i] is not None else last_o
            last_c = CLOSE[name][i] if CLOSE[name][i] is not None else last_c
            rows.append((name, d, None if last_o is None else float(last_o),
                         None if last_c is None else float(last_c), filled))
    return rows


def simulate():
    """Day-by-day replay of the valuation rules with plain Python."""
    aligned = {(n, d): (o, c) for n, d, o, c, _ in _aligned_rows()}
    out = {}
    for pid in sorted({w[0] for w in WEIGHTS}):
        plan = {}
        for p, sig, name, w in WEIGHTS:
            if p != pid or w <= 0:
                continue
            exec_day = next((d for d in DAYS if d > sig), None)
            plan.setdefault(exec_day, {}).setdefault(sig, {})[name] = w
        plan = {d: v[max(v)] for d, v in plan.items() if d is not None}
        cash, shares = 1e8, {}
        for d in DAYS:
            if d in plan:
                value = cash + sum(s * aligned[(n, d)][0] for n, s in shares.items())
                new = {}
                for n, w in plan[d].items():
                    entry = aligned.get((n, d), (None, None))[0]
                    if entry is not None:
                        new[n] = 0.95 * w * value / entry
                names = set(new) | set(shares)
                cost = 0.0004 * sum(abs(new.get(n, 0.0) - shares.get(n, 0.0)) * aligned[(n, d)][0] for n in names)
                cash = value - sum(s * aligned[(n, d)][0] for n, s in new.items()) - cost
                shares = new
            out[(pid, d)] = (cash + sum(s * aligned[(n, d)][1] for n, s in shares.items()), cash)
    return out


def test_valuation_matches_day_by_day_replay(spark):
    aligned = spark.createDataFrame(
        [(n, d, o, c, 0, f) for n, d, o, c, f in _aligned_rows()],
        "ts_code string, trade_date date, open double, close double, openinterest int, is_filled boolean")
    days = spark.createDataFrame([(d,) for d in DAYS], "trade_date date")
    weights = spark.createDataFrame(WEIGHTS, "portfolio_id string, trade_date date, ts_code string, weight double")
    store = TableStore(spark, f"{session_root(spark)}/alphapanel-tests/valuation")
    entries = store.write(entry_prices_of(weights, days, aligned), "entries")
    positions, rebalances = rebalance_positions(entries, aligned)
    solved = solve_rebalances(positions, rebalances, store, "solve")
    portfolios = spark.createDataFrame([("p1",), ("p2",)], "portfolio_id string")
    values = daily_values(solved, store.read("solve/positions"), aligned, days, portfolios,
                          DAYS[0].isoformat(), DAYS[-1].isoformat()).collect()
    want = simulate()
    assert len(values) == len(want)
    for r in values:
        v, c = want[(r.portfolio_id, r.trade_date)]
        assert math.isclose(r.value, v, rel_tol=1e-12), (r, v)
        assert math.isclose(r.cash, c, rel_tol=1e-9, abs_tol=1e-6), (r, c)


def test_drawdown_hand_case(spark):
    values = spark.createDataFrame(
        [("p", dt.date(2021, 1, i + 1), v) for i, v in enumerate([100.0, 120.0, 90.0, 108.0])],
        "portfolio_id string, trade_date date, value double")
    r = metrics.drawdowns(values).first()
    assert math.isclose(r.max_drawdown, 25.0) and math.isclose(r.max_moneydown, 30.0)
    assert math.isclose(r.drawdown, 10.0) and math.isclose(r.moneydown, 12.0)
    assert r.dd_len == 2 and r.max_dd_len == 2


def test_summary_metrics_from_annual_returns(spark):
    # Three calendar-year returns and 647 days; the summary metrics follow from them.
    annual = [0.19374336465105024, -0.1839738653204026, -0.04118828045486145]
    final = 1e8 * math.prod(1 + r for r in annual)
    rows = [("p", dt.date(2021, 1, 1) + dt.timedelta(days=i), 1e8) for i in range(646)]
    rows.append(("p", dt.date(2021, 1, 1) + dt.timedelta(days=646), final))
    summary = metrics.return_summary(spark.createDataFrame(rows, "portfolio_id string, trade_date date, value double"),
                                     1e8).first()
    assert summary.n_days == 647
    assert math.isclose(summary.rtot, -0.06827539570559421, rel_tol=1e-12)
    assert math.isclose(summary.ravg, -0.00010552611391900187, rel_tol=1e-12)
    assert math.isclose(summary.rnorm, -0.026242111532058642, rel_tol=1e-9)
    ann = spark.createDataFrame([("p", 2021 + i, r) for i, r in enumerate(annual)],
                                "portfolio_id string, year int, annual_return double")
    daily = spark.createDataFrame([("p", dt.date(2021, 1, 1), 0.01), ("p", dt.date(2021, 1, 2), 0.03)],
                                  "portfolio_id string, trade_date date, daily_return double")
    sharpe = metrics.sharpe_ratios(daily, ann).first()
    assert math.isclose(sharpe.sharpe_annual, -0.1314689410879104, rel_tol=1e-9)
