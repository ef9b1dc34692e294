"""Where a portfolio's result comes from: its names, its settings, the index and the market's limits.

All four reports rest on one backtest. ``profit_by_name`` and ``blocked_trades``
read its trades from a ledger of each name's value before and after every
rebalance; ``backtest_settings_sweep`` solves the backtest for all settings at once;
``index_relative_report`` sets its monthly returns against the index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from alphapanel.operators import metrics
from alphapanel.operators.calendar import previous_market_day
from alphapanel.operators.portfolio import daily_values, rebalance_positions, solve_rebalances, trade_ledger
from alphapanel.plans import ingest
from alphapanel.plans.backtest import Backtest, entry_prices_of

COST_RATES = (0.0, 0.0004, 0.001, 0.003)
INVESTED_SHARES = (0.8, 0.95, 1.0)
# Share counts that differ by less than this part of themselves differ by rounding only.
UNCHANGED = 1e-12


def _ledger(backtest: Backtest) -> DataFrame:
    return trade_ledger(backtest.solved(), backtest.positions(), backtest.aligned())


def profit_by_name_of(ledger: DataFrame, aligned: DataFrame, days: DataFrame, cost_rate: float) -> DataFrame:
    """Profit before costs, cost and days held of every name that a portfolio ever held.

    A name's profit is what its sales brought in less what its purchases took, plus
    the value of the shares still held on the last day. All spells of a name add up.
    """
    text = f"""
    WITH d AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n, max(trade_date) OVER () AS last_date,
                      count(1) OVER () AS n_days FROM {{d}}),
    r AS (SELECT r.portfolio_id, r.k, d.n, d.last_date, d.n_days,
                 lead(d.n) OVER (PARTITION BY r.portfolio_id ORDER BY r.k) AS next_n
          FROM (SELECT DISTINCT portfolio_id, k, exec_date FROM {{l}}) r JOIN d ON d.trade_date = r.exec_date)
    SELECT l.portfolio_id, l.ts_code,
           sum(l.value_before - l.value_after
               + CASE WHEN r.next_n IS NULL AND l.value_after > 0 THEN l.value_after / l.open * b.close ELSE 0.0 END) AS profit,
           {cost_rate!r} * sum(abs(l.value_after - l.value_before)) AS cost,
           CAST(sum(CASE WHEN l.value_after > 0 THEN coalesce(r.next_n, r.n_days + 1) - r.n ELSE 0 END) AS INT) AS days_held
    FROM {{l}} l JOIN r ON l.portfolio_id = r.portfolio_id AND l.k = r.k
    LEFT JOIN {{b}} b ON b.ts_code = l.ts_code AND b.trade_date = r.last_date
    GROUP BY l.portfolio_id, l.ts_code"""
    return ledger.sparkSession.sql(text, l=ledger, b=aligned, d=days)


def profit_by_name(spark: SparkSession, input_dir: str, **settings) -> DataFrame:
    """Profit and trading cost of each name in each portfolio, adding up to the portfolio's gain."""
    backtest = Backtest(spark, input_dir, **settings)
    days = spark.sql(f"SELECT trade_date FROM {{d}} WHERE trade_date BETWEEN DATE '{backtest.first}' AND "
                     f"DATE '{backtest.last}'", d=backtest.days())
    return profit_by_name_of(_ledger(backtest), backtest.aligned(), days, backtest.cost_rate)


def blocked_trades_of(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """Trades without a quote that day, and those whose open was at the limit price that stops them."""
    text = f"""
    WITH t AS (SELECT *, CASE WHEN value_after > value_before THEN 'buy' ELSE 'sell' END AS side FROM {{l}}
               WHERE abs(value_after - value_before) > {UNCHANGED!r} * greatest(value_after, value_before)),
    j AS (SELECT t.*, CASE WHEN t.is_filled THEN 'no_quote'
                           WHEN t.side = 'buy' AND t.open >= p.up_limit THEN 'limit_up'
                           WHEN t.side = 'sell' AND t.open <= p.down_limit THEN 'limit_down' END AS reason
          FROM t LEFT JOIN {{p}} p ON p.ts_code = t.ts_code AND p.trade_date = t.exec_date)
    SELECT portfolio_id, exec_date, ts_code, side, reason, abs(value_after - value_before) AS traded_value
    FROM j WHERE reason IS NOT NULL"""
    return ledger.sparkSession.sql(text, l=ledger, p=limits)


def blocked_trades(spark: SparkSession, input_dir: str, **settings) -> DataFrame:
    """Trades that the backtest assumes but the market would have refused."""
    backtest = Backtest(spark, input_dir, **settings)
    return blocked_trades_of(_ledger(backtest), backtest.inputs.table("price_limits"))


def sweep_settings(backtest: Backtest, cost_rates: Sequence[float], invested: Sequence[float]) -> DataFrame:
    """Result of every portfolio under every pair of settings.

    Each pair makes a portfolio of its own, named after the pair and the
    portfolio. All of them share the bars and one solution of the cost recursion.
    """
    spark = backtest.spark
    pairs = ", ".join(f"named_struct('cost_rate', {float(c)!r}D, 'invested', {float(i)!r}D)" for c in cost_rates for i in invested)
    runs = spark.sql(f"SELECT concat_ws('|', s.cost_rate, s.invested, portfolio_id) AS run, portfolio_id, s.cost_rate, s.invested "
                     f"FROM {{p}} LATERAL VIEW explode(array({pairs})) t AS s", p=backtest.portfolios())
    full = entry_prices_of(backtest.target_weights(), backtest.days(), backtest.aligned(), 1.0)
    entries = backtest.store.write(spark.sql(
        "SELECT r.run AS portfolio_id, e.trade_date, e.ts_code, e.exec_date, r.invested * e.target_weight AS target_weight, "
        "e.entry_price FROM {e} e JOIN {r} r ON e.portfolio_id = r.portfolio_id", e=full, r=runs), f"{backtest.name}/sweep/entries")
    positions, rebalances = rebalance_positions(entries, backtest.aligned())
    rebalances = spark.sql("SELECT b.*, r.cost_rate AS rate FROM {b} b JOIN {r} r ON b.portfolio_id = r.run", b=rebalances, r=runs)
    solved = backtest.store.write(solve_rebalances(positions, rebalances, backtest.store, f"{backtest.name}/sweep/solve",
                                                   initial=backtest.cash), f"{backtest.name}/sweep/values_at_rebalance")
    values = backtest.store.write(
        daily_values(solved, backtest.store.read(f"{backtest.name}/sweep/solve/positions"), backtest.aligned(), backtest.days(),
                     spark.sql("SELECT run AS portfolio_id FROM {r}", r=runs), backtest.first, backtest.last, backtest.cash),
        f"{backtest.name}/sweep/daily_values")
    text = """
    SELECT r.portfolio_id, r.cost_rate, r.invested, f.final_value, coalesce(c.total_cost, 0.0) AS total_cost, s.rnorm,
           d.max_drawdown, h.sharpe_daily
    FROM {r} r JOIN {s} s ON s.portfolio_id = r.run JOIN {d} d ON d.portfolio_id = r.run JOIN {h} h ON h.portfolio_id = r.run
    JOIN (SELECT portfolio_id, max_by(value, trade_date) AS final_value FROM {v} GROUP BY portfolio_id) f ON f.portfolio_id = r.run
    LEFT JOIN (SELECT portfolio_id, sum(rate * traded_value) AS total_cost FROM {x} GROUP BY portfolio_id) c
      ON c.portfolio_id = r.run"""
    return spark.sql(text, r=runs, s=metrics.return_summary(values, backtest.cash), d=metrics.drawdowns(values), v=values, x=solved,
                     h=metrics.sharpe_ratios(metrics.daily_returns(values, backtest.cash), metrics.annual_returns(values, backtest.cash)))


def backtest_settings_sweep(spark: SparkSession, input_dir: str, cost_rates: Sequence[float] = COST_RATES,
                            invested: Sequence[float] = INVESTED_SHARES) -> DataFrame:
    """Every portfolio backtested under several trading costs and invested shares."""
    return sweep_settings(Backtest(spark, input_dir), cost_rates, invested)


def index_returns_of(months: DataFrame, members: DataFrame, aligned: DataFrame) -> DataFrame:
    """(month, index_return): weighted mean return of the members known before each month began.

    ``months`` has month (its first day), last_day and previous_day, the last
    market days of the month and of the one before. A month's members are the
    whole latest snapshot before it, so a name that has left no longer counts.
    """
    spark = months.sparkSession
    probes = spark.sql("SELECT month, date_sub(month, 1) AS eve FROM {m}", m=months)
    dates = spark.sql("SELECT DISTINCT trade_date FROM {i}", i=members)
    snapshots = previous_market_day(probes, "eve", dates, "trade_date", "snapshot")
    text = """
    SELECT m.month, sum(i.weight * (b.close / a.close - 1.0)) / sum(i.weight) AS index_return
    FROM {m} m JOIN {s} s ON s.eve = date_sub(m.month, 1)
    JOIN {i} i ON i.trade_date = s.snapshot AND i.weight > 0
    JOIN {b} a ON a.ts_code = i.ts_code AND a.trade_date = m.previous_day AND a.close > 0
    JOIN {b} b ON b.ts_code = i.ts_code AND b.trade_date = m.last_day AND b.close > 0
    GROUP BY m.month"""
    return spark.sql(text, m=months, s=snapshots, i=members, b=aligned)


def index_relative_report(spark: SparkSession, input_dir: str, index_code: str = ingest.MAIN_INDEX, **settings) -> DataFrame:
    """Monthly returns of each portfolio against those of the index: excess, tracking error, beta and months ahead."""
    backtest = Backtest(spark, input_dir, **settings)
    months = spark.sql(
        "SELECT * FROM (SELECT month, last_day, lag(last_day) OVER (ORDER BY month) AS previous_day FROM ("
        f"SELECT trunc(trade_date, 'MM') AS month, max(trade_date) AS last_day FROM {{d}} WHERE trade_date BETWEEN "
        f"DATE '{backtest.first}' AND DATE '{backtest.last}' GROUP BY trunc(trade_date, 'MM'))) WHERE previous_day IS NOT NULL",
        d=backtest.days())
    members = spark.sql(f"SELECT ts_code, trade_date, weight FROM {{i}} WHERE index_code = '{index_code}'",
                        i=backtest.inputs.table("index_members"))
    text = """
    WITH r AS (SELECT v.portfolio_id, x.index_return, v.value / p.value - 1.0 AS own
               FROM {x} x JOIN {m} m ON m.month = x.month JOIN {v} v ON v.trade_date = m.last_day
               JOIN {v} p ON p.portfolio_id = v.portfolio_id AND p.trade_date = m.previous_day),
    s AS (SELECT portfolio_id, count(1) AS n, avg(own - index_return) AS mean_excess, stddev_pop(own - index_return) AS tracking_error,
                 covar_pop(own, index_return) AS together, var_pop(index_return) AS alone,
                 count_if(own > index_return) AS ahead FROM r GROUP BY portfolio_id)
    SELECT p.portfolio_id, CAST(coalesce(s.n, 0) AS INT) AS n_months, s.mean_excess, s.tracking_error,
           CASE WHEN s.alone <> 0 THEN s.together / s.alone END AS beta, CAST(coalesce(s.ahead, 0) AS INT) AS months_ahead
    FROM (SELECT DISTINCT portfolio_id FROM {v}) p LEFT JOIN s ON s.portfolio_id = p.portfolio_id"""
    return spark.sql(text, x=index_returns_of(months, members, backtest.aligned()), m=months, v=backtest.values())
