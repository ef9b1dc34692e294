"""Performance metrics of daily portfolio values, per portfolio, as windows and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

TRADING_DAYS = 252
ANNUAL_RISK_FREE = 0.01


def daily_returns(values: DataFrame, initial: float) -> DataFrame:
    """Simple return against the previous day (the first day against the initial cash) and growth."""
    text = (f"SELECT portfolio_id, trade_date, value / coalesce(lag(value) OVER (PARTITION BY portfolio_id "
            f"ORDER BY trade_date), {initial!r}) - 1.0 AS daily_return, value / {initial!r} AS growth FROM {{v}}")
    return values.sparkSession.sql(text, v=values)


def annual_returns(values: DataFrame, initial: float) -> DataFrame:
    """Year-end value over the previous year-end value (initial cash for the first year), minus 1."""
    text = (f"SELECT portfolio_id, year, ye / coalesce(lag(ye) OVER (PARTITION BY portfolio_id ORDER BY year), "
            f"{initial!r}) - 1.0 AS annual_return FROM (SELECT portfolio_id, CAST(year(trade_date) AS INT) AS year, "
            "max_by(value, trade_date) AS ye FROM {v} GROUP BY portfolio_id, year(trade_date))")
    return values.sparkSession.sql(text, v=values)


def drawdowns(values: DataFrame) -> DataFrame:
    """Final and maximum drawdown in percent, money and days since the last peak."""
    text = """
    WITH p AS (SELECT *, max(value) OVER w AS peak, row_number() OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS rn
               FROM {v} WINDOW w AS (PARTITION BY portfolio_id ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
    d AS (SELECT *, 100.0 * (peak - value) / peak AS dd, peak - value AS money,
                 rn - max(CASE WHEN value = peak THEN rn END) OVER (PARTITION BY portfolio_id ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS len FROM p)
    SELECT portfolio_id, max_by(dd, trade_date) AS drawdown, max_by(money, trade_date) AS moneydown,
           CAST(max_by(len, trade_date) AS INT) AS dd_len, max(dd) AS max_drawdown, max(money) AS max_moneydown,
           CAST(max(len) AS INT) AS max_dd_len FROM d GROUP BY portfolio_id"""
    return values.sparkSession.sql(text, v=values)


def return_summary(values: DataFrame, initial: float, periods: int = TRADING_DAYS) -> DataFrame:
    """n_days, total log return, mean daily log return and its annualised forms."""
    text = (f"SELECT portfolio_id, n_days, rtot, ravg, exp({periods} * ravg) - 1.0 AS rnorm, "
            f"100.0 * (exp({periods} * ravg) - 1.0) AS rnorm100 FROM (SELECT *, rtot / n_days AS ravg FROM ("
            f"SELECT portfolio_id, CAST(count(1) AS INT) AS n_days, ln(max_by(value, trade_date) / {initial!r}) AS rtot "
            "FROM {v} GROUP BY portfolio_id))")
    return values.sparkSession.sql(text, v=values)


def sharpe_ratios(returns: DataFrame, annual: DataFrame, periods: int = TRADING_DAYS,
                  annual_rf: float = ANNUAL_RISK_FREE) -> DataFrame:
    """Daily Sharpe (risk-free 0) annualised by sqrt(periods), and Sharpe of calendar-year returns."""
    text = f"""
    SELECT d.portfolio_id,
           CASE WHEN d.sd <> 0 THEN sqrt({periods}) * d.m / d.sd END AS sharpe_daily,
           CASE WHEN a.sd <> 0 THEN a.m / a.sd END AS sharpe_annual
    FROM (SELECT portfolio_id, avg(daily_return) AS m, stddev_pop(daily_return) AS sd FROM {{r}} GROUP BY portfolio_id) d
    LEFT JOIN (SELECT portfolio_id, avg(annual_return - {annual_rf!r}) AS m, stddev_pop(annual_return) AS sd
               FROM {{a}} GROUP BY portfolio_id) a ON d.portfolio_id = a.portfolio_id"""
    return returns.sparkSession.sql(text, r=returns, a=annual)
