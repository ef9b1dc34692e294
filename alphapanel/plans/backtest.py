"""Backtest of target weights: bars, trading calendar, fills, daily values and metrics.

The event-driven bar replay of a broker simulation is re-expressed as joins and
window aggregates over all portfolios at once (every table carries a
``portfolio_id``): bars are aligned to the market calendar with carried-forward
prices, each rebalance executes at the next market day's open with fractional
shares and 95% invested, costs are charged on buys and sells, and daily values
follow from holdings times closes. See ``operators.portfolio`` for the valuation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from alphapanel.functions.expressions import cumulative
from alphapanel.operators import metrics
from alphapanel.operators.calendar import key_day_grid, next_market_day, previous_market_day
from alphapanel.operators.portfolio import (COST_RATE, INITIAL_CASH, INVESTED, daily_values, rebalance_positions,
                                            solve_rebalances)
from alphapanel.plans import ingest
from alphapanel.plans.inputs import CuratedInputs
from alphapanel.session import tune
from alphapanel.sources.raw import raw_path
from alphapanel.sources.store import TableStore

BARS_AFTER = "2021-01-31"
BACKTEST_START = "2021-02-01"
BACKTEST_END = "2023-09-30"
LOOKUP_DATE = "2022-06-30"
BAR_COLUMNS = ["open", "high", "low", "close", "volume", "openinterest"]
REPORT_COLUMNS = ["portfolio_id", "n_rebalances", "n_days", "final_value", "rtot", "ravg", "rnorm", "rnorm100",
                  "max_drawdown", "max_moneydown", "max_dd_len", "sharpe_daily", "sharpe_annual"]


def bars_of(quotes: DataFrame, universe: DataFrame, after: str = BARS_AFTER) -> DataFrame:
    """Curated quotes of universe symbols after a date, in bar layout with zero open interest."""
    return quotes.sparkSession.sql(
        "SELECT trade_date AS datetime, ts_code, open, high, low, close, vol AS volume, "
        f"CAST(0 AS INT) AS openinterest FROM {{q}} LEFT SEMI JOIN {{u}} USING (ts_code) "
        f"WHERE trade_date > DATE '{after}' AND close IS NOT NULL", q=quotes, u=universe)


def market_days_of(bars: DataFrame, end: str | None = BACKTEST_END) -> DataFrame:
    """Distinct bar dates (up to ``end``): the market calendar of the backtest."""
    cond = f"WHERE datetime <= DATE '{end}'" if end else ""
    return bars.sparkSession.sql(f"SELECT DISTINCT datetime AS trade_date FROM {{b}} {cond}", b=bars)


def align_bars(bars: DataFrame, days: DataFrame, first: str = BACKTEST_START, last: str = BACKTEST_END) -> DataFrame:
    """Every bar symbol on every market day; each column carried from its last non-null bar."""
    grid = key_day_grid(bars, "ts_code", days, "trade_date", first, last)
    fills = ", ".join(f"last(b.{c}, true) {cumulative('g.ts_code', 'g.trade_date')} AS {c}" for c in BAR_COLUMNS)
    text = (f"SELECT g.ts_code, g.trade_date, {fills}, b.ts_code IS NULL AS is_filled FROM {{g}} g "
            "LEFT JOIN {b} b ON b.ts_code = g.ts_code AND b.datetime = g.trade_date")
    return bars.sparkSession.sql(text, g=grid, b=bars)


def entry_prices_of(weights: DataFrame, days: DataFrame, aligned: DataFrame,
                    invested: float = INVESTED) -> DataFrame:
    """Execution day (next market day), target exposure and entry price (aligned open) per name."""
    spark = weights.sparkSession
    positive = spark.sql("SELECT * FROM {w} WHERE weight > 0", w=weights)
    nxt = next_market_day(positive, "trade_date", days, "trade_date", "exec_date")
    text = f"""
    WITH e AS (SELECT w.portfolio_id, w.trade_date, w.ts_code, n.exec_date, {invested!r} * w.weight AS target_weight
               FROM {{w}} w JOIN {{n}} n ON w.trade_date = n.trade_date WHERE n.exec_date IS NOT NULL),
    latest AS (SELECT *, max(trade_date) OVER (PARTITION BY portfolio_id, exec_date) AS _keep FROM e)
    SELECT l.portfolio_id, l.trade_date, l.ts_code, l.exec_date, l.target_weight, a.open AS entry_price
    FROM latest l LEFT JOIN {{a}} a ON a.ts_code = l.ts_code AND a.trade_date = l.exec_date
    WHERE l.trade_date = l._keep"""
    return spark.sql(text, w=positive, n=nxt, a=aligned)


@dataclass
class Backtest:
    """One backtest run over a landing folder; stages are written once and reused.

    ``cash`` is each portfolio's money at the start, ``cost_rate`` the cost per unit
    traded, ``invested`` the share of the value put into names at a rebalance, and
    ``first`` and ``last`` the days valued.
    """

    spark: SparkSession
    input_dir: str
    name: str = "backtest"
    weights: DataFrame | None = None
    store: TableStore | None = None
    inputs: CuratedInputs | None = None
    resume: bool = False
    cash: float = INITIAL_CASH
    cost_rate: float = COST_RATE
    invested: float = INVESTED
    first: str = BACKTEST_START
    last: str = BACKTEST_END

    def __post_init__(self):
        tune(self.spark)
        self.store = self.store or TableStore.for_inputs(self.spark, self.input_dir)
        self.inputs = self.inputs or CuratedInputs(self.spark, self.input_dir)
        self._cache: dict[str, DataFrame] = {}

    def _once(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def _written(self, key: str, table: str, build) -> DataFrame:
        """A stage written as ``table``; with ``resume``, a finished table is read instead of rebuilt."""
        def make():
            if self.resume and self.store.exists(table):
                return self.store.read(table)
            return self.store.write(build(), table)
        return self._once(key, make)

    def _from_raw(self) -> bool:
        """True when every input is planned from the raw files (no written or streamed overrides)."""
        return self.inputs.store is None and not self.inputs.overrides

    def _bars_stage(self, key: str, table: str, build) -> DataFrame:
        if self._from_raw():
            raws = [raw_path(self.input_dir, t) for t in ("daily_quotes", "index_members")]
            return self._once(key, lambda: self.store.materialize(table, build, raws))
        return self._written(key, f"{self.name}/{table.rsplit('/', 1)[-1]}", build)

    def bars(self) -> DataFrame:
        return self._bars_stage("bars", "backtest/daily_bars",
                                lambda: bars_of(self.inputs.table("daily_quotes"), self.inputs.universe))

    def days(self) -> DataFrame:
        return self._once("days", lambda: market_days_of(self.bars(), self.last))

    def aligned(self) -> DataFrame:
        return self._bars_stage("aligned", f"backtest/{self.first}/{self.last}/aligned_bars",
                                lambda: align_bars(self.bars(), self.days(), self.first, self.last))

    def target_weights(self) -> DataFrame:
        if self.weights is not None:
            return self.weights
        return self._once("weights", lambda: self.inputs.table("target_weights"))

    def entries(self) -> DataFrame:
        return self._written("entries", f"{self.name}/entry_prices", lambda: entry_prices_of(
            self.target_weights(), self.days(), self.aligned(), self.invested))

    def solved(self) -> DataFrame:
        def build():
            positions, rebalances = rebalance_positions(self.entries(), self.aligned())
            return solve_rebalances(positions, rebalances, self.store, f"{self.name}/solve", self.cost_rate, self.cash)
        return self._written("solved", f"{self.name}/rebalance_values", build)

    def positions(self) -> DataFrame:
        """Names held before or after each rebalance, as written while it was solved."""
        self.solved()
        return self.store.read(f"{self.name}/solve/positions")

    def portfolios(self) -> DataFrame:
        return self._once("portfolios", lambda: self.spark.sql(
            "SELECT DISTINCT portfolio_id FROM {w} WHERE weight > 0", w=self.target_weights()))

    def values(self) -> DataFrame:
        def build():
            return daily_values(self.solved(), self.positions(), self.aligned(), self.days(),
                                self.portfolios(), self.first, self.last, self.cash)
        return self._written("values", f"{self.name}/daily_values", build)

    def returns(self) -> DataFrame:
        return metrics.daily_returns(self.values(), self.cash)

    def annual(self) -> DataFrame:
        return self._written("annual", f"{self.name}/annual_returns",
                             lambda: metrics.annual_returns(self.values(), self.cash))

    def trade_costs(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT portfolio_id, exec_date, traded_value, {self.cost_rate!r} * traded_value AS cost, "
            "traded_value / V AS turnover FROM {s}", s=self.solved())

    def report(self) -> DataFrame:
        values = self.values()
        text = """
        SELECT s.portfolio_id, CAST(n.n_rebalances AS INT) AS n_rebalances, s.n_days, f.final_value, s.rtot, s.ravg,
               s.rnorm, s.rnorm100, d.max_drawdown, d.max_moneydown, d.max_dd_len, h.sharpe_daily, h.sharpe_annual
        FROM {s} s JOIN {d} d ON s.portfolio_id = d.portfolio_id
        JOIN {h} h ON s.portfolio_id = h.portfolio_id
        JOIN (SELECT portfolio_id, max_by(value, trade_date) AS final_value FROM {v} GROUP BY portfolio_id) f
          ON s.portfolio_id = f.portfolio_id
        LEFT JOIN (SELECT portfolio_id, count(DISTINCT exec_date) AS n_rebalances FROM {e} GROUP BY portfolio_id) n
          ON s.portfolio_id = n.portfolio_id"""
        report = self.spark.sql(
            text, s=metrics.return_summary(values, self.cash), d=metrics.drawdowns(values),
            h=metrics.sharpe_ratios(self.returns(), self.annual()), v=values, e=self.entries())
        report = self.spark.sql("SELECT portfolio_id, coalesce(n_rebalances, 0) AS n_rebalances, "
                                + ", ".join(REPORT_COLUMNS[2:]) + " FROM {r}", r=report)
        return self._written("report", f"{self.name}/report", lambda: report)


# ---------------------------------------------------------------- queries

def export_daily_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Written daily OHLCV bars of universe symbols after the bar start date."""
    return Backtest(spark, input_dir).bars()


def align_bars_to_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bar grid per symbol on every market day of the backtest window, prices carried forward."""
    return Backtest(spark, input_dir).aligned()


def snap_market_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each submitted weight date mapped to the latest market day on or before it."""
    bt = Backtest(spark, input_dir)
    return previous_market_day(bt.target_weights(), "trade_date", market_days_of(bt.bars(), None),
                               "trade_date", "snapped_date")


def weights_on_date(spark: SparkSession, input_dir: str, date: str = LOOKUP_DATE) -> DataFrame:
    """Every portfolio's submitted weights on one date; no earlier date is used."""
    tune(spark)
    weights = CuratedInputs(spark, input_dir).table("target_weights")
    return spark.sql(f"SELECT portfolio_id, ts_code, weight FROM {{w}} WHERE trade_date = DATE '{date}'", w=weights)


def rebalance_changes_of(weights: DataFrame) -> DataFrame:
    """Names entering, kept and exiting at each rebalance relative to the previous one."""
    text = """
    WITH h AS (SELECT portfolio_id, trade_date, ts_code FROM {w} WHERE weight > 0),
    r AS (SELECT portfolio_id, trade_date, dense_rank() OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS k
          FROM (SELECT DISTINCT portfolio_id, trade_date FROM h)),
    hk AS (SELECT h.portfolio_id, r.k, h.ts_code FROM h JOIN r
           ON h.portfolio_id = r.portfolio_id AND h.trade_date = r.trade_date),
    prev AS (SELECT portfolio_id, k + 1 AS k, ts_code FROM hk),
    both AS (SELECT coalesce(c.portfolio_id, p.portfolio_id) AS portfolio_id, coalesce(c.k, p.k) AS k,
                    coalesce(c.ts_code, p.ts_code) AS ts_code,
                    CASE WHEN p.ts_code IS NULL THEN 'enter' WHEN c.ts_code IS NULL THEN 'exit' ELSE 'keep' END AS status
             FROM hk c FULL OUTER JOIN prev p ON c.portfolio_id = p.portfolio_id AND c.k = p.k AND c.ts_code = p.ts_code)
    SELECT b.portfolio_id, r.trade_date, b.ts_code, b.status FROM both b JOIN r
    ON b.portfolio_id = r.portfolio_id AND b.k = r.k"""
    return weights.sparkSession.sql(text, w=weights)


def rebalance_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per portfolio and rebalance date: names that enter, stay and exit."""
    tune(spark)
    return rebalance_changes_of(CuratedInputs(spark, input_dir).table("target_weights"))


def entry_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Execution day, target exposure and entry price of each name at each rebalance."""
    return Backtest(spark, input_dir).entries()


def trade_costs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Traded value, cost and turnover of each portfolio at each execution day."""
    return Backtest(spark, input_dir).trade_costs()


def portfolio_value(spark: SparkSession, input_dir: str, **settings) -> DataFrame:
    """Written daily marked-to-market value and cash of every portfolio; ``settings`` are those of ``Backtest``."""
    return Backtest(spark, input_dir, **settings).values()


def portfolio_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily simple returns and cumulative growth of every portfolio."""
    return Backtest(spark, input_dir).returns()


def annual_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar-year returns of every portfolio from year-end values."""
    return Backtest(spark, input_dir).annual()


def drawdown_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current and maximum drawdown of every portfolio in percent, money and days."""
    return metrics.drawdowns(Backtest(spark, input_dir).values())


def return_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total, average and annualised log return of every portfolio."""
    return metrics.return_summary(Backtest(spark, input_dir).values(), INITIAL_CASH)


def sharpe_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily annualised and calendar-year Sharpe ratios of every portfolio."""
    bt = Backtest(spark, input_dir)
    return metrics.sharpe_ratios(bt.returns(), bt.annual())


def backtest_report(spark: SparkSession, input_dir: str, **settings) -> DataFrame:
    """The backtest job: per-portfolio report from submitted target weights; ``settings`` are those of ``Backtest``."""
    return Backtest(spark, input_dir, **settings).report()


def trading_calendar_of(quotes: DataFrame) -> DataFrame:
    """Distinct quote dates with the number of symbols trading and the previous market day."""
    return quotes.sparkSession.sql(
        "SELECT trade_date, n_symbols, lag(trade_date) OVER (ORDER BY trade_date) AS prev_trade_date FROM "
        "(SELECT trade_date, count(DISTINCT ts_code) AS n_symbols FROM {q} GROUP BY trade_date)", q=quotes)


def trading_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Market trading calendar from the curated quotes of all symbols."""
    tune(spark)
    return trading_calendar_of(CuratedInputs(spark, input_dir).table("daily_quotes"))


# ---------------------------------------------------------------- reference SQL

EXPORT_DAILY_BARS_SQL = (
    f"SELECT trade_date AS datetime, ts_code, open, high, low, close, vol AS volume, CAST(0 AS INTEGER) AS openinterest "
    f"FROM ({ingest.CURATED_QUOTES_SQL}) q WHERE ts_code IN ({ingest.UNIVERSE_SQL}) "
    f"AND trade_date > DATE '{BARS_AFTER}' AND close IS NOT NULL")

_BAR_FILLS = ", ".join(
    f"last_value(b.{c} IGNORE NULLS) OVER (PARTITION BY g.ts_code ORDER BY g.trade_date "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in BAR_COLUMNS)

ALIGN_BARS_TO_CALENDAR_SQL = (
    f"WITH bars AS ({EXPORT_DAILY_BARS_SQL}), days AS (SELECT DISTINCT datetime AS trade_date FROM bars "
    f"WHERE datetime <= DATE '{BACKTEST_END}'), g AS (SELECT s.ts_code, d.trade_date FROM "
    "(SELECT DISTINCT ts_code FROM bars) s, days d) "
    f"SELECT g.ts_code, g.trade_date, {_BAR_FILLS}, b.ts_code IS NULL AS is_filled FROM g "
    "LEFT JOIN bars b ON b.ts_code = g.ts_code AND b.datetime = g.trade_date")

SNAP_MARKET_CALENDAR_SQL = (
    f"WITH bars AS ({EXPORT_DAILY_BARS_SQL}), w AS (SELECT DISTINCT trade_date FROM ({ingest.CURATED_TARGET_WEIGHTS_SQL}) x) "
    "SELECT w.trade_date, (SELECT max(datetime) FROM bars WHERE datetime <= w.trade_date) AS snapped_date FROM w")

WEIGHTS_ON_DATE_SQL = (f"SELECT portfolio_id, ts_code, weight FROM ({ingest.CURATED_TARGET_WEIGHTS_SQL}) w "
                       f"WHERE trade_date = DATE '{LOOKUP_DATE}'")

REBALANCE_CHANGES_SQL = (
    f"WITH h AS (SELECT portfolio_id, trade_date, ts_code FROM ({ingest.CURATED_TARGET_WEIGHTS_SQL}) w WHERE weight > 0), "
    "d AS (SELECT DISTINCT portfolio_id, trade_date FROM h), "
    "p AS (SELECT portfolio_id, trade_date, lag(trade_date) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS prev FROM d) "
    "SELECT p.portfolio_id, p.trade_date, h.ts_code, CASE WHEN EXISTS (SELECT 1 FROM h h2 WHERE h2.portfolio_id = p.portfolio_id "
    "AND h2.trade_date = p.prev AND h2.ts_code = h.ts_code) THEN 'keep' ELSE 'enter' END AS status "
    "FROM p JOIN h ON h.portfolio_id = p.portfolio_id AND h.trade_date = p.trade_date "
    "UNION ALL SELECT p.portfolio_id, p.trade_date, h.ts_code, 'exit' AS status FROM p JOIN h "
    "ON h.portfolio_id = p.portfolio_id AND h.trade_date = p.prev WHERE NOT EXISTS (SELECT 1 FROM h h2 "
    "WHERE h2.portfolio_id = p.portfolio_id AND h2.trade_date = p.trade_date AND h2.ts_code = h.ts_code)")

ENTRY_PRICES_SQL = (
    f"WITH a AS ({ALIGN_BARS_TO_CALENDAR_SQL}), days AS (SELECT DISTINCT trade_date FROM a), "
    f"w AS (SELECT * FROM ({ingest.CURATED_TARGET_WEIGHTS_SQL}) x WHERE weight > 0), "
    "e AS (SELECT w.portfolio_id, w.trade_date, w.ts_code, (SELECT min(d.trade_date) FROM days d "
    f"WHERE d.trade_date > w.trade_date) AS exec_date, {INVESTED!r} * w.weight AS target_weight FROM w), "
    "k AS (SELECT *, max(trade_date) OVER (PARTITION BY portfolio_id, exec_date) AS keep FROM e WHERE exec_date IS NOT NULL) "
    "SELECT k.portfolio_id, k.trade_date, k.ts_code, k.exec_date, k.target_weight, a.open AS entry_price "
    "FROM k LEFT JOIN a ON a.ts_code = k.ts_code AND a.trade_date = k.exec_date WHERE k.trade_date = k.keep")

TRADING_CALENDAR_SQL = (
    "SELECT trade_date, n_symbols, lag(trade_date) OVER (ORDER BY trade_date) AS prev_trade_date FROM "
    f"(SELECT trade_date, count(DISTINCT ts_code) AS n_symbols FROM ({ingest.CURATED_QUOTES_SQL}) q GROUP BY trade_date) c")
