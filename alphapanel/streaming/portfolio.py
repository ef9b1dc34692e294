"""Portfolio values kept up to date while quotes arrive as a stream.

Each micro-batch of raw quotes is merged into the stream's curated quotes
(``streaming.quotes``). A day's values depend on no later quote, so only the days
from the first month that the micro-batch touches are valued again. What earlier
months hand on is saved by month:

* ``closing_bars``: each symbol's prices as carried to the month's last market day;
* ``holdings``: the rebalance that each portfolio still holds on that day, with its
  value, weights and entry prices.

The valuation goes on from there exactly as it would have from the first day, so
late rows and revisions reach days already emitted, and the table always equals
a batch valuation of the rows merged so far. A stopped micro-batch is run again
and reads only months before its own, which it can't have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from alphapanel.operators.calendar import month_numbers
from alphapanel.operators.portfolio import daily_values, rebalance_positions, solve_rebalances
from alphapanel.plans.backtest import (BACKTEST_END, BACKTEST_START, BAR_COLUMNS, align_bars, bars_of, entry_prices_of,
                                       market_days_of)
from alphapanel.plans.inputs import CuratedInputs
from alphapanel.session import tune
from alphapanel.sources.raw import raw_path
from alphapanel.sources.store import TableStore
from alphapanel.streaming.quotes import DEFAULT_RUN, QuoteMerger, _stream_source, start_quote_stream

HOLDINGS = ("portfolio_id string, exec_date date, ts_code string, target_weight double, entry_price double, "
            "value double, traded double, month int")


class ValuingMerger(QuoteMerger):
    """Merges quotes, then values every portfolio again from the first month that they touch.

    Target weights and universe come from ``input_dir``. When their files change, the next
    valuation starts anew from the first day.
    """

    def __init__(self, store: TableStore, prefix: str, input_dir: str, first: str = BACKTEST_START, last: str = BACKTEST_END):
        super().__init__(store, prefix)
        self.first, self.last = first, last
        self.inputs = CuratedInputs(self.spark, input_dir)
        weights = store.input_fingerprint([raw_path(input_dir, t) for t in ("target_weights", "index_members")])
        self.state = f"{prefix}/valuation-{weights[:20]}"

    def merge(self, raw: DataFrame, tag: str) -> Row:
        touched = super().merge(raw, tag)
        if touched["months"]:
            self.revalue(min(touched["months"]))
        return touched

    def _valued(self) -> bool:
        return self.store.exists(f"{self.state}/portfolio_value/index")

    def _before(self, table: str, month: int) -> DataFrame | None:
        """The rows that the last valued month before ``month`` hands on."""
        name = f"{self.state}/{table}"
        if not self._valued():
            return None
        rows = self.store.read_partitions(name, "month")
        last = self.store.read(f"{self.state}/closing_bars/index").where(f"value < {month}").agg({"value": "max"}).first()[0]
        return None if last is None else rows.where(f"month = {last}")

    def revalue(self, month: int = 0) -> None:
        """Value every portfolio again from the first day of a yyyyMM month on."""
        spark, store = self.spark, self.store
        first = self.first
        if self._valued():
            first = max(first, f"{month // 100:04d}-{month % 100:02d}-01")
        if first > self.last:
            return
        months = month_numbers(first, self.last)
        bars = bars_of(self._stored().where(f"month >= {months[0]}"), self.inputs.universe)
        closing, opening = self._before("closing_bars", months[0]), self._before("holdings", months[0])
        start = first
        if closing is not None:  # carried prices count as bars of the last market day before
            closing = closing.selectExpr("trade_date AS datetime", "ts_code", *BAR_COLUMNS)
            start = closing.agg({"datetime": "min"}).first()[0].isoformat()
            bars = bars.unionByName(closing)
        bars = store.write(bars, f"{self.state}/work/bars")
        days = market_days_of(bars, self.last)
        aligned = store.write(align_bars(bars, days, start, self.last), f"{self.state}/work/aligned")
        weights = self.inputs.table("target_weights")
        entries = entry_prices_of(weights, days, aligned).where(f"exec_date >= DATE '{first}'").drop("trade_date")
        if opening is None:
            opening = spark.createDataFrame([], HOLDINGS)
        entries = store.write(entries.unionByName(opening.select(*entries.columns)), f"{self.state}/work/entries")
        positions, rebalances = rebalance_positions(entries, aligned)
        solved = store.write(solve_rebalances(positions, rebalances, store, f"{self.state}/work/solve", opening=opening),
                             f"{self.state}/work/solved")
        positions = store.read(f"{self.state}/work/solve/positions")
        portfolios = spark.sql("SELECT DISTINCT portfolio_id FROM {w} WHERE weight > 0", w=weights)
        values = daily_values(solved, positions, aligned, days, portfolios, first, self.last)

        month_of = "CAST(year(trade_date) * 100 + month(trade_date) AS INT)"
        ends = spark.sql(f"SELECT {month_of} AS month, max(trade_date) AS closing FROM {{d}} "
                         f"WHERE trade_date >= DATE '{first}' GROUP BY 1", d=days)
        closing = spark.sql("SELECT a.*, e.month FROM {a} a JOIN {e} e ON a.trade_date = e.closing", a=aligned, e=ends)
        holdings = self._held_at(ends, solved, positions, first)
        store.replace_partitions(closing, f"{self.state}/closing_bars", "month", months)
        store.replace_partitions(holdings, f"{self.state}/holdings", "month", months)
        store.replace_partitions(spark.sql(f"SELECT *, {month_of} AS month FROM {{v}}", v=values),
                                 f"{self.state}/portfolio_value", "month", months)
        for table in ("bars", "aligned", "entries", "solved", "solve/positions", "solve/rebalances", "solve/traded"):
            store.discard(f"{self.state}/work/{table}")

    def _held_at(self, ends: DataFrame, solved: DataFrame, positions: DataFrame, first: str) -> DataFrame:
        """The latest rebalance of each portfolio at the end of each month, an equi-join on the months that it lasts."""
        text = f"""
        WITH s AS (SELECT *, lead(exec_date) OVER (PARTITION BY portfolio_id ORDER BY k) AS until FROM {{s}}),
        m AS (SELECT *, explode(sequence(trunc(greatest(exec_date, DATE '{first}'), 'MM'),
                                         trunc(coalesce(until, DATE '{self.last}'), 'MM'), INTERVAL 1 MONTH)) AS held FROM s)
        SELECT m.portfolio_id, m.exec_date, p.ts_code, p.w AS target_weight, p.entry_price, m.V AS value,
               m.traded_value / m.V AS traded, e.month
        FROM m JOIN {{e}} e ON e.month = year(m.held) * 100 + month(m.held)
        AND e.closing >= m.exec_date AND (m.until IS NULL OR e.closing < m.until)
        JOIN {{p}} p ON p.portfolio_id = m.portfolio_id AND p.k = m.k"""
        return self.spark.sql(text, s=solved, e=ends, p=positions)

    def values(self) -> DataFrame:
        """Value and cash of every portfolio on every market day so far."""
        if not self._valued():
            self.revalue()
        return self.store.read_partitions(f"{self.state}/portfolio_value", "month").select(
            "portfolio_id", "trade_date", "value", "cash")


def stream_portfolio_value(spark: SparkSession, input_dir: str, run: str | None = None) -> DataFrame:
    """Daily portfolio values maintained while quotes stream in; equals the batch valuation at the end."""
    tune(spark)
    store = TableStore.for_inputs(spark, input_dir)
    prefix = f"stream_value/{run or DEFAULT_RUN}"
    merger = ValuingMerger(store, prefix, input_dir)
    start_quote_stream(spark, _stream_source(input_dir), merger, store.path(f"{prefix}/_checkpoint")).awaitTermination()
    return merger.values()
