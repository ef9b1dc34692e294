"""Fractional-share portfolio valuation from target weights, as joins and aggregates.

Each portfolio starts in cash. On each execution day (in date order) its value V
at the open is marked, every name of that rebalance with an entry price gets
``shares = target_weight * V / entry_price``, others go to 0, and trading costs
``rate * sum |new - old shares| * open`` come out of cash. Between rebalances a
day's value is cash plus shares at that day's close.

Written per unit of value, a rebalance only needs two numbers per name: its new
weight ``w`` (0 without an entry price) and ``a``, the old position's value at
this open in units of the previous rebalance's value. Then, with
``x_k = V_k / V_(k-1)``::

    x_k = 1 - S_(k-1) - c_(k-1) + A_k      S = sum w, A = sum a
    c_k = rate * sum_i |w_i - a_i / x_k|    (cost as a fraction of V_k)

The only path dependence is the scalar c of the previous rebalance. It is
solved for all portfolios at once by fixed-point iteration: each pass is one
distributed aggregate over the (portfolio, rebalance, name) table, and a pass
that changes nothing is the exact solution of the recursion. Dependence on
c_(k-1) is scaled by the cost rate, so passes converge geometrically, and K
passes reproduce the forward recursion exactly for K rebalances in any case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphapanel.operators.calendar import key_day_grid
from alphapanel.sources.store import TableStore

INITIAL_CASH = 100_000_000.0
# Trading cost per unit traded, on buys and sells: commission 0.0003 plus slippage 0.0001.
COST_RATE = 0.0004
INVESTED = 0.95
# A pass that moves no cost fraction by more than this has reached the fixed point.
CONVERGED = 1e-16


def rebalance_positions(entries: DataFrame, aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(positions, rebalances) of each portfolio's execution days.

    positions: portfolio_id, k, ts_code, w, a, entry_price (one row per name held
    before or after rebalance k). rebalances: portfolio_id, k, exec_date, S, A.
    """
    spark = entries.sparkSession
    text = """
    WITH r AS (SELECT portfolio_id, exec_date, dense_rank() OVER (PARTITION BY portfolio_id ORDER BY exec_date) AS k
               FROM (SELECT DISTINCT portfolio_id, exec_date FROM {e})),
    cur AS (SELECT e.portfolio_id, r.k, e.ts_code, e.entry_price,
                   CASE WHEN e.entry_price > 0 THEN e.target_weight ELSE 0.0 END AS w
            FROM {e} e JOIN r ON e.portfolio_id = r.portfolio_id AND e.exec_date = r.exec_date),
    prev AS (SELECT c.portfolio_id, c.k + 1 AS k, c.ts_code, c.w / c.entry_price AS units
             FROM cur c WHERE c.w > 0),
    prev_valued AS (SELECT p.portfolio_id, p.k, p.ts_code, p.units * b.open AS a
                    FROM prev p JOIN r ON r.portfolio_id = p.portfolio_id AND r.k = p.k
                    JOIN {b} b ON b.ts_code = p.ts_code AND b.trade_date = r.exec_date)
    SELECT coalesce(c.portfolio_id, p.portfolio_id) AS portfolio_id, coalesce(c.k, p.k) AS k,
           coalesce(c.ts_code, p.ts_code) AS ts_code, coalesce(c.w, 0.0) AS w, coalesce(p.a, 0.0) AS a,
           c.entry_price
    FROM cur c FULL OUTER JOIN prev_valued p
    ON c.portfolio_id = p.portfolio_id AND c.k = p.k AND c.ts_code = p.ts_code"""
    positions = spark.sql(text, e=entries, b=aligned)
    rebalances = spark.sql(
        "SELECT r.portfolio_id, r.k, r.exec_date, coalesce(s.S, 0.0) AS S, coalesce(s.A, 0.0) AS A FROM "
        "(SELECT portfolio_id, exec_date, dense_rank() OVER (PARTITION BY portfolio_id ORDER BY exec_date) AS k "
        " FROM (SELECT DISTINCT portfolio_id, exec_date FROM {e})) r LEFT JOIN "
        "(SELECT portfolio_id, k, sum(w) AS S, sum(a) AS A FROM {p} GROUP BY portfolio_id, k) s "
        "ON r.portfolio_id = s.portfolio_id AND r.k = s.k", e=entries, p=positions)
    return positions, rebalances


def _growth(rebalances: DataFrame, traded: DataFrame) -> DataFrame:
    """x_k from the previous rebalance's invested share and cost fraction."""
    text = """
    SELECT portfolio_id, k, exec_date, rate, start, known, S, A, t, c,
           CASE WHEN k = 1 THEN 1.0 ELSE 1.0 - lag(S) OVER w - lag(c) OVER w + A END AS x
    FROM (SELECT r.*, coalesce(c.t, 0.0) AS t, r.rate * coalesce(c.t, 0.0) AS c FROM {r} r LEFT JOIN {c} c
          ON r.portfolio_id = c.portfolio_id AND r.k = c.k)
    WINDOW w AS (PARTITION BY portfolio_id ORDER BY k)"""
    return rebalances.sparkSession.sql(text, r=rebalances, c=traded)


def _traded(positions: DataFrame, growth: DataFrame) -> DataFrame:
    """t_k: traded value as a fraction of V_k."""
    text = ("SELECT p.portfolio_id, p.k, coalesce(max(g.known), sum(abs(p.w - p.a / g.x))) AS t FROM {p} p JOIN {g} g "
            "ON p.portfolio_id = g.portfolio_id AND p.k = g.k GROUP BY p.portfolio_id, p.k")
    return positions.sparkSession.sql(text, p=positions, g=growth)


def solve_rebalances(positions: DataFrame, rebalances: DataFrame, store: TableStore, name: str,
                     rate: float = COST_RATE, initial: float = INITIAL_CASH, opening: DataFrame | None = None) -> DataFrame:
    """Per portfolio and rebalance: V (value at the open before trading), cost fraction c, S and cash after.

    ``rate`` is the cost per unit traded of all portfolios, unless ``rebalances`` has a column of that name.
    ``opening`` goes on from an earlier solution: for each portfolio that it names (repeats allowed), the first
    rebalance is done already, at ``value`` and with the share ``traded`` of it.

    Each pass writes the traded shares, which cuts the lineage so the plan of a
    pass never grows with the number of passes.
    """
    spark = positions.sparkSession
    positions = store.write(positions, f"{name}/positions")
    if "rate" not in rebalances.columns:
        rebalances = rebalances.withColumn("rate", F.lit(rate))
    if opening is None:
        rebalances = rebalances.withColumns({"start": F.lit(initial), "known": F.lit(None).cast("double")})
    else:
        rebalances = spark.sql(
            f"SELECT r.*, coalesce(o.value, {initial!r}D) AS start, CASE WHEN r.k = 1 THEN o.traded END AS known FROM {{r}} r "
            "LEFT JOIN (SELECT portfolio_id, max(value) AS value, max(traded) AS traded FROM {o} GROUP BY portfolio_id) o "
            "ON r.portfolio_id = o.portfolio_id", r=rebalances, o=opening)
    rebalances = store.write(rebalances, f"{name}/rebalances")
    traded = spark.sql("SELECT portfolio_id, k, CAST(0.0 AS DOUBLE) AS t FROM {r}", r=rebalances)
    limit = spark.sql("SELECT coalesce(max(k), 0) AS n FROM {r}", r=rebalances).first()["n"] + 1
    for _ in range(limit):
        new = store.write(_traded(positions, _growth(rebalances, traded)), f"{name}/traded")
        diff = spark.sql("SELECT max(r.rate * abs(n.t - coalesce(o.t, 0.0))) AS d FROM {n} n JOIN {r} r "
                         "ON n.portfolio_id = r.portfolio_id AND n.k = r.k LEFT JOIN {o} o "
                         "ON n.portfolio_id = o.portfolio_id AND n.k = o.k", n=new, r=rebalances, o=traded).first()["d"]
        traded = new
        if diff is None or diff <= CONVERGED:
            break
    chain = Window.partitionBy("portfolio_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    valued = _growth(rebalances, traded).withColumn("V", F.col("start") * F.product("x").over(chain))
    text = "SELECT portfolio_id, k, exec_date, rate, S, c, V, V * (1.0 - S - c) AS cash, V * t AS traded_value FROM {g}"
    return spark.sql(text, g=valued)


def daily_values(solved: DataFrame, positions: DataFrame, aligned: DataFrame, days: DataFrame,
                 portfolios: DataFrame, first: str, last: str, initial: float = INITIAL_CASH) -> DataFrame:
    """Value and cash of every portfolio on every market day in [first, last]."""
    spark = solved.sparkSession
    grid = key_day_grid(portfolios, "portfolio_id", days, "trade_date", first, last)
    text = f"""
    WITH u AS (SELECT portfolio_id, trade_date, 1 AS _side, CAST(NULL AS INT) AS _k FROM {{g}}
               UNION ALL SELECT portfolio_id, exec_date, 0, k FROM {{s}}),
    gk AS (SELECT portfolio_id, trade_date, k FROM (SELECT *, last(_k, true) OVER (PARTITION BY portfolio_id
           ORDER BY trade_date, _side ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM u)
           WHERE _side = 1),
    held AS (SELECT gk.portfolio_id, gk.trade_date, sum(p.w / p.entry_price * b.close) AS mult
             FROM gk JOIN {{p}} p ON p.portfolio_id = gk.portfolio_id AND p.k = gk.k AND p.w > 0
             JOIN {{b}} b ON b.ts_code = p.ts_code AND b.trade_date = gk.trade_date
             GROUP BY gk.portfolio_id, gk.trade_date)
    SELECT gk.portfolio_id, gk.trade_date,
           CASE WHEN gk.k IS NULL THEN {initial!r} ELSE s.cash + s.V * coalesce(h.mult, 0.0) END AS value,
           CASE WHEN gk.k IS NULL THEN {initial!r} ELSE s.cash END AS cash
    FROM gk LEFT JOIN {{s}} s ON s.portfolio_id = gk.portfolio_id AND s.k = gk.k
    LEFT JOIN held h ON h.portfolio_id = gk.portfolio_id AND h.trade_date = gk.trade_date"""
    return spark.sql(text, g=grid, s=solved, p=positions, b=aligned)


def trade_ledger(solved: DataFrame, positions: DataFrame, aligned: DataFrame) -> DataFrame:
    """Each name of each rebalance, with its value at the open before and after trading.

    Columns: portfolio_id, k, exec_date, ts_code, open, is_filled (the name has no bar of its own that
    day), value_before, value_after. Names neither held nor bought are left out.
    """
    text = """
    SELECT p.portfolio_id, p.k, s.exec_date, p.ts_code, b.open, b.is_filled,
           p.a * coalesce(s.before, 0.0) AS value_before, p.w * s.V AS value_after
    FROM {p} p JOIN (SELECT *, lag(V) OVER (PARTITION BY portfolio_id ORDER BY k) AS before FROM {s}) s
    ON p.portfolio_id = s.portfolio_id AND p.k = s.k
    JOIN {b} b ON b.ts_code = p.ts_code AND b.trade_date = s.exec_date
    WHERE p.w > 0 OR p.a > 0"""
    return positions.sparkSession.sql(text, p=positions, s=solved, b=aligned)
