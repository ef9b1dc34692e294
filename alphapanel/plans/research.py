"""The whole study as one restartable job: raw feeds to the model strategy's backtest report.

Stages, each written under ``research/<run>`` of the landing folder's store:
ingest of every raw feed (curated tables and quarantines), the universe, the
nine monthly tables, the factor panel, the per-fold model matrix, GBT and
kernel walk-forward predictions, the model rebalance table, daily bars, and the
backtest of the signals as portfolio 'model' (entry prices, daily values, annual
returns, report). A stage whose table is complete is read instead of rebuilt, so calling the job again resumes
at the first unfinished stage. Unless named, a run belongs to the raw files and
the code as they are, so new data starts a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphapanel.plans import factors, ingest, modelling, models
from alphapanel.plans.backtest import Backtest, market_days_of
from alphapanel.plans.inputs import CuratedInputs
from alphapanel.plans.monthly import MonthlyTables
from alphapanel.session import tune
from alphapanel.sources.raw import read_raw

RAW_TABLES = ["daily_quotes", "daily_basic", "price_limits", "adj_factors", "money_flows", "fin_indicators",
              "income_statements", "balance_sheets", "cash_flows", "index_members", "suspensions", "target_weights"]


def _quarantine(spark: SparkSession, input_dir: str, table: str) -> DataFrame | None:
    raw = read_raw(spark, input_dir, table)
    if table == "daily_quotes":
        return ingest.split_valid(ingest.validate_quotes(raw))[1]
    if table in ingest.DAILY_VALUES:
        return ingest.split_valid(ingest.validate_daily(raw, table))[1]
    if table in ingest.STATEMENT_VALUES:
        return ingest.split_valid(ingest.validate_statements(raw, table))[1]
    if table == "index_members":
        return ingest.split_valid(ingest.validate_members(raw))[1]
    if table == "suspensions":
        return ingest.split_valid(ingest.validate_suspensions(raw))[1]
    return None


def research_run(spark: SparkSession, input_dir: str, run: str | None = None) -> DataFrame:
    """Run (or resume) the full study and return the model portfolio's backtest report."""
    tune(spark)
    store = models.run_store(spark, input_dir, run, "research", RAW_TABLES)

    def stage(name: str, build, partition_by: tuple[str, ...] = ()) -> DataFrame:
        return store.read(name) if store.exists(name) else store.write(build(), name, partition_by)

    raw_inputs = CuratedInputs(spark, input_dir)
    for table in RAW_TABLES:
        stage(f"curated/{table}", lambda t=table: raw_inputs.table(t))
        bad = _quarantine(spark, input_dir, table)
        if bad is not None:
            stage(f"quarantine/{table}", lambda b=bad: b)
    inputs = CuratedInputs(spark, input_dir, store=store)
    universe = stage("universe", lambda: ingest.universe(inputs.table("index_members")))
    monthly = {name: stage(f"monthly/{name}", lambda f=frame: f)
               for name, frame in MonthlyTables(inputs, universe).frames().items()}
    panel = stage("factor_panel", lambda: factors.factor_panel_of(factors.align_panel(monthly)))
    matrix = stage("fold_model_matrix", lambda: modelling.fold_matrix_of(spark, panel), ("fold",))
    gbt = models.gbt_predictions(matrix, store, "predictions/gbt")
    kernel = models.kernel_predictions(matrix, store, "predictions/kernel")
    bt = Backtest(spark, input_dir, name="model", store=store, inputs=inputs, resume=True)
    signals = stage("signals/model_rebalance",
                    lambda: models.model_signals_of(gbt, kernel, market_days_of(bt.bars(), None)))
    bt.weights = spark.sql("SELECT 'model' AS portfolio_id, trade_date, ts_code, weight FROM {s}", s=signals)
    return bt.report()
