import datetime as dt

from pyspark.sql import functions as F

from alphapanel.plans import ingest, monthly
from alphapanel.sources.store import TableStore, session_root
from alphapanel.streaming import quotes
from tests.support import assert_matches_sql


def test_stream_daily_quotes_equals_rebuild(spark, sf001):
    assert_matches_sql(quotes.stream_daily_quotes(spark, sf001), ingest.CURATED_QUOTES_SQL, sf001,
                       ["ts_code", "trade_date"])


def test_stream_monthly_quotes_equals_rebuild(spark, sf001):
    assert_matches_sql(quotes.stream_monthly_quotes(spark, sf001), monthly.MONTHLY_QUOTES_SQL, sf001,
                       ["ts_code", "month_end"])


def test_upsert_equals_rebuild(spark, sf001):
    assert_matches_sql(quotes.upsert_daily_quotes(spark, sf001), ingest.CURATED_QUOTES_SQL, sf001,
                       ["ts_code", "trade_date"])


def _raw(spark, rows):
    schema = ("ts_code string, trade_date string, open double, high double, low double, close double, "
              "pre_close double, change double, pct_chg double, vol double, amount double, loaded_at timestamp, "
              "batch_id long")
    return spark.createDataFrame(rows, schema)


def _row(code, day, close, loaded, batch):
    return (code, day, 1.0, 2.0, 1.0, close, None, None, None, 10.0, None, loaded, batch)


def test_upsert_stop_restart_and_replay(spark):
    # Made-up deliveries: a late revision in batch 3 and a bad date in batch 2.
    t = dt.datetime
    rows = [_row("A.XH", "20200102", 10.0, t(2020, 1, 2, 18), 1), _row("A.XH", "20200103", 11.0, t(2020, 1, 3, 18), 1),
            _row("A.XH", "20200230", 11.0, t(2020, 1, 3, 18), 2), _row("B.XZ", "20200203", 5.0, t(2020, 2, 3, 18), 2),
            _row("a.xh ", "20200102", 12.0, t(2020, 2, 9, 18), 3)]
    raw = _raw(spark, rows)
    store = TableStore(spark, f"{session_root(spark)}/alphapanel-tests/upsert-{dt.datetime.now().timestamp()}")
    merger = quotes.QuoteMerger(store, "q")
    quotes.upsert_batches(spark, raw, merger, steps=3, stop_after=1)
    assert merger.curated().count() == 2
    quotes.upsert_batches(spark, raw, merger, steps=3)
    got = {(r.ts_code, str(r.trade_date)): r.close for r in merger.curated().collect()}
    assert got == {("A.XH", "2020-01-02"): 12.0, ("A.XH", "2020-01-03"): 11.0, ("B.XZ", "2020-02-03"): 5.0}
    merger.merge(_raw(spark, rows[3:4]), "replay")
    again = {(r.ts_code, str(r.trade_date)): r.close for r in merger.curated().collect()}
    assert again == got
    assert merger.quarantined().count() == 1


def test_upsert_takes_batches_that_land_later(spark):
    # Made-up deliveries: batch 2 lands after batch 3, and batch 1 holds a bad date.
    t = dt.datetime
    rows = [_row("A.XH", "20200230", 1.0, t(2020, 1, 2), 1), _row("\tA.XH ", "20200102", 10.0, t(2020, 1, 2), 1),
            _row("A.XH", "20200103", 11.0, t(2020, 1, 3), 3), _row("A.XH", "20200106", 12.0, t(2020, 1, 6), 2)]
    store = TableStore(spark, f"{session_root(spark)}/alphapanel-tests/late-{dt.datetime.now().timestamp()}")
    merger = quotes.QuoteMerger(store, "q")
    quotes.upsert_batches(spark, _raw(spark, rows[:3]), merger, steps=2)
    quotes.upsert_batches(spark, _raw(spark, rows), merger, steps=2)
    assert {(r.ts_code, r.close) for r in merger.curated().collect()} == {("A.XH", 10.0), ("A.XH", 11.0), ("A.XH", 12.0)}
    assert merger.quarantined().count() == 1


def test_refresh_applies_rows_that_land_after_the_first_run(spark, sf001, tmp_path):
    from alphapanel.plans import factors, refresh

    tables = ["daily_quotes", *refresh.OTHER_TABLES]
    for table in tables:
        raw = spark.read.parquet(f"{sf001}/{table}.parquet")
        early = {"daily_quotes": "batch_id < 3000", "daily_basic": "trade_date < '20190101'"}.get(table, "true")
        raw.where(early).write.parquet(f"{tmp_path}/{table}.parquet")
    before = refresh.incremental_factor_refresh(spark, str(tmp_path), loads=1).count()
    for table in ("daily_quotes", "daily_basic"):
        raw = spark.read.parquet(f"{sf001}/{table}.parquet")
        late = {"daily_quotes": "batch_id >= 3000", "daily_basic": "trade_date >= '20190101' OR trade_date IS NULL"}[table]
        raw.where(late).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
    after = refresh.incremental_factor_refresh(spark, str(tmp_path), loads=1)
    assert after.count() > before
    assert_matches_sql(after, factors.FACTOR_PANEL_SQL, sf001, ["ts_code", "trade_date"])


def test_incremental_refresh_equals_rebuild_after_stop(spark, sf001):
    from alphapanel.plans import factors, refresh

    run = f"test-{dt.datetime.now().timestamp()}"
    partial = refresh.incremental_factor_refresh(spark, sf001, run=run, loads=3, stop_after=1)
    assert partial.count() > 0
    full = refresh.incremental_factor_refresh(spark, sf001, run=run, loads=3)
    assert_matches_sql(full, factors.FACTOR_PANEL_SQL, sf001, ["ts_code", "trade_date"])


def test_stream_portfolio_value_equals_batch(spark, sf001):
    from alphapanel.plans import backtest
    from alphapanel.streaming.portfolio import stream_portfolio_value

    streamed = {(r.portfolio_id, r.trade_date): (r.value, r.cash) for r in stream_portfolio_value(spark, sf001).collect()}
    batch = {(r.portfolio_id, r.trade_date): (r.value, r.cash) for r in backtest.portfolio_value(spark, sf001).collect()}
    assert streamed.keys() == batch.keys() and len(batch) > 0
    for k, (v, c) in batch.items():
        assert abs(streamed[k][0] - v) <= 1e-9 * abs(v) and abs(streamed[k][1] - c) <= 1e-6 + 1e-9 * abs(c)


def test_values_are_revised_from_the_touched_month_on(spark, sf001):
    """Quotes land as history, then the last months, then late rows of one month in between."""
    from alphapanel.plans import backtest
    from alphapanel.streaming.portfolio import ValuingMerger

    raw = spark.read.parquet(f"{sf001}/daily_quotes.parquet").withColumn("day", F.regexp_replace("trade_date", "-", ""))
    late = "coalesce(day LIKE '202208%' AND ts_code < '3', false)"
    newest = "coalesce(day >= '20230701', false)"
    store = TableStore(spark, f"{session_root(spark)}/alphapanel-tests/valued-{dt.datetime.now().timestamp()}")
    merger = ValuingMerger(store, "v", sf001)

    def versions():
        return {r.value: r.version for r in store.read(f"{merger.state}/portfolio_value/index").collect()}

    merger.merge(raw.where(f"NOT {late} AND NOT {newest}").drop("day"), "history")
    before = versions()
    merger.merge(raw.where(f"{newest} AND NOT {late}").drop("day"), "newest")
    after = versions()
    assert min(before) == 202102 and max(after) == 202309
    assert all(after[m] == v for m, v in before.items() if m < 202307) and not set(before.values()) & {after[202307]}
    merger.merge(raw.where(late).drop("day"), "late")
    assert all((versions()[m] == v) == (m < 202208) for m, v in after.items())

    streamed = {(r.portfolio_id, r.trade_date): (r.value, r.cash) for r in merger.values().collect()}
    batch = {(r.portfolio_id, r.trade_date): (r.value, r.cash) for r in backtest.portfolio_value(spark, sf001).collect()}
    assert streamed.keys() == batch.keys()
    for k, (value, cash) in batch.items():
        assert abs(streamed[k][0] - value) <= 1e-9 * value and abs(streamed[k][1] - cash) <= 1e-9 * value


def test_waiting_files_are_merged_in_few_steps(spark, tmp_path):
    """Made-up deliveries: twelve files with quotes of one month, each revising the last day and holding a bad date."""
    for k in range(1, 13):
        loaded = dt.datetime(2020, 1, k, 18)
        _raw(spark, [_row("A.XH", f"202001{k:02d}", float(k), loaded, k), _row("A.XH", "20200131", float(k), loaded, k),
                     _row("A.XH", "20200230", 1.0, loaded, k)]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/daily_quotes.parquet")
    found = {r.trade_date.day: r.close for r in quotes.stream_daily_quotes(spark, str(tmp_path)).collect()}
    assert found == {k: float(k) for k in range(1, 13)} | {31: 12.0}
    bad = quotes.QuoteMerger(TableStore.for_inputs(spark, str(tmp_path)), f"stream/{quotes.DEFAULT_RUN}").quarantined()
    assert bad.count() == 12 and 1 < bad.select("delivery").distinct().count() <= quotes.CATCH_UP_BATCHES


def test_a_stopped_merge_leaves_no_row_twice(spark, monkeypatch):
    """The job ends after merging and before it writes that down; later the same batches are cut into other steps."""
    t = dt.datetime(2020, 1, 2, 18)  # made-up deliveries, one bad date in each batch
    raw = _raw(spark, [_row("A.XH", day, 10.0, t, batch) for batch in range(1, 7) for day in (f"2020010{batch}", "20200230")])
    store = TableStore(spark, f"{session_root(spark)}/alphapanel-tests/stopped-{dt.datetime.now().timestamp()}")
    merger = quotes.QuoteMerger(store, "q")
    with monkeypatch.context() as stop:
        stop.setattr(quotes.BatchLedger, "record", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        try:
            quotes.upsert_batches(spark, raw, merger, steps=2)
        except KeyboardInterrupt:
            pass
    assert merger.quarantined().count() == 3
    quotes.upsert_batches(spark, raw, merger, steps=3)
    assert merger.curated().count() == 6 and merger.quarantined().count() == 6


def test_a_merge_writes_no_more_than_its_delivery(spark, monkeypatch):
    """Made-up deliveries that all touch one month; the layers are folded once more than three wait."""
    monkeypatch.setattr(quotes, "MOST_LAYERS", 3)
    store = TableStore(spark, f"{session_root(spark)}/alphapanel-tests/layers-{dt.datetime.now().timestamp()}")
    merger = quotes.QuoteMerger(store, "q", monthly=True)
    folds = []
    monkeypatch.setattr(merger, "fold", lambda fold=merger.fold: (folds.append(k), fold()))
    for k in range(1, 7):
        loaded = dt.datetime(2020, 1, k, 18)
        merger.merge(_raw(spark, [_row("A.XH", f"202001{k:02d}", float(k), loaded, k), _row("A.XH", "20200110", float(k), loaded, k)]), f"d{k}")
        assert {r.trade_date.day: r.close for r in merger.curated().collect()} == {i: float(i) for i in range(1, k + 1)} | {10: float(k)}
        assert [r.close for r in merger.monthly_quotes().collect()] == [float(k)]
        assert spark.read.parquet(store.parts(merger.layers_name, "delivery")[f"d{k}"]).count() == 2
    assert folds == [4]
