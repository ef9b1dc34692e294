import datetime as dt

import pytest

from alphapanel.plans import upkeep
from alphapanel.sources.store import TableStore, session_root


@pytest.fixture()
def store(spark):
    return TableStore(spark, f"{session_root(spark)}/alphapanel-tests/store-{dt.datetime.now().timestamp()}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_held_table_still_reads_after_it_is_written_again(spark, store):
    held = store.write(spark.createDataFrame([(1,)], "x int"), "t")
    store.write(spark.createDataFrame([(2,)], "x int"), "t")
    assert _rows(held) == [(1,)] and _rows(store.read("t")) == [(2,)]


def test_replaced_partitions_leave_the_others(spark, store):
    schema = "x int, month int"
    store.replace_partitions(spark.createDataFrame([(1, 1), (2, 2), (3, 3)], schema), "t", "month", [1, 2, 3])
    held = store.read_partitions("t", "month")
    store.replace_partitions(spark.createDataFrame([(20, 2)], schema), "t", "month", [2, 3])
    assert _rows(store.read_partitions("t", "month").select("x", "month")) == [(1, 1), (20, 2)]
    assert _rows(held.select("x")) == [(1,), (2,), (3,)]


def test_a_write_stopped_before_the_switch_loses_nothing(spark, store, monkeypatch):
    schema = "x int, month int"
    store.replace_partitions(spark.createDataFrame([(1, 1)], schema), "t", "month", [1])
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "write", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            store.replace_partitions(spark.createDataFrame([(9, 1)], schema), "t", "month", [1])
    assert _rows(store.read_partitions("t", "month").select("x")) == [(1,)]


def test_an_empty_first_delivery_gives_an_empty_table(spark, store):
    store.replace_partitions(spark.createDataFrame([], "x int, month int"), "t", "month", [])
    assert store.read_partitions("t", "month").count() == 0


def test_upkeep_spares_held_versions_and_those_of_others(spark, store):
    numbers = spark.range(1000).repartition(7)
    other = TableStore(spark, store.root)
    other.write(numbers, "t")
    for _ in range(3):
        store.write(numbers, "t")
    with store.holding("t") as held:
        store.write(numbers, "t")
        before = store.size("t")
        store.tidy("t")
        assert before[0] == 35 and held.count() == 1000
        assert store.size("t")[0] == 7 + 7 + 1  # the other's version, the held one, the merged one
    store.tidy("t")
    after = store.size("t")
    assert after[0] == 8 and after[1] < before[1] and _rows(store.read("t")) == [(i,) for i in range(1000)]
    store.tidy("t")
    assert store.size("t") == after


def test_upkeep_stopped_while_merging_leaves_the_table_whole(spark, store, monkeypatch):
    store.write(spark.range(100).repartition(3), "t")
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "discard", lambda *args, **kwargs: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            store.tidy("t")
    assert store.read("t").count() == 100
    store.tidy("t")
    assert store.read("t").count() == 100 and store.size("t")[0] == 1


def test_repeated_loads_do_not_pile_up(spark, odd):
    first = {r.table_name: r for r in upkeep.table_upkeep(spark, odd, loads=1).collect()}
    rows = {r.table_name: r for r in upkeep.table_upkeep(spark, odd, loads=2).collect()}
    assert len(rows) == 12
    for name, row in rows.items():
        assert row.n_rows == first[name].n_rows and row.files_after <= first[name].files_after
        assert row.files_after < row.files_before and row.bytes_after < row.bytes_before
        assert row.bytes_after <= 1.02 * first[name].bytes_after
