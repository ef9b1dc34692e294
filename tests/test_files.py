import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from alphapanel.sources.files import read_feed, read_symbol_files, read_table, write_panel, write_table


def test_per_symbol_csv_scan_and_round_trips(spark):
    # Made-up per-symbol files, one with a bad date.
    folder = tempfile.mkdtemp(prefix="alphapanel-csv-")
    files = {"000001.XZ.csv": "trade_date,close\n20200102,10.5\n20200103,11.0\n",
             "600000.XH.csv": "trade_date,close\n20200102,7.25\n20200230,8.0\n"}
    for name, body in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    schema = T.StructType([T.StructField("trade_date", T.StringType()), T.StructField("close", T.DoubleType())])
    df = read_symbol_files(spark, folder, schema, date_columns=("trade_date",))
    got = sorted(((r.ts_code, r.trade_date, r.close) for r in df.collect()), key=str)
    assert got == sorted([("000001.XZ", dt.date(2020, 1, 2), 10.5), ("000001.XZ", dt.date(2020, 1, 3), 11.0),
                          ("600000.XH", None, 8.0), ("600000.XH", dt.date(2020, 1, 2), 7.25)], key=str)

    out = tempfile.mkdtemp(prefix="alphapanel-out-")
    write_panel(df, os.path.join(out, "panel"), fmt="csv")
    back = read_table(spark, os.path.join(out, "panel"), T.StructType([
        T.StructField("trade_date", T.DateType()), T.StructField("close", T.DoubleType()),
        T.StructField("ts_code", T.StringType())]))
    assert sorted(((r.ts_code, r.trade_date, r.close) for r in back.collect()), key=str) == got
    write_table(df, os.path.join(out, "table.parquet"))
    assert spark.read.parquet(os.path.join(out, "table.parquet")).count() == 4


def test_csv_columns_are_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="alphapanel-csv-")
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("close,extra,trade_date\n7.5,x,2020-01-02\n")
    schema = T.StructType([T.StructField("trade_date", T.DateType()), T.StructField("close", T.DoubleType())])
    assert [tuple(r) for r in read_table(spark, folder, schema).collect()] == [(dt.date(2020, 1, 2), 7.5)]


def test_feed_files_may_order_their_columns_differently(spark, tmp_path):
    # Made-up files: other orders, an unknown column, a missing one, white space, quotes and empty cells.
    (tmp_path / "a.csv").write_text('code,day,note,price\nA," 1 ","say ""hi"", ok",0.1\nA,2,,1e-7\n')
    (tmp_path / "b.csv").write_text('price,extra,note,day,code\n2.5,x,"",3,B\nbad,y, n ,4,B\n')
    (tmp_path / "c.csv").write_text("day,code,price\n5,C,7\n")
    (tmp_path / "d.csv").write_text("code,day,note,price\n")
    schema = T.StructType().add("code", "string").add("day", "string").add("price", "double").add("note", "string")
    got = sorted(map(tuple, read_feed(spark, str(tmp_path), schema).collect()))
    assert got == [("A", " 1 ", 0.1, 'say "hi", ok'), ("A", "2", 1e-7, None), ("B", "3", 2.5, ""), ("B", "4", None, " n "),
                   ("C", "5", 7.0, None)]


def test_rows_of_feed_files_are_not_shuffled(spark, tmp_path):
    # Made-up files, one folder per symbol; without size limits for small tables the join must still send only the headers.
    for symbol, body in {"A": "code,price\nA,1\n", "B": "price,code\n2,B\n"}.items():
        (tmp_path / f"symbol={symbol}").mkdir()
        (tmp_path / f"symbol={symbol}" / "part.csv").write_text(body)
    schema = T.StructType().add("code", "string").add("price", "double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = read_feed(spark, str(tmp_path), schema)
        plan = feed._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, feed.collect())) == [("A", 1.0), ("B", 2.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
