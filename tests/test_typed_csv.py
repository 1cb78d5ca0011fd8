"""CSV folders are read in splits, with types that follow from all values and texts kept exactly."""

import datetime as dt

from tostador.plans import refresh
from tostador.sources import typed_csv
from tostador.sources.tables import table_metadata

# Texts made up to meet the edges of CSV.
TEXTS = ["plain", " outer ", "a,b", 'say "hi"', '"', "back\\slash", '\\"', "tab\tinside", "\t", "é", "é", "#", " ", "ERROR", "'"]


def written(spark, folder, rows, schema, files=3):
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    spark.createDataFrame(rows, schema).repartition(files).write.options(**options).csv(folder)
    return folder


def test_types_and_texts_come_back(spark, scratch):
    rows = [(k, t, k * 0.5, dt.date(2024, 1, 1 + k), 5_000_000_000 + k, "2024-02-30" if k else None) for k, t in enumerate(TEXTS)]
    rows.append((None, None, None, None, None, None))
    schema = "`Line No` int, item string, price double, day date, big bigint, `odd.day` string"
    folder = written(spark, f"{scratch}/files", rows, schema)
    found = typed_csv.read_typed(spark, folder)
    expected = "struct<Line No:int,item:string,price:double,day:date,big:bigint,odd.day:string,file_name:string>"
    assert found.schema.simpleString() == expected
    got = found.collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(rows, key=str)
    assert all(r.file_name.startswith("file:") and r.file_name.endswith(".csv") for r in got)


def test_one_value_decides_over_all_files(spark, scratch):
    rows = [(str(k), "1.5") for k in range(50)] + [("ERROR", "7")]
    types = typed_csv.column_types(typed_csv.read_texts(spark, written(spark, f"{scratch}/f", rows, "a string, b string", 5)))
    assert types == {"a": "string", "b": "double"}


def test_one_large_file_is_read_by_several_tasks(spark, scratch):
    folder = written(spark, f"{scratch}/large", [(k, "x" * 50) for k in range(30_000)], "a int, b string", files=1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        rows = typed_csv.read_typed(spark, folder)
        assert rows.rdd.getNumPartitions() >= 5
        assert rows.selectExpr("count(*)", "sum(a)", "count(distinct file_name)").first()[:] == (30_000, 30_000 * 29_999 // 2, 1)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_the_table_has_its_comment_and_layer(spark, scratch):
    folder = written(spark, f"{scratch}/t", [(1, "a")], "a int, b string")
    refresh.publish_typed_bronze(spark, folder, "typed_csv_test.bronze", f"{scratch}/tables", dt.datetime(2026, 5, 1))
    assert spark.read.table("typed_csv_test.bronze").dtypes[-1] == ("ingest_datetime", "timestamp")
    assert table_metadata(spark, "typed_csv_test.bronze")["layer"] == "bronze"
