"""Published tables keep comment and properties across writes; balanced writes and compaction."""

import glob
import os

from pyspark.sql import functions as F

from tostador.sources import tables


def test_publish_twice_keeps_one_copy_and_metadata(spark, scratch):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    props = {"quality": "silver", "layer": "silver"}
    for _ in range(2):
        tables.publish_table(df, "meta_db.numbers", scratch, "Numbers for the test", props)
    assert spark.read.table("meta_db.numbers").count() == 5
    meta = tables.table_metadata(spark, "meta_db.numbers")
    assert meta["comment"] == "Numbers for the test"
    assert meta["quality"] == "silver" and meta["layer"] == "silver"


def sizes(folder):
    return sorted(os.path.getsize(f) for f in glob.glob(os.path.join(folder, "*.parquet")))


def test_balanced_write_sizes(spark, scratch):
    rows = spark.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("h"))
    # Most rows stand in one partition, and several partitions are empty.
    uneven = rows.repartition(12, F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 5))
    target, out = 3_000_000, os.path.join(scratch, "balanced")
    tables.balanced_write(uneven, out, target)
    written = sizes(out)
    assert len(written) > 4 and written[0] > 0
    assert all(target / 2 <= size <= 1.5 * target for size in written[1:])
    assert os.listdir(scratch) == ["balanced"]
    back = spark.read.parquet(out)
    assert back.dtypes == rows.dtypes
    assert back.exceptAll(rows).isEmpty() and back.count() == 400_000


def test_balanced_write_of_few_and_of_no_rows(spark, scratch):
    for count in (0, 7):
        out = os.path.join(scratch, f"rows{count}")
        tables.balanced_write(spark.range(count), out)
        assert len(sizes(out)) == 1 and spark.read.parquet(out).count() == count


def test_compact_makes_fewer_files_and_keeps_source(spark, scratch):
    source, target = os.path.join(scratch, "small"), os.path.join(scratch, "compacted")
    spark.range(300_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("h")).repartition(60).write.parquet(source)
    before, setting = sizes(source), spark.conf.get("spark.sql.files.maxPartitionBytes")
    size = 7 * before[-1]
    tables.compact(spark, source, target, size)
    assert sizes(source) == before and spark.conf.get("spark.sql.files.maxPartitionBytes") == setting
    assert len(sizes(target)) < 15 and all(size / 2 <= s <= 1.5 * size for s in sizes(target)[1:])
    assert sorted(r.id for r in spark.read.parquet(target).select("id").collect()) == list(range(300_000))


def test_a_table_is_switched_to_new_files_without_being_dropped(spark, scratch, monkeypatch):
    name = "switch_test.numbers"
    tables.publish_table(spark.range(3), name, scratch, "first", {"layer": "a"})
    said, run = [], spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **kw: said.append(text) or run(text, *args, **kw))
    tables.publish_table(spark.range(5), name, scratch, "second", {"layer": "b"})
    monkeypatch.undo()
    assert not any(text.startswith("DROP") for text in said)
    assert spark.read.table(name).count() == 5
    meta = tables.table_metadata(spark, name)
    assert (meta["comment"], meta["layer"]) == ("second", "b")
    tables.publish_table(spark.range(2).selectExpr("id", "id x"), name, scratch)
    assert spark.read.table(name).columns == ["id", "x"]
