"""The landing stream appends each batch to a registered table once, over restarts and repeated batches."""

from pyspark.sql import functions as F

from tostador.streaming import landing

HEADER = "Transaction ID,Item,Quantity"


def write(spark, folder, name, lines):
    """One drop file, made up for the test."""
    spark.createDataFrame([("\n".join([HEADER, *lines]),)], "value string").coalesce(1).write.text(f"{folder}/{name}")


def ids(spark, table):
    return sorted(r.transaction_id for r in spark.read.table(table).collect())


def test_batches_are_appended_once(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS landing_test")
    table, places = "landing_test.bronze_sales", (f"{scratch}/tables", f"{scratch}/checkpoint")
    write(spark, f"{scratch}/in", "a", ["T1,Tea,2", "", "T2,Cake"])
    landing.start_landing_ingest(spark, f"{scratch}/in", table, *places).awaitTermination()
    assert ids(spark, table) == ["T1", "T2"]
    write(spark, f"{scratch}/in", "b", ["T3,Tea,1"])
    landing.start_landing_ingest(spark, f"{scratch}/in", table, *places).awaitTermination()
    rows = spark.read.table(table)
    assert ids(spark, table) == ["T1", "T2", "T3"]
    assert rows.where("_corrupt_record = 'T2,Cake'").count() == 1
    assert rows.groupBy("file_name").agg(F.count_distinct("ingest_datetime").alias("n")).where("n > 1").isEmpty()

    again = rows.where(F.col(landing.BATCH) == "1").drop(landing.BATCH)
    landing.append_batch(again, 1, table, places[0])
    assert ids(spark, table) == ["T1", "T2", "T3"]
