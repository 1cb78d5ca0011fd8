"""Work and memory of a task stay the same as tables grow, and the results stay whole. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tostador.operators import diff
from tostador.plans import sales
from tostador.streaming import landing

DAY = dt.datetime(2025, 6, 1)


def raw_sales(spark):
    """Tea costs 1.00 at first and 2.00 later; some sales lack a price, and some lines come twice."""
    rows = []
    for day, price in ((0, "1.00"), (60, "2.00")):
        for i in range(12):
            told = price if i % 3 or day else None
            line = (f"T{day}-{i}", "Tea", "2", told, None, "Cash", "In-store", "2025-06-01", f"f{day}", DAY + dt.timedelta(days=day))
            rows += [line] * (1 + (i % 4 == 0))
    rows.append((None, "Cake", "1", None, "3.00", None, None, None, "f0", DAY))
    names = ", ".join(f"{c} string" for c in sales.RAW_COLUMNS[:-1])
    return spark.createDataFrame(rows, f"{names}, ingest_datetime timestamp")


def test_change_feed_equals_the_difference_of_two_rebuilds(spark):
    raw, cut, now = raw_sales(spark), F.lit(DAY + dt.timedelta(days=30)), F.lit(DAY)
    earlier = raw.where(F.col("ingest_datetime") < cut)
    old, new = (sales.clean_sales(r, sales.master_prices(r), now) for r in (earlier, raw))
    rebuilt = spark_rows(diff.multiset_diff(old, new, sales.SILVER_COLUMNS[:-1]))
    assert spark_rows(sales.silver_changes(raw, cut)) == rebuilt
    assert {row[-1] for row in rebuilt} == {("val", "inserted"), ("val", "deleted")}


def test_texts_are_parsed_once_however_rows_are_filtered(spark):
    priced = sales.standardized(raw_sales(spark)).where("parsed_price is not null").select("parsed_price")
    assert priced._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_small_drop_files_share_a_batch(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS landing_batches")
    for i in range(3):
        text = f"Transaction ID,Item\nT{i},Tea"
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/in/{i}")
    table = "landing_batches.bronze_sales"
    stream = landing.start_landing_ingest(
        spark, f"{scratch}/in", table, f"{scratch}/tables", f"{scratch}/checkpoint", max_bytes_per_trigger=1_000_000
    )
    stream.awaitTermination()
    rows = spark.read.table(table)
    assert (rows.count(), rows.select(landing.BATCH).distinct().count()) == (3, 1)


def test_equal_price_texts_are_counted_before_they_are_parsed(spark):
    votes = sales.price_votes(raw_sales(spark))
    plan = votes._jdf.queryExecution().optimizedPlan().toString()
    counting, below = plan[plan.rindex("Aggregate") :].split("\n", 1)
    assert "RLIKE" in counting and "RLIKE" not in below  # a group's result is parsed, not its rows
    assert sorted((r.item, str(r.price), r.votes) for r in votes.collect()) == [("Tea", "1.00", 10), ("Tea", "2.00", 15)]
