"""The full refresh publishes every table with metadata, logs gate counts, and reruns cleanly."""

import datetime as dt

from tostador.operators import diff
from tostador.plans import refresh
from tostador.sources.csv_lines import STANDARD_HEADER
from tostador.sources.tables import table_metadata

RUN = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

# Invented drop files: two layouts, a malformed but repairable line, an empty line and
# one sale that cannot be repaired (T5).
FILES = {
    "/landing/a.csv": [
        STANDARD_HEADER,
        "T1,Tea,2,1.50,3.00,Cash,In-store,2024-01-01",
        "T2,Tea,,1.50,4.50,Cash,Takeaway,2024-01-06",
        "",
        "T3,Cake,1",
    ],
    "/landing/b.csv": [
        "transaction_date,transaction_id,location,item,quantity,price_per_unit,total_spent,payment_method",
        "2024-12-25,T4,Delivery,Cake,2,3.00,,Credit Card",
        "ERROR,T5,In-store,ERROR,1,,,Cash",
    ],
}


def lines(spark):
    rows = [(p, i + 1, line) for p, text in FILES.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_full_refresh_publishes_and_reruns_cleanly(spark, scratch):
    tables = refresh.SalesTables("refresh_test")
    start, end = dt.date(2024, 1, 1), dt.date(2025, 12, 31)
    counts = refresh.full_refresh(spark, lines(spark), scratch, start, end, RUN, tables)
    assert counts == {"input_rows": 5, "dropped:financial_integrity": 1}
    silver_1 = spark.read.table(tables.silver).collect()
    summary_1 = sorted(tuple(r) for r in spark.read.table(tables.summary).collect())
    refresh.full_refresh(spark, lines(spark), scratch, start, end, RUN, tables)
    silver_2 = spark.read.table(tables.silver)
    again = spark.createDataFrame(silver_1, silver_2.schema)
    assert diff.multiset_diff(again, silver_2, silver_2.columns).count() == 0
    assert sorted(tuple(r) for r in spark.read.table(tables.summary).collect()) == summary_1
    assert {r["transaction_id"] for r in silver_1} == {"T1", "T2", "T3", "T4"}
    for name, layer in [
        (tables.bronze, "bronze"), (tables.prices, "silver"), (tables.silver, "silver"),
        (tables.calendar, "silver"), (tables.dim_item, "gold"), (tables.dim_location, "gold"),
        (tables.fact, "gold"), (tables.summary, "gold"), (tables.quality_log, "silver"),
    ]:
        meta = table_metadata(spark, name)
        assert meta["layer"] == layer and meta["quality"] == layer and meta.get("comment"), name
    log = spark.read.table(tables.quality_log).first()
    assert (log["rule_name"], log["input_rows"], log["dropped_rows"]) == ("financial_integrity", 5, 1)
    bronze = {r["transaction_id"]: r for r in spark.read.table(tables.bronze).collect()}
    assert bronze["T3"]["_corrupt_record"] == "T3,Cake,1"
    assert bronze["T4"]["location"] == "Delivery" and bronze["T4"]["transaction_date"] == "2024-12-25"
