"""The cleaning, repair, gate, star schema and summary on twenty hand-written dirty rows."""

import csv
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tostador.operators import quality
from tostador.plans import sales
from tostador.session import run_time_literal

RUN = dt.datetime(2026, 1, 15, 10, 0, tzinfo=dt.timezone.utc)

# Hand-written till lines covering every repair case; the spaces in rows 2 and 16 are intended.
DIRTY = """Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date
X01,Tea,2,1.50,3.00,Cash,In-store,2024-01-01
X02, Tea ,3,1.50,ERROR,Card,Takeaway,2024-01-06
X03,Tea,UNKNOWN,2.00,8.00,,ERROR,2024-01-07
X04,Tea,1,2.50,2.50,Cash,In-store,2024-01-08
X05,Tea,2,,,Cash,In-store,2024-01-08
X06,Tea,,ERROR,5.00,Cash,In-store,2024-01-08
X07,Tea,2,,10.00,Cash,In-store,2024-01-08
X08,ERROR,3,,10.00,Cash,In-store,2024-01-08
X09,,2,4.00,8.00,UNKNOWN,,2024-01-08
X10,UNKNOWN,2,,,Cash,In-store,2024-01-08
X11,Cake,,3.00,,Cash,In-store,2024-01-08
X12,Cake,,0,6.00,Cash,In-store,2024-01-08
X13,Cake,1,3.00,3.00,Cash,In-store,ERROR
X14,Cookie,,1.10,3.30,Cash,In-store,2024-01-08
X15,ERROR,0,,5.00,Cash,In-store,2024-01-08
X16,Cake,-1,3.00,-3.00, ERROR,In-store,2024-01-08
,Cake,1,3.00,3.00,Cash,In-store,2024-01-08
X04,Cake,1,3.00,3.00,Cash,In-store,2024-01-08
X19,Cake,2.0,3.00,9.00,Cash,In-store,2024-01-08
X20,Cake,2,3.00
"""

# (id, item, quantity, price, total) expected in silver, in input order.
EXPECTED_SILVER = [
    ("X01", "Tea", 2, "1.50", "3.00"),
    ("X02", "Tea", 3, "1.50", "4.50"),
    ("X03", "Tea", 4, "2.00", "8.00"),
    ("X04", "Tea", 1, "2.50", "2.50"),
    ("X05", "Tea", 2, "1.50", "3.00"),
    ("X06", "Tea", 3, "1.50", "5.00"),
    ("X07", "Tea", 2, "1.50", "10.00"),
    ("X08", "Other", 3, "3.33", "10.00"),
    ("X09", "Other", 2, "4.00", "8.00"),
    ("X13", "Cake", 1, "3.00", "3.00"),
    ("X14", "Cookie", 3, "1.10", "3.30"),
    ("X15", "Other", 0, None, "5.00"),
    ("X16", "Cake", -1, "3.00", "-3.00"),
    (None, "Cake", 1, "3.00", "3.00"),
    ("X04", "Cake", 1, "3.00", "3.00"),
    ("X19", "Cake", 3, "3.00", "9.00"),
    ("X20", "Cake", 2, "3.00", "6.00"),
]


@pytest.fixture()
def raw(spark):
    reader = csv.reader(io.StringIO(DIRTY))
    next(reader)
    rows = []
    for fields in reader:
        fields = (fields + [None] * 8)[:8]
        rows.append(tuple(f if f != "" else None for f in fields) + ("/landing/f1.csv", RUN))
    schema = ", ".join(f"{c} string" for c in sales.SALE_FIELDS) + ", file_name string, ingest_datetime timestamp"
    return spark.createDataFrame(rows, schema)


def key(row):
    return tuple("" if v is None else str(v) for v in row)


def _money(v):
    return Decimal(v) if v is not None else None


def test_master_prices_are_lower_medians(raw):
    prices = {r["item"]: r["master_price"] for r in sales.master_prices(raw).collect()}
    assert prices == {"Tea": Decimal("1.50"), "Cake": Decimal("3.00"), "Cookie": Decimal("1.10")}
    approx = {r["item"]: r["master_price"] for r in sales.master_prices(raw, exact=False).collect()}
    assert approx == prices


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_silver_rows(spark, raw, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        silver = sales.clean_sales(raw, sales.master_prices(raw), run_time_literal(RUN))
        got = sorted(
            (r["transaction_id"] or "", r["item"], r["quantity"], r["price_per_unit"], r["total_spent"])
            for r in silver.collect()
        )
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    expected = sorted((i or "", it, q, _money(p), _money(t)) for i, it, q, p, t in EXPECTED_SILVER)
    assert got == expected


def test_categories_dates_and_audit(raw):
    silver = sales.clean_sales(raw, sales.master_prices(raw), run_time_literal(RUN))
    by_id = {r["transaction_id"]: r for r in silver.collect() if r["transaction_id"] != "X04"}
    assert by_id["X03"]["payment_method"] == "Unknown" and by_id["X03"]["location"] == "Unknown"
    assert by_id["X16"]["payment_method"] == " ERROR"
    assert by_id["X13"]["transaction_date"] == dt.date(2026, 1, 15)
    assert by_id["X20"]["transaction_date"] == dt.date(2026, 1, 15)
    assert {r["silver_processed_timestamp"] for r in by_id.values()} == {RUN.replace(tzinfo=None)}
    assert {r["bronze_ingest_datetime"] for r in by_id.values()} == {RUN.replace(tzinfo=None)}


def test_gate_accounts_for_every_row(raw):
    prices = sales.master_prices(raw)
    repaired = sales.repaired(raw, prices)
    summary = quality.gate_summary(repaired, sales.financial_integrity()).first()
    assert (summary["input_rows"], summary["kept_rows"], summary["dropped_rows"]) == (20, 17, 3)
    rejected = sales.rejected_sales(sales.repaired(raw, prices), sales.financial_integrity())
    assert sorted(r["transaction_id"] for r in rejected.collect()) == ["X10", "X11", "X12"]
    assert {r["failed_rule"] for r in rejected.collect()} == {"financial_integrity"}


def test_gate_observation_counts(raw):
    repaired = sales.repaired(raw, sales.master_prices(raw))
    observed, obs = quality.observe_gate(repaired, sales.financial_integrity())
    assert quality.keep_passing(observed, sales.financial_integrity()).count() == 17
    assert obs.get == {"input_rows": 20, "dropped:financial_integrity": 3}


def test_dimensions_and_fact(raw):
    silver = sales.clean_sales(raw, sales.master_prices(raw), run_time_literal(RUN))
    items = sales.dim_item(silver)
    assert items.count() == 8 and items.select("item_key").distinct().count() == 4
    assert sales.dim_location(silver).count() == 3
    unique = {r["item"]: r["price_count"] for r in sales.dim_item_unique(silver).collect()}
    assert unique == {"Tea": 3, "Cake": 1, "Cookie": 1, "Other": 2}
    facts = sales.fact_sales(silver)
    assert facts.count() == 17
    other = facts.join(silver.select(F.sha2("item", 256).alias("item_key"), "item").distinct(), "item_key")
    assert other.where("item = 'Other'").select("item_key").first()[0] == (
        "f97e9da0e3b879f0a9df979ae260a5f7e1371edb127c1862d4f861981166cdc1"
    )


def test_summary_report(spark, raw):
    silver = sales.clean_sales(raw, sales.master_prices(raw), run_time_literal(RUN))
    cal = sales.calendar(spark, "2024-01-01", "2025-12-31")
    got = sorted((tuple(r) for r in sales.sales_summary(sales.fact_sales(silver), cal).collect()), key=key)
    assert got == sorted(
        [
            (2024, "January", "Monday", True, "Año Nuevo", 2, Decimal("3.00"), 1),
            (2024, "January", "Monday", False, None, 20, Decimal("58.80"), 11),
            (2024, "January", "Saturday", True, "Epifanía del Señor / Reyes", 3, Decimal("4.50"), 1),
            (2024, "January", "Sunday", False, None, 4, Decimal("8.00"), 1),
        ],
        key=key,
    )


def test_summary_keeps_out_of_range_facts_when_asked(spark, raw):
    silver = sales.clean_sales(raw, sales.master_prices(raw), run_time_literal(RUN))
    cal = sales.calendar(spark, "2024-01-01", "2025-12-31")
    left = sales.sales_summary(sales.fact_sales(silver), cal, how="left")
    outside = left.where("year IS NULL").first()
    assert outside["total_items_sold"] == 3 and outside["total_revenue"] == Decimal("9.00")


def test_plan_has_no_python_and_broadcasts_calendar(spark, raw):
    silver = sales.clean_sales(raw, sales.master_prices(raw), run_time_literal(RUN))
    cal = sales.calendar(spark, "2024-01-01", "2025-12-31")
    plan = sales.sales_summary(sales.fact_sales(silver), cal)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
