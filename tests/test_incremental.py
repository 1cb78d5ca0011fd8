"""The summary kept load by load equals one computed anew, also when a load is applied twice."""

import datetime as dt

import pytest

from tests.helpers import spark_rows
from tests.test_load_refresh import made_up_sales
from tostador.functions.dates import utc_date
from tostador.plans import incremental, sales


@pytest.mark.parametrize("again", [False, True])
def test_summary_of_loads_equals_a_rebuild(spark, scratch, again):
    raw = made_up_sales(spark, days=4, per_day=12, seed=9).persist()
    calendar = sales.calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    log = incremental.LoadLog(spark, scratch)
    for k in range(5):
        day = dt.date(2024, 3, 1) + dt.timedelta(days=k)
        load = raw.where(utc_date(raw.ingest_datetime) == day)
        for _ in range(1 + again):
            report = incremental.refresh_summary(spark, log, day.isoformat(), load, calendar)
        so_far = raw.where(utc_date(raw.ingest_datetime) <= day)
        silver = sales.clean_sales(so_far, sales.master_prices(so_far), sales.F.current_timestamp())
        expected = sales.sales_summary(sales.fact_sales(silver), calendar)
        assert spark_rows(report) == spark_rows(expected, report.columns)


def test_alike_sales_without_a_price_are_kept_as_one_row(spark, scratch):
    sale = ("Tea", "2", None, None, "Cash", "In-store", "2024-03-01", "f", dt.datetime(2024, 3, 1))
    names = ", ".join(f"{c} string" for c in sales.RAW_COLUMNS[:-1])
    raw = spark.createDataFrame([(f"T{k}", *sale) for k in range(50)], f"{names}, ingest_datetime timestamp")
    calendar = sales.calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    log = incremental.LoadLog(spark, scratch)
    assert incremental.refresh_summary(spark, log, "1", raw, calendar).isEmpty()
    assert [r.sales for r in log.read("sales").collect()] == [50]
    priced = raw.limit(1).withColumn("price_per_unit", sales.F.lit("1.50"))
    (row,) = incremental.refresh_summary(spark, log, "2", priced, calendar).collect()
    assert (row.total_items_sold, str(row.total_revenue), row.total_transactions) == (102, "153.00", 51)
