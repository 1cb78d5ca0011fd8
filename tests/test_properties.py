"""Properties of the repair and the reports over the sf0.01 tables."""

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tostador.plans import jobs


def test_repairs_never_change_a_present_value(spark):
    f = jobs._Flow(jobs.read(spark, data_dir("sf0.01"), "pos_sales"))
    r = f.repaired
    changed = r.where(
        (F.col("parsed_quantity").isNotNull() & (F.col("quantity") != F.col("parsed_quantity")))
        | (F.col("parsed_total").isNotNull() & (F.col("total_spent") != F.col("parsed_total")))
        | (F.col("parsed_price").isNotNull() & (F.col("price_per_unit") != F.col("parsed_price")))
    )
    assert changed.count() == 0


def test_kept_and_rejected_rows_account_for_every_input_row(spark):
    folder = data_dir("sf0.01")
    raw = jobs.read(spark, folder, "pos_sales").count()
    assert jobs.clean_sales(spark, folder).count() + jobs.rejected_sales(spark, folder).count() == raw


def test_report_reconciles_with_facts(spark):
    row = jobs.summary_reconciliation(spark, data_dir("sf0.01")).first()
    assert row["matches"] is True
    assert row["report_revenue"] == row["in_range_revenue"]


def test_shares_sum_to_one_and_every_fact_has_dimension_keys(spark):
    folder = data_dir("sf0.01")
    total = jobs.payment_method_mix(spark, folder).agg(F.sum("revenue_share")).first()[0]
    assert abs(total - 1.0) < 1e-9
    assert jobs.orphan_fact_keys(spark, folder).count() == 0
    by_item = jobs.revenue_by_item(spark, folder).agg(F.sum("revenue")).first()[0]
    facts = jobs.fact_sales(spark, folder).agg(F.sum("total_spent")).first()[0]
    assert by_item == facts
