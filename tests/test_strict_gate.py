"""The strict gate's two published tables hold every sale once, each judged as a plain reading of the rules does."""

from collections import Counter
from decimal import Decimal

from tests.helpers import data_dir
from tostador.plans import jobs


def plain_failures(row):
    quantity, price, total = row.quantity, row.price_per_unit, row.total_spent
    checks = {
        "financial_integrity": quantity is not None and total is not None,
        "positive_quantity": quantity is not None and quantity > 0,
        "nonnegative_total": total is not None and total >= 0,
        "consistent_total": None not in (quantity, price, total) and abs(total - quantity * price) <= Decimal("0.01"),
    }
    return [rule for rule, passed in checks.items() if not passed]


def test_strict_and_quarantined_sales(spark):
    folder = data_dir("sf0.001")
    counts = {r.rule_name: r.failed_rows for r in jobs.strict_quality_gate(spark, folder).collect()}
    kept = spark.read.table(jobs.TILL_TABLES.name("silver_sales_strict")).collect()
    failing = spark.read.table(jobs.TILL_TABLES.name("quarantine_strict")).collect()
    assert kept and not any(map(plain_failures, kept))
    assert failing and all(r.failed_rule.split(",") == plain_failures(r) for r in failing)
    raw = spark.read.parquet(f"{folder}/pos_sales.parquet").select("transaction_id").collect()
    assert Counter(r.transaction_id for r in kept + failing) == Counter(r.transaction_id for r in raw)
    expected = Counter(rule for r in failing for rule in plain_failures(r))
    assert counts == {**dict.fromkeys(counts, 0), **expected, "all": len(failing)} and len(counts) == 5
