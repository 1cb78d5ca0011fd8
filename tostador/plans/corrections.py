"""Repairs beyond filling gaps: contradicting measures, lost item names, and how far repairs can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tostador.operators import medians, quality, repair
from tostador.plans import sales

# Measure columns of the silver sales, in the order in which they are doubted, with their parsed raw values.
DOUBTED = {"price_per_unit": "parsed_price", "quantity": "parsed_quantity", "total_spent": "parsed_total"}

# Which known measures are hidden together when repairs are tested.
HIDDEN = {
    "price": ("parsed_price",),
    "total": ("parsed_total",),
    "quantity": ("parsed_quantity",),
    "price and total": ("parsed_price", "parsed_total"),
    "price and quantity": ("parsed_price", "parsed_quantity"),
}


def _product(quantity: Column, price: Column) -> Column:
    return quantity.cast("decimal(10,0)") * price


def _without(hidden: tuple[str, ...]) -> dict[str, Column]:
    """The parsed measures with the hidden ones missing."""
    return {c: F.when(F.lit(c not in hidden), F.col(c)) for c in DOUBTED.values()}


def _second_opinion(field: str) -> Column:
    """The measures repaired as if ``field`` were missing; NULL unless they are positive and agree exactly."""
    known = _without((DOUBTED[field],))
    price = repair.fill_from_lookup(known["parsed_price"], F.col("master_price"))
    total = repair.total_from_product(known["parsed_total"], known["parsed_quantity"], price)
    quantity = repair.quantity_from_total(known["parsed_quantity"], total, price)
    price = repair.price_from_total(price, total, quantity)
    values = {"price_per_unit": price, "quantity": quantity, "total_spent": total}
    agree = (quantity > 0) & (price > 0) & (total == _product(quantity, price))
    return F.when(agree, F.struct(F.lit(field).alias("corrected_field"), *(v.alias(c) for c, v in values.items())))


def corrected_sales(raw: DataFrame, prices: DataFrame, processed_at: Column) -> DataFrame:
    """Silver sales in which one wrong measure is put right where total and quantity x price differ.

    Price, quantity and total are doubted in this order. The first that, repaired from the other two and the
    master price, makes all three agree is replaced and named in ``corrected_field``; otherwise the row stays.
    """
    kept = quality.keep_passing(sales.repaired(raw, prices), sales.financial_integrity())
    wrong = F.col("parsed_total") != _product(F.col("parsed_quantity"), F.col("parsed_price"))
    judged = kept.withColumn("_right", F.when(wrong, F.coalesce(*map(_second_opinion, DOUBTED))))
    settled = judged.withColumns({c: F.coalesce(F.col(f"_right.{c}"), F.col(c)) for c in DOUBTED})
    return settled.select(
        *sales.SILVER_COLUMNS[:-1],
        processed_at.alias("silver_processed_timestamp"),
        F.col("_right.corrected_field").alias("corrected_field"),
    )


def items_by_price(raw: DataFrame) -> DataFrame:
    """Prices that stand for one item (price, item): more than half of the votes at that price name it."""
    votes = sales.price_learning_rows(raw).groupBy("price", "item").agg(F.count("*").alias("n"))
    per_price = votes.groupBy("price").agg(F.sum("n").alias("all"), F.max(F.struct("n", "item")).alias("top"))
    return per_price.where(F.col("top.n") * 2 > F.col("all")).select("price", F.col("top.item").alias("item"))


def recovered_item_sales(raw: DataFrame, prices: DataFrame, processed_at: Column) -> DataFrame:
    """Silver sales in which a missing item is named after the sale's own unit price where that stands for one item."""
    marked = raw.withColumn("item_missing", sales.item_is_missing(F.col("item")))
    kept = quality.keep_passing(sales.repaired(marked, prices, carry=["item_missing"]), sales.financial_integrity())
    own = repair.price_from_total(F.col("parsed_price"), F.col("parsed_total"), F.col("parsed_quantity"))
    known = items_by_price(raw).select(F.col("price").alias("_own"), F.col("item").alias("_named"))
    found = F.col("item_missing") & F.col("_named").isNotNull()
    named = kept.withColumn("_own", own).join(known, "_own", "left").withColumn("item_recovered", found)
    return named.withColumn("item", F.when(found, F.col("_named")).otherwise(F.col("item"))).select(
        *sales.SILVER_COLUMNS[:-1], processed_at.alias("silver_processed_timestamp"), "item_recovered"
    )


def repair_accuracy(raw: DataFrame) -> DataFrame:
    """Per item and set of hidden measures, how often repairs bring known values back.

    Each sale with all three measures is tested with a master price in which its own price has no vote. Equal
    sales are counted first, so a test runs once for all of them.
    """
    marked = raw.withColumn("item_missing", sales.item_is_missing(F.col("item")))
    measures = list(DOUBTED.values())
    complete = sales.standardized(marked, carry=["item_missing"]).dropna(subset=measures)
    counted = complete.groupBy("item", "item_missing", *measures).agg(F.count("*").alias("n"))
    votes = medians.medians_without_one(sales.price_learning_rows(raw), ["item"], "price")
    others = F.when(F.col("item_missing"), medians.median_without()).otherwise(medians.median_without(F.col("parsed_price")))
    cases = F.array(
        *(F.struct(F.lit(name).alias("hidden"), *(v.alias(c) for c, v in _without(hidden).items())) for name, hidden in HIDDEN.items())
    )
    tests = counted.join(votes, "item", "left").select(
        "item", "n", others.alias("master_price"), F.struct(*measures).alias("truth"), F.explode(cases).alias("case")
    )
    repaired = sales.repair_steps(tests.select("item", "n", "master_price", "truth", "case.*"))
    kept = quality.passes_all(sales.financial_integrity())
    exact = F.lit(True)
    for column, parsed in DOUBTED.items():
        exact = exact & F.col(column).eqNullSafe(F.col(f"truth.{parsed}"))
    error = F.sum(F.when(kept, (F.col("total_spent") - F.col("truth.parsed_total")) * F.col("n")))
    return repaired.groupBy("item", "hidden").agg(
        F.sum("n").alias("tested_rows"),
        F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("kept_rows"),
        F.sum(F.when(exact, F.col("n")).otherwise(0)).alias("exact_rows"),
        F.coalesce(error, F.lit(0)).cast("decimal(28,2)").alias("revenue_error"),
    )
