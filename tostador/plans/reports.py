"""Business reports over the silver table, the star schema and the calendar.

Where a report joins facts to a dimension, the facts are aggregated by key first, so the
join sees one row per key instead of one per sale.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tostador.functions import dates as D
from tostador.functions.text import item_spelling_key
from tostador.operators import medians, quality, star
from tostador.plans import sales

REVENUE = "decimal(28,2)"


def _measures(q: str = "quantity", t: str = "total_spent") -> list:
    return [
        F.count("*").alias("rows"),
        F.sum(q).cast("bigint").alias("items_sold"),
        F.sum(t).cast(REVENUE).alias("revenue"),
    ]


def revenue_by_location(facts: DataFrame, locations: DataFrame) -> DataFrame:
    per_key = facts.groupBy("location_key").agg(
        *_measures(), F.count("transaction_id").cast("bigint").alias("transactions")
    )
    joined = per_key.join(locations.select("location_key", "location"), "location_key")
    return joined.select(
        "location", F.col("rows").alias("fact_rows"), "items_sold", "revenue", "transactions"
    )


def revenue_by_item(facts: DataFrame, items_unique: DataFrame) -> DataFrame:
    per_key = facts.groupBy("item_key").agg(*_measures())
    joined = per_key.join(items_unique.select("item_key", "item"), "item_key")
    return joined.select("item", F.col("rows").alias("fact_rows"), "items_sold", "revenue")


def daily_sales(silver: DataFrame) -> DataFrame:
    return silver.groupBy("transaction_date").agg(
        *_measures(), F.count("transaction_id").cast("bigint").alias("transactions")
    )


def monthly_sales_by_location(silver: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    grouped = silver.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "location").agg(*_measures())
    return grouped.select("year", "month", "location", "rows", "items_sold", "revenue")


def _calendar_with_sales(facts: DataFrame, calendar: DataFrame, keys: list[str]) -> DataFrame:
    per_day = facts.groupBy("date_key").agg(
        F.sum("quantity").alias("_items"), F.sum("total_spent").alias("_revenue")
    )
    days = calendar.select("date_key", *keys).join(per_day, "date_key", "left")
    grouped = days.groupBy(*keys).agg(
        F.count("*").alias("days"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("items_sold"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
    )
    return grouped.withColumn("revenue_per_day", F.col("revenue").cast("double") / F.col("days"))


def holiday_vs_regular_sales(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue per calendar day on fixed holidays versus ordinary days."""
    out = _calendar_with_sales(facts, calendar, ["is_holiday"])
    return out.select("is_holiday", F.col("days").cast("bigint"), "items_sold", "revenue", "revenue_per_day")


def weekday_weekend_sales(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue per weekday name with the average per calendar day of that name."""
    out = _calendar_with_sales(facts, calendar, ["day_of_week", "is_weekend"])
    return out.select(
        "day_of_week", "is_weekend", F.col("days").cast("bigint"), "items_sold", "revenue", "revenue_per_day"
    )


def payment_method_mix(silver: DataFrame) -> DataFrame:
    """Rows, revenue and share of all clean revenue per payment method text.

    The grand total is a scalar subquery, so the rows of the report never meet in one partition.
    """
    per_method = silver.groupBy("payment_method").agg(
        F.count("*").alias("rows"), F.sum("total_spent").cast(REVENUE).alias("revenue")
    )
    total = silver.select(F.sum("total_spent").cast(REVENUE)).scalar()
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return per_method.select("payment_method", "rows", "revenue", share.alias("revenue_share"))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Rows by days between the parsed sale date and the UTC load date."""
    sale = D.parse_sale_date(F.col("transaction_date"))
    lag = F.datediff(D.utc_date(F.col("ingest_datetime")), sale)
    return raw.where(sale.isNotNull()).groupBy(lag.cast("int").alias("lag_days")).agg(
        F.count("*").alias("rows")
    )


def sales_date_attributes(dates: DataFrame, column: str = "transaction_date") -> DataFrame:
    d = F.col("date")
    distinct_dates = dates.select(F.col(column).alias("date")).distinct()
    return distinct_dates.select(
        "date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        D.day_name(d).alias("day_of_week"),
        D.month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        D.is_weekend(d).alias("is_weekend"),
        D.holiday_name(d).alias("holiday_name"),
    )


def top_items_by_revenue(silver: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling items by revenue per location; ties go to the smaller item text."""
    per_item = silver.groupBy("location", "item").agg(F.sum("total_spent").cast(REVENUE).alias("revenue"))
    order = Window.partitionBy("location").orderBy(F.col("revenue").desc(), F.col("item").asc())
    ranked = per_item.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("location", F.col("rank").cast("int"), "item", "revenue")


def item_price_spread(silver: DataFrame, prices: DataFrame) -> DataFrame:
    """Per item: master price, lowest and highest kept price, distinct prices, rows off master."""
    per_price = (
        silver.where(F.col("price_per_unit").isNotNull())
        .groupBy("item", "price_per_unit")
        .agg(F.count("*").alias("_rows"))
        .join(prices, "item", "left")
    )
    off = F.when(
        F.col("master_price").isNotNull() & (F.col("price_per_unit") != F.col("master_price")), F.col("_rows")
    ).otherwise(0)
    return per_price.groupBy("item").agg(
        F.max("master_price").alias("master_price"),
        F.min("price_per_unit").alias("min_price"),
        F.max("price_per_unit").alias("max_price"),
        F.count("*").alias("distinct_prices"),
        F.sum(off).cast("bigint").alias("off_master_rows"),
    )


def out_of_calendar_sales(kept: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Kept sales dated outside the calendar, per date, with how many used the fallback date."""
    d = F.col("transaction_date")
    outside = kept.where((d < F.lit(start)) | (d > F.lit(end)))
    return outside.groupBy("transaction_date").agg(
        F.count("*").alias("rows"),
        F.count_if("is_fallback").alias("fallback_rows"),
        F.sum("total_spent").cast(REVENUE).alias("revenue"),
    )


def summary_reconciliation(facts: DataFrame, summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row comparing in-range fact totals with the summary report's totals."""
    lo, hi = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
    in_range = F.col("date_key").between(lo, hi)
    fact_side = facts.agg(
        F.count("*").alias("fact_rows"),
        F.sum("total_spent").alias("fact_revenue"),
        F.count_if(in_range).alias("in_range_rows"),
        F.sum(F.when(in_range, F.col("total_spent"))).alias("in_range_revenue"),
        F.sum(F.when(in_range, F.col("quantity"))).alias("_in_range_items"),
    )
    report_side = summary.agg(
        F.sum("total_items_sold").alias("report_items"),
        F.sum("total_revenue").alias("report_revenue"),
        F.sum("total_transactions").alias("report_transactions"),
    )
    both = fact_side.unionByName(report_side, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in fact_side.columns + report_side.columns]
    )
    zero = F.lit(0)
    revenue_ok = F.coalesce(F.col("report_revenue"), zero) == F.coalesce(F.col("in_range_revenue"), zero)
    items_ok = F.coalesce(F.col("report_items"), zero) == F.coalesce(F.col("_in_range_items"), zero)
    return both.select(
        F.col("fact_rows").cast("bigint"),
        F.col("fact_revenue").cast(REVENUE),
        F.col("in_range_rows").cast("bigint"),
        F.col("in_range_revenue").cast(REVENUE),
        F.col("report_items").cast("bigint"),
        F.col("report_revenue").cast(REVENUE),
        F.col("report_transactions").cast("bigint"),
        (revenue_ok & items_ok).alias("matches"),
    )


def orphan_fact_keys(facts: DataFrame, items: DataFrame, locations: DataFrame) -> DataFrame:
    """Facts whose item or location key is missing from its dimension."""
    item_keys = items.select("item_key").distinct().withColumn("_item_found", F.lit(True))
    loc_keys = locations.select("location_key").distinct().withColumn("_loc_found", F.lit(True))
    checked = facts.join(item_keys, "item_key", "left").join(loc_keys, "location_key", "left")
    no_item, no_loc = F.col("_item_found").isNull(), F.col("_loc_found").isNull()
    missing = (
        F.when(no_item & no_loc, "both").when(no_item, "dim_item").when(no_loc, "dim_location")
    )
    return checked.where(no_item | no_loc).select(
        "transaction_id", "item_key", "location_key", missing.alias("missing_in")
    )


def calendar_join(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = calendar.select("date_key", "year", "month_name", "day_of_week", "is_weekend", "is_holiday", "holiday_name")
    return star.attach_calendar(facts, cal, how="inner")


def price_change_log(raw: DataFrame) -> DataFrame:
    """Per item, the load days on which its learned master price moved, with the old and the new price.

    Votes are first counted per item, load day and price; the price is then followed over those counts.
    """
    votes = sales.price_learning_rows(raw, carry=[D.utc_date(F.col("ingest_datetime")).alias("change_date")])
    counts = votes.groupBy("item", "change_date", "price").agg(F.count("*").alias("votes"))
    prices = medians.running_lower_median(counts, "item", "change_date", "price", "votes", out="new_price")
    old = F.lag("new_price").over(Window.partitionBy("item").orderBy("change_date"))
    return prices.select("item", "change_date", old.alias("old_price"), "new_price").where(F.col("old_price").isNotNull())


def _waits_for_price() -> Column:
    """Rows that can be repaired only with a learned price: no price, and either no quantity or no total."""
    return F.col("parsed_price").isNull() & (F.col("parsed_quantity").isNull() != F.col("parsed_total").isNull())


def revenue_restatements(raw: DataFrame) -> DataFrame:
    """Revenue of each sales month as known at the end of each load month, and its change since the month before.

    Nothing is recomputed per month. Sales that need no learned price count from their load month on. The others
    are counted by their values and meet each span of months in which their item's price stood still: their
    revenue comes in when a span starts and goes out when it ends. Running sums give what was known.
    """
    load_month = F.trunc(D.utc_date(F.col("ingest_datetime")), "month").alias("load_month")
    votes = sales.price_learning_rows(raw, carry=[load_month]).groupBy("item", "load_month", "price")
    prices = medians.running_lower_median(
        votes.agg(F.count("*").alias("votes")), "item", "load_month", "price", "votes", out="master_price"
    )
    until = F.lead("load_month").over(Window.partitionBy("item").orderBy("load_month"))
    spans = prices.select(F.col("item").alias("_item"), "master_price", F.col("load_month").alias("_from"), until.alias("_until"))

    without_price = sales.standardized(raw).withColumn("master_price", F.lit(None).cast("decimal(18,2)"))
    settled = quality.passes_all(sales.financial_integrity())
    waits = _waits_for_price()
    counted = (
        sales.repair_steps(without_price)
        .where(settled | waits)
        .groupBy(
            F.trunc(D.utc_date(F.col("bronze_ingest_datetime")), "month").alias("load_month"),
            F.trunc("transaction_date", "month").alias("sales_month"),
            *(F.when(waits, F.col(c)).alias(c) for c in ("item", "parsed_quantity", "parsed_price", "parsed_total")),
        )
        .agg(F.count("*").alias("n"), F.sum(F.when(settled, F.col("total_spent"))).alias("settled"))
    )
    open_span = F.col("_until").isNull() | (F.col("_until") > F.col("load_month"))
    priced = sales.repair_steps(counted.join(spans, (F.col("item") == F.col("_item")) & open_span, "left"))
    revenue = F.coalesce("settled", F.col("n") * F.col("total_spent")).cast(REVENUE)
    moves = F.array(
        F.struct(F.greatest("load_month", "_from").alias("known_month"), F.lit(1).alias("sign")),
        F.struct(F.col("_until").alias("known_month"), F.lit(-1).alias("sign")),
    )
    changes = (
        priced.where(F.col("settled").isNotNull() | settled)
        .select("sales_month", "n", revenue.alias("revenue"), F.explode(moves).alias("move"))
        .where("move.known_month is not null")
        .groupBy("sales_month", "move.known_month")
        .agg(F.sum(F.col("n") * F.col("move.sign")).alias("rows"), F.sum(F.col("revenue") * F.col("move.sign")).alias("revenue"))
    )
    last = raw.agg(F.trunc(D.utc_date(F.max("ingest_datetime")), "month")).first()[0]
    to_last = F.sequence(F.min("known_month"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    months = changes.groupBy("sales_month").agg(to_last.alias("known")).select("sales_month", F.explode("known").alias("known_month"))
    so_far = Window.partitionBy("sales_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    known = months.join(changes, ["sales_month", "known_month"], "left").select(
        "known_month",
        "sales_month",
        F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("rows"),
        F.sum("revenue").over(so_far).cast(REVENUE).alias("revenue"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue_change"),
        F.coalesce("rows", F.lit(0)).alias("_more"),
    )
    return known.where((F.col("rows") > 0) | (F.col("rows") - F.col("_more") > 0)).drop("_more")


def quarantine_by_file(repaired: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows that fail each rule, per source file; files and rules without failures are left out."""
    failed = [F.count_if(~quality.passes(rule)).alias(name) for name, rule in rules.items()]
    per_file = repaired.groupBy("file_name").agg(F.count("*").alias("file_rows"), *failed)
    long = per_file.unpivot(["file_name", "file_rows"], list(rules), "failed_rule", "dropped_rows")
    return long.where("dropped_rows > 0").select("file_name", "failed_rule", "dropped_rows", "file_rows")


def daily_sales_by_payment_method(kept: DataFrame) -> DataFrame:
    """Rows and revenue per till, sale day and payment method; other files' sales have no till."""
    till = sales.till_of_file(F.col("file_name")).alias("till")
    return kept.groupBy(till, "transaction_date", "payment_method").agg(
        F.count("*").alias("rows"), F.sum("total_spent").cast(REVENUE).alias("revenue")
    )


def missing_till_files(raw: DataFrame) -> DataFrame:
    """Unbroken runs of days for which a till delivered no file, up to the latest day of any till."""
    name = F.col("file_name")
    files = raw.select("file_name").distinct()
    delivered = files.select(sales.till_of_file(name).alias("till"), sales.day_of_file(name).alias("day"))
    delivered = delivered.where("till is not null and day is not null").distinct()
    after_last = F.date_add(delivered.select(F.max("day")).scalar(), 1)
    following = F.coalesce(F.lead("day").over(Window.partitionBy("till").orderBy("day")), after_last)
    gaps = delivered.select("till", F.date_add("day", 1).alias("first_day"), F.date_sub(following, 1).alias("last_day"))
    return gaps.where("first_day <= last_day").select("*", (F.datediff("last_day", "first_day") + 1).alias("days"))


def item_spellings(silver: DataFrame) -> DataFrame:
    """Every item text with the most frequent spelling of the same item; ties go to the first by code point.

    Spellings differ only in case, white space and Unicode composition. They are compared after counting, so
    each distinct text is normalised once.
    """
    texts = silver.groupBy("item").agg(F.count("*").alias("rows")).withColumn("same", item_spelling_key("item"))
    best = texts.groupBy("same").agg(F.min(F.struct(-F.col("rows"), "item")).alias("best"))
    return texts.join(best, "same").select("item", F.col("best.item").alias("canonical_item"), "rows")
