"""Café sales flow: raw till rows -> learned prices -> repaired, gated silver -> star schema.

Every function takes and returns DataFrames; nothing is collected. Raw sale fields are
text exactly as the till wrote them. Only this module knows the sales column names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tostador.functions import dates as D
from tostador.functions.keys import surrogate_key
from tostador.functions.numbers import MONEY, decimal_from_stripped, int_from_stripped, parse_decimal
from tostador.functions.text import computed_once, standardize_label, strip_blank, trim_spaces
from tostador.operators import calendar_days, diff, medians, profile, quality, repair, star

SALE_FIELDS = (
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
)
RAW_COLUMNS = SALE_FIELDS + ("file_name", "ingest_datetime")

# Placeholder texts that tills write instead of a value.
SENTINELS = ("ERROR", "UNKNOWN")
ITEM_DEFAULT = "Other"
CATEGORY_DEFAULT = "Unknown"

SILVER_COLUMNS = (
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
    "bronze_ingest_datetime",
    "silver_processed_timestamp",
)
FACT_COLUMNS = ("transaction_id", "item_key", "location_key", "date_key", "quantity", "total_spent")
SUMMARY_KEYS = ("year", "month_name", "day_of_week", "is_holiday", "holiday_name")


def financial_integrity() -> dict[str, Column]:
    """The silver gate: a kept sale must have a total and a quantity after repair."""
    return {"financial_integrity": F.col("total_spent").isNotNull() & F.col("quantity").isNotNull()}


def strict_rules() -> dict[str, Column]:
    """Stricter checks on repaired sales, on top of financial integrity."""
    q, p, t = F.col("quantity"), F.col("price_per_unit"), F.col("total_spent")
    return {
        **financial_integrity(),
        "positive_quantity": q > 0,
        "nonnegative_total": t >= 0,
        "consistent_total": F.abs(t - q.cast("decimal(10,0)") * p) <= F.lit(0.01).cast("decimal(3,2)"),
    }


# ---------------------------------------------------------------- till files and sale identity

# /store-0001/2023/10/03/till-2_000249.csv: a delivery of one till for one day.
_TILL_FILE = r"/(store-[0-9]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/(till-[0-9]+)_[^/]*\z"


def till_of_file(file_name: Column) -> Column:
    """The till that delivered a file, such as ``store-0001/till-2``; NULL for other files."""
    store, till = (F.regexp_extract(file_name, _TILL_FILE, k) for k in (1, 3))
    return F.when(till != "", F.concat_ws("/", store, till))


def day_of_file(file_name: Column) -> Column:
    """The day for which a till delivered a file; NULL for other files and impossible days."""
    return F.try_to_date(F.regexp_extract(file_name, _TILL_FILE, 2), "yyyy/MM/dd")


def distinct_sales(raw: DataFrame) -> DataFrame:
    """Raw rows in which each identified sale stands once, as first loaded.

    Copies agree in every sale field. Rows whose transaction id is missing, blank or a placeholder identify no
    sale and all stay; they take no part in the grouping.
    """
    sale_id = F.col("transaction_id")
    identified = F.coalesce(~sale_id.rlike(r"^[\s\p{Z}]*\z") & ~sale_id.isin(*SENTINELS), F.lit(False))
    first = F.min(F.struct("ingest_datetime", "file_name")).alias("_first")
    once = profile.dealt_by(raw.where(identified), *SALE_FIELDS).groupBy(*SALE_FIELDS).agg(first).select(*SALE_FIELDS, "_first.file_name", "_first.ingest_datetime")
    return once.unionByName(raw.where(~identified).select(*RAW_COLUMNS))


# ---------------------------------------------------------------- bronze -> silver steps


def standardized_item(raw_item: Column) -> Column:
    return standardize_label(raw_item, ITEM_DEFAULT, SENTINELS, trim=True)


def item_is_missing(raw_item: Column) -> Column:
    """True when a till wrote no item, or a placeholder for it."""
    return raw_item.isNull() | trim_spaces(raw_item).isin(*SENTINELS)


def standardized_category(raw: Column) -> Column:
    return standardize_label(raw, CATEGORY_DEFAULT, SENTINELS, trim=False)


def price_learning_rows(raw: DataFrame, money: DecimalType = MONEY, carry: Sequence[Column] = ()) -> DataFrame:
    """Raw rows that vote on an item's master price: a real trimmed item and a parsable price.

    ``carry`` adds further columns of the raw rows.
    """
    item = trim_spaces(F.col("item"))
    price = computed_once(parse_decimal(F.col("price_per_unit"), money))
    votes = raw.select(item.alias("item"), price.alias("price"), *carry)
    return votes.where(F.col("item").isNotNull() & ~F.col("item").isin(*SENTINELS) & F.col("price").isNotNull())


def price_votes(raw: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """How many raw rows vote for each item and price, and for each value of ``by``.

    Equal texts are counted first, so each is parsed once.
    """
    texts = raw.select("item", "price_per_unit", *by)
    more = texts.columns[2:]
    counted = texts.groupBy(*texts.columns).agg(F.count("*").alias("votes"))
    votes = price_learning_rows(counted, carry=[F.col(c) for c in (*more, "votes")])
    return votes.groupBy("item", "price", *more).agg(F.sum("votes").alias("votes"))


def master_prices(raw: DataFrame, exact: bool = True, money: DecimalType = MONEY) -> DataFrame:
    """Master unit price per item: the lower median of its votes (exact) or a sketch estimate."""
    votes = price_learning_rows(raw, money)
    learn = medians.lower_median if exact else medians.approx_median
    return learn(votes, ["item"], "price", out="master_price").select(
        "item", F.col("master_price").cast(money).alias("master_price")
    )


def standardized(raw: DataFrame, money: DecimalType = MONEY, carry: Sequence[str] = ()) -> DataFrame:
    """Standardised labels, parsed measures and the sale date with its fallback flag.

    ``carry`` names further columns of the raw rows to keep as they are.

    Built as stacked projections so each stripped text and date part is computed once
    per row: Catalyst keeps a projection whose costly output is used more than once.
    """
    stripped = raw.select(
        "transaction_id",
        "item",
        trim_spaces(F.col("item")).alias("_item"),
        strip_blank(F.col("quantity")).alias("_quantity"),
        strip_blank(F.col("price_per_unit")).alias("_price"),
        strip_blank(F.col("total_spent")).alias("_total"),
        D.sale_date_part(F.col("transaction_date")).alias("_date"),
        "payment_method",
        "location",
        "ingest_datetime",
        "file_name",
        *carry,
    )
    item_is_default = F.col("item").isNull() | F.col("_item").isin(*SENTINELS)
    parsed = stripped.select(
        "transaction_id",
        F.when(item_is_default, F.lit(ITEM_DEFAULT)).otherwise(F.col("_item")).alias("item"),
        computed_once(int_from_stripped(F.col("_quantity"))).alias("parsed_quantity"),
        computed_once(decimal_from_stripped(F.col("_price"), money)).alias("parsed_price"),
        computed_once(decimal_from_stripped(F.col("_total"), money)).alias("parsed_total"),
        standardized_category(F.col("payment_method")).alias("payment_method"),
        standardized_category(F.col("location")).alias("location"),
        computed_once(D.date_from_part(F.col("_date"))).alias("_parsed_date"),
        "ingest_datetime",
        "file_name",
        *carry,
    )
    return parsed.select(
        "transaction_id",
        "item",
        "parsed_quantity",
        "parsed_price",
        "parsed_total",
        "payment_method",
        "location",
        F.coalesce(F.col("_parsed_date"), D.utc_date(F.col("ingest_datetime"))).alias("transaction_date"),
        F.col("_parsed_date").isNull().alias("is_fallback"),
        F.col("ingest_datetime").alias("bronze_ingest_datetime"),
        "file_name",
        *carry,
    )


def repaired(raw: DataFrame, prices: DataFrame, money: DecimalType = MONEY, carry: Sequence[str] = ()) -> DataFrame:
    """Standardised rows with every repair step applied, before the quality gate.

    The price lookup is a left join on the standardised item; its right side has one row
    per item, so the row count holds. Spark picks broadcast or shuffle from measured sizes,
    and adaptive execution splits a hot item's partition when the join is shuffled.
    """
    return repair_steps(standardized(raw, money, carry).join(prices, "item", "left"), money)


def repair_steps(std: DataFrame, money: DecimalType = MONEY) -> DataFrame:
    """The four repair steps over standardised rows that carry a ``master_price`` column."""
    q0, p0, t0 = F.col("parsed_quantity"), F.col("parsed_price"), F.col("parsed_total")
    filled = repair.fill_from_lookup(p0, F.col("master_price"))
    step1 = std.withColumn("price_filled", filled)
    total = repair.total_from_product(t0, q0, F.col("price_filled"), money)
    step2 = step1.withColumn("total_spent", total)
    qty = repair.quantity_from_total(q0, F.col("total_spent"), F.col("price_filled"))
    step3 = step2.withColumn("quantity", qty)
    price = repair.price_from_total(F.col("price_filled"), F.col("total_spent"), F.col("quantity"), money)
    return step3.withColumn("price_per_unit", price)


def silver_changes(raw: DataFrame, since: Column) -> DataFrame:
    """Change feed of silver between a refresh on the rows loaded before ``since`` and one on all rows.

    Rows carry their load time, so one loaded later equals none loaded before: it is an insertion. An earlier
    row that has a price of its own is repaired alike in both refreshes. This leaves the earlier rows without a
    price, which are repaired with the prices of either refresh and compared.
    """
    content = list(SILVER_COLUMNS[:-1])
    is_earlier = F.coalesce(F.col("ingest_datetime") < since, F.lit(False))
    earlier, later = raw.where(is_earlier), raw.where(~is_earlier)
    before, after = master_prices(earlier), master_prices(raw)

    def silver(rows: DataFrame, prices: DataFrame) -> DataFrame:
        repaired_rows = repair_steps(rows.join(prices, "item", "left"))
        return quality.keep_passing(repaired_rows, financial_integrity()).select(*content)

    unpriced = standardized(earlier).where(F.col("parsed_price").isNull())
    changed = diff.multiset_diff(silver(unpriced, before), silver(unpriced, after), content)
    return changed.unionByName(silver(standardized(later), after).withColumn("change_type", F.lit("inserted")))


def silver_columns(df: DataFrame, processed_at: Column) -> DataFrame:
    return df.select(*SILVER_COLUMNS[:-1], processed_at.alias("silver_processed_timestamp"))


def clean_sales(raw: DataFrame, prices: DataFrame, processed_at: Column, money: DecimalType = MONEY) -> DataFrame:
    """The silver sales table: repaired rows passing financial integrity; repeats are kept."""
    kept = quality.keep_passing(repaired(raw, prices, money), financial_integrity())
    return silver_columns(kept, processed_at)


def rejected_sales(repaired_rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows that a gate drops, with their repaired values and the names of the failed rules."""
    dropped = quality.keep_failing(repaired_rows, rules)
    return dropped.select(
        "transaction_id",
        "item",
        "quantity",
        "price_per_unit",
        "total_spent",
        "file_name",
        F.col("bronze_ingest_datetime").alias("ingest_datetime"),
        F.array_join(quality.failed_rules(rules), ",").alias("failed_rule"),
    )


# ---------------------------------------------------------------- gold


def calendar(
    spark: SparkSession,
    start: dt.date | str,
    end: dt.date | str,
    processed_at: Column | None = None,
    holidays: Mapping[tuple[int, int], str] = D.SPANISH_FIXED_HOLIDAYS,
) -> DataFrame:
    return calendar_days.calendar_dimension(spark, start, end, processed_at, holidays)


def dim_item(silver: DataFrame) -> DataFrame:
    """Item dimension at the item-and-price grain; ``item_key`` hashes the item only."""
    return star.dimension(silver, "item", "item_key", ["price_per_unit"])


def dim_item_unique(silver: DataFrame) -> DataFrame:
    """One row per item, safe to join to the fact, with its count of distinct unit prices."""
    return star.unique_dimension(silver, "item", "item_key", {"price_count": "price_per_unit"})


def dim_item_history(raw: DataFrame) -> DataFrame:
    """Item dimension with one row per item and period of months in which its price stayed the same.

    An item's price of a month is the lower median of its votes from sales dated in that month; months
    without votes keep the price before. Votes whose sale date is unreadable are left out.
    """
    month = F.trunc(D.parse_sale_date(F.col("transaction_date")), "month").alias("valid_from")
    votes = price_learning_rows(raw, carry=[month]).where(F.col("valid_from").isNotNull())
    monthly = medians.lower_median(votes, ["item", "valid_from"], "price", out="price_per_unit")
    in_order = Window.partitionBy("item").orderBy("valid_from")
    moved = monthly.withColumn("_before", F.lag("price_per_unit").over(in_order)).where(
        ~F.col("_before").eqNullSafe(F.col("price_per_unit"))
    )
    following = F.lead("valid_from").over(in_order)
    return moved.select(
        "item",
        surrogate_key("item").alias("item_key"),
        "price_per_unit",
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def dim_location(silver: DataFrame) -> DataFrame:
    return star.dimension(silver, "location", "location_key")


def fact_sales(silver: DataFrame) -> DataFrame:
    """One row per silver row: id, hashed item and location keys, date key, two measures."""
    return star.fact(
        silver,
        {"item_key": "item", "location_key": "location"},
        "transaction_date",
        ["quantity", "total_spent"],
        carry=["transaction_id"],
    )


def summary_measures(df: DataFrame, by: tuple[str, ...] | list[str] = SUMMARY_KEYS) -> DataFrame:
    return star.summarize(
        df,
        list(by),
        {"total_items_sold": "quantity", "total_revenue": "total_spent"},
        {"total_transactions": "transaction_id"},
    ).select(
        *by,
        F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
        F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
    )


def sales_summary(
    facts: DataFrame, calendar_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Units, revenue and transactions by year, month, weekday and holiday.

    ``how="inner"`` leaves out facts outside the calendar; ``how="left"`` keeps them under
    NULL calendar attributes.
    """
    cal = calendar_df.select("date_key", *SUMMARY_KEYS)
    joined = star.attach_calendar(facts, cal, how=how)
    return summary_measures(joined)

