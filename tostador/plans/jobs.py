"""Jobs that run one step of the café sales flow over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding ``<table>.parquet`` inputs
(``pos_sales``, ``landing_lines``, ``till_exports``) and returns a DataFrame. All jobs of
one reporting run share a fixed run instant and calendar period, so reruns give the same
rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tostador.functions import dates as D
from tostador.functions.keys import surrogate_key as sha_key
from tostador.functions.numbers import parse_decimal, parse_int
from tostador.functions.text import trim_spaces
from tostador.operators import diff, merge, profile, quality
from tostador.plans import corrections, ingest, refresh, reports, sales
from tostador.plans.load_refresh import LoadedSales
from tostador.session import run_time_literal
from tostador.sources import csv_lines, tables

# The reporting run: one processing instant for every table, and the calendar period.
RUN_TIME = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
# Silver as it stood before this load instant is the "old" side of the change feed.
EARLIER_REFRESH = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
# Days at whose end the silver table of the loads is refreshed, before a last time.
REFRESH_DAYS = tuple(dt.date(y, m, d) for y, m, d in ((2024, 6, 30), (2024, 12, 31), (2025, 6, 30), (2025, 7, 1)))
RESEND_SUFFIX = "-resend.csv"
# Tables built from raw till records, apart from those of the landing files.
TILL_TABLES = refresh.SalesTables("cafe_till_sales")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "pos_sales")


def _calendar(spark: SparkSession) -> DataFrame:
    return sales.calendar(spark, CALENDAR_START, CALENDAR_END, run_time_literal(RUN_TIME))


class _Flow:
    """The cleaning steps of one run over a raw table, built lazily and not stored."""

    def __init__(self, raw: DataFrame, exact: bool = True):
        self.raw = raw
        self.prices = sales.master_prices(raw, exact=exact)
        self.repaired = sales.repaired(raw, self.prices)
        self.kept = quality.keep_passing(self.repaired, sales.financial_integrity())
        self.silver = sales.silver_columns(self.kept, run_time_literal(RUN_TIME))


def _flow(spark: SparkSession, data_dir: str) -> _Flow:
    return _Flow(_raw(spark, data_dir))


def _published(df: DataFrame, name: str, comment: str, layer: dict[str, str]) -> DataFrame:
    """Store a result as a named table and read it back."""
    spark = df.sparkSession
    tables.publish_table(df, name, refresh.default_root(spark), comment, layer)
    return spark.read.table(name)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales computed for one report, which reads only the columns it needs; nothing is stored."""
    return _flow(spark, data_dir).silver


# ------------------------------------------------------------------ cleaning steps


def trim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw item names with outer spaces removed."""
    raw = _raw(spark, data_dir)
    return raw.select(F.col("item").alias("item_raw"), trim_spaces(F.col("item")).alias("item"))


def safe_cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, unit price and total parsed from text; junk gives NULL."""
    raw = _raw(spark, data_dir)
    return raw.select(
        F.col("quantity").alias("quantity_text"),
        F.col("price_per_unit").alias("price_text"),
        F.col("total_spent").alias("total_text"),
        parse_int(F.col("quantity")).alias("quantity"),
        parse_decimal(F.col("price_per_unit")).alias("price_per_unit"),
        parse_decimal(F.col("total_spent")).alias("total_spent"),
    )


def standardize_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and sentinel item names mapped to Other."""
    raw = _raw(spark, data_dir)
    return raw.select(F.col("item").alias("item_raw"), sales.standardized_item(F.col("item")).alias("item"))


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and sentinel payment methods and locations mapped to Unknown, untrimmed."""
    raw = _raw(spark, data_dir)
    return raw.select(
        F.col("payment_method").alias("payment_method_raw"),
        F.col("location").alias("location_raw"),
        sales.standardized_category(F.col("payment_method")).alias("payment_method"),
        sales.standardized_category(F.col("location")).alias("location"),
    )


def date_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale date parsed from text, else the UTC date of the load time."""
    raw = _raw(spark, data_dir)
    parsed = D.parse_sale_date(F.col("transaction_date"))
    return raw.select(
        F.col("transaction_date").alias("transaction_date_raw"),
        "ingest_datetime",
        F.coalesce(parsed, D.utc_date(F.col("ingest_datetime"))).alias("transaction_date"),
        parsed.isNull().alias("is_fallback"),
    )


def price_learning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that vote on master prices."""
    return sales.price_learning_rows(_raw(spark, data_dir))


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load time carried forward and one processing time for the run."""
    raw = _raw(spark, data_dir)
    return raw.select(
        "file_name",
        F.col("ingest_datetime").alias("bronze_ingest_datetime"),
        run_time_literal(RUN_TIME).alias("silver_processed_timestamp"),
    )


def fill_price_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return f.repaired.select(
        "item", F.col("parsed_price"), "master_price", F.col("price_filled").alias("price_per_unit")
    )


def repair_total(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return f.repaired.select(
        F.col("parsed_quantity").alias("quantity"),
        F.col("price_filled").alias("price_per_unit"),
        "parsed_total",
        "total_spent",
    )


def repair_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return f.repaired.select(
        "parsed_quantity", F.col("price_filled").alias("price_per_unit"), "total_spent", "quantity"
    )


def backsolve_price(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return f.repaired.select(F.col("price_filled").alias("price_before"), "total_spent", "quantity", "price_per_unit")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, kept and dropped rows of the financial integrity rule."""
    f = _flow(spark, data_dir)
    return quality.gate_summary(f.repaired, sales.financial_integrity())


def strict_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per strict rule, plus rows failing any rule.

    Publishes the rows that pass every rule, and those that fail with the names of their rules; the failures
    are counted from the latter.
    """
    repaired, rules = _flow(spark, data_dir).repaired, sales.strict_rules()
    strict = sales.silver_columns(quality.keep_passing(repaired, rules), run_time_literal(RUN_TIME))
    _published(strict, TILL_TABLES.name("silver_sales_strict"), "Café sales that pass every strict rule", refresh.SILVER)
    failing = sales.rejected_sales(repaired, rules)
    name = TILL_TABLES.name("quarantine_strict")
    stored = _published(failing, name, "Café sales that fail a strict rule", refresh.SILVER)
    failed = F.split("failed_rule", ",")
    return quality.failure_counts(stored, {rule: ~F.array_contains(failed, rule) for rule in rules})


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the gate drops, with repaired values and the failed rule."""
    dropped = sales.rejected_sales(_flow(spark, data_dir).repaired, sales.financial_integrity())
    return _published(dropped, TILL_TABLES.name("quarantine"), "Café sales dropped by the quality gate", refresh.SILVER)


def repair_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows by which measures and master price were present, and how many survive."""
    f = _flow(spark, data_dir)
    kept = quality.passes_all(sales.financial_integrity())
    return f.repaired.groupBy(
        F.col("parsed_quantity").isNotNull().alias("has_quantity"),
        F.col("parsed_price").isNotNull().alias("has_price"),
        F.col("parsed_total").isNotNull().alias("has_total"),
        F.col("master_price").isNotNull().alias("has_master"),
    ).agg(F.count("*").alias("rows"), F.count_if(kept).alias("kept_rows"))


def repair_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among kept rows, where each measure came from."""
    f = _flow(spark, data_dir)
    q_src = F.when(F.col("parsed_quantity").isNotNull(), "original").otherwise("derived")
    t_src = F.when(F.col("parsed_total").isNotNull(), "original").otherwise("derived")
    p_src = (
        F.when(F.col("parsed_price").isNotNull(), "original")
        .when(F.col("master_price").isNotNull(), "master")
        .when(F.col("price_per_unit").isNotNull(), "derived")
        .otherwise("missing")
    )
    fields = F.array(
        F.struct(F.lit("quantity").alias("field"), q_src.alias("source")),
        F.struct(F.lit("total_spent").alias("field"), t_src.alias("source")),
        F.struct(F.lit("price_per_unit").alias("field"), p_src.alias("source")),
    )
    exploded = f.kept.select(F.explode(fields).alias("s")).select("s.*")
    return exploded.groupBy("field", "source").agg(F.count("*").alias("rows"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed key of each distinct standardised item."""
    raw = _raw(spark, data_dir)
    values = raw.select(sales.standardized_item(F.col("item")).alias("value")).distinct()
    return values.select("value", sha_key("value").alias("key"))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer yyyymmdd key of each distinct sale date."""
    dates = date_fallback(spark, data_dir).select(F.col("transaction_date").alias("date")).distinct()
    return dates.select("date", D.date_key("date").alias("date_key"))


# ------------------------------------------------------------------ datasets


def master_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median of each item's raw prices, published as the price reference."""
    prices = sales.master_prices(_raw(spark, data_dir), exact=True)
    return _published(prices, TILL_TABLES.prices, "Master unit price per item", refresh.SILVER)


def master_prices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each item's raw prices, in bounded memory."""
    return sales.master_prices(_raw(spark, data_dir), exact=False)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the item prices, the silver sales and their counts of dropped rows; read silver back."""
    refresh.publish_silver(spark, _raw(spark, data_dir), refresh.default_root(spark), TILL_TABLES, RUN_TIME)
    return spark.read.table(TILL_TABLES.silver)


def deduplicated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver in which each identified sale counts once, however often its line was written or loaded."""
    once = sales.distinct_sales(_raw(spark, data_dir))
    comment = "Raw till sales without repeated lines and loads"
    stored = _published(once, TILL_TABLES.name("distinct_raw_sales"), comment, refresh.BRONZE)
    # Spark knows the size of stored prices before it plans the join, so the sales need not be shuffled.
    name = TILL_TABLES.name("distinct_sales_prices")
    prices = _published(sales.master_prices(stored), name, "Master unit price per item without repeats", refresh.SILVER)
    return sales.clean_sales(stored, prices, run_time_literal(RUN_TIME))


def corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return corrections.corrected_sales(f.raw, f.prices, run_time_literal(RUN_TIME))


def recovered_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return corrections.recovered_item_sales(f.raw, f.prices, run_time_literal(RUN_TIME))


def repair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.repair_accuracy(_raw(spark, data_dir))


def _refreshed(spark: SparkSession, data_dir: str) -> LoadedSales:
    """Silver refreshed at several days, each time from the loads that came in since."""
    loaded = LoadedSales(spark, _root(spark), f"cafe_loads_{uuid.uuid4().hex[:12]}")
    for day in (*REFRESH_DAYS, None):
        loaded.refresh(_raw(spark, data_dir), run_time_literal(RUN_TIME), day)
    return loaded


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales kept up to date load by load."""
    return _refreshed(spark, data_dir).silver()


def silver_refresh_changes_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load added to the silver sales and removed from them."""
    return _refreshed(spark, data_dir).changes()


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    items = sales.dim_item(_silver(spark, data_dir))
    return _published(items, TILL_TABLES.dim_item, "Item dimension at item and price grain", refresh.GOLD)


def dim_item_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.dim_item_unique(_silver(spark, data_dir))


def dim_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the item dimension with its price periods and read it back."""
    history = sales.dim_item_history(_raw(spark, data_dir))
    return _published(history, TILL_TABLES.name("dim_item_history"), "Item prices with their periods", refresh.GOLD)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    locations = sales.dim_location(_silver(spark, data_dir))
    return _published(locations, TILL_TABLES.dim_location, "Location dimension", refresh.GOLD)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.fact_sales(_silver(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(_facts(spark, data_dir), TILL_TABLES.fact, "Sales facts with hashed keys", refresh.GOLD)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = sales.sales_summary(_facts(spark, data_dir), _calendar(spark))
    return _published(summary, TILL_TABLES.summary, "Units, revenue and transactions by calendar", refresh.GOLD)


def sales_summary_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = _calendar(spark)
    return sales.sales_summary(_facts(spark, data_dir), cal, how="left")


def calendar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = _calendar(spark)
    return reports.calendar_join(_facts(spark, data_dir), cal)


# ------------------------------------------------------------------ reports


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir)
    facts = sales.fact_sales(silver)
    return reports.revenue_by_location(facts, sales.dim_location(silver))


def revenue_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir)
    facts = sales.fact_sales(silver)
    return reports.revenue_by_item(facts, sales.dim_item_unique(silver))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_sales(_silver(spark, data_dir)).select(
        "transaction_date", "rows", "items_sold", "revenue", "transactions"
    )


def monthly_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales_by_location(_silver(spark, data_dir))


def holiday_vs_regular_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = _calendar(spark)
    return reports.holiday_vs_regular_sales(_facts(spark, data_dir), cal)


def weekday_weekend_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = _calendar(spark)
    return reports.weekday_weekend_sales(_facts(spark, data_dir), cal)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_method_mix(_silver(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_profile(_raw(spark, data_dir))


def sales_date_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_date_attributes(date_fallback(spark, data_dir))


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_items_by_revenue(_silver(spark, data_dir))


def item_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return reports.item_price_spread(f.silver, f.prices)


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_change_log(_raw(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_restatements(_raw(spark, data_dir))


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarantine_by_file(_flow(spark, data_dir).repaired, sales.strict_rules())


def daily_sales_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_sales_by_payment_method(_flow(spark, data_dir).kept)


def missing_till_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_till_files(_raw(spark, data_dir))


def item_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.item_spellings(_silver(spark, data_dir))


def out_of_calendar_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.out_of_calendar_sales(_flow(spark, data_dir).kept, CALENDAR_START, CALENDAR_END)


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = _facts(spark, data_dir)
    cal = _calendar(spark)
    summary = sales.sales_summary(facts, cal)
    return reports.summary_reconciliation(facts, summary, CALENDAR_START, CALENDAR_END)


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir)
    facts = sales.fact_sales(silver)
    return reports.orphan_fact_keys(facts, sales.dim_item(silver), sales.dim_location(silver))


# ------------------------------------------------------------------ raw profiles


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.exact_duplicates(_raw(spark, data_dir).select(*sales.RAW_COLUMNS))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.repeated_keys(_raw(spark, data_dir), "transaction_id", "file_name", sales.SALE_FIELDS)


def raw_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_profile(_raw(spark, data_dir), sales.SALE_FIELDS, sales.SENTINELS)


def resent_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resent file against its original: rows, original rows, rows already loaded."""
    raw = _raw(spark, data_dir)
    suffix = F.lit(RESEND_SUFFIX)
    is_resend = F.endswith(F.col("file_name"), suffix)
    base = F.when(
        is_resend, F.concat(F.expr(f"left(file_name, length(file_name) - {len(RESEND_SUFFIX)})"), F.lit(".csv"))
    ).otherwise(F.col("file_name"))
    tagged = raw.select(*sales.SALE_FIELDS, "file_name", is_resend.alias("_resend"), base.alias("original_file"))
    resent = tagged.where("_resend").select("original_file", F.col("file_name").alias("resent_file")).distinct()
    pairs = tagged.join(resent.select("original_file").distinct(), "original_file", "left_semi")
    per_row = pairs.groupBy("original_file", *sales.SALE_FIELDS).agg(
        F.count_if("_resend").alias("_a"), F.count_if(~F.col("_resend")).alias("_b")
    )
    per_file = per_row.groupBy("original_file").agg(
        F.sum("_a").alias("rows"),
        F.sum("_b").alias("original_rows"),
        F.sum(F.least("_a", "_b")).alias("matching_rows"),
    )
    return per_file.join(resent, "original_file").select(
        F.col("resent_file").alias("file_name"),
        "original_file",
        F.col("rows").cast("bigint"),
        F.col("original_rows").cast("bigint"),
        F.col("matching_rows").cast("bigint"),
    )


# ------------------------------------------------------------------ exports


def _exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ex = read(spark, data_dir, "till_exports")
    return ex.where(F.col("export_no") == 1), ex.where(F.col("export_no") == 2)


def snapshot_diff_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    old, new = _exports(spark, data_dir)
    return diff.keyed_diff(old, new, "transaction_id", sales.SALE_FIELDS)


def snapshot_diff_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    old, new = _exports(spark, data_dir)
    return diff.multiset_diff(old, new, sales.SALE_FIELDS)


def upsert_export_corrections_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 2 merged into export 1 by transaction id (the rows, without storing them)."""
    old, new = _exports(spark, data_dir)
    return merge.upsert_by_key(old, new, "transaction_id", batch_columns=("export_no", "exported_at"))


def silver_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of silver between a refresh on earlier loads and one on all loads."""
    return sales.silver_changes(_raw(spark, data_dir), run_time_literal(EARLIER_REFRESH))


# ------------------------------------------------------------------ landing files


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "landing_lines")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.scan_standard(_lines(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    has_till = F.array_contains(F.col("names"), "till")
    return csv_lines.infer_types(_lines(spark, data_dir), header_filter=has_till)


def csv_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.corrupt_records(_lines(spark, data_dir))


def csv_merge_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    columns = csv_lines.column_names(lines, preferred=ingest.BRONZE_FIELDS)
    return csv_lines.bind_by_name(lines, columns, corrupt_column=None, lineage_column=None)


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = csv_lines.bind_by_name(_lines(spark, data_dir), ["transaction_id", "item"], corrupt_column=None)
    return rows.select("file_name", "transaction_id", "item")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    csv_lines.check_header_collisions(lines)
    return csv_lines.header_name_map(lines)


def landing_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.file_stats(_lines(spark, data_dir))


def raw_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows from the landing files (not stored)."""
    return ingest.bronze_rows(_lines(spark, data_dir), run_time_literal(RUN_TIME))


# ------------------------------------------------------------------ published tables


def _root(spark: SparkSession) -> str:
    return refresh.default_root(spark)


def raw_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze sales table from the landing files and read it back."""
    tables = refresh.SalesTables()
    refresh.publish_bronze(spark, _lines(spark, data_dir), _root(spark), tables, RUN_TIME)
    return spark.read.table(tables.bronze)


def table_write_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver as a named table with comment and layer properties, and read it back."""
    name = refresh.SalesTables().name("silver_sales_snapshot")
    silver = _flow(spark, data_dir).silver
    tables.publish_table(silver, name, _root(spark), "Standardised, repaired and gated café sales", refresh.SILVER)
    return spark.read.table(name)


def balanced_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw sales to a new folder as files near 128 MB and read the folder back."""
    raw = _raw(spark, data_dir)
    path = tables.new_location(_root(spark), "balanced.pos_sales")
    tables.balanced_write(raw, path, tables.TARGET_FILE_BYTES)
    return spark.read.parquet(path)


def upsert_export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish export 1 as the till sales table, merge export 2 into it in place, read it back."""
    name = refresh.SalesTables().name("till_sales")
    old, new = _exports(spark, data_dir)
    tables.publish_table(old, name, _root(spark), "Till sales merged from exports", refresh.SILVER)
    refresh.merge_into_table(spark, name, new, "transaction_id", _root(spark), ("export_no", "exported_at"))
    return spark.read.table(name)


def sales_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole flow from the landing files and return the published summary report."""
    t = refresh.SalesTables()
    refresh.full_refresh(spark, _lines(spark, data_dir), _root(spark), CALENDAR_START, CALENDAR_END, RUN_TIME, t)
    return spark.read.table(t.summary)
