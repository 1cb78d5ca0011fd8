"""Publishing the café sales tables: bronze, price reference, silver, calendar and gold.

``full_refresh`` runs the whole flow from CSV drop-file lines with one run instant. Each
step reads the table the previous step published, so every layer is computed once and
reused. Every table is written to a fresh folder and then registered with its comment
and layer properties; a rerun, or a restart after a stop, republishes every table with
the same content and never appends duplicates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tostador.operators import merge, quality
from tostador.plans import ingest, sales
from tostador.session import run_time_literal
from tostador.sources import typed_csv
from tostador.sources.tables import publish_table, table_metadata

BRONZE = {"quality": "bronze", "layer": "bronze", "source_format": "csv"}
SILVER = {"quality": "silver", "layer": "silver"}
GOLD = {"quality": "gold", "layer": "gold"}


def default_root(spark: SparkSession) -> str:
    """Table files go under the session's warehouse folder unless a root is given."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tostador"


@dataclass(frozen=True)
class SalesTables:
    """Names of the published tables of one database."""

    database: str = "cafe_sales"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    @property
    def bronze(self) -> str:
        return self.name("bronze_sales")

    @property
    def prices(self) -> str:
        return self.name("item_prices_reference")

    @property
    def silver(self) -> str:
        return self.name("silver_sales")

    @property
    def quality_log(self) -> str:
        return self.name("silver_quality_log")

    @property
    def calendar(self) -> str:
        return self.name("silver_calendar")

    @property
    def dim_item(self) -> str:
        return self.name("gold_dim_item")

    @property
    def dim_location(self) -> str:
        return self.name("gold_dim_location")

    @property
    def fact(self) -> str:
        return self.name("gold_fact_sales")

    @property
    def summary(self) -> str:
        return self.name("gold_sales_summary")


def publish_bronze(spark: SparkSession, lines: DataFrame, root: str, tables: SalesTables, run_time: dt.datetime) -> str:
    bronze = ingest.bronze_rows(lines, run_time_literal(run_time))
    publish_table(bronze, tables.bronze, root, "Raw café sales from CSV drop files, with source lineage", BRONZE)
    return tables.bronze


def publish_typed_bronze(spark: SparkSession, folder: str, name: str, root: str, run_time: dt.datetime) -> str:
    """Load a folder of CSV files as table ``name``, its column types inferred from all values."""
    rows = typed_csv.read_typed(spark, folder).withColumn("ingest_datetime", run_time_literal(run_time))
    publish_table(rows, name, root, "Café sales from CSV files, with inferred types and source lineage", BRONZE)
    return name


def publish_silver(
    spark: SparkSession, bronze: DataFrame, root: str, tables: SalesTables, run_time: dt.datetime, exact: bool = True
) -> dict[str, int]:
    """Learn prices from bronze, then repair and gate silver; returns the gate counts."""
    publish_table(
        sales.master_prices(bronze, exact=exact),
        tables.prices,
        root,
        "Master unit price per item, the lower median of its raw prices",
        SILVER,
    )
    prices = spark.read.table(tables.prices)
    rules = sales.financial_integrity()
    observed, obs = quality.observe_gate(sales.repaired(bronze, prices), rules)
    silver = sales.silver_columns(quality.keep_passing(observed, rules), run_time_literal(run_time))
    publish_table(silver, tables.silver, root, "Standardised, repaired and quality-gated café sales", SILVER)
    counts = dict(obs.get)
    log = spark.createDataFrame(
        [(name, counts["input_rows"], counts[f"dropped:{name}"]) for name in rules],
        "rule_name string, input_rows bigint, dropped_rows bigint",
    ).withColumn("run_time", run_time_literal(run_time))
    publish_table(log, tables.quality_log, root, "Rows dropped by each silver quality rule", SILVER)
    return counts


def publish_gold(
    spark: SparkSession, root: str, tables: SalesTables, start: dt.date, end: dt.date, run_time: dt.datetime
) -> None:
    cal = sales.calendar(spark, start, end, run_time_literal(run_time))
    publish_table(cal, tables.calendar, root, "Calendar days with names, periods and fixed holidays", SILVER)
    silver = spark.read.table(tables.silver)
    publish_table(sales.dim_item(silver), tables.dim_item, root, "Item dimension at item and price grain", GOLD)
    publish_table(sales.dim_location(silver), tables.dim_location, root, "Location dimension", GOLD)
    publish_table(sales.fact_sales(silver), tables.fact, root, "Sales facts with hashed keys", GOLD)
    summary = sales.sales_summary(spark.read.table(tables.fact), spark.read.table(tables.calendar))
    publish_table(summary, tables.summary, root, "Units, revenue and transactions by calendar attributes", GOLD)


def full_refresh(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    start: dt.date,
    end: dt.date,
    run_time: dt.datetime,
    tables: SalesTables = SalesTables(),
    exact: bool = True,
) -> dict[str, int]:
    """Run ingestion, silver and gold in order; returns the gate counts of the run."""
    publish_bronze(spark, lines, root, tables, run_time)
    counts = publish_silver(spark, spark.read.table(tables.bronze), root, tables, run_time, exact)
    publish_gold(spark, root, tables, start, end, run_time)
    return counts


def merge_into_table(
    spark: SparkSession, name: str, source: DataFrame, key: str, root: str, batch_columns: tuple[str, ...] = ()
) -> None:
    """Upsert ``source`` into table ``name`` by key and republish it, keeping its metadata."""
    meta = table_metadata(spark, name)
    comment = meta.pop("comment", None)
    props = {k: v for k, v in meta.items() if not k.startswith(("transient_", "spark.", "option."))}
    merged = merge.upsert_by_key(spark.read.table(name), source, key, batch_columns)
    publish_table(merged, name, root, comment, props)
