"""Silver sales that follow their raw loads, with a record of what each load changed.

All raw rows loaded on one UTC day are one load. ``LoadedSales.refresh`` applies the loads that have come in
since the last refresh, be it one or a hundred, in the same few Spark jobs, and never reads earlier raw rows.

* A sale whose unit price was read is final: it is repaired once and never looked at again.
* A sale without a unit price depends on the master price of its item. It is stored as a version for each
  time that price held. When an item's price moves, only that item's sales without a price get new versions.
* Price votes are kept as counts for each item and price, so learning prices after a load reads counts.

The view ``silver_sales`` picks the version of each sale that belongs to the current price. For
every load, ``LoadedSales.changes`` lists the rows it added to silver and those it removed; ``silver_changes``
stores those of sales without a price, as final sales are only ever added.

Every refresh writes new folders and adds them as partitions under its last load day. The new state is seen
only when the view is replaced at the end, in one step. A refresh that was stopped before that is simply run
again: it starts from the same earlier state and takes the place of the partitions that were left behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tostador.functions.dates import utc_date
from tostador.functions.numbers import parse_decimal
from tostador.operators import medians, quality
from tostador.operators.diff import replicate_rows
from tostador.plans import sales
from tostador.session import run_time_literal
from tostador.sources.tables import add_partition, new_location

CONTENT = list(sales.SILVER_COLUMNS[:-1])
"""Columns that tell silver rows apart; the processing time does not."""

REFRESH = "refresh"
APPLIED = "applied_loads"
LONG_AGO = dt.date(1900, 1, 1)


def _midnight_after(day: dt.date) -> Column:
    return run_time_literal(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))


def price_periods(votes: DataFrame, before: DataFrame | None, start: dt.date) -> DataFrame:
    """Periods (item, master_price, since, until) of all learned prices from ``start`` on.

    ``votes`` (item, price, load_date, votes) holds earlier votes under ``start``, ``before`` the prices
    (item, since) that held then. An item's time without a price is a period as well, with null since.
    """
    moves = medians.running_lower_median(votes, "item", "load_date", "price", "votes", out="master_price")
    if before is not None:
        held = before.select("item", F.col("since").alias("_held"))
        moves = moves.join(held, "item", "left")
        moves = moves.withColumn("since", F.when(F.col("load_date") == start, F.col("_held")).otherwise(F.col("load_date")))
    else:
        moves = moves.withColumn("since", F.col("load_date"))
    by_day = Window.partitionBy("item").orderBy("load_date")
    moves = moves.select("item", "master_price", "since", F.lead("load_date").over(by_day).alias("until"), "load_date", F.lag("load_date").over(by_day).isNull().alias("_is_first"))
    # The first price of an item brings along the time before it.
    period = F.struct("master_price", "since", "until", F.col("load_date").alias("from_day"))
    unpriced = F.struct(
        F.lit(None).cast("decimal(18,2)").alias("master_price"),
        F.lit(None).cast("date").alias("since"),
        F.col("load_date").alias("until"),
        F.lit(LONG_AGO).alias("from_day"),
    )
    is_late = F.col("_is_first") & (F.col("load_date") > start)
    periods = F.explode(F.when(is_late, F.array(unpriced, period)).otherwise(F.array(period))).alias("p")
    return moves.select("item", periods).select("item", "p.*")


class LoadedSales:
    """The tables of one silver layer that is refreshed load by load."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark, self.root, self.database = spark, root, database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def applied(self) -> dt.date | None:
        """Day of the last load that silver contains."""
        view = self.name("silver_sales")
        if not self.spark.catalog.tableExists(view):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {view}").where(F.col("key") == APPLIED).collect()
        return dt.date.fromisoformat(rows[0]["value"])

    def silver(self) -> DataFrame:
        return self.spark.read.table(self.name("silver_sales"))

    def changes(self) -> DataFrame:
        """Rows that each load added to silver ('inserted') or removed from it ('deleted')."""
        day = self.applied()
        final = self._table("final_sales", day).select("load_date", *CONTENT, F.lit("inserted").alias("change_type"))
        return final.unionByName(self._table("silver_changes", day).drop(REFRESH))

    def _table(self, table: str, until: dt.date) -> DataFrame:
        return self.spark.read.table(self.name(table)).where(F.col(REFRESH) <= until.isoformat())

    def _write(self, table: str, day: dt.date, rows: DataFrame) -> DataFrame:
        """Store rows as the partition of one refresh and read them back."""
        location = new_location(self.root, self.name(table))
        rows.write.parquet(location)
        add_partition(self.spark, self.name(table), rows.schema, REFRESH, day.isoformat(), location)
        return self.spark.read.schema(rows.schema).parquet(location)

    def refresh(self, raw: DataFrame, processed_at: Column, through: dt.date | None = None) -> bool:
        """Apply all loads after the last applied one, up to the day ``through``; false if there are none."""
        start = self.applied()
        if start is not None:
            raw = raw.where(F.col("ingest_datetime") >= _midnight_after(start))
        if through is not None:
            raw = raw.where(F.col("ingest_datetime") < _midnight_after(through))
        last = raw.agg(utc_date(F.max("ingest_datetime"))).first()[0]
        if last is None:
            return False
        periods = self._learn(raw, start, last)
        load_date = utc_date(F.col("bronze_ingest_datetime")).alias("load_date")
        # Told apart by the raw price, so that only the sales that a step keeps are parsed in full.
        own_price = parse_decimal("price_per_unit").isNotNull()
        priced, unpriced = (sales.standardized(rows).select("*", load_date) for rows in (raw.where(own_price), raw.where(~own_price)))
        final = sales.repair_steps(priced.withColumn("master_price", F.lit(None).cast("decimal(18,2)")))
        final = quality.keep_passing(final, sales.financial_integrity())
        self._write("final_sales", last, final.select(*CONTENT, "load_date", processed_at.alias("processed_at")))
        versions = self._versions(unpriced, periods, start, last, processed_at)
        self._record(versions, last)
        self._show(last)
        return True

    def _learn(self, raw: DataFrame, start: dt.date | None, last: dt.date) -> DataFrame:
        """Add the votes of new loads to the earlier counts; returns the price periods since then."""
        votes = sales.price_votes(raw, [utc_date(F.col("ingest_datetime")).alias("load_date")])
        before = None
        if start is not None:
            earlier = self._table("price_votes", start).where(F.col(REFRESH) == start.isoformat())
            votes = votes.unionByName(earlier.select("item", "price", F.lit(start).alias("load_date"), "votes"))
            before = self._table("price_periods", start).where((F.col(REFRESH) == start.isoformat()) & F.col("until").isNull())
        self._write("price_votes", last, votes.groupBy("item", "price").agg(F.sum("votes").alias("votes")))
        return self._write("price_periods", last, price_periods(votes, before, start or LONG_AGO))

    def _versions(
        self, new: DataFrame, periods: DataFrame, start: dt.date | None, last: dt.date, processed_at: Column
    ) -> DataFrame:
        """Sales without a price of their own, repaired once for each price that held since they were loaded."""
        columns = [*new.columns]
        rows = new.withColumn("carried", F.lit(False))
        if start is not None:
            moved = periods.where(F.col("until").isNotNull()).select("item").distinct()
            held = self._current(start).join(moved, "item", "left_semi")
            rows = rows.unionByName(held.select(*columns, F.lit(True).alias("carried")))
        priced = rows.join(periods, "item", "left").where(F.col("until").isNull() | (F.col("until") > F.col("load_date")))
        repaired = sales.repair_steps(priced)
        kept = quality.passes_all(sales.financial_integrity())
        # A carried sale's period from before this refresh is only here to say which row it takes away.
        carried = F.col("carried") & (F.coalesce("from_day", F.lit(LONG_AGO)) <= F.lit(start or LONG_AGO))
        version = repaired.select(
            *columns,
            *(F.col(c) for c in CONTENT if c not in columns),
            kept.alias("kept"),
            carried.alias("carried"),
            "since",
            "until",
            F.greatest("load_date", "from_day").alias("from_day"),
            processed_at.alias("processed_at"),
        )
        return self._write("priced_sales", last, version)

    def _current(self, day: dt.date) -> DataFrame:
        """The versions of price-dependent sales that held after the load of ``day``."""
        prices = self._table("price_periods", day).where((F.col(REFRESH) == day.isoformat()) & F.col("until").isNull())
        versions = self._table("priced_sales", day).where(F.col("until").isNull()).alias("v")
        joined = versions.join(prices.select("item", F.col("since").alias("current")), "item", "left")
        return joined.where(F.col("since").eqNullSafe(F.col("current")))

    def _record(self, versions: DataFrame, last: dt.date) -> None:
        """Store which price-dependent rows each load added and removed, equal ones set off against each other.

        Final sales are their own record: each was added by its load. None equals a row which that load removed,
        since removed rows came with earlier loads and carry their load time.
        """
        added = versions.where("kept and not carried").select(F.col("from_day").alias("load_date"), *CONTENT, F.lit(1).alias("n"))
        gone = versions.where("kept and until is not null").select(F.col("until").alias("load_date"), *CONTENT, F.lit(-1).alias("n"))
        net = added.unionByName(gone).groupBy("load_date", *CONTENT).agg(F.sum("n").alias("n")).where("n != 0")
        kind = F.when(F.col("n") > 0, "inserted").otherwise("deleted").alias("change_type")
        self._write("silver_changes", last, replicate_rows(net.select("load_date", *CONTENT, kind, F.abs("n").alias("n")), "n"))

    def _show(self, last: dt.date) -> None:
        """Let readers see the state after the load of ``last``."""
        columns, day = ", ".join(CONTENT), last.isoformat()
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name("silver_sales")}
            COMMENT 'Standardised, repaired and gated café sales of all applied loads'
            TBLPROPERTIES ('layer' = 'silver', 'quality' = 'silver', '{APPLIED}' = '{day}') AS
            SELECT {columns}, processed_at AS silver_processed_timestamp
            FROM {self.name("final_sales")} WHERE {REFRESH} <= '{day}'
            UNION ALL
            SELECT {columns}, processed_at
            FROM (SELECT * FROM {self.name("priced_sales")} WHERE {REFRESH} <= '{day}' AND until IS NULL AND kept)
            LEFT JOIN (SELECT item, since AS current FROM {self.name("price_periods")}
                       WHERE {REFRESH} = '{day}' AND until IS NULL) USING (item)
            WHERE since <=> current
        """)
