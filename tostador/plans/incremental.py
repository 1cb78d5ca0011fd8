"""State of a sales summary that takes in raw loads one at a time.

A sale whose unit price parsed never needs the master price, so once repaired and gated it is final and only
its share in the report is kept. A sale without a price depends on its item's master price, which moves as new
votes arrive. Such sales are counted by what their repair and the report depend on: item, quantity, total and
calendar keys. The report prices each of these groups anew. Price votes are kept as counts per item and price.
So a load's state is small next to its raw rows, which are never read again.

Each load writes its outputs to new folders and then appends one commit record. Readers
take, per load, the latest committed attempt, so a load that was stopped part way and is
applied again neither loses nor doubles rows, and no earlier files are removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tostador.functions.numbers import MONEY
from tostador.operators import medians, quality, star
from tostador.plans import sales


class LoadLog:
    """Folders of per-load outputs under ``root`` plus an append-only log of committed loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_commits"
        self._committed: dict[str, dict[str, str]] | None = None

    def write(self, part: str, load: str, df: DataFrame) -> str:
        path = f"{self.root}/{part}/load={load}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, load: str, paths: dict[str, str]) -> None:
        known = self.committed()
        stamp = dt.datetime.now(dt.timezone.utc)
        rows = [(load, part, path, stamp) for part, path in paths.items()]
        record = self.spark.createDataFrame(rows, "load string, part string, path string, committed_at timestamp")
        record.coalesce(1).write.mode("append").parquet(self.log_dir)
        self._committed = {**known, load: {**known.get(load, {}), **paths}}

    def committed(self) -> dict[str, dict[str, str]]:
        """Latest committed attempt of each part, per load (metadata only: one row per load and part).

        Read once and then kept up to date by this log's own commits; only one writer commits to a log.
        """
        if self._committed is not None:
            return self._committed
        try:
            log = self.spark.read.parquet(self.log_dir)
        except AnalysisException:
            return {}
        latest = log.groupBy("load", "part").agg(F.max_by("path", "committed_at").alias("path")).collect()
        out: dict[str, dict[str, str]] = {}
        for r in latest:
            out.setdefault(r["load"], {})[r["part"]] = r["path"]
        self._committed = out
        return out

    def read(self, part: str) -> DataFrame | None:
        """Union of ``part`` over committed loads."""
        paths = [parts[part] for parts in self.committed().values() if part in parts]
        return self.spark.read.parquet(*paths) if paths else None


def prices_from_votes(votes: DataFrame) -> DataFrame:
    learned = medians.lower_median(votes, ["item"], "price", out="master_price", weight="votes")
    return learned.select("item", F.col("master_price").cast(MONEY).alias("master_price"))


UNPRICED = "unpriced"
"""What the repair of a sale without a price depends on; null for final sales."""


def summary_parts(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Raw sales inside the calendar as sums by report keys, and by ``UNPRICED`` where the price is missing."""
    std = sales.standardized(raw).withColumn("master_price", F.lit(None).cast(MONEY))
    unpriced = F.when(F.col("parsed_price").isNull(), F.struct("item", "parsed_quantity", "parsed_total"))
    rows = sales.repair_steps(std).withColumn(UNPRICED, unpriced)
    rows = rows.where(F.col(UNPRICED).isNotNull() | quality.passes_all(sales.financial_integrity()))
    keys = {"item_key": "item", "location_key": "location"}
    facts = star.fact(rows, keys, "transaction_date", ["quantity", "total_spent"], carry=["transaction_id", UNPRICED])
    joined = star.attach_calendar(facts, calendar.select("date_key", *sales.SUMMARY_KEYS))
    return star.summarize(
        joined,
        [*sales.SUMMARY_KEYS, UNPRICED],
        {"total_items_sold": "quantity", "total_revenue": "total_spent"},
        {"total_transactions": "transaction_id", "sales": "date_key"},
    )


def refresh_summary(spark: SparkSession, log: LoadLog, load: str, raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Apply one load to the summary state and return the current report."""
    parts = {"votes": sales.price_votes(raw), "sales": summary_parts(raw, calendar)}
    log.commit(load, {part: log.write(part, load, rows) for part, rows in parts.items()})
    return current_summary(log)


def current_summary(log: LoadLog) -> DataFrame | None:
    """Report over every committed load: final sums, and the sales without a price at today's master prices."""
    parts, votes = log.read("sales"), log.read("votes")
    if parts is None:
        return None
    final = parts.where(F.col(UNPRICED).isNull()).drop(UNPRICED, "sales")
    counted = parts.groupBy(*sales.SUMMARY_KEYS, UNPRICED).agg(
        F.sum("total_transactions").alias("total_transactions"), F.sum("sales").alias("sales")
    )
    alike = counted.where(F.col(UNPRICED).isNotNull()).select("*", f"{UNPRICED}.*", F.lit(None).cast(MONEY).alias("parsed_price"))
    priced = sales.repair_steps(alike.join(prices_from_votes(votes), "item", "left"))
    priced = quality.keep_passing(priced, sales.financial_integrity()).select(
        *sales.SUMMARY_KEYS,
        (F.col("quantity") * F.col("sales")).alias("total_items_sold"),
        (F.col("total_spent") * F.col("sales")).alias("total_revenue"),
        "total_transactions",
    )
    return final.unionByName(priced).groupBy(*sales.SUMMARY_KEYS).agg(
        F.sum("total_items_sold").cast("bigint").alias("total_items_sold"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("total_transactions").cast("bigint").alias("total_transactions"),
    )
