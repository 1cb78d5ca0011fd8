"""Session helpers: a local session for development and one fixed run instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tostador") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, adaptive execution, no UI)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def run_time_literal(run_time: dt.datetime | None = None) -> Column:
    """One fixed timestamp for a whole run, so every table of the run carries the same value.

    A naive datetime is read as UTC. ``None`` means the current instant, taken once.
    """
    if run_time is None:
        run_time = dt.datetime.now(dt.timezone.utc)
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    micros = int(run_time.timestamp()) * 1_000_000 + run_time.microsecond
    return F.timestamp_micros(F.lit(micros))
