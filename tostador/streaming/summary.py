"""The sales summary report kept up to date while raw sales rows stream in.

Each micro-batch is stored as one load of the incremental state: price vote counts, report sums of sales that
need no master price, and counts of alike sales that do. It is committed under its batch id. The report is then
summed from this state, which is small next to the raw rows. A batch replayed after a restart is stored again
under the same id and the latest commit wins, so nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tostador.plans import incremental, sales
from tostador.sources.tables import publish_table

GOLD = {"quality": "gold", "layer": "gold"}


def summary_batch_handler(
    spark: SparkSession,
    state_root: str,
    start: dt.date,
    end: dt.date,
    report_table: str,
    table_root: str,
) -> Callable[[DataFrame, int], None]:
    log = incremental.LoadLog(spark, state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cal = sales.calendar(batch.sparkSession, start, end)
        report = incremental.refresh_summary(batch.sparkSession, log, f"{batch_id:012d}", batch, cal)
        publish_table(report, report_table, table_root, "Sales summary kept up to date from the stream", GOLD)

    return handle


def start_streaming_summary(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    state_root: str,
    checkpoint: str,
    start: dt.date,
    end: dt.date,
    report_table: str,
    table_root: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet files of raw sales from ``source_dir`` and maintain ``report_table``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    handler = summary_batch_handler(spark, state_root, start, end, report_table, table_root)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
