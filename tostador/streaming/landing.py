"""Continuous ingestion of CSV drop files into the bronze sales table.

The landing folder is read as a file stream, one row per file (``wholetext``), so each row carries its own
header and the parse needs no join or state: the first line gives the column names and every other
non-empty line becomes one bronze row bound by name.

Each batch becomes one partition of the table, named after the batch's number. A batch that is repeated
after a stop holds the same files and takes the place of its first attempt, so no line is lost or doubled.
Readers see a batch once it is written in full.

Every batch has a fixed cost, and drop files are small. So batches are best limited by bytes: their number then
follows the volume that arrives, not the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tostador.plans.ingest import bronze_from_file_texts
from tostador.sources import tables

BATCH = "landing_batch"
"""Partition column of the bronze table: the batch that brought a row."""


def landing_files(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The landing folder (searched recursively) as a stream of (file_path, value) rows.

    A batch is limited by its number of files or by their size, in bytes, not by both.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = reader.load(landing_dir)
    return stream.select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))


def append_batch(rows: DataFrame, batch: int, table: str, root: str) -> None:
    """Write one batch to a folder of its own and show it in the table, in place of an earlier attempt."""
    location = tables.new_location(root, table)
    rows.write.parquet(location)
    tables.add_partition(rows.sparkSession, table, rows.schema, BATCH, str(batch), location)


def start_landing_ingest(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream into ``table``, whose files go below ``root``; its database must exist.

    ``ingest_datetime`` is the processing time of each batch. A table belongs to one checkpoint, since a new
    one counts its batches from zero again.
    """
    files = landing_files(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger)
    bronze = bronze_from_file_texts(files, F.current_timestamp())
    writer = bronze.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.foreachBatch(lambda rows, batch: append_batch(rows, batch, table, root)).start()
