"""Bronze ingestion: CSV drop files (as lines) -> raw sales rows with lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tostador.functions.text import normalize_name
from tostador.sources import csv_files, csv_lines
from tostador.sources.csv_lines import field_values

# Bronze columns: the sale fields by their normalised header names, then the optional till.
BRONZE_FIELDS = (
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
    "till",
)
BRONZE_COLUMNS = BRONZE_FIELDS + ("_corrupt_record", "file_name", "ingest_datetime")


def bronze_rows(lines: DataFrame, ingested_at: Column, check_headers: bool = True) -> DataFrame:
    """Raw sales rows from drop-file lines, aligned by header name, malformed lines kept.

    Header names that normalise alike within one file make the job fail before any row
    is produced.
    """
    if check_headers:
        csv_lines.check_header_collisions(lines)
    rows = csv_lines.bind_by_name(lines, columns=list(BRONZE_FIELDS))
    return rows.select(*BRONZE_FIELDS, "_corrupt_record", "file_name", ingested_at.alias("ingest_datetime"))


def _colliding_names(raw_names: Column) -> Column:
    return F.filter(
        raw_names, lambda x: F.size(F.filter(raw_names, lambda y: normalize_name(y) == normalize_name(x))) > 1
    )


def bronze_from_file_texts(
    files: DataFrame, ingested_at: Column, text: str = "value", path: str = "file_path"
) -> DataFrame:
    """Bronze rows from one-row-per-file text; fails the job when header names collide."""
    lines = F.split(F.col(text), r"\r?\n")
    raw_names = F.split(F.element_at(lines, 1), ",")
    names = F.transform(raw_names, normalize_name)
    # The header is read in a step before the lines are dealt out, so once for each file and not for each line.
    per_file = files.select(
        F.col(path).alias("_file"),
        names.alias("_names"),
        _colliding_names(raw_names).alias("_clash"),
        F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1))).alias("_lines"),
    ).select("_file", "_names", "_clash", F.explode("_lines").alias("_line"))
    message = F.concat(
        F.lit("header names "), F.array_join("_clash", " and "), F.lit(" in "), F.col("_file"),
        F.lit(" normalise to the same column name"),
    )
    checked = per_file.where(
        F.coalesce(F.when(F.size(F.array_distinct("_names")) < F.size("_names"), F.raise_error(message)).cast("boolean"), F.lit(True))
    )
    body = checked.where(F.col("_line") != "").withColumn("_values", field_values(F.col("_line")))
    cols = []
    for name in BRONZE_FIELDS:
        pos = F.array_position("_names", name).cast("int")
        cols.append(F.when(pos > 0, F.try_element_at("_values", pos)).alias(name))
    malformed = F.size("_values") != F.size("_names")
    cols += [
        F.when(malformed, F.col("_line")).alias("_corrupt_record"),
        F.col("_file").alias("file_name"),
        ingested_at.alias("ingest_datetime"),
    ]
    return body.select(*cols)


def bronze_from_folder(spark: SparkSession, path: str, ingested_at: Column) -> DataFrame:
    """Bronze sales rows from the CSV drop files under ``path``, aligned by header name."""
    return bronze_from_file_texts(csv_files.file_texts(spark, path), ingested_at)
