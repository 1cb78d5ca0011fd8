"""Reading a folder of CSV drop files in batch.

Each file is read as one text value (``wholetext``), so every row carries its own header
and bronze parsing needs no join (see ``tostador.plans.ingest.bronze_from_folder``).
``lines`` gives the lines table used by the per-line functions of ``csv_lines``
(statistics, malformed lines, type inference).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_texts(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` (searched recursively): ``file_path`` and ``value``."""
    files = spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True).load(path)
    return files.select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))


def lines(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` as ``(file_path, line_no, line)`` rows, lines numbered from 1."""
    texts = file_texts(spark, path)
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    numbered = texts.select("file_path", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
    return numbered.select("file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
