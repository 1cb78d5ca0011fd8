"""CSV folders read with types that follow from their values.

Spark's own CSV source reads the files in splits, so one large file is shared by many tasks. A first pass
over all values finds the narrowest type of each column; a second reads them with those types. Texts come
back exactly as written, outer spaces and backslashes included; an inner quote is written as two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tostador.sources.csv_lines import type_misfits, type_of_column

FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
}
"""Plain CSV as spreadsheets write it. A file whose header differs from the others' stops the job."""


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, an empty field as NULL, with the row's file in ``_metadata``."""
    rows = spark.read.options(**FORMAT).option("recursiveFileLookup", True).csv(path)
    return rows.withColumns({c: F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")) for c in rows.columns})


def column_types(rows: DataFrame) -> dict[str, str]:
    """Narrowest type that all values of each text column fit."""
    counts = [F.struct(*type_misfits(F.col(f"`{c}`"))).alias(f"c{k}") for k, c in enumerate(rows.columns)]
    found = rows.agg(*counts)
    types = found.select(*(type_of_column(f"c{k}.").alias(f"c{k}") for k in range(len(rows.columns)))).first()
    return dict(zip(rows.columns, types, strict=True))


def typed(value: Column, data_type: str) -> Column:
    return F.to_date(value, "yyyy-MM-dd") if data_type == "date" else value.cast(data_type)


def read_typed(spark: SparkSession, path: str, file_column: str = "file_name") -> DataFrame:
    """The files under ``path`` with inferred types and the full path of each row's file."""
    rows = read_texts(spark, path)
    types = column_types(rows)
    values = [typed(F.col(f"`{c}`"), kind).alias(c) for c, kind in types.items()]
    return rows.select(*values, F.col("_metadata.file_path").alias(file_column))
