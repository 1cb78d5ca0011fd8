"""Differences between two versions of a table.

``multiset_diff`` compares whole rows as multisets (NULL equal to NULL) and emits each
surplus copy; ``keyed_diff`` classifies keys whose sets of distinct rows changed. Both
are aggregations over a tagged union of the two versions, so neither joins the versions
and a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of a row that one task makes at a time.
REPLICATE_CHUNK = 10_000


def replicate_rows(df: DataFrame, copies: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times (the column is dropped).

    Copies are made in chunks of at most ``chunk`` that are dealt out evenly first, so one heavily
    repeated row does not land in one task.
    """
    cols = [c for c in df.columns if c != copies]
    n = F.col(copies)
    parts = (
        df.where(n > 0)
        .select(*cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("int"))).alias("_c"))
        .hint("rebalance")
    )
    size = F.least(F.lit(chunk), F.col("_n") - F.col("_c") * chunk).cast("int")
    return parts.select(*cols, F.explode(F.sequence(F.lit(1), size)).alias("_i")).select(*cols)


def _tagged_counts(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    cols = list(columns)
    tagged = old.select(*cols, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*cols, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    return tagged.groupBy(*cols).agg(F.sum("_old").alias("_k"), F.sum("_new").alias("_j"))


def multiset_diff(
    old: DataFrame, new: DataFrame, columns: Sequence[str], change_column: str = "change_type"
) -> DataFrame:
    """Rows appearing k times in old and j in new give |k - j| copies, 'deleted' or 'inserted'."""
    counts = _tagged_counts(old, new, columns).where(F.col("_k") != F.col("_j"))
    labelled = counts.select(
        *columns,
        F.when(F.col("_k") > F.col("_j"), F.lit("deleted")).otherwise(F.lit("inserted")).alias(change_column),
        F.abs(F.col("_k") - F.col("_j")).alias("_copies"),
    )
    return replicate_rows(labelled, "_copies")


def keyed_diff(
    old: DataFrame,
    new: DataFrame,
    key: str,
    columns: Sequence[str],
    change_column: str = "change_type",
) -> DataFrame:
    """One row per non-NULL key whose set of distinct rows differs between old and new.

    'inserted' when the key has rows only in new, 'deleted' when only in old, 'updated'
    when it has rows in both. Copies of a row count once.
    """
    cols = list(dict.fromkeys([key, *columns]))
    per_row = _tagged_counts(old.where(F.col(key).isNotNull()), new.where(F.col(key).isNotNull()), cols)
    in_old, in_new = F.col("_k") > 0, F.col("_j") > 0
    per_key = per_row.groupBy(key).agg(
        F.max(in_old.cast("int")).alias("_any_old"),
        F.max(in_new.cast("int")).alias("_any_new"),
        F.max((in_old != in_new).cast("int")).alias("_differs"),
    )
    change = (
        F.when(F.col("_any_old") == 0, F.lit("inserted"))
        .when(F.col("_any_new") == 0, F.lit("deleted"))
        .otherwise(F.lit("updated"))
    )
    return per_key.where(F.col("_differs") == 1).select(key, change.alias(change_column))
