"""Per-group medians that return an observed value.

``lower_median`` is exact: it first counts each (group, value) pair with map-side
combining, so a hot group costs one row per distinct value, and then walks the sorted
distinct values of each group. ``running_lower_median`` follows it over time.
``approx_median`` uses Spark's quantile sketch in bounded memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_median(
    df: DataFrame, keys: Sequence[str], value: str, out: str = "median", weight: str | None = None
) -> DataFrame:
    """Value at position ceil(n/2) of each group's n sorted non-NULL values.

    With ``weight`` each row stands for that many copies of its value, so pre-counted
    votes can be merged and re-ranked without expanding them.
    """
    keys = list(keys)
    n = F.sum(weight) if weight else F.count("*")
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(n.alias("_n"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        value,
        F.sum("_n").over(ordered).alias("_upto"),
        F.sum("_n").over(whole).alias("_total"),
        F.col("_n"),
    )
    target = F.ceil(F.col("_total") / 2)
    picked = ranked.where((F.col("_upto") >= target) & (F.col("_upto") - F.col("_n") < target))
    return picked.select(*keys, F.col(value).alias(out))


def medians_without_one(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group what ``median_without`` needs: its size, and the two values its lower median can become.

    Taking one value out of n leaves the lower median at rank ceil((n - 1) / 2) of the rest. That is the
    value of this rank before (``below``) if the value taken out is larger, else the next one (``above``).
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        *keys, value, "_n", F.sum("_n").over(ordered).alias("_upto"), F.sum("_n").over(Window.partitionBy(*keys)).alias("_total")
    )
    rank = F.floor(F.col("_total") / 2)  # the same as ceil((n - 1) / 2)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_upto") >= place) & (F.col("_upto") - F.col("_n") < place), F.col(value)))

    return ranked.groupBy(*keys).agg(
        F.max("_total").alias("size"), at(rank).alias("below"), at(rank + 1).alias("above")
    )


def median_without(value: Column | None = None) -> Column:
    """Lower median of a group of ``medians_without_one`` without one copy of ``value``, or of the whole group."""
    size, below, above = F.col("size"), F.col("below"), F.col("above")
    if value is None:
        return F.when(size % 2 == 1, above).otherwise(below)
    return F.when(value > below, below).when(size > 1, above)


def approx_median(
    df: DataFrame, keys: Sequence[str], value: str, out: str = "median", accuracy: int = 10000
) -> DataFrame:
    """Observed value near the median rank; rank error at most n / accuracy."""
    valid = df.where(F.col(value).isNotNull())
    return valid.groupBy(*keys).agg(F.percentile_approx(value, 0.5, accuracy).alias(out))


def running_lower_median(counts: DataFrame, key: str, when: str, value: str, weight: str, out: str = "median") -> DataFrame:
    """Lower median of each group's values so far, one row (key, when, out) for each time it moves.

    The first value of a group counts as a move. ``counts`` holds how often (``weight``) a value came at a
    time; a group has at most one row for each of them, however many rows were counted.
    """
    counts = counts.groupBy(key, when, value).agg(F.sum(weight).alias(weight))
    schema = counts.select(key, when, F.col(value).alias(out)).schema

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(when)
        values, place = np.unique(group[value].to_numpy(), return_inverse=True)
        times, first = np.unique(group[when].to_numpy(), return_index=True)
        weights, seen = group[weight].to_numpy(), np.zeros(len(values), np.int64)
        medians = []
        for low, high in zip(first, [*first[1:], len(group)], strict=True):
            np.add.at(seen, place[low:high], weights[low:high])
            upto = np.cumsum(seen)
            medians.append(int(np.searchsorted(upto, (upto[-1] + 1) // 2)))
        moved = np.flatnonzero(np.diff(medians, prepend=-1))
        return pd.DataFrame({key: group[key].iloc[0], when: times[moved], out: values[np.array(medians)[moved]]})

    return counts.groupBy(key).applyInPandas(walk, schema)
