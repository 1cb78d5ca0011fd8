"""Star schema: dimensions keyed by hashed values, a fact with computed keys, and a summary.

Keys are computed from the cleaned values (SHA-256) on both sides, so building the fact
needs no join and no shuffle. The calendar has one row per day; Spark picks the join from its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tostador.functions.dates import date_key
from tostador.functions.keys import surrogate_key


def dimension(df: DataFrame, value: str, key: str, attributes: Sequence[str] = ()) -> DataFrame:
    """Distinct (value, attributes...) rows with ``key`` = hash of value.

    With attributes the grain is the value-and-attribute combination, so ``key`` repeats.
    """
    return df.select(value, *attributes).distinct().withColumn(key, surrogate_key(value))


def unique_dimension(
    df: DataFrame, value: str, key: str, distinct_counts: Mapping[str, str] | None = None
) -> DataFrame:
    """Exactly one row per value, with optional counts of distinct non-NULL attribute values."""
    aggs = [F.count_distinct(attr).alias(out) for out, attr in (distinct_counts or {}).items()]
    grouped = df.groupBy(value).agg(*aggs) if aggs else df.select(value).distinct()
    return grouped.select(value, surrogate_key(value).alias(key), *[F.col(o) for o in (distinct_counts or {})])


def fact(
    df: DataFrame,
    keyed: Mapping[str, str],
    date_column: str,
    measures: Sequence[str],
    carry: Sequence[str] = (),
    date_key_name: str = "date_key",
) -> DataFrame:
    """One row per input row: carried columns, hashed keys, an integer date key and measures."""
    cols: list[Column] = [F.col(c) for c in carry]
    cols += [surrogate_key(value).alias(key) for key, value in keyed.items()]
    cols.append(date_key(date_column).alias(date_key_name))
    cols += [F.col(m) for m in measures]
    return df.select(*cols)


def attach_calendar(
    facts: DataFrame,
    calendar: DataFrame,
    on: str = "date_key",
    how: str = "inner",
) -> DataFrame:
    """Join facts to calendar days."""
    return facts.join(calendar, on, how)


def summarize(
    facts: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, str],
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Group by ``by``; ``sums`` maps output -> summed column, ``counts`` output -> counted column."""
    aggs = [F.sum(col).alias(out) for out, col in sums.items()]
    aggs += [F.count(col).alias(out) for out, col in (counts or {}).items()]
    return facts.groupBy(*by).agg(*aggs)
