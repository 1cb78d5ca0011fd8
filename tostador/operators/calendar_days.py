"""A day-grain calendar dimension with names, periods, ISO weeks and fixed holidays.

Days are generated with ``spark.range`` over the day count, so the spine is split across
tasks like any other range; its size is the number of days and is known before it runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tostador.functions import dates as D


def _as_date(value: dt.date | str | None, name: str) -> dt.date:
    if value is None:
        raise ValueError(f"{name} is required")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def day_count(start: dt.date | str, end: dt.date | str) -> int:
    """Number of days from start to end, both included; reversed bounds raise."""
    first, last = _as_date(start, "start"), _as_date(end, "end")
    if last < first:
        raise ValueError(f"calendar end {last} is before start {first}")
    return (last - first).days + 1


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "date") -> DataFrame:
    """One row per day from start to end, both included."""
    days = day_count(start, end)
    first = _as_date(start, "start")
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def calendar_attributes(
    d: Column, holidays: Mapping[tuple[int, int], str] = D.SPANISH_FIXED_HOLIDAYS
) -> list[Column]:
    """Calendar columns for a date column, in dimension order (without the date itself)."""
    year = F.year(d)
    quarter = F.quarter(d)
    weekend = D.is_weekend(d)
    holiday = D.holiday_name(d, holidays)
    return [
        D.date_key(d).alias("date_key"),
        year.alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        D.day_name(d).alias("day_of_week"),
        D.day_abbr(d).alias("day_of_week_abbr"),
        D.month_name(d).alias("month_name"),
        F.concat(D.month_name(d), F.lit(" "), year.cast("string")).alias("month_year"),
        quarter.alias("quarter"),
        F.concat(F.lit("Q"), quarter.cast("string"), F.lit(" "), year.cast("string")).alias("quarter_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofyear(d).alias("day_of_year"),
        (~weekend).alias("is_weekday"),
        weekend.alias("is_weekend"),
        holiday.isNotNull().alias("is_holiday"),
        holiday.alias("holiday_name"),
    ]


def calendar_dimension(
    spark: SparkSession,
    start: dt.date | str,
    end: dt.date | str,
    processed_at: Column | None = None,
    holidays: Mapping[tuple[int, int], str] = D.SPANISH_FIXED_HOLIDAYS,
) -> DataFrame:
    """The calendar table: one row per day with keys, names, periods, flags and holidays."""
    spine = date_spine(spark, start, end)
    cols = [F.col("date")] + calendar_attributes(F.col("date"), holidays)
    if processed_at is not None:
        cols.append(processed_at.alias("silver_processed_timestamp"))
    return spine.select(*cols)
