"""Date parsing, date keys and calendar attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tostador.functions.text import _col, strip_blank

# yyyy, yyyy-m or yyyy-m-d, optionally followed by a space or 'T' and any further text;
# group 1 is the date part.
SALE_DATE_TEXT = r"^([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?)(?:[ T].*)?$"

# Spain's national holidays on fixed dates, as (month, day) -> name.
SPANISH_FIXED_HOLIDAYS: Mapping[tuple[int, int], str] = {
    (1, 1): "Año Nuevo",
    (1, 6): "Epifanía del Señor / Reyes",
    (5, 1): "Fiesta del Trabajo",
    (8, 15): "Asunción de la Virgen",
    (10, 12): "Fiesta Nacional de España",
    (11, 1): "Todos los Santos",
    (12, 6): "Día de la Constitución Española",
    (12, 8): "Inmaculada Concepción",
    (12, 25): "Navidad",
}

_MICROS_PER_DAY = 86_400_000_000


def sale_date_part(c: Column | str) -> Column:
    """The ``yyyy[-m[-d]]`` part of a sale date text, or the empty text when it has none."""
    return F.regexp_extract(strip_blank(c), SALE_DATE_TEXT, 1)


def date_from_part(part: Column) -> Column:
    """Date from a ``sale_date_part`` (pass a column reference); a missing month or day is 1."""
    return part.try_cast("date")


def parse_sale_date(c: Column | str) -> Column:
    """Date from ``yyyy[-m[-d]]`` text with optional trailing time; NULL if not a real day."""
    return date_from_part(sale_date_part(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_or_fallback(text: Column | str, fallback_ts: Column | str) -> Column:
    """Parsed sale date, else the UTC date of the fallback timestamp."""
    return F.coalesce(parse_sale_date(text), utc_date(fallback_ts))


def date_key(d: Column | str) -> Column:
    """Integer key yyyymmdd, e.g. 2024-01-06 -> 20240106; sorts like the date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(d: Column | str) -> Column:
    """English weekday name, e.g. Monday."""
    return F.date_format(_col(d), "EEEE")


def day_abbr(d: Column | str) -> Column:
    """English weekday abbreviation, e.g. Mon."""
    return F.date_format(_col(d), "EEE")


def month_name(d: Column | str) -> Column:
    """English month name, e.g. January."""
    return F.date_format(_col(d), "MMMM")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def holiday_name(
    d: Column | str, holidays: Mapping[tuple[int, int], str] = SPANISH_FIXED_HOLIDAYS
) -> Column:
    """Name of the fixed-date holiday falling on the date in any year, else NULL."""
    d = _col(d)
    pairs = []
    for (month, day), name in holidays.items():
        pairs += [F.lit(month * 100 + day), F.lit(name)]
    if not pairs:
        return F.lit(None).cast("string")
    lookup = F.create_map(*pairs)
    return F.try_element_at(lookup, F.month(d) * 100 + F.dayofmonth(d))
