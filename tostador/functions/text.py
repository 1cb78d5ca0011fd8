"""Text cleaning expressions."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters up to U+0020 (space, tab, line breaks and other controls) count as outer blank.
_OUTER_BLANK = "".join(map(chr, range(0x21)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column) -> Column:
    """The same value, computed in the projection where it stands.

    Spark moves a filter on a computed column below the projection and computes the column there again, once for
    each use in the condition. It leaves columns alone that depend on the partition, as this one formally does.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(_col(c))


def strip_blank(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(_OUTER_BLANK))


def standardize_label(
    c: Column | str,
    default: str,
    sentinels: Iterable[str] = ("ERROR", "UNKNOWN"),
    trim: bool = False,
) -> Column:
    """Replace a missing value or an exact sentinel with ``default``.

    With ``trim`` the value is first stripped of outer spaces and the trimmed text is kept;
    without it the raw text is compared and kept as it is. The comparison is case sensitive.
    """
    raw = _col(c)
    value = trim_spaces(raw) if trim else raw
    return F.when(raw.isNull() | value.isin(*list(sentinels)), F.lit(default)).otherwise(value)


def is_sentinel_loose(c: Column | str, sentinels: Iterable[str] = ("ERROR", "UNKNOWN")) -> Column:
    """True when the text equals a sentinel after removing outer blanks, ignoring case."""
    return F.upper(strip_blank(c)).isin(*[s.upper() for s in sentinels])


def is_blank(c: Column | str) -> Column:
    """True for the empty text or text made only of characters up to U+0020."""
    return _col(c).rlike(r"^[\x00-\x20]*$")


def normalize_name(c: Column | str) -> Column:
    """Snake-case a header name: ``Price Per Unit`` -> ``price_per_unit``.

    Outer white space is removed, the text lower-cased, each run of characters other than
    a-z and 0-9 becomes one underscore, and outer underscores are dropped.
    """
    lowered = F.lower(strip_blank(c))
    snake = F.regexp_replace(lowered, r"[^a-z0-9]+", "_")
    return F.regexp_replace(snake, r"^_+|_+$", "")


@F.arrow_udf(StringType())
def item_spelling_key(texts: pa.Array) -> pa.Array:
    """What all spellings of a name share: lower case, composed accents, single and no outer spaces."""
    composed = (None if t is None else unicodedata.normalize("NFC", t.lower()) for t in texts.to_pylist())
    return pa.array([None if t is None else re.sub("[ \t\r\n\u00a0]+", " ", t).strip(" ") for t in composed], pa.string())
