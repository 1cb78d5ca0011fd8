"""Safe parsing of numeric text: junk becomes NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tostador.functions.text import _col, strip_blank

# An optional sign followed by decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An optional sign, then digits with an optional point and digits, or a point and digits alone.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"

MONEY = DecimalType(18, 2)


def parse_int(c: Column | str) -> Column:
    """32-bit integer from plain integer text; anything else, or an overflow, gives NULL."""
    return int_from_stripped(strip_blank(c))


def int_from_stripped(text: Column) -> Column:
    """As ``parse_int`` for text already stripped of outer blanks (pass a column reference)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_decimal(c: Column | str, dtype: DecimalType = MONEY) -> Column:
    """Decimal from plain decimal text, rounded half away from zero to the type's scale.

    NaN, Infinity, exponents, comma decimals and currency signs give NULL.
    """
    return decimal_from_stripped(strip_blank(c), dtype)


def decimal_from_stripped(text: Column, dtype: DecimalType = MONEY) -> Column:
    """As ``parse_decimal`` for text already stripped of outer blanks (pass a column reference)."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def to_money(c: Column | str, dtype: DecimalType = MONEY) -> Column:
    """Round an exact decimal half away from zero to the money scale; overflow gives NULL."""
    return F.round(_col(c), dtype.scale).try_cast(dtype)
