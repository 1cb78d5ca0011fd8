"""Rebuilding missing measures of a sale line from the others.

The steps fill NULLs only and run in this order, each seeing the previous results:
price from a learned lookup, total = quantity x price, quantity = total div price, and
finally price = total / quantity. Arithmetic is exact decimal; money is rounded half
away from zero to its scale, and a result that does not fit its type becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tostador.functions.numbers import MONEY, to_money


def fill_from_lookup(price: Column, lookup_price: Column) -> Column:
    """A present price wins; otherwise the looked-up price."""
    return F.coalesce(price, lookup_price)


def total_from_product(total: Column, quantity: Column, price: Column, dtype: DecimalType = MONEY) -> Column:
    """A missing total becomes quantity x price, exact and then rounded to the money scale."""
    product = quantity.cast("decimal(10,0)") * price
    return F.coalesce(total, F.when(quantity.isNotNull() & price.isNotNull(), to_money(product, dtype)))


def quantity_from_total(quantity: Column, total: Column, price: Column) -> Column:
    """A missing quantity becomes total div price, truncated toward zero, when price > 0."""
    quotient = F.when(total.isNotNull() & (price > 0), F.call_function("div", total, price))
    return F.coalesce(quantity, quotient.try_cast("int"))


def price_from_total(price: Column, total: Column, quantity: Column, dtype: DecimalType = MONEY) -> Column:
    """A missing price becomes total / quantity rounded to the money scale, when quantity != 0."""
    ratio = F.try_divide(total, quantity.cast("decimal(10,0)"))
    solvable = total.isNotNull() & quantity.isNotNull() & (quantity != 0)
    return F.coalesce(price, F.when(solvable, to_money(ratio, dtype)))
