"""Repairs of sales amounts and prices from the raw values of one row.

Both repairs read the raw columns. Put them in the same ``select`` so that neither
sees the other's result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_missing(c: Column, value) -> Column:
    """Replace NULL by ``value``."""
    return F.coalesce(c, F.lit(value))


def expected_amount(qty: Column, price: Column) -> Column:
    """Quantity times the absolute price."""
    return qty * F.abs(price)


def repair_amount(sales: Column, qty: Column, price: Column) -> Column:
    """Use quantity times absolute price when the amount is NULL, not positive, or differs from it.

    A comparison with NULL is unknown and keeps the raw amount.
    """
    e = expected_amount(qty, price)
    return F.when(sales.isNull() | (sales <= 0) | (sales != e), e).otherwise(sales)


def repair_price(sales: Column, qty: Column, price: Column) -> Column:
    """A NULL or non-positive price becomes the raw amount divided by quantity, truncated.

    Zero quantity gives NULL.
    """
    derived = F.call_function("div", sales, F.nullif(qty, F.lit(0))).cast("int")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price)
