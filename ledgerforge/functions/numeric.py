"""Decimal rounding to the canonical money and quantity types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
QTY = "decimal(20,4)"
RAW = "decimal(19,3)"


def money(col: Column) -> Column:
    """Round half away from zero to 2 places as decimal(20,2)."""
    return F.round(col, 2).cast(MONEY)


def qty(col: Column) -> Column:
    """Round half away from zero to 4 places as decimal(20,4)."""
    return F.round(col, 4).cast(QTY)


def money_or_zero(col: Column) -> Column:
    return F.coalesce(money(col), F.lit(0).cast(MONEY))


def sum_money(col: Column) -> Column:
    """Sum of a money column, 0 when every value is null, as decimal(20,2)."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def half_even_int(col: Column) -> Column:
    """Round half to even to an integer (banker's rounding)."""
    return F.bround(col, 0).cast("int")
