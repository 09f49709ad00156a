"""Exact decimal money arithmetic. Money never passes through floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
LINE_VALUE = T.DecimalType(18, 6)
CENT_FACTOR = Decimal("0.01")


def percent_of(amount: Column, rate: Column) -> Column:
    """``amount x rate / 100`` exactly, as decimal(18,6).

    Multiplying by 0.01 keeps the result a decimal with fixed scale; a decimal
    division would widen the scale and is not needed for a power of ten.
    """
    return (amount * rate * F.lit(CENT_FACTOR).cast("decimal(3,2)")).cast(LINE_VALUE)


def round_cents(value: Column, precision: int = 10) -> Column:
    """Round half away from zero to cents (Spark's decimal round is HALF_UP)."""
    return F.round(value, 2).cast(T.DecimalType(precision, 2))


def two_decimals(value: Column) -> Column:
    """Money as text with two decimals and no grouping, e.g. '1905.00'."""
    return value.cast(T.DecimalType(20, 2)).cast("string")
