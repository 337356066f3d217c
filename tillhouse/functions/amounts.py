"""Exact sums and ratios of money."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(38, 2)
RATE_TYPE = DecimalType(25, 4)

_OPERAND_TYPE = DecimalType(26, 2)


def total(amount: Column | str) -> Column:
    """The sum, or null if every amount is null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """The sum, or 0 if every amount is null."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def sum_where(condition: Column, amount: str) -> Column:
    """The sum of ``amount`` where the condition holds; every other row adds 0."""
    return total(F.when(condition, F.col(amount)).otherwise(0))


def rounded_ratio(
    numerator: Column, denominator: Column, result: DecimalType = RATE_TYPE
) -> Column:
    """The exact quotient, rounded half away from zero. Null if the denominator is 0.

    Dividing wide decimals already rounds, to as few as six places, and rounding that again can
    tip the last digit. Working with the remainder rounds once.
    """
    top = numerator.cast(_OPERAND_TYPE)
    bottom = denominator.cast(_OPERAND_TYPE)
    dividend = F.abs(top) * (2 * 10**result.scale) + F.abs(bottom)
    divisor = F.abs(bottom) * 2
    units = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    signed = F.when((top < 0) == (bottom < 0), units).otherwise(-units)
    unit = F.lit(Decimal(1).scaleb(-result.scale))
    return (signed.cast(DecimalType(result.precision, 0)) * unit).cast(result)
