"""Exact arithmetic for monetary amounts and ratios. Rounds half away from zero and never uses floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)
PERCENT_TYPE = DecimalType(5, 2)
SHARE_TYPE = DecimalType(5, 4)


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (amount * 100).cast("long")


def call_cost(seconds: Column, cents_per_minute: Column) -> Column:
    """Compute the cost of a call, billed per second and rounded to cents.

    This runs once per record, so it uses integer arithmetic, which is several times faster than decimal division.
    Whole minutes and remaining seconds are priced separately to avoid multiplication overflow.
    """
    remainder_numerator = (seconds % 60) * cents_per_minute
    rounding_offset = F.when(remainder_numerator < 0, -30).otherwise(30)
    cents = _divide_towards_zero(seconds, 60) * cents_per_minute + _divide_towards_zero(
        remainder_numerator + rounding_offset, 60
    )
    return (cents.cast(DecimalType(18, 0)) * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def total(amounts: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, returning null if there are none."""
    return F.sum(amounts).cast(MONEY_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return F.coalesce(amount, F.lit(0).cast(MONEY_TYPE))


def ratio(numerator: Column, denominator: Column, result_type: DecimalType) -> Column:
    """Divide ``numerator`` by a count and round to the scale of ``result_type``. Return null if the count is zero.

    The numerator is first cast to a lower precision so that the quotient keeps 20 decimal places. ``avg`` keeps
    only six, and the resulting double rounding can be off by one in the last digit.
    """
    return F.round(
        F.try_divide(numerator.cast(DecimalType(20, 2)), denominator), result_type.scale
    ).cast(result_type)


def percentage(
    numerator: Column, denominator: Column, result_type: DecimalType = PERCENT_TYPE
) -> Column:
    """Return ``numerator`` as a percentage of the count ``denominator``, or null if the count is zero."""
    return ratio(numerator * 100, denominator, result_type)


def _divide_towards_zero(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
