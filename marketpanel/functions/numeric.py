"""Cleaning and arithmetic on numeric columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def truncate_to_long(value: Column) -> Column:
    """Truncate a floating-point `value` toward zero; null if non-finite or out of bigint range."""
    # The cast alone would turn exactly 2^63 into the maximum bigint.
    return F.when(value < 2.0**63, value.try_cast("bigint"))


def clipped(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip `value` to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def rounded(value: Column, decimals: int) -> Column:
    """Round `value` half away from zero, avoiding the slow string conversion in Spark's `round`."""
    scaled = value * 10.0**decimals
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return (
        F.when(is_tie, scaled + F.signum(scaled) / 2).otherwise(F.rint(scaled))
        / 10.0**decimals
    )


def percent_to_fraction(value: Column) -> Column:
    """Convert a percentage to a fraction, e.g. 1.50 to 0.015."""
    return value / 100


def relative_change(value: Column, base: Column) -> Column:
    """Return the fractional change from `base` to `value`, or null if `base` is 0."""
    return F.try_divide(value, base) - 1


def mean_growth(value: Column, base: Column, periods: int) -> Column:
    """Return the compound growth rate per period from `base` to `value` over `periods` periods.

    The result is null if `base` is 0, or if the ratio is negative and so has no real root.
    """
    if periods == 1:
        return relative_change(value, base)
    return F.nanvl(F.pow(F.try_divide(value, base), 1 / periods), F.lit(None)) - 1
