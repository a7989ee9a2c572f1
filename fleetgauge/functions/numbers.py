"""Predicates and integer arithmetic on readings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column

TOLERANCE = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not NaN or infinite, using a range for Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_percentage(value: ColumnOrName) -> Column:
    """Check whether a value is between 0 and 100, inclusive."""
    return as_column(value).between(0, 100)


def exceeds(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether a value exceeds the threshold by more than the floating-point tolerance.

    Partial sums merge in any order, so a mean equal to the threshold would otherwise alert
    nondeterministically. Spark sorts NaN above all numbers, but this returns false for NaN.
    """
    return F.nanvl(as_column(value) - threshold, F.lit(0.0)) > TOLERANCE


def floor_to(value: Column, step: Column | int) -> Column:
    """Round an integer towards negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide integers without losing precision over the 64-bit range."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
