"""Numeric helpers shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

# Scores and amounts have two decimal places, so values within this tolerance are considered equal.
TOLERANCE = 0.005


def differs(left: Column, right: Column) -> Column:
    """Check whether two scores or two amounts differ by more than the tolerance."""
    return F.abs(left - right) > TOLERANCE


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round the exact quotient to an integer, with ties away from zero.

    Rounding a floating-point or decimal quotient would cause double rounding, which can give the
    wrong result near a tie. The divisor must be positive.
    """
    magnitude = call_function("div", F.abs(dividend) * 2 + divisor, divisor * 2)
    return when(dividend < 0, -magnitude).otherwise(magnitude)
