"""Column expressions for sums, ratios and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum an integer column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def open_rate(closed_count: Column, case_count: Column) -> Column:
    """Return the fraction of cases still open, or 0 if there are no cases."""
    return F.coalesce(1 - F.try_divide(closed_count, case_count), F.lit(0.0))


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative integers with half-even rounding; null on division by zero.

    Uses integer arithmetic because floating-point error can round an exact tie the wrong way.
    """
    divisor = F.nullif(denominator, F.lit(0))
    quotient = F.call_function("div", numerator, divisor)
    excess_over_half = 2 * (numerator % divisor) - divisor
    return quotient + F.when(excess_over_half > 0, 1).when(
        excess_over_half == 0, quotient % 2
    ).otherwise(0)


def format_thousands(count: Column) -> Column:
    """Format a count with thousands separators, such as ``12,345``."""
    return F.format_number(count, 0)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage, such as ``37.5%``; null when ``denominator`` is 0."""
    tenths = divide_half_even(numerator * 1000, denominator)
    integer_part = F.call_function("div", tenths, F.lit(10))
    return F.concat(
        integer_part.cast("string"),
        F.lit("."),
        (tenths % 10).cast("string"),
        F.lit("%"),
    )
