"""Rounding and ratio helpers that do not depend on floating-point summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    lit,
    rint,
    signum,
    try_divide,
)

# Values this close to a rounding midpoint or business threshold are treated as equal to it.
TOLERANCE = 1e-9


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half away from zero, so that 2.675 and 2.6749999999999998 both give 2.68.

    Unlike ``round``, this avoids allocating a decimal per row. Adding 0 normalizes -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return rint((value + signum(value) * TOLERANCE) * scale) / scale + 0.0


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded to one decimal, or null if ``denominator`` is 0."""
    return round_half_up(percent(numerator, denominator), 1)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if ``denominator`` is 0 (the classification metrics convention)."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_below(value: Column, threshold: float) -> Column:
    """Check whether ``value`` is below ``threshold`` by more than the floating-point tolerance."""
    return value < threshold - TOLERANCE


def rounded_mean(column: str, decimals: int) -> Column:
    """Aggregate: return the rounded mean of the non-null values."""
    return round_half_up(avg(column), decimals)


def flag_rate(flag: str) -> Column:
    """Aggregate: return the percentage of rows where ``flag`` is true; nulls count as false."""
    return rounded_percent(count_if(flag), count("*"))


def has_multiple_values(column: str) -> Column:
    """Aggregate: check for at least two distinct values. Exact, unlike testing variance > 0."""
    return F.min(column) < F.max(column)
