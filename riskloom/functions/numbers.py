"""Arithmetic and number formatting helpers that safely handle null, NaN and zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_FIXED_POINT_TYPE = DecimalType(24, 12)
FIXED_POINT_SUM_TYPE = DecimalType(38, 12)


def is_finite(value: Column | str) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input.

    Spark sorts NaN above infinity, so one comparison covers both.
    """
    return F.abs(value) < math.inf


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any threshold."""
    return F.nanvl(value, F.lit(None).cast("double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_up(value: Column, scale: int, slack: float = 1e-9) -> Column:
    """Round to ``scale`` decimal places, with ties rounded away from zero.

    Values within ``slack`` of a midpoint count as ties, so reported results do not depend on
    Spark's floating-point summation order.
    """
    return F.round(value + F.signum(value) * slack, scale)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Round a ratio of counts to ``scale`` decimal places; null for a zero or null denominator."""
    return round_half_up(F.try_divide(numerator, denominator), scale, slack=1e-12)


def split_fixed_point(value: Column) -> tuple[Column, Column]:
    """Split a double into a fixed-point part and an overflow part for values that do not fit.

    Fixed-point sums are exact, so subtracting from a running total leaves no rounding error.
    """
    fixed_point = value.try_cast(_FIXED_POINT_TYPE)
    return F.coalesce(fixed_point, F.lit(0)), F.when(
        fixed_point.isNull(), value
    ).otherwise(0.0)


def shortest_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string, e.g. 12.0, -0.25, 1.25E7, 5.0E-4.

    Before version 19, Java prints redundant digits for some very large and very small numbers.
    Removing them keeps hashes of the string stable across Java upgrades.
    """
    default_text = value.cast("string")
    formats = F.lit(["%.14e", "%.15e", "%.16e"])
    candidates = F.transform(formats, lambda fmt: F.printf(fmt, value))
    round_trip_text = F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )
    normalized_text = F.regexp_replace(
        round_trip_text, r"(\.\d+?)0*e\+?(-?)0*(\d+)", "$1E$2$3"
    )
    in_safe_range = (value == 0) | F.abs(value).between(1e-3, 1e15)
    return F.when(in_safe_range, default_text).otherwise(normalized_text)
