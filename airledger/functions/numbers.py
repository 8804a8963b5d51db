"""Arithmetic on nullable meter readings, hours and counts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check whether the value is finite and greater than 0."""
    return (as_column(value) > 0) & is_finite(value)


def round_measure(value: Column | str) -> Column:
    """Round a meter reading or hours value to three decimal places, using half-even rounding.

    The double is scaled first, so 0.5015 rounds to 0.501. ``bround`` uses the decimal string
    representation and would return 0.502, which is inconsistent with the values already stored.
    """
    return F.rint(as_column(value) * 1000) / 1000


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    multiple = as_column(value) - F.pmod(value, F.lit(divisor))
    return F.call_function("div", multiple, F.lit(divisor))


def raised_flag(flag: Column | str) -> Column:
    """Set any non-null flag to 1, preserving nulls."""
    return F.when(as_column(flag).isNotNull(), 1)
