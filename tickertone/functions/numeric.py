"""Floating-point helpers that turn undefined results into nulls instead of NaN or errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Returns and drawdowns that differ by less than this are treated as equal.
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, propagating nulls. NaN yields false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.nanvl(value, F.lit(None))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale by ``10**decimals`` as a double, round half to even and scale back.

    Spark's ``round`` and ``bround`` use the decimal string representation of a double, so their
    results differ for some ties. Adding zero normalizes negative zero.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_exact_long(value: Column) -> Column:
    """Cast a double to bigint, returning null unless it is an integer in the signed 64-bit range."""
    in_range = (value >= -(2.0**63)) & (value < 2.0**63)
    return F.when(in_range & (F.rint(value) == value), value.cast("bigint"))


def sum_or_zero(value: Column) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values. This is exact, unlike comparing its stddev with 0."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column, min_pairs: int = 3) -> Column:
    """Compute Pearson's r over a group of non-null pairs, returning null for too few pairs or a constant column."""
    is_defined = (
        (F.count(x) >= min_pairs) & has_multiple_values(x) & has_multiple_values(y)
    )
    return F.when(
        is_defined,
        nan_to_null(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))),
    )
