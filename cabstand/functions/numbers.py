"""Arithmetic that handles dirty values safely, with or without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, signum, when

from cabstand.functions import ColumnOrName, as_column


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if the denominator is null, zero or negative."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator).otherwise(0.0)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinite values with 0."""
    value = as_column(value)
    return when(is_finite(value), value).otherwise(0.0)


def cents(amount: ColumnOrName) -> Column:
    """Convert a finite amount to integer cents, rounding half away from zero.

    Avoids `round`, which allocates a decimal object per value and would dominate scan time.
    """
    scaled = as_column(amount) * 100
    return (scaled + signum(scaled) * 0.5).cast("long")


def to_exact_long(value: ColumnOrName) -> Column:
    """Cast a fractional value to a 64-bit integer, returning null unless the cast is lossless."""
    value = as_column(value)
    converted = value.try_cast("long")
    # 2**63 casts to the maximum long, which compares equal to it as a double.
    return when((converted == value) & (value < 2.0**63), converted)
