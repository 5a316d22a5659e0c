"""Numeric helpers with explicit handling of NaN, infinity and floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, signum, when

# Differences this small are treated as floating-point rounding error.
TOLERANCE = 1e-9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Apply before comparisons, because Spark orders NaN above every number."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return whether ``value`` exceeds ``threshold`` by more than ``TOLERANCE``; false if either is null."""
    return coalesce(value > threshold + TOLERANCE, lit(False))


def signed_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning infinity with the sign of x for x/0, and null for 0/0."""
    return when(denominator != 0, numerator / denominator).when(
        (denominator == 0) & (numerator != 0), signum(numerator) * math.inf
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
