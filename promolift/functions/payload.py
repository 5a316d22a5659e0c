"""Helpers for parsing event payloads and summing monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    length,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    when,
)

MONEY_TYPE = "decimal(18,2)"

# Validate before casting: the cast alone accepts non-ASCII digits and can stall a task on a huge exponent.
_MANTISSA_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}\s*+$"
_SCIENTIFIC_PATTERN = rf"{_MANTISSA_PATTERN}[eE]([+-]?\d++)\s*+$"


def first_key(payload: Column) -> Column:
    """Return the first map key in stored order, or null for a null or empty payload."""
    return get(map_keys(payload), 0)


def first_value(payload: Column) -> Column:
    """Return the first map value in stored order, or null for a null or empty payload."""
    return get(map_values(payload), 0)


def to_money(text: Column) -> Column:
    """Parse a decimal string and round to cents, half away from zero. Return null on invalid input or overflow."""
    magnitude = _magnitude(text)
    scientific = when(magnitude < -2, lit(0).cast(MONEY_TYPE)).when(
        magnitude <= 16, text.try_cast(MONEY_TYPE)
    )
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(MONEY_TYPE)).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific
    )


def _magnitude(text: Column) -> Column:
    """Count the integer digits of a number in scientific notation: 0 for tenths, -1 for hundredths, -inf for zero."""
    integer_digits = length(regexp_extract(text, r"^[\s+-]*+0*+(\d*+)", 1))
    leading_zeros = length(regexp_extract(text, r"^[\s+0-]*+\.(0*+)", 1))
    exponent = regexp_extract(text, _SCIENTIFIC_PATTERN, 1).try_cast("double")
    return when(text.rlike("^[^1-9eE]*+[eE]"), -math.inf).otherwise(
        integer_digits - leading_zeros + exponent
    )


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts, returning 0 if there are none. The result is exact and independent of partitioning."""
    return coalesce(F.sum(amount), lit(0))
