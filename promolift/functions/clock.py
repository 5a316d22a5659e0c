"""Date and time helpers for campaign hours, campaign days and membership dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    when,
)

HOURS_PER_DAY = 24
DAYS_PER_MONTH = 30


def hours_to_days(hours: Column) -> Column:
    return hours / HOURS_PER_DAY


def hour_to_day(hour: Column) -> Column:
    """Convert a non-negative integer hour to a zero-based campaign day."""
    return call_function("div", hour, lit(HOURS_PER_DAY))


def date_from_digits(number: Column) -> Column:
    """Parse an integer as yyyyMMdd, returning null unless it is a valid eight-digit date."""
    year, month, day = (
        floor(number / divisor) % modulus
        for divisor, modulus in ((10_000, 10_000), (100, 100), (1, 100))
    )
    has_valid_month = number.between(10_000_000, 99_999_999) & month.between(1, 12)
    days_in_month = dayofmonth(
        last_day(make_date(year, when(has_valid_month, month), lit(1)))
    )
    return make_date(year, month, when(day.between(1, days_in_month), day))


def months_since(start_date: Column, as_of: date) -> Column:
    """Return the date difference from ``start_date`` to ``as_of`` in 30-day months; negative if ``start_date`` is later."""
    return datediff(lit(as_of.isoformat()).cast("date"), start_date) / DAYS_PER_MONTH
