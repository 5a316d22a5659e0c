"""Typed views of the event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from promolift.functions.clock import hours_to_days
from promolift.functions.payload import first_key, first_value, to_money
from promolift.schemas import OFFER_EVENTS, TRANSACTION


def flatten(transcript: DataFrame) -> DataFrame:
    """Flatten the payload into ``value_label``, ``offer`` and ``amount``, and add ``time_days``.

    Only the payload's first entry is read, regardless of its key: it is the amount for transactions
    and the offer id for all other events. ``amount`` stays a decimal so that sums are exact.
    """
    payload = col("value")
    is_transaction = col("event").eqNullSafe(TRANSACTION)
    return transcript.withColumns(
        {
            "time_days": hours_to_days(col("time")),
            "value_label": first_key(payload),
            "offer": when(~is_transaction, first_value(payload)),
            "amount": when(is_transaction, to_money(first_value(payload))),
        }
    ).drop("value")


def has_person_and_valid_time() -> Column:
    """Return a predicate for events with a non-null person and a non-negative time."""
    return col("person").isNotNull() & (col("time") >= 0)


def is_purchase() -> Column:
    return col("event") == TRANSACTION


def is_offer_event() -> Column:
    return col("event").isin(*OFFER_EVENTS) & col("offer").isNotNull()


def filter_purchases(transcript: DataFrame) -> DataFrame:
    """Return flattened transactions that have a person and a valid time."""
    return flatten(transcript).filter(has_person_and_valid_time() & is_purchase())


def offer_events(transcript: DataFrame) -> DataFrame:
    """Return flattened receipts, views and completions that have a person, an offer and a valid time."""
    return flatten(transcript).filter(has_person_and_valid_time() & is_offer_event())


def filter_valid_events(transcript: DataFrame) -> DataFrame:
    """Return the rows of both ``filter_purchases`` and ``offer_events`` in a single scan."""
    return flatten(transcript).filter(
        has_person_and_valid_time() & (is_purchase() | is_offer_event())
    )


def select_for_display(events: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from flattened events, casting ``amount`` to double."""
    return events.withColumn("amount", col("amount").cast("double")).select(*columns)


def max_event_hour(transcript: DataFrame) -> Column:
    """Return the maximum event time as a scalar subquery."""
    return transcript.agg(F.max("time")).scalar()
