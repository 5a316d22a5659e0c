"""Data quality checks for the event log. A row can fail several checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    when,
    zeroifnull,
)

from promolift.operators.events import flatten, is_offer_event, is_purchase
from promolift.operators.skew import broadcast_if_small, with_slice
from promolift.schemas import OFFER_EVENTS, TRANSACTION


def audit_transcript(
    transcript: DataFrame, portfolio: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per fault type with the count and percentage of affected log rows."""
    counts = _count_faults_by_person(transcript, portfolio, profiles).unionByName(
        _count_late_events(transcript), allowMissingColumns=True
    )
    return (
        counts.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts.columns))
        .unpivot("events", None, "fault", "row_count")
        .selectExpr("fault", "row_count", "try_divide(100 * row_count, events) AS pct")
    )


def _count_faults_by_person(
    transcript: DataFrame, portfolio: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count faults per person, grouping duplicate events and aggregating by person before the join to profiles."""
    occurrences = col("copies")
    event = col("event")
    fault_conditions = {
        "null_person": col("person").isNull(),
        "bad_time": col("time").isNull() | (col("time") < 0),
        "unknown_event": event.isNull() | ~event.isin(TRANSACTION, *OFFER_EVENTS),
        "no_amount": is_purchase() & col("amount").isNull(),
        "unknown_offer": is_offer_event() & col("id").isNull(),
    }
    return (
        flatten(transcript)
        .groupBy("person", "event", "time", "offer", "amount")
        .agg(
            count("*").alias("copies"),
            count_if(col("value_label").isNull()).alias("no_payload"),
        )
        .join(
            broadcast_if_small(portfolio.select("id")),
            col("offer") == col("id"),
            "left",
        )
        .groupBy("person")
        .agg(
            F.sum(occurrences).alias("events"),
            F.sum(occurrences - 1).alias("repeat"),
            F.sum("no_payload").alias("no_payload"),
            *(
                F.sum(when(condition, occurrences)).alias(name)
                for name, condition in fault_conditions.items()
            ),
        )
        .join(profiles.select("id"), col("person") == col("id"), "left")
        .withColumn(
            "unknown_person",
            when(col("person").isNotNull() & col("id").isNull(), col("events")),
        )
        .drop("person", "id")
    )


def _count_late_events(transcript: DataFrame) -> DataFrame:
    """Count out-of-order events: those that arrived after an event with a later time.

    The global running maximum is the greater of the running maximum within a slice of event ids
    and the maximum over all preceding slices.
    """
    sliced_events = with_slice(
        transcript.select("event_id", "time").filter("time IS NOT NULL"), "event_id"
    )
    preceding_slices = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per slice, so the unpartitioned window and the broadcast handle at most MAX_SLICES rows.
    preceding_max = sliced_events.groupBy("slice").agg(
        F.max(F.max("time")).over(preceding_slices).alias("carried")
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy("event_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_events.withColumn("reached", F.max("time").over(running_window))
        .join(broadcast(preceding_max), "slice")
        .agg(count_if(greatest("reached", "carried") > col("time")).alias("late"))
    )
