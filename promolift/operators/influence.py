"""Influence periods: when each offer could affect each member.

An offer influences a member from the moment they view it until it expires or they complete it.
Event times are averaged per event type, so an offer sent twice is treated as sent once, at the
midpoint. This is a known limitation; ``promolift.operators.receipts`` tracks each send separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    least,
    posexplode,
    struct,
    try_divide,
    when,
)

from promolift.functions.clock import HOURS_PER_DAY, hours_to_days
from promolift.functions.numeric import TOLERANCE, clamp, exceeds, nan_to_null
from promolift.operators.events import offer_events
from promolift.operators.skew import broadcast_if_small
from promolift.schemas import COMPLETED, RECEIVED, VIEWED

STEPS = {"received": RECEIVED, "viewed": VIEWED, "completed": COMPLETED}

# Caps the span of an offer that never expires, so that adding one hour does not overflow a long.
_MAX_HOUR = 2.0**62


def offer_durations(portfolio: DataFrame) -> DataFrame:
    """Return each offer's duration in days, keeping the maximum for duplicate ids."""
    max_duration = F.max(nan_to_null(col("duration"))).alias("duration")
    return broadcast_if_small(
        portfolio.groupBy(col("id").alias("offer")).agg(max_duration)
    )


def step_aggregates() -> list[Column]:
    """Build additive aggregates for each offer event type: the event count and the sum of event hours."""
    agg_exprs = []
    for step, event_type in STEPS.items():
        hour = when(col("event") == event_type, col("time").cast("double"))
        agg_exprs += [
            count(hour).alias(f"{step}_count"),
            F.sum(hour).alias(f"{step}_sum"),
        ]
    return agg_exprs


def aggregate_steps(transcript: DataFrame) -> DataFrame:
    """Compute the step aggregates per person and offer from a batch or streaming DataFrame of events."""
    return offer_events(transcript).groupBy("person", "offer").agg(*step_aggregates())


def with_influence_period(step_totals: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Add ``duration``, the mean hour of each step, and the ``end_hour`` of the offer's influence.

    ``end_hour`` is null if the receipt or the duration is missing, even if the offer was completed.
    """
    expiry = col("received_hour") + HOURS_PER_DAY * col("duration")
    return (
        step_totals.join(offer_durations(portfolio), "offer", "left")
        .withColumns(
            {
                f"{step}_hour": try_divide(f"{step}_sum", f"{step}_count")
                for step in STEPS
            }
        )
        .withColumn(
            "end_hour", when(expiry.isNotNull(), least(expiry, "completed_hour"))
        )
    )


def influence_periods(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return one row per person and offer, with the times from ``with_influence_period`` in hours."""
    return with_influence_period(aggregate_steps(transcript), portfolio)


def convert_periods_to_days(periods: DataFrame) -> DataFrame:
    """Convert influence periods to days since the start of the campaign, for reporting."""
    return periods.select(
        "person",
        "offer",
        *(hours_to_days(col(f"{step}_hour")).alias(f"time_{step}") for step in STEPS),
        "duration",
        hours_to_days(col("end_hour")).alias("end_of_influence"),
    )


def covered_span() -> Column:
    """Return a struct of a period's offer and the first and last whole hour it covers, or null if none.

    Integer hours compare exactly, so a purchase made exactly at expiry is always included.
    """
    first_hour = ceil("viewed_hour")
    last_hour = floor(clamp(col("end_hour") + TOLERANCE, -1, _MAX_HOUR))
    return when(
        first_hour <= last_hour,
        struct("offer", first_hour.alias("first"), last_hour.alias("last")),
    )


def covering_offers(spans: Column, hour: Column) -> Column:
    """Return the offers whose span includes ``hour``. Callers attribute the hour to the smallest id."""
    return F.filter(spans, lambda span: hour.between(span["first"], span["last"]))[
        "offer"
    ]


def build_attribution_intervals(periods: DataFrame) -> DataFrame:
    """Split each person's influenced time into disjoint ``[start, stop)`` intervals with one ``offer`` each.

    Attribution can change only at span boundaries, and a person has at most one span per offer in
    the portfolio.
    """
    spans = periods.select("person", covered_span().alias("span")).filter(
        "span IS NOT NULL"
    )
    return (
        spans.groupBy("person")
        .agg(collect_list("span").alias("spans"))
        .selectExpr(
            "*",
            "array_sort(array_union(spans.first, transform(spans.last, hour -> hour + 1))) AS edges",
        )
        .select("*", posexplode("edges").alias("index", "start"))
        .select(
            "person",
            "start",
            get("edges", col("index") + 1).alias("stop"),
            array_min(covering_offers(col("spans"), col("start"))).alias("offer"),
        )
        .filter("offer IS NOT NULL")
    )


def lifecycle_completeness(periods: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Count, per offer, the members with each step recorded and those with out-of-order steps."""
    viewed_hour = col("viewed_hour")
    end_hour = col("end_hour")
    counts = periods.groupBy("offer").agg(
        count("*").alias("persons"),
        *(count(f"{step}_hour").alias(step) for step in STEPS),
        count_if(exceeds(col("received_hour"), viewed_hour)).alias(
            "viewed_before_receipt"
        ),
        count_if(exceeds(viewed_hour, end_hour)).alias("viewed_after_end"),
        count_if(viewed_hour <= end_hour + TOLERANCE).alias("can_influence"),
    )
    return counts.join(
        portfolio.select("id"), col("offer") == col("id"), "left"
    ).select("offer", col("id").isNotNull().alias("in_portfolio"), *counts.columns[1:])
