"""Attribute each purchase to the offer that influenced it, if any.

Attribution depends only on the person and the hour, so purchases are pre-aggregated per person and
hour before any grouping by person. This bounds skew: a hot key, such as a shared guest card with
billions of purchases, reduces to at most one row per campaign hour plus one per catalogue offer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    when,
)

from promolift.functions.clock import hour_to_day
from promolift.functions.payload import sum_money
from promolift.operators import events, influence
from promolift.operators.skew import salted_lookup_join
from promolift.schemas import NO_OFFER
from promolift.sources.scratch import materialize

ACTIVITY_KEY = ("person", "offer", "hour")


def aggregate_activity(transcript: DataFrame) -> DataFrame:
    """Aggregate the event log in a single scan into the inputs needed to compute lift.

    Rows with an ``hour`` hold a person's ``purchases`` and ``spend`` in that hour. Rows with an
    ``offer`` hold the person's funnel step aggregates for that offer.
    """
    return (
        events.filter_valid_events(transcript)
        .withColumn("hour", when(events.is_purchase(), col("time")))
        .groupBy(*ACTIVITY_KEY)
        .agg(
            count("hour").alias("purchases"),
            sum_money("amount").alias("spend"),
            *influence.step_aggregates()
        )
    )


def hourly_spend(transcript: DataFrame) -> DataFrame:
    """Return the exact ``spend`` per person for each ``hour`` with a purchase."""
    by_hour = events.filter_purchases(transcript).groupBy(
        "person", col("time").alias("hour")
    )
    return by_hour.agg(sum_money("amount").alias("spend"))


def merge_activity(partial_activity: DataFrame) -> DataFrame:
    """Merge partial activity aggregates into totals for the whole log."""
    metric_columns = [
        name for name in partial_activity.columns if name not in ACTIVITY_KEY
    ]
    return partial_activity.groupBy(*ACTIVITY_KEY).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def attribute_activity(activity: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return one row per person and purchase hour, with the ``covering`` offers and the attributed ``offer``.

    ``offer`` is null when no offer covers the hour. The output is partitioned by person and sorted
    by hour, so the downstream lift computation needs no further shuffle or sort.
    """
    person_window = Window.partitionBy("person").orderBy("hour")
    unbounded_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        influence.with_influence_period(activity, portfolio)
        .select(
            "person",
            "hour",
            "purchases",
            "spend",
            influence.covered_span().alias("span"),
        )
        .filter("hour IS NOT NULL OR span IS NOT NULL")
        .withColumn("spans", collect_list("span").over(unbounded_window))
        .filter("hour IS NOT NULL")
        .withColumn("covering", influence.covering_offers(col("spans"), col("hour")))
        .select(
            "person",
            "hour",
            "purchases",
            "spend",
            "covering",
            array_min("covering").alias("offer"),
        )
    )


def attribute_purchase_hours(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Aggregate the event log and apply ``attribute_activity``."""
    return attribute_activity(aggregate_activity(transcript), portfolio)


def offer_or_default(col_name: str = "offer") -> Column:
    """Return the offer column with nulls replaced by ``NO_OFFER`` for reporting."""
    return coalesce(col_name, lit(NO_OFFER)).alias(col_name)


def attribute_purchases(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return each purchase with the offer that influenced it. Identical purchases are not deduplicated.

    The first scan of the log computes both the influence periods and the purchase counts used to
    salt hot keys. The second scan attributes the purchases.
    """
    aggregates = events.filter_valid_events(transcript).groupBy("person", "offer")
    aggregates = materialize(
        aggregates.agg(count("*").alias("count"), *influence.step_aggregates()),
        "tallies",
    )
    intervals = influence.build_attribution_intervals(
        influence.with_influence_period(
            aggregates.filter("offer IS NOT NULL"), portfolio
        )
    )
    purchases = events.filter_purchases(transcript).select(
        "event_id", "person", "time", "time_days", "amount"
    )
    in_interval = expr("time >= start AND time < stop")
    purchase_counts = aggregates.filter("offer IS NULL")
    return salted_lookup_join(
        purchases,
        intervals,
        "person",
        spread_by="event_id",
        condition=in_interval,
        counts=purchase_counts,
    ).select(
        "event_id",
        "person",
        "time_days",
        hour_to_day(col("time")).alias("day"),
        col("amount").cast("double"),
        col("offer").isNotNull().alias("influenced"),
        offer_or_default(),
    )
