"""Exposure-based lift, measured over the hours in which an offer was active.

Spend runs are measured from purchase to purchase, so they miss offers that led to no purchase and
the inactive days after a member's last purchase. This module counts every hour of the campaign.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    lead,
    least,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from promolift.functions.payload import sum_money
from promolift.operators import events, influence
from promolift.operators.attribution import aggregate_activity


def exposure_lift(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Compare hours and spend under an offer with offer-free hours and spend, per person and offer.

    Only offers with at least one attributed hour are returned. Attribution can change only at span
    boundaries. These, hour 0 and the purchase hours are the breakpoints (``mark``) of a person's
    timeline. Each breakpoint's offer applies until the next, which avoids exploding to one row per hour.
    """
    horizon = events.max_event_hour(transcript) + 1
    span = col("span")
    boundaries = array(lit(0), span["first"], least(span["last"], horizon - 1) + 1)
    person_window = Window.partitionBy("person").orderBy("mark")
    unbounded_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributed = (
        influence.with_influence_period(aggregate_activity(transcript), portfolio)
        .select("person", "hour", "spend", influence.covered_span().alias("span"))
        .filter("hour IS NOT NULL OR span IS NOT NULL")
        .select(
            "*",
            posexplode(when(span.isNull(), array("hour")).otherwise(boundaries)).alias(
                "edge", "mark"
            ),
        )
        .withColumn(
            "spans", collect_list(when(col("edge") == 0, span)).over(unbounded_window)
        )
        .withColumn(
            "hours", coalesce(lead("mark").over(person_window), horizon) - col("mark")
        )
        .withColumn(
            "offer", array_min(influence.covering_offers(col("spans"), col("mark")))
        )
        .groupBy("person", "offer")
        .agg(
            F.sum("hours").alias("offer_hours"),
            sum_money("spend").cast("double").alias("offer_spend"),
        )
    )

    def offer_free_total(col_name: str):
        return zeroifnull(
            F.max(when(col("offer").isNull(), col(col_name))).over(
                Window.partitionBy("person")
            )
        )

    offer_rate = try_divide("offer_spend", "offer_hours")
    baseline_rate = try_divide("free_spend", "free_hours")
    return (
        attributed.withColumns(
            {
                "free_hours": offer_free_total("offer_hours"),
                "free_spend": offer_free_total("offer_spend"),
            }
        )
        .filter("offer IS NOT NULL AND offer_hours > 0")
        .withColumn("lift", try_divide(offer_rate, baseline_rate))
    )
