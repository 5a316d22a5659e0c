"""Incrementality: an offer's recipients compared with a control group that was sent nothing that day.

Unlike lift, this is not a within-member comparison. The effect is causal only to the extent that
offers were randomly assigned. Members with no purchases in a period are never materialized as rows;
they are included in the cap, the means and the variances as a count of zeros.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from promolift.functions.clock import HOURS_PER_DAY, hour_to_day
from promolift.functions.numeric import TOLERANCE
from promolift.operators.attribution import hourly_spend
from promolift.operators.events import offer_events, filter_purchases
from promolift.operators.influence import offer_durations
from promolift.operators.outliers import UPPER_PERCENTILE
from promolift.operators.pairing import cross_join_options
from promolift.operators.quantiles import quantiles_from_counts
from promolift.operators.skew import broadcast_if_small
from promolift.schemas import RECEIVED
from promolift.session import get_parallelism
from promolift.sources.scratch import materialize

# A member can have a spend row in every period, so size partitions by members x periods, not by purchases.
SPENDS_PER_TASK = 2_000_000

_PERIOD_KEY = ["send_day", "duration"]
_SEND_KEY = ["offer", *_PERIOD_KEY]


def offer_incrementality(
    transcript: DataFrame,
    portfolio: DataFrame,
    profiles: DataFrame,
    cap_at: float = UPPER_PERCENTILE,
) -> DataFrame:
    """Compute mean recipient and control spend until expiry, and their difference, per offer and send day.

    A member's spend is capped at the ``cap_at`` quantile of all members' spend in that period.
    """
    members = profiles.select(col("id").alias("person"))
    member_count = members.count()
    population_size = lit(member_count).cast("long")
    received = offer_events(transcript).filter(col("event") == RECEIVED)
    received = received.select(
        "person", "offer", hour_to_day(col("time")).alias("send_day")
    ).distinct()
    received = received.join(members, "person", "left_semi").join(
        offer_durations(portfolio), "offer", "left"
    )
    received = materialize(received, "daily-receipts")

    control_counts = received.groupBy("send_day").agg(
        (population_size - count_distinct("person")).alias("controls")
    )
    sends = (
        received.filter("duration IS NOT NULL")
        .groupBy(_SEND_KEY)
        .agg(count("*").alias("recipients"))
    )
    purchase_hours = hourly_spend(transcript).join(members, "person", "left_semi")
    periods = materialize(sends.select(_PERIOD_KEY).distinct(), "periods")
    num_partitions = max(
        get_parallelism(transcript.sparkSession),
        math.ceil(member_count * periods.count() / SPENDS_PER_TASK),
    )
    spends = _capped_spends(
        purchase_hours,
        _explode_periods_by_day(periods, transcript),
        population_size,
        cap_at,
        num_partitions,
    )
    moments = materialize(
        _aggregate_moments(spends, received, num_partitions), "spend-moments"
    )
    recipient_moments = moments.filter("offer IS NOT NULL").withColumnRenamed(
        "moments", "of_recipients"
    )
    control_moments = (
        moments.filter("offer IS NULL")
        .drop("offer")
        .withColumnRenamed("moments", "of_controls")
    )

    (recipient_mean, recipient_variance), (control_mean, control_variance) = (
        _mean_and_variance("recipients"),
        _mean_and_variance("controls"),
    )
    joined = sends.join(control_counts, "send_day").join(
        recipient_moments, _SEND_KEY, "left"
    )
    return joined.join(control_moments, _PERIOD_KEY, "left").select(
        "offer",
        "send_day",
        "recipients",
        "controls",
        recipient_mean.alias("recipient_spend"),
        control_mean.alias("control_spend"),
        (recipient_mean - control_mean).alias("extra_spend"),
        sqrt(recipient_variance + control_variance).alias("standard_error"),
    )


def _explode_periods_by_day(periods: DataFrame, transcript: DataFrame) -> DataFrame:
    """Expand each period to one row per overlapping ``day`` that has purchases."""
    purchase_days = (
        filter_purchases(transcript)
        .select(hour_to_day(col("time")).alias("day"))
        .distinct()
    )
    period_days = cross_join_options(purchase_days, periods).filter(
        _is_in_period(col("day") * HOURS_PER_DAY)
    )
    return broadcast_if_small(materialize(period_days, "period-days"))


def _is_in_period(hour: Column) -> Column:
    return (hour - col("send_day") * HOURS_PER_DAY).between(
        0, col("duration") * HOURS_PER_DAY + TOLERANCE
    )


def _capped_spends(
    purchase_hours: DataFrame,
    period_days: DataFrame,
    population_size: Column,
    cap_at: float,
    num_partitions: int,
) -> DataFrame:
    """Return each member's capped spend for every period in which they made a purchase."""
    repartitioned = purchase_hours.repartition(num_partitions, "person")
    in_period = (
        repartitioned.withColumn("day", hour_to_day(col("hour")))
        .join(period_days, "day")
        .filter(_is_in_period(col("hour")))
    )
    spends = materialize(
        in_period.groupBy("person", *_PERIOD_KEY).agg(
            F.sum("spend").cast("double").alias("spend")
        ),
        "spends",
    )
    zero_counts = spends.groupBy(_PERIOD_KEY).agg(
        lit(0.0).alias("spend"), (population_size - count("*")).alias("count")
    )
    # A skewed spend value only adds input rows to a task, not memory, since only its count is kept.
    counts = (
        spends.drop("person")
        .repartition(num_partitions, *_PERIOD_KEY, "spend")
        .groupBy(*_PERIOD_KEY, "spend")
        .count()
    )
    counts = materialize(counts.unionByName(zero_counts), "spend-counts")
    caps = materialize(
        quantiles_from_counts(counts, _PERIOD_KEY, "spend", cap_at), "spend-caps"
    )
    return spends.join(broadcast_if_small(caps), _PERIOD_KEY).withColumn(
        "spend", least("spend", "quantile")
    )


def _aggregate_moments(
    spends: DataFrame, received: DataFrame, num_partitions: int
) -> DataFrame:
    """Aggregate buyers' spend ``moments`` for each send's recipients and each period's controls (null offer)."""
    join_keys = ["person", "send_day"]
    receipts = received.withColumnRenamed("duration", "lasts")
    joined = (
        spends.select("person", *_PERIOD_KEY, "spend")
        .repartition(num_partitions, *join_keys)
        .join(receipts, join_keys, "left")
    )
    agg_exprs = (
        count("*").alias("buyers"),
        avg("spend").alias("mean"),
        var_pop("spend").alias("variance"),
    )
    return (
        joined.filter("offer IS NULL OR lasts = duration")
        .groupBy(_SEND_KEY)
        .agg(struct(*agg_exprs).alias("moments"))
    )


def _mean_and_variance(group: str) -> tuple[Column, Column]:
    """Derive a group's mean spend and the variance of that mean from its size and its buyers' moments."""
    group_size = col(group).cast("double")
    buyers, mean, variance = (
        zeroifnull(f"of_{group}.{name}") for name in ("buyers", "mean", "variance")
    )
    buyer_share = try_divide(buyers, group_size)
    return buyer_share * mean, try_divide(
        buyer_share * variance + buyer_share * (1 - buyer_share) * mean * mean,
        group_size - 1,
    )
