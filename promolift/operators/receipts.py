"""Track each offer receipt individually, unlike ``influence``, which averages repeated receipts.

Events are first aggregated to one row per person, offer and hour. This bounds every window
partition by the campaign length, regardless of how many events one person has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from promolift.functions.clock import HOURS_PER_DAY
from promolift.functions.numeric import TOLERANCE
from promolift.operators.attribution import hourly_spend, attribute_purchase_hours
from promolift.operators.events import max_event_hour, offer_events
from promolift.operators.influence import STEPS, offer_durations
from promolift.operators.quantiles import median_from_counts
from promolift.schemas import RECEIPT_KEY

_BLOCK_HOURS = 7 * HOURS_PER_DAY


def _hourly_step_flags(transcript: DataFrame) -> DataFrame:
    flags = (
        bool_or(col("event") == label).alias(step) for step, label in STEPS.items()
    )
    return (
        offer_events(transcript)
        .groupBy("person", "offer", col("time").alias("hour"))
        .agg(*flags)
    )


def _step_hour(step: str) -> Column:
    return when(col(step), col("hour"))


def _latest_step_hour(step: str) -> Column:
    """Return the latest hour, at or before the current row, in which ``step`` occurred for this person and offer."""
    running_window = (
        Window.partitionBy("person", "offer")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.max(_step_hour(step)).over(running_window)


def receipt_windows(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return the first view, first completion and end hour of each receipt of an offer that has a duration.

    A view or completion is assigned to the latest receipt at or before it, unless that receipt has expired.
    """
    return (
        _hourly_step_flags(transcript)
        .join(offer_durations(portfolio), "offer")
        .filter("duration IS NOT NULL")
        .withColumn("received_hour", _latest_step_hour("received"))
        .withColumn(
            "expiry_hour", col("received_hour") + HOURS_PER_DAY * col("duration")
        )
        .filter("received_hour IS NOT NULL")
        .withColumn("is_open", col("hour") <= col("expiry_hour") + TOLERANCE)
        .groupBy("person", "offer", "received_hour")
        .agg(
            F.min(when(col("is_open"), _step_hour("viewed"))).alias("viewed_hour"),
            F.min(when(col("is_open"), _step_hour("completed"))).alias(
                "completed_hour"
            ),
            F.max("expiry_hour").alias("expiry_hour"),
        )
        .withColumn(
            "end_hour", coalesce(col("completed_hour").cast("double"), "expiry_hour")
        )
    )


def with_post_receipt_spend(receipts: DataFrame, transcript: DataFrame) -> DataFrame:
    """Compute the person's total ``spend`` from each receipt to its expiry, inclusive, regardless of attribution.

    Subtracting the person's running totals at the two boundaries avoids joining receipts to purchases.
    """
    start = col("received_hour") - 0.5
    end = greatest(col("expiry_hour") + TOLERANCE, start)
    boundaries = stack(lit(2), start, lit(False), end, lit(True)).alias(
        "hour", "is_end"
    )
    timeline = receipts.select(*RECEIPT_KEY, boundaries).unionByName(
        hourly_spend(transcript), allowMissingColumns=True
    )
    cumulative_spend = zeroifnull(
        F.sum("spend").over(Window.partitionBy("person").orderBy("hour"))
    )
    boundary_totals = timeline.withColumn("so_far", cumulative_spend).filter(
        "is_end IS NOT NULL"
    )
    return boundary_totals.groupBy(*RECEIPT_KEY).agg(
        expr("double(sum(IF(is_end, so_far, -so_far))) AS spend")
    )


def receipt_funnel(receipts: DataFrame) -> DataFrame:
    """Compute view and completion counts and rates, and the median time to view, per offer and send hour."""
    group_cols = ["offer", "received_hour"]
    # Delays are whole hours, so pre-aggregating by delay leaves few rows per group for the median.
    delay_counts = receipts.groupBy(
        *group_cols, (col("viewed_hour") - col("received_hour")).alias("delay")
    ).agg(
        count("*").alias("receipts"),
        count("viewed_hour").alias("viewed"),
        count("completed_hour").alias("completed"),
        count_if(col("viewed_hour") <= col("completed_hour")).alias(
            "completed_after_view"
        ),
    )
    group_window = Window.partitionBy(group_cols)
    return (
        delay_counts.withColumn(
            "viewed_so_far", F.sum("viewed").over(group_window.orderBy("delay"))
        )
        .withColumn("viewed_in_all", F.sum("viewed").over(group_window))
        .groupBy(group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("receipts", "viewed", "completed", "completed_after_view")
            ),
            (F.sum("viewed") / F.sum("receipts")).alias("view_rate"),
            (F.sum("completed") / F.sum("receipts")).alias("completion_rate"),
            median_from_counts("delay", "viewed_so_far", "viewed_in_all").alias(
                "median_hours_to_view"
            ),
        )
    )


def attribute_hours_by_receipt(
    transcript: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Return purchase hours with both the default attribution (``offer``) and the per-receipt one (``receipt_offer``).

    The range join is binned by week, so each hour is compared only with the person's receipts active that week.
    """
    end = least(floor(col("end_hour") + TOLERANCE), max_event_hour(transcript))
    binned_intervals = (
        receipt_windows(transcript, portfolio)
        .select(
            "person", col("offer").alias("sent"), "viewed_hour", end.alias("end_hour")
        )
        .filter("viewed_hour <= end_hour")
        .selectExpr(
            "*",
            f"explode(sequence(viewed_hour div {_BLOCK_HOURS}, end_hour div {_BLOCK_HOURS})) AS block",
        )
    )
    active_offer = when(
        col("hour").between(col("viewed_hour"), col("end_hour")), col("sent")
    )
    return (
        attribute_purchase_hours(transcript, portfolio)
        .selectExpr(
            "person",
            "hour",
            "purchases",
            "spend",
            "offer",
            f"hour div {_BLOCK_HOURS} AS block",
        )
        .join(binned_intervals, ["person", "block"], "left")
        .groupBy("person", "block", "hour", "purchases", "spend", "offer")
        .agg(F.min(active_offer).alias("receipt_offer"))
        .drop("block")
    )


def unviewed_reward_cost(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Compute each catalogue offer's total reward cost and the cost of completions with no recent prior view.

    A view is recent if it falls within the offer's duration. For offers without a duration, any earlier view counts.
    """
    hours_since_view = col("hour") - col("last_view")
    is_stale = coalesce(
        hours_since_view > HOURS_PER_DAY * col("duration") + TOLERANCE, lit(False)
    )
    completion_counts = (
        _hourly_step_flags(transcript.filter(col("event") != STEPS["received"]))
        .withColumn("last_view", _latest_step_hour("viewed"))
        .filter("completed")
        .join(offer_durations(portfolio), "offer")
        .groupBy("offer")
        .agg(
            count("*").alias("completions"),
            count_if(hours_since_view.isNull() | is_stale).alias("unseen"),
        )
    )
    return (
        portfolio.select(col("id").alias("offer"), "reward")
        .join(completion_counts, "offer", "left")
        .fillna(0, ["completions", "unseen"])
        .select(
            "offer",
            "completions",
            "unseen",
            (col("completions") * col("reward")).alias("reward_cost"),
            (col("unseen") * col("reward")).alias("unseen_cost"),
            try_divide("unseen", "completions").alias("unseen_share"),
        )
    )
