"""Lift: a member's daily spend under an offer, relative to their own daily spend without one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    lag,
    lead,
    row_number,
    when,
)

from promolift.functions.clock import hour_to_day
from promolift.functions.numeric import signed_ratio
from promolift.functions.payload import sum_money
from promolift.operators.attribution import attribute_activity, aggregate_activity
from promolift.schemas import BASELINE_COLUMN


def build_spend_runs(purchase_hours: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Group each person's consecutive purchase hours into runs attributed to the same offer, or to none.

    A run spans from the previous run's last purchase day (day 0 for the first run) to its own last
    purchase day, inclusive. Only the last row of each run is kept, along with its ``passthrough_cols``.
    Run totals are differences of cumulative sums, so all steps share a single sort.
    """
    person_window = Window.partitionBy("person").orderBy("hour")
    cumulative_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last = lead("hour").over(person_window).isNull()
    offer_changes = ~lead("offer").over(person_window).eqNullSafe(col("offer"))
    run_ends = purchase_hours.select(
        "person",
        "hour",
        "offer",
        hour_to_day(col("hour")).alias("last_day"),
        F.sum("purchases").over(cumulative_window).alias("purchases_so_far"),
        F.sum("spend").over(cumulative_window).alias("spend_so_far"),
        (is_last | offer_changes).alias("closes_run"),
        *passthrough_cols,
    ).filter("closes_run")

    def diff_from_previous(col_name: str):
        return col(col_name) - lag(col_name, 1, 0).over(person_window)

    return run_ends.select(
        "person",
        row_number().over(person_window).cast("long").alias("run"),
        "offer",
        diff_from_previous("purchases_so_far").alias("purchases"),
        diff_from_previous("spend_so_far").alias("total_spend"),
        "last_day",
        (diff_from_previous("last_day") + 1).alias("days"),
        *passthrough_cols,
    ).withColumn("avg_daily_spend", col("total_spend").cast("double") / col("days"))


def with_run_start(purchase_hours: DataFrame) -> DataFrame:
    """Add ``first_day``, the first purchase day of each row's run, for use with ``build_spend_runs``."""
    person_window = Window.partitionBy("person").orderBy("hour")
    is_run_start = lag("hour").over(person_window).isNull() | ~lag("offer").over(
        person_window
    ).eqNullSafe(col("offer"))
    with_start_day = purchase_hours.withColumn(
        "first_day", when(is_run_start, hour_to_day(col("hour")))
    )
    cumulative_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return with_start_day.withColumn(
        "first_day", F.max("first_day").over(cumulative_window)
    )


def baseline_spend(runs: DataFrame) -> DataFrame:
    """Compute each person's baseline daily spend: total spend divided by total days of runs without an offer."""
    return (
        runs.filter("offer IS NULL")
        .groupBy("person")
        .agg(
            count("*").alias("runs"),
            F.sum("total_spend").cast("double").alias("total_spend"),
            F.sum("days").alias("days"),
        )
        .withColumn(BASELINE_COLUMN, col("total_spend") / col("days"))
    )


def with_baseline(runs: DataFrame) -> DataFrame:
    """Add each person's baseline to all their runs; null if all their purchases were under offers."""

    def offer_free_total(col_name: str):
        return F.sum(when(col("offer").isNull(), col(col_name))).over(
            Window.partitionBy("person")
        )

    return runs.withColumn(
        BASELINE_COLUMN,
        offer_free_total("total_spend").cast("double") / offer_free_total("days"),
    )


def compute_run_lift(runs: DataFrame) -> DataFrame:
    """Build the impact table: the lift of each run from ``with_baseline`` that has an offer and a baseline.

    A baseline of zero gives an infinite lift, or null if nothing was spent under the offer either.
    """
    return runs.filter(f"offer IS NOT NULL AND {BASELINE_COLUMN} IS NOT NULL").select(
        "person",
        "run",
        "offer",
        col("avg_daily_spend").alias("offer_daily_spend"),
        BASELINE_COLUMN,
        signed_ratio(col("avg_daily_spend"), col(BASELINE_COLUMN)).alias("lift"),
    )


def impact_from_activity(activity: DataFrame, portfolio: DataFrame) -> DataFrame:
    return compute_run_lift(
        with_baseline(build_spend_runs(attribute_activity(activity, portfolio)))
    )


def offer_impact(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Build the impact table from the event log and portfolio, with one scan and two shuffles of the log."""
    return impact_from_activity(aggregate_activity(transcript), portfolio)


def buyers_without_baseline(purchase_hours: DataFrame) -> DataFrame:
    """Return persons whose purchases were all attributed to offers, and who therefore have no lift."""
    return (
        purchase_hours.groupBy("person")
        .agg(
            F.sum("purchases").alias("purchases"),
            count_distinct("offer").alias("offers"),
            sum_money("spend").cast("double").alias("total_spend"),
            every(col("offer").isNotNull()).alias("always_influenced"),
        )
        .filter("always_influenced")
        .drop("always_influenced")
    )
