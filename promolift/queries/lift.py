"""Queries for each stage of the pipeline from the event log to spend lift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from promolift.operators import attribution, exposure, influence, lift
from promolift.plans.impact import load_or_recompute_impact
from promolift.queries.common import read_transcript_and_portfolio
from promolift.sources.scratch import new_scratch_location


def _load_spend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lift.build_spend_runs(
        attribution.attribute_purchase_hours(
            *read_transcript_and_portfolio(spark, data_dir)
        )
    )


def offer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt, view, completion and influence end times for each member and offer."""
    return influence.convert_periods_to_days(
        influence.influence_periods(*read_transcript_and_portfolio(spark, data_dir))
    )


def lifecycle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and ordering of each offer's receipt, view and completion events."""
    transcript, portfolio = read_transcript_and_portfolio(spark, data_dir)
    return influence.lifecycle_completeness(
        influence.influence_periods(transcript, portfolio), portfolio
    )


def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the viewed, still active offer that influenced it, if any."""
    return attribution.attribute_purchases(
        *read_transcript_and_portfolio(spark, data_dir)
    )


def spend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each member's consecutive purchases under the same offer (or none) into runs, with daily spend per run."""
    return _load_spend_runs(spark, data_dir).withColumn(
        "total_spend", col("total_spend").cast("double")
    )


def baseline_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's average daily spend when not influenced by an offer."""
    return lift.baseline_spend(_load_spend_runs(spark, data_dir))


def buyers_without_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who only purchased under offers and are therefore excluded from lift and modelling."""
    return lift.buyers_without_baseline(
        attribution.attribute_purchase_hours(
            *read_transcript_and_portfolio(spark, data_dir)
        )
    )


def offer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the main output table: daily spend under each offer versus the member's baseline."""
    return load_or_recompute_impact(
        *read_transcript_and_portfolio(spark, data_dir),
        new_scratch_location(spark, "impact"),
        update=True
    )


def exposure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift over the hours each offer was active, so that offers without purchases are included."""
    return exposure.exposure_lift(*read_transcript_and_portfolio(spark, data_dir))
