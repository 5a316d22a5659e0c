"""Queries on individual offer receipts and their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from promolift.operators import lift, receipts, revenue
from promolift.queries.common import read_transcript_and_portfolio


def receipt_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per offer receipt, with its view, completion and end times."""
    return receipts.receipt_windows(*read_transcript_and_portfolio(spark, data_dir))


def receipt_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view rate, completion rate and time to view per offer and send time."""
    return receipts.receipt_funnel(receipt_windows(spark, data_dir))


def attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the purchases and revenue that are reattributed when per-receipt windows replace averaged ones."""
    return revenue.attribution_shift(
        receipts.attribute_hours_by_receipt(
            *read_transcript_and_portfolio(spark, data_dir)
        )
    )


def receipt_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact table with one influence period per receipt, avoiding the error introduced by averaging."""
    purchase_hours = receipts.attribute_hours_by_receipt(
        *read_transcript_and_portfolio(spark, data_dir)
    )
    runs = lift.build_spend_runs(
        purchase_hours.drop("offer").withColumnRenamed("receipt_offer", "offer")
    )
    return lift.compute_run_lift(lift.with_baseline(runs))


def unseen_reward_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rewards paid per offer to members who completed it without viewing it first."""
    return receipts.unviewed_reward_cost(
        *read_transcript_and_portfolio(spark, data_dir)
    )
