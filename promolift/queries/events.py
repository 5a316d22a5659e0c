"""Exploratory and data quality queries on the event log."""

from pyspark.sql import DataFrame, SparkSession

from promolift.operators import log_profile
from promolift.operators.audit import audit_transcript
from promolift.operators.events import select_for_display
from promolift.plans.event_log import save_split_events
from promolift.queries.common import read_transcript_and_portfolio
from promolift.sources.scratch import new_scratch_location
from promolift.sources.tables import read_table


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten event payloads, save transactions and other events as two tables, and return their union."""
    transcript = read_table(spark, data_dir, "transcript")
    transactions, other_events = save_split_events(
        transcript, new_scratch_location(spark, "events")
    )
    columns = (
        "event_id",
        "person",
        "event",
        "time",
        "time_days",
        "value_label",
        "offer",
        "amount",
    )
    return select_for_display(transactions.unionByName(other_events), *columns)


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and hour."""
    return log_profile.event_timeline(read_table(spark, data_dir, "transcript"))


def offer_send_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours at which each offer was sent, with the total number of offers sent in each hour."""
    return log_profile.offer_send_times(read_table(spark, data_dir, "transcript"))


def transcript_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five events in arrival order."""
    return log_profile.head_and_tail(read_table(spark, data_dir, "transcript"))


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the person with the most events, in time order, with cumulative spend."""
    transcript = read_table(spark, data_dir, "transcript")
    return log_profile.member_history(
        transcript, log_profile.busiest_person(transcript)
    )


def first_activity_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by the hour of their first event, to check whether the campaign started for everyone at once."""
    return log_profile.first_activity_hours(read_table(spark, data_dir, "transcript"))


def transcript_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that fail each of nine data quality checks, using the profiles and catalogue as reference."""
    return audit_transcript(
        *read_transcript_and_portfolio(spark, data_dir),
        read_table(spark, data_dir, "member_profiles")
    )


def approx_offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct members who received, viewed and completed each offer, by day."""
    return log_profile.estimated_reach(read_table(spark, data_dir, "transcript"))
