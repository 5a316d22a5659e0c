"""Queries that refresh saved tables after late-arriving events and profile updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from promolift.operators.events import flatten, select_for_display
from promolift.operators.updates import merge_event_updates
from promolift.plans import event_log, members
from promolift.plans.history import EventHistory
from promolift.plans.impact import (
    refresh_from_history,
    refresh_impact,
    load_or_recompute_impact,
)
from promolift.queries.common import AS_OF_DATE, read_transcript_and_portfolio
from promolift.queries.imports import EVENT_COLUMNS
from promolift.session import run_concurrently
from promolift.sources.scratch import new_scratch_location
from promolift.sources.tables import read_table


def _with_refreshed_flag(impact: DataFrame, affected_members: DataFrame) -> DataFrame:
    return impact.join(
        affected_members.withColumn("refreshed", lit(True)), "person", "left"
    ).fillna(False, ["refreshed"])


def merge_transcript_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late, redelivered and corrected events batch by batch, and return the stored event log."""
    location = new_scratch_location(spark, "log")
    event_log.init_event_log(read_table(spark, data_dir, "transcript"), location)
    merged = event_log.upsert_batches(
        read_table(spark, data_dir, "transcript_updates"), location
    )
    return select_for_display(flatten(merged), "event_id", "batch_no", *EVENT_COLUMNS)


def reload_or_recompute_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact table for an updated event log, before (``saved``) and after (``refreshed``) recomputing it."""
    (transcript, portfolio), location = read_transcript_and_portfolio(
        spark, data_dir
    ), new_scratch_location(spark, "impact")
    updated_transcript = merge_event_updates(
        transcript, read_table(spark, data_dir, "transcript_updates")
    )

    load_or_recompute_impact(transcript, portfolio, location, update=True)
    before = load_or_recompute_impact(updated_transcript, portfolio, location).select(
        lit("saved").alias("phase"), "*"
    )
    load_or_recompute_impact(updated_transcript, portfolio, location, update=True)
    after = load_or_recompute_impact(updated_transcript, portfolio, location).select(
        lit("refreshed").alias("phase"), "*"
    )
    return before.unionByName(after)


def refresh_impact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved impact table for only the members affected by updates, flagging them as ``refreshed``."""
    (transcript, portfolio), location = read_transcript_and_portfolio(
        spark, data_dir
    ), new_scratch_location(spark, "impact")
    load_or_recompute_impact(transcript, portfolio, location, update=True)
    affected_members = refresh_impact(
        transcript,
        read_table(spark, data_dir, "transcript_updates"),
        portfolio,
        location,
    )
    return _with_refreshed_flag(
        load_or_recompute_impact(transcript, portfolio, location), affected_members
    )


def refresh_impact_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same incremental refresh from an event history partitioned by member, avoiding a full log scan."""
    (transcript, portfolio), location = read_transcript_and_portfolio(
        spark, data_dir
    ), new_scratch_location(spark, "impact")
    history = EventHistory(spark, new_scratch_location(spark, "history"))
    run_concurrently(
        spark,
        lambda: history.start(transcript),
        lambda: load_or_recompute_impact(transcript, portfolio, location, True),
    )
    affected_members = refresh_from_history(
        history, read_table(spark, data_dir, "transcript_updates"), portfolio, location
    )
    return _with_refreshed_flag(
        load_or_recompute_impact(transcript, portfolio, location), affected_members
    )


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and updated members, and return the stored raw profiles."""
    location = new_scratch_location(spark, "raw-profiles")
    members.store_profiles(read_table(spark, data_dir, "member_profiles"), location)
    stored_profiles = members.upsert_profiles(
        read_table(spark, data_dir, "profile_updates"), location
    )
    return stored_profiles.select(
        "id", "revision", "is_new", "gender", "age", "income", "became_member_on"
    )


def refresh_clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned profiles an upsert adds, removes or changes, including indirectly via nearest neighbours."""
    raw_profiles = read_table(spark, data_dir, "member_profiles")
    location = new_scratch_location(spark, "profiles")
    _, updated_profiles = run_concurrently(
        spark,
        lambda: members.saved_clean_profiles(
            raw_profiles, location, update=True, as_of=AS_OF_DATE
        ),
        lambda: upsert_profiles(spark, data_dir),
    )
    return members.refresh_clean_profiles(updated_profiles, location)
