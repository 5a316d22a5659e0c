"""Queries that replay stored data through the streaming jobs.

The input arrives in several batches. The job is stopped after each batch and restarted from its
checkpoint. Each query returns the job's output table after the last batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from promolift.models.learners import LogisticClassifier
from promolift.models.scoring import prepare_offers_for_scoring
from promolift.operators.events import flatten, select_for_display
from promolift.queries.common import load_campaign
from promolift.queries.imports import EVENT_COLUMNS
from promolift.session import run_concurrently
from promolift.sources.replay import split_into_batches, restore_files
from promolift.sources.saved import ModelStore, TableStore
from promolift.sources.scratch import materialize, new_scratch_location
from promolift.sources.tables import read_table
from promolift.streaming import daily, ingest, lift, scoring
from promolift.streaming.runs import REPLAY_BATCHES, backfill, run_available_now


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    **arguments
) -> DataFrame:
    input_dir = new_scratch_location(spark, "inbox")
    output_dir = new_scratch_location(spark, "live")
    backfill(
        read_table(spark, data_dir, "transcript"),
        input_dir,
        partial(job, output=output_dir, **arguments),
    )
    return TableStore(spark, output_dir).load()


def stream_import_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and append event files as they arrive, and return the resulting event table."""
    input_dir = new_scratch_location(spark, "inbox")
    output_dir = new_scratch_location(spark, "live")
    transcript_lines = read_table(spark, data_dir, "feed_lines").filter(
        "feed = 'transcript'"
    )
    for batch_df in split_into_batches(transcript_lines, "line_id", REPLAY_BATCHES):
        files = restore_files(batch_df, input_dir)
        run_available_now(
            ingest.import_events(
                spark, files.folders["transcript"], output_dir, files.with_origin
            )
        )
    return select_for_display(
        flatten(ingest.read_imported_events(spark, output_dir).table), *EVENT_COLUMNS
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into daily event counts, distinct members and revenue."""
    return _run_streaming_job(spark, data_dir, daily.track_daily_activity)


def stream_offer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each member's influence periods as receipt, view and completion events arrive."""
    return _run_streaming_job(
        spark,
        data_dir,
        lift.track_offer_windows,
        portfolio=read_table(spark, data_dir, "portfolio"),
    )


def stream_offer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the impact table incrementally by recomputing the members in each micro-batch."""
    return _run_streaming_job(
        spark,
        data_dir,
        lift.track_offer_impact,
        portfolio=read_table(spark, data_dir, "portfolio"),
    )


def stream_score_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each offer receipt on arrival with a logistic regression model trained and saved in advance."""
    campaign = load_campaign(spark, data_dir)
    model_location = new_scratch_location(spark, "model")
    model, members = run_concurrently(
        spark,
        partial(campaign.fit, LogisticClassifier()),
        partial(materialize, campaign.scorable_members, "members"),
    )
    ModelStore(spark, model_location).save(model)
    job_kwargs = {
        "model_location": model_location,
        "members": members,
        "offers": prepare_offers_for_scoring(campaign.portfolio),
    }
    return _run_streaming_job(
        spark, data_dir, scoring.track_receipt_scores, **job_kwargs
    )
