"""Queries that restore the raw lines archived in ``feed_lines`` to JSON-lines files and import them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from promolift.operators.events import flatten, select_for_display
from promolift.plans import ingest
from promolift.plans.impact import impact_from_files
from promolift.sources.feeds import ImportedFeed
from promolift.sources.replay import UNKNOWN_FEEDS_DIR, RestoredFiles, restore_files
from promolift.sources.scratch import new_scratch_location
from promolift.sources.tables import read_table

EVENT_COLUMNS = ("person", "event", "time", "value_label", "offer", "amount")


def _restore_delivery_files(
    spark: SparkSession, data_dir: str, *feeds: str
) -> RestoredFiles:
    archived_lines = read_table(spark, data_dir, "feed_lines")
    selected_lines = (
        archived_lines.filter(col("feed").isin(*feeds)) if feeds else archived_lines
    )
    return restore_files(selected_lines, new_scratch_location(spark, "delivery"))


def _import_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    files = _restore_delivery_files(spark, data_dir, feed)
    output = new_scratch_location(spark, "imported")
    return ingest.import_feed(
        spark, feed, files.folders[feed], output, files.with_origin
    ).table


def _import_all_feeds(spark: SparkSession, data_dir: str) -> ImportedFeed:
    files = _restore_delivery_files(spark, data_dir)
    output = new_scratch_location(spark, "imported")
    sources = (files.folders[feed] for feed in ("portfolio", "profile", "transcript"))
    return ingest.import_delivery(
        spark, *sources, output, files.folders[UNKNOWN_FEEDS_DIR], files.with_origin
    )


def import_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the catalogue lines that match the schema as a typed table. Invalid lines are quarantined."""
    return _import_feed(spark, data_dir, "portfolio")


def import_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the profile lines that match the schema, typed but not cleaned. Invalid lines are quarantined."""
    return _import_feed(spark, data_dir, "profile")


def import_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the event lines that match the schema, save them with ids and full payloads, and return them flattened."""
    return select_for_display(
        flatten(_import_feed(spark, data_dir, "transcript")), *EVENT_COLUMNS
    )


def import_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all three feeds, and count each file's skipped, accepted and rejected lines."""
    return _import_all_feeds(spark, data_dir).account


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its file and rejection reason, for reporting back to the data provider."""
    return _import_all_feeds(spark, data_dir).quarantine


def lift_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the impact table directly from raw catalogue and event files."""
    files = _restore_delivery_files(spark, data_dir, "portfolio", "transcript")
    output = new_scratch_location(spark, "lift")
    return impact_from_files(
        spark,
        files.folders["portfolio"],
        files.folders["transcript"],
        output,
        files.with_origin,
    )
