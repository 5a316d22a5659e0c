"""Import deliveries of JSON-lines files into typed tables, recording the status of every line."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from promolift.schemas import FEED_SCHEMAS
from promolift.session import run_concurrently
from promolift.sources.feeds import LINE_COLUMNS, ImportedFeed
from promolift.sources.json_lines import parse_lines, read_lines
from promolift.sources.saved import TableStore

# Overrides the ``feed`` or ``file_name`` reported for each line, based on its ``file_path``.
RelabelFn = Callable[[DataFrame], DataFrame]


def import_feed(
    spark: SparkSession,
    feed: str,
    source: str,
    output: str,
    relabel: RelabelFn | None = None,
) -> ImportedFeed:
    """Read one feed's files and save its typed rows and quarantined lines under ``output``.

    Both come from a single pass and are committed together, overwriting any earlier import, so a rerun
    neither loses nor duplicates rows. Events get an ``event_id``, which is stable once written.
    """
    lines = read_lines(spark.read, source).withColumn("feed", lit(feed))
    parsed_df = parse_lines(
        (relabel(lines) if relabel else lines).drop("file_path"), FEED_SCHEMAS.get(feed)
    )
    if feed == "transcript":
        # There is no upstream shuffle, so a retried task assigns the same ids.
        parsed_df = parsed_df.withColumn("event_id", monotonically_increasing_id())
    return ImportedFeed(
        TableStore(spark, f"{output}/{feed}").save(parsed_df, partition_by=["status"])
    )


def import_feeds(
    spark: SparkSession,
    sources: dict[str, str],
    output: str,
    relabel: RelabelFn | None = None,
) -> dict[str, ImportedFeed]:
    """Import several feeds concurrently. ``sources`` maps each feed to the location of its files."""
    jobs = (
        partial(import_feed, spark, feed, source, output, relabel)
        for feed, source in sources.items()
    )
    return dict(zip(sources, run_concurrently(spark, *jobs)))


def import_delivery(
    spark: SparkSession,
    portfolio: str,
    profile: str,
    transcript: str,
    output: str,
    other: str | None = None,
    relabel: RelabelFn | None = None,
) -> ImportedFeed:
    """Import the catalogue, profiles and events, and return their combined line counts and quarantined lines.

    Files at ``other`` belong to no known feed. Their lines are counted and rejected.
    """
    sources = {"portfolio": portfolio, "profile": profile, "transcript": transcript}
    if other:
        sources["other"] = other
    feeds = import_feeds(spark, sources, output, relabel).values()
    return ImportedFeed(
        reduce(
            DataFrame.unionByName, (feed.lines.select(*LINE_COLUMNS) for feed in feeds)
        )
    )
