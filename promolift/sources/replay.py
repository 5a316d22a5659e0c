"""Replay stored tables as input files to re-import an archive or backfill a stream."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)

from promolift.operators.skew import broadcast_if_small
from promolift.schemas import FEED_SCHEMAS
from promolift.session import run_concurrently
from promolift.sources.folders import HadoopDirectory

UNKNOWN_FEEDS_DIR = "other"


@dataclass(frozen=True)
class RestoredFiles:
    """Each feed's directory, plus a lookup table from ``file_key`` to ``feed`` and ``file_name``."""

    folders: dict[str, str]
    names: DataFrame

    def with_origin(self, lines_df: DataFrame) -> DataFrame:
        """Attach the original archived feed and file name to lines read from the restored files."""
        file_key = substring_index(
            substring_index("file_path", "/file_key=", -1), "/", 1
        )
        return (
            lines_df.drop("feed", "file_name")
            .withColumn("file_key", file_key)
            .join(self.names, "file_key")
            .drop("file_key")
        )


def restore_files(archive_df: DataFrame, location: str) -> RestoredFiles:
    """Write archived raw lines back to text files, alongside any previously restored at ``location``.

    Lines from unknown feeds share the ``UNKNOWN_FEEDS_DIR`` directory. Each task writes its own part
    files, so a very large source file is not a bottleneck. Output is partitioned by a hash of the feed
    and file name, so paths are valid on any file system regardless of name length or special characters.
    """
    spark = archive_df.sparkSession
    keyed_df = archive_df.withColumn(
        "file_key", sha2(to_json(struct("feed", "file_name")), 256)
    )
    feed_group = (
        when(col("feed").isin(*FEED_SCHEMAS), col("feed"))
        .otherwise(UNKNOWN_FEEDS_DIR)
        .alias("group")
    )
    lines_df = keyed_df.select(
        feed_group, "file_key", coalesce("line_text", lit("")).alias("line_text")
    )
    names_df = keyed_df.select("file_key", "feed", "file_name").distinct()

    def update_name_lookup() -> DataFrame:
        names_df.write.mode("append").parquet(f"{location}/names")
        return broadcast_if_small(
            spark.read.schema(names_df.schema).parquet(f"{location}/names").distinct()
        )

    def write_files() -> dict[str, str]:
        lines_df.write.mode("append").partitionBy("group", "file_key").text(
            f"{location}/files"
        )
        feed_dirs = {
            name: f"{location}/files/group={name}"
            for name in (*FEED_SCHEMAS, UNKNOWN_FEEDS_DIR)
        }
        for feed_dir in feed_dirs.values():
            HadoopDirectory(spark, feed_dir).create()
        return feed_dirs

    return RestoredFiles(*run_concurrently(spark, write_files, update_name_lookup))


def split_into_batches(
    df: DataFrame, column: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split a DataFrame into roughly equal batches by consecutive ranges of a non-null numeric column."""
    quantiles = [index / num_batches for index in range(num_batches)]
    boundaries = sorted(
        set((df.agg(percentile_approx(column, quantiles, 100)).first()[0] or [])[1:])
    )
    remaining_df = df
    for boundary in boundaries:
        yield remaining_df.filter(col(column) <= boundary)
        remaining_df = df.filter(col(column) > boundary)
    yield remaining_df
