"""Views over an imported feed: typed rows, quarantined lines and per-file line counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from promolift.sources.json_lines import ACCEPTED, REJECTED, STATUSES

LINE_COLUMNS = ("feed", "file_name", "line_text", "reason", "status")


@dataclass(frozen=True)
class ImportedFeed:
    """The saved lines of a feed, partitioned by status so that each view reads only the partitions it needs."""

    lines: DataFrame

    @property
    def table(self) -> DataFrame:
        """The accepted rows with typed columns. Duplicates are preserved."""
        return self.lines.filter(col("status") == ACCEPTED).drop(*LINE_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """The rejected lines with their raw text and rejection reason."""
        return self.lines.filter(col("status") == REJECTED).select(
            "feed", "file_name", "reason", "line_text"
        )

    @property
    def account(self) -> DataFrame:
        """Line counts per file, in total and by status."""
        status_counts = (
            count_if(col("status") == status).alias(status) for status in STATUSES
        )
        return self.lines.groupBy("feed", "file_name").agg(
            count("*").alias("line_count"), *status_counts
        )

    def as_input(self) -> DataFrame:
        """Return the table as job input, deduplicated by offer or member id if it has an ``id`` column.

        For each id, keep the row with the longest duration. Ties are broken by the remaining columns in
        descending order, so the result is independent of line order and prefers non-null values.
        """
        df = self.table
        if "id" not in df.columns:
            return df
        sort_order = map(desc, sorted(df.columns, key=lambda name: name != "duration"))
        row_number = F.row_number().over(Window.partitionBy("id").orderBy(*sort_order))
        return (
            df.filter("id IS NOT NULL")
            .withColumn("_place", row_number)
            .filter("_place = 1")
            .drop("_place")
        )
