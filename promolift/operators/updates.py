"""Deduplicate and upsert versioned records, and detect the resulting changes."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from promolift.operators.bloom import bloom_filter_rows


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest version for each key. Spark applies a per-key limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(desc(version_col))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def filter_newer_updates(
    updates: DataFrame, existing: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    """Return the latest update for each key, unless an existing row has the same or a later version.

    Applying only these updates makes an upsert idempotent and independent of delivery order.
    """
    existing_versions = (
        existing.filter(col(version_col).isNotNull())
        .groupBy(key_col)
        .agg(F.max(version_col).alias("_held"))
    )
    is_newer = col("_held").isNull() | (col(version_col) > col("_held"))
    return (
        get_latest_records(updates, [key_col], version_col)
        .join(existing_versions, key_col, "left")
        .filter(is_newer)
        .drop("_held")
    )


def merge_event_updates(transcript: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert into the event log, replacing corrected events in full and inserting late-arriving ones."""
    latest_updates = get_latest_records(updates, ["event_id"], "batch_no")
    unchanged_events = transcript.join(
        updates.select("event_id").distinct(), "event_id", "left_anti"
    )
    return unchanged_events.unionByName(latest_updates, allowMissingColumns=True)


def get_affected_persons(transcript: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct persons who appear in the updates or in the events they replace."""
    updated_ids = updates.select("event_id")
    replaced_events = bloom_filter_rows(transcript, updated_ids, "event_id").join(
        updated_ids.distinct(), "event_id", "left_semi"
    )
    return (
        updates.select("person")
        .union(replaced_events.select("person"))
        .filter("person IS NOT NULL")
        .distinct()
    )


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, key_col: str, tolerance: float
) -> DataFrame:
    """Compare two numeric tables and return every key with its new values and a ``status``.

    The status is added, removed, changed (by more than ``tolerance`` in any column) or same.
    """
    value_cols = [name for name in new_df.columns if name != key_col]
    before, after = col("before"), col("after")
    change_conditions = (
        coalesce(F.abs(after[name] - before[name]) > tolerance, lit(True))
        & ~after[name].eqNullSafe(before[name])
        for name in value_cols
    )
    status = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(reduce(or_, change_conditions), "changed")
        .otherwise("same")
    )
    return (
        old_df.select(key_col, struct(*value_cols).alias("before"))
        .join(
            new_df.select(key_col, struct(*value_cols).alias("after")), key_col, "full"
        )
        .select(key_col, status.alias("status"), "after.*")
    )
