"""Store the event log and upsert late, duplicate and corrected events into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from promolift.operators.events import flatten, is_purchase
from promolift.operators.updates import filter_newer_updates
from promolift.sources.saved import TableStore
from promolift.sources.scratch import materialize


def save_split_events(
    transcript: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Save the flattened log as two tables, transactions and other events, and return both.

    The tables are the two partitions of ``location``, so they are always overwritten together. Each is
    written from its own scan, so rows stream through without being buffered or sorted.
    """
    events = flatten(transcript)
    is_transaction = is_purchase().eqNullSafe(True)
    partitions = {
        "transactions": events.filter(is_transaction),
        "other_events": events.filter(~is_transaction),
    }
    saved_df = TableStore(transcript.sparkSession, location).save_parts(
        "table", partitions
    )
    return tuple(
        saved_df.filter(col("table") == name).drop("table") for name in partitions
    )


def init_event_log(transcript: DataFrame, location: str) -> None:
    """Write the initial event log. Its rows stay in the null ``batch_no`` partition until an update replaces them."""
    initial_df = transcript.withColumn("batch_no", lit(None).cast("int"))
    TableStore(transcript.sparkSession, location).save(
        initial_df, partition_by=["batch_no"]
    )


def upsert_batch(updates: DataFrame, location: str) -> None:
    """Upsert full events by id, writing only those rows. Idempotent and independent of batch order.

    Only rows from this batch or a later one can supersede an update, so the initial log is never
    read. When batches arrive in order, file statistics also let the scan skip all earlier updates.
    """
    event_log = TableStore(updates.sparkSession, location)
    same_or_later_df = event_log.written_rows().filter(
        col("batch_no") >= updates.agg(F.min("batch_no")).first()[0]
    )
    event_log.upsert(
        filter_newer_updates(updates, same_or_later_df, "event_id", "batch_no"),
        ["event_id"],
    )


def upsert_batches(updates: DataFrame, location: str) -> DataFrame:
    """Upsert the batches in ``updates`` in order and return the merged log.

    The updates are first partitioned by ``batch_no``, so each upsert reads only its own partition.
    """
    partitioned_df = materialize(updates, "deliveries", partition_by=["batch_no"])
    for (batch_no,) in (
        partitioned_df.select("batch_no")
        .distinct()
        .orderBy("batch_no")
        .toLocalIterator()
    ):
        upsert_batch(partitioned_df.filter(col("batch_no") == batch_no), location)
    return TableStore(updates.sparkSession, location).load()
