"""A bucketed event log that supports lookups by member or event id without a full scan."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from promolift.operators.updates import filter_newer_updates
from promolift.session import run_concurrently, get_parallelism
from promolift.sources.saved import BucketSpec, TableStore
from promolift.sources.scratch import materialize


class EventHistory:
    """Stores ``events`` bucketed by person, with one bucket per task by default. Events with a null person are dropped.

    A correction may reassign an event to another person, so ``owners`` is a secondary index, bucketed
    by event id, that maps each event to its person and source batch.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        num_buckets = buckets or get_parallelism(spark)
        self.events = TableStore(
            spark, f"{location}/events", BucketSpec("person", num_buckets)
        )
        self.owners = TableStore(
            spark, f"{location}/owners", BucketSpec("event_id", num_buckets)
        )

    def start(self, transcript: DataFrame) -> None:
        """Overwrite the history with a full event log."""
        events = transcript.filter("person IS NOT NULL")
        owners = transcript.select(
            "event_id", "person", lit(None).cast("int").alias("batch_no")
        )
        run_concurrently(
            transcript.sparkSession,
            lambda: self.events.save(events),
            lambda: self.owners.save(owners),
        )

    @contextmanager
    def applying(self, updates: DataFrame) -> Iterator[DataFrame]:
        """Upsert late and corrected events, and yield the affected persons, including the events' previous owners.

        ``owners`` is updated only after the block succeeds, so a retry after a failure yields the same persons.
        """
        previous_owners = self.owners.lookup(updates).join(
            updates.select("event_id").distinct(), "event_id", "left_semi"
        )
        previous_owners = materialize(previous_owners, "former-owners")
        accepted_updates = materialize(
            filter_newer_updates(updates, previous_owners, "event_id", "batch_no"),
            "accepted-updates",
        )
        superseded_keys = previous_owners.join(
            accepted_updates, "event_id", "left_semi"
        ).filter("person IS NOT NULL")
        self.events.upsert(
            accepted_updates.filter("person IS NOT NULL").drop("batch_no"),
            ["person", "event_id"],
            superseded_keys,
        )
        affected_persons = (
            updates.select("person")
            .union(previous_owners.select("person"))
            .dropna()
            .distinct()
        )
        yield materialize(affected_persons, "touched-members")
        self.owners.upsert(
            accepted_updates.select(previous_owners.columns), ["event_id"]
        )
