"""Incrementally update influence periods and lift from an event stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from promolift.operators import influence
from promolift.operators.attribution import merge_activity, aggregate_activity
from promolift.plans.impact import rewrite_members
from promolift.session import get_parallelism
from promolift.sources.saved import BucketSpec, TableStore
from promolift.streaming.runs import build_checkpointed_writer


def track_offer_windows(
    events: DataFrame, portfolio: DataFrame, output: str
) -> DataStreamWriter:
    """Maintain the influence period, in days, of each (person, offer) pair in the table at ``output``.

    The state holds six numbers per pair. Changed pairs are upserted in full, so replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods_df = influence.convert_periods_to_days(
            influence.with_influence_period(batch_df, portfolio)
        )
        TableStore(batch_df.sparkSession, output).upsert(
            periods_df, ["person", "offer"], batch=batch_id
        )

    return (
        build_checkpointed_writer(influence.aggregate_steps(events), output)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def track_offer_impact(
    events: DataFrame, portfolio: DataFrame, output: str, buckets: int | None = None
) -> DataStreamWriter:
    """Maintain the impact table at ``output`` so it matches a full recompute over all events so far.

    Each micro-batch's partial aggregates are appended to a table bucketed by member (by default, one
    bucket per task), and the affected members are recomputed from their buckets. Raw events are never
    reread, and all processing stays in the JVM. Replayed batches are detected by ID and not appended twice.
    """
    bucket_spec = BucketSpec("person", buckets or get_parallelism(events.sparkSession))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_store = TableStore(
            batch_df.sparkSession, f"{output}/tallies", bucket_spec
        )
        if activity_store.note("batch", -1) < batch_id:
            activity_store.append(aggregate_activity(batch_df), batch=batch_id)
        persons_df = batch_df.select("person").dropna().distinct().persist()
        try:
            activity_df = merge_activity(activity_store.lookup(persons_df)).join(
                persons_df, "person", "left_semi"
            )
            rewrite_members(
                TableStore(batch_df.sparkSession, output),
                persons_df,
                activity_df,
                portfolio,
                batch=batch_id,
            )
        finally:
            persons_df.unpersist()

    return build_checkpointed_writer(events, output).foreachBatch(upsert_batch)
