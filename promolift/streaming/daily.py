"""Streaming daily aggregates of event counts, active members and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from promolift.functions.clock import hour_to_day
from promolift.functions.payload import sum_money
from promolift.operators.events import flatten
from promolift.sources.saved import TableStore
from promolift.streaming.runs import build_checkpointed_writer

_KEY_COLUMNS = ["day", "event"]


def track_daily_activity(events: DataFrame, output: str) -> DataStreamWriter:
    """Maintain exact metrics in the table at ``output``, with one row per day and event type.

    Streaming aggregations do not support distinct counts, and a per-day set of members would grow
    without bound in a single task. The state instead holds a small row per day, event type and
    member, distributed across tasks, plus a null-member row for the totals. A member counts as new
    in the micro-batch that creates their row.
    """
    batch_time = col("batch_time")
    state_df = (
        flatten(events)
        .filter("event IS NOT NULL AND time >= 0")
        .select(
            hour_to_day(col("time")).alias("day"),
            "event",
            "amount",
            # Constant within a micro-batch, and unchanged if the batch is replayed.
            current_timestamp().alias("batch_time"),
            explode(array_distinct(array("person", lit(None)))).alias("person"),
        )
        .groupBy(*_KEY_COLUMNS, "person")
        .agg(
            count("*").alias("event_count"),
            sum_money("amount").alias("revenue"),
            (F.min(batch_time) == F.max(batch_time)).alias("is_new"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, output)
        if store.note("batch", -1) >= batch_id:
            # Already written before a restart. The batch must still run so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
            return
        is_total = col("person").isNull()
        metrics_df = batch_df.groupBy(_KEY_COLUMNS).agg(
            F.max(when(is_total, col("event_count"))).alias("event_count"),
            count_if(~is_total & col("is_new")).alias("persons"),
            F.max(when(is_total, col("revenue"))).cast("double").alias("revenue"),
        )
        if store.exists():
            previous_counts_df = store.load().select(
                *_KEY_COLUMNS, col("persons").alias("counted")
            )
            metrics_df = metrics_df.join(previous_counts_df, _KEY_COLUMNS, "left")
            metrics_df = metrics_df.withColumn(
                "persons", col("persons") + zeroifnull("counted")
            ).drop("counted")
        store.upsert(metrics_df, _KEY_COLUMNS, batch=batch_id)

    return (
        build_checkpointed_writer(state_df, output)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
