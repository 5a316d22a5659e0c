"""Helpers for reading the event stream and running streaming jobs over the available data.

Each job in this package returns a ``DataStreamWriter`` that checkpoints under its output directory.
Call ``start()`` on it to run it continuously, or pass it to ``run_available_now``. No job uses a
watermark, because events can arrive weeks late and must still be counted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from promolift.schemas import TABLE_SCHEMAS
from promolift.sources.replay import split_into_batches

REPLAY_BATCHES = 3


def read_event_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream events from the Parquet files that land in ``input_dir``."""
    return spark.readStream.schema(TABLE_SCHEMAS["transcript"]).parquet(input_dir)


def build_checkpointed_writer(stream_df: DataFrame, output: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{output}/progress")


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume the query from its checkpoint, process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    transcript_df: DataFrame,
    input_dir: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay a stored event log through a streaming job in arrival order, running the job after each batch."""
    for batch_df in split_into_batches(transcript_df, "event_id", num_batches):
        batch_df.write.mode("append").parquet(input_dir)
        run_available_now(job(read_event_stream(transcript_df.sparkSession, input_dir)))
