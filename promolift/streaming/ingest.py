"""Streaming ingestion of event files."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from promolift.plans.ingest import RelabelFn
from promolift.schemas import EVENT_SCHEMA
from promolift.sources.feeds import LINE_COLUMNS, ImportedFeed
from promolift.sources.json_lines import parse_lines, read_lines
from promolift.streaming.runs import build_checkpointed_writer


def import_events(
    spark: SparkSession, input_dir: str, output: str, relabel: RelabelFn | None = None
) -> DataStreamWriter:
    """Append each new line to the parsed events or to the quarantine, exactly once.

    Both are partitions of the same file sink, so its metadata log commits them atomically.
    """
    lines_df = read_lines(spark.readStream, input_dir).withColumn(
        "feed", lit("transcript")
    )
    parsed_df = parse_lines(
        (relabel(lines_df) if relabel else lines_df).drop("file_path"), EVENT_SCHEMA
    )
    return (
        build_checkpointed_writer(parsed_df, output)
        .format("parquet")
        .partitionBy("status")
        .option("path", f"{output}/lines")
    )


def read_imported_events(spark: SparkSession, output: str) -> ImportedFeed:
    """Read all rows that ``import_events`` has committed so far."""
    schema = ", ".join(
        [EVENT_SCHEMA.toDDL(), *(f"{name} string" for name in LINE_COLUMNS)]
    )
    return ImportedFeed(spark.read.schema(schema).parquet(f"{output}/lines"))
