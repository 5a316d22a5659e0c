"""Read the campaign's input tables with their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promolift.schemas import TABLE_SCHEMAS
from promolift.sources.feeds import ImportedFeed
from promolift.sources.saved import TableStore

_TABLE_TO_FEED = {
    "portfolio": "portfolio",
    "member_profiles": "profile",
    "transcript": "transcript",
}


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``: its imported feed if one exists, otherwise ``<name>.parquet``."""
    if (
        name in _TABLE_TO_FEED
        and TableStore(
            spark, feed_path := f"{data_dir}/{_TABLE_TO_FEED[name]}"
        ).exists()
    ):
        return feed_path
    return f"{data_dir}/{name}.parquet"


def read_table_at(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet files or imported feed at ``location``."""
    store = TableStore(spark, location)
    if store.exists():
        return ImportedFeed(store.load()).as_input()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table_at(spark, resolve_table_location(spark, data_dir, name), name)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
