"""Helpers for joining decisions computed on narrow tables back to full documents.

Ids may be null or duplicated, so the join key is a hash of the row's content instead of its id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    md5,
    sequence,
    shiftright,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from promolift.session import get_parallelism

# The default JSON formats truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(documents: DataFrame) -> Column:
    """Return a 16-byte hash that is the same for rows that are equal in all columns."""
    other_cols = [
        f"`{name.replace('`', '``')}`" for name in documents.columns if name != "text"
    ]
    text_hash = (
        [when(col("text").isNotNull(), xxhash64("text")).alias("text")]
        if "text" in documents.columns
        else []
    )
    return unhex(
        md5(to_json(struct(*text_hash, *other_cols), _TIMESTAMP_FORMAT_OPTIONS))
    )


def repeat_rows(documents: DataFrame, repeat_counts: DataFrame) -> DataFrame:
    """Repeat each distinct row as specified by ``repeat_counts`` (row_key, times), dropping unlisted rows.

    Texts are shuffled once, after map-side deduplication.
    """
    key_col = unique_column_name(documents, "row_key")
    times_col = unique_column_name(documents, "times")
    counts = repeat_counts.filter("times > 0").select(
        col("row_key").alias(key_col), col("times").alias(times_col)
    )
    deduped = documents.withColumn(key_col, row_key(documents)).dropDuplicates(
        [key_col]
    )
    return (
        deduped.join(counts, key_col)
        .withColumn(times_col, explode(sequence(lit(1), times_col)))
        .drop(key_col, times_col)
    )


def join_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """For each row of ``decisions``, return the document matching its row_key with the decision columns added.

    Texts are shuffled once, after map-side deduplication.
    """
    key_col = unique_column_name(documents, "row_key")
    decision_col = unique_column_name(documents, "decided")
    added_cols = decisions.drop("row_key").columns
    packed = decisions.select(
        col("row_key").alias(key_col), struct(*added_cols).alias(decision_col)
    )
    joined = (
        documents.withColumn(key_col, row_key(documents))
        .dropDuplicates([key_col])
        .join(packed, key_col)
    )
    return joined.withColumns(
        {name: col(decision_col)[name] for name in added_cols}
    ).drop(key_col, decision_col)


def hash_range_bucket(df: DataFrame, hash_col: str) -> Column:
    """Return an order-preserving range bucket for a 64-bit hash column, with a few buckets per task."""
    return shiftright(
        hash_col, 64 - (2 * get_parallelism(df.sparkSession)).bit_length()
    )
