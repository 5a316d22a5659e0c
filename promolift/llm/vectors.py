"""Shared helpers for the embedding operators: vector validation, statistics and NumPy conversion.

A vector is valid if it has no null or non-finite elements and its length is the most common one among
such vectors in its DataFrame. Null and empty vectors are invalid.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    struct,
)

from promolift.session import get_parallelism
from promolift.sources.scratch import materialize

# monotonically_increasing_id() stores the partition id above this many low bits.
_PARTITION_ID_SHIFT = 33


def is_finite_vector(vector: Column) -> Column:
    """Check that all elements are finite and non-null.

    Spark orders NaN above infinity, and ``array_contains`` returns null for a miss in an array with nulls.
    """
    values = vector.cast("array<double>")
    return coalesce(
        (array_max(values) < np.inf) & ~array_contains(values, -np.inf), lit(False)
    )


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    return is_finite_vector(vector) & (size(vector) == dimensions)


def infer_dimensions(df: DataFrame, vector: Column) -> int:
    """Return the most common length of the finite vectors (the larger on a tie), or 0 if there are none."""
    length_counts = (
        df.filter(is_finite_vector(vector))
        .groupBy(size(vector).alias("length"))
        .count()
    )
    return length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow vectors to a float64 matrix with one row per vector."""
    values = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ).flatten()
    return values.to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def mean_vector(df: DataFrame, vector: Column) -> np.ndarray:
    elements = df.select(
        posexplode(vector.cast("array<double>")).alias("place", "value")
    )
    return _collect_sorted_values(
        elements.groupBy("place").agg(avg("value").alias("value"))
    )


def covariance(df: DataFrame, vector: Column) -> np.ndarray:
    """Compute the population covariance of valid vectors, centring first. Takes two scans and shuffles no input rows."""
    mean = mean_vector(df, vector)

    def compute_partial_scatter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(mean) ** 2 + 1)
        for batch in batches:
            centred = vectors_to_matrix(batch[0]) - mean
            sums += np.append(centred.T @ centred, len(centred))
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    n_partitions = get_parallelism(df.sparkSession)
    partial_sums = (
        df.select(vector)
        .coalesce(n_partitions)
        .mapInArrow(compute_partial_scatter, "place long, value double")
    )
    sums = _collect_sorted_values(
        partial_sums.groupBy("place").agg(F.sum("value").alias("value"))
    )
    return (sums[:-1] / sums[-1:]).reshape(len(mean), len(mean))


def principal_axes(cov_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances in descending order, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude element is positive.
    """
    variances, axes = np.linalg.eigh(cov_matrix)
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    return variances[::-1], (axes * signs)[:, ::-1]


def with_row_index(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize the rows and return them with a consecutive 0-based ``position`` in their current order, plus the count.

    Only the per-partition row counts are collected to the driver.
    """
    materialized = materialize(
        df.withColumn("position", monotonically_increasing_id()), purpose
    )
    tagged = materialized.withColumn(
        "task", shiftright("position", _PARTITION_ID_SHIFT)
    )
    partition_ids, counts = (
        column.to_numpy()
        for column in tagged.groupBy("task").count().toArrow().sort_by("task").columns
    )
    offsets = pa.table(
        {
            "task": partition_ids,
            "shift": np.cumsum(counts)
            - counts
            - (partition_ids << _PARTITION_ID_SHIFT),
        }
    )
    joined = tagged.join(broadcast(df.sparkSession.createDataFrame(offsets)), "task")
    return joined.select(
        *df.columns, (col("position") + col("shift")).alias("position")
    ), int(counts.sum())


def _collect_sorted_values(elements: DataFrame) -> np.ndarray:
    return elements.toArrow().sort_by("place")["value"].to_numpy()
