"""A mergeable weighted quantile sketch, used to choose candidate split thresholds.

Compressing a sketch to k values adds a rank error of less than 1/k of its total weight. Sketches of
disjoint rows merge losslessly, so the error grows with the number of merge levels, not the number of tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from promolift.session import get_parallelism

SKETCH_SIZE = 8_192
# Sketches are compressed per chunk of rows, per partition, per group of partitions, and in the final merge.
MERGE_LEVELS = 4

_ROWS_AT_ONCE = 1 << 19
_TASK_GROUPS = 64
_SKETCH_SCHEMA = "column_no int, values array<double>, weights array<double>"


class QuantileSketch(NamedTuple):
    """Values in ascending order. Each value's weight includes that of the values dropped just below it."""

    values: np.ndarray
    weights: np.ndarray

    def thresholds(self, bins: int) -> np.ndarray:
        """Return cut points for at most ``bins`` bins of roughly equal weight.

        Heavy hitters get their own bins, as does every value when cardinality is low.
        """
        bin_ends = np.arange(len(self.values))
        if len(bin_ends) > bins:
            bin_ends, counts = np.unique(
                _quantile_indices(self.weights, bins), return_counts=True
            )
            bin_ends = np.union1d(bin_ends, bin_ends[(counts > 1) & (bin_ends > 0)] - 1)
        lower = self.values[bin_ends[:-1]]
        upper = self.values[bin_ends[:-1] + 1]
        with np.errstate(invalid="ignore"):
            midpoints = lower / 2 + upper / 2
        return np.where(midpoints > lower, midpoints, upper)


def merge(sketches: Iterable[QuantileSketch], size: int) -> QuantileSketch:
    """Merge sketches into one of at most ``size`` values, dropping NaN and zero-weight values. Inputs may be unsorted."""
    values, weights = (np.concatenate(arrays) for arrays in zip(([], []), *sketches))
    is_valid = ~np.isnan(values) & (weights > 0)
    values, inverse = np.unique(values[is_valid], return_inverse=True)
    weights = np.bincount(inverse, weights[is_valid], len(values))
    if len(values) <= size:
        return QuantileSketch(values, weights)
    indices = np.unique(_quantile_indices(weights, size))
    return QuantileSketch(
        values[indices], np.add.reduceat(weights, np.append(0, indices[:-1] + 1))
    )


def sketch_columns(
    df: DataFrame, columns: Sequence[str], weight: str, size: int = SKETCH_SIZE
) -> list[QuantileSketch]:
    """Sketch each column in a single scan. Rank error is below ``MERGE_LEVELS / size`` of the total weight."""

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_sketches = [
            [merge([(values, rows[-1])], size) for values in rows[:-1]]
            for rows in _portions(batches)
        ]
        for column_no, sketches in enumerate(zip(*chunk_sketches)):
            yield _sketch_to_batch(column_no, merge(sketches, size))

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _sketch_to_batch(
                group["column_no"][0].as_py(), merge(_sketches_from_rows(group), size)
            )
        )

    n_partitions = get_parallelism(df.sparkSession)
    numeric_df = df.select(*(col(name).cast("double") for name in (*columns, weight)))
    partial_df = numeric_df.coalesce(n_partitions).mapInArrow(
        sketch_partition, _SKETCH_SCHEMA
    )
    if n_partitions > _TASK_GROUPS:
        grouped = partial_df.withColumn(
            "group", spark_partition_id() % _TASK_GROUPS
        ).groupBy("column_no", "group")
        partial_df = grouped.applyInArrow(merge_group, _SKETCH_SCHEMA)
    merged = (
        partial_df.groupBy("column_no")
        .applyInArrow(merge_group, _SKETCH_SCHEMA)
        .toArrow()
    )
    sketch_by_column = dict(
        zip(merged["column_no"].to_pylist(), _sketches_from_rows(merged))
    )
    return [
        sketch_by_column.get(column_no, merge([], size))
        for column_no in range(len(columns))
    ]


def _quantile_indices(weights: np.ndarray, n_quantiles: int) -> np.ndarray:
    """Return the end index of each of ``n_quantiles`` equal-weight buckets."""
    cdf = np.cumsum(weights)
    return np.append(
        np.searchsorted(cdf, np.arange(1, n_quantiles) * (cdf[-1] / n_quantiles)),
        len(weights) - 1,
    )


def _portions(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(
            np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        n_rows += len(batch)
        if n_rows >= _ROWS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def _sketch_to_batch(number: int, sketch: QuantileSketch) -> pa.RecordBatch:
    list_arrays = (
        pa.array([field], pa.list_(pa.float64())) for field in np.array(sketch, float)
    )
    return pa.record_batch(
        [pa.array([number], pa.int32()), *list_arrays],
        names=["column_no", *QuantileSketch._fields],
    )


def _sketches_from_rows(rows: pa.Table) -> list[QuantileSketch]:
    return [
        QuantileSketch(*(field.values.to_numpy() for field in row))
        for row in zip(rows["values"], rows["weights"])
    ]
