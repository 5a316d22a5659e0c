"""Cosine similarity self-join using the epsilon grid order algorithm (Böhm et al., 2001).

Unit vectors that meet the cosine threshold lie within a distance epsilon of each other. Vectors are
sorted by their cell in an epsilon-wide grid over the leading principal axes, so each interval of the
sorted sequence has a tight bounding box. Intervals are joined recursively, pruning pairs whose boxes
are more than epsilon apart. Spark recurses from the full sequence down to blocks, and each task
continues from a block pair down to leaf intervals. Leaf pairs are filtered on the leading axes, and
the remaining candidates are verified exactly.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    sequence,
)

from promolift.llm.components import union_pairs
from promolift.llm.vectors import (
    vectors_to_matrix,
    matrix_to_vectors,
    covariance,
    with_row_index,
    principal_axes,
)

_FAN_OUT = 8
_SUBCELLS = 4
# n blocks form n * (n + 1) / 2 pairs, so this gives about four block pairs per core.
_SQUARED_BLOCKS_PER_CORE = 8


@dataclass(frozen=True)
class GridJoinConfig:
    """Vectors are linked if their cosine similarity is at least ``threshold``. Other settings only affect performance."""

    threshold: float = 0.9
    grid_dimensions: int = 16
    max_block_values: int = 1 << 22
    leaf_rows: int = 512

    def __post_init__(self):
        if (
            not -1 <= self.threshold <= 1
            or min(self.grid_dimensions, self.max_block_values, self.leaf_rows) < 1
        ):
            raise ValueError("Expected a threshold from -1 to 1, and positive sizes")

    @property
    def epsilon(self) -> float:
        """The maximum distance between linked unit vectors, padded so that rounding error never drops a link."""
        return math.sqrt(2 - 2 * self.threshold) + 1e-6


def link_vectors(
    vectors_df: DataFrame, dimensions: int, settings: GridJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Self-join a materialized table of distinct, valid, non-zero ``vector`` values with their counts in ``copies``.

    Return two DataFrames. The first is the input with each vector's ``position`` in grid order. The second
    has one row per block pair and linked position: ``links`` is the total copies of its neighbours, and
    ``root`` is the minimum position in its connected component, both within that block pair. This avoids
    emitting every pair in a dense cluster.
    """
    sorted_df, n_vectors, axes = _sort_in_grid_order(vectors_df, settings)
    n_blocks = math.ceil(
        math.sqrt(
            _SQUARED_BLOCKS_PER_CORE
            * vectors_df.sparkSession.sparkContext.defaultParallelism
        )
    )
    block_rows = max(
        1, min(math.ceil(n_vectors / n_blocks), settings.max_block_values // dimensions)
    )
    blocked_df = sorted_df.withColumn("block", expr(f"position div {block_rows}"))

    def join_blocks(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("position")
        positions = block_pair["position"].to_numpy()
        join = IntervalJoin(
            vectors_to_matrix(block_pair["vector"]),
            block_pair["copies"].to_numpy(),
            axes,
            settings,
        )
        join.run(
            np.count_nonzero(positions // block_rows == positions[0] // block_rows)
        )
        result = pa.table(
            {"position": positions, "links": join.links, "root": positions[join.roots]}
        )
        return result.filter(join.links > 0)

    n_axes = min(settings.grid_dimensions, dimensions)
    pairs_df = find_candidate_block_pairs(
        blocked_df, math.ceil(n_vectors / block_rows), n_axes, settings.epsilon
    )
    pair_blocks_df = pairs_df.withColumn(
        "block", explode(array_distinct(array("first", "second")))
    )
    paired_df = blocked_df.join(pair_blocks_df, "block").select(
        "first", "second", "position", "vector", "copies"
    )
    return sorted_df, paired_df.groupBy("first", "second").applyInArrow(
        join_blocks, "position long, links long, root long"
    )


def find_candidate_block_pairs(
    blocked_df: DataFrame, n_blocks: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``first`` <= ``second``) whose ``coordinates`` bounding boxes are within ``epsilon``."""
    axes = range(n_axes)
    corners = [
        array(*(agg(col("coordinates")[axis]) for axis in axes))
        for agg in (F.min, F.max)
    ]
    boxes_df = blocked_df.groupBy("block").agg(array(*corners).alias("corners"))
    boxes_df = boxes_df.select("block", explode("corners").alias("coordinates"))

    def axis_gap(axis: int):
        return expr(
            f"greatest(low[{axis}] - other_high[{axis}], other_low[{axis}] - high[{axis}], 0D)"
        )

    def explode_children(col_name: str):
        return explode(
            sequence(col(col_name) * _FAN_OUT, (col(col_name) + 1) * _FAN_OUT - 1)
        )

    pairs_df = blocked_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS first", "id AS second"
    )
    spans = [1]
    while spans[-1] * _FAN_OUT < n_blocks:
        spans.append(spans[-1] * _FAN_OUT)
    for span in reversed(spans):
        intervals_df = boxes_df.groupBy(expr(f"block div {span}")).agg(*corners)
        pairs_df = (
            pairs_df.withColumn("first", explode_children("first"))
            .join(intervals_df.toDF("first", "low", "high"), "first")
            .withColumn("second", explode_children("second"))
            .filter("first <= second")
            .join(intervals_df.toDF("second", "other_low", "other_high"), "second")
            .filter(sum(axis_gap(axis) ** 2 for axis in axes) <= epsilon**2)
            .select("first", "second")
        )
    return pairs_df


def _sort_in_grid_order(
    vectors_df: DataFrame, settings: GridJoinConfig
) -> tuple[DataFrame, int, np.ndarray]:
    """Return the sorted vectors, their count, and the leading axes (the grid axes, or half of all axes if that is more)."""

    @arrow_udf("array<double>")
    def normalize(vector: pa.Array) -> pa.Array:
        return matrix_to_vectors(_l2_normalize(vectors_to_matrix(vector)))

    axes = principal_axes(covariance(vectors_df, normalize("vector")))[1]
    grid_axes = axes[:, : settings.grid_dimensions]

    @arrow_udf("array<double>")
    def project(vector: pa.Array) -> pa.Array:
        return matrix_to_vectors(_l2_normalize(vectors_to_matrix(vector)) @ grid_axes)

    def grid_cell(width: float):
        coordinates = (col("coordinates")[axis] for axis in range(grid_axes.shape[1]))
        return array(
            *(floor(coordinate / width).cast("int") for coordinate in coordinates)
        )

    # Break ties on a finer grid so that a tight cluster stays together within its cell.
    sort_keys = (
        grid_cell(settings.epsilon),
        grid_cell(settings.epsilon / _SUBCELLS),
        "coordinates",
    )
    sorted_df = vectors_df.withColumn("coordinates", project("vector")).orderBy(
        *sort_keys
    )
    return (
        *with_row_index(sorted_df, "grid_order"),
        axes[:, : max(settings.grid_dimensions, len(axes) // 2)],
    )


class _Interval(NamedTuple):
    """Consecutive vectors, with a bounding box of their projections and a bounding ball of the full unit vectors."""

    rows: slice
    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple


class IntervalJoin:
    """Similarity join of grid-ordered vectors within a single task.

    For each vector, ``links`` holds the total copies of its neighbours and ``roots`` holds the minimum
    index in its connected component. ``n_compared`` counts the pairs checked by the upper-bound filter,
    and ``n_verified`` counts the exact cosines computed.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        copies: np.ndarray,
        axes: np.ndarray,
        settings: GridJoinConfig,
    ):
        self._vectors = _rescale(vectors)
        self._copies = copies
        self._settings = settings
        self._norms = np.linalg.norm(self._vectors, axis=1)
        unit_vectors = self._vectors / self._norms[:, None]
        self._coordinates = unit_vectors @ axes
        self._rough = unit_vectors.astype(np.float32)
        residual_norms = np.sqrt(
            np.maximum(1 - np.square(self._coordinates).sum(axis=1), 0)
        )
        self._outlines = np.column_stack([self._coordinates, residual_norms]).astype(
            np.float32
        )
        self._roughness = float((vectors.shape[1] + 16) * np.finfo(np.float32).eps)
        self.links = np.zeros(len(vectors), np.int64)
        self.roots = np.arange(len(vectors))
        self.n_compared = self.n_verified = 0

    def run(self, boundary: int) -> None:
        """Join the vectors before ``boundary`` with the remaining ones, or self-join them if none remain."""
        left = self._interval(0, boundary)
        n_vectors = len(self.links)
        self._join(
            left, self._interval(boundary, n_vectors) if boundary < n_vectors else left
        )

    def _interval(self, start: int, stop: int) -> _Interval:
        rows = slice(start, stop)
        middle = (start + stop) // 2
        is_leaf = stop - start <= self._settings.leaf_rows
        halves = (
            ()
            if is_leaf
            else (self._interval(start, middle), self._interval(middle, stop))
        )
        coordinates = self._coordinates[rows]
        centre = self._rough[rows].mean(axis=0)
        radius = (
            float(np.linalg.norm(self._rough[rows] - centre, axis=1).max())
            + 2 * self._roughness
        )
        return _Interval(
            rows,
            coordinates.min(axis=0),
            coordinates.max(axis=0),
            centre,
            radius,
            halves,
        )

    def _join(self, left: _Interval, right: _Interval) -> None:
        box_gaps = np.maximum(
            np.maximum(left.low - right.high, right.low - left.high), 0
        )
        centre_distance = np.linalg.norm(left.centre - right.centre)
        radius_sum = left.radius + right.radius
        if (
            max(np.linalg.norm(box_gaps), centre_distance - radius_sum)
            > self._settings.epsilon
        ):
            return
        if centre_distance + radius_sum < self._settings.epsilon:
            self._link_all(left.rows, right.rows)
        elif not (left.halves or right.halves):
            self._compare(left.rows, right.rows)
        else:
            for left_child in left.halves or [left]:
                for right_child in right.halves or [right]:
                    if left_child.rows.start <= right_child.rows.start:
                        self._join(left_child, right_child)

    def _link_all(self, left: slice, right: slice) -> None:
        """Link every pair in a dense cluster of near-duplicates without any pairwise comparisons."""
        self.links[left] += self._copies[right].sum()
        self.links[right] += (
            -self._copies[right] if left == right else self._copies[left].sum()
        )
        members = np.r_[left, right]
        union_pairs(self.roots, members, np.full_like(members, left.start))

    def _compare(self, left: slice, right: slice) -> None:
        """Prune pairs with a float32 upper bound, allowing for rounding error, then verify the rest in float64.

        Each row of ``_outlines`` holds a vector's projected coordinates and its residual norm. The dot
        product of two rows is the cosine the vectors would have if their residuals were parallel, so it
        never underestimates the true cosine.
        """
        upper_bounds = self._outlines[left] @ self._outlines[right].T
        cutoff = self._settings.threshold - self._roughness
        self.n_compared += upper_bounds.size
        if left == right:
            np.fill_diagonal(upper_bounds, -np.inf)
        if upper_bounds.max() < cutoff:
            return
        is_candidate = upper_bounds >= cutoff
        left_idx = left.start + np.flatnonzero(is_candidate.any(axis=1))
        right_idx = right.start + np.flatnonzero(is_candidate.any(axis=0))
        cosines = (
            self._vectors[left_idx]
            @ self._vectors[right_idx].T
            / np.outer(self._norms[left_idx], self._norms[right_idx])
        )
        self.n_verified += cosines.size
        is_linked = (cosines >= self._settings.threshold) & (
            left_idx[:, None] < right_idx
        )
        self.links[left_idx] += is_linked @ self._copies[right_idx]
        self.links[right_idx] += self._copies[left_idx] @ is_linked
        # One union per vector per iteration is enough to merge the components, however many links there are.
        while (
            is_unmerged := is_linked
            & (self.roots[left_idx, None] != self.roots[right_idx])
        ).any():
            for src_idx, dst_idx, adjacency in (
                (left_idx, right_idx, is_unmerged),
                (right_idx, left_idx, is_unmerged.T),
            ):
                has_link = adjacency.any(axis=1)
                union_pairs(
                    self.roots,
                    src_idx[has_link],
                    dst_idx[adjacency.argmax(axis=1)[has_link]],
                )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which loses no precision and keeps squares from overflowing or underflowing."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    rescaled = _rescale(vectors)
    return rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)
