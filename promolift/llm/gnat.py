"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for top-k inner product search within a score range.

An extra coordinate lifts all rows onto a sphere. Distance from a query then decreases as the inner
product increases, so a score range corresponds to an annulus around the query. Each node partitions
its rows by nearest split point and stores the range of distances from each split point to each subtree.
A subtree is pruned if the triangle inequality puts it entirely within the inner radius or beyond the outer one.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

CANDIDATES_PER_SPLIT_POINT = 4

# Distances are derived from inner products, so they keep only about half of a double's significant digits.
_ROUNDING_TOLERANCE = 1e-6
_QUERIES_PER_BATCH = 2_048

# Takes paired arrays of query and row indices, and returns a mask of the rows that may be returned.
EligibilityFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(radius**2 - _squared_norms(vectors), 0))]
    )


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return Euclidean distances. If ``points`` lack the last coordinate of ``others``, it is treated as 0."""
    inner_products = points @ others[:, : points.shape[1]].T
    return np.sqrt(
        np.maximum(
            _squared_norms(points)[:, None]
            + _squared_norms(others)
            - 2 * inner_products,
            0,
        )
    )


def distance_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance bounds for lifted rows scoring from ``low`` to ``high``, padded for rounding error."""
    sq_norm_sum = _squared_norms(queries) + radius**2
    inner, outer = (
        np.sqrt(np.maximum(sq_norm_sum - 2 * score, 0)) for score in (high, low)
    )
    return inner - _ROUNDING_TOLERANCE * np.sqrt(
        sq_norm_sum
    ), outer + _ROUNDING_TOLERANCE * np.sqrt(sq_norm_sum)


def farthest_first_traversal(candidates: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` distinct candidates, each the farthest from those already selected."""
    selected = []
    min_sq_distances = np.full(len(candidates), np.inf)
    while len(selected) < count and min_sq_distances.max() > 0:
        selected.append(candidates[min_sq_distances.argmax()])
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_norms(candidates - selected[-1])
        )
    return np.array(selected)


class RangeTable(NamedTuple):
    """Distances from each split point to the ``nearest`` and ``farthest`` row of each subtree."""

    split_points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to the rows of each subtree."""
        lower_bound, upper_bound = 0.0, np.inf
        split_distances = pairwise_distances(queries, self.split_points).T[:, :, None]
        for distance, nearest, farthest in zip(
            split_distances, self.nearest, self.farthest
        ):
            lower_bound = np.maximum(
                lower_bound, np.maximum(nearest - distance, distance - farthest)
            )
            upper_bound = np.minimum(upper_bound, distance + farthest)
        return lower_bound, upper_bound


class _Node(NamedTuple):
    """An internal node. Each subtree is either another node or a leaf, stored as an array of row indices."""

    ranges: RangeTable
    subtrees: list


class Gnat:
    def __init__(self, vectors: np.ndarray, arity: int, leaf_rows: int):
        self.vectors = vectors
        self.arity = arity
        self.leaf_rows = leaf_rows
        self.radius = float(np.sqrt(_squared_norms(vectors).max()))
        self.root = self._subtree(
            lift_to_sphere(vectors, self.radius),
            np.random.default_rng(0).permutation(len(vectors)),
        )

    def _subtree(self, points: np.ndarray, rows: np.ndarray) -> _Node | np.ndarray:
        """Build a subtree from pre-shuffled ``rows``. Rows that cannot be split form one leaf of any size."""
        if len(rows) <= self.leaf_rows:
            return rows
        arity = min(self.arity, 2 * len(rows) // self.leaf_rows)
        split_points = farthest_first_traversal(
            points[rows[: CANDIDATES_PER_SPLIT_POINT * arity]], arity
        )
        distances = pairwise_distances(points[rows], split_points)
        assignments = distances.argmin(axis=1)
        masks = [assignments == split_idx for split_idx in np.unique(assignments)]
        if len(masks) == 1:
            return rows
        nearest, farthest = (
            np.column_stack([agg(distances[mask], axis=0) for mask in masks])
            for agg in (np.min, np.max)
        )
        return _Node(
            RangeTable(split_points, nearest, farthest),
            [self._subtree(points, rows[mask]) for mask in masks],
        )


class ScoreRangeSearch:
    """Find the top ``k`` eligible rows for each query among those scoring from ``low`` to ``high``.

    Ties go to the lower row index. Once a query has k results, the k-th best score becomes its lower
    bound. Queries with identical vectors share inner products, and ``n_scored`` counts those computed.
    """

    def __init__(
        self,
        tree: Gnat,
        queries: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        is_eligible: EligibilityFn,
    ):
        self._tree = tree
        self._queries = queries
        self._low = low
        self._high = high
        self._is_eligible = is_eligible
        self._scores = np.full((len(queries), k), -np.inf)
        self._rows = np.zeros((len(queries), k), int)
        self._vector_of = np.unique(queries, axis=0, return_inverse=True)[1].ravel()
        self.n_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and score of every result, best first within each query."""
        query_order = np.argsort(self._vector_of)
        for start in range(0, len(query_order), _QUERIES_PER_BATCH):
            self._visit(
                self._tree.root, query_order[start : start + _QUERIES_PER_BATCH]
            )
        has_result = self._scores > -np.inf
        return (
            np.nonzero(has_result)[0],
            self._rows[has_result],
            self._scores[has_result],
        )

    def _floor(self, active: np.ndarray) -> np.ndarray:
        return np.maximum(self._low[active], self._scores[active, -1])

    def _visit(self, node: _Node | np.ndarray, active: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            for start in range(0, len(node), self._tree.leaf_rows):
                self._scan(node[start : start + self._tree.leaf_rows], active)
            return
        queries = self._queries[active]
        lower_bound, upper_bound = node.ranges.reach(queries)
        is_closest = upper_bound.argmin(axis=1)[:, None] == np.arange(
            len(node.subtrees)
        )
        # Visit each query's closest subtree first, as it is likely to tighten the score range the most.
        for pass_mask in (is_closest, ~is_closest):
            inner, outer = distance_bounds(
                queries, self._floor(active), self._high[active], self._tree.radius
            )
            should_visit = (
                pass_mask
                & (lower_bound <= outer[:, None])
                & (upper_bound >= inner[:, None])
            )
            for subtree_idx in np.flatnonzero(should_visit.any(axis=0)):
                self._visit(
                    node.subtrees[subtree_idx], active[should_visit[:, subtree_idx]]
                )

    def _within_windows(
        self, leaf: np.ndarray, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and score of the leaf rows within each query's score range.

        Consecutive queries with the same vector are scored once and prefiltered on their combined range.
        """
        low = self._floor(active)
        high = self._high[active]
        run_starts = np.flatnonzero(np.diff(self._vector_of[active], prepend=-1))
        scores = self._queries[active[run_starts]] @ self._tree.vectors[leaf].T
        self.n_scored += scores.size
        run_low = np.minimum.reduceat(low, run_starts)
        run_high = np.maximum.reduceat(high, run_starts)
        run_idx, leaf_idx = np.divmod(
            np.flatnonzero(
                (scores >= run_low[:, None]) & (scores <= run_high[:, None])
            ),
            len(leaf),
        )

        run_lengths = np.diff(run_starts, append=len(active))[run_idx]
        active_idx = np.arange(run_lengths.sum()) + np.repeat(
            run_starts[run_idx] + run_lengths - run_lengths.cumsum(), run_lengths
        )
        row_idx = np.repeat(leaf[leaf_idx], run_lengths)
        pair_scores = np.repeat(scores[run_idx, leaf_idx], run_lengths)
        in_range = (pair_scores >= low[active_idx]) & (pair_scores <= high[active_idx])
        return active[active_idx[in_range]], row_idx[in_range], pair_scores[in_range]

    def _scan(self, leaf: np.ndarray, active: np.ndarray) -> None:
        query_idx, row_idx, scores = self._within_windows(leaf, active)
        is_better = (scores > self._scores[query_idx, -1]) | (
            row_idx < self._rows[query_idx, -1]
        )
        is_candidate = is_better & self._is_eligible(query_idx, row_idx)

        updated_idx = np.unique(query_idx[is_candidate])
        k = self._scores.shape[1]
        query_idx = np.append(query_idx[is_candidate], np.repeat(updated_idx, k))
        row_idx = np.append(row_idx[is_candidate], self._rows[updated_idx])
        scores = np.append(scores[is_candidate], self._scores[updated_idx])
        order = np.lexsort((row_idx, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self._rows[updated_idx], self._scores[updated_idx] = (
            row_idx[top_k],
            scores[top_k],
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
