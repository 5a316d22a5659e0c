"""Fitted tree ensembles, stored as a node table and scored as Spark columns."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, arrow_udf, col, exp, lit

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("tree", np.int32),
        ("node", np.int32),
        ("feature", np.int32),
        ("threshold", np.float64),
        ("missing_left", np.bool_),
        ("gradient", np.float64),
        ("hessian", np.float64),
        ("gain", np.float64),
        ("leaf_value", np.float64),
    ]
)

_SPLIT_FIELDS = ("feature", "threshold", "missing_left", "gain")
_ENTRIES_PER_BATCH = 1 << 17
# Up to this depth, evaluating all leaves at once is faster than traversing each tree.
_MAX_SHALLOW_DEPTH = 3


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A tree ensemble where a row's margin is ``base_margin`` plus its leaf value from each tree.

    The margin is the prediction itself, or the log-odds if the model is ``logistic``. ``nodes`` is
    sorted by tree and node id, both 1-based. Node n routes values below its threshold to 2n and
    the rest to 2n + 1. Null and NaN go to 2n if ``missing_left`` is set. If ``scaling`` provides a
    mean and standard deviation per feature, thresholds apply to the standardised values.
    """

    features: tuple[str, ...]
    logistic: bool
    base_margin: float
    nodes: np.ndarray
    scaling: Sequence[Sequence[float]] | None = None

    def margin(self) -> Column:
        return self.per_row(
            lambda values: self._margins(values)[None], len(self.roots)
        )[0]

    def staged_margins(self) -> Column:
        """Return an array column of the cumulative margin after each tree."""
        return self.per_row(
            lambda values: self._steps(values).cumsum(axis=0), len(self.roots)
        )

    def stages(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each round for a matrix of shape (features, rows)."""
        margins = 0.0
        trees_per_batch = max(1, _ENTRIES_PER_BATCH // 4 // values.shape[1])
        for start in range(0, len(self.roots), trees_per_batch):
            for contribution in self._steps(
                values, slice(start, start + trees_per_batch)
            ):
                yield (margins := margins + contribution)

    def prediction(self, margin: Column | None = None) -> Column:
        """Return the positive-class probability for a logistic model, otherwise the predicted value."""
        margin = self.margin() if margin is None else margin
        return 1 / (1 + exp(-margin)) if self.logistic else margin

    def importances(self) -> np.ndarray:
        """Return each feature's share of the total split gain, or all zeros if there are no splits."""
        splits = self.nodes[~self.is_leaf]
        gains = np.bincount(splits["feature"], splits["gain"], len(self.features))
        return gains / (gains.sum() or 1.0)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with feature names. Fields that do not apply to the node type are null."""
        null_masks = dict.fromkeys(_SPLIT_FIELDS, self.is_leaf) | {
            "leaf_value": ~self.is_leaf
        }
        columns = {
            name: pa.array(self.nodes[name].copy(), mask=null_masks.get(name))
            for name in NODE_DTYPE.names
        }
        return spark.createDataFrame(
            pa.table(
                columns | {"feature": pa.array(self.features).take(columns["feature"])}
            )
        )

    def description(self) -> dict:
        """Return the metadata that ``from_table`` needs in addition to the node table."""
        return {
            name: getattr(self, name)
            for name in ("features", "logistic", "base_margin", "scaling")
        }

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, features: list[str], **kwargs
    ) -> "Ensemble":
        indexed_df = nodes_df.withColumn(
            "feature", array_position(lit(features), col("feature")) - 1
        )
        columns = (
            indexed_df.fillna({"feature": LEAF, "missing_left": True})
            .fillna(0.0)
            .toArrow()
        )
        nodes = np.zeros(len(columns), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = columns[name].to_numpy()
        return cls(
            tuple(features), nodes=np.sort(nodes, order=["tree", "node"]), **kwargs
        )

    def per_row(
        self,
        compute: Callable[[np.ndarray], np.ndarray],
        entries_per_row: int,
        unknown_features: Collection[str] = (),
    ) -> Column:
        """Build an array column with an Arrow UDF, sizing batches by ``entries_per_row`` to limit working memory.

        ``compute`` maps a (features, rows) matrix to a (results, rows) matrix. ``unknown_features`` are not read.
        """
        n_features = len(self.features)
        batch_size = max(16, _ENTRIES_PER_BATCH // entries_per_row)

        @arrow_udf("array<double>")
        def apply_trees(rows: pa.Array) -> pa.Array:
            values = (
                rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
            )
            batch_results = [
                compute(values[start : start + batch_size].T.copy())
                for start in range(0, len(values), batch_size)
            ]
            results = np.hstack(batch_results)
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * len(results), results.T.ravel()
            )

        input_cols = (
            lit(None) if name in unknown_features else col(name)
            for name in self.features
        )
        return apply_trees(array(*(column.cast("double") for column in input_cols)))

    @cached_property
    def is_leaf(self) -> np.ndarray:
        return self.nodes["feature"] == LEAF

    @cached_property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.nodes["node"] == 1)

    @cached_property
    def parents(self) -> np.ndarray:
        """The index of each node's parent. A root is its own parent."""
        parents = np.arange(len(self.nodes))
        parents[self.nodes["node"] > 1] = np.repeat(np.flatnonzero(~self.is_leaf), 2)
        return parents

    @cached_property
    def paths(self) -> np.ndarray:
        """The node indices from each leaf up to the root's child. Shorter paths are padded with the root."""
        levels = [np.flatnonzero(self.is_leaf)]
        while (self.nodes["node"][levels[-1]] > 3).any():
            levels.append(self.parents[levels[-1]])
        return np.column_stack(levels)

    @cached_property
    def summands(self) -> np.ndarray:
        """Each leaf's contribution to the margin, with the base margin included in the first tree's leaves.

        Values are rounded to a precision that any total can represent exactly, so sums are order-independent.
        """
        values = self.nodes["leaf_value"] + self.base_margin * (self.nodes["tree"] == 1)
        unit = math.ulp(2 * np.maximum.reduceat(np.abs(values), self.roots).sum())
        return np.rint(values / unit) * unit

    def admits(
        self, values: np.ndarray, unknown_features: Collection[str] = ()
    ) -> np.ndarray:
        """Return a (nodes, rows) mask of whether each node's parent routes the row to it. Unknown features go both ways."""
        split_indices, outcomes = self._tests
        feature = self.nodes["feature"][split_indices]
        is_unknown = np.array([name in unknown_features for name in self.features])[
            feature, None
        ]
        goes_left = self._goes_left(
            split_indices[:, None], self._scaled(values)[feature]
        )
        all_rows = np.ones(values.shape[1], bool)
        return np.vstack(
            [goes_left | is_unknown, ~goes_left | is_unknown, all_rows]
        ).take(outcomes, axis=0)

    @cached_property
    def _tests(self) -> tuple[np.ndarray, np.ndarray]:
        """One node index per distinct split condition, and the index of the outcome that leads to each node.

        Left outcomes are numbered first, then right outcomes. One extra outcome leads to the roots.
        """
        conditions = self.nodes[["feature", "threshold", "missing_left"]][self.parents]
        _, first_indices, condition_ids = np.unique(
            conditions, return_index=True, return_inverse=True
        )
        node_ids = self.nodes["node"]
        return self.parents[first_indices], np.where(
            node_ids == 1,
            2 * len(first_indices),
            condition_ids + node_ids % 2 * len(first_indices),
        )

    @cached_property
    def _routes(self) -> tuple[np.ndarray, ...]:
        """Each node's feature, threshold, missing-value direction and right child. Leaves route right, to themselves."""
        is_split = ~self.is_leaf
        right_child = np.where(
            is_split,
            self.nodes["tree"] + 2 * np.cumsum(is_split) - 1,
            np.arange(len(is_split)),
        )
        feature = (self.nodes["feature"] * is_split).astype(np.intp)
        threshold = np.where(is_split, self.nodes["threshold"], -np.inf)
        return feature, threshold, self.nodes["missing_left"] & is_split, right_child

    def _scaled(self, values: np.ndarray) -> np.ndarray:
        if self.scaling is None:
            return values
        mean, std = np.transpose(self.scaling)[:, :, None]
        return (values - mean) / std

    def _goes_left(self, node_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        _, threshold, missing_left, _ = self._routes
        is_below = values < threshold.take(node_indices)
        is_missing = np.isnan(values)
        return (
            is_below | is_missing & missing_left.take(node_indices)
            if is_missing.any()
            else is_below
        )

    def _margins(self, values: np.ndarray) -> np.ndarray:
        if self.paths.shape[1] > _MAX_SHALLOW_DEPTH:
            return self._steps(values).sum(axis=0)
        leaf_mask = self.admits(values).take(self.paths.T, axis=0).all(axis=0)
        return np.einsum(
            "l,lr->r", self.summands[self.is_leaf], leaf_mask.view(np.uint8)
        )

    def _steps(self, values: np.ndarray, trees: slice = slice(None)) -> np.ndarray:
        """Return each tree's contribution to each row's margin, with shape (trees, rows)."""
        feature, _, _, right_child = self._routes
        values, n_rows = self._scaled(values), values.shape[1]
        node_indices = self.roots[trees, None]
        for _ in range(self.paths.shape[1]):
            feature_values = values.take(
                feature.take(node_indices) * n_rows + np.arange(n_rows)
            )
            node_indices = right_child.take(node_indices) - self._goes_left(
                node_indices, feature_values
            )
        return self.summands.take(node_indices)
