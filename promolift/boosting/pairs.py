"""Score the cross join of rows and options, such as members and offers, without a tree traversal per pair.

A row's features rule out some leaves, and an option's features rule out others. In each tree, exactly
one leaf is reachable under both masks. The masks are computed once per row and once per option.

Many leaves across the ensemble are reachable by the same set of options, such as all offers longer than
five days. Each row first sums its reachable leaf values within each such group. The margins of all pairs
are then a single matrix product, whose cost scales with the number of leaf groups rather than trees.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    get,
    sort_array,
    struct,
    transform,
)

from promolift.boosting.ensemble import Ensemble
from promolift.operators.pairing import MAX_PACKED_OPTIONS, cross_join_options

MAX_MASK_ENTRIES = 1 << 22

_BITS_PER_ENTRY = 64
_OPTIONS_PER_BATCH = 64


class LeafKinds(NamedTuple):
    """Leaves grouped by the set of options that can reach them.

    ``leaves`` lists the leaves reachable by any option, sorted by group, and ``starts`` holds the group
    offsets. ``masks`` holds a packed bitmask per group, with one bit per option.
    """

    leaves: np.ndarray
    starts: np.ndarray
    masks: np.ndarray

    @classmethod
    def of(cls, model: Ensemble, options: pa.Table) -> "LeafKinds":
        row_features = [
            feature for feature in model.features if feature not in options.column_names
        ]
        values = np.full((len(model.features), len(options)), np.nan)
        for index, feature in enumerate(model.features):
            if feature not in row_features:
                values[index] = (
                    options[feature].cast(pa.float64(), safe=False).to_numpy()
                )
        batches = np.split(
            values, range(_OPTIONS_PER_BATCH, len(options), _OPTIONS_PER_BATCH), axis=1
        )
        bits = np.hstack(
            [
                np.packbits(_reachable_leaves(model, batch, row_features), axis=1)
                for batch in batches
            ]
        )
        reachable = np.flatnonzero(bits.any(axis=1))
        masks, group_ids, sizes = np.unique(
            bits[reachable], axis=0, return_inverse=True, return_counts=True
        )
        return cls(
            reachable[group_ids.ravel().argsort()], np.cumsum(sizes) - sizes, masks
        )


class TopK(NamedTuple):
    """Requests only the top ``size`` options per row, breaking ties by the option columns in ``ties``."""

    size: int
    ties: Sequence[str]


def predict_pairs(
    model: Ensemble,
    rows: DataFrame,
    options: DataFrame,
    name: str,
    top_k: TopK | None = None,
) -> DataFrame:
    """Cross join rows with options and add the prediction as column ``name``. Each feature comes from one side.

    The option masks are serialized with the tasks. If they would be too large, scoring falls back to a tree
    traversal per pair. When masks are used, pairs outside ``top_k`` are filtered early to avoid sorting them.
    """
    max_options = min(
        MAX_PACKED_OPTIONS, MAX_MASK_ENTRIES * _BITS_PER_ENTRY // len(model.paths)
    )
    option_table = (
        (options.orderBy(*top_k.ties) if top_k else options)
        .limit(max_options + 1)
        .toArrow()
    )
    groups = (
        LeafKinds.of(model, option_table)
        if 0 < len(option_table) <= max_options
        else None
    )
    if groups is None or len(groups.masks) * len(option_table) > MAX_MASK_ENTRIES:
        return cross_join_options(rows, options).withColumn(name, model.prediction())

    option_features = [
        feature for feature in model.features if feature in options.columns
    ]
    masks = np.unpackbits(groups.masks, axis=1, count=len(option_table)).T
    leaf_values = model.summands[model.is_leaf]

    def compute_margins(values: np.ndarray) -> np.ndarray:
        terms = (
            _reachable_leaves(model, values, option_features)[groups.leaves]
            * leaf_values[groups.leaves, None]
        )
        return masks.astype(float) @ np.add.reduceat(terms, groups.starts)

    scored_df = rows.withColumn(
        "_margins",
        model.per_row(
            compute_margins, max(model.paths.size, len(option_table)), option_features
        ),
    )
    indexed_options = option_table.append_column(
        "_option", pa.array(range(len(option_table)), pa.int32())
    )
    if top_k:
        scored_df = scored_df.withColumn("_best", _top_k_indices(model, top_k.size))
    pairs_df = cross_join_options(
        scored_df, rows.sparkSession.createDataFrame(indexed_options)
    )
    if top_k:
        pairs_df = pairs_df.filter(array_contains("_best", col("_option"))).drop(
            "_best"
        )
    return pairs_df.withColumn(name, model.prediction(get("_margins", "_option"))).drop(
        "_margins", "_option"
    )


def _top_k_indices(model: Ensemble, size: int) -> Column:
    """Return the ``size`` indices into ``_margins`` with the highest predictions, breaking ties by lowest index."""

    def to_sort_key(margin: Column, index: Column) -> Column:
        return struct((-model.prediction(margin)).alias("lag"), index.alias("place"))

    sort_keys = transform("_margins", to_sort_key)
    return (
        array(array_min(sort_keys))
        if size <= 1
        else F.slice(sort_array(sort_keys), 1, size)
    )["place"]


def _reachable_leaves(
    model: Ensemble, values: np.ndarray, unknown_features: list[str]
) -> np.ndarray:
    return model.admits(values, unknown_features)[model.paths].all(axis=1)
