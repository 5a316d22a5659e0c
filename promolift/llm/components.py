"""Connected components by iterative graph contraction.

Each task runs union-find on its own edges and labels the nodes with their local components. Labels
that share a node are linked, and these edges form the next, smaller graph. Resolved components drop
out, so the work shrinks at each level, and no task holds more than one batch of edges in memory.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    collect_set,
    explode,
    xxhash64,
)

from promolift.operators.skew import salted_lookup_join
from promolift.sources.scratch import materialize

MIN_EDGES_PER_TASK = 20_000
_EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, min_edges_per_task: int = MIN_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` ID of every ``node`` in ``edges``, given as (a, b) pairs of 64-bit integers.

    A node may have any in-degree (as ``b``) but should have a low out-degree (as ``a``), as in a forest.
    """
    # XXH64 permutes the 64-bit integers. With this pseudorandom order, even a path graph converges in O(log n) levels.
    labels = edges.select(
        explode(array("a", "b")).alias("node"), xxhash64("b").alias("component")
    )
    levels = []
    while True:
        level = materialize(
            labels.groupBy("node").agg(collect_set("component").alias("claims")),
            "claims",
        )
        level = level.withColumn("component", array_min("claims"))
        levels.append(level.drop("claims"))
        label_edges = level.select(
            explode("claims").alias("rival"), "component"
        ).filter("rival != component")
        if not (num_edges := label_edges.count()):
            return reduce(_propagate_labels, reversed(levels))
        num_partitions = math.ceil(num_edges / min_edges_per_task)
        labels = label_edges.coalesce(num_partitions).mapInArrow(
            _contract_edges, "node long, component long"
        )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (left, right) index pair in place. ``roots`` maps each index to the lowest in its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_BATCH:
            yield _label_local_components(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _label_local_components(np.hstack(buffer))


def _label_local_components(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_pairs(roots, *endpoint_indices.reshape(2, -1))
    return pa.record_batch([nodes, nodes[roots]], names=["node", "component"])


def _propagate_labels(merged: DataFrame, level: DataFrame) -> DataFrame:
    """Propagate component labels from the coarser level to this one, salting large components to avoid skew."""
    joined = salted_lookup_join(
        level, merged.toDF("component", "merged"), "component", spread_by="node"
    )
    return joined.select("node", coalesce("merged", "component").alias("component"))
