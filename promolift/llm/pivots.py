"""Link all 64-bit fingerprints within a given Hamming distance, using pivot-based filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on their distance. A pivot distance table therefore prunes most pairs, and only the rest are verified.

Pivot distances concentrate around 32, so they make poor partition keys. To distribute the work,
fingerprints are first partitioned into cells of bounded size, such that every close pair shares at least one.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    lit,
    sequence,
    transform,
    xxhash64,
)

from promolift.llm.components import union_pairs
from promolift.operators.skew import salted_lookup_join
from promolift.sources.scratch import materialize

FINGERPRINT_BITS = 64


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, n_pivots: int, max_cell_size: int
) -> DataFrame:
    """Return edges (a, b) between distinct ``fingerprint`` values, with the same connected components as all close pairs.

    Each cell emits a spanning forest of its close pairs, so there are fewer edges than rows across all cells.
    """
    if (
        not 0 <= max_distance < max_cell_size.bit_length()
        or not 1 <= n_pivots <= FINGERPRINT_BITS
    ):
        raise ValueError(
            "Expected cells of at least 2 ** max_distance fingerprints, and 1 to 64 pivots"
        )
    pivots = hadamard_pivots(n_pivots)

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, values in _rebatch_by_cell(batches):
            yield pa.record_batch(
                list(_spanning_forest_edges(cells, values, pivots, max_distance)),
                names=["a", "b"],
            )

    cell_assignments = partition_into_cells(fingerprints, max_distance, max_cell_size)
    return (
        cell_assignments.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a long, b long")
    )


def hadamard_pivots(n_pivots: int) -> np.ndarray:
    """Return Hadamard matrix rows as pivots. Any two differ in half their bits, so their distances are not redundant."""
    rows = [
        sum((row & bit).bit_count() % 2 << bit for bit in range(FINGERPRINT_BITS))
        for row in range(n_pivots)
    ]
    return np.array(rows, np.uint64)


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Return (cell, fingerprint) rows, with at most ``max_cell_size`` rows per cell.

    The bits are split into ``max_distance + 1`` blocks, so by the pigeonhole principle a close pair matches
    on at least one whole block. Oversized cells are split again in the same way, on the bits that vary within them.
    """
    pending = fingerprints.select(
        "fingerprint",
        lit(0).alias("cell"),
        _uniform_block_masks(max_distance + 1).alias("blocks"),
    )
    completed = []
    while True:
        cell = xxhash64(
            "cell", "block", col("fingerprint").bitwiseAND(col("block"))
        ).alias("cell")
        cell_assignments = pending.withColumn("block", explode("blocks")).select(
            cell, "fingerprint"
        )
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        oversized_cells = (
            cell_assignments.groupBy("cell")
            .agg(count("*").alias("count"), varying_bits)
            .filter(col("count") > max_cell_size)
        )
        splits = materialize(
            oversized_cells.withColumn(
                "blocks", _varying_block_masks(max_distance + 1)
            ),
            "full_cells",
        )
        if splits.isEmpty():
            return reduce(DataFrame.unionByName, completed, cell_assignments)
        with_masks = salted_lookup_join(
            cell_assignments,
            splits.select("cell", "blocks"),
            "cell",
            spread_by="fingerprint",
            counts=splits,
        )
        with_masks = materialize(with_masks, "cells")
        completed.append(with_masks.filter("blocks is null").drop("blocks"))
        pending = with_masks.filter("blocks is not null")


def _single_bit_masks() -> list[int]:
    return [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -(1 << FINGERPRINT_BITS - 1)
    ]


def _uniform_block_masks(n_blocks: int) -> Column:
    return lit(
        [sum(_single_bit_masks()[block_idx::n_blocks]) for block_idx in range(n_blocks)]
    ).cast("array<bigint>")


def _varying_block_masks(n_blocks: int) -> Column:
    varying_bits = F.filter(
        lit(_single_bit_masks()), lambda bit: col("varying").bitwiseAND(bit) != 0
    )

    def build_block_mask(block_idx: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % n_blocks == block_idx)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_block_mask)


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input that is sorted by cell so that no cell spans two batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        cells, values = (column.to_numpy() for column in batch.columns)
        split_idx = np.searchsorted(buffer[0], cells[0])
        yield buffer[:, :split_idx]
        buffer = np.hstack([buffer[:, split_idx:], [cells, values]])
    yield buffer


def _spanning_forest_edges(
    cells: np.ndarray, values: np.ndarray, pivots: np.ndarray, max_distance: int
) -> tuple:
    """Return spanning forest edges, sorting each cell by first-pivot distance and comparing rows ``step`` apart."""
    pivot_distances = np.bitwise_count(values.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )
    order = np.lexsort((values, pivot_distances[:, 0], cells))
    values = values[order]
    pivot_distances = pivot_distances[order]
    sort_keys = (
        np.unique(cells, return_inverse=True)[1] * 4 * FINGERPRINT_BITS
        + pivot_distances[:, 0]
    )
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
    left = np.arange(len(values))
    roots = np.arange(len(values))
    for step in range(1, (window_ends - left).max(initial=0)):
        left = left[left + step < window_ends[left]]
        unconnected = left[roots[left] != roots[left + step]]
        candidates = unconnected[
            np.abs(
                pivot_distances[unconnected] - pivot_distances[unconnected + step]
            ).max(axis=1)
            <= max_distance
        ]
        hamming_distances = np.bitwise_count(
            (values[candidates] ^ values[candidates + step]).view(np.uint64)
        )
        matches = candidates[hamming_distances <= max_distance]
        union_pairs(roots, matches, matches + step)
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return values[non_roots], values[roots[non_roots]]
