"""Executor-side operations on a cell: one block of binned rows and its margins for one group (``team``) of fits.

Gradients and Hessians are quantized to 24 bits of precision. This makes their sums exact for up to half a
billion rows per node, so trees are independent of both row order and how rows are partitioned into blocks.

Features with few distinct bin combinations in a block, such as flags, are packed into a *bundle* and share
one byte per row. Rows are aggregated once per bundle, and per-feature histograms are derived from those sums.
If all features fit in one bundle, these *aggregates* (``tallies``) are enough to build every level of a tree.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from promolift.boosting.ensemble import LEAF
from promolift.boosting.growth import Bins, FitSpec, TreeSnapshot, sample_rows

FLOAT32_PRECISION = 2.0**-24

# Columns shared by all cells of a block.
BLOCK_COLUMNS = ("lots", "labels", "weights", "folds", "codes", "legend")
# Before the first round, ``margins`` is null or holds one initial margin per row, shared by all fits.
# ``nodes`` is null in cells that do not record the trees.
CELL_SCHEMA = pa.schema(
    {
        "cell": pa.int32(),
        "team": pa.int32(),
        **dict.fromkeys((*BLOCK_COLUMNS, "margins", "nodes"), pa.binary()),
    }
)

_MAX_CODES = 256
# One entry per feature: its bundle, the bundle's code count, and the feature's bin for each code.
_CODEBOOK_DTYPE = np.dtype(
    [("bundle", np.int32), ("codes", np.int32), ("bins", np.uint8, _MAX_CODES)]
)
# Up to this many nodes, one vectorized comparison per node is faster than a lookup per row.
_NODES_TO_COMPARE = 24
# Aggregates are collected to the driver, so there must be far fewer of them than rows.
_MIN_ROWS_PER_AGGREGATE = 4
# Small enough for a batch to stay in the CPU cache between array operations.
_ROWS_AT_ONCE = 1 << 13


class Objective(NamedTuple):
    """The loss (log or squared), the base margin, and the quantization units for the derivatives."""

    logistic: bool
    base_margin: float
    gradient_unit: float
    hessian_unit: float

    def derivatives(
        self, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return gradients and Hessians as the real and imaginary parts of one array, so one operation sums both.

        Values are expressed in their quantization units, and are 0 for zero-weight rows.
        """
        grad_hess = np.empty(len(margins), complex)
        for start in range(0, len(margins), _ROWS_AT_ONCE):
            batch = slice(start, start + _ROWS_AT_ONCE)
            predictions = (
                np.tanh(margins[batch] * 0.5) * 0.5 + 0.5
                if self.logistic
                else margins[batch]
            )
            batch_weights = weights[batch].astype(float, copy=False)
            np.rint(
                (predictions - labels[batch])
                * batch_weights
                * (1 / self.gradient_unit),
                out=grad_hess.real[batch],
            )
            hessians = (
                ((1 - predictions) * predictions if self.logistic else 1.0)
                * batch_weights
                * (1 / self.hessian_unit)
            )
            grad_hess.imag[batch] = np.maximum(
                np.rint(hessians, out=hessians), weights[batch] > 0, out=hessians
            )
        return grad_hess

    def separated(self, sums: np.ndarray) -> np.ndarray:
        """Dequantize sums of ``derivatives`` into a real array, with gradients stacked before Hessians."""
        return np.stack([sums.real * self.gradient_unit, sums.imag * self.hessian_unit])


class TaskContext(NamedTuple):
    """The training configuration that a task needs in addition to its cells."""

    teams: Sequence[Sequence[FitSpec]]
    bins: Bins
    objective: Objective


def pack_block(examples: pa.Table, features: Sequence[str], bins: Bins) -> pa.Table:
    """Serialize a block's examples into a single row, using one byte per example for each feature bundle."""
    numeric_columns = (
        _downcast_lossless(examples[name].to_numpy())
        for name in ("label", "weight", "fold")
    )
    binned = bins.encode([examples[name].to_numpy() for name in features])
    arrays = examples["lot"].to_numpy(), *numeric_columns, *bundle_features(binned)
    packed = {name: [array.tobytes()] for name, array in zip(BLOCK_COLUMNS, arrays)}
    margins = (
        examples["margin"].to_numpy().tobytes()
        if "margin" in examples.column_names
        else None
    )
    return pa.table(
        {
            "block": examples["block"][:1],
            **packed,
            "margins": pa.array([margins], pa.binary()),
        }
    )


def bundle_features(binned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return codes of shape (bundles, rows) and the codebook that decodes them to bins of shape (features, rows).

    Bundling is greedy, fewest bins first: a feature joins the last bundle if the combinations still fit in a byte.
    """
    bundles = [np.zeros(binned.shape[1], np.uint8)]
    codebook = np.zeros(len(binned), _CODEBOOK_DTYPE)
    for feature in np.argsort(
        [np.count_nonzero(np.bincount(feature_bins)) for feature_bins in binned],
        kind="stable",
    ):
        combined = bundles[-1].astype(np.intp) * _MAX_CODES + binned[feature]
        if np.count_nonzero(np.bincount(combined)) <= _MAX_CODES:
            bundles.pop()
        else:
            combined = binned[feature]
        codebook["bundle"][feature] = len(bundles)
        bundles.append(
            (np.cumsum(np.bincount(combined) > 0) - 1).astype(np.uint8).take(combined)
        )
    for feature, bundle in enumerate(codebook["bundle"]):
        codebook["codes"][feature] = int(bundles[bundle].max()) + 1
        codebook["bins"][feature, bundles[bundle]] = binned[feature]
    return np.array(bundles), codebook


def few_combinations(stored: Mapping) -> list[bytes] | None:
    """Return the bin combination for each of a cell's codes, or None if there are too many to pre-aggregate."""
    codebook = np.frombuffer(stored["legend"], _CODEBOOK_DTYPE)
    if codebook["bundle"].any() or codebook["codes"][0] * _MIN_ROWS_PER_AGGREGATE > len(
        stored["codes"]
    ):
        return None
    return [bins.tobytes() for bins in codebook["bins"][:, : codebook["codes"][0]].T]


def joint_combinations(
    some: list[bytes] | None, others: list[bytes] | None
) -> list[bytes] | None:
    """Return the union of two ``few_combinations`` results, or None if either is missing or the union is too large."""
    return (
        merged
        if some and others and len(merged := sorted({*some, *others})) <= _MAX_CODES
        else None
    )


def histograms_from_aggregates(
    aggregates: np.ndarray,
    combinations: list[bytes],
    bins: Bins,
    snapshot: TreeSnapshot,
) -> np.ndarray:
    """Compute gradient and Hessian sums per requested node and bin from the sums per fit and bin combination."""
    nodes = snapshot.nodes
    n_combinations = len(combinations)
    binned = np.frombuffer(b"".join(combinations), np.uint8).reshape(n_combinations, -1)
    node_indices = np.arange(aggregates.shape[1])[:, None].repeat(
        n_combinations, axis=1
    )
    for _ in range(snapshot.depth):
        current_nodes = nodes[node_indices]
        feature_bins = binned[np.arange(n_combinations), current_nodes["feature"]]
        node_indices = current_nodes["left"] + np.where(
            feature_bins == 0,
            ~current_nodes["missing_left"],
            feature_bins > current_nodes["last_bin"],
        )
    node, fit, combination = (node_indices == snapshot.wanted[:, None, None]).nonzero()
    sums = np.zeros((2, len(snapshot.wanted), len(bins.feature)))
    np.add.at(
        sums,
        (slice(None), node[:, None], binned[combination] + bins.starts),
        aggregates[:, fit, combination, None],
    )
    return sums


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to uint8 if that is lossless, otherwise to float64."""
    fits_uint8 = (
        (values >= 0) & (values < _MAX_CODES) & (values == np.rint(values))
    ).all()
    return values.astype(np.uint8 if fits_uint8 else float)


class Cell:
    """A deserialized cell that tracks each row's position in the trees of the current boosting round."""

    def __init__(self, stored: Mapping, assignment: TaskContext):
        self._stored = stored
        self._bins = assignment.bins
        self._objective = assignment.objective
        self.team = stored["team"]
        self.fits = assignment.teams[stored["team"]]
        self._lots = np.frombuffer(stored["lots"], np.uint64)
        n_rows = len(self._lots)
        self.labels, self._weights, folds = (
            np.frombuffer(
                stored[name], np.uint8 if len(stored[name]) == n_rows else float
            )
            for name in ("labels", "weights", "folds")
        )
        self.is_left_out = np.array([folds == fit.left_out for fit in self.fits])
        self._codes = np.frombuffer(stored["codes"], np.uint8).reshape(-1, n_rows)
        self._legend = np.frombuffer(stored["legend"], _CODEBOOK_DTYPE)
        self._decoded = {}
        margins = float(self._objective.base_margin)
        if stored["margins"] is not None:
            margins = np.frombuffer(stored["margins"]).reshape(-1, n_rows)
        self.margins = np.broadcast_to(margins, self.is_left_out.shape)
        self._nodes = None if stored["nodes"] is None else [stored["nodes"]]
        self.begin_round()

    def histograms(self, snapshot: TreeSnapshot) -> np.ndarray:
        """Compute gradient and Hessian sums over the sampled rows, per requested node and bin.

        Bundles with no candidate split feature for the tree are skipped. Their first code gets the node's total.
        """
        self._descend(snapshot)
        (starts, code_indices, bin_indices), n_bins = self._layout, len(
            self._bins.feature
        )
        node_fits = snapshot.nodes["fit"][snapshot.wanted]
        node_ids = snapshot.nodes["node"][snapshot.wanted]
        code_sums = np.zeros((len(node_fits), starts[-1]), complex)
        round_no = int(snapshot.nodes["tree"][0])
        for fit in set(node_fits.tolist()):
            (fit_nodes,) = (node_fits == fit).nonzero()
            bundles = sorted(
                set(self._legend["bundle"][snapshot.features[fit]].tolist())
            )
            if snapshot.depth:
                rows, derivatives = self._sampled_in(fit, node_ids[fit_nodes], round_no)
                offsets = np.zeros(2 << snapshot.depth, np.intp)
                offsets[node_ids[fit_nodes]] = fit_nodes * starts[-1]
                offsets = offsets.take(
                    self._reached[fit].take(rows)
                    if len(fit_nodes) > 1
                    else node_ids[fit_nodes]
                )
                for bundle in bundles:
                    np.add.at(
                        code_sums.ravel()[starts[bundle] :],
                        offsets + self._codes[bundle].take(rows),
                        derivatives,
                    )
            else:
                derivatives = self._at_root(fit, round_no)
                for bundle in bundles:
                    np.add.at(
                        code_sums[fit_nodes[0], starts[bundle] :],
                        self._codes[bundle].astype(np.intp),
                        derivatives,
                    )
            if skipped_starts := [
                start
                for bundle, start in enumerate(starts[:-1])
                if bundle not in bundles
            ]:
                totals = code_sums[
                    fit_nodes, starts[bundles[0]] : starts[bundles[0] + 1]
                ].sum(axis=1, keepdims=True)
                code_sums[fit_nodes[:, None], skipped_starts] = totals
        sums = np.zeros(len(node_fits) * n_bins, complex)
        flat_indices = np.arange(len(node_fits))[:, None] * n_bins + bin_indices
        np.add.at(
            sums, flat_indices.ravel(), code_sums.take(code_indices, axis=1).ravel()
        )
        return self._objective.separated(sums.reshape(-1, n_bins))

    def tallies(self, combinations: list[bytes], round_no: int) -> np.ndarray:
        """Sum gradients and Hessians per fit and bin combination. The list must cover this cell's ``few_combinations``."""
        index_by_combination = {bins: index for index, bins in enumerate(combinations)}
        combination_indices = np.array(
            [index_by_combination[bins] for bins in few_combinations(self._stored)]
        ).take(self._codes[0])
        sums = np.zeros((len(self.fits), len(combinations)), complex)
        for fit, fit_sums in enumerate(sums):
            np.add.at(fit_sums, combination_indices, self._at_root(fit, round_no))
        return self._objective.separated(sums)

    def add(self, trees: TreeSnapshot) -> "Cell":
        """Finish the round by adding its trees' leaf values to the margins."""
        self._descend(trees)
        final_nodes = trees.standing
        leaf_values = np.zeros((len(self.fits), 2 << trees.depth))
        leaf_values[final_nodes["fit"], final_nodes["node"]] = final_nodes["leaf_value"]
        for level in range(trees.depth):
            leaf_values[:, 2 << level : 4 << level] += leaf_values[
                :, 1 << level : 2 << level
            ].repeat(2, axis=1)
        self.margins = np.require(self.margins, requirements="CW")
        for margins, fit_leaf_values, row_nodes in zip(
            self.margins, leaf_values, self._reached
        ):
            margins += fit_leaf_values.take(row_nodes)
        if self._nodes is not None:
            self._nodes.append(final_nodes.tobytes())
        self.begin_round()
        return self

    def stored(self) -> dict:
        nodes = None if self._nodes is None else b"".join(self._nodes)
        return {**self._stored, "margins": self.margins.tobytes(), "nodes": nodes}

    @cached_property
    def _layout(self) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Bundle offsets in the concatenated code space, and parallel index arrays mapping codes to histogram bins."""
        bundle = self._legend["bundle"]
        sizes = np.zeros(len(self._codes) + 1, np.intp)
        sizes[bundle + 1] = self._legend["codes"]
        starts, (feature, code) = sizes.cumsum(), np.nonzero(
            np.arange(_MAX_CODES) < self._legend["codes"][:, None]
        )
        bin_indices = self._bins.starts[feature] + self._legend["bins"][feature, code]
        return starts.tolist(), starts[bundle[feature]] + code, bin_indices

    def begin_round(self) -> None:
        """Reset all rows to the root nodes and clear the cached samples and derivatives."""
        self._reached, self._depth = np.ones(self.is_left_out.shape, np.uint8), 0
        self._roots, self._samples = {}, {}

    def _at_root(self, fit: int, round_no: int) -> np.ndarray:
        """Compute derivatives for all rows, with 0 for unsampled or held-out rows, and cache them for deeper levels."""
        settings = self.fits[fit].settings
        if (sample_key := (settings.seed, settings.row_sampling)) not in self._samples:
            self._samples[sample_key] = sample_rows(
                [self.fits[fit]], self._lots, round_no
            )[0]
        train_mask = self._samples[sample_key] & ~self.is_left_out[fit]
        derivatives = self._objective.derivatives(
            self.margins[fit], self.labels, self._weights * train_mask
        )
        self._roots[fit] = train_mask, derivatives
        return derivatives

    def _sampled_in(
        self, fit: int, node_ids: np.ndarray, round_no: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and derivatives of the sampled training rows in the given nodes."""
        node_mask = _isin(self._reached[fit], node_ids)
        if fit in self._roots:
            train_mask, derivatives = self._roots[fit]
            (rows,) = (node_mask & train_mask).nonzero()
            return rows, derivatives.take(rows)
        (rows,) = (node_mask & ~self.is_left_out[fit]).nonzero()
        rows = rows.compress(
            sample_rows([self.fits[fit]], self._lots.take(rows), round_no)[0]
        )
        return rows, self._objective.derivatives(
            self.margins[fit][rows], self.labels[rows], self._weights[rows]
        )

    def _descend(self, snapshot: TreeSnapshot) -> None:
        """Route every row down to the snapshot's depth. Rows that reach a leaf early continue to virtual child nodes."""
        nodes = snapshot.nodes
        self._reached = self._reached.astype(
            np.min_scalar_type((2 << snapshot.depth) - 1), copy=False
        )
        for level in range(self._depth, snapshot.depth):
            split_mask, splits = (nodes["node"] >> level == 1) & (
                nodes["feature"] != LEAF
            ), [[] for _ in self.fits]
            fields = (
                nodes[name][split_mask].tolist()
                for name in ("fit", "node", "feature", "last_bin", "missing_left")
            )
            for fit, *split in zip(*fields):
                splits[fit].append(split)
            for row_nodes, fit_splits in zip(self._reached, splits):
                row_nodes += row_nodes + self._goes_right(
                    row_nodes, fit_splits, level
                ).view(np.uint8)
        self._depth = snapshot.depth

    def _goes_right(
        self, row_nodes: np.ndarray, splits: list, level: int
    ) -> np.ndarray:
        """Return a mask of the rows that one tree's splits at this level send to a right child."""
        if len(splits) <= _NODES_TO_COMPARE:
            conditions = (
                (row_nodes == node_id, feature, last_bin, not missing_left)
                for node_id, feature, last_bin, missing_left in splits
            )
        else:
            node_ids, features, last_bins, missing_left = np.array(splits).T
            lookup = np.zeros((2 << level, 4), np.min_scalar_type(len(self._legend)))
            lookup[node_ids, :3] = np.column_stack(
                [features + 1, last_bins, 1 - missing_left]
            )
            row_features, row_last_bins, row_missing_right = (
                lookup.take(row_nodes, axis=0).T[:3].copy()
            )
            row_missing_right = not missing_left.all() and row_missing_right > 0
            conditions = (
                (row_features == feature + 1, feature, row_last_bins, row_missing_right)
                for feature in set(features.tolist())
            )
        goes_right = np.zeros(len(row_nodes), bool)
        for row_mask, feature, last_bin, missing_right in conditions:
            bins = self._bins_of(feature)
            row_mask &= (
                bins > last_bin
                if missing_right is False
                else (bins > last_bin) | (bins == 0) & missing_right
            )
            goes_right |= row_mask
        return goes_right

    def _bins_of(self, feature: int) -> np.ndarray:
        if feature not in self._decoded:
            self._decoded[feature] = self._legend["bins"][feature].take(
                self._codes[self._legend["bundle"][feature]]
            )
        return self._decoded[feature]


def _isin(row_nodes: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    if len(node_ids) > _NODES_TO_COMPARE:
        return (np.bincount(node_ids, minlength=2 * node_ids.max()) > 0).take(row_nodes)
    first_id, *remaining_ids = node_ids.tolist()
    mask = row_nodes == first_id
    for node_id in remaining_ids:
        mask |= row_nodes == node_id
    return mask
