"""Split finding from aggregated gradient and Hessian histograms, without access to individual rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from promolift.boosting.ensemble import LEAF, NODE_DTYPE

MAX_BINS = 255
NO_FOLD = -1

# During training, a node also stores its fit index, the last bin that goes left, and the index of its left child.
GROWING_NODE_DTYPE = np.dtype(
    [*NODE_DTYPE.descr, ("fit", np.int32), ("last_bin", np.uint8), ("left", np.int32)]
)

# Sentinel node ID for pruned nodes.
_CUT = 0
# A gain below this fraction of the parent's score is treated as rounding error.
_NOISE = 1e-12
# Number of candidate splits scored per batch, sized to fit in the CPU cache.
_SPLITS_PER_BATCH = 1 << 13
# SplitMix64 increment and multipliers.
_STEP = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees.

    With G and H the sums of gradients and Hessians over a node's sampled rows, the node's score is
    G^2 / (H + ``penalty``) and its leaf value is -``learning_rate`` * G / (H + ``penalty``). A split
    must gain at least ``gamma`` and leave each child an H of at least ``min_child_weight``. Rows and
    features are sampled once per tree, and those features are subsampled per node at the rate
    ``split_sampling``. Candidate thresholds divide each feature into at most ``bins`` quantile bins.

    With ``prune``, a tree is grown regardless of ``gamma`` and then pruned bottom-up, so a low-gain
    split is kept if it has a high-gain descendant. This captures features that only matter in interactions.
    """

    rounds: int = 100
    learning_rate: float = 0.3
    max_depth: int = 6
    min_child_weight: float = 1
    gamma: float = 0.0
    row_sampling: float = 1.0
    feature_sampling: float = 1.0
    seed: int = 0
    penalty: float = 1.0
    bins: int = 128
    split_sampling: float = 1.0
    prune: bool = False

    def __post_init__(self):
        if (
            self.rounds < 1
            or not 1 <= self.max_depth <= 16
            or not 2 <= self.bins <= MAX_BINS
        ):
            raise ValueError(
                f"Expected at least one round, a depth from 1 to 16 and from 2 to {MAX_BINS} bins"
            )
        rates = self.row_sampling, self.feature_sampling, self.split_sampling
        if min(*rates, self.penalty) <= 0 or max(rates) > 1:
            raise ValueError(
                "Expected sampling rates above 0 and up to 1, and a positive penalty"
            )


class FitSpec(NamedTuple):
    """A model to train on all rows except the held-out fold ``left_out``."""

    settings: BoostingParams
    left_out: int = NO_FOLD


class Bins:
    """Histogram bin layout. The bins of all features are concatenated, and each feature's bin 0 holds missing values."""

    def __init__(self, thresholds: Sequence[Sequence[float]]):
        self.edges = [np.array([-np.inf, *cut_points]) for cut_points in thresholds]
        bin_counts = [len(edges) + 1 for edges in self.edges]
        self.starts = np.cumsum([0, *bin_counts[:-1]])
        self.feature = np.repeat(np.arange(len(bin_counts)), bin_counts)
        self.upper_edge = np.concatenate([[*edges, np.inf] for edges in self.edges])

    def encode(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        codes = [
            edges.searchsorted(values, "right") * ~np.isnan(values)
            for edges, values in zip(self.edges, columns)
        ]
        return np.array(codes, np.uint8)

    def accumulate(self, histograms: np.ndarray) -> np.ndarray:
        """Convert per-bin sums, in place, to cumulative sums that reset at each feature."""
        totals = histograms[..., self.starts[-1] :].sum(axis=-1, keepdims=True)
        histograms[..., self.starts[1:]] -= totals
        return np.cumsum(histograms, axis=-1, out=histograms)


class TreeSnapshot(NamedTuple):
    """Partially grown trees. ``wanted`` holds the indices of the nodes whose histograms are needed next.

    ``features`` is a (fit, feature) mask of the features each tree may split on.
    """

    nodes: np.ndarray
    depth: int
    wanted: np.ndarray
    features: np.ndarray

    @property
    def standing(self) -> np.ndarray:
        """The nodes that remain after pruning."""
        return self.nodes[self.nodes["node"] != _CUT]


class TreeGrower:
    """Grows one boosting round's trees for several fits together, level by level.

    Uses histogram subtraction: only the child with the smaller Hessian sum is aggregated, and its
    sibling's histogram is derived from the parent's.
    """

    def __init__(self, fits: Sequence[FitSpec], bins: Bins, round_no: int):
        def param(name: str) -> np.ndarray:
            return np.array([getattr(fit.settings, name) for fit in fits], float)

        self._bins, self._round_no = bins, round_no
        self._rate = param("learning_rate")
        self._penalty = param("penalty")
        self._gamma = param("gamma")
        self._max_depth = param("max_depth")
        self._least = np.maximum(param("min_child_weight"), np.finfo(float).tiny)
        self._features = sample_features(fits, len(bins.edges), round_no)
        self._split_sampling = param("split_sampling")
        self._streams, self._least_gain = _streams(fits, round_no), np.where(
            param("prune"), 0.0, self._gamma
        )
        self._parent_sums = None
        roots = np.arange(len(fits))
        self.outline = TreeSnapshot(
            self._leaves(roots, 1, 0, np.zeros((2, len(fits)))),
            0,
            roots,
            self._features,
        )

    @property
    def is_grown(self) -> bool:
        return not len(self.outline.wanted)

    def extend(self, histograms: np.ndarray) -> None:
        """Grow one level from the per-bin gradient and Hessian sums of the ``wanted`` nodes."""
        nodes, depth, indices, _ = self.outline
        sums = self._bins.accumulate(histograms)
        n_roots = len(self._rate)
        if depth:
            indices = np.append(indices, ((indices - n_roots) ^ 1) + n_roots)
            sums = np.concatenate([sums, self._parent_sums - sums], axis=1)
        else:
            nodes = self._leaves(indices, 1, 0, sums[..., -1])
        is_splittable = (
            nodes["hessian"][indices] >= 2 * self._least[nodes["fit"][indices]]
        )
        indices = indices[is_splittable]
        sums = sums.compress(is_splittable, axis=1)

        chosen, split_bin, missing_left, gain = self._best_splits(
            sums, nodes["fit"][indices], nodes["node"][indices]
        )
        indices = indices[chosen]
        feature = self._bins.feature[split_bin]
        fit = nodes["fit"][indices]
        first_bin = self._bins.starts[feature]
        left = sums[:, chosen, split_bin] - sums[:, chosen, first_bin] * ~missing_left
        child_sums = np.stack([left, sums[:, chosen, -1] - left], axis=-1)
        child_ids = (2 * nodes["node"][indices, None] + [0, 1]).ravel()
        children = self._leaves(
            np.repeat(fit, 2), child_ids, len(nodes), child_sums.reshape(2, -1)
        )
        nodes = np.concatenate([nodes, children], dtype=GROWING_NODE_DTYPE)
        split = {
            "feature": feature,
            "threshold": self._bins.upper_edge[split_bin],
            "last_bin": split_bin - first_bin,
            "missing_left": missing_left,
            "gain": gain,
            "leaf_value": 0.0,
            "left": children["left"][::2],
        }
        for name, values in split.items():
            nodes[name][indices] = values

        can_grow = (depth + 1 < self._max_depth[fit]) & (
            child_sums[1].max(axis=1) >= 2 * self._least[fit]
        )
        self._parent_sums = sums.take(chosen[can_grow], axis=1)
        self.outline = TreeSnapshot(
            nodes,
            depth + 1,
            (split["left"] + child_sums[1].argmin(axis=1))[can_grow],
            self._features,
        )
        if self.is_grown:
            self._prune(nodes)

    def _prune(self, nodes: np.ndarray) -> None:
        """Collapse, bottom-up and in place, every split that has two leaf children and gains less than gamma.

        Rows may already be assigned to a pruned node, so it inherits the value of the leaf that replaces it.
        """
        is_low_gain = (nodes["feature"] != LEAF) & (
            nodes["gain"] < self._gamma[nodes["fit"]]
        )
        collapsed = []
        while len(indices := np.flatnonzero(is_low_gain)):
            children = nodes["left"][indices, None] + [0, 1]
            if not (
                is_prunable := (nodes["feature"][children] == LEAF).all(axis=1)
            ).any():
                break
            indices, old = indices[is_prunable], nodes[indices[is_prunable]]
            nodes[indices] = self._leaves(
                old["fit"], old["node"], 0, np.stack([old["gradient"], old["hessian"]])
            )
            nodes["left"][indices], is_low_gain[indices] = indices, False
            collapsed.append((indices, children[is_prunable]))
        for indices, children in reversed(collapsed):
            nodes["node"][children], nodes["leaf_value"][children] = (
                _CUT,
                nodes["leaf_value"][indices, None],
            )

    def _best_splits(
        self, sums: np.ndarray, fit: np.ndarray, node_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the nodes to split, each with its last left bin, missing-value direction and gain.

        Ties prefer sending missing values left, then the first feature, then the lowest threshold.
        """
        totals = sums[..., -1:]
        feature_mask = self._offered(fit, node_ids)
        missing = sums[..., self._bins.starts] * feature_mask
        batch_size = max(1, _SPLITS_PER_BATCH // sums.shape[-1])
        best_split = np.zeros(len(fit), np.intp)
        best_score = np.zeros(len(fit))
        for start in range(0, len(fit), batch_size):
            batch = slice(start, start + batch_size)
            args = (
                totals[:, batch],
                fit[batch],
                feature_mask[batch].take(self._bins.feature, axis=1),
            )
            scores = self._scores(sums[:, batch], *args)
            if missing[:, batch].any():
                scores = np.hstack(
                    [
                        scores,
                        self._scores(
                            sums[:, batch] - missing[:, batch, self._bins.feature],
                            *args,
                        ),
                    ]
                )
            best_split[batch], best_score[batch] = scores.argmax(axis=1), scores.max(
                axis=1
            )
        parent_score = totals[0, :, 0] ** 2 / (totals[1, :, 0] + self._penalty[fit])
        gain = best_score - parent_score
        chosen = np.flatnonzero(
            (gain > _NOISE * parent_score) & (gain >= self._least_gain[fit])
        )
        missing_side, split_bin = np.divmod(best_split[chosen], sums.shape[-1])
        return chosen, split_bin, missing_side == 0, gain[chosen]

    def _offered(self, fit: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return a (node, feature) mask of the features each node may split on."""
        allowed = self._features[fit]
        count = len(self._bins.edges)
        if (self._split_sampling == 1).all():
            return allowed
        draws = _hash_to_uniform(
            (node_ids[:, None] * count + np.arange(count)).astype(np.uint64)
            + self._streams[fit, None]
        )
        ranks = np.where(allowed, draws, 1).argsort(axis=1).argsort(axis=1)
        return (
            ranks
            < _sample_size(self._split_sampling[fit], allowed.sum(axis=1))[:, None]
        )

    def _scores(
        self, left: np.ndarray, totals: np.ndarray, fit: np.ndarray, allowed: np.ndarray
    ) -> np.ndarray:
        """Return the sum of the child scores for each candidate split, or 0 if the split is not allowed."""
        right = totals - left
        penalty = self._penalty[fit, None]
        scores = np.square(left[0]) / (left[1] + penalty)
        scores += np.square(right[0]) / (right[1] + penalty)
        scores *= (np.minimum(left[1], right[1]) >= self._least[fit, None]) & allowed
        return scores

    def _leaves(
        self,
        fit: np.ndarray,
        node_ids: np.ndarray | int,
        start_index: int,
        sums: np.ndarray,
    ) -> np.ndarray:
        leaves = np.zeros(len(fit), GROWING_NODE_DTYPE)
        leaves["fit"], leaves["tree"], leaves["node"] = fit, self._round_no, node_ids
        leaves["feature"], leaves["last_bin"], leaves["missing_left"] = (
            LEAF,
            MAX_BINS,
            True,
        )
        leaves["left"] = np.arange(start_index, start_index + len(fit))
        leaves["gradient"], leaves["hessian"] = sums
        leaves["leaf_value"] = (
            -self._rate[fit] * sums[0] / (sums[1] + self._penalty[fit])
        )
        return leaves


def sample_features(
    fits: Sequence[FitSpec], n_features: int, round_no: int
) -> np.ndarray:
    """Return a (fit, feature) mask of the features sampled for this round's trees."""
    seeds = {fit.settings.seed for fit in fits}
    ranks = {
        seed: np.random.default_rng([seed % 2**64, round_no]).permutation(n_features)
        for seed in seeds
    }
    return np.array(
        [
            ranks[params.seed] < _sample_size(params.feature_sampling, n_features)
            for params, _ in fits
        ]
    )


def sample_rows(
    fits: Sequence[FitSpec], row_hashes: np.ndarray, round_no: int
) -> np.ndarray:
    """Return a (fit, row) mask of this round's sampled rows, determined by the seed, round and row key hash."""
    rates = (params.row_sampling for params, _ in fits)
    all_rows = np.ones(len(row_hashes), bool)
    rates_and_salts = zip(rates, _streams(fits, round_no))
    return np.array(
        [
            _is_sampled(row_hashes + salt, rate) if rate < 1 else all_rows
            for rate, salt in rates_and_salts
        ]
    )


def _sample_size(rate: np.ndarray | float, count: np.ndarray | int) -> np.ndarray:
    return np.maximum(1, np.floor(rate * count + 1e-9))


def _streams(fits: Sequence[FitSpec], round_no: int) -> np.ndarray:
    return np.array(
        [((params.seed << 32) + round_no) * _STEP % 2**64 for params, _ in fits],
        np.uint64,
    )


def _hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """Hash each 64-bit key to a uniform value in [0, 1)."""
    return (_mix_bits(keys) >> 11).view(np.int64) * 2.0**-53


def _is_sampled(keys: np.ndarray, rate: float) -> np.ndarray:
    """Evaluate ``_hash_to_uniform(keys) < rate`` as an integer comparison. Requires ``rate < 1``."""
    return _mix_bits(keys) < np.uint64(math.ceil(rate * 2**53) << 11)


def _mix_bits(keys: np.ndarray) -> np.ndarray:
    mixed = keys >> 30
    mixed ^= keys
    mixed *= np.uint64(_MIXERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(_MIXERS[1])
    return mixed
