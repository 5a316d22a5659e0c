"""Grow a depth-2 tree in a single pass over the data by speculating on its root split.

Each pass also aggregates the next round's root histogram, which lacks only the update from the current
tree. One tree changes the gradients little, so this estimate usually predicts the right split, and the
next pass aggregates that split's child histogram along with the exact root histogram. Trees are built
from exact histograms only, so a misprediction just costs an extra pass.
"""

from collections.abc import Callable, Sequence

import numpy as np

from promolift.boosting.ensemble import LEAF
from promolift.boosting.growth import Bins, FitSpec, TreeSnapshot, TreeGrower

DEPTH = 2

# Runs one pass over the data and returns the histogram of each snapshot's ``wanted`` node.
HistogramFn = Callable[[Sequence[TreeSnapshot]], Sequence[np.ndarray]]


class LookaheadGrower:
    """Grows one tree of ``DEPTH`` levels per boosting round for a single fit."""

    def __init__(self, fit: FitSpec, bins: Bins):
        self._fits = [fit]
        self._bins = bins
        self._guesses = []

    def grow(
        self, grower: TreeGrower, round_no: int, histogram_fn: HistogramFn
    ) -> None:
        next_grower = TreeGrower(self._fits, self._bins, round_no + 1)
        features = grower.outline.features | next_grower.outline.features
        snapshots = (
            snapshot._replace(features=features)
            for snapshot in (grower.outline, *self._guesses)
        )
        next_root, root, *speculative = histogram_fn([next_grower.outline, *snapshots])

        grower.extend(root.copy())
        hessians = {0: root[1]}
        if not grower.is_grown:
            is_hit = any(
                self._wants_same_rows(grower.outline, predicted, root)
                for predicted in self._guesses
            )
            (child,) = (
                speculative
                if is_hit
                else histogram_fn([grower.outline._replace(features=features)])
            )
            (child_index,) = grower.outline.wanted
            hessians = {child_index: child[1], 3 - child_index: root[1] - child[1]}
            grower.extend(child.copy())

        # To first order, a row's gradient changes by its Hessian times the tree's output.
        next_root[0] += sum(
            hessian * self._steps(grower.outline.nodes, index)
            for index, hessian in hessians.items()
        )
        next_grower.extend(next_root)
        self._guesses = [] if next_grower.is_grown else [next_grower.outline]

    def _wants_same_rows(
        self, actual: TreeSnapshot, predicted: TreeSnapshot, root_histogram: np.ndarray
    ) -> bool:
        actual_root = actual.nodes[0]
        predicted_root = predicted.nodes[0]
        has_missing = (
            root_histogram[1, 0, self._bins.starts[actual_root["feature"]]] > 0
        )
        fields = (
            ("feature", "last_bin", "missing_left")
            if has_missing
            else ("feature", "last_bin")
        )
        return actual.wanted[0] == predicted.wanted[0] and all(
            actual_root[f] == predicted_root[f] for f in fields
        )

    def _steps(self, nodes: np.ndarray, index: int) -> np.ndarray | float:
        """Approximate the tree's output per bin for the rows in a leaf, or in a node with two leaf children."""
        node = nodes[index]
        if node["feature"] == LEAF:
            return node["leaf_value"]
        leaves = nodes[node["left"] : node["left"] + 2]
        start = self._bins.starts[node["feature"]]
        goes_left = np.arange(len(self._bins.feature)) <= start + node["last_bin"]
        goes_left[start] = node["missing_left"]
        mean = np.average(leaves["leaf_value"], weights=leaves["hessian"])
        return np.where(
            self._bins.feature == node["feature"],
            np.where(goes_left, *leaves["leaf_value"]),
            mean,
        )
