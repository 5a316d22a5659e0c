"""Exact SHAP values for tree ensemble predictions (Lundberg et al., 2020).

The value of a feature coalition is the expected margin when splits on those features follow the row and
all other splits take the Hessian-weighted average of their children. Each leaf contributes a product with
one factor per feature on its path: 1 or 0 if the feature is in the coalition, and its cover fraction
(share of the Hessian) otherwise. The Shapley value of such a product game is the integral of a polynomial
(Owen, 1972), which Gauss-Legendre quadrature evaluates exactly with a few points. No subsets are
enumerated, and rows are explained within their partitions. Pairwise interactions work the same way, with
two factors omitted from the product.

A leaf's terms depend on a row only through which path conditions the row satisfies. Unless the trees are
deep, the terms for all such patterns are precomputed in a lookup table.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, inline, lit

from promolift.boosting.ensemble import LEAF, Ensemble

_MAX_TABLE_ENTRIES = 1 << 21


def explain(model: Ensemble, rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``feature``, with its ``feature_value`` and SHAP ``contribution``.

    An input row's contributions sum to its ``margin`` minus the model's ``base_value``.
    """
    entries = arrays_zip(
        lit(list(model.features)).alias("feature"),
        array(*(col(name).cast("double") for name in model.features)).alias(
            "feature_value"
        ),
        col("_contributions").alias("contribution"),
    )
    scored_df = rows.withColumns(
        {"_contributions": shap_values(model), "_margin": model.margin()}
    )
    base_col = lit(base_value(model)).alias("base_value")
    return scored_df.select(
        *rows.columns, inline(entries), base_col, col("_margin").alias("margin")
    )


def base_value(model: Ensemble) -> float:
    """Return the expected margin when no feature is known."""
    return float(
        _cover_fractions(model)[model.paths].prod(axis=1)
        @ model.summands[model.is_leaf]
    )


def shap_values(model: Ensemble) -> Column:
    """Return an array column with the SHAP value of each model feature."""
    games = _LeafGames(model)
    return model.per_row(
        lambda values: games.singles(games.follows(values)), model.paths.size
    )


def feature_pairs(model: Ensemble) -> list[tuple[str, str]]:
    """Return all unordered feature pairs, including self-pairs, in the order of ``shap_interaction_values``."""
    return list(itertools.combinations_with_replacement(model.features, 2))


def shap_interaction_values(model: Ensemble) -> Column:
    """Return an array column with one effect per ``feature_pairs`` entry, summing to the margin minus the base value.

    Two distinct features get their Shapley interaction index: their joint effect beyond their individual
    effects. A self-pair gets the main effect: the feature's SHAP value minus half of each of its interactions.
    """
    games, (first, second) = _LeafGames(model), np.triu_indices(len(model.features))

    def compute_effects(values: np.ndarray) -> np.ndarray:
        path_mask = games.follows(values)
        effects = games.pairs(path_mask)
        effects[np.diag_indices(len(effects))] = (
            games.singles(path_mask) - effects.sum(axis=1) / 2
        )
        return effects[first, second]

    return model.per_row(compute_effects, model.paths.size + len(model.features) ** 2)


class _LeafGames:
    """The product games of all leaves. Array axes are (path step, leaf, row)."""

    def __init__(self, model: Ensemble):
        paths, depth = model.paths, model.paths.shape[1]
        feature = np.where(
            model.nodes["node"] == 1, LEAF, model.nodes["feature"][model.parents]
        )[paths]
        # Path steps that split on the same feature are merged into one factor, stored at the first such step.
        first_step = (feature[:, :, None] == feature[:, None, :]).argmax(axis=1)
        self._model = model
        self._holds = first_step == np.arange(depth)[:, None, None]
        self._feature = np.where(first_step == np.arange(depth), feature, LEAF).T
        self._if_unknown = np.where(
            self._holds, _cover_fractions(model)[paths], 1.0
        ).prod(axis=2, keepdims=True)
        self._worth = model.summands[model.is_leaf, None]
        self._terms_of = [
            np.flatnonzero(self._feature.ravel() == index)
            for index in range(len(model.features))
        ]
        self._points = np.polynomial.legendre.leggauss(math.ceil(depth / 2))
        self._tables = {} if paths.size * depth << depth <= _MAX_TABLE_ENTRIES else None

    def follows(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the path conditions that each row satisfies."""
        return self._model.admits(values).take(self._model.paths.T, axis=0)

    def singles(self, path_mask: np.ndarray) -> np.ndarray:
        """Return SHAP values with shape (feature, row)."""
        terms = self._terms(_LeafGames._single_terms, path_mask).reshape(
            -1, path_mask.shape[-1]
        )
        return np.array(
            [
                np.ones(len(indices)) @ terms.take(indices, axis=0)
                for indices in self._terms_of
            ]
        )

    def pairs(self, path_mask: np.ndarray) -> np.ndarray:
        """Return Shapley interaction indices with shape (feature, feature, row) and a zero diagonal."""
        sums = np.zeros((len(self._terms_of), len(self._terms_of), path_mask.shape[-1]))
        if not self._meetings:
            return sums
        for (step_a, step_b, leaves, starts), terms in zip(
            self._meetings, self._terms(_LeafGames._pair_terms, path_mask)
        ):
            pair = (
                self._feature[step_a, leaves[starts]],
                self._feature[step_b, leaves[starts]],
            )
            sums[pair] += np.add.reduceat(terms.take(leaves, axis=0), starts)
        return sums + sums.swapaxes(0, 1)

    def _terms(
        self,
        term_fn: Callable[["_LeafGames", np.ndarray], np.ndarray],
        path_mask: np.ndarray,
    ) -> np.ndarray:
        """Apply ``term_fn`` to the factor deltas, using a cached lookup table if it fits the size limit."""
        if self._tables is None:
            return term_fn(self, self._rises(path_mask))
        depth, n_leaves, _ = path_mask.shape
        if term_fn not in self._tables:
            patterns = np.arange(1 << depth) >> np.arange(depth)[:, None, None] & 1 == 1
            self._tables[term_fn] = term_fn(self, self._rises(patterns)).reshape(
                -1, n_leaves << depth
            )
        pattern = sum(
            taken.astype(np.uint16) << step for step, taken in enumerate(path_mask)
        )
        return self._tables[term_fn].take(
            pattern + (np.arange(n_leaves)[:, None] << depth), axis=1
        )

    def _rises(self, path_mask: np.ndarray) -> np.ndarray:
        """Return the change in each factor when its feature joins the coalition."""
        return (path_mask.swapaxes(0, 1) | ~self._holds[..., None]).all(
            axis=2
        ) - self._if_unknown

    def _single_terms(self, deltas: np.ndarray) -> np.ndarray:
        return deltas * sum(
            product / factors for product, factors in self._samples(deltas)
        )

    def _pair_terms(self, deltas: np.ndarray) -> np.ndarray:
        steps_a, steps_b = np.array([step_pair[:2] for step_pair in self._meetings]).T
        samples = (
            (product, deltas / factors) for product, factors in self._samples(deltas)
        )
        return sum(
            product * ratios[steps_a] * ratios[steps_b] for product, ratios in samples
        )

    @cached_property
    def _meetings(self) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each pair of steps, the leaves with a factor at both, grouped by feature pair, and the group offsets."""
        step_pairs = []
        for (step_a, features_a), (step_b, features_b) in itertools.combinations(
            enumerate(self._feature), 2
        ):
            if len(
                leaves := np.flatnonzero((features_a != LEAF) & (features_b != LEAF))
            ):
                pair_key = (
                    features_a.astype(np.int64) * len(self._terms_of) + features_b
                )
                leaves = leaves[pair_key[leaves].argsort(kind="stable")]
                step_pairs.append(
                    (
                        step_a,
                        step_b,
                        leaves,
                        np.unique(pair_key[leaves], return_index=True)[1],
                    )
                )
        return step_pairs

    def _samples(self, deltas: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's weighted product and its individual factors at each quadrature point."""
        for point, weight in zip(*self._points):
            factors = self._if_unknown + (point + 1) / 2 * deltas
            yield weight / 2 * self._worth * factors.prod(axis=0), factors


def _cover_fractions(model: Ensemble) -> np.ndarray:
    """Return each node's fraction of its parent's Hessian, or 1 for a root."""
    hessian = model.nodes["hessian"]
    return np.divide(
        hessian,
        hessian[model.parents],
        out=np.ones(len(hessian)),
        where=model.nodes["node"] > 1,
    )
