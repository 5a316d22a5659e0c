"""Test the output rows, invariants and holdout quality of queries that fit models, sample or use sketches."""

import math

import numpy as np
import pandas as pd
import pytest

from promolift.queries.catalogue import discover_queries
from promolift.queries.statements import has_statement
from promolift.schemas import BASELINE_COLUMN, CHANNELS, ALL_FEATURES, MEASURE_COLUMNS
from tests.support import get_data_dir, pairwise_auc, run_reference_query

QUERIES = {
    name: query for name, query in discover_queries().items() if not has_statement(name)
}
RUN_KEY = ["person", "run"]
RECEIPT_KEY = ["person", "offer", "received_hour"]


@pytest.fixture(scope="module")
def folder(request):
    return get_data_dir(request.config.getoption("scale"))


@pytest.fixture(scope="module")
def run(request, spark, pool, folder):
    """Return a function that fetches a query result by name. Queries matching selected test names start eagerly."""
    futures = {}

    def submit(name):
        if name not in futures:
            futures[name] = pool.submit(lambda: QUERIES[name](spark, folder).toPandas())
        return futures[name]

    selected = [
        item.name.removeprefix("test_")
        for item in request.session.items
        if item.module is request.module
    ]
    for name in sorted(
        set(selected) & set(QUERIES), key=lambda name: ("boosted" not in name, name)
    ):
        submit(name)
    return lambda name: submit(name).result()


@pytest.fixture
def result(request, run):
    return run(request.node.name.removeprefix("test_"))


def get_quality_threshold(n_rows, thresholds):
    """Return the strictest quality threshold whose minimum row count is met, or -inf if none applies."""
    return max(
        (threshold for min_rows, threshold in thresholds.items() if n_rows >= min_rows),
        default=-math.inf,
    )


def assert_random_share(flags, fraction):
    assert abs(flags.sum() - fraction * len(flags)) <= 5 * math.sqrt(
        len(flags) * fraction * (1 - fraction)
    )


def join_expected(result, expected, on):
    """Join the result to the expected rows, asserting a one-to-one match."""
    joined = result.merge(expected, on=on, suffixes=("", "_expected"), validate="1:1")
    assert len(joined) == len(result) == len(expected)
    return joined


def build_design_matrix(pdf, features=ALL_FEATURES):
    return np.column_stack([np.ones(len(pdf)), pdf[list(features)].to_numpy(float)])


def chance(pdf, weights, features=ALL_FEATURES):
    return 1 / (1 + np.exp(-build_design_matrix(pdf, features) @ weights))


def penalised_loss(pdf, weights):
    margins = build_design_matrix(pdf) @ weights
    return (np.logaddexp(0, margins) - pdf.binary_lift * margins).sum() + (
        weights[1:] ** 2
    ).sum() / 2


def fit_newton_weights(pdf, label="binary_lift", features=ALL_FEATURES):
    """Return the weights that minimise ``penalised_loss``, using Newton's method."""
    x = build_design_matrix(pdf, features)
    weights = np.zeros(1 + len(features))
    penalty = np.diag([0.0] + [1.0] * len(features))
    for _ in range(30):
        p = chance(pdf, weights, features)
        gradient = x.T @ (p - pdf[label].to_numpy(float)) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, gradient)
    return weights


def validate_holdout(result, expected, label, test_fraction, key=RUN_KEY):
    joined = join_expected(result, expected, [*key, label])
    assert_random_share(joined.is_test, test_fraction)
    assert (
        joined.probability.between(0, 1).all()
        and (joined.predicted == (joined.probability > 0.5)).all()
    )
    holdout = joined[joined.is_test]
    assert list(joined.test_accuracy.unique()) == pytest.approx(
        [(holdout.predicted == holdout[label]).mean()]
    )
    return joined, holdout


def test_compare_classifiers(result, run):
    metrics = result.set_index("model_name")
    holdout = run("train_logistic_classifier").query("is_test")
    assert set(metrics.tp + metrics.fn) == {holdout.binary_lift.sum()} and set(
        metrics.tn + metrics.fp
    ) == {(~holdout.binary_lift).sum()}
    assert metrics.accuracy["logistic"] == pytest.approx(holdout.test_accuracy.iloc[0])
    assert metrics.roc_auc["logistic"] == pytest.approx(
        pairwise_auc(holdout.binary_lift, holdout.probability)
    )
    assert metrics.roc_auc["majority"] == 0.5
    for name in ("boosted", "logistic"):
        assert (
            get_quality_threshold(len(holdout), {400: 0.6})
            <= metrics.roc_auc[name]
            <= 0.9
        )
        assert metrics.accuracy[name] > get_quality_threshold(
            len(holdout), {4_000: metrics.accuracy["majority"]}
        )


def test_boosted_feature_importance(result):
    assert set(result.feature) == set(
        ALL_FEATURES
    ) and result.importance.sum() == pytest.approx(1)
    assert BASELINE_COLUMN in set(result.query("feature_rank <= 3").feature)


def compute_margins_by_round(nodes, pdf):
    """Return the cumulative log-odds from a table of tree nodes, indexed by round and row."""
    tree_outputs = []
    for _, tree in nodes.sort_values("node").groupby("tree"):
        node_ids = np.ones(len(pdf), int)
        for split in tree.dropna(subset="feature").itertuples():
            child_ids = 2 * split.node + (
                pdf[split.feature].to_numpy() >= split.threshold
            )
            node_ids = np.where(node_ids == split.node, child_ids, node_ids)
        tree_outputs.append(
            tree.leaf_value.to_numpy()[tree.node.searchsorted(node_ids)]
        )
    return np.cumsum(tree_outputs, axis=0)


def test_feature_interactions(result):
    assert sorted(result.feature[result.other_feature.isna()]) == sorted(ALL_FEATURES)
    assert (
        len(result)
        == len(result.drop_duplicates(["feature", "other_feature"]))
        == math.comb(len(ALL_FEATURES) + 1, 2)
    )
    assert result.sort_values("effect_rank").strength.is_monotonic_decreasing
    assert (
        result.share.sum() == pytest.approx(1) and 0 < result.dropna().share.sum() < 1
    )


def test_best_offers_per_member(result, run):
    scores = run("score_member_offers").query("not is_draft")
    scores = scores.sort_values(["probability", "offer"], ascending=[False, True])
    top_offers = scores.assign(
        offer_rank=scores.groupby("person").cumcount() + 1
    ).query("offer_rank <= 3")
    joined = join_expected(result, top_offers, ["person", "offer_rank", "offer"])
    assert np.abs(joined.probability - joined.probability_expected).max() < 1e-12


def test_tailor_offer_terms(result, run, folder):
    joined = join_expected(
        result,
        run("best_offers_per_member").query("offer_rank == 1"),
        ["person", "offer"],
    )
    assert np.abs(joined.base_probability - joined.probability_expected).max() < 1e-12
    assert (result.probability >= result.base_probability).all()
    assert set(result.duration) <= set(
        run_reference_query(folder, "encode_offers").duration
    )
    assert (
        result.query("probability > base_probability")[list(CHANNELS)].any(axis=1).all()
    )


def test_adapt_to_new_market(result, run):
    join_expected(
        result, run("new_market_validation"), [*RUN_KEY, "offer", "binary_lift"]
    )
    holdout = result[result.is_test]
    is_test_by_person = result.groupby("person").is_test
    assert (is_test_by_person.nunique() == 1).all()
    assert_random_share(is_test_by_person.first(), 0.2)
    for prefix in ("home_", ""):
        probabilities = holdout[f"{prefix}probability"]
        loss = -np.log(
            np.where(holdout.binary_lift, probabilities, 1 - probabilities)
        ).mean()
        assert list(result[f"{prefix}test_loss"].unique()) == pytest.approx([loss])
    (added_trees,) = result.added_trees.unique()
    assert (added_trees == 0) == (result.probability == result.home_probability).all()


def test_approx_impact_quantiles(result, folder):
    impact = run_reference_query(folder, "offer_impact")
    assert set(result.measure) == set(MEASURE_COLUMNS)
    for row in result.itertuples():
        values = np.sort(impact[row.measure][np.isfinite(impact[row.measure])])
        assert row.n == len(values) and row.fence_high == pytest.approx(
            row.q3 + 1.5 * (row.q3 - row.q1)
        )
        for p, estimate in zip(
            (0.25, 0.5, 0.75, 0.98), (row.q1, row.q2, row.q3, row.p98)
        ):
            min_rank, max_rank = np.clip(
                [
                    math.floor((p - 0.001) * row.n - 1),
                    math.ceil((p + 0.001) * row.n + 1),
                ],
                1,
                row.n,
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_offer_reach(result, folder):
    events = (
        run_reference_query(folder, "offer_events")
        .eval("day = time // 24")
        .sort_values("day")
    )
    events["is_first"] = ~events.duplicated(["offer", "event", "person"])
    by_day = events.groupby(["offer", "event", "day"], as_index=False)
    daily_counts = by_day.agg(event_count=("day", "size"), new=("is_first", "sum"))
    daily_counts["reach"] = daily_counts.groupby(["offer", "event"]).new.cumsum()
    joined = join_expected(
        result, daily_counts, ["offer", "event", "day", "event_count"]
    )
    assert (
        np.abs(joined.reach - joined.reach_expected)
        <= np.maximum(2, 0.05 * joined.reach_expected)
    ).all()


def test_lift_confidence_intervals(result, folder):
    by_offer = (
        run_reference_query(folder, "cap_impact_outliers")
        .dropna(subset="lift")
        .groupby("offer")
    )
    assert len(result) == len(by_offer)
    for row in result.itertuples():
        runs = by_offer.get_group(row.offer)
        assert (row.runs, row.persons) == (len(runs), runs.person.nunique())
        assert row.mean_lift == pytest.approx(runs.lift.mean())
        if row.persons >= 100:
            std_error = (
                math.sqrt(
                    ((runs.lift - row.mean_lift).groupby(runs.person).sum() ** 2).sum()
                )
                / row.runs
            )
            expected = (
                row.mean_lift - 1.96 * std_error,
                row.mean_lift + 1.96 * std_error,
            )
            assert (row.ci_low, row.ci_high) == pytest.approx(
                expected, abs=0.5 * std_error
            )
        elif row.persons >= 2:
            assert (
                runs.lift.min() - 1e-9
                <= row.ci_low
                <= row.ci_high
                <= runs.lift.max() + 1e-9
            )
