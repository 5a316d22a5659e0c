"""Boosted trees equal those of an exhaustive search, however their rows are laid out and wherever a fit stops."""

import functools
import itertools
import math
import pickle
import uuid
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import RDD
from pyspark.sql.functions import avg, col, expr, lit, signum, xxhash64

from promolift.boosting import cells, curve, pairs, shapley, sketch, training
from promolift.boosting.growth import (
    Bins,
    BoostingParams,
    FitSpec,
    TreeGrower,
    sample_features,
    sample_rows,
)
from promolift.boosting.training import Execution, boost
from promolift.models import classifiers
from promolift.models.learners import (
    BoostedClassifier,
    BoostedRegressor,
    ForestRegressor,
    LogisticClassifier,
    with_prediction,
)
from promolift.models.task import TrainingTask
from promolift.sources.folders import HadoopDirectory
from promolift.sources.saved import ModelStore
from promolift.sources.scratch import (
    CheckpointedState,
    checkpoint,
    materialize,
    get_shared_dir,
)
from tests.support import (
    assert_rows_equal,
    pairwise_auc,
    get_query_plan,
    fail_after_next_write,
)

TASK = TrainingTask("label", ["smooth", "coarse", "gappy", "flag", "constant"], ["id"])
SMALL_LEARNER = BoostedClassifier(
    rounds=4, max_depth=4, learning_rate=0.5, min_child_weight=2, gamma=0.3, bins=255
)
BLOCKED_EXECUTION = Execution(rows_per_block=200)


@pytest.fixture(scope="module")
def rows(spark):
    draw, count = np.random.default_rng(11), 600
    data = pd.DataFrame(
        {"id": range(count), "flag": draw.integers(0, 2, count), "constant": 7.0}
    )
    data["smooth"], data["coarse"] = draw.normal(size=count).round(1), draw.integers(
        0, 6, count
    )
    data["gappy"] = np.where(
        draw.random(count) < 0.3, np.nan, draw.integers(0, 20, count)
    )
    data["amount"] = 900 + 50 * (
        data.smooth.abs() * data.flag - (data.gappy < 8) + data.coarse / 3 - 1
    )
    data["amount"] += draw.normal(0, 30, count)
    data = data.assign(label=data.amount > 900, weight=draw.uniform(0.2, 3, count))
    return materialize(
        spark.createDataFrame(data).withColumn("lot", xxhash64("id")), "examples"
    )


@pytest.fixture(scope="module")
def model(rows):
    return SMALL_LEARNER.fit(rows, TASK)


def fit_brute_force_trees(data, task, learner):
    """Try every threshold and both sides for gaps, on the rows themselves. Gives all nodes and the last margins."""
    x = data[list(task.features)].to_numpy(float)
    y = data[task.label].to_numpy(float)
    weights = data[task.weight].to_numpy() if task.weight else np.ones(len(y))
    margins = np.full(
        len(y), 0.0 if learner.logistic else np.average(y, weights=weights)
    )
    nodes = []

    def score(inside):
        return g[inside].sum() ** 2 / (h[inside].sum() + 1)

    def splits(inside):
        for values in x.T[offered]:
            for threshold, gaps_left in itertools.product(
                np.unique(values[~np.isnan(values)]), (True, False)
            ):
                left = inside & np.where(
                    np.isnan(values), gaps_left, values < threshold
                )
                if (
                    min(h[left].sum(), h[inside & ~left].sum())
                    >= learner.min_child_weight
                ):
                    yield score(left) + score(inside & ~left) - score(
                        inside
                    ), gaps_left, left

    def best_split(node, inside):
        options = splits(inside) if node < 2 ** learner.max_depth else []
        gain, _, left = max(
            options,
            key=lambda split: (float(f"{split[0]:.9g}"), split[1]),
            default=(0, None, None),
        )
        if 0 < gain < learner.gamma and learner.prune:
            return (
                best_split(2 * node, left)[0]
                or best_split(2 * node + 1, inside & ~left)[0],
                gain,
                left,
            )
        return gain > 0 and gain >= learner.gamma, gain, left

    def grow(node, inside):
        is_split, gain, left = best_split(node, inside)
        value = (
            0.0
            if is_split
            else -learner.learning_rate * g[inside].sum() / (h[inside].sum() + 1)
        )
        nodes.append(
            (tree, node, g[inside].sum(), h[inside].sum(), gain * is_split, value)
        )
        margins[inside] += value
        if is_split:
            grow(2 * node, left)
            grow(2 * node + 1, inside & ~left)

    for tree in range(1, learner.rounds + 1):
        counted = (
            weights
            * sample_rows(
                [FitSpec(learner)], data.lot.to_numpy().view(np.uint64), tree
            )[0]
        )
        offered = sample_features([FitSpec(learner)], x.shape[1], tree)[0]
        p = 1 / (1 + np.exp(-margins)) if learner.logistic else margins
        g, h = counted * (p - y), counted * (p * (1 - p) if learner.logistic else 1)
        grow(1, np.ones(len(y), bool))
    return np.array(sorted(nodes)), margins


@pytest.mark.parametrize(
    ("learner", "task"),
    [
        (SMALL_LEARNER, TASK),
        (replace(SMALL_LEARNER, gamma=6.0, prune=True), TASK),
        (
            replace(SMALL_LEARNER, gamma=2.0, row_sampling=1.0, feature_sampling=0.4),
            replace(TASK, weight="weight"),
        ),
        (
            BoostedRegressor(rounds=3, max_depth=3, min_child_weight=5, gamma=900),
            replace(TASK, label="amount"),
        ),
    ],
)
def test_trees_and_margins_equal_those_of_an_exhaustive_search(rows, learner, task):
    model = learner.fit(rows, task)
    data = rows.withColumn("margin", model.margin()).toPandas()
    nodes, margins = fit_brute_force_trees(data, task, learner)
    found = np.array(
        model.nodes[
            ["tree", "node", "gradient", "hessian", "gain", "leaf_value"]
        ].tolist()
    )
    assert len(nodes) > 5 * learner.rounds
    np.testing.assert_allclose(
        found, nodes, rtol=1e-4, atol=1e-5 if learner.logistic else 0.02
    )
    np.testing.assert_allclose(data.margin, margins, rtol=1e-6, atol=1e-6)


def test_pruning_keeps_a_weak_split_above_strong_ones_and_cuts_those_below(rows):
    either = rows.withColumn(
        "label", expr("((flag = 1) != (coarse < 3)) != (id % 11 = 0)")
    )
    greedy = replace(SMALL_LEARNER, rounds=2, gamma=20.0, feature_sampling=1.0)
    task = replace(TASK, features=["flag", "coarse"])
    fits = [FitSpec(greedy), FitSpec(replace(greedy, prune=True))]
    stumps, pruned = boost(either, task, fits, True).ensembles()
    assert stumps.is_leaf.all() and 0 < pruned.nodes["gain"][0] < 20
    assert either.where((pruned.margin() > 0) != col("label")).count() == 55
    above_two_leaves = (
        np.bincount(pruned.parents[pruned.is_leaf], minlength=len(pruned.nodes)) == 2
    )
    assert pruned.nodes["gain"][above_two_leaves].min() >= 20
    assert (
        boost(either, task, fits, True, BLOCKED_EXECUTION).ensembles()[1].nodes.tolist()
        == pruned.nodes.tolist()
    )


def test_each_tree_samples_its_own_rows_and_features():
    fits = [FitSpec(BoostedClassifier())]
    lots = np.arange(20_000, dtype=np.uint64)
    first, second = (sample_rows(fits, lots, tree)[0] for tree in (1, 2))
    assert (first.mean(), second.mean(), (first & second).mean()) == pytest.approx(
        (0.8, 0.8, 0.64), abs=0.015
    )
    offered = np.vstack([sample_features(fits, 15, tree) for tree in range(1, 501)])
    assert set(offered.sum(axis=1)) == {12} and offered.mean(axis=0) == pytest.approx(
        0.8, abs=0.08
    )


def test_many_blocks_and_many_fits_give_the_same_trees_as_one(rows, model):
    fits = [
        FitSpec(replace(SMALL_LEARNER, max_depth=depth, seed=seed))
        for depth in (1, 2, 4)
        for seed in (1, 2, SMALL_LEARNER.seed)
    ]
    whole = boost(rows, TASK, fits, logistic=True).ensembles()
    in_blocks = boost(
        rows.repartition(5), TASK, fits, logistic=True, execution=BLOCKED_EXECUTION
    ).ensembles()
    assert [each.nodes.tolist() for each in whole] == [
        each.nodes.tolist() for each in in_blocks
    ]
    assert whole[-1].nodes.tolist() == model.nodes.tolist() != whole[-2].nodes.tolist()


@pytest.mark.parametrize("label", ["label", "amount"])
def test_few_combinations_of_features_take_one_job_per_round_and_give_the_same_trees(
    rows, label
):
    table = rows.withColumns(
        {
            "gappy": signum(col("gappy") - 7.5),
            "coarse": expr("IF(id = 5, 9, coarse % 2)"),
        }
    )
    task = replace(
        TASK, label=label, features=["coarse", "gappy", "flag"], weight="weight"
    )
    fits = [
        FitSpec(
            replace(SMALL_LEARNER, rounds=5, seed=place, prune=place == 1), place % 3
        )
        for place in range(9)
    ]
    grown = functools.partial(
        boost, table.withColumn("fold", col("id") % 3), task, fits, label == "label"
    )
    with patch.object(training, "_summed", wraps=training._summed) as jobs:
        in_blocks = grown(Execution(rows_per_block=100), "fold").ensembles()
    whole = grown(Execution(), "fold").ensembles()
    assert jobs.call_count == 5 and whole[0].paths.shape[1] > 2
    assert [each.nodes.tolist() for each in in_blocks] == [
        each.nodes.tolist() for each in whole
    ]


def test_features_with_few_combinations_share_a_byte_and_keep_their_bins():
    draw = np.random.default_rng(3)
    kind = draw.integers(0, 40, 5_000)
    binned = np.array(
        [kind % 2, draw.integers(0, 256, 5_000), kind % 7, kind // 3, kind * 0],
        np.uint8,
    )
    codes, legend = cells.bundle_features(binned)
    assert len(codes) == 2
    np.testing.assert_array_equal(
        [own["bins"][codes[own["bundle"]]] for own in legend], binned
    )


def test_histograms_of_deep_trees_equal_plain_sums_over_the_rows_of_each_node():
    draw, count = np.random.default_rng(5), 4_000
    values = np.where(
        draw.random((3, count)) < 0.2,
        np.nan,
        draw.integers(0, [[2], [9], [60]], (3, count)),
    )
    bins = Bins([np.arange(size - 1) + 0.5 for size in (2, 9, 60)])
    labels = np.nan_to_num(values, nan=70).sum(axis=0)
    ones = np.ones(count, int)
    features = dict(zip("abc", values))
    examples = pa.table(
        {
            **dict.fromkeys(("block", "lot", "weight", "fold"), ones),
            "label": labels,
            **features,
        }
    )
    stored = cells.pack_block(examples, "abc", bins).to_pylist()[0] | {
        "team": 0,
        "nodes": None,
    }
    fits = [FitSpec(BoostingParams(max_depth=10, penalty=1e-9))]
    binned = bins.encode(values)
    assignment = cells.TaskContext([fits], bins, cells.Objective(False, 0.0, 1.0, 1.0))
    cell = cells.Cell(stored, assignment)
    trees = TreeGrower(fits, bins, 1)
    places = ones - 1
    widest = 0
    while not trees.is_grown:
        expected = np.zeros((2, len(trees.outline.nodes), len(bins.feature)))
        for columns in binned + bins.starts[:, None]:
            np.add.at(expected, (slice(None), places, columns), [-labels, ones])
        for opened in (cells.Cell(stored, assignment), cell):
            np.testing.assert_array_equal(
                opened.histograms(trees.outline), expected[:, trees.outline.wanted]
            )
        trees.extend(expected[:, trees.outline.wanted])
        at = trees.outline.nodes[places]
        widest = max(widest, len(trees.outline.wanted))
        tested = binned[at["feature"], np.arange(count)]
        places = at["left"] + np.where(
            tested == 0, ~at["missing_left"], tested > at["last_bin"]
        )
    assert widest > 100 and not trees.outline.nodes["missing_left"].all()
    np.testing.assert_array_equal(
        cell.add(trees.outline).margins[0], trees.outline.nodes["leaf_value"][places]
    )


def test_only_the_bundles_of_sampled_features_are_summed_and_the_trees_stay_the_same():
    draw, count = np.random.default_rng(7), 20_000
    values = np.where(
        draw.random((4, count)) < 0.1, np.nan, draw.integers(0, 50, (4, count))
    )
    bins = Bins([np.arange(49) + 0.5] * 4)
    labels = (np.nansum(values, axis=0) > draw.normal(90, 20, count)) * 1.0
    columns = dict.fromkeys(("block", "weight", "fold"), np.ones(count, int)) | dict(
        zip("abcd", values)
    )
    examples = pa.table({**columns, "lot": np.arange(count), "label": labels})
    stored = cells.pack_block(examples, "abcd", bins).to_pylist()[0] | {
        "team": 0,
        "nodes": None,
    }
    fits = [
        FitSpec(
            BoostingParams(
                max_depth=7, row_sampling=0.8, feature_sampling=0.5, seed=seed
            )
        )
        for seed in range(3)
    ]
    assignment = cells.TaskContext(
        [fits],
        bins,
        cells.Objective(True, 0.0, cells.FLOAT32_PRECISION, cells.FLOAT32_PRECISION),
    )
    sparing = TreeGrower(fits, bins, 1)
    thorough = TreeGrower(fits, bins, 1)
    _, hessians = cells.Cell(stored, assignment).histograms(sparing.outline)
    np.testing.assert_array_equal(
        np.add.reduceat(hessians > 0, bins.starts, axis=1) > 1,
        sample_features(fits, 4, 1),
    )
    while not thorough.is_grown:
        every_feature = thorough.outline._replace(features=np.ones((3, 4), bool))
        thorough.extend(cells.Cell(stored, assignment).histograms(every_feature))
        sparing.extend(cells.Cell(stored, assignment).histograms(sparing.outline))
    assert (
        sparing.outline.nodes.tolist() == thorough.outline.nodes.tolist()
        and len(sparing.outline.nodes) > 400
    )


def test_large_histograms_reach_the_driver_once_per_team_and_not_once_per_block(rows):
    fits = [
        FitSpec(replace(SMALL_LEARNER, rounds=1, max_depth=2, seed=seed))
        for seed in range(9)
    ]
    arrived, collect = [], RDD.collect

    def counting(parts):
        arrived.append(collect(parts))
        return arrived[-1]

    with patch.object(RDD, "collect", counting), patch.object(
        training, "_BINS_WITHOUT_SHUFFLE", 100
    ):
        grown = boost(rows, TASK, fits, True, BLOCKED_EXECUTION, keep_margins=False)
    assert [sorted(team for team, _ in parts) for parts in arrived] == [[0, 1], [0, 1]]
    assert grown.cells.columns == ["team", "nodes"]
    whole = boost(rows, TASK, fits, True).ensembles()
    assert [each.nodes.tolist() for each in grown.ensembles()] == [
        each.nodes.tolist() for each in whole
    ]


def fit_and_capture_collects(learner, rows, task, execution):
    """The model, and everything that the passes of its fit sent to the driver."""
    arrived, collect = [], RDD.collect

    def recording(parts):
        arrived.extend(own := collect(parts))
        return own

    with patch.object(RDD, "collect", recording):
        return learner.fit(rows, task, execution), arrived


def test_histograms_reach_the_driver_in_half_their_size_and_without_loss(rows, model):
    in_blocks, arrived = fit_and_capture_collects(
        SMALL_LEARNER, rows, TASK, BLOCKED_EXECUTION
    )
    assert in_blocks.nodes.tolist() == model.nodes.tolist()
    assert (
        len(pickle.dumps(arrived))
        < sum(training._decompress_sums(*packed).nbytes for _, packed in arrived) / 2
    )


def test_a_regressor_sends_the_driver_no_more_histograms_for_twice_the_blocks(spark):
    def histograms_sent(blocks):
        table = spark.range(100 * blocks).selectExpr(
            "id", "id % 97 AS x", "id % 89 AS y", "sin(id) AS amount"
        )
        learner = BoostedRegressor(rounds=1, max_depth=3)
        task = TrainingTask("amount", ["x", "y"], ["id"])
        _, arrived = fit_and_capture_collects(
            learner, table, task, Execution(rows_per_block=100)
        )
        return len(arrived)

    blocks = 4 * spark.sparkContext.defaultParallelism
    assert 0 < histograms_sent(blocks) == histograms_sent(2 * blocks)


@pytest.mark.parametrize("checkpoint_every", [3, 10])
def test_a_fit_in_blocks_survives_the_loss_of_all_cached_margins(
    spark, rows, checkpoint_every
):
    learner = replace(SMALL_LEARNER, rounds=13, max_depth=1)
    summed = training._summed_histograms
    passes = itertools.count(1)

    def after_a_loss(*arguments):
        if next(passes) % 4 == 1:
            for cached in spark.sparkContext._jsc.getPersistentRDDs().values():
                spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                    cached.id(), True
                )
        return summed(*arguments)

    with patch.multiple(
        training,
        _summed_histograms=after_a_loss,
        _ROUNDS_PER_CHECKPOINT=checkpoint_every,
    ):
        assert (
            learner.fit(rows, TASK, BLOCKED_EXECUTION).nodes.tolist()
            == learner.fit(rows, TASK).nodes.tolist()
        )


def test_shallow_trees_over_many_blocks_store_their_margins_only_every_few_rounds(rows):
    learner = replace(SMALL_LEARNER, rounds=14, max_depth=2)
    with patch.object(
        CheckpointedState,
        "advance",
        autospec=True,
        side_effect=CheckpointedState.advance,
    ) as advance:
        in_blocks = learner.fit(rows, TASK, Execution(rows_per_block=100))
    assert (
        advance.call_count == 2
        and in_blocks.nodes.tolist() == learner.fit(rows, TASK).nodes.tolist()
    )


@pytest.mark.parametrize(
    "changes", [{}, {"gamma": 9.0, "prune": True}, {"min_child_weight": 40}]
)
def test_a_long_fit_of_two_levels_takes_about_one_job_per_round_and_gives_the_same_trees(
    rows, changes
):
    learner = replace(
        SMALL_LEARNER, rounds=30, max_depth=2, learning_rate=0.1, **changes
    )
    with patch.object(training, "_summed", wraps=training._summed) as jobs:
        in_blocks = learner.fit(rows, TASK, Execution(rows_per_block=100))
    assert (
        30 <= jobs.call_count < 42
        and in_blocks.nodes.tolist() == learner.fit(rows, TASK).nodes.tolist()
    )


def test_a_long_fit_keeps_two_checkpoints_at_most_and_removes_only_its_own(spark, rows):
    foreign = checkpoint(spark.range(5))
    shared = HadoopDirectory(spark, get_shared_dir(spark))
    before = set(shared.names("rdd-*"))
    summed = training._summed_histograms
    held = []

    def counting(*arguments):
        sums = summed(*arguments)
        held.append(len(set(shared.names("rdd-*")) - before))
        return sums

    learner = replace(SMALL_LEARNER, rounds=10, max_depth=1)
    with patch.multiple(
        training, _summed_histograms=counting, _ROUNDS_PER_CHECKPOINT=2
    ):
        assert (
            learner.fit(rows, TASK, BLOCKED_EXECUTION).nodes.tolist()
            == learner.fit(rows, TASK).nodes.tolist()
        )
    assert (
        max(held) == 2 and set(shared.names("rdd-*")) <= before and foreign.count() == 5
    )


@pytest.mark.parametrize("execution", [Execution(), BLOCKED_EXECUTION])
def test_the_number_of_jobs_does_not_grow_with_the_grid(spark, rows, execution):
    def jobs(n_fits):
        tag = uuid.uuid4().hex
        tracker = spark.sparkContext._jsc.sc().statusTracker()
        fits = [
            FitSpec(replace(SMALL_LEARNER, rounds=2, max_depth=2, gamma=place / 100))
            for place in range(n_fits)
        ]
        spark.sparkContext.addJobTag(tag)
        boost(rows, TASK, fits, logistic=True, execution=execution)
        spark.sparkContext.removeJobTag(tag)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(tracker.getJobIdsForTag(tag))

    assert 0 < jobs(9) == jobs(45)


@pytest.mark.parametrize("execution", [Execution(), BLOCKED_EXECUTION])
def test_a_stopped_fit_resumes_and_equals_an_unbroken_one(
    rows, model, location, execution
):
    execution = replace(execution, progress=location, save_every=3)
    with fail_after_next_write(), pytest.raises(OSError, match="power cut"):
        SMALL_LEARNER.fit(rows, TASK, execution)
    resumed = SMALL_LEARNER.train(rows.repartition(3), TASK, execution)
    assert (
        resumed.reused_rounds == 3
        and resumed.ensembles()[0].nodes.tolist() == model.nodes.tolist()
    )


@pytest.mark.parametrize("execution", [Execution(), BLOCKED_EXECUTION])
def test_a_fit_goes_on_from_saved_trees_alone_as_if_unbroken(
    spark, rows, model, location, execution
):
    store = ModelStore(spark, location)
    store.save(replace(SMALL_LEARNER, rounds=1).fit(rows, TASK))
    warm = boost(
        rows,
        TASK,
        [FitSpec(replace(SMALL_LEARNER, rounds=3))] * 2,
        True,
        execution,
        start=store.load(),
    )
    assert (
        warm.reused_rounds == 1
        and [each.nodes.tolist() for each in warm.ensembles()]
        == [model.nodes.tolist()] * 2
    )


def test_a_regressor_that_goes_on_with_other_labels_keeps_its_trees_and_learns_the_difference(
    rows,
):
    task = replace(TASK, label="amount")
    learner = BoostedRegressor(rounds=30, max_depth=3)
    start = learner.fit(rows, task)
    dearer = rows.withColumn("amount", expr("amount + 500 * flag"))
    (warm,) = boost(dearer, task, [FitSpec(learner)], False, start=start).ensembles()
    assert (
        warm.nodes[: len(start.nodes)].tolist() == start.nodes.tolist()
        and len(warm.roots) == 60
    )
    gains = dict(
        rows.groupBy("flag").agg(avg(warm.margin() - start.margin())).collect()
    )
    assert gains == pytest.approx({0: 0, 1: 500}, abs=1)


def test_a_start_must_suit_the_task_and_has_progress_of_its_own(rows, model, location):
    def reused(start):
        return boost(
            rows,
            TASK,
            [FitSpec(SMALL_LEARNER)],
            True,
            Execution(progress=location),
            start=start,
        ).reused_rounds

    assert [
        reused(start) for start in (model, model, replace(model, base_margin=1.0), None)
    ] == [4, 8, 4, 0]
    for changes in (
        {"logistic": False},
        {"features": model.features[::-1]},
        {"scaling": [(0.0, 2.0)] * 5},
    ):
        with pytest.raises(ValueError, match="Expected a model to start from"):
            reused(replace(model, **changes))


def test_progress_is_reused_only_for_the_same_rows_and_settings(rows, location):
    def reused(table, **changes):
        return (
            replace(SMALL_LEARNER, **changes)
            .train(table, TASK, Execution(progress=location))
            .reused_rounds
        )

    corrected = rows.withColumn("smooth", expr("IF(id = 5, 9.0, smooth)"))
    attempts = [
        reused(rows),
        reused(rows, rounds=6),
        reused(rows),
        reused(corrected),
        reused(corrected, gamma=1.0),
    ]
    assert attempts == [0, 4, 0, 0, 0]


def test_a_long_search_over_few_blocks_takes_no_job_per_level(rows):
    arguments = (
        classifiers.split_rows(rows, task=TASK),
        replace(SMALL_LEARNER, rounds=10),
        {"max_depth": (2, 3)},
        TASK,
        2,
    )
    with patch.object(
        training,
        "_summed_histograms",
        side_effect=AssertionError("a job for one level"),
    ):
        assert (
            classifiers.tune(*arguments, BLOCKED_EXECUTION).mean_auc
            == classifiers.tune(*arguments).mean_auc
        )


def test_a_stopped_search_resumes_and_equals_an_unbroken_one(rows, location):
    def search(**execution):
        split = classifiers.split_rows(rows, task=TASK)
        grid = {"max_depth": (1, 3)}
        return classifiers.tune(
            split, SMALL_LEARNER, grid, TASK, 2, Execution(save_every=3, **execution)
        )

    with fail_after_next_write(), pytest.raises(OSError, match="power cut"):
        search(progress=location)
    with patch.object(
        training, "_grow_in_tasks", wraps=training._grow_in_tasks
    ) as grow:
        resumed = search(progress=location)
    assert (
        grow.call_args_list[0].args[2] == range(4, 5)
        and resumed.mean_auc == search().mean_auc
    )


def test_progress_without_trees_is_not_taken_for_a_fit_that_needs_them(
    rows, model, location
):
    boost(
        rows,
        TASK,
        [FitSpec(SMALL_LEARNER)],
        True,
        Execution(progress=location),
        keep_trees=False,
    )
    assert (
        SMALL_LEARNER.fit(rows, TASK, Execution(progress=location)).nodes.tolist()
        == model.nodes.tolist()
    )


@pytest.mark.parametrize("execution", [Execution(), BLOCKED_EXECUTION])
def test_fits_that_go_on_in_new_teams_equal_unbroken_ones(rows, execution):
    def boosted(places, rounds):
        fits = [
            FitSpec(
                replace(SMALL_LEARNER, rounds=rounds, max_depth=2, seed=place),
                place % 3,
            )
            for place in places
        ]
        return boost(
            rows.withColumn("fold", col("id") % 3),
            TASK,
            fits,
            True,
            execution,
            "fold",
            keep_trees=False,
        )

    kept = [17, 0, 3, 7, 8, 9, 12, 15, 16, 18]
    begun = boosted(range(19), 2)
    continued = begun.continued(kept, 4)
    assert_rows_equal(continued.left_out_margins(), boosted(kept, 4).left_out_margins())
    assert (
        continued.reused_rounds == 2 and continued.cells.count() == 2 * continued.blocks
    )
    for places, rounds in (([], 4), ([1, 1], 4), ([19], 4), ([1], 1)):
        with pytest.raises(ValueError, match="Expected"):
            begun.continued(places, rounds)


def test_long_heats_over_few_blocks_take_no_job_per_level_and_broadcast_no_rows(rows):
    def first_heat(execution):
        fits = [
            FitSpec(replace(SMALL_LEARNER, rounds=5, seed=place), place % 3)
            for place in range(10)
        ]
        return boost(
            rows.withColumn("fold", col("id") % 3),
            TASK,
            fits,
            True,
            execution,
            "fold",
            keep_trees=False,
        )

    with patch.object(
        training,
        "_summed_histograms",
        side_effect=AssertionError("a job for one level"),
    ):
        in_blocks = first_heat(BLOCKED_EXECUTION)
        whole = first_heat(Execution())
        assert_rows_equal(
            *(
                each.continued([9, 2], 10).left_out_margins()
                for each in (in_blocks, whole)
            )
        )
    assert in_blocks.blocks == 3 and "Broadcast" not in get_query_plan(
        training._regrouped(in_blocks.cells, [9, 2], 3)
    )


def test_fits_that_all_go_on_stay_in_their_cells(rows):
    def boosted(rounds):
        fits = [
            FitSpec(replace(SMALL_LEARNER, rounds=rounds), fold) for fold in range(3)
        ]
        return boost(
            rows.withColumn("fold", col("id") % 3), TASK, fits, True, fold="fold"
        )

    with patch.object(
        training, "_regrouped", side_effect=AssertionError("the cells were taken apart")
    ):
        continued = boosted(2).continued(range(3), 4)
    assert_rows_equal(continued.left_out_margins(), boosted(4).left_out_margins())
    assert continued.ensembles() == []


def test_a_race_equals_full_searches_cut_by_hand_and_resumes_after_a_stop(
    rows, location
):
    split = classifiers.split_rows(rows, task=TASK)
    grid = {"max_depth": (1, 3), "gamma": (0.1, 3.0, 1e9)}
    expected, field = {}, None
    for rounds, survivors in ((2, 3), (4, 2), (7, 0)):
        full = classifiers.tune(
            split, replace(SMALL_LEARNER, rounds=rounds), grid, TASK, 2
        ).mean_auc
        heat = {
            each: auc
            for each, auc in full.items()
            if field is None or (each.max_depth, each.gamma) in field
        }
        field = [
            (each.max_depth, each.gamma)
            for each in sorted(heat, key=heat.get, reverse=True)[:survivors]
        ]
        expected |= heat

    arguments = (
        split,
        replace(SMALL_LEARNER, rounds=7),
        grid,
        TASK,
        2,
        Execution(progress=location),
        2,
    )
    with patch.object(
        classifiers, "train", side_effect=OSError("power cut")
    ), pytest.raises(OSError):
        classifiers.successive_halving_search(*arguments)
    with patch.object(
        training, "_grow_in_tasks", wraps=training._grow_in_tasks
    ) as grow:
        raced = classifiers.successive_halving_search(*arguments)
    assert raced.mean_auc == expected and raced.best == max(expected, key=expected.get)
    assert (
        grow.call_count == 1 and len(raced.classifier.model.roots) == raced.best.rounds
    )


def test_only_the_held_out_rows_are_rated_to_find_the_accuracy(rows):
    split = rows.withColumn("is_test", col("id") % 5 == 0)
    with patch.object(
        classifiers, "with_verdict", wraps=classifiers.with_verdict
    ) as rate:
        classifier = classifiers.train(split, SMALL_LEARNER, TASK)
    assert [call.args[1].count() for call in rate.call_args_list] == [120]
    right = (
        classifiers.with_verdict(classifier.model, split)
        .where("is_test AND predicted = label")
        .count()
    )
    assert (classifier.row_count, classifier.test_accuracy) == (600, right / 120)


@pytest.mark.parametrize("gaps_are_high", [True, False])
def test_gaps_go_where_they_belong_also_after_saving(spark, location, gaps_are_high):
    known = spark.range(400).selectExpr(
        "id", "CASE id % 8 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE id END AS x"
    )
    rows = known.withColumn("high", expr(f"IF(id % 8 < 2, {gaps_are_high}, id >= 200)"))
    store = ModelStore(spark, location)
    store.save(
        BoostedClassifier(rounds=1, max_depth=1).fit(
            rows, TrainingTask("high", ["x"], ["id"])
        )
    )
    rated = with_prediction(store.load(), rows, "chance")
    assert (
        rated.where("id % 8 < 2 AND high != (chance > 0.5)").isEmpty()
        and rated.where("chance IS NULL").isEmpty()
    )


@pytest.mark.parametrize(
    "changes", [{"max_depth": 2}, {"max_depth": 3, "gamma": 4.0}, {"gamma": 1e9}]
)
def test_shallow_trees_rate_rows_with_gaps_without_a_walk_and_exactly_as_a_walk_does(
    rows, changes
):
    shallow = replace(SMALL_LEARNER, rounds=30, **changes).fit(rows, TASK)
    values = rows.select(*TASK.features).toPandas().to_numpy(float).T
    *_, walked = shallow.stages(values)
    with patch.object(
        type(shallow), "_steps", side_effect=AssertionError("the trees were walked")
    ):
        np.testing.assert_array_equal(shallow._margins(values), walked)


def test_infinite_features_are_split_and_rows_without_label_or_weight_ignored(spark):
    good = [
        (number, (-math.inf, 0.0, math.inf)[number % 3], 10.0 * (number % 3), 1.0)
        for number in range(90)
    ]
    bad = [
        (90, 0.0, None, 1.0),
        (91, 0.0, math.inf, 1.0),
        (92, 0.0, 1e6, None),
        (93, 0.0, 1e6, -1.0),
    ]
    rows = spark.createDataFrame(
        good + bad, "id long, x double, y double, w double"
    ).withColumn("z", lit(None))
    task = TrainingTask("y", ["x", "z"], ["id"], "w")
    rated = with_prediction(
        BoostedRegressor(rounds=40).fit(rows, task), rows, "estimate"
    )
    assert_rows_equal(
        rated.selectExpr("x", "round(estimate, 3)").distinct(),
        [row[1:3] for row in good[:3]],
    )
    with pytest.raises(ValueError, match="Only trees"):
        LogisticClassifier().fit(rows, task)


@pytest.mark.parametrize(
    "changes", [{"rounds": 0}, {"bins": 256}, {"row_sampling": 0}, {"penalty": 0}]
)
def test_impossible_settings_are_refused(changes):
    with pytest.raises(ValueError, match="Expected"):
        BoostingParams(**changes)


def compute_rank_errors(summary, values, weights):
    """At every value, by what share of all weight the sketch falls short of the weight up to there."""
    points, places = np.unique(values, return_inverse=True)
    estimated = np.append(0, np.cumsum(summary.weights))[
        np.searchsorted(summary.values, points, "right")
    ]
    return (np.cumsum(np.bincount(places, weights)) - estimated) / weights.sum()


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 60), st.integers(1, 99)), min_size=1),
        min_size=1,
    ),
    st.integers(2, 20),
)
def test_merged_sketches_keep_their_rank_bound_and_their_number_of_bins(parts, size):
    merged = sketch.merge(
        [sketch.merge([np.array(part, float).T], size) for part in parts], size
    )
    errors = compute_rank_errors(merged, *np.concatenate(parts, dtype=float).T)
    assert len(merged.values) <= size and 0 <= errors.min() and errors.max() < 2 / size
    assert all(len(merged.thresholds(bins)) < bins for bins in range(2, size))


def test_the_sketch_of_a_table_keeps_its_bound_through_all_levels(spark):
    table = spark.range(0, 120_000, 1, 7).selectExpr(
        "IF(id % 3 = 0, 5e8, pow(id, 2)) AS x", "1 + id div 9000 AS w"
    )
    with patch.multiple(sketch, _ROWS_AT_ONCE=5_000, _TASK_GROUPS=2):
        (summary,) = sketch.sketch_columns(table, ["x"], "w", size=500)
    errors = compute_rank_errors(summary, *table.toPandas().to_numpy(float).T)
    assert (
        len(summary.values) <= 500
        and 0 <= errors.min()
        and errors.max() < sketch.MERGE_LEVELS / 500
    )


def test_thresholds_lie_within_a_percentile_of_each_other_and_find_a_narrow_band(spark):
    rows = spark.range(50_000).selectExpr(
        "id", "exp(id / 1000) AS x", "id BETWEEN 20300 AND 21099 AS inside", "1 AS w"
    )
    thresholds = sketch.sketch_columns(rows, ["x"], "w")[0].thresholds(
        BoostingParams.bins
    )
    assert np.diff([0, *(1_000 * np.log(thresholds)), 50_000]).max() <= 500
    model = BoostedClassifier(rounds=10, learning_rate=0.5).fit(
        rows, TrainingTask("inside", ["x"], ["id"])
    )
    assert (
        with_prediction(model, rows, "chance").where("inside != (chance > 0.5)").count()
        < 80
    )
    forest = ForestRegressor(trees=3).fit(rows, TrainingTask("inside", ["id"], ["x"]))
    assert (
        with_prediction(forest, rows, "share").where("inside != (share > 0.5)").count()
        < 80
    )


def test_a_forest_samples_features_at_each_node_and_keeps_its_scaling(
    spark, rows, location
):
    forest = ForestRegressor(trees=40, max_depth=4, feature_sampling=0.4).fit(
        rows, replace(TASK, label="amount")
    )
    splits = pd.DataFrame(forest.nodes[~forest.is_leaf])
    data = rows.toPandas()
    assert (
        splits[splits.node == 1].feature.nunique()
        == splits.groupby("tree").feature.nunique().max()
        == 4
    )
    assert forest.scaling[2] == pytest.approx(
        (data.gappy.mean(), data.gappy.std(ddof=0))
    )
    ModelStore(spark, location).save(forest)
    rated = (
        rows.select(
            "amount", forest.margin(), ModelStore(spark, location).load().margin()
        )
        .toPandas()
        .to_numpy()
    )
    assert (rated[:, 1] == rated[:, 2]).all() and np.corrcoef(rated.T)[0, 1] > 0.7
    assert rated[:, 1].mean() == pytest.approx(rated[:, 0].mean(), abs=1)


@pytest.mark.parametrize("rows_per_slice", [40, curve.ROWS_PER_SLICE])
def test_the_learning_curve_is_exact_without_a_row_per_example_and_round(
    rows, model, rows_per_slice
):
    split = rows.withColumn("is_test", col("id") % 3 == 0)
    data = split.withColumn("margins", model.staged_margins()).toPandas()
    expected = []
    for round_no, margins in enumerate(np.stack(data.margins).T, 1):
        losses = np.logaddexp(0, np.where(data.label, -margins, margins))
        is_test = data.is_test
        auc = pairwise_auc(data.label[is_test], margins[is_test])
        expected.append(
            (round_no, losses[~is_test].mean(), losses[is_test].mean(), auc)
        )
    with patch.multiple(curve, ROWS_PER_SLICE=rows_per_slice, ROWS_PER_TASK=70):
        found = classifiers.learning_curve(model, split, "label")
    assert "Generate" not in get_query_plan(found)
    assert_rows_equal(found, expected)


@pytest.mark.parametrize("is_test", ["false", "label"])
def test_a_learning_curve_without_both_classes_among_the_test_rows_has_no_auc(
    rows, model, is_test
):
    found = classifiers.learning_curve(
        model, rows.withColumn("is_test", expr(is_test)), "label"
    ).collect()
    assert [(row.test_loss is None, row.test_auc) for row in found] == [
        (is_test == "false", None)
    ] * SMALL_LEARNER.rounds


def build_coalition_value_fn(model, values):
    """What any set of known features is worth, by walking the trees."""
    nodes = {(node["tree"], node["node"]): node for node in model.nodes}

    def expected(tree, number, known):
        node = nodes[tree, number]
        if node["feature"] < 0:
            return node["leaf_value"]
        if node["feature"] in known:
            value = values[node["feature"]]
            goes_left = (
                node["missing_left"] if math.isnan(value) else value < node["threshold"]
            )
            return expected(tree, 2 * number + (not goes_left), known)
        children = (2 * number, 2 * number + 1)
        return (
            sum(
                nodes[tree, child]["hessian"] * expected(tree, child, known)
                for child in children
            )
            / node["hessian"]
        )

    @functools.cache
    def worth(*known):
        return sum(expected(tree, 1, known) for tree in range(1, len(model.roots) + 1))

    return worth


def brute_force_shapley_values(model, values):
    worth = build_coalition_value_fn(model, values)

    def value_of(feature):
        others = set(range(len(values))) - {feature}
        subsets = (
            subset
            for size in range(len(values))
            for subset in itertools.combinations(others, size)
        )
        gains = (
            (worth(*subset, feature) - worth(*subset))
            / math.comb(len(others), len(subset))
            for subset in subsets
        )
        return sum(gains) / len(values)

    return [
        (value_of(feature), worth(), worth(*range(len(values))))
        for feature in range(len(values))
    ]


def test_contributions_equal_the_shapley_values_over_all_subsets(rows, model):
    explained = shapley.explain(model, rows.where("id < 25"))
    assert "Exchange" not in get_query_plan(explained)
    for _, own in explained.toPandas().groupby("id"):
        assert list(own.feature) == TASK.features and own.contribution.iloc[-1] == 0
        expected = brute_force_shapley_values(model, own.feature_value.to_numpy())
        np.testing.assert_allclose(
            own[["contribution", "base_value", "margin"]], expected, atol=1e-12
        )


def brute_force_shapley_interactions(model, values):
    worth = build_coalition_value_fn(model, values)
    count = len(values)
    effects = np.zeros((count, count))
    for first, second in itertools.combinations(range(count), 2):
        others = set(range(count)) - {first, second}
        for known in (
            subset
            for size in range(count - 1)
            for subset in itertools.combinations(others, size)
        ):
            joint = (
                worth(*known, first, second)
                - worth(*known, first)
                - worth(*known, second)
                + worth(*known)
            )
            effects[[first, second], [second, first]] += (
                joint / math.comb(count - 2, len(known)) / (count - 1)
            )
    alone = [
        value for value, *_ in brute_force_shapley_values(model, values)
    ] - effects.sum(axis=1) / 2
    return (effects + np.diag(alone))[np.triu_indices(count)]


def test_leaves_are_summed_once_per_pair_of_features_however_many_trees_there_are(rows):
    many = replace(SMALL_LEARNER, rounds=60, max_depth=2, learning_rate=0.1).fit(
        rows, TASK
    )
    ((_, _, leaves, starts),) = shapley._LeafGames(many)._meetings
    assert len(starts) <= math.perm(len(TASK.features), 2) and len(leaves) > 100


def test_terms_are_worked_out_once_and_equal_those_worked_out_for_each_row(rows, model):
    values = rows.select(*TASK.features).toPandas().to_numpy(float).T
    tabled = shapley._LeafGames(model)
    with patch.object(shapley, "_MAX_TABLE_ENTRIES", 0):
        direct = shapley._LeafGames(model)
    with patch.object(tabled, "_samples", wraps=tabled._samples) as integrals:
        for follows in map(tabled.follows, np.split(values, 3, axis=1)):
            np.testing.assert_allclose(
                tabled.singles(follows), direct.singles(follows), atol=1e-12
            )
            np.testing.assert_allclose(
                tabled.pairs(follows), direct.pairs(follows), atol=1e-12
            )
    assert integrals.call_count == 2


def test_a_test_that_many_trees_share_is_applied_to_a_row_once(rows):
    many = replace(SMALL_LEARNER, rounds=200, max_depth=2, learning_rate=0.1).fit(
        rows, TASK
    )
    values = rows.select(*TASK.features).toPandas().to_numpy(float).T
    with patch.object(
        type(many), "_goes_left", autospec=True, side_effect=type(many)._goes_left
    ) as compare:
        reaches = shapley._LeafGames(many).follows(values).all(axis=0)
    assert len(compare.call_args.args[1]) < np.count_nonzero(~many.is_leaf) / 3
    np.testing.assert_array_equal(
        many.summands[many.is_leaf] @ reaches, list(many.stages(values))[-1]
    )


def test_trees_without_a_split_explain_nothing(rows):
    stumps = replace(SMALL_LEARNER, gamma=1e9).fit(rows, TASK)
    explained = (
        shapley.explain(stumps, rows)
        .selectExpr("contribution", "margin - base_value")
        .distinct()
    )
    assert_rows_equal(explained, [(0.0, 0.0)])
    assert not stumps.importances().any()


@pytest.mark.parametrize("room_for_masks", [pairs.MAX_MASK_ENTRIES, 1])
def test_masks_rate_pairs_exactly_as_the_trees_do(rows, model, room_for_masks):
    members = rows.where("id < 90").select("id", "smooth", "constant", "flag")
    options = rows.where("id < 40").select("coarse", expr("nullif(gappy, 3) AS gappy"))
    with patch.object(pairs, "MAX_MASK_ENTRIES", room_for_masks):
        rated = pairs.predict_pairs(model, members, options, "chance")
    plan = get_query_plan(rated)
    assert (plan.index("Generate") < plan.index("ArrowEvalPython")) == (
        room_for_masks > 1
    )
    assert_rows_equal(
        rated.groupBy(col("chance") == model.prediction()).count(), [(True, 90 * 40)]
    )
    assert pairs.predict_pairs(model, members, options.limit(0), "chance").isEmpty()


def test_leaves_of_one_kind_share_a_mask_so_that_many_trees_and_options_still_fit(rows):
    model = replace(SMALL_LEARNER, rounds=60, learning_rate=0.1).fit(rows, TASK)
    members = rows.where("id < 20").select("smooth", "constant", "gappy")
    options = rows.select("coarse", "flag")
    assert (
        len(pairs.LeafKinds.of(model, options.toArrow()).masks) < len(model.paths) / 8
    )
    with patch.object(pairs, "MAX_MASK_ENTRIES", 600 * len(model.paths) // 8):
        rated = pairs.predict_pairs(model, members, options, "chance")
    assert get_query_plan(rated).index("Generate") < get_query_plan(rated).index(
        "ArrowEvalPython"
    )
    assert_rows_equal(
        rated.groupBy(col("chance") == model.prediction()).count(), [(True, 20 * 600)]
    )


@pytest.mark.parametrize("size", [1, 3])
def test_a_shortlist_leaves_only_the_best_pairs_of_each_row_and_settles_ties(
    rows, model, size
):
    members = rows.where("id < 30").select("id", "smooth", "constant", "gappy")
    options = rows.where("id < 40").selectExpr("-id AS option", "coarse", "flag")
    every = pairs.predict_pairs(model, members, options, "chance").toPandas()
    best = (
        every.sort_values(["chance", "option"], ascending=[False, True])
        .groupby("id")
        .head(size)
    )
    listed = pairs.predict_pairs(
        model, members, options, "chance", pairs.TopK(size, ["option"])
    )
    assert listed.columns == list(every.columns)
    assert_rows_equal(
        listed.select("id", "option", "chance"),
        best[["id", "option", "chance"]].itertuples(index=False),
    )
