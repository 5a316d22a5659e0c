"""Tests that adaptation fits a trained classifier to shifted data, and leaves it unchanged if loss does not improve."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from promolift.boosting import training
from promolift.boosting.training import Execution, boost
from promolift.models import adaptation
from promolift.models.adaptation import EarlyStopping, adapt_model
from promolift.models.learners import BoostedClassifier
from promolift.models.task import TrainingTask
from promolift.sources.scratch import materialize

TASK = TrainingTask("label", ["age", "reward", "noise"], ["id"])
LEARNER = BoostedClassifier(rounds=30, learning_rate=0.3)


def generate_market_data(spark, num_rows, seed, reward_effect):
    """Generate labeled rows with a fixed age coefficient and reward coefficient ``reward_effect``. Some ages are missing."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "id": range(num_rows),
            **{name: rng.integers(-3, 4, num_rows) * 1.0 for name in TASK.features},
        }
    )
    pdf["label"] = (
        rng.logistic(size=num_rows) < 0.8 * pdf.age + reward_effect * pdf.reward
    )
    return materialize(
        spark.createDataFrame(pdf.assign(age=pdf.age.mask(pdf.id % 20 == 0))), "market"
    )


def compute_log_losses(model, df):
    scored_pdf = df.select("label", model.prediction().alias("chance")).toPandas()
    return -np.log(np.where(scored_pdf.label, scored_pdf.chance, 1 - scored_pdf.chance))


@pytest.fixture(scope="module")
def home(spark):
    return LEARNER.fit(generate_market_data(spark, 5_000, 1, reward_effect=0.3), TASK)


@pytest.fixture(scope="module")
def abroad(spark):
    return generate_market_data(spark, 600, 2, reward_effect=-0.5)


def test_adaptation_learns_reversed_effect_and_stops_early(spark, home, abroad):
    adapted = adapt_model(home, abroad, replace(LEARNER, rounds=500), TASK)
    assert 0 < adapted.added_trees == max(adapted.losses) - 20 < 200
    assert len(adapted.model.roots) == 30 + adapted.added_trees
    assert adapted.model.nodes[: len(home.nodes)].tolist() == home.nodes.tolist()
    holdout_df = generate_market_data(spark, 3_000, 3, reward_effect=-0.5)
    assert (
        compute_log_losses(adapted.model, holdout_df).mean()
        < 0.8 * compute_log_losses(home, holdout_df).mean()
    )


def test_model_is_unchanged_when_new_trees_overfit_or_no_rows_are_labeled(spark, home):
    in_distribution_df = generate_market_data(spark, 300, 4, reward_effect=0.3)
    overfitting_learner = replace(
        LEARNER, learning_rate=1.0, max_depth=6, min_child_weight=0.1, gamma=0.0
    )
    for df in (
        in_distribution_df,
        in_distribution_df.withColumn("label", lit(None).cast("boolean")),
        in_distribution_df.limit(0),
    ):
        adapted = adapt_model(home, df, overfitting_learner, TASK)
        assert adapted.model is home and adapted.added_trees == 0


def test_resumed_adaptation_does_not_retrain_folds(home, abroad, location):
    args = home, abroad, replace(LEARNER, rounds=4), TASK, EarlyStopping(every=2)
    with patch.object(
        adaptation, "boost", side_effect=OSError("power cut")
    ), pytest.raises(OSError):
        adapt_model(*args, Execution(progress=location))
    with patch.object(
        training, "_grow_in_tasks", wraps=training._grow_in_tasks
    ) as grow_spy:
        resumed = adapt_model(*args, Execution(progress=location))
    uninterrupted = adapt_model(*args)
    assert grow_spy.call_count == 1 and resumed.losses == uninterrupted.losses
    assert resumed.model.nodes.tolist() == uninterrupted.model.nodes.tolist()


def test_rejects_sample_weights_and_invalid_early_stopping_params(home, abroad):
    with pytest.raises(ValueError, match="without weights"):
        adapt_model(home, abroad, task=replace(TASK, weight="id"))
    for invalid_params in ({"every": 0}, {"patience": 0}, {"folds": 1}):
        with pytest.raises(ValueError, match="Expected"):
            EarlyStopping(**invalid_params)
