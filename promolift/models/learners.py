"""Hyperparameters, fitting and prediction for each model type."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    isnan,
    lit,
    nanvl,
    raise_error,
    stddev_pop,
    struct,
    when,
)

from promolift.boosting.ensemble import Ensemble
from promolift.boosting.growth import BoostingParams, FitSpec
from promolift.boosting.training import Execution, Training, boost
from promolift.functions.numeric import is_finite
from promolift.models.task import SUCCESS_TASK, NoTrainingRowsError, TrainingTask
from promolift.operators.training_table import SEED
from promolift.schemas import ALL_FEATURES
from promolift.sources.scratch import checkpoint

Model = PipelineModel | Ensemble

# Fitting runs hundreds of short passes, so task count and task size both scale with the input.
MIN_ROWS_PER_TASK = 2_500
MAX_ROWS_PER_TASK = 1_000_000


def build_assembler(columns: Sequence[str] = ALL_FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def _count_training_rows(rows: DataFrame) -> int:
    if count := rows.count():
        return count
    raise NoTrainingRowsError


def checkpoint_in_key_order(
    rows: DataFrame, key: Sequence[str], *columns: Column | str
) -> tuple[DataFrame, int]:
    """Checkpoint the given columns, partitioned and sorted by ``key``, and return them with the row count.

    MLlib samples by partition and position, so a deterministic order makes fits reproducible. The
    checkpoint truncates the lineage so that it is not serialised with each of a fit's many tasks.
    """
    count = _count_training_rows(rows)
    num_partitions = math.ceil(
        max(math.sqrt(count / MIN_ROWS_PER_TASK), count / MAX_ROWS_PER_TASK)
    )
    return (
        checkpoint(
            rows.repartition(num_partitions, *key)
            .sortWithinPartitions(*key)
            .select(*columns)
        ),
        count,
    )


class Learner(ABC):
    """Base class for estimators, which hold hyperparameters and fit a model."""

    @abstractmethod
    def fit(self, rows: DataFrame, task: TrainingTask = SUCCESS_TASK) -> Model:
        """Fit a model that can score any DataFrame with the task's feature columns."""


@dataclass(frozen=True)
class BoostedLearner(BoostingParams, Learner):
    """Gradient-boosted trees. They learn from rows with missing features too, and rate them."""

    logistic: ClassVar[bool]

    def fit(
        self,
        rows: DataFrame,
        task: TrainingTask = SUCCESS_TASK,
        execution: Execution = Execution(),
    ) -> Ensemble:
        return self.train(rows, task, execution).ensembles()[0]

    def train(
        self,
        rows: DataFrame,
        task: TrainingTask = SUCCESS_TASK,
        execution: Execution = Execution(),
    ) -> Training:
        return boost(rows, task, [FitSpec(self)], self.logistic, execution)


@dataclass(frozen=True)
class BoostedClassifier(BoostedLearner):
    """Boosted trees with logistic loss. The defaults are tuned for predicting lift."""

    logistic: ClassVar[bool] = True

    rounds: int = 1000
    learning_rate: float = 0.1
    max_depth: int = 2
    min_child_weight: float = 3
    gamma: float = 0.4
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 27


@dataclass(frozen=True)
class BoostedRegressor(BoostedLearner):
    """Boosted trees with squared loss."""

    logistic: ClassVar[bool] = False


UNTUNED_BOOSTED_CLASSIFIER = BoostedClassifier(
    rounds=100,
    learning_rate=0.3,
    max_depth=6,
    min_child_weight=1,
    gamma=0.0,
    row_sampling=1.0,
    feature_sampling=1.0,
)


@dataclass(frozen=True)
class LogisticClassifier(Learner):
    """L2-regularised logistic regression: minimises summed log loss plus ``penalty`` / 2 times the squared, unscaled coefficients."""

    max_iterations: int = 100
    penalty: float = 1.0

    def training_set(
        self, rows: DataFrame, task: TrainingTask
    ) -> tuple[DataFrame, int]:
        """Return the assembled training set and its row count. The fit does not sample, so no repartitioning is needed."""
        vectors = build_assembler(task.features).transform(rows)
        return vectors.withColumn(
            "label", col(task.label).cast("double")
        ), _count_training_rows(rows)

    def fit(self, rows: DataFrame, task: TrainingTask = SUCCESS_TASK) -> PipelineModel:
        if task.weight:
            raise ValueError("Only trees can weigh their rows")
        training_rows, count = self.training_set(rows, task)
        # MLlib averages the loss over the rows, so divide the penalty by the row count.
        regression = LogisticRegression(
            maxIter=self.max_iterations,
            regParam=self.penalty / count,
            standardization=False,
            probabilityCol="chances",
        )
        return PipelineModel(
            [build_assembler(task.features), regression.fit(training_rows)]
        )


@dataclass(frozen=True)
class ForestRegressor(Learner):
    """A random forest with per-node feature sampling, on features standardised with training set statistics.

    Each tree is a single-round boosting fit, so all trees share the same passes over the data.
    """

    trees: int = 100
    max_depth: int = 6
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = SEED

    def fit(self, rows: DataFrame, task: TrainingTask = SUCCESS_TASK) -> Ensemble:
        scaling = _compute_scaling_stats(rows, task.features)
        scaled = {
            name: (col(name) - mean) / stddev
            for name, (mean, stddev) in zip(task.features, scaling)
        }
        sampling = {
            "row_sampling": self.row_sampling,
            "split_sampling": self.feature_sampling,
        }
        params = BoostingParams(
            rounds=1,
            learning_rate=1 / self.trees,
            max_depth=self.max_depth,
            penalty=1e-5,
            **sampling,
        )
        fit_specs = [
            FitSpec(replace(params, seed=self.seed * self.trees + index))
            for index in range(self.trees)
        ]
        trees = boost(
            rows.withColumns(scaled),
            task,
            fit_specs,
            logistic=False,
            keep_margins=False,
        ).ensembles()
        nodes = np.concatenate([tree.nodes for tree in trees])
        nodes["tree"] = np.cumsum(nodes["node"] == 1)
        return replace(trees[0], nodes=nodes, scaling=scaling)


def _compute_scaling_stats(
    rows: DataFrame, features: Sequence[str]
) -> list[tuple[float, float]]:
    """Return the mean and standard deviation of each feature's finite values. Constant features are only centred."""
    finite_values = (when(is_finite(col(name)), col(name)) for name in features)
    moments = rows.agg(
        *(struct(avg(value), stddev_pop(value)) for value in finite_values)
    ).first()
    return [(mean or 0.0, stddev or 1.0) for mean, stddev in moments]


def drop_incomplete_rows(
    table: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Drop rows with any missing feature. Only tree models can train on or score such rows."""
    return table.dropna(subset=list(features))


def get_feature_names(model: Model) -> Sequence[str]:
    return (
        model.features
        if isinstance(model, Ensemble)
        else model.stages[0].getInputCols()
    )


def with_probability(
    model: Model, rows: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add a classifier's positive-class probability."""
    return with_prediction(model, rows, output_col)


def with_verdict(model: Model, rows: DataFrame) -> DataFrame:
    """Add a classifier's ``probability`` and its ``predicted`` label, which is true above 0.5."""
    return with_predicted_label(with_probability(model, rows))


def with_predicted_label(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", col("probability") > 0.5)


def with_prediction(
    model: Model, rows: DataFrame, output_col: str = "predicted_lift"
) -> DataFrame:
    """Add a regressor's prediction or a classifier's positive-class probability."""
    if isinstance(model, Ensemble):
        return rows.withColumn(output_col, model.prediction())
    if _is_plain_logistic(model):
        return rows.withColumn(output_col, _logistic_probability(model))
    is_classifier = model.stages[-1].hasParam("probabilityCol")
    prediction = (
        vector_to_array(col("chances"))[1] if is_classifier else col("prediction")
    )
    return model.transform(rows).select(*rows.columns, prediction.alias(output_col))


def _is_plain_logistic(model: PipelineModel) -> bool:
    """Check whether the pipeline is a binary logistic regression on raw numeric columns, as ``LogisticClassifier`` fits."""
    if [type(stage) for stage in model.stages] != [
        VectorAssembler,
        LogisticRegressionModel,
    ]:
        return False
    weights = model.stages[-1].coefficientMatrix
    raises_on_invalid = model.stages[0].getHandleInvalid() == "error"
    return raises_on_invalid and (weights.numRows, weights.numCols) == (
        1,
        len(get_feature_names(model)),
    )


def _logistic_probability(model: PipelineModel) -> Column:
    """Express MLlib's formula as a column to avoid per-row vectors. As in MLlib, a missing feature raises an error."""
    lr_model = model.stages[-1]
    values = [col(name).cast("double") for name in get_feature_names(model)]
    margin = sum(
        value * weight
        for value, weight in zip(values, lr_model.coefficients.toArray().tolist())
    )
    probability = 1 - 1 / (1 + exp(margin + lr_model.intercept))
    nan = lit(math.nan)
    has_missing_feature = isnan(sum(F.abs(coalesce(value, nan)) for value in values))
    error_or_nan = when(
        has_missing_feature,
        raise_error("Only trees can rate rows with missing features"),
    ).otherwise(nan)
    return nanvl(coalesce(probability, nan), error_or_nan)
