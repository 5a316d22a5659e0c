"""Train, tune and compare classifiers. The default task predicts whether an offer lifts a member's spend."""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from statistics import fmean
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_list, lit

from promolift.boosting.curve import staged_aucs, staged_losses
from promolift.boosting.ensemble import Ensemble
from promolift.boosting.training import Execution
from promolift.models.learners import (
    BoostedClassifier,
    Learner,
    Model,
    drop_incomplete_rows,
    with_verdict,
)
from promolift.models.task import SUCCESS_TASK, TrainingTask
from promolift.models.validation import CrossBoosting, cross_predict, deal_folds
from promolift.operators import metrics
from promolift.operators.training_table import FOLDS, SEED, with_holdout
from promolift.session import run_concurrently
from promolift.sources.saved import ModelStore
from promolift.sources.tables import create_small_dataframe

TEST_SHARE = 0.2

ParamGrid = Mapping[str, Sequence]

# Hyperparameter grids for BoostedClassifier: the default, and a wider one for exploration.
PARAM_GRID = MappingProxyType(
    {"max_depth": (2, 5, 7), "min_child_weight": (2, 3, 4), "gamma": (0.2, 0.4, 0.6)}
)
WIDE_PARAM_GRID = MappingProxyType({**PARAM_GRID, "gamma": (0.0, 0.1, 0.2, 0.3, 0.4)})


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its total train and test row count and its holdout accuracy.

    ``reused_rounds`` is the number of boosting rounds restored from a checkpoint.
    """

    model: Model
    row_count: int
    test_accuracy: float | None
    reused_rounds: int = 0

    def save(self, store: ModelStore, **notes) -> None:
        store.save(
            self.model,
            row_count=self.row_count,
            test_accuracy=self.test_accuracy,
            **notes,
        )

    @classmethod
    def load(cls, store: ModelStore) -> "Classifier":
        return cls(store.load(), store.note("row_count"), store.note("test_accuracy"))


@dataclass(frozen=True)
class SearchResult:
    """The mean cross-validated ROC AUC of every candidate, and the refitted best candidate.

    Single-class folds have no AUC and are excluded from the mean.
    """

    mean_auc: dict[BoostedClassifier, float | None]
    best: BoostedClassifier
    classifier: Classifier

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate. Test accuracy is set only for the best, as the others are not refitted."""
        rows = []
        for candidate, auc in self.mean_auc.items():
            accuracy = self.classifier.test_accuracy if candidate == self.best else None
            params = (
                candidate.max_depth,
                candidate.min_child_weight,
                candidate.gamma,
                candidate.rounds,
            )
            rows.append((*params, auc, candidate == self.best, accuracy))
        param_schema = "max_depth int, min_child_weight int, gamma double, rounds int"
        return create_small_dataframe(
            spark,
            rows,
            f"{param_schema}, mean_auc double, is_best boolean, test_accuracy double",
        )


def split_rows(
    table: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    task: TrainingTask = SUCCESS_TASK,
) -> DataFrame:
    """Drop rows with a missing feature or label, and flag the holdout set with ``is_test``."""
    return with_holdout(
        drop_incomplete_rows(table, [*task.features, task.label]),
        test_share,
        seed,
        task.key,
    )


def _evaluate_on_holdout(
    model: Model, rows: DataFrame, task: TrainingTask
) -> Classifier:
    is_correct = (col("predicted") == col(task.label).cast("boolean")).cast("int")
    (accuracy,) = (
        with_verdict(model, rows.filter("is_test")).agg(avg(is_correct)).first()
    )
    return Classifier(model, rows.count(), accuracy)


def train(
    rows: DataFrame,
    learner: Learner,
    task: TrainingTask = SUCCESS_TASK,
    execution: Execution = Execution(),
) -> Classifier:
    """Fit on the training set from ``split_rows`` and measure accuracy on the holdout set.

    ``execution`` controls how boosted trees checkpoint and resume training.
    """
    training_rows = rows.filter("NOT is_test")
    if not isinstance(learner, BoostedClassifier):
        return _evaluate_on_holdout(learner.fit(training_rows, task), rows, task)
    training = learner.train(training_rows, task, execution)
    return replace(
        _evaluate_on_holdout(training.ensembles()[0], rows, task),
        reused_rounds=training.reused_rounds,
    )


def tune(
    rows: DataFrame,
    base: BoostedClassifier,
    grid: ParamGrid = PARAM_GRID,
    task: TrainingTask = SUCCESS_TASK,
    folds: int = FOLDS,
    execution: Execution = Execution(),
) -> SearchResult:
    """Run a grid search on the training set. All candidates share the same stratified folds and passes over the data."""
    candidates = _expand_grid(base, grid)
    cv_scores = cross_predict(
        rows.filter("NOT is_test"), candidates, task, col(task.label), folds, execution
    )
    return _refit_best(
        rows,
        {candidates[index]: auc for index, auc in _mean_aucs(cv_scores).items()},
        task,
        execution,
    )


def successive_halving_search(
    rows: DataFrame,
    base: BoostedClassifier,
    grid: ParamGrid = WIDE_PARAM_GRID,
    task: TrainingTask = SUCCESS_TASK,
    folds: int = FOLDS,
    execution: Execution = Execution(),
    factor: int = 3,
) -> SearchResult:
    """Search ``grid`` and the number of rounds by successive halving (Jamieson and Talwalkar, 2016).

    All candidates train for a few rounds in the first rung. After each rung, the top 1 / ``factor`` resume
    from their margins and train to ``factor`` times the rounds, until the last rung reaches ``base.rounds``.
    Each candidate is reported once per rung it completed, and the best entry overall is refitted, which
    acts as early stopping. Ties are broken by fewer rounds, then by grid order.

    This trains far fewer trees than ``tune``, but may eliminate a candidate that converges slowly.
    """
    if factor < 2 or "rounds" in grid:
        raise ValueError(
            "Expected a factor of 2 or more, and a grid that leaves the rounds to the race"
        )
    candidates = _expand_grid(base, grid)
    rungs = [base.rounds]
    while factor ** len(rungs) <= len(candidates) and rungs[0] > 1:
        rungs.insert(0, math.ceil(rungs[0] / factor))

    fold_rows = deal_folds(rows.filter("NOT is_test"), task, col(task.label), folds)
    initial_candidates = {
        index: replace(candidate, rounds=rungs[0])
        for index, candidate in enumerate(candidates)
    }
    cv_run = CrossBoosting.of(
        fold_rows, initial_candidates, task, folds, execution.within(f"heat-{rungs[0]}")
    )
    mean_auc = {}
    for rounds, next_rounds in itertools.zip_longest(rungs, rungs[1:]):
        rung_aucs = _mean_aucs(cv_run.scores())
        mean_auc |= {
            replace(candidates[index], rounds=rounds): auc
            for index, auc in rung_aucs.items()
        }
        if next_rounds:
            ranking = sorted(rung_aucs, key=lambda index: -(rung_aucs[index] or 0.0))
            promoted = ranking[: math.ceil(len(ranking) / factor)]
            cv_run = cv_run.continued(
                promoted, next_rounds, execution.within(f"heat-{next_rounds}")
            )
    return _refit_best(rows, mean_auc, task, execution)


def _expand_grid(base: BoostedClassifier, grid: ParamGrid) -> list[BoostedClassifier]:
    return [
        replace(base, **dict(zip(grid, values)))
        for values in itertools.product(*grid.values())
    ]


def _mean_aucs(cv_scores: DataFrame) -> dict[int, float | None]:
    """Return each candidate's mean ROC AUC across folds, ordered by candidate index."""
    fold_aucs = metrics.roc_auc(
        cv_scores.withColumn("label", col("label") > 0),
        "label",
        "score",
        ["candidate", "fold"],
    )
    # fmean sums exactly, so equivalent candidates tie and the first one is selected.
    candidate_aucs = (
        fold_aucs.groupBy("candidate").agg(collect_list("roc_auc")).collect()
    )
    return {
        candidate: fmean(aucs) if aucs else None
        for candidate, aucs in sorted(candidate_aucs)
    }


def _refit_best(
    rows: DataFrame,
    mean_auc: dict[BoostedClassifier, float | None],
    task: TrainingTask,
    execution: Execution,
) -> SearchResult:
    best = max(mean_auc, key=lambda candidate: mean_auc[candidate] or 0.0)
    return SearchResult(mean_auc, best, train(rows, best, task, execution))


def learning_curve(
    model: Ensemble, rows: DataFrame, label: str = SUCCESS_TASK.label
) -> DataFrame:
    """Return the mean ``train_loss`` and ``test_loss`` and the exact ``test_auc`` after each ``round_no``."""
    label_col = col(label).cast("boolean")
    training_rows = rows.filter("NOT is_test")
    test_rows = rows.filter("is_test")
    train_loss = staged_losses(model, training_rows, label_col).withColumnRenamed(
        "loss", "train_loss"
    )
    test_loss = staged_losses(model, test_rows, label_col).withColumnRenamed(
        "loss", "test_loss"
    )
    test_auc = staged_aucs(model, test_rows, label_col).withColumnRenamed(
        "roc_auc", "test_auc"
    )
    return train_loss.join(test_loss, "round_no", "full").join(
        test_auc, "round_no", "left"
    )


def load_or_train(
    rows: DataFrame,
    learner: Learner,
    location: str,
    retrain: bool = False,
    grid: ParamGrid | None = None,
    task: TrainingTask = SUCCESS_TASK,
    notes: Mapping[str, object] = MappingProxyType({}),
    execution: Execution = Execution(),
) -> Classifier:
    """Load the classifier saved at ``location`` or, if ``retrain`` is set, train a new one and overwrite it.

    ``rows`` may be any output of ``split_rows``; ``task`` specifies its feature and label columns.
    If ``grid`` is given, training runs a grid search with the learner's hyperparameters as the base.
    ``execution`` applies only to boosted trees.
    """
    store = ModelStore(rows.sparkSession, location)
    if not retrain:
        return Classifier.load(store)
    if grid:
        classifier = tune(rows, learner, grid, task, execution=execution).classifier
    else:
        classifier = train(rows, learner, task, execution)
    classifier.save(store, **notes)
    return classifier


def compare_models(
    rows: DataFrame, models: Mapping[str, Model], label: str = SUCCESS_TASK.label
) -> DataFrame:
    """Return holdout confusion counts, accuracy and ROC AUC for each model and a ``majority`` class baseline."""
    majority_class = bool(
        rows.filter("NOT is_test").agg(avg(col(label).cast("int")) > 0.5).first()[0]
    )
    holdout = rows.filter("is_test")
    predictions = {name: with_verdict(model, holdout) for name, model in models.items()}
    predictions["majority"] = holdout.withColumns(
        {"probability": lit(0.5), "predicted": lit(majority_class)}
    )
    named_predictions = (
        df.withColumn("model_name", lit(name)) for name, df in predictions.items()
    )
    scored = reduce(DataFrame.unionByName, named_predictions)
    return (
        metrics.confusion_counts(scored, label, "predicted", ["model_name"])
        .join(
            metrics.roc_auc(scored, label, "probability", ["model_name"]), "model_name"
        )
        .selectExpr(
            "model_name",
            *metrics.CONFUSION_CELLS,
            "(tn + tp) / (tn + fp + fn + tp) AS accuracy",
            "roc_auc",
        )
    )


def train_all(
    rows: DataFrame, learners: Mapping[str, Learner], task: TrainingTask = SUCCESS_TASK
) -> dict[str, Classifier]:
    """Train several classifiers concurrently on the same split."""
    classifiers = run_concurrently(
        rows.sparkSession,
        *(partial(train, rows, learner, task) for learner in learners.values()),
    )
    return dict(zip(learners, classifiers))
