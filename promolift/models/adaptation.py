"""Adapt a boosted classifier to new data, such as another market or a later month.

The existing trees are kept, and additional trees are fitted to the model's errors on the new data. Their number
is chosen by cross-validation: all folds resume from their margins a few rounds at a time, in shared passes,
until the validation loss stops improving. The original training data is not needed.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from promolift.boosting.ensemble import Ensemble
from promolift.boosting.growth import FitSpec
from promolift.boosting.training import Execution, boost
from promolift.models.learners import BoostedClassifier
from promolift.models.task import SUCCESS_TASK, TrainingTask
from promolift.models.validation import CrossBoosting, deal_folds
from promolift.operators.metrics import log_loss
from promolift.operators.training_table import FOLDS


@dataclass(frozen=True)
class EarlyStopping:
    """Evaluate the loss over ``folds`` at intervals of ``every`` rounds; stop after ``patience`` checks without improvement."""

    every: int = 10
    patience: int = 2
    folds: int = FOLDS

    def __post_init__(self):
        if min(self.every, self.patience, self.folds - 1) < 1:
            raise ValueError(
                "Expected a positive interval and patience, and at least two folds"
            )


@dataclass(frozen=True)
class AdaptationResult:
    """The adapted model, and the cross-validated log loss for each number of added trees that was evaluated."""

    model: Ensemble
    added_trees: int
    losses: dict[int, float]


def adapt_model(
    model: Ensemble,
    rows: DataFrame,
    learner: BoostedClassifier = BoostedClassifier(),
    task: TrainingTask = SUCCESS_TASK,
    early_stopping: EarlyStopping = EarlyStopping(),
    execution: Execution = Execution(),
) -> AdaptationResult:
    """Extend ``model`` by the number of rounds, up to ``learner.rounds``, that minimizes cross-validated loss on ``rows``.

    Ties favor fewer trees. If extra trees do not help, or no row has a label, the model is returned unchanged.
    Feature values may be missing. With a checkpoint location, an interrupted call resumes from its last evaluation.
    """
    if task.weight:
        raise ValueError(
            "Expected a task without weights, since all left-out rows count alike"
        )
    folds_df = deal_folds(
        rows.dropna(subset=task.label), task, col(task.label), early_stopping.folds
    )
    if folds_df.isEmpty():
        return AdaptationResult(model, 0, {})
    losses = _cv_losses_with_early_stopping(
        model, folds_df, learner, task, early_stopping, execution
    )
    if added_trees := min(losses, key=losses.get):
        fit_specs = [FitSpec(replace(learner, rounds=added_trees))]
        (model,) = boost(
            folds_df,
            task,
            fit_specs,
            learner.logistic,
            execution.within("refit"),
            start=model,
        ).ensembles()
    return AdaptationResult(model, added_trees, losses)


def _cv_losses_with_early_stopping(
    model: Ensemble,
    folds_df: DataFrame,
    learner: BoostedClassifier,
    task: TrainingTask,
    early_stopping: EarlyStopping,
    execution: Execution,
) -> dict[int, float]:
    losses = {
        0: _mean_loss(
            folds_df.select(
                col(task.label).alias("label"), model.margin().alias("score")
            )
        )
    }
    cv = None
    for added_trees in [
        *range(early_stopping.every, learner.rounds, early_stopping.every),
        learner.rounds,
    ]:
        step_execution = execution.within(f"added-{added_trees}")
        if cv is None:
            cv = CrossBoosting.of(
                folds_df,
                {0: replace(learner, rounds=added_trees)},
                task,
                early_stopping.folds,
                step_execution,
                model,
            )
        else:
            cv = cv.continued(
                cv.candidates, len(model.roots) + added_trees, step_execution
            )
        losses[added_trees] = _mean_loss(cv.scores())
        if (
            added_trees - min(losses, key=losses.get)
            >= early_stopping.patience * early_stopping.every
        ):
            break
    return losses


def _mean_loss(scored: DataFrame) -> float:
    """Return the mean log loss, summed as decimals so that partitioning and row order cannot break ties between losses."""
    loss = log_loss(col("label"), col("score")).cast("decimal(24,12)")
    return float(scored.agg(avg(loss)).first()[0])
