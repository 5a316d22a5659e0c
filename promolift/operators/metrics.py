"""Exact evaluation metrics, computed for any number of models at once.

``group_cols`` lists the columns that identify a model; if empty, the whole table is treated as one model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
)

from promolift.functions.numeric import is_finite
from promolift.operators.skew import with_running_sums, with_slice
from promolift.sources.scratch import materialize

# The cells of a confusion matrix, as (label, prediction).
CONFUSION_CELLS = {
    "tn": (False, False),
    "fp": (False, True),
    "fn": (True, False),
    "tp": (True, True),
}


def confusion_counts(
    scored: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` over the rows with a non-null prediction."""
    cells = (
        count_if((col(label_col) == actual) & (col(prediction_col) == predicted)).alias(
            name
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return (
        scored.filter(col(prediction_col).isNotNull()).groupBy(*group_cols).agg(*cells)
    )


def confusion_matrix(
    scored: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the confusion matrix in long format: four rows per model, including zero counts."""
    cells = (
        struct(
            lit(actual).alias(label_col),
            lit(predicted).alias(prediction_col),
            col(name).alias("row_count"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scored, label_col, prediction_col, group_cols).select(
        *group_cols, inline(array(*cells))
    )


def accuracy(
    scored: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute accuracy along with the majority-class baseline accuracy."""
    return confusion_counts(scored, label_col, prediction_col, group_cols).select(
        *group_cols,
        expr("tn + fp + fn + tp AS n"),
        expr("tn + tp AS correct"),
        expr("try_divide(tn + tp, tn + fp + fn + tp) AS accuracy"),
        expr(
            "try_divide(greatest(tn + fp, fn + tp), tn + fp + fn + tp) AS majority_accuracy"
        ),
    )


def roc_auc(
    scored: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC: the fraction of positive-negative pairs where the positive scores higher (ties count half).

    Avoids a pairwise join and score binning by multiplying the positives at each distinct score by
    the cumulative count of negatives below it.
    """
    counts = (
        scored.filter(col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(
            count_if(col(label_col)).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    sliced = with_slice(materialize(counts, "score-counts"), score_col)
    cumulative = with_running_sums(
        sliced,
        group_cols,
        ["slice"],
        [score_col],
        {"negatives_so_far": col("negatives")},
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_so_far") - col("negatives") / 2)
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("roc_auc"),
    )


def log_loss(label: Column, log_odds: Column) -> Column:
    """Compute the negative log-likelihood of the label, without overflow for extreme log-odds."""
    negative_margin = when(label.cast("boolean"), -log_odds).otherwise(log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(log_odds)))


def regression_errors(
    scored: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``mae`` and ``r2`` over rows with a finite label and prediction. Constant labels give a null ``r2``."""
    actual = col(label_col)
    error = col(label_col) - col(prediction_col)
    unexplained_variance_ratio = try_divide(avg(error * error), var_pop(actual))
    return (
        scored.filter(is_finite(actual) & is_finite(col(prediction_col)))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            avg(F.abs(error)).alias("mae"),
            when(F.min(actual) < F.max(actual), 1 - unexplained_variance_ratio).alias(
                "r2"
            ),
        )
    )
