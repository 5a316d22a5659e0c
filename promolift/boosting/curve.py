"""Loss and exact ROC AUC after each boosting round, without materializing a row per example and round.

Losses are pre-aggregated within each partition. For the AUC, each task sorts its margins for every round
and range-partitions them into slices. Only these packed sorted runs are shuffled, and a task ranks one
slice of one round at a time. Slice boundaries come from a sample, which affects skew but not the result.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, zeroifnull

from promolift.boosting.ensemble import Ensemble
from promolift.session import get_parallelism

ROWS_PER_TASK = 25_000
ROWS_PER_SLICE = 250_000
MAX_SLICES = 400

_MARGINS_PER_TASK = 10_000_000
_SAMPLES_PER_SLICE = 100
_RUNS_SCHEMA = "round_no int, slice int, negatives binary, positives binary"
_RANK_STATS_SCHEMA = (
    "round_no int, slice int, negatives double, positives double, wins double"
)


def staged_losses(model: Ensemble, rows: DataFrame, label: Column) -> DataFrame:
    """Compute the mean log ``loss`` after each ``round_no``. Null labels are treated as false."""

    def sum_batch_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values, labels = _examples_to_numpy(batch)
            signs = np.where(labels, -1.0, 1.0)
            sums = [
                (np.maximum(margins * signs, 0) + np.log1p(np.exp(-abs(margins)))).sum()
                for margins in model.stages(values)
            ]
            rounds = np.arange(1, len(sums) + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "round_no": rounds,
                    "loss": sums,
                    "rows": np.full(len(sums), len(batch)),
                }
            )

    examples = _select_examples(model, rows, coalesce(label, lit(False))).repartition(
        get_parallelism(rows.sparkSession)
    )
    partial_sums = examples.mapInArrow(
        sum_batch_losses, "round_no int, loss double, rows long"
    )
    return partial_sums.groupBy("round_no").agg(
        (F.sum("loss") / F.sum("rows")).alias("loss")
    )


def staged_aucs(model: Ensemble, rows: DataFrame, label: Column) -> DataFrame:
    """Compute ``roc_auc`` on the labelled rows after each ``round_no``. It is null if either class is absent."""
    examples = _select_examples(model, rows.filter(label.isNotNull()), label)
    count = max(1, examples.count())
    cuts = _compute_slice_boundaries(model, examples, count)
    runs = examples.repartition(math.ceil(count / ROWS_PER_TASK)).mapInArrow(
        partial(_build_sorted_runs, model, cuts), _RUNS_SCHEMA
    )
    n_partitions = max(
        get_parallelism(rows.sparkSession),
        math.ceil(count * len(cuts) / _MARGINS_PER_TASK),
    )
    rank_stats = (
        runs.repartition(n_partitions, "round_no", "slice")
        .groupBy("round_no", "slice")
        .applyInArrow(_compute_rank_stats, _RANK_STATS_SCHEMA)
    )
    preceding_window = (
        Window.partitionBy("round_no")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    auc = expr(
        "try_divide(sum(wins + positives * below), sum(positives) * sum(negatives)) AS roc_auc"
    )
    return (
        rank_stats.withColumn(
            "below", zeroifnull(F.sum("negatives").over(preceding_window))
        )
        .groupBy("round_no")
        .agg(auc)
    )


def _select_examples(model: Ensemble, rows: DataFrame, label: Column) -> DataFrame:
    feature_cols = (
        col(name).cast("double").alias(f"feature_{index}")
        for index, name in enumerate(model.features)
    )
    return rows.select(*feature_cols, label.alias("label"))


def _examples_to_numpy(
    examples: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    *values, labels = (
        column.to_numpy(zero_copy_only=False) for column in examples.columns
    )
    return np.array(values), labels


def _compute_slice_boundaries(
    model: Ensemble, examples: DataFrame, count: int
) -> np.ndarray:
    """Estimate the margin quantiles that separate the slices in each round."""
    n_slices = min(math.ceil(count / ROWS_PER_SLICE), MAX_SLICES)
    sample = (
        examples.sample(
            min(1.0, n_slices * _SAMPLES_PER_SLICE / count), seed=0
        ).toArrow()
        if n_slices > 1
        else ()
    )
    if not len(sample):
        return np.zeros((len(model.roots), 0))
    quantile_indices = np.arange(1, n_slices) * len(sample) // n_slices
    return np.array(
        [
            np.sort(margins)[quantile_indices]
            for margins in model.stages(_examples_to_numpy(sample)[0])
        ]
    )


def _build_sorted_runs(
    model: Ensemble, cuts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := list(filter(len, batches))):
        return
    values, labels = _examples_to_numpy(pa.Table.from_batches(non_empty_batches))
    slice_ids = np.arange(cuts.shape[1] + 1, dtype=np.int32)
    n_negatives = np.count_nonzero(~labels)
    for round_index, margins in enumerate(
        model.stages(values.take(labels.argsort(), axis=1))
    ):
        runs = {
            "round_no": np.full_like(slice_ids, round_index + 1),
            "slice": slice_ids,
        }
        for name, class_margins in zip(
            ("negatives", "positives"), np.split(margins, [n_negatives])
        ):
            distinct_margins, counts = np.unique(class_margins, return_counts=True)
            slice_ends = distinct_margins.searchsorted(cuts[round_index])
            runs[name] = list(
                map(
                    _compress_run,
                    np.split(distinct_margins, slice_ends),
                    np.split(counts, slice_ends),
                )
            )
        yield pa.record_batch(runs)


def _compress_run(margins: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted margins and pack them with their counts, split into byte planes so they compress well."""
    deltas = np.diff(margins.view(np.int64), prepend=0).view(np.uint8).reshape(-1, 8)
    return np.vstack(
        [
            deltas.T.copy(),
            counts.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.copy(),
        ]
    ).tobytes()


def _merged(runs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode and merge packed runs, returning the margins in ascending order and their counts."""
    run_planes = [
        np.frombuffer(run, np.uint8).reshape(12, -1) for run in runs.to_pylist()
    ]
    margins = np.concatenate(
        [planes[:8].T.copy().view(np.int64).cumsum() for planes in run_planes]
    ).view(float)
    counts = np.concatenate(
        [planes[8:].T.copy().view(np.uint32).ravel() for planes in run_planes]
    )
    order = margins.argsort()
    return margins[order], counts[order].astype(float)


def _compute_rank_stats(runs: pa.Table) -> pa.Table:
    """Compute a slice's class counts and Mann-Whitney U (``wins``): pairs where the positive ranks higher, ties as 0.5."""
    (neg_margins, neg_counts), (pos_margins, pos_counts) = _merged(
        runs["negatives"]
    ), _merged(runs["positives"])
    cumulative_negatives = np.append(0.0, neg_counts.cumsum())
    negatives_below = (
        sum(
            cumulative_negatives[neg_margins.searchsorted(pos_margins, side)]
            for side in ("left", "right")
        )
        / 2
    )
    stats = {
        "negatives": [cumulative_negatives[-1]],
        "positives": [pos_counts.sum()],
        "wins": [(pos_counts * negatives_below).sum()],
    }
    return pa.table(
        {"round_no": runs["round_no"][:1], "slice": runs["slice"][:1], **stats}
    )
