"""Train any number of gradient-boosted models in shared passes over the data.

Rows are binned once and partitioned into blocks of bounded size, and fits are batched into small groups
(the ``team`` column). Spark holds one cell per (block, group) pair. One job per tree level aggregates the
histograms of all cells, so the job count depends on rounds and depth, not on the number of fits. Only
histograms reach the driver, and executors reduce them first unless they are tiny, so their size is bounded
by the hyperparameters. If the features have few distinct combinations, a long fit aggregates by combination
and needs only one job per round. A single long fit of depth two usually does too (see ``lookahead``).

Launching a job takes longer than processing a few blocks in a task. So when the data fits in one block,
or in at most ``MAX_BLOCKS_PER_GROUP`` for a long fit, each group trains locally in one task instead of
running a job per level. Both strategies produce identical trees.
"""

import gc
import hashlib
import math
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from promolift.boosting import lookahead
from promolift.boosting.cells import (
    BLOCK_COLUMNS,
    CELL_SCHEMA,
    FLOAT32_PRECISION,
    TaskContext,
    Cell,
    Objective,
    few_combinations,
    joint_combinations,
    pack_block,
    histograms_from_aggregates,
)
from promolift.boosting.ensemble import NODE_DTYPE, Ensemble
from promolift.boosting.growth import (
    GROWING_NODE_DTYPE,
    Bins,
    BoostingParams,
    FitSpec,
    TreeSnapshot,
    TreeGrower,
)
from promolift.boosting.sketch import sketch_columns
from promolift.functions.numeric import is_finite
from promolift.models.task import NoTrainingRowsError, TrainingTask
from promolift.session import get_parallelism
from promolift.sources.saved import TableStore
from promolift.sources.scratch import CheckpointedState, materialize

FITS_PER_GROUP = 8
MAX_BLOCKS_PER_GROUP = 5

_CELL_SPARK_SCHEMA = from_arrow_schema(CELL_SCHEMA)
_LONG_FIT_MIN_LEVELS = 20
_ROUNDS_PER_CHECKPOINT = 60
_STEPS_PER_CHECKPOINT = 10
# Re-evaluating this many tree levels in every pass is cheaper than persisting a cell with updated margins.
_LEVELS_PER_STEP = 12
# Task sizing: the minimum work (in blocks for a single fit) and the maximum number of cells per task.
_MIN_BLOCKS_PER_TASK, _MAX_CELLS_PER_TASK = 4, 64
# Skip the shuffle if doing so sends at most this many extra bins to the driver.
_BINS_WITHOUT_SHUFFLE = 20_000

# Writes cells to shared storage and returns a DataFrame that reads them back.
_PersistFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Execution:
    """Partitioning and checkpointing options. None of them affect the trained trees.

    If ``progress`` is set, margins and trees are checkpointed there every ``save_every`` rounds. A
    later call with the same data and hyperparameters resumes from the checkpoint, even if it requests
    more rounds. An incompatible checkpoint is overwritten.
    """

    progress: str | None = None
    save_every: int = 100
    rows_per_block: int = 100_000

    def __post_init__(self):
        if self.save_every < 1 or self.rows_per_block < 100:
            raise ValueError(
                "Expected at least one round between saves, and at least 100 rows per block"
            )

    def within(self, name: str) -> "Execution":
        """Return a copy that checkpoints to the subdirectory ``name``, for jobs with several training runs."""
        return replace(self, progress=self.progress and f"{self.progress}/{name}")


@dataclass(frozen=True)
class Training:
    """Training state after ``rounds`` rounds, of which the first ``reused_rounds`` come from an earlier run.

    ``signature`` fingerprints the data and hyperparameters, and is used to match checkpoints to this run.
    The trees of the warm-start model ``start`` count as the first rounds of every fit.
    """

    cells: DataFrame
    assignment: TaskContext
    features: tuple[str, ...]
    blocks: int
    signature: str
    rounds: int = 0
    reused_rounds: int = 0
    start: Ensemble | None = None

    def continued(
        self,
        fit_indices: Sequence[int],
        rounds: int,
        execution: Execution = Execution(),
    ) -> "Training":
        """Continue training only the fits at ``fit_indices``, reindexed in that order, up to ``rounds`` in total.

        They retain their margins and are regrouped, so dropped fits add no further cost. Trees are not retained.
        """
        fits, fit_indices = [
            fit for group in self.assignment.teams for fit in group
        ], list(fit_indices)
        if (
            not fit_indices
            or len(set(fit_indices) & set(range(len(fits)))) < len(fit_indices)
            or rounds < self.rounds
        ):
            raise ValueError(
                "Expected the places of one or more different fits, and no fewer rounds than are done"
            )
        cells_without_trees = self.cells.withColumn("nodes", lit(None).cast("binary"))
        subset = replace(
            self,
            cells=(
                cells_without_trees
                if fit_indices == list(range(len(fits)))
                else _regrouped(self.cells, fit_indices, self.blocks)
            ),
            assignment=self.assignment._replace(
                teams=_group_fits([fits[index] for index in fit_indices])
            ),
            signature=_compute_signature(self.signature, fit_indices),
        )
        checkpoint = _find_checkpoint(
            self.cells.sparkSession, execution, subset.signature, rounds
        )
        if checkpoint and checkpoint.note("rounds") > self.rounds:
            subset = replace(
                subset, cells=checkpoint.load(), rounds=checkpoint.note("rounds")
            )
        return _train_rounds(subset, rounds, execution)

    def ensembles(self) -> list[Ensemble]:
        """Return the trained model for each fit. Requires training with ``keep_trees=True``."""
        models, (logistic, base_margin, *_) = [], self.assignment.objective
        for group_id, node_bytes in sorted(
            self.cells.where("nodes IS NOT NULL").select("team", "nodes").collect()
        ):
            nodes = np.frombuffer(node_bytes, GROWING_NODE_DTYPE)
            for fit_index in range(len(self.assignment.teams[group_id])):
                fit_nodes = nodes[nodes["fit"] == fit_index][
                    list(NODE_DTYPE.names)
                ].astype(NODE_DTYPE)
                fit_nodes = (
                    np.concatenate([self.start.nodes, fit_nodes])
                    if self.start
                    else fit_nodes
                )
                models.append(
                    Ensemble(
                        self.features,
                        logistic,
                        base_margin,
                        np.sort(fit_nodes, order=["tree", "node"]),
                    )
                )
        return models

    def left_out_margins(self) -> DataFrame:
        """Return out-of-fold predictions: the ``fit`` index, ``label`` and ``margin`` of each fit's held-out rows."""
        return self.cells.mapInArrow(
            partial(_predict_out_of_fold, self.assignment),
            "fit long, label double, margin double",
        )


def boost(
    rows: DataFrame,
    task: TrainingTask,
    fits: Sequence[FitSpec],
    logistic: bool,
    execution: Execution = Execution(),
    fold: str | None = None,
    keep_trees: bool = True,
    start: Ensemble | None = None,
    keep_margins: bool = True,
) -> Training:
    """Train all ``fits``, which must have the same rounds and bins. ``fold`` names the fold ID column.

    Features may be null or NaN. Rows without a finite label or a positive, finite weight are
    dropped. ``rows`` is scanned three times, so it should be materialized.

    ``start`` is an optional warm-start model, possibly trained on other data, to which each fit appends
    its rounds. Its trees are evaluated once, during binning, and the new trees use their own thresholds.

    If ``keep_margins`` is false and checkpointing is disabled, the result only supports ``ensembles``.
    """
    if len({(params.rounds, params.bins) for params, _ in fits}) != 1:
        raise ValueError(
            "Fits that share their passes must have the same rounds and bins"
        )
    if start and (start.features, start.logistic, start.scaling) != (
        tuple(task.features),
        logistic,
        None,
    ):
        raise ValueError(
            "Expected a model to start from that has the same loss and the same, unscaled features"
        )
    warm_start_rounds = len(start.roots) if start else 0
    rounds = warm_start_rounds + fits[0].settings.rounds
    features = [f"feature_{index}" for index in range(len(task.features))]
    examples = _prepare_examples(rows, task, features, fold)
    summary = _summarize_examples(examples)
    blocks = math.ceil(summary.rows / execution.rows_per_block)
    # Convert to plain BoostingParams, because a subclass may not be importable on the executors.
    fits = [
        FitSpec(BoostingParams(**asdict(params)), held_out_fold)
        for params, held_out_fold in fits
    ]
    fit_groups = _group_fits(fits)

    signature_params = [
        (replace(params, rounds=1), held_out_fold) for params, held_out_fold in fits
    ]
    signature = _compute_signature(
        signature_params,
        logistic,
        summary.rows,
        summary.checksum,
        blocks,
        keep_trees,
        CELL_SCHEMA.names,
    )
    if start:
        signature = _compute_signature(
            signature, start.base_margin, start.nodes.tobytes()
        )
    if checkpoint := _find_checkpoint(rows.sparkSession, execution, signature, rounds):
        completed_rounds = checkpoint.note("rounds")
        cells = checkpoint.load()
        bins = Bins(checkpoint.note("thresholds"))
        objective = Objective(*checkpoint.note("objective"))
    else:
        sketches = sketch_columns(examples, features, "weight")
        bins = Bins([sketch.thresholds(fits[0].settings.bins) for sketch in sketches])
        objective = _objective(summary, logistic)
        if start:
            objective = objective._replace(base_margin=start.base_margin)
            examples = examples.withColumn(
                "margin", replace(start, features=tuple(features)).margin()
            )
        completed_rounds = warm_start_rounds
        cells = _build_cells(
            examples, features, bins, blocks, len(fit_groups), keep_trees
        )
    assignment = TaskContext(fit_groups, bins, objective)
    initial_state = Training(
        cells,
        assignment,
        tuple(task.features),
        blocks,
        signature,
        completed_rounds,
        start=start,
    )
    return _train_rounds(initial_state, rounds, execution, keep_margins)


def _group_fits(fits: Sequence[FitSpec]) -> list[Sequence[FitSpec]]:
    return [
        fits[offset : offset + FITS_PER_GROUP]
        for offset in range(0, len(fits), FITS_PER_GROUP)
    ]


def _compute_signature(*values) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()


def _find_checkpoint(
    spark: SparkSession, execution: Execution, signature: str, rounds: int
) -> TableStore | None:
    """Return the checkpoint if it matches ``signature`` and does not exceed ``rounds``, otherwise None."""
    checkpoint = TableStore(spark, execution.progress) if execution.progress else None
    return (
        checkpoint
        if checkpoint
        and checkpoint.note("signature") == signature
        and checkpoint.note("rounds") <= rounds
        else None
    )


def _train_rounds(
    training: Training, rounds: int, execution: Execution, keep_margins: bool = True
) -> Training:
    cells = training.cells
    assignment = training.assignment
    thresholds = [edges[1:].tolist() for edges in assignment.bins.edges]
    metadata = {
        "signature": training.signature,
        "thresholds": thresholds,
        "objective": assignment.objective,
    }
    train_in_tasks = training.blocks <= (
        MAX_BLOCKS_PER_GROUP
        if _is_long_fit(assignment, rounds - training.rounds)
        else 1
    )
    grow = (
        _grow_in_tasks
        if train_in_tasks
        else partial(_grow_in_passes, blocks=training.blocks)
    )
    save_interval = execution.save_every if execution.progress else rounds
    for completed_rounds in range(training.rounds, rounds, save_interval):
        next_rounds = range(
            completed_rounds + 1, min(completed_rounds + save_interval, rounds) + 1
        )
        if execution.progress:
            store = partial(
                TableStore(cells.sparkSession, execution.progress).save,
                rounds=next_rounds[-1],
                **metadata,
            )
        else:
            store = (
                partial(materialize, purpose="boosted-cells")
                if keep_margins
                else _materialize_trees
            )
        cells = grow(cells, assignment, next_rounds, store)
    return replace(training, cells=cells, rounds=rounds, reused_rounds=training.rounds)


def _depth(assignment: TaskContext) -> int:
    return max(fit.settings.max_depth for group in assignment.teams for fit in group)


def _is_long_fit(assignment: TaskContext, rounds: int) -> bool:
    return rounds * _depth(assignment) >= _LONG_FIT_MIN_LEVELS


def _materialize_trees(cells: DataFrame) -> DataFrame:
    return materialize(
        cells.where("nodes IS NOT NULL").select("team", "nodes"), "grown-trees"
    )


def _prepare_examples(
    rows: DataFrame, task: TrainingTask, features: Sequence[str], fold: str | None
) -> DataFrame:
    examples = rows.select(
        xxhash64(*task.key).alias("lot"),
        col(task.label).cast("double").alias("label"),
        (col(task.weight) if task.weight else lit(1)).cast("double").alias("weight"),
        (col(fold) if fold else lit(0)).alias("fold"),
        *(
            col(name).cast("double").alias(alias)
            for name, alias in zip(task.features, features)
        ),
    )
    return examples.where(
        is_finite(col("label")) & is_finite(col("weight")) & (col("weight") > 0)
    )


def _summarize_examples(examples: DataFrame) -> Row:
    summary = examples.agg(
        count("*").alias("rows"),
        F.sum(xxhash64(*examples.columns).cast("decimal(20,0)")).alias("checksum"),
        expr("sum(label * weight) / sum(weight) AS mean"),
        expr("max(label) - min(label) AS spread"),
        F.max("weight").alias("heaviest"),
    ).first()
    if not summary.rows:
        raise NoTrainingRowsError
    return summary


def _objective(summary: Row, logistic: bool) -> Objective:
    """Build the objective. The base margin is zero log-odds for classifiers and the mean label for regressors."""

    def next_power_of_two(size: float) -> float:
        return 2.0 ** math.ceil(math.log2(size))

    label_unit = FLOAT32_PRECISION * (
        1.0
        if logistic
        else next_power_of_two(summary.spread or abs(summary.mean) or 1.0)
    )
    base_margin = 0.0 if logistic else round(summary.mean / label_unit) * label_unit
    weight_scale = next_power_of_two(summary.heaviest)
    return Objective(
        logistic,
        base_margin,
        label_unit * weight_scale,
        FLOAT32_PRECISION * weight_scale,
    )


def _build_cells(
    examples: DataFrame,
    features: Sequence[str],
    bins: Bins,
    blocks: int,
    teams: int,
    keep_trees: bool,
) -> DataFrame:
    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            yield from pack_block(
                pa.Table.from_batches(block), features, bins
            ).to_batches()

    # Round-robin partitioning keeps blocks small even when keys are heavily skewed.
    partitioned = examples.repartition(blocks).withColumn("block", spark_partition_id())
    packed = partitioned.mapInArrow(
        pack_partition,
        ", ".join(
            ["block int", *(f"{name} binary" for name in (*BLOCK_COLUMNS, "margins"))]
        ),
    )
    return packed.withColumn("team", explode(sequence(lit(0), lit(teams - 1)))).select(
        (col("team") * blocks + col("block")).alias("cell"),
        "team",
        *BLOCK_COLUMNS,
        "margins",
        when((col("block") == 0) & keep_trees, lit(b"")).alias("nodes"),
    )


def _regrouped(cells: DataFrame, fit_indices: list[int], blocks: int) -> DataFrame:
    """Extract the selected fits' margins, concatenate them per new group and join them back to their blocks."""
    cells = cells.withColumn("block", col("cell") % blocks)
    # Margins and row key hashes (``lots``) have the same byte width.
    bytes_per_fit = length("lots")
    new_index = (
        array_position(lit(fit_indices), col("team") * FITS_PER_GROUP + col("member"))
        - 1
    )
    fit_margins = cells.withColumn(
        "member", explode(lit(list(range(FITS_PER_GROUP))))
    ).select(
        "block",
        new_index.alias("place"),
        substring("margins", col("member") * bytes_per_fit + 1, bytes_per_fit).alias(
            "margins"
        ),
    )
    ordered_margins = array_sort(collect_list(struct("place", "margins")))["margins"]
    grouped = fit_margins.where("place >= 0").groupBy(
        "block", expr(f"int(place div {FITS_PER_GROUP})").alias("team")
    )
    margins = grouped.agg(
        aggregate(ordered_margins, lit(b""), lambda acc, x: concat(acc, x)).alias(
            "margins"
        )
    )
    # Force a sort-merge join: both sides pack all examples into a few rows, which a broadcast would pull to the driver.
    joined = margins.join(
        cells.where("team = 0").select("block", *BLOCK_COLUMNS).hint("merge"), "block"
    )
    return joined.selectExpr(
        f"team * {blocks} + block AS cell",
        *CELL_SCHEMA.names[1:-1],
        "binary(NULL) AS nodes",
    )


def _grow_in_tasks(
    cells: DataFrame, assignment: TaskContext, rounds: range, store: _PersistFn
) -> DataFrame:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_cells = [
            Cell(record, assignment)
            for batch in batches
            for record in batch.to_pylist()
        ]
        for group_id in {cell.team for cell in partition_cells}:
            group_cells = [cell for cell in partition_cells if cell.team == group_id]
            for round_no in rounds:
                grower = TreeGrower(
                    assignment.teams[group_id], assignment.bins, round_no
                )
                while not grower.is_grown:
                    grower.extend(
                        reduce(
                            np.add,
                            (cell.histograms(grower.outline) for cell in group_cells),
                        )
                    )
                for cell in group_cells:
                    cell.add(grower.outline)
            yield from (
                pa.RecordBatch.from_pylist([cell.stored()], CELL_SCHEMA)
                for cell in group_cells
            )

    return store(
        cells.repartitionById(len(assignment.teams), "team").mapInArrow(
            train_partition, _CELL_SPARK_SCHEMA
        )
    )


def _grow_in_passes(
    table: DataFrame,
    assignment: TaskContext,
    rounds: range,
    store: _PersistFn,
    blocks: int,
) -> DataFrame:
    """Grow trees in distributed passes, holding the cells in an RDD to avoid planning thousands of short jobs.

    Margins are persisted once per step of a few rounds. Trees grown since then are shipped in the task closure.
    """
    spark, pending = table.sparkSession, ()
    partitioned = table.repartitionById(
        _tasks_per_pass(spark, assignment, blocks), "cell"
    )
    rounds_per_step = min(
        max(1, _LEVELS_PER_STEP // (_depth(assignment) * len(assignment.teams[0]))),
        _ROUNDS_PER_CHECKPOINT,
    )
    checkpoint_every = min(
        _ROUNDS_PER_CHECKPOINT // rounds_per_step, _STEPS_PER_CHECKPOINT
    )
    is_long, (fit, *other_fits) = (
        _is_long_fit(assignment, len(rounds)),
        assignment.teams[0],
    )
    use_lookahead = (
        is_long and not other_fits and fit.settings.max_depth == lookahead.DEPTH
    )
    lookahead_grower = (
        lookahead.LookaheadGrower(fit, assignment.bins) if use_lookahead else None
    )
    with closing(
        CheckpointedState(spark, partitioned.rdd.map(Row.asDict), checkpoint_every)
    ) as cells:
        combinations = (
            cells.current.map(few_combinations).reduce(joint_combinations)
            if is_long
            else None
        )
        for round_no in rounds:
            if len(pending) == rounds_per_step:
                cells.advance(partial(_apply_pending_trees, assignment, pending))
                pending = ()
            restored_cells = cells.current.map(
                partial(_restore_cell, assignment, pending)
            )
            growers = dict(
                enumerate(
                    TreeGrower(fits, assignment.bins, round_no)
                    for fits in assignment.teams
                )
            )
            if combinations:
                _grow_from_aggregates(
                    restored_cells, assignment, growers, combinations, round_no
                )
            elif lookahead_grower:
                lookahead_grower.grow(
                    growers[0],
                    round_no,
                    partial(_compute_histograms, restored_cells, assignment),
                )
            while growing := {
                group_id: grower.outline
                for group_id, grower in growers.items()
                if not grower.is_grown
            }:
                for group_id, histograms in _summed_histograms(
                    restored_cells, assignment, growing
                ).items():
                    growers[group_id].extend(histograms)
            pending += ([grower.outline for grower in growers.values()],)
        return store(
            spark.createDataFrame(
                cells.current.map(partial(_apply_pending_trees, assignment, pending)),
                _CELL_SPARK_SCHEMA,
            )
        )


def _tasks_per_pass(spark: SparkSession, assignment: TaskContext, blocks: int) -> int:
    """Choose the task count, preferring a single wave: each task adds launch overhead and a histogram per pass."""
    num_cells = blocks * len(assignment.teams)
    work_units = blocks * sum(map(len, assignment.teams))
    target_tasks = min(
        num_cells,
        spark.sparkContext.defaultParallelism,
        math.ceil(work_units / _MIN_BLOCKS_PER_TASK),
    )
    return max(target_tasks, math.ceil(num_cells / _MAX_CELLS_PER_TASK), 2)


def _grow_from_aggregates(
    cells: RDD,
    assignment: TaskContext,
    teams: Mapping[int, TreeGrower],
    combinations: list[bytes],
    round_no: int,
) -> None:
    size = sum(map(len, assignment.teams)) * len(combinations)
    for group_id, aggregates in _summed(
        cells, lambda cell: cell.tallies(combinations, round_no), set(teams), size
    ).items():
        grower = teams[group_id]
        while not grower.is_grown:
            grower.extend(
                histograms_from_aggregates(
                    aggregates, combinations, assignment.bins, grower.outline
                )
            )


def _compute_histograms(
    cells: RDD, assignment: TaskContext, outlines: Sequence[TreeSnapshot]
) -> list[np.ndarray]:
    """Compute the histogram of each snapshot's one requested node, for a single fit.

    A root snapshot starts a new round with its own row sample.
    """

    def compute_cell_histograms(cell: Cell) -> np.ndarray:
        histograms = []
        for snapshot in outlines:
            if not snapshot.depth:
                cell.begin_round()
            histograms.append(cell.histograms(snapshot))
        return np.stack(histograms)

    return list(
        _summed(
            cells,
            compute_cell_histograms,
            {0},
            len(outlines) * len(assignment.bins.feature),
        )[0]
    )


def _summed_histograms(
    cells: RDD, assignment: TaskContext, growing: Mapping[int, TreeSnapshot]
) -> dict[int, np.ndarray]:
    size = sum(len(snapshot.wanted) for snapshot in growing.values()) * len(
        assignment.bins.feature
    )
    return _summed(
        cells, lambda cell: cell.histograms(growing[cell.team]), set(growing), size
    )


def _summed(
    cells: RDD, measure: Callable[[Cell], np.ndarray], teams: Collection[int], size: int
) -> dict[int, np.ndarray]:
    """Sum ``measure`` over the cells of each group in ``teams``. ``size`` is the total bin count across groups."""

    def sum_partition(
        partition_cells: Iterable[Cell],
    ) -> Iterable[tuple[int, np.ndarray]]:
        # A reused Python worker runs GC after each task, and scanning its loaded modules takes longer than a pass.
        if not gc.get_freeze_count():
            gc.freeze()
        return _sum_by_group(
            (cell.team, measure(cell)) for cell in partition_cells if cell.team in teams
        ).items()

    partial_sums, num_partitions = (
        cells.mapPartitions(sum_partition),
        cells.getNumPartitions(),
    )
    if (num_partitions - 1) * size > _BINS_WITHOUT_SHUFFLE:
        partial_sums = partial_sums.reduceByKey(
            np.add, min(num_partitions, len(teams)), partitionFunc=int
        )
    return _sum_by_group(
        (group_id, _decompress_sums(*compressed))
        for group_id, compressed in partial_sums.mapValues(_compress_sums).collect()
    )


def _compress_sums(sums: np.ndarray) -> tuple[tuple[int, ...], bytes]:
    """Byte-shuffle and compress the sums. Rounded sums have trailing zeros and similar exponents, so they shrink well."""
    return sums.shape, zlib.compress(
        sums.ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_sums(shape: tuple[int, ...], compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(float)
        .reshape(shape)
    )


def _sum_by_group(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    sums = {}
    for group_id, histograms in partial_sums:
        sums[group_id] = sums.get(group_id, 0) + histograms
    return sums


def _restore_cell(
    assignment: TaskContext, pending: Sequence[Sequence[TreeSnapshot]], stored: dict
) -> Cell:
    """Deserialize a cell and apply the ``pending`` trees, which are indexed by round and then by group."""
    return reduce(
        Cell.add,
        (round_trees[stored["team"]] for round_trees in pending),
        Cell(stored, assignment),
    )


def _apply_pending_trees(
    assignment: TaskContext, pending: Sequence[Sequence[TreeSnapshot]], stored: dict
) -> dict:
    return _restore_cell(assignment, pending, stored).stored()


def _predict_out_of_fold(
    assignment: TaskContext, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for record in (record for batch in batches for record in batch.to_pylist()):
        cell = Cell(record, assignment)
        fit_indices, row_indices = np.nonzero(cell.is_left_out)
        columns = [
            record["team"] * FITS_PER_GROUP + fit_indices,
            cell.labels[row_indices].astype(float),
            cell.margins[fit_indices, row_indices],
        ]
        yield pa.record_batch(columns, names=["fit", "label", "margin"])
