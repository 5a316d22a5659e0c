"""Mix sources to target weights, interleaved evenly across a training run.

Each source's documents are shuffled once per epoch and split into blocks with a fixed word count. The
last block is truncated at the source's target. Blocks are scheduled with a low-discrepancy sequence:
each source owns an interval of [0, 1), slot n goes to the source whose interval contains the fractional
part of n times the golden ratio, and a source's r-th slot takes its r-th block. Any contiguous range of
slots therefore matches the target proportions to within a few blocks. Everything here runs in the JVM.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from promolift.llm.rows import hash_range_bucket, repeat_rows, row_key
from promolift.llm.text import text_or_empty, split_words
from promolift.operators.skew import broadcast_if_small, with_running_sums
from promolift.session import get_parallelism
from promolift.sources.scratch import materialize

_GOLDEN_FRACTION = Decimal("0.618033988749894848")
# Gaps between the first m points are smaller than 2 / m, so this factor gives every source at least one point per block.
_POINTS_PER_BLOCK = 2
_CELLS = 1024


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. The output word count is ``share`` times that of the corpus.

    ``weights`` maps sources to weights; unlisted sources get weight 0. If it is a sequence, it is cycled
    over the sources in code point order, nulls last. Each source is capped at ``max_epochs`` times its
    word count, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.share < 0
            or min(self.max_epochs, self.block_words) < 1
        ):
            raise ValueError(
                "Expected weights and a share that are not negative, and positive limits"
            )


class MixPlan(NamedTuple):
    """``documents`` has one row per input row: row, row_key, doc_id, source, size, source_size, target, taken.

    ``pieces`` defines the mix, with its order given by slot and offset. Each row has row, doc_id, source,
    epoch, and the word range (first_word, n_words) that the document contributes to that slot.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Select word ranges from the documents (doc_id, text, source) and assign their positions in the mix.

    Every source, however small, meets its target to the nearest word. The result is deterministic for
    the given rows and seed. Null and blank texts have size 0 and are not selected; very long texts span
    multiple blocks. A null source is treated as its own source. Duplicate rows, and rows with null or
    duplicate ids, count as separate documents. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = materialize(
        _compute_document_sizes(documents).withColumn(
            "row", monotonically_increasing_id()
        ),
        "document_sizes",
    )
    source_targets = materialize(
        _compute_source_targets(doc_sizes, config), "source_targets"
    )
    docs_with_targets = doc_sizes.join(broadcast_if_small(source_targets), "origin")
    blocks = _split_into_blocks(docs_with_targets, config)
    schedule = _schedule_blocks(source_targets, config)
    pieces = blocks.join(_assign_dense_slots(schedule), ["origin", "block"])
    selected_word_counts = (
        blocks.join(schedule, ["origin", "block"])
        .groupBy("row")
        .agg(F.sum("n_words").alias("taken"))
    )
    return MixPlan(
        docs_with_targets.join(selected_word_counts, "row", "left")
        .fillna({"taken": 0})
        .select(
            "row",
            "row_key",
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "taken",
        ),
        pieces.select(
            "slot",
            "offset",
            "row",
            "doc_id",
            "origin.source",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row, with all its columns, as many times as ``plan_mix`` selects it.

    Texts are never truncated: the document cut off by a source's last block is included if at least half
    of it is selected. Use ``training_order`` to order the result. Empty input returns no rows.
    """
    selected_docs = plan_mix(documents, config).documents.filter("taken > 0")
    repeat_count = F.sum(floor(col("taken") / col("size") + 0.5))
    return repeat_rows(
        documents, selected_docs.groupBy("row_key").agg(repeat_count.alias("times"))
    )


def training_order(mixed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return a row_key and a ``position`` sort key for each row of an already mixed set of whole documents.

    Copies of a row are assigned to successive epochs, which are shuffled as in ``plan_mix``. Each copy takes
    the position of its first word. Null and blank texts count as one word, and empty input returns no rows.
    """
    doc_sizes = _compute_document_sizes(mixed_docs).withColumn(
        "size", greatest("size", lit(1))
    )
    doc_counts = materialize(
        doc_sizes.groupBy("row_key", "origin", "content", "size").count(),
        "document_sizes",
    )
    source_targets = materialize(
        doc_counts.groupBy("origin").agg(expr("sum(size * count) AS quota")),
        "source_targets",
    )
    copies = doc_counts.withColumn(
        "epoch", explode(sequence(lit(0), col("count").cast("int") - 1))
    )
    shuffled = _with_shuffle_key(copies, config).withColumn(
        "epoch", col("epoch") % config.max_epochs
    )
    cumulative = with_running_sums(
        shuffled,
        ["origin"],
        ["epoch", "slice"],
        ["lot", "row_key"],
        {"passed": col("size")},
    )
    with_start_block = cumulative.withColumn(
        "block", expr(f"(passed - size) div {config.block_words}")
    )
    position = expr(
        f"point * {config.block_words} + (passed - size) % {config.block_words} AS position"
    )
    return with_start_block.join(
        _schedule_blocks(source_targets, config), ["origin", "block"]
    ).select("row_key", position)


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    return documents.select(
        row_key(documents).alias("row_key"),
        "doc_id",
        struct("source").alias("origin"),
        xxhash64("doc_id", "text").alias("content"),
        size(split_words(text_or_empty())).cast("long").alias("size"),
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate words by weight, up to each source's cap. The unpartitioned windows see only one row per source.

    Uses water-filling: sources reach their caps in order of size / weight. For each source, compute the words
    per unit weight assuming all earlier sources are capped and the rest split the remainder. The maximum of
    these candidates is the true level.
    """
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    word_cap = col("source_size") * config.max_epochs
    cap_order = Window.orderBy(
        try_divide("source_size", "weight").asc_nulls_last(), "origin"
    )
    all_sources = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = zeroifnull(
        F.sum(word_cap).over(cap_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    capped_weight = zeroifnull(
        F.sum("weight").over(cap_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    level = try_divide(
        F.sum("source_size").over(all_sources) * config.share - capped_words,
        F.sum("weight").over(all_sources) - capped_weight,
    )
    target = least(
        word_cap.cast("double"),
        col("weight") * zeroifnull(F.max("level").over(all_sources)),
    )
    weighted = source_sizes.withColumn(
        "weight", _source_weight(config.weights)
    ).withColumn("level", level)
    return weighted.select(
        "origin",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    )


def _schedule_blocks(source_targets: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each ``block`` of each source's word quota to a ``point``, an index into the golden ratio sequence."""
    spark = source_targets.sparkSession
    block_counts = source_targets.filter("quota > 0").selectExpr(
        "origin", f"(quota - 1) div {config.block_words} + 1 AS blocks"
    )
    n_points = _POINTS_PER_BLOCK * (block_counts.agg(F.sum("blocks")).first()[0] or 0)
    source_order = Window.orderBy("origin")
    all_sources = source_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Explode each interval into the cells of [0, 1) that it overlaps, turning the range join into an equi-join.
    intervals = (
        block_counts.withColumn(
            "high",
            F.sum("blocks").over(source_order) / F.sum("blocks").over(all_sources),
        )
        .withColumn("low", lag("high", 1, 0.0).over(source_order))
        .withColumn(
            "cell",
            explode(sequence(floor(col("low") * _CELLS), floor(col("high") * _CELLS))),
        )
    )
    fraction = (col("point").cast("decimal(19,0)") * lit(_GOLDEN_FRACTION) % 1).cast(
        "double"
    )
    points_per_bucket = n_points // (4 * get_parallelism(spark)) + 1
    points = (
        spark.range(0, n_points, 1, get_parallelism(spark))
        .toDF("point")
        .withColumns(
            {
                "cell": floor(fraction * _CELLS),
                "stretch": floor(col("point") / points_per_bucket),
            }
        )
        .join(broadcast_if_small(intervals), "cell")
        .filter((col("low") <= fraction) & (fraction < col("high")))
    )
    ranked = with_running_sums(
        points, ["origin"], ["stretch"], ["point"], {"rank": lit(1)}
    ).filter("rank <= blocks")
    return materialize(
        ranked.selectExpr("origin", "rank - 1 AS block", "point", "stretch"), "schedule"
    )


def _assign_dense_slots(schedule: DataFrame) -> DataFrame:
    """Assign consecutive zero-based ``slot`` numbers to the scheduled blocks, in point order."""
    numbered = with_running_sums(
        schedule, [], ["stretch"], ["point"], {"filled": lit(1)}
    )
    return numbered.selectExpr("origin", "block", "filled - 1 AS slot")


def _with_shuffle_key(epoch_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``lot``, the key that shuffles a source's documents within an epoch, and ``slice``, its range bucket."""
    keyed = epoch_docs.withColumn("lot", xxhash64(lit(config.seed), "epoch", "content"))
    return keyed.withColumn("slice", hash_range_bucket(keyed, "lot"))


def _split_into_blocks(docs_with_targets: DataFrame, config: MixConfig) -> DataFrame:
    """Concatenate each source's shuffled epochs, split documents at block boundaries and truncate at the quota."""
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")).cast("int") - 1)
    epoch_docs = _with_shuffle_key(
        docs_with_targets.filter("size > 0 and quota > 0").withColumn(
            "epoch", explode(epochs)
        ),
        config,
    )
    cumulative = with_running_sums(
        epoch_docs,
        ["origin", "epoch"],
        ["slice"],
        ["lot", "row_key", "row"],
        {"passed": col("size")},
    )
    end = col("epoch") * col("source_size") + col("passed")
    doc_ranges = cumulative.withColumns(
        {"start": end - col("size"), "end": least(end, "quota")}
    ).filter("start < quota")
    overlapping_blocks = expr(
        f"sequence(start div {config.block_words}, (`end` - 1) div {config.block_words})"
    )
    block_start = col("block") * config.block_words
    piece_start = greatest("start", block_start)
    return doc_ranges.withColumn("block", explode(overlapping_blocks)).withColumns(
        {
            "offset": piece_start - block_start,
            "first_word": piece_start - col("start"),
            "n_words": least("end", block_start + config.block_words) - piece_start,
        }
    )
