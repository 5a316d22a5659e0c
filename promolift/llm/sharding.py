"""Byte-balanced document sharding using longest-processing-time scheduling (Graham, 1969).

Groups are assigned, largest first, to the least-loaded shard. Groups of equal size are interchangeable,
so the heap only needs the number of groups per size. A corpus of n bytes has fewer than sqrt(2n)
distinct sizes, which are streamed to the driver; groups and documents stay on the executors.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    ceil,
    col,
    desc,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from promolift.llm.rows import (
    hash_range_bucket,
    row_key,
    unique_column_name,
    join_decisions,
)
from promolift.llm.text import text_or_empty
from promolift.operators.skew import (
    MAX_SALTED_KEYS,
    salted_lookup_join,
    with_running_sums,
    with_slice,
)
from promolift.sources.scratch import materialize, new_scratch_location
from promolift.sources.tables import create_small_dataframe

_PLAN_SCHEMA = "size long, shards array<int>, ends array<long>"
_SIZES_PER_PAGE = 50_000
_ROWS_PER_SALT = 256
_DUPLICATES_PER_TASK = 20_000


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    together: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the contiguous zero-based row index within the shard.

    Rows with the same ``together`` key (default: the text) share a shard and have adjacent slots. ``size``
    is a positive integer (default: ``document_size``). Ties between equally loaded shards go to the
    lowest shard id, and the result does not depend on the input partitioning.

    Null text is treated as empty. Groups are never split, so a group larger than the average shard size
    gets its own shard. Duplicate rows and rows with null or duplicate ids each get a slot. Existing
    ``shard`` or ``slot`` columns are overwritten, all others are preserved, and empty input returns no rows.
    """
    members, groups = _members_and_groups(documents, together, size)
    return _with_slots(
        documents, members, _compute_slot_offsets(members, groups, n_shards)
    )


def assign_shards_in_order(
    documents: DataFrame, n_shards: int, order: DataFrame
) -> DataFrame:
    """Assign the same shards as ``assign_shards``, but sort slots by ``order`` so identical texts are spread out.

    ``order`` has a row_key and a numeric position for every row, as returned by ``mixing.training_order``.
    Nulls, duplicates, column name collisions and empty input are handled as in ``assign_shards``.
    """
    members, groups = _members_and_groups(documents)
    shards = _with_shard(members, groups, n_shards).select("member", "shard")
    positions = order.withColumnRenamed("row_key", "member")
    counts = members.withColumnRenamed("rows", "count")
    assigned = materialize(
        salted_lookup_join(
            positions, shards, "member", spread_by="position", counts=counts
        ),
        "placed_members",
    )
    sliced = with_slice(assigned, "position")
    numbered = with_running_sums(
        sliced, ["shard"], ["slice"], ["position", "member"], {"filled": lit(1)}
    )
    return join_decisions(
        documents,
        numbered.selectExpr("member AS row_key", "shard", "filled - 1 AS slot"),
    )


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write a new Parquet directory per shard, sorted by slot. Large shards are written by multiple tasks."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)


def allocate_by_size(
    counts: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, Counter]]:
    """For each (size, group count), given in descending size order, yield the size and its group count per shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, count in counts:
        allocation = Counter()
        if count > n_shards:
            allocation = _bulk_allocate(heap, size, count)
            heap = sorted(
                (load + size * allocation[shard], shard) for load, shard in heap
            )
        for _ in range(count - allocation.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            allocation[shard] += 1
        yield size, allocation


def _bulk_allocate(heap: list[tuple[int, int]], size: int, count: int) -> Counter:
    """Compute in one step the allocation that repeated heap pops would give until fewer groups than shards remain."""

    def fill_to_level(level: int) -> Counter:
        return Counter(
            {
                shard: level - load // size
                for load, shard in heap
                if level > load // size
            }
        )

    levels = range(heap[0][0] // size, heap[0][0] // size + count + 1)
    return fill_to_level(
        levels[
            bisect_right(levels, count, key=lambda level: fill_to_level(level).total())
            - 1
        ]
    )


def _members_and_groups(
    documents: DataFrame, together: Column | None = None, size: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows (members) and their groups, each with total sizes."""
    group_key = xxhash64(text_or_empty() if together is None else together)
    size = document_size() if size is None else size
    sized = documents.select(
        group_key.alias("group"),
        "doc_id",
        row_key(documents).alias("member"),
        size.alias("size"),
    )
    members = sized.groupBy("group", "doc_id", "member").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    members = materialize(members, "shard_members")
    groups = members.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("members")
    )
    return members, materialize(groups, "shard_groups")


def _build_shard_plan(groups: DataFrame, n_shards: int) -> DataFrame:
    """For each group size, return the target shards and the last group rank assigned to each."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = groups.sparkSession
    counts = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("size"))
        .toLocalIterator()
    )
    plan_rows = (
        (size, list(allocation), list(accumulate(allocation.values())))
        for size, allocation in allocate_by_size(counts, n_shards)
    )
    location = new_scratch_location(spark, "shard_plan")
    while True:
        page = list(islice(plan_rows, _SIZES_PER_PAGE))
        create_small_dataframe(spark, page, _PLAN_SCHEMA).write.mode("append").parquet(
            location
        )
        if len(page) < _SIZES_PER_PAGE:
            return spark.read.schema(_PLAN_SCHEMA).parquet(location)


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    sliced = groups.withColumn("slice", hash_range_bucket(groups, "group"))
    ranked = with_running_sums(sliced, ["size"], ["slice"], ["group"], {"rank": lit(1)})
    plan = _build_shard_plan(groups, n_shards)
    joined = salted_lookup_join(
        ranked,
        plan,
        "size",
        spread_by="group",
        counts=plan.withColumn("count", array_max("ends")),
    )
    shard = get("shards", F.size(F.filter("ends", lambda end: end < col("rank"))))
    return joined.select("group", "members", shard.alias("shard"))


def _with_shard(members: DataFrame, groups: DataFrame, n_shards: int) -> DataFrame:
    shards = _assign_groups_to_shards(groups, n_shards)
    counts = groups.withColumnRenamed("members", "count")
    return salted_lookup_join(
        members,
        shards,
        "group",
        spread_by="member",
        rows_per_salt=_ROWS_PER_SALT,
        counts=counts,
    )


def _compute_slot_offsets(
    members: DataFrame, groups: DataFrame, n_shards: int
) -> DataFrame:
    """Return each distinct row's shard and first slot. Large groups sort after small ones and are numbered in chunks."""
    joined = _with_shard(members, groups, n_shards)
    n_chunks = ceil(col("members") / _ROWS_PER_SALT)
    sliced = joined.withColumns(
        {
            "slice": hash_range_bucket(members, "group"),
            "large_group": when(n_chunks > 1, col("group")),
            "piece": pmod(xxhash64("member"), least(n_chunks, lit(1 << 14))),
        }
    )
    slice_cols = ["large_group", "slice", "piece"]
    order_cols = ["group", "doc_id", "member"]
    cumulative = with_running_sums(
        materialize(sliced, "placed_members"),
        ["shard"],
        slice_cols,
        order_cols,
        {"filled": col("rows")},
    )
    first_slot = (col("filled") - col("rows")).alias("first_slot")
    return cumulative.select("member", struct("shard", first_slot).alias("place"))


def _with_slots(
    documents: DataFrame, members: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Join the slot offsets to the documents. Duplicate rows are numbered in a single task, except for hot keys."""
    key_col, offset_col, copy_col = (
        unique_column_name(documents, name) for name in ("member", "place", "copy")
    )
    keyed = documents.withColumn(key_col, row_key(documents))

    def join_and_number(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(key_col).orderBy(key_col)
        return df.join(offsets.toDF(key_col, offset_col), key_col).withColumn(
            copy_col, row_number().over(key_window)
        )

    hot_keys = members.filter(col("rows") > _DUPLICATES_PER_TASK)
    if hot_keys.isEmpty():
        numbered = join_and_number(keyed)
    else:
        top_hot_keys = hot_keys.orderBy(desc("rows"), "member").limit(MAX_SALTED_KEYS)
        hot_offsets = broadcast(
            materialize(
                offsets.join(top_hot_keys, "member", "left_semi"), "hot_places"
            ).toDF(key_col, offset_col)
        )
        hot_rows = _with_sliced_row_number(
            keyed.join(hot_offsets, key_col), key_col, copy_col
        )
        numbered = join_and_number(
            keyed.join(hot_offsets, key_col, "left_anti")
        ).unionByName(hot_rows)
    slot = col(offset_col).first_slot + col(copy_col) - 1
    return numbered.withColumns({"shard": col(offset_col).shard, "slot": slot}).drop(
        key_col, offset_col, copy_col
    )


def _with_sliced_row_number(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Add a one-based row number per key as ``output_col``, keeping each window partition bounded in size."""
    position = monotonically_increasing_id().alias("position")
    materialized = materialize(
        df.select(col(key_col).alias("key"), position, struct("*").alias("row")),
        "repeated_rows",
    )
    sliced = materialized.withColumn(
        "slice", expr(f"position div {_DUPLICATES_PER_TASK}")
    )
    numbered = with_running_sums(
        sliced, ["key"], ["slice"], ["position"], {"number": lit(1)}
    )
    return numbered.select("row.*", col("number").alias(output_col))
