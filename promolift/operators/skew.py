"""Skew-resistant joins and running totals for tables with hot keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from promolift.session import get_parallelism

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 20_000
MAX_SALTED_KEYS = 5_000
MIN_SLICE_ROWS = 2_000
MAX_SLICES = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most ``max_rows`` rows. Larger tables use a shuffle join."""
    is_small = len(df.select().take(max_rows + 1)) <= max_rows
    return broadcast(df) if is_small else df


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    condition: Column | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join to a lookup table with few rows per key, salting the hot keys in ``rows``.

    A hot key's rows are distributed across tasks by the hash of ``spread_by``, and only hot keys'
    lookup rows are replicated. The broadcast list of hot keys has at most ``MAX_SALTED_KEYS`` entries.
    Any key left out holds a tiny fraction of the rows and is joined unsalted, with the same result.
    ``rows`` is scanned twice unless ``counts`` provides its row ``count`` per key.
    """
    hot_keys = broadcast(
        (rows.groupBy(key).count() if counts is None else counts)
        .select(key, ceil(col("count") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), key)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = least(
        coalesce("_salts", lit(1)), lit(4 * get_parallelism(rows.sparkSession))
    )
    # Null keys never match, so those rows can go to any partition.
    salt = when(col(key).isNull(), xxhash64(spread_by)).otherwise(
        pmod(xxhash64(spread_by), num_salts)
    )
    salted = rows.join(hot_keys, key, "left").select(*rows.columns, salt.alias("_salt"))
    lookup_salt = explode(sequence(lit(0), num_salts - 1))
    replicated_lookup = (
        lookup.join(hot_keys, key, "left")
        .select(*lookup.columns, lookup_salt.alias("_copy"))
        .withColumnRenamed(key, "_key")
    )
    join_condition = (col(key) == col("_key")) & (col("_salt") == col("_copy"))
    joined = salted.join(
        replicated_lookup,
        join_condition if condition is None else join_condition & condition,
        how,
    )
    return joined.drop("_key", "_salt", "_copy")


def compute_sketches(df: DataFrame, *agg_exprs: str) -> Row:
    """Evaluate quantile sketches over a whole table.

    A single task merges all partial sketches, so the input is coalesced to produce one per core, not one per file.
    """
    return df.coalesce(get_parallelism(df.sparkSession)).selectExpr(*agg_exprs).first()


def with_slice(rows: DataFrame, column: str) -> DataFrame:
    """Add ``slice``, an ascending quantile bucket index over a non-null numeric column.

    Split points come from one pass with a quantile sketch, so slices are similar in size. Equal values share a slice.
    """
    max_slices = min(4 * get_parallelism(rows.sparkSession), MAX_SLICES)
    probabilities_sql = ", ".join(
        f"{index / max_slices}D" for index in range(max_slices)
    )
    quantiles_sql = f"percentile_approx(double(`{column}`), array({probabilities_sql}))"
    count, quantiles = compute_sketches(rows, "count(*)", quantiles_sql)
    step = math.ceil(max_slices / max(1, count // MIN_SLICE_ROWS))
    splits = sorted(
        {split for split in (quantiles or [])[step::step] if math.isfinite(split)}
    )
    if not splits:
        # Always 0. Spark would drop a literal from a window's partition keys and warn about a single partition.
        return rows.withColumn("slice", col(column).isNull().cast("int"))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf],
        inputCol=column,
        outputCol="slice",
        handleInvalid="keep",
    )
    return bucketizer.transform(rows).withColumn("slice", col("slice").cast("int"))


def with_running_sums(
    rows: DataFrame,
    group: Sequence[str],
    slice_cols: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the inclusive running sum of each named value, and its group total as ``total_<name>``.

    Rows are ordered by ``slice_cols`` and then by ``order``. Each slice is summed independently and
    then offset by the total of the preceding slices, so no task has to process a whole group. Nulls
    count as 0. ``rows`` is scanned twice.
    """
    # A single struct key makes the join null-safe and lets it reuse the window's partitioning.
    keyed = rows.withColumn("_place", struct(*group, *slice_cols))
    group_window = Window.partitionBy(*(f"_place.{name}" for name in group)).orderBy(
        "_place"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = keyed.groupBy("_place").agg(
        *(
            F.sum(F.sum(value)).over(preceding_window).alias(f"_before_{name}")
            for name, value in values.items()
        ),
        *(
            F.sum(F.sum(value)).over(total_window).alias(f"total_{name}")
            for name, value in values.items()
        ),
    )
    running_window = (
        Window.partitionBy("_place")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        .join(offsets, "_place")
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(f"_before_{name}") for name in values}
        )
        .drop("_place", *(f"_before_{name}" for name in values))
    )
