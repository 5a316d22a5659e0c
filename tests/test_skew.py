"""Tests that the skew-handling operators return the same results as their standard Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from promolift.operators.bloom import bloom_filter_rows
from promolift.operators.pairing import cross_join_options
from promolift.operators.skew import (
    broadcast_if_small,
    salted_lookup_join,
    with_running_sums,
    with_slice,
)
from tests.support import (
    assert_rows_equal,
    max_partition_size,
    get_query_plan,
    without_broadcasts,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_plain_join_and_reduces_skew(spark, rows, how):
    lookup_df = spark.range(8_000).selectExpr("id AS key", "-id AS found")
    with without_broadcasts(spark):
        joined_df = salted_lookup_join(
            rows, lookup_df, "key", "id", how, rows_per_salt=50
        )
        assert_rows_equal(
            joined_df, rows.join(lookup_df, "key", how).select(joined_df.columns)
        )
        assert max_partition_size(joined_df) < 2_000


def test_broadcasts_only_tables_within_row_limit(spark, rows):
    with without_broadcasts(spark):
        assert "BroadcastHashJoin" in get_query_plan(
            rows.join(broadcast_if_small(spark.range(10), max_rows=10), "id")
        )
        assert "BroadcastHashJoin" not in get_query_plan(
            rows.join(broadcast_if_small(spark.range(11), max_rows=10), "id")
        )


def test_slices_are_balanced_and_ordered_by_column(spark):
    sliced_df = with_slice(
        spark.range(20_000).selectExpr("pow(id - 5000, 3) AS x"), "x"
    )
    slice_stats = (
        sliced_df.groupBy("slice")
        .agg(F.min("x"), F.max("x"), count("*"))
        .orderBy("slice")
        .collect()
    )
    assert len(slice_stats) >= 5 and max(row[3] for row in slice_stats) < 4_000
    assert all(left[2] < right[1] for left, right in zip(slice_stats, slice_stats[1:]))


def test_running_sums_match_unsliced_window(rows):
    input_df = rows.selectExpr("id", "key", "nullif(id % 2, 0) AS g")
    actual_df = with_running_sums(
        with_slice(input_df, "id"), ["g"], ["slice"], ["id"], {"so_far": col("key")}
    )
    window = Window.partitionBy("g")
    expected_df = input_df.select(
        "id",
        zeroifnull(F.sum("key").over(window.orderBy("id"))),
        F.sum("key").over(window),
    )
    assert_rows_equal(actual_df.select("id", "so_far", "total_so_far"), expected_df)


@pytest.mark.parametrize(("options", "max_packed"), [(0, 5), (7, 100), (7, 2)])
def test_cross_join_returns_all_pairs_with_or_without_subquery(
    spark, options, max_packed
):
    pairs_df = cross_join_options(
        spark.range(3), spark.range(options).selectExpr("id AS option"), max_packed
    )
    assert_rows_equal(
        pairs_df, [(row_id, option) for row_id in range(3) for option in range(options)]
    )
    assert ("Subquery" in get_query_plan(pairs_df)) == (
        options <= max_packed
    ) and "Broadcast" not in get_query_plan(pairs_df)


@pytest.mark.parametrize(("word_bits", "most_strangers"), [(22, 0), (7, 1_000)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, word_bits, most_strangers
):
    filtered_df = bloom_filter_rows(
        spark.range(20_000), spark.range(0, 20_000, 20), "id", word_bits
    )
    assert (
        filtered_df.filter("id % 20 = 0").count() == 1_000
        and filtered_df.count() <= 1_000 + most_strangers
    )
