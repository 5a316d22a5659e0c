from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from promolift.llm import gnat
from promolift.llm.gnat import Gnat, ScoreRangeSearch
from promolift.llm.negatives import MiningConfig, mine_hard_negatives
from tests.llm.embeddings import (
    generate_clustered_vectors,
    make_embedding_rows,
    make_embedding_df,
    make_invalid_rows,
)
from tests.support import assert_rows_equal, get_query_plan, without_broadcasts

SMALL_TASK_CONFIG = MiningConfig(arity=3, leaf_rows=4, values_per_task=300)


def brute_force_triplets(rows, is_anchor, config):
    low, high = config.window_percent
    for i, (anchor_id, vector, label) in enumerate(rows):
        if not is_anchor(anchor_id):
            continue
        candidates = [
            (np.dot(vector, other_vector), other_id, other_label)
            for other_id, other_vector, other_label in rows[:i] + rows[i + 1 :]
        ]
        candidates.sort(key=lambda row: (-row[0], row[1] is None, row[1] or 0))
        for positive_score, positive_id, _ in [
            row for row in candidates if row[2] == label
        ][: config.positives]:
            in_range = [
                row
                for row in candidates
                if row[2] != label
                and low * positive_score <= 100 * row[0] <= high * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                in_range[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, float(
                    positive_score
                ), float(negative_score)


@settings(deadline=None)
@given(
    arrays(
        int,
        st.tuples(st.integers(1, 80), st.just(3)),
        elements=st.integers(-5, 5),
        fill=st.nothing(),
    ),
    st.lists(
        st.tuples(*[st.integers(-5, 5)] * 3, st.integers(-30, 30), st.integers(0, 40)),
        min_size=1,
    ),
    st.integers(2, 5),
)
def test_tree_search_matches_full_scan(vectors, range_queries, arity):
    queries, low, width = np.split(np.array(range_queries, float), [3, 4], axis=1)
    low, high, tree = (
        low.ravel(),
        (low + width).ravel(),
        Gnat(vectors.astype(float), arity, leaf_rows=2),
    )
    query_indices, row_indices, _ = ScoreRangeSearch(
        tree, queries, low, high, 3, lambda query, row: (query + row) % 4 > 0
    ).run()
    for i, scores in enumerate(queries @ vectors.T):
        is_match = (
            (low[i] <= scores)
            & (scores <= high[i])
            & ((i + np.arange(len(scores))) % 4 > 0)
        )
        assert (
            list(row_indices[query_indices == i])
            == sorted(np.flatnonzero(is_match), key=lambda j: -scores[j])[:3]
        )


@pytest.mark.parametrize(("low", "high"), [(0.8, 1.0), (-1.0, -0.5)])
def test_prunes_subtrees_on_both_sides_of_the_annulus(low, high):
    vectors = generate_clustered_vectors(1, 20_000, 16, 40, 0.03)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    score_range = np.full(200, low), np.full(200, high)
    search = ScoreRangeSearch(
        Gnat(vectors, 16, 128),
        vectors[:200],
        *score_range,
        5,
        lambda query, row: query != row,
    )
    assert len(search.run()[0]) > 100 and search.n_scored < 0.2 * 200 * len(vectors)


def test_query_vector_with_multiple_ranges_is_scored_once():
    vectors = np.round(9 * generate_clustered_vectors(4, 2_000, 32, 2_000, 1.0))
    order = np.random.default_rng(0).permutation(100)
    queries = vectors[order % 20]
    high = 1_000.0 + 400 * (order // 20)
    search = ScoreRangeSearch(
        Gnat(vectors, 16, 2_000),
        queries,
        0.8 * high,
        high,
        5,
        lambda query, row: row >= 0,
    )
    query_indices, row_indices, _ = search.run()
    assert search.n_scored == 20 * len(vectors) and len(row_indices) > 400
    for i, scores in enumerate(queries @ vectors.T):
        in_range = np.flatnonzero((0.8 * high[i] <= scores) & (scores <= high[i]))
        assert (
            list(row_indices[query_indices == i])
            == sorted(in_range, key=lambda j: -scores[j])[:5]
        )


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), SMALL_TASK_CONFIG, MiningConfig(2, 7, (10, 60), leaf_rows=16)],
)
def test_triplets_match_brute_force(spark, mining):
    vectors = np.round(3 * generate_clustered_vectors(2, 300, 5, 6, 0.4))
    vectors[200:], vectors[7] = vectors[0], 0
    rows = make_embedding_rows(vectors)
    rows += [
        *rows[:12],
        (None, rows[3][1], 1),
        (None, rows[4][1], 2),
        (rows[5][0], rows[6][1], 1),
        (5, rows[8][1], 77),
    ]
    embeddings_df = make_embedding_df(
        spark, rows + make_invalid_rows(5) + [(10, rows[0][1], None)]
    )
    with without_broadcasts(spark):
        triplets_df = mine_hard_negatives(embeddings_df, col("vec_id") % 5 == 0, mining)
        assert "Cartesian" not in get_query_plan(
            triplets_df
        ) and "NestedLoop" not in get_query_plan(triplets_df)
        expected = list(
            brute_force_triplets(
                rows, lambda vec_id: vec_id is not None and vec_id % 5 == 0, mining
            )
        )
        assert_rows_equal(triplets_df, expected)
    assert len(expected) > 500


def test_skew_from_duplicate_vectors_does_not_overload_a_task(spark):
    class BoundedGnat(Gnat):
        def __init__(self, vectors, *args):
            if len(vectors) > 100:
                raise MemoryError
            super().__init__(vectors, *args)

    vectors = np.round(3 * generate_clustered_vectors(3, 1_500, 5, 6, 0.4))
    vectors[:500] = vectors[0]
    with patch.object(gnat, "Gnat", BoundedGnat):
        triplets_df = mine_hard_negatives(
            make_embedding_df(spark, make_embedding_rows(vectors)),
            col("vec_id") < 0,
            SMALL_TASK_CONFIG,
        )
    assert triplets_df.count() > 200


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None, 1)],
        [(1, [1.0], 1), (2, [1.0], 2)],
        [(1, [1.0], 1), (2, [1.0], 1)],
    ],
)
def test_returns_no_triplets_without_valid_rows_positives_or_negatives(spark, rows):
    triplets_df = mine_hard_negatives(make_embedding_df(spark, rows), lit(True))
    assert triplets_df.collect() == [] and [
        dtype for _, dtype in triplets_df.dtypes[2:5]
    ] == ["int", "bigint", "double"]
