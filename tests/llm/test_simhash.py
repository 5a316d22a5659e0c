import random
import string

import numpy as np
import pytest
import xxhash

from promolift.llm import queries
from promolift.llm.components import connected_components
from promolift.llm.pivots import partition_into_cells, link_fingerprints
from promolift.llm.simhash import drop_near_duplicates, near_duplicate_groups
from promolift.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    make_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_rows_equal, without_broadcasts


def reference_fingerprint(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, labels, max_distance=3):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def label_components_by_min_node(components_df):
    min_nodes = {}
    return {
        node: min_nodes.setdefault(component, node)
        for node, component in sorted(components_df.collect())
    }


def generate_dense_fingerprints():
    """Generate fingerprints that form a dense cluster, a long chain of near-duplicates, and isolated points."""
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [
        flip_random_bits(2**64 - 1, rng.randint(0, 4)) for _ in range(900)
    ] + [rng.getrandbits(64) for _ in range(200)]
    for _ in range(300):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    return sorted({value - 2**63 for value in fingerprints})


@pytest.mark.parametrize(
    ("max_distance", "n_pivots", "max_cell"), [(3, 32, 40), (3, 1, 5_000), (1, 64, 16)]
)
def test_linked_components_match_brute_force(spark, max_distance, n_pivots, max_cell):
    fingerprints = generate_dense_fingerprints()
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        roots = label_components_by_min_node(
            connected_components(
                link_fingerprints(fingerprints_df, max_distance, n_pivots, max_cell)
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [
        roots.get(value, value) for value in fingerprints
    ] == brute_force_components(fingerprints, fingerprints, max_distance)


def test_cells_do_not_exceed_max_size(spark):
    cells_df = partition_into_cells(
        create_small_dataframe(
            spark, zip(generate_dense_fingerprints()), "fingerprint long"
        ),
        3,
        40,
    )
    assert cells_df.groupBy("cell").count().filter("count > 40").isEmpty()


@pytest.mark.parametrize("min_edges_per_task", [10, 10_000])
def test_connected_components_on_path_and_star_graphs(spark, min_edges_per_task):
    edges = (
        [(node, node + 1) for node in range(500)]
        + [(2_000, leaf) for leaf in range(1_000, 1_500)] * 2
        + [(-1, -1)]
    )
    expected = (
        dict.fromkeys(range(501), 0)
        | dict.fromkeys([*range(1_000, 1_500), 2_000], 1_000)
        | {-1: -1}
    )
    with without_broadcasts(spark):
        components_df = connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), min_edges_per_task
        )
        assert label_components_by_min_node(components_df) == expected


def test_query_matches_brute_force(spark, tmp_path):
    short_rows = make_document_rows(
        ["One", "one TWO", "ONE\ttwo", "É a b", "é a b", "a b c d"], first_id=5_000
    )
    rows = read_sample_rows() + short_rows + make_edge_case_rows()
    null_id_sentinel = 10**9
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    labels = brute_force_components(
        fingerprints, [null_id_sentinel if row[0] is None else row[0] for row in rows]
    )
    expected = [
        (row[0], f"{value:016x}", None if label == null_id_sentinel else label)
        for row, value, label in zip(rows, fingerprints, labels)
    ]
    assert_rows_equal(
        queries.near_duplicates(spark, write_corpus(spark, tmp_path, documents=rows)),
        expected,
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    original = generate_text(1, 3_000)
    duplicate_rows = make_document_rows(
        [original + " more", original.upper(), *[original] * 200]
    ) + [(None, original, "en", "x", 1)]
    expected_rows = {
        row for row in make_edge_case_rows() if row[0] not in (902, 903)
    } | {duplicate_rows[0]}
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_corpus_df(spark, duplicate_rows + make_edge_case_rows())
        )
    )
    assert_rows_equal(
        deduplicated_df, with_conflicting_columns(make_corpus_df(spark, expected_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_corpus_df(spark, [])).collect() == []
