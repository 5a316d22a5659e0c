import gc
import random
import re
import weakref
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promolift.llm import decontamination, qgrams, queries
from promolift.llm.decontamination import decontaminate, with_leaks
from promolift.llm.qgrams import QgramIndex, MatchTolerance
from tests.llm.corpus import (
    SAMPLE_DIR,
    make_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan

SMALL_TOLERANCE = MatchTolerance(window=12, step=3, error_rate=0.2, q=4, min_bytes=6)
BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 60)),
    (3, generate_text(3, 9)),
    (4, "the end"),
    (5, None),
    (6, ""),
]


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def min_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for number, wanted in enumerate(pattern, 1):
        above, row = row, [number]
        for place, found in enumerate(text):
            row.append(
                min(above[place] + (wanted != found), above[place + 1] + 1, row[-1] + 1)
            )
    return min(row)


def brute_force_leak(item, text, tolerance):
    item = normalize_text(item).rstrip()
    width = min(len(item), tolerance.window)
    starts = {*range(0, len(item) - width, tolerance.step), len(item) - width}
    distances = [
        min_edit_distance(item[start : start + width], normalize_text(text))
        for start in starts
    ]
    close = [edits for edits in distances if edits <= width * tolerance.error_rate]
    return (
        (min(close), len(close) / len(starts), len(item) < tolerance.min_bytes)
        if close and item
        else None
    )


@settings(max_examples=120, deadline=None)
@given(
    st.lists(st.text("abC .", max_size=30), max_size=3),
    st.lists(st.text("abc !", max_size=70), min_size=1, max_size=4),
    st.sampled_from([5, 1 << 20]),
    st.sampled_from([7, 1 << 18]),
)
def test_the_filter_and_the_band_lose_nothing_against_full_alignment(
    items, texts, hits_at_once, chars_at_once
):
    texts += [item[1:8] + "b" + item[8:] + texts[0] for item in items]
    with patch.multiple(
        qgrams, _HITS_AT_ONCE=hits_at_once, _CHARS_AT_ONCE=chars_at_once
    ):
        found = QgramIndex(list(enumerate(items)), SMALL_TOLERANCE).search(texts)
    for text, leaks in zip(texts, found, strict=True):
        expected = {
            number: brute_force_leak(item, text, SMALL_TOLERANCE)
            for number, item in enumerate(items)
        }
        assert {leak[0]: leak[3:] for leak in leaks} == {
            number: leak for number, leak in expected.items() if leak
        }
        assert all(0 <= start < end <= len(text) for _, start, end, *_ in leaks)


@pytest.mark.parametrize("replacement", ["", "z", "{}z"])
def test_evenly_spread_edits_are_found_up_to_the_budget_and_no_further(replacement):
    item = "".join(random.Random(5).choices("abcdefghijklmnop", k=100))
    index = QgramIndex([(1, item)], MatchTolerance())
    for n_edits, expected in ((10, [10]), (11, [])):
        # The text is damaged on purpose, where it destroys most q-grams.
        places = range(7, 7 + 8 * n_edits, 8)
        text = "".join(
            replacement.format(letter) if at in places else letter
            for at, letter in enumerate(item)
        )
        found = index.search(["y" * shift + text + "yyy" for shift in range(25)])
        assert all([leak[3] for leak in leaks] == expected for leaks in found)


@pytest.mark.parametrize("block_chars", [1_000_000, 300])
def test_planted_passages_are_found_and_clean_documents_stay(spark, block_chars):
    first, second, short = (text for _, text in BENCHMARK_ITEMS[:3])
    planted = [
        f"😀 {first} {generate_text(10, 30)}",
        f"{generate_text(11, 50_000)} {second.upper().replace(' ', '!! ')}",
        f"{generate_text(12, 30)} {second[130:250]} {generate_text(13, 30)}",
        f"{first.replace(' of ', ' off ')} {short}",
    ]
    clean = (
        make_document_rows([first[:60], "the end", generate_text(14, 500)], first_id=10)
        + make_edge_case_rows()
    )
    documents = with_conflicting_columns(
        make_corpus_df(spark, make_document_rows(planted) + clean)
    )
    benchmark = with_conflicting_columns(
        make_corpus_df(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS, "benchmark")
    )

    searched = with_leaks(documents, benchmark, block_chars=block_chars)
    leaks = dict(searched.filter("size(leaks) > 0").select("doc_id", "leaks").collect())
    quoted = {key: [leak.item_id for leak in found] for key, found in leaks.items()}
    assert quoted == {0: [1], 1: [2], 2: [2], 3: [1, 3]}
    assert tuple(leaks[0][0]) == (1, 2, 2 + len(first), 0, 1.0)
    assert leaks[2][0].coverage < 0.3
    assert_rows_equal(
        decontaminate(documents, benchmark, block_chars=block_chars),
        with_conflicting_columns(make_corpus_df(spark, clean)),
    )


def test_short_items_are_reported_apart_and_keep_their_whole_edit_budget(spark):
    items = [
        (1, "What is 17 times 23?"),
        (2, "中国的首都是哪个城市？"),
        (3, "abcdefghijklmnopqrst"),
    ]
    texts = [
        "So: what is 17 times 23?",
        "请问中国的首都是哪个城市",
        "zz abcdefXhijklmXopqrst zz",
        "what is 18 times 24",
    ]
    documents = make_corpus_df(spark, make_document_rows(texts))
    benchmark = make_corpus_df(spark, items, "benchmark")
    found = with_leaks(documents, benchmark).select(
        "doc_id", "leaks.item_id", "short_leaks.item_id"
    )
    assert_rows_equal(found, [(0, [], [1]), (1, [2], []), (2, [3], []), (3, [], [])])
    assert_rows_equal(
        decontaminate(documents, benchmark).select("doc_id"), [(0,), (3,)]
    )
    assert_rows_equal(
        decontaminate(documents, benchmark, MatchTolerance(min_bytes=1)).select(
            "doc_id"
        ),
        [(3,)],
    )


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_many_blocks_write_no_text_and_hold_one_index_at_a_time(spark, most_broadcast):
    documents = with_conflicting_columns(
        make_corpus_df(
            spark, make_document_rows([text for _, text in BENCHMARK_ITEMS] * 2)
        )
    )
    indexes, alive = weakref.WeakSet(), []

    def counted_index(*arguments):
        gc.collect()
        indexes.add(index := QgramIndex(*arguments))
        alive.append(len(indexes))
        return index

    with (
        patch.multiple(
            decontamination, QgramIndex=counted_index, MAX_BROADCAST_ROWS=most_broadcast
        ),
        patch.object(
            decontamination, "materialize", wraps=decontamination.materialize
        ) as materialize,
    ):
        kept = decontaminate(
            documents,
            make_corpus_df(spark, BENCHMARK_ITEMS, "benchmark"),
            block_chars=60,
        )
    assert len(alive) > 2 and set(alive) == {1}
    assert all(
        "string" not in call.args[0].schema.simpleString()
        for call in materialize.call_args_list
    )
    assert_rows_equal(kept, documents.filter("doc_id % 6 > 2"))


def test_empty_tables_and_items_without_an_id(spark):
    documents = make_corpus_df(spark, make_document_rows([generate_text(1, 40), None]))
    assert decontaminate(documents, make_corpus_df(spark, [], "benchmark")).count() == 2
    benchmark = make_corpus_df(spark, [(None, generate_text(1, 40))], "benchmark")
    assert [row.doc_id for row in decontaminate(documents, benchmark).collect()] == [1]
    assert with_leaks(make_corpus_df(spark, []), benchmark).collect() == []


def test_the_query_finds_the_quoting_documents_without_a_shuffle(spark):
    result = queries.benchmark_leaks(spark, SAMPLE_DIR)
    items = [normalize_text(text).strip() for _, text in read_sample_rows("benchmark")]
    assert "Exchange" not in get_query_plan(result)
    texts = {row[0]: normalize_text(row[1]) for row in read_sample_rows()}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(result.select("doc_id", "contaminated"), expected)
