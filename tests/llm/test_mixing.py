import math
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, count, cycle

import pytest

from promolift.llm import queries
from promolift.llm.mixing import MixConfig, mix_documents, plan_mix, training_order
from tests.llm.corpus import (
    assert_jvm_only_plan,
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


def reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in source_sizes if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in source_sizes.items()
            if name not in capped and words_per_weight * weights[name] > 3 * size
        }
        if not newly_capped:
            return {
                name: float(capped.get(name, words_per_weight * weights[name]))
                for name in source_sizes
            }
        capped |= newly_capped


def make_three_source_rows():
    seeds_by_source = {
        "big": range(300),
        "mid": range(300, 400),
        "small": range(400, 440),
    }
    return [
        (seed, generate_text(seed, 10 + seed % 50), "en", source, 1)
        for source, seeds in seeds_by_source.items()
        for seed in seeds
    ]


def test_targets_are_redistributed_and_met(spark, tmp_path):
    rows = (
        read_sample_rows()
        + make_edge_case_rows()
        + make_document_rows(["a b"], "😀", 5_000)
        + make_document_rows(["c d"], "\uff21", 5_001)
    )
    result_df = queries.source_mix(spark, write_corpus(spark, tmp_path, documents=rows))
    assert_jvm_only_plan(result_df)
    source_sizes = Counter()
    sampled_words = Counter()
    actual = result_df.collect()
    for _, text, _, source, _ in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], targets[source])
        for doc_id, text, _, source, _ in rows
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for row in actual:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


def test_slots_match_reference_schedule_with_many_sources_smaller_than_a_block(spark):
    rows = make_three_source_rows() + [
        (1_000 + i, generate_text(i, 5), "en", f"tiny {i}", 1) for i in range(300)
    ]
    source_sizes = Counter()
    for _, text, _, source, _ in rows:
        source_sizes[source] += len(split_words(text))
    remaining = {
        source: round(target)
        for source, target in sorted(reference_targets(source_sizes).items())
    }
    cumulative_blocks = list(
        accumulate(math.ceil(quota / 64) for quota in remaining.values())
    )
    steps = count()
    expected = []
    while any(remaining.values()):
        source = list(remaining)[
            bisect_right(
                cumulative_blocks,
                next(steps) * (math.sqrt(5) - 1) / 2 % 1 * cumulative_blocks[-1],
            )
        ]
        if n_words := min(64, remaining[source]):
            expected.append((len(expected), source, n_words))
            remaining[source] -= n_words
    mix = plan_mix(make_corpus_df(spark, rows), MixConfig([5, 2, 1], block_words=64))
    assert_rows_equal(mix.pieces.groupBy("slot", "source").sum("n_words"), expected)
    assert_rows_equal(
        mix.documents.filter("doc_id >= 1000").select("target", "taken").distinct(),
        [(15.0, 15)],
    )


def test_training_order_follows_scheduled_position_of_first_word(spark):
    documents_df = make_corpus_df(spark, make_three_source_rows())
    config = MixConfig([1], share=3, block_words=64)
    mix = plan_mix(documents_df, config)
    scheduled_df = (
        mix.pieces.filter("first_word = 0")
        .join(mix.documents, "row")
        .orderBy("slot", "offset")
    )
    ordered_df = training_order(
        documents_df.union(documents_df).union(documents_df), config
    ).orderBy("position")
    assert (
        ordered_df.select("row_key").collect()
        == scheduled_df.select("row_key").collect()
    )


def test_every_window_matches_source_weights_and_slots_hold_full_blocks(spark):
    config = MixConfig({"big": 2, "mid": 2, "small": 1}, block_words=16)
    mix = plan_mix(make_corpus_df(spark, make_three_source_rows()), config)
    slots, seen = defaultdict(list), Counter()
    for segment in mix.pieces.orderBy("slot", "offset").collect():
        assert segment.offset == sum(
            previous.n_words for previous in slots[segment.slot]
        )
        slots[segment.slot].append(segment)
        seen.update(
            (segment.doc_id, segment.epoch, segment.first_word + i)
            for i in range(segment.n_words)
        )
    assert list(slots) == list(range(len(slots))) and set(seen.values()) == {1}
    last_slots = {segments[0].source: slot for slot, segments in slots.items()}.values()
    assert {
        sum(segment.n_words for segment in segments)
        for slot, segments in slots.items()
        if slot not in last_slots
    } == {16}
    source_order = [segments[0].source for segments in slots.values()]
    for start in range(len(source_order) - 50):
        assert Counter(source_order[start : start + 50]) == pytest.approx(
            {"big": 20, "mid": 20, "small": 10}, abs=2
        )
    assert_rows_equal(
        mix.documents.filter("taken > 0").select("doc_id", "taken"),
        Counter(key[0] for key in seen).items(),
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    documents_df = make_corpus_df(spark, make_three_source_rows() * 2)

    def collect_sampled_counts(df, seed):
        return sorted(
            plan_mix(df, MixConfig([1, 2], seed=seed))
            .documents.select("doc_id", "taken")
            .collect()
        )

    baseline = collect_sampled_counts(documents_df, 0)
    with without_broadcasts(spark):
        assert collect_sampled_counts(documents_df.repartition(7), 0) == baseline
    assert collect_sampled_counts(documents_df, 1) != baseline


def test_upsamples_or_drops_whole_documents(spark):
    rows = make_three_source_rows() + make_edge_case_rows()[:9]
    documents_df = with_conflicting_columns(make_corpus_df(spark, rows))
    mixed_rows = mix_documents(
        documents_df, MixConfig({"big": 1, "small": 9, "web": 9, None: 9})
    ).collect()
    assert set(mixed_rows) <= set(documents_df.collect())
    row_counts = Counter(row[:5] for row in mixed_rows)
    for row in rows:
        max_copies = 3 * rows.count(row) * bool(split_words(row[1]))
        assert row_counts[row] in {
            "big": (1, 2),
            "small": (3,),
            "web": (max_copies,),
            None: (max_copies,),
        }.get(row[3], (0,))
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        sum(len(split_words(row[1])) for row in rows), abs=40
    )


def test_handles_empty_input_and_blank_documents(spark):
    assert plan_mix(make_corpus_df(spark, []), MixConfig([1])).documents.collect() == []
    blank_df = plan_mix(
        make_corpus_df(spark, make_document_rows([None, " "])), MixConfig([1])
    ).documents
    assert_rows_equal(
        blank_df.select("size", "source_size", "target", "taken"), [(0, 0, 0.0, 0)] * 2
    )
