import math
import random
import unicodedata
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, struct

from promolift.llm import queries
from promolift.llm.quality import (
    _top_words_by_language,
    jensen_shannon_distance,
    evaluate_quality,
)
from promolift.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    SAMPLE_DIR,
    assert_jvm_only_plan,
    make_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(8)
    random_texts = [
        "".join(rng.choices(["a", "b ", " ", "\n", "\r", "#", "😀", "\u00a0"], k=size))
        for size in range(200)
    ]
    numbers = [str(number) for number in range(100)]
    boundary_cases = [
        numbers[:49],
        numbers[:50],
        numbers[:45] + numbers[:15],
        numbers[:44] + numbers[:15],
        "aaaa",
        "aaa",
    ]
    rows = (
        read_sample_rows()
        + make_edge_case_rows()
        + make_document_rows(
            random_texts + list(map(" ".join, boundary_cases)), first_id=5_000
        )
    )
    result_df = evaluate_quality(with_conflicting_columns(make_corpus_df(spark, rows)))
    assert_jvm_only_plan(result_df)
    assert_rows_equal(
        result_df.select(*METRIC_COLUMNS), [reference_metrics(*row[:2]) for row in rows]
    )
    assert result_df.filter("kept is null or (kept and base_failed)").isEmpty()


def character_class(character):
    category = unicodedata.category(character)
    class_flags = [
        category == "Lu",
        category[0] == "N",
        character in ".,;:!?",
        character in "#*$%&|<>",
    ]
    return [
        *class_flags,
        category in ("Ll", "Lo") or category[0] == "M",
        character in " \t\n\v\f\r",
        True,
    ].index(True)


def plain_distance(counts, pooled):
    p = counts / counts.sum()
    q = pooled / pooled.sum()
    kl_divergences = (
        probs[probs > 0] @ np.log2(2 * probs[probs > 0] / (p + q)[probs > 0])
        for probs in (p, q)
    )
    return math.sqrt(sum(kl_divergences) / 2)


def reference_quality_filter(rows):
    """Return the IDs of one language's documents that pass the two-pass quality filter.

    The first pass uses a rough reference distribution; the second refits it on the documents that passed.
    """
    counts = Counter(
        word for row in rows for word in split_words(row[1]) if word.isalpha()
    )
    ranks = {
        word: rank
        for rank, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word))[:16], 1
        )
    }
    histograms = {
        doc_id: (
            np.bincount(list(map(character_class, text)), minlength=7),
            np.bincount(
                [ranks.get(word, 0) for word in split_words(text)], minlength=17
            ),
        )
        for doc_id, text, *_ in rows
        if not reference_metrics(doc_id, text)[-1]
    }

    def is_within_threshold(doc_histograms, pooled):
        sampling_noise = [
            (len(counts) - 1) / (4 * math.log(2) * doc_histograms[1].sum())
            for counts in doc_histograms
        ]
        return (
            np.square(list(map(plain_distance, doc_histograms, pooled)))
            <= np.square([0.15, 0.3]) + sampling_noise
        ).all()

    passing_ids = set(histograms)
    for _ in range(2):
        pooled = [sum(parts) for parts in zip(*map(histograms.get, passing_ids))]
        passing_ids = {
            doc_id
            for doc_id, doc_histograms in histograms.items()
            if is_within_threshold(doc_histograms, pooled)
        }
    return passing_ids


def test_verdicts_match_reference_filter(spark):
    rows = read_sample_rows()
    expected = [
        reference_quality_filter([row for row in rows if row[2] == lang])
        for lang in {row[2] for row in rows}
    ]
    assert_rows_equal(
        queries.quality_verdicts(spark, SAMPLE_DIR).filter("kept").select("doc_id"),
        zip(set().union(*expected)),
    )


def test_repeat_count_is_exact_despite_ngram_hash_collisions_in_long_text(spark):
    text = " ".join(map(str, [*range(400_000), *range(1_000, 1_010)]))
    assert (
        evaluate_quality(make_corpus_df(spark, make_document_rows([text])))
        .first()
        .n_repeat_words
        == 20
    )


def test_top_words_are_exact_even_for_long_words(spark):
    rows = (
        read_sample_rows()
        + make_edge_case_rows()
        + make_document_rows(["nevertheless | " * 9_000])
    )
    texts_df = make_corpus_df(spark, rows).select(
        struct("lang").alias("language"), "text"
    )
    counts = Counter(
        (row[2], word)
        for row in rows
        for word in split_words(row[1])
        if word.replace("\u0301", "").isalpha()
    )
    ranked = sorted(counts, key=lambda key: (-counts[key], key[1]))
    languages = {row[2] for row in rows}
    expected = {
        target_lang: [word for lang, word in ranked if lang == target_lang][:16]
        for target_lang in languages
    }
    assert {
        row.language.lang: row.common.split(",")
        for row in _top_words_by_language(texts_df, 16).collect()
    } == expected


def test_jensen_shannon_distance_matches_known_values(spark):
    rows = [
        ([2, 2], [0.5, 0.5]),
        ([3, 0], [0.0, 1.0]),
        ([4, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
        ([1, 1], None),
    ]
    df = create_small_dataframe(
        spark, rows, "counts array<int>, reference array<double>"
    )
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    distances_df = df.select(jensen_shannon_distance(col("counts"), col("reference")))
    assert_rows_equal(
        distances_df, zip([0.0, 1.0, partial_overlap_distance, None, None])
    )


def test_rejects_outliers_unless_language_has_no_reference_distribution(spark):
    # These texts are corrupted on purpose.
    corrupted_texts = [
        generate_text(1, 300).upper(),
        generate_text(2, 300).replace(" ", "$$$ "),
        " ".join(str(number**3) for number in range(300)),
        " ".join(word for word in generate_text(3, 900).split() if len(word) > 4),
    ]
    rows = make_document_rows(
        corrupted_texts + [generate_text(seed, 50 + 5 * seed) for seed in range(4, 100)]
    )
    rows.append((100, corrupted_texts[2], "xx", "web", 1))
    results_by_id = {
        row.doc_id: row
        for row in evaluate_quality(make_corpus_df(spark, rows)).collect()
    }
    assert not any(row.base_failed for row in results_by_id.values())
    assert sorted(doc_id for doc_id, row in results_by_id.items() if not row.kept) == [
        0,
        1,
        2,
        3,
    ]
    assert (
        results_by_id[3].char_distance < 0.1
        and results_by_id[100].char_distance is None
    )


def test_verdicts_agree_with_held_out_labels(spark):
    labels = {doc_id: quality for doc_id, quality, _ in read_sample_rows("labels")}
    verdicts = (
        queries.quality_verdicts(spark, SAMPLE_DIR).filter("not base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in verdicts if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_corpus_df(spark, [])).collect() == []
