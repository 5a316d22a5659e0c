"""Quality filtering for documents that are short, repetitive, or outliers within their language.

Outliers are detected by the Jensen-Shannon distance between a document's character-class and
common-word histograms and those of its language in the corpus. Everything runs in the JVM, and no
text is shuffled: words are counted, then each document is reduced to a few dozen numeric features.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    find_in_set,
    get,
    isnull,
    least,
    length,
    lit,
    log2,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from promolift.llm.text import WHITESPACE, let, text_or_empty, split_words
from promolift.operators.skew import broadcast_if_small
from promolift.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
# Uppercase, digits, sentence punctuation and symbols. Lowercase, whitespace and "other" are three more classes.
_MARKED_CLASSES = (r"\p{Lu}", r"\p{N}", ".,;:!?", SYMBOLS)
_LOWERCASE_CLASSES = r"\p{Ll}\p{Lo}\p{M}"
_HISTOGRAMS = ("char", "word")
_MAX_BROADCAST_LANGUAGES = 20_000
_SHORT_WORD_LENGTH = 6
_N_BUCKETS = 1024


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 to 1; their limits are widened for length-dependent sampling noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_char_distance: float = 0.15
    max_word_distance: float = 0.3
    min_reference_words: int = 2_000


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each input row (doc_id, text, lang).

    ``word_chars`` counts the code points in words and ``n_symbols`` those in ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in any repeated trigram. ``base_failed`` flags too few words or too much repetition. Any
    other document is kept unless ``char_distance`` or ``word_distance`` exceeds its limit.

    A language's reference distribution is built from its documents that pass a first comparison against
    a reference without distance filtering. Languages with fewer than ``min_reference_words`` words have
    no reference, so their distances are null and reject nothing. Null and empty texts have zero counts
    and null distances, and fail. Long texts are not truncated. A null language is treated as a separate
    language. Duplicate rows and ids are each evaluated and counted. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = documents.select(
        "doc_id", struct("lang").alias("language"), text_or_empty().alias("text")
    )
    top_words = _broadcast_language_table(
        _top_words_by_language(texts, rules.common_words)
    )
    profiles = materialize(
        _profiles(texts.join(top_words, "language", "left"), rules), "quality_profiles"
    )
    first_pass = _compare(profiles, profiles.filter("not base_failed"), rules)
    return _compare(profiles, first_pass.filter("kept"), rules).drop(
        "language", "char_counts", "word_counts"
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 distance between a count array and a probability array, or null if either has no data."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def distance(total: Column) -> Column:
        probabilities = transform(counts, lambda count: count / total)
        terms = zip_with(
            probabilities, reference, lambda p, q: kl_term(p, q) + kl_term(q, p)
        )
        return when(total > 0, sqrt(F.abs(_array_sum(terms)) / 2))

    return let(_array_sum(counts), distance)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _broadcast_language_table(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df, "languages"), _MAX_BROADCAST_LANGUAGES)


def _top_words_by_language(texts: DataFrame, k: int) -> DataFrame:
    """Return each language's exact top-k alphabetic words as a comma-separated list.

    Long words make up most of a vocabulary but are rarely frequent. They are counted in hash buckets,
    and recounted individually only if their bucket's total is high enough to reach the top k.
    """
    bucket = when(
        length("word") > _SHORT_WORD_LENGTH, pmod(F.hash("word"), lit(_N_BUCKETS))
    )

    def explode_words(df: DataFrame) -> DataFrame:
        return df.withColumn("word", explode(split_words(col("text")))).withColumn(
            "bucket", bucket
        )

    short_word = when(isnull("bucket"), col("word")).alias("word")
    counts = materialize(
        explode_words(texts).groupBy("language.lang", "bucket", short_word).count(),
        "word_counts",
    )
    cutoffs = (
        _rank_top_words(counts, k)
        .filter(col("rank") == k)
        .select("language", col("count").alias("bar"))
    )
    buckets = (
        counts.filter("bucket is not null")
        .withColumn("language", struct("lang"))
        .join(cutoffs, "language", "left")
    )
    heavy_buckets = buckets.filter(col("count") >= zeroifnull("bar")).groupBy(
        "language"
    )
    recount_texts = texts.join(
        _broadcast_language_table(
            heavy_buckets.agg(collect_list("bucket").alias("heavy"))
        ),
        "language",
    )
    long_word_counts = (
        explode_words(recount_texts)
        .filter("array_contains(heavy, bucket)")
        .groupBy("language.lang", "bucket", "word")
        .count()
    )
    top_words = _rank_top_words(counts.unionByName(long_word_counts), k).groupBy(
        "language"
    )
    return top_words.agg(
        array_join(sort_array(collect_list(struct("rank", "word"))).word, ",").alias(
            "common"
        )
    )


def _rank_top_words(counts: DataFrame, k: int) -> DataFrame:
    """Rank each language's top-k words. Spark applies the limit per task first, so no task sorts a full vocabulary."""
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked = counts.filter(col("word").rlike(r"^[\p{L}\p{M}]+\z")).withColumn(
        "rank", rank
    )
    return ranked.filter(col("rank") <= k).withColumn("language", struct("lang"))


def _profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-document features. Numeric arrays get their own columns because codegen does not apply in lambdas."""
    stripped_text = regexp_replace(
        "text", f"[{WHITESPACE}{string.ascii_lowercase}]+", ""
    )
    tokenized = texts.select(
        "doc_id",
        "language",
        coalesce("common", lit("")).alias("common"),
        length("text").alias("n_chars"),
        split_words(col("text")).alias("words"),
        F.filter(
            split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
        ).alias("lines"),
        regexp_replace(stripped_text, f"[{_LOWERCASE_CLASSES}]+", "").alias("marked"),
    )
    marked_counts = [
        length(regexp_replace("marked", f"[^{char_class}]+", ""))
        for char_class in _MARKED_CLASSES
    ]
    ranks = array_remove(
        transform("words", lambda word: find_in_set(word, col("common"))), 0
    )
    features = tokenized.withColumns(
        {"ranks": ranks, "windows": _sorted_trigram_hashes(col("words"))}
    ).select(
        "doc_id",
        "language",
        "n_chars",
        length("marked").alias("n_marked"),
        array(*marked_counts).alias("marked_counts"),
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(col("words"), col("windows"))
        .cast("long")
        .alias("n_repeat_words"),
        _word_histogram(col("words"), col("ranks"), rules.common_words).alias(
            "word_counts"
        ),
    )
    n_words = col("n_words")
    word_chars = col("word_chars")
    n_marked = col("n_marked")
    other_counts = array(
        word_chars - n_marked,
        col("n_chars") - word_chars,
        n_marked - _array_sum(col("marked_counts")),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return features.select(
        "doc_id",
        "language",
        "n_words",
        "word_chars",
        col("marked_counts")[_MARKED_CLASSES.index(SYMBOLS)]
        .cast("long")
        .alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        ((n_words < rules.min_words) | too_repetitive).alias("base_failed"),
        concat("marked_counts", other_counts).cast("array<int>").alias("char_counts"),
        "word_counts",
    )


def _word_histogram(words: Column, ranks: Column, n_ranks: int) -> Column:
    """Return the count of unranked words, followed by the count for each rank."""
    rank_counts = (
        size(ranks) - size(array_remove(ranks, rank)) for rank in range(1, n_ranks + 1)
    )
    return array(size(words) - size(ranks), *rank_counts)


def _trigram_at(words: Column, start: Column) -> list[Column]:
    return [words[start], words[start + 1], words[start + 2]]


def _sorted_trigram_hashes(words: Column) -> Column:
    """Return sorted trigrams packed as longs (hash in the high bits, position in the low), or null if fewer than two."""
    starts = sequence(lit(0), size(words) - 3)
    packed = transform(
        starts,
        lambda start: shiftleft(xxhash64(*_trigram_at(words, start)), 32).bitwiseOR(
            start
        ),
    )
    return when(size(words) > 3, sort_array(packed))


def _adjacent_duplicates(
    sorted_array: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements that equal the previous or next element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return are_equal(element, get(sorted_array, index - 1)) | are_equal(
            element, get(sorted_array, index + 1)
        )

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column, trigram_hashes: Column) -> Column:
    """Count the words covered by a repeated trigram. Only trigrams with matching hashes are compared as text."""

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *_trigram_at(words, start)).alias("window"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_trigrams: Column) -> Column:
        return sort_array(
            _adjacent_duplicates(
                sorted_trigrams, lambda a, b: a.window == b.window
            ).start
        )

    def count_covered(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, index: least(get(starts, index + 1) - start, lit(3)),
            )
        )

    candidates = _adjacent_duplicates(
        trigram_hashes, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    return zeroifnull(
        let(
            let(
                sort_array(transform(candidates, unpack_trigram)), find_repeated_starts
            ),
            count_covered,
        )
    )


def _build_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    n_bins = {"char": len(_MARKED_CLASSES) + 3, "word": rules.common_words + 1}
    bin_sums = (
        array(
            *(F.sum(col(f"{name}_counts")[index]) for index in range(n_bins[name]))
        ).alias(name)
        for name in _HISTOGRAMS
    )
    totals = profiles.groupBy("language").agg(
        F.sum("n_words").alias("n_words"), *bin_sums
    )

    def normalize(name: str) -> Column:
        return transform(
            name, lambda count: try_divide(count, _array_sum(col(name)))
        ).alias(f"{name}_reference")

    return totals.filter(col("n_words") >= rules.min_reference_words).select(
        "language", *map(normalize, _HISTOGRAMS)
    )


def _compare(
    profiles: DataFrame, reference_profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    scored = profiles.join(
        _broadcast_language_table(
            _build_reference_distributions(reference_profiles, rules)
        ),
        "language",
        "left",
    )
    is_kept = ~col("base_failed")
    for name, limit in zip(
        _HISTOGRAMS, (rules.max_char_distance, rules.max_word_distance)
    ):
        counts = col(f"{name}_counts")
        reference_col = f"{name}_reference"
        distance_col = f"{name}_distance"
        # A sample of size n from the reference has an expected squared distance of (bins - 1) / (8 n ln 2).
        # Characters within a word are correlated, so n is the word count for both histograms.
        sampling_noise = try_divide(size(counts) - 1, 8 * math.log(2) * col("n_words"))
        scored = scored.withColumn(
            distance_col, jensen_shannon_distance(counts, col(reference_col))
        ).drop(reference_col)
        is_kept &= coalesce(
            col(distance_col) <= sqrt(limit**2 + 2 * sampling_noise), lit(True)
        )
    return scored.withColumn("kept", is_kept)
