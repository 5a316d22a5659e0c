"""Word segmentation of names such as ``bestcasinobonus``, using unigram frequencies from a text corpus.

The full corpus vocabulary is used. Common words are serialized with the tasks. Rare words stay in a
DataFrame and are joined to the names that contain their prefix.
"""

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    substring,
    transform,
    xxhash64,
)

from promolift.operators.skew import salted_lookup_join
from promolift.sources.scratch import materialize

_LETTER_COST = math.log(10)
_KEY_LETTERS = 12


class Segmenter:
    """Splits a string into its most probable word sequence under a unigram model, using the Viterbi algorithm.

    ``total`` is the corpus word count, needed if ``counts`` covers only part of the vocabulary. Each of
    ``seed_words`` gets a pseudocount of 0.1% of the total, because names use a different vocabulary than prose.
    """

    def __init__(
        self,
        counts: Mapping[str, int],
        seed_words: Iterable[str] = (),
        total: int | None = None,
    ):
        total = sum(counts.values()) if total is None else total
        pseudocounts = dict.fromkeys(seed_words, max(1, total // 1000))
        self.log_total = math.log(max(total + sum(pseudocounts.values()), 10_000))
        self.costs = self._costs(
            pseudocounts
            | {
                word: count + pseudocounts.get(word, 0)
                for word, count in counts.items()
            }
        )
        self._lengths = set(map(len, self.costs))

    def split(
        self, text: str, rare_counts: Mapping[str, int] | None = None
    ) -> list[str]:
        rare_costs = self._costs(rare_counts or {})
        lengths = self._lengths | set(map(len, rare_costs))
        best, best_unknown = [(0.0, 0)], (math.inf, 0)
        for end in range(1, len(text) + 1):
            # Either start or extend an out-of-vocabulary word; the per-letter cost is the same.
            cost, start = min(best_unknown, (best[-1][0] + self.log_total, end - 1))
            candidates = [best_unknown := (cost + _LETTER_COST, start)]
            for start in (end - length for length in lengths if length <= end):
                if (
                    cost := self.costs.get(
                        text[start:end], rare_costs.get(text[start:end])
                    )
                ) is not None:
                    candidates.append((best[start][0] + cost, start))
            best.append(min(candidates))
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def cost(self, word: str) -> float:
        """Return the negative log probability. An out-of-vocabulary word is ten times less likely per letter."""
        return self.costs.get(word, self.log_total + len(word) * _LETTER_COST)

    def _costs(self, counts: Mapping[str, int]) -> dict[str, float]:
        return {
            word: self.log_total - math.log(count) for word, count in counts.items()
        }


class Vocabulary(NamedTuple):
    """A segmenter for the common words, and an optional DataFrame (word, count) of the rare words."""

    segmenter: Segmenter
    rare: DataFrame | None = None

    def with_rare_words(self, names: DataFrame, spread_by: str) -> DataFrame:
        """Add ``rare_words``, a word-to-count map of the rare words that may occur in the space-separated ``letters``."""
        if self.rare is None:
            return names.withColumn("rare_words", lit(None).cast("map<string,long>"))
        keyed = names.withColumn("name_key", xxhash64("letters"))
        runs = (
            keyed.select("name_key", "letters")
            .distinct()
            .withColumn("run", explode(F.split("letters", " ")))
        )
        runs = materialize(
            runs.select("name_key", "run", xxhash64("run").alias("run_key")),
            "letter_runs",
        )

        windows = regexp_extract_all("run", lit(f"(?=(.{{1,{_KEY_LETTERS}}}))"), 1)
        substrings = transform(
            windows,
            lambda window: array(
                *(window.substr(1, i + 1) for i in range(_KEY_LETTERS))
            ),
        )
        prefix = explode(array_distinct(flatten(substrings))).alias("beginning")
        prefixes = runs.select("run_key", "run").distinct().select("run_key", prefix)
        words = self.rare.select(
            substring("word", 1, _KEY_LETTERS).alias("beginning"),
            struct("*").alias("entry"),
        )
        matches = salted_lookup_join(
            prefixes, words, "beginning", spread_by="run_key", how="inner"
        )
        per_run = matches.groupBy("run_key").agg(collect_list("entry").alias("entries"))
        per_name = salted_lookup_join(
            runs.drop("run"), per_run, "run_key", spread_by="name_key", how="inner"
        )
        counts = map_from_entries(
            array_distinct(flatten(collect_list("entries")))
        ).alias("rare_words")
        per_name = materialize(per_name.groupBy("name_key").agg(counts), "rare_words")
        return salted_lookup_join(keyed, per_name, "name_key", spread_by).drop(
            "name_key"
        )


def learn_vocabulary(
    corpus: DataFrame, seed_words: Iterable[str] = (), max_common_words: int = 200_000
) -> Vocabulary:
    """Build a vocabulary from the word counts of the ``text`` column.

    Up to ``max_common_words`` words are serialized with the tasks; this limit does not affect the segmentation.
    The frequency cutoff comes from a histogram of the counts, because a top-k would collect k rows from every task.
    """
    seed_words = list(seed_words)
    words = corpus.select(
        explode(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)).alias("word")
    )
    counts = materialize(words.groupBy("word").count(), "word_counts")
    cumulative_words = (
        F.sum(F.count("*")).over(Window.orderBy(desc("count"))).alias("as_common")
    )
    histogram = counts.groupBy("count").agg(
        cumulative_words, F.sum("count").alias("mentions")
    )
    cutoff, total = histogram.selectExpr(
        f"max(count) FILTER (WHERE as_common > {max_common_words})", "sum(mentions)"
    ).first()
    is_common = (col("count") > (cutoff or 0)) | col("word").isin(seed_words)
    segmenter = Segmenter(
        dict(counts.filter(is_common).collect()), seed_words, total or 0
    )
    return Vocabulary(segmenter, counts.filter(~is_common) if cutoff else None)
