"""Allow or block URLs using explicit rules, falling back to a classifier over the words in the URL.

Hostnames concatenate words, as in ``bestcasinobonus``, so they are first segmented with a unigram
model. A multinomial naive Bayes classifier then scores the host and path tokens.
"""

import math
import string
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    crc32,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from promolift.llm.segmentation import Vocabulary
from promolift.llm.text import text_or_empty
from promolift.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult, drug-selling, spam and tracking sites.
BLOCKLIST_WORDS = """bets betting casino casinos gambling jackpot lottery poker roulette slots  adult escort porn xxx
    cialis pills steroids viagra  malware payday phishing spam warez  ads adserver popunder""".split()
# Blocklist words that are also substrings of harmless words, such as threads, alphabets and specialist.
AMBIGUOUS_SUBSTRINGS = (
    "ads adult bets betting cialis escort pills slots spam steroids".split()
)
# Words that are common in URLs but rare in prose.
WEB_WORDS = """app best blog bonus buy cheap com docs edu example forum free gov html index info mail net news online
    org php shop store web wiki win www""".split()
URL_WORDS = frozenset(BLOCKLIST_WORDS + WEB_WORDS)

PATH_MARK, DOUBT_MARK = "/", "~"

# A page is labelled blocked if it has at least this many blocklist matches, and at most this many characters per match.
MIN_MENTIONS, MAX_CHARS_PER_MENTION = 3, 400
# Prior strength, in tokens, for smoothing the blocked class toward the token distribution of allowed hosts.
ORDINARY_TOKENS = 200
# Pseudocount of a seed word in the allowed class. All other words have a pseudocount of 1.
SEED_IN_ALLOWED = 0.001

_N_HASH_BUCKETS = 1 << 20


class UrlRule(NamedTuple):
    """A rule that matches a host and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """A model of the log-odds of blocking: a prior, plus one weight for each of a fixed number of token hash buckets."""

    vocabulary: Vocabulary
    prior: float
    weights: np.ndarray


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def label_by_content(
    pages: DataFrame, blocklist: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Generate weak labels (url, blocked) for unlabelled pages, blocking those with many blocklist words in their text.

    A classifier trained on these labels learns the URL words of such sites, including words not on the blocklist.
    """
    page_texts = pages.select(
        "url",
        lower(regexp_replace(text_or_empty("html"), "<[^<>]*+>", " ")).alias("text"),
    )
    # The first-letter lookahead rejects most positions before the alternatives are tried one by one.
    pattern = rf"(?=[{''.join(sorted({word[0] for word in blocklist}))}])\b(?:{'|'.join(blocklist)})\b"
    mentions = regexp_count("text", lit(pattern))
    threshold = greatest(lit(MIN_MENTIONS), length("text") / MAX_CHARS_PER_MENTION)
    return page_texts.select("url", (mentions >= threshold).alias("blocked"))


def fit_url_model(
    examples: DataFrame,
    vocabulary: Vocabulary,
    seed_words: Sequence[str] = BLOCKLIST_WORDS,
) -> UrlModel:
    """Fit naive Bayes on all examples (url, blocked). Null labels are ignored, and unseen tokens get zero weight.

    Each host counts once regardless of its page count, with each token weighted by the fraction of the host's
    URLs containing it. A host is blocked if at least half of its URLs are, or if its name contains one of the
    ``seed_words``. Each seed word also gets a pseudocount of one blocked host, so it blocks even if no example has it.
    """
    labelled = examples.select("url", col("blocked").cast("boolean")).dropna(
        subset="blocked"
    )
    buckets = transform("tokens", lambda token: crc32(token) % _N_HASH_BUCKETS)
    # Append a sentinel bucket to every example, to count the examples in the same pass.
    tokens = _tokenize_urls(labelled, vocabulary).select(
        extract_host(text_or_empty("row.url")).alias("host"),
        (col("row.blocked") | arrays_overlap("tokens", lit(list(seed_words)))).alias(
            "blocked"
        ),
        explode(array_append(array_distinct(buckets), _N_HASH_BUCKETS)).alias("bucket"),
    )
    count_aggs = count("*").alias("urls"), count_if("blocked").alias("blocked_urls")
    per_host = materialize(
        tokens.groupBy("host", "bucket").agg(*count_aggs), "host_tokens"
    )
    hosts = per_host.filter(col("bucket") == _N_HASH_BUCKETS)
    hosts = hosts.selectExpr(
        "host", "urls AS all_urls", "int(2 * blocked_urls >= urls) AS blocked"
    )
    totals = (
        per_host.join(hosts, "host")
        .groupBy("blocked", "bucket")
        .agg(expr("sum(urls / all_urls)"))
        .toArrow()
    )
    counts = np.zeros((2, _N_HASH_BUCKETS + 1))
    counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()
    n_allowed, n_blocked = counts[:, _N_HASH_BUCKETS]
    return UrlModel(
        vocabulary,
        math.log((n_blocked + 1) / (n_allowed + 1)),
        _weights(*counts[:, :_N_HASH_BUCKETS], seed_words),
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add host, path, rule, tokens, block_probability and verdict columns derived from the ``url`` column.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked when
    its block probability exceeds 0.5. A null URL, or one without ``://``, has an empty host and path and is
    scored by the prior. Each row is classified independently, and URLs are never truncated. Existing columns
    with these names are replaced, other columns are preserved, and empty input produces empty output.
    """
    url = text_or_empty("url")
    matched_rule = _longest_matching_rule(rules)
    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        _tokenize_urls(pages, model.vocabulary)
        .select(col("row").withField("tokens", col("tokens")).alias("row"))
        .select("row.*")
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumns(
            {
                "rule": matched_rule.rule,
                "block_probability": _block_probability(model.prior, model.weights),
            }
        )
        .withColumn("verdict", coalesce(matched_rule.verdict, model_verdict))
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    candidates = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != BLOCK,
                rule.host,
            ),
        )
    ]
    return coalesce(*candidates, lit(None).cast("struct<rule:string,verdict:string>"))


def _weights(
    allowed_counts: np.ndarray, blocked_counts: np.ndarray, seed_words: Sequence[str]
) -> np.ndarray:
    """Return each token's log-likelihood ratio of blocked to allowed, after smoothing with the pseudocounts."""
    is_seed = np.zeros(_N_HASH_BUCKETS, bool)
    is_seed[_hash_tokens(seed_words)] = True
    is_seen = is_seed | (allowed_counts + blocked_counts > 0)
    allowed_counts = (allowed_counts + np.where(is_seed, SEED_IN_ALLOWED, 1.0))[is_seen]
    blocked_counts = (blocked_counts + is_seed)[is_seen]
    allowed_probs = allowed_counts / (allowed_counts.sum() + ORDINARY_TOKENS)
    blocked_probs = (blocked_counts + ORDINARY_TOKENS * allowed_probs) / (
        blocked_counts.sum() + ORDINARY_TOKENS
    )
    weights = np.zeros(_N_HASH_BUCKETS, np.float32)
    weights[is_seen] = np.log(blocked_probs / allowed_probs)
    return weights


def _hash_tokens(tokens: Sequence[str]) -> list[int]:
    return [zlib.crc32(token.encode()) % _N_HASH_BUCKETS for token in tokens]


def _tokenize_urls(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each input ``row`` as a struct with its ``tokens``: host words, then path words prefixed with ``PATH_MARK``.

    An ambiguous substring joined to words outside ``URL_WORDS`` is prefixed with ``DOUBT_MARK``, so it gets its own weight.
    """
    segmenter = vocabulary.segmenter

    @arrow_udf("array<string>")
    def segment(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        @lru_cache(1 << 16)
        def split_run(run: str, rare_words: tuple) -> list[str]:
            words = segmenter.split(run, dict(rare_words))
            all_url_words = URL_WORDS.issuperset(words)
            return [
                DOUBT_MARK * (word in AMBIGUOUS_SUBSTRINGS and not all_url_words) + word
                for word in words
            ]

        def iter_tokens(letters: str, rare_words: list | None) -> Iterator[str]:
            for prefix, part in zip(("", PATH_MARK), letters.split(PATH_MARK)):
                for run in part.split():
                    rare_in_run = tuple(
                        entry for entry in rare_words or () if entry[0] in run
                    )
                    yield from (prefix + word for word in split_run(run, rare_in_run))

        for letters, rare_words in batches:
            rows = zip(letters.to_pylist(), rare_words.to_pylist())
            yield pa.array(
                [list(iter_tokens(*row)) for row in rows], pa.list_(pa.string())
            )

    url = text_or_empty("url")
    letter_runs = (
        regexp_replace(lower(part), r"\P{L}+", " ")
        for part in (extract_host(url), extract_path(url))
    )
    normalized = pages.select(
        struct("*").alias("row"),
        "url",
        concat_ws(f" {PATH_MARK} ", *letter_runs).alias("letters"),
    )
    return vocabulary.with_rare_words(normalized, "url").select(
        "row", segment("letters", "rare_words").alias("tokens")
    )


def _block_probability(prior: float, weights: np.ndarray) -> Column:
    @arrow_udf("double")
    def sum_token_weights(tokens: pa.Array) -> pa.Array:
        buckets = _hash_tokens(tokens.flatten().to_pylist())
        row_indices = np.repeat(np.arange(len(tokens)), tokens.value_lengths())
        return pa.array(
            np.bincount(row_indices, weights[buckets], len(tokens)), pa.float64()
        )

    return 1 / (1 + exp(-prior - sum_token_weights("tokens")))
