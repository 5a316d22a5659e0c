"""Tests for URL segmentation and classification. All URLs are synthetic test data."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from promolift.llm import queries, urls
from promolift.llm.segmentation import Segmenter, Vocabulary, learn_vocabulary
from promolift.llm.urls import URL_WORDS, ALLOW, BLOCK, UrlRule
from promolift.sources.tables import create_small_dataframe
from tests.llm.corpus import read_sample_rows, write_corpus
from tests.support import assert_rows_equal, get_data_dir, get_query_plan

DEFAULT_VOCABULARY = Vocabulary(Segmenter({}, URL_WORDS))


@given(st.text("abc", min_size=1, max_size=9))
def test_viterbi_finds_most_probable_segmentation(text):
    segmenter = Segmenter({"a": 900, "ab": 3_000, "bc": 2_000, "abc": 2, "cab": 700})
    boundary_sets = (
        boundaries
        for size in range(len(text))
        for boundaries in itertools.combinations(range(1, len(text)), size)
    )
    candidates = (
        [
            text[start:end]
            for start, end in itertools.pairwise([0, *boundaries, len(text)])
        ]
        for boundaries in boundary_sets
    )
    segments = segmenter.split(text)
    assert "".join(segments) == text
    assert sum(map(segmenter.cost, segments)) == pytest.approx(
        min(sum(map(segmenter.cost, candidate)) for candidate in candidates)
    )


def test_learned_vocabulary_prevents_missegmenting_benign_names(spark):
    corpus_df = create_small_dataframe(
        spark, [("Roads, old roads and maps.",), (None,), ("",)], "text string"
    )
    segmenter = learn_vocabulary(corpus_df, URL_WORDS).segmenter
    assert segmenter.split("oldroadsmaps") == ["old", "roads", "maps"]
    assert segmenter.split("bestcasinobonus") == ["best", "casino", "bonus"]


def test_in_memory_and_joined_vocabularies_segment_rare_and_long_words_identically(
    spark,
):
    long_word = "donaudampfschifffahrtsgesellschaftskapitän"
    corpus_df = create_small_dataframe(
        spark,
        [(f"Roads, old roads and maps of the {long_word}, {long_word[:20]}.",)],
        "text string",
    )
    page_urls = [
        f"x://old{long_word}maps.org/roadsandthe-maps",
        "x://" + "oldmaps" * 3_000,
        "x://qqq",
        "",
        None,
    ]
    pages_df = create_small_dataframe(spark, zip(page_urls * 2), "url string")

    def classify(vocabulary):
        return urls.classify_urls(
            pages_df,
            [],
            urls.fit_url_model(pages_df.withColumn("blocked", lit(False)), vocabulary),
        )

    in_memory_vocab, joined_vocab = (
        learn_vocabulary(corpus_df, URL_WORDS, max_words) for max_words in (100, 3)
    )
    assert (
        in_memory_vocab.rare is None
        and joined_vocab.segmenter.costs.keys() - URL_WORDS == {"roads"}
    )
    expected = classify(in_memory_vocab).collect()
    assert expected[0].tokens == [
        "old",
        long_word,
        "maps",
        "org",
        "/roads",
        "/and",
        "/the",
        "/maps",
    ]
    assert_rows_equal(classify(joined_vocab), expected)


def test_probabilities_match_reference_host_level_naive_bayes(spark):
    rng = random.Random(6)
    words = ["news", "blog", "bonus", "win", "shop", "casino"]
    hosts = ["-".join(rng.choices(words, k=2)) for _ in range(12)]
    labels = rng.choices([True, False, False, None], k=90)
    rows = [(f"x://{rng.choice(hosts)}/{rng.choice(words)}", label) for label in labels]
    rows_by_host = defaultdict(list)
    token_counts = {True: Counter(casino=1, poker=1), False: Counter()}
    host_counts = Counter()

    def tokenize(url):
        return re.findall("/?[a-z]+", url.removeprefix("x://"))

    for url, blocked in rows:
        rows_by_host[url.split("/")[2]] += [(url, blocked)] * (blocked is not None)
    for host, host_rows in rows_by_host.items():
        blocked = "casino" in host or 2 * sum(label for _, label in host_rows) >= len(
            host_rows
        )
        host_counts[blocked] += 1
        for url, _ in host_rows:
            token_counts[blocked].update(
                dict.fromkeys(tokenize(url), 1 / len(host_rows))
            )
    known_tokens = token_counts[True].keys() | token_counts[False].keys()
    token_counts[False].update(
        {token: 0.001 if token in ("casino", "poker") else 1 for token in known_tokens}
    )

    def expected_probability(url):
        odds = (host_counts[True] + 1) / (host_counts[False] + 1)
        for token in filter(known_tokens.__contains__, tokenize(url)):
            allowed_likelihood = token_counts[False][token] / (
                token_counts[False].total() + 200
            )
            odds *= (
                (token_counts[True][token] + 200 * allowed_likelihood)
                / (token_counts[True].total() + 200)
                / allowed_likelihood
            )
        return odds / (1 + odds)

    examples_df = create_small_dataframe(
        spark, [*rows, ("x://poker-wiki/win", None)], "url string, blocked boolean"
    )
    for row in urls.classify_urls(
        examples_df,
        [],
        urls.fit_url_model(examples_df, DEFAULT_VOCABULARY, ["casino", "poker"]),
    ).collect():
        assert row.tokens == tokenize(row.url) and math.isclose(
            row.block_probability, expected_probability(row.url), rel_tol=1e-5
        )
        assert (row.verdict == BLOCK) == (expected_probability(row.url) > 0.5)


def test_unlisted_words_learned_from_page_content_generalize_to_held_out_hosts(
    spark, tmp_path
):
    rng = random.Random(7)
    neutral_words = "city royal daily golden grand star".split()
    words_by_label = {
        True: "lucky spin vegas chips wager stakes dice".split(),
        False: "garden recipe library hiking".split(),
    }
    body_by_label = {
        True: "Play poker and roulette for the jackpot.",
        False: "Our club met, far from any casino.",
    }
    pages, held_out_labels = [], {}
    for page_id in range(900):
        is_gambling = rng.random() < 0.2
        is_held_out = page_id % 3 == 0
        words = rng.choices(
            3 * words_by_label[is_gambling]
            + neutral_words
            + words_by_label[not is_gambling][:1],
            k=2,
        )
        html = (
            None
            if is_held_out
            else f'<title>{" ".join(words)}</title><p class="ads ads ads">{body_by_label[is_gambling]}</p>'
        )
        pages.append((page_id, f"https://{''.join(words)}{page_id}.example.org/", html))
        held_out_labels |= {page_id: is_gambling} if is_held_out else {}
    pages_df = queries.read_corpus_table(
        spark, write_corpus(spark, tmp_path, pages=pages), "pages"
    )
    train_df = pages_df.dropna()
    model = urls.fit_url_model(
        urls.label_by_content(train_df),
        learn_vocabulary(train_df.selectExpr("html AS text")),
    )
    predictions = urls.classify_urls(
        pages_df.filter("html IS NULL"), [], model
    ).collect()
    confusion_matrix = Counter(
        (held_out_labels[row.page_id], row.verdict == BLOCK) for row in predictions
    )
    assert confusion_matrix[True, True] > 9 * max(
        confusion_matrix[True, False], confusion_matrix[False, True]
    ), confusion_matrix


def test_url_verdicts_parses_urls_and_applies_rules_without_shuffle(spark, tmp_path):
    cases = {
        "http://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.planet/": ("example.planet", "/", None, ALLOW),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "http://example.com/de/a\nb://org/fr/": (
            "example.com",
            "/de/a\nb://org/fr/",
            "example.com/de/",
            BLOCK,
        ),
        "://ÉX.org/fr/": ("Éx.org", "/fr/", "org/fr/", ALLOW),
        "https://cheappillscasinowin.example.org/en/": (
            "cheappillscasinowin.example.org",
            "/en/",
            None,
            BLOCK,
        ),
        "https://example.org/"
        + "q" * 20_000: ("example.org", "/" + "q" * 20_000, None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = read_sample_rows("pages") + [(None, url, None) for url in cases] * 2
    verdicts_df = queries.url_verdicts(
        spark, write_corpus(spark, tmp_path, pages=pages)
    )
    assert "Exchange" not in get_query_plan(verdicts_df)
    rows = verdicts_df.collect()
    assert_rows_equal(
        [row[1:5] for row in rows if row.page_id is None], list(cases.values()) * 2
    )


@pytest.mark.parametrize("n_pages", [0, 10_000])
def test_blocklisted_words_block_unseen_hosts_unless_substring_of_another_word(
    spark, n_pages
):
    pages_df = queries.read_corpus_table(spark, get_data_dir("sf0.1"), "pages").limit(
        n_pages
    )
    vocabulary = learn_vocabulary(pages_df.selectExpr("html AS text"), URL_WORDS)
    blocked = (
        "porn malware phishing viagra poker bestcasinobonus cheappills ads".split()
    )
    allowed = "threads specialist alphabets farm freenews".split()
    expected = dict.fromkeys(blocked, BLOCK) | dict.fromkeys(allowed, ALLOW)
    unseen_df = create_small_dataframe(
        spark,
        [(f"x://{name}.example.org/en/", name) for name in expected],
        "url string, name string",
    )
    verdicts_df = urls.classify_urls(
        unseen_df, [], urls.fit_url_model(urls.label_by_content(pages_df), vocabulary)
    )
    assert dict(verdicts_df.select("name", "verdict").collect()) == expected


def test_block_rule_wins_ties_and_conflicting_columns_are_overwritten(spark):
    pages_df = create_small_dataframe(
        spark, [("x://a.org/b/", False)], "url string, blocked boolean"
    )
    pages_df = pages_df.withColumns(
        {name: lit(0) for name in ("host", "tokens", "verdict", "bucket")}
    )
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/b/")]
    verdicts_df = urls.classify_urls(
        pages_df, rules, urls.fit_url_model(pages_df, DEFAULT_VOCABULARY)
    )
    assert_rows_equal(
        verdicts_df.select("host", "rule", "verdict", "bucket"),
        [("a.org", "org/b/", BLOCK, 0)],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.url_verdicts(spark, write_corpus(spark, tmp_path, pages=[])).collect()
        == []
    )
