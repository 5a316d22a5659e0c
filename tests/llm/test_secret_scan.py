"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import defaultdict

from promolift.llm import queries
from promolift.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    assert_jvm_only_plan,
    make_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]


def reference_scan_summary(doc_id, text):
    spans = reference_spans(text)
    counts = (
        sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
    )
    return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest(), spans


def test_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "secret'",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "QW12ER34",
        "0a1b2c3d4e5f",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    edge_cases = [
        "token=token =abcdefg",
        "a" * 23,
        "a" * 24,
        "AKIA" + "B" * 15,
        "AKIA" * 5,
        "token=abcdef " * 20_000,
    ]
    rows = (
        read_sample_rows()
        + make_document_rows(texts + edge_cases, first_id=5_000)
        + make_edge_case_rows()
    )
    result_df = queries.secret_findings(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    assert_jvm_only_plan(result_df)
    actual = [
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in result_df.collect()
    ]
    assert_rows_equal(actual, [reference_scan_summary(*row[:2]) for row in rows])


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_secret = "password=k3j4h5g6"
    shared_secret = "secret=z9x8c7v6"
    live_secret = "token=q1w2e3r4"
    shared_blob = "Zx1Cv2Bn3Mq4We5Rt6Yu7Io8P"
    unique_blob = "Lk1Jh2Gf3Ds4Ap5Oi6Uy7Tr8E"
    rows = [
        (1, f"{example_secret} {shared_blob}", "en", "first", 1),
        (2, f"{example_secret} {shared_secret} {shared_blob}", "en", "second", 1),
        (3, f"api_key: 'k3j4h5g6' {shared_secret}", "en", None, 1),
        (
            4,
            f"{live_secret} {unique_blob} passwd=changeme averyveryverylongordinaryword",
            "en",
            "first",
            1,
        ),
        (5, live_secret, "en", "first", 1),
        (5, live_secret, "en", "first", 1),
    ]
    scanned_rows = scan_secrets(
        with_conflicting_columns(make_corpus_df(spark, rows)), "doc_id", "source"
    ).collect()
    actual = [
        [
            (finding.kind, finding.verdict, finding.n_owners, finding.n_repositories)
            for finding in findings
        ]
        for _, findings in sorted(scanned_rows)
    ]
    example = ("assign", "example", 3, 3)
    shared = ("assign", "shared", 2, 2)
    live = ("assign", "live", 1, 2)
    doc4_findings = [live, ("opaque", "live", 1, 1), ("assign", "placeholder", 1, 1)]
    assert actual == [
        [example],
        [example, shared],
        [example, shared],
        doc4_findings,
        [live],
        [live],
    ]


def test_verdicts_match_reference_counts(spark):
    rng = random.Random(5)
    repos_by_secret = defaultdict(set)
    secrets = ["changeme", *(f"k3y{i}x7q" for i in range(150))]
    secrets_per_doc = [
        rng.choices(
            secrets, [1 / rank for rank in range(151, 0, -1)], k=rng.randrange(4)
        )
        for _ in range(300)
    ]
    owners = rng.choices(["first", "second", None], [30, 5, 1], k=300)
    for doc_id, doc_secrets in enumerate(secrets_per_doc):
        for secret in doc_secrets:
            repos_by_secret[secret].add((owners[doc_id], doc_id // 2))

    def classify_secret(secret):
        n_owners = len({owner for owner, _ in repos_by_secret[secret]})
        n_repositories = len(repos_by_secret[secret])
        fallback_verdict = (
            "placeholder"
            if secret == "changeme"
            else "shared" if n_owners > 1 else "live"
        )
        is_example = n_owners >= 3 or (n_owners > 1 and n_repositories >= 20)
        return "example" if is_example else fallback_verdict, n_owners, n_repositories

    texts = [
        " ".join(f"token={secret}" for secret in doc_secrets)
        for doc_secrets in secrets_per_doc
    ]
    rows = [
        (doc_id, text, None, owners[doc_id], doc_id // 2)
        for doc_id, text in enumerate(texts)
    ]
    scanned_rows = sorted(
        scan_secrets(make_corpus_df(spark, rows), "n_chars", "source").collect()
    )
    actual = [
        [
            (finding.verdict, finding.n_owners, finding.n_repositories)
            for finding in findings
        ]
        for _, findings in scanned_rows
    ]
    assert actual == [
        list(map(classify_secret, doc_secrets)) for doc_secrets in secrets_per_doc
    ]


def test_secret_in_many_repositories_is_example_only_with_multiple_owners(spark):
    rows = make_document_rows(
        ["token=q1w2e3r4 secret=z9x8c7v6"] * 30
    ) + make_document_rows(["secret=z9x8c7v6"], "other", 30)
    findings = (
        scan_secrets(make_corpus_df(spark, rows), "doc_id", "source")
        .filter("doc_id = 0")
        .first()
        .findings
    )
    assert [(finding.verdict, finding.n_repositories) for finding in findings] == [
        ("live", 30),
        ("example", 31),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_corpus_df(spark, []), "doc_id", "source").collect() == []
