"""Credential detection that separates live secrets from examples by how widely they are duplicated.

A key copied from documentation appears under many owners, while a leaked key appears under only one.
The scan outputs only hashes of the candidate secrets. Everything runs in the JVM.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from promolift.llm.text import let, text_or_empty
from promolift.operators.skew import salted_lookup_join
from promolift.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a candidate secret if it has at least ``min_length`` characters.

    Candidates from ``certain`` (high-confidence) patterns are always reported; others only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    certain: bool = True


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
    SecretPattern("opaque", r"[A-Za-z0-9_]{24,}", certain=False),
)
LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

# Dummy values commonly used in place of a real credential.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your_|password|(.)\1{5}"
)
_MIN_DIGIT_RUNS = 3


def scan_secrets(
    documents: DataFrame,
    repository: str,
    owner: str,
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
) -> DataFrame:
    """Return doc_id and ``findings`` for each input row, with findings sorted by start, then ``SECRET_PATTERNS`` order.

    ``repository`` and ``owner`` are column names. Each finding has kind, start and end (code point
    offsets of the full match, end exclusive), the secret's SHA-256, the corpus-wide n_repositories and
    n_owners for that secret, and a verdict:

    - ``example``: found under at least ``min_example_owners`` owners, or under multiple owners in at
      least ``min_example_repositories`` repositories.
    - ``placeholder``: looks like a dummy value, such as ``changeme``.
    - ``shared``: found under a few owners, for example after a fork.
    - ``live``: found under a single owner, in any number of repositories.

    Null and empty texts have no findings. Long texts are scanned in full, with no cap on findings.
    A null owner counts as a distinct owner, and a null repository as a distinct repository of its owner.
    Duplicate rows and ids each produce an output row but do not inflate the owner or repository counts.
    Other columns are ignored, and empty input returns no rows.
    """
    matches = concat(
        *(
            _matches(text_or_empty(), pattern_index)
            for pattern_index in range(len(SECRET_PATTERNS))
        )
    )
    scanned = documents.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        col(repository).alias("repository"),
        col(owner).alias("owner"),
        matches.alias("matches"),
    )
    scanned = materialize(scanned, "secret_matches")
    candidates = materialize(_extract_candidates(scanned), "secret_candidates")

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    verdict = (
        when(
            (n_owners >= min_example_owners)
            | ((n_owners > 1) & (n_repositories >= min_example_repositories)),
            EXAMPLE,
        )
        .when(col("is_placeholder"), PLACEHOLDER)
        .when(n_owners > 1, SHARED)
        .otherwise(LIVE)
    )
    enriched = salted_lookup_join(
        candidates,
        _count_ownership(candidates),
        "secret_sha256",
        spread_by="row",
        how="inner",
    )
    reported = enriched.withColumn("verdict", verdict).filter(
        col("certain") | (col("verdict") == LIVE)
    )
    finding = struct(
        "kind", "start", "end", "secret_sha256", "n_repositories", "n_owners", "verdict"
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rank", finding.alias("finding")))
    )
    findings = reported.groupBy("row").agg(sorted_findings.finding.alias("findings"))
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _matches(text: Column, pattern_index: int) -> Column:
    """Return all leftmost matches of a pattern, each with the offset of its end from the previous match's end."""
    spec = SECRET_PATTERNS[pattern_index]

    def build_match_struct(match: Column, gap: Column) -> Column:
        secret = regexp_extract(match, spec.pattern, spec.group)
        looks_random = lit(spec.certain) | (
            regexp_count(secret, lit("[0-9]+")) >= _MIN_DIGIT_RUNS
        )
        return struct(
            lit(pattern_index).alias("rank"),
            lit(spec.kind).alias("kind"),
            lit(spec.certain).alias("certain"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("length"),
            ((length(secret) >= spec.min_length) & looks_random).alias("qualifies"),
            sha2(secret, 256).alias("secret_sha256"),
            secret.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        )

    def build_match_structs(matches: Column) -> Column:
        gaps = F.slice(split(text, spec.pattern), 1, size(matches))
        return zip_with(
            matches,
            when(size(matches) > 0, gaps).otherwise(matches),
            build_match_struct,
        )

    return let(regexp_extract_all(text, lit(spec.pattern), 0), build_match_structs)


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Return qualifying matches with their offsets, dropping low-confidence ones contained in another match."""
    matches = scanned.select(
        "row", "repository", "owner", posexplode("matches")
    ).select("*", "col.*")
    preceding_window = Window.partitionBy("row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pattern_window = Window.partitionBy("row", "rank").orderBy("pos")
    return (
        matches.repartition("row")
        .withColumn("end", F.sum("advance").over(pattern_window))
        .withColumn("start", col("end") - col("length"))
        .filter("qualifies")
        .withColumn(
            "covered_until",
            F.max("end").over(preceding_window.orderBy("start", "rank")),
        )
        .filter(col("certain") | (col("end") > zeroifnull("covered_until")))
        .drop("col", "pos", "advance", "length", "qualifies", "covered_until")
    )


def _count_ownership(candidates: DataFrame) -> DataFrame:
    """Count repositories and owners per secret. Each stage aggregates map-side, so a common secret causes no skew."""
    per_owner = (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
    )
    per_secret = per_owner.count().groupBy("secret_sha256")
    return per_secret.agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )
