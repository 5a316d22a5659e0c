"""Queries that run each operator with its production settings on the corpus tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
    xxhash64,
)

from promolift.llm import (
    chat,
    decontamination,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    tokens,
    toxicity,
    urls,
)
from promolift.llm.embedding_dedup import near_duplicate_vectors
from promolift.llm.segmentation import learn_vocabulary
from promolift.llm.text import text_or_empty

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1))
N_SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

# DuckDB reference query for formatted_chats. Compares whole conversations.
MAXIMAL_CHATS_SQL = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
), rendered AS (
    SELECT *, regexp_replace(text, '<(\|im_(start|end)\|>)', '<\\\1', 'g') AS safe_text,
        replace(regexp_replace(role, '<(\|im_(start|end)\|>)', '<\\\1', 'g'), chr(10), ' ') AS safe_role,
        '<|im_start|>' || safe_role || chr(10) || safe_text || '<|im_end|>' || chr(10) AS shown,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, md5(md5(role) || text)) AS position
    FROM turns
), chats AS (
    SELECT said, min(conv_id) AS conv_id, count(*) AS n_copies
    FROM (SELECT conv_id, list([role, text] ORDER BY position) AS said FROM rendered GROUP BY conv_id)
    GROUP BY said
), beginnings AS (
    SELECT said[1:cut] AS said FROM chats, unnest(range(1, len(said))) AS cuts (cut)
), placed AS (
    SELECT rendered.*, n_copies,
        sum(length(shown)) OVER (PARTITION BY rendered.conv_id ORDER BY position)
            - length('<|im_end|>' || chr(10)) AS text_end
    FROM chats ANTI JOIN beginnings USING (said) JOIN rendered ON rendered.conv_id IS NOT DISTINCT FROM chats.conv_id
)
SELECT conv_id, count(*) AS n_turns, n_copies, string_agg(shown, '' ORDER BY position) AS text,
    coalesce(string_agg((text_end - length(safe_text)) || ':' || text_end, ',' ORDER BY position)
        FILTER (role = 'assistant'), '') AS trained_spans
FROM placed GROUP BY conv_id, n_copies
"""

# DuckDB reference query for embedding_duplicates. Compares all pairs and assumes vectors of the same dimension.
COSINE_GROUPS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS x FROM embeddings
    WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)
        AND len(list_filter(embedding, lambda c: c <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS partner FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
    WHERE list_dot_product(a.x, b.x) / (sqrt(list_dot_product(a.x, a.x)) * sqrt(list_dot_product(b.x, b.x))) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id) WHERE origin < partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are excluded from training and reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations that are not a prefix of a longer one, as ChatML, with their assistant spans."""
    chats = chat.format_chats(read_corpus_table(spark, data_dir, "conversations"))
    return chats.withColumn(
        "trained_spans", _format_structs(col("trained_spans"), "start", "end")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and its leaks as item:start:end:edits.

    Matches of items short enough to occur by chance are listed separately and do not count as contamination.
    """
    annotated = decontamination.with_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return annotated.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        *(
            _format_structs(col(name), "item_id", "start", "end", "edits").alias(name)
            for name in ("leaks", "short_leaks")
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, and contributing clauses as kind:start:end."""
    documents = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(documents, training_labels(spark, data_dir))
    return toxicity.with_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        _format_structs(col("toxicity.clauses"), "kind", "start", "end").alias(
            "clauses"
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the high-confidence matches.

    Each document is treated as a repository, and its source as the owner.
    """
    scanned = secret_scan.scan_secrets(
        _read_documents(spark, data_dir), repository="doc_id", owner="source"
    )
    certain_kinds = [
        pattern.kind for pattern in secret_scan.SECRET_PATTERNS if pattern.certain
    ]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(
            _format_structs(
                filter_findings("kind", *certain_kinds), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_structs(col("findings"), "kind", "start", "end").alias("spans"),
        _format_structs(col("findings"), "verdict", "n_owners", "n_repositories").alias(
            "ownership"
        ),
        size(filter_findings("verdict", secret_scan.LIVE)).cast("long").alias("n_live"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL. Titles provide the vocabulary for segmenting hostnames, and page content the labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    titles = pages.select(regexp_extract("html", "(?i)<title>([^<]*)", 1).alias("text"))
    model = urls.fit_url_model(
        urls.label_by_content(pages), learn_vocabulary(titles, urls.URL_WORDS)
    )
    classified = urls.classify_urls(pages.drop("html"), URL_RULES, model).withColumn(
        "tokens", array_join("tokens", " ")
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "tokens", "block_probability"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, and identical texts are co-located."""
    text = text_or_empty()
    digests = _read_documents(spark, data_dir).select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        digests, N_SHARDS, together=col("text_hash"), size=col("size")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, distances from its language reference, and ``kept`` flag."""
    evaluated = quality.evaluate_quality(_read_documents(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.with_token_counts(
        _read_documents(spark, data_dir), tokenizer_file
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with the size and target of its source."""
    mix_plan = mixing.plan_mix(_read_documents(spark, data_dir), MIX_CONFIG).documents
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count at cosine similarity >= 0.9, connected component, and ``kept`` flag."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _format_structs(structs: Column, *fields: str) -> Column:
    def format_entry(entry: Column) -> Column:
        return array_join(
            array(*(entry[field].cast("string") for field in fields)), ":", ""
        )

    return array_join(transform(structs, format_entry), ",")
