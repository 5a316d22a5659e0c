"""Group and remove near-duplicate documents using SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, lit, struct, when

from promolift.llm.components import connected_components
from promolift.llm.pivots import FINGERPRINT_BITS, link_fingerprints
from promolift.llm.rows import repeat_rows, row_key
from promolift.llm.text import text_or_empty
from promolift.operators.skew import salted_lookup_join
from promolift.sources.scratch import materialize

_CHUNK_BYTES = 1 << 18
_WORD_END = re.compile(rb"\s|\Z")


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching parameters. ``n_pivots`` and ``max_cell`` only affect performance.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words (or the whole text, if it
    is shorter) is hashed with XXH64. A fingerprint bit is set if it is set in over half of the hashes.
    """

    shingle_words: int = 3
    seed: int = 42
    max_distance: int = 3
    n_pivots: int = 32
    max_cell: int = 1024


def near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the lowest doc_id in the connected component) for each row.

    Null and blank texts have fingerprint 0 and are matched like any other. Matching uses only the text,
    so duplicate ids may end up in different groups. A group with only null ids has a null
    component_id. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        documents.select("doc_id", fingerprint(config).alias("fingerprint")),
        "fingerprints",
    )
    groups = materialize(
        _with_group(fingerprints, col("doc_id"), config), "fingerprint_groups"
    )
    min_ids = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    lookup = salted_lookup_join(
        groups, min_ids, "group", spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    return salted_lookup_join(fingerprints, lookup, "fingerprint", spread_by="doc_id")


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns unchanged.

    The row with the lowest doc_id is kept, with nulls ordered last and ties broken by a hash of the
    whole row. Texts are never truncated, and empty input produces empty output.
    """
    sort_key = struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        row_key(documents).alias("row_key"),
    )
    fingerprints = documents.select(
        sort_key.alias("precedence"), fingerprint(config).alias("fingerprint")
    )
    survivors = (
        _with_group(fingerprints, col("precedence"), config)
        .groupBy("group")
        .agg(F.min("first").alias("winner"))
    )
    return repeat_rows(
        documents, survivors.select("winner.row_key", lit(1).alias("times"))
    )


def fingerprint(config: SimHashConfig = SimHashConfig()) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), config) for text in texts], pa.int64()
        )

    return simhash(text_or_empty().cast("binary"))


def _with_group(df: DataFrame, sort_key: Column, config: SimHashConfig) -> DataFrame:
    """Return each distinct fingerprint with its minimum sort key (``first``) and its ``group`` key.

    Exact duplicates are aggregated before the first shuffle, so they add no cost downstream.
    """
    distinct = materialize(
        df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct_fingerprints",
    )
    edges = link_fingerprints(
        distinct, config.max_distance, config.n_pivots, config.max_cell
    )
    joined = distinct.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    singleton_key = when(isnull("component"), col("fingerprint")).alias("alone")
    return joined.select(
        "fingerprint", "first", struct("component", singleton_key).alias("group")
    )


def _iter_shingles(text: bytes, shingle_size: int) -> Iterator[list[bytes]]:
    """Yield the shingles one chunk of text at a time, to limit memory use on very large texts."""
    start, words, has_shingles = 0, [], False
    while start < len(text):
        end = _WORD_END.search(text, start + _CHUNK_BYTES).start()
        words += text[start:end].lower().split()
        if len(words) >= shingle_size:
            yield list(
                map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
            )
            words, has_shingles = words[len(words) - shingle_size + 1 :], True
        start = end
    if words and not has_shingles:
        yield [b" ".join(words)]


def _compute_simhash(text: bytes, config: SimHashConfig) -> int:
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for shingles in _iter_shingles(text, config.shingle_words):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(config.seed)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(shingles)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)
