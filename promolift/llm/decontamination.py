"""Detect and remove documents that contain benchmark text, allowing for small edits.

The benchmark is indexed one size-bounded block at a time, and each index is shipped to the executors.
A typical benchmark fits in one block and needs one scan and no shuffle. Each additional block adds a
scan that writes only the hashes of the contaminated texts and their matches.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    md5,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

from promolift.llm.qgrams import QgramIndex, MatchTolerance
from promolift.llm.rows import unique_column_name
from promolift.llm.text import text_or_empty
from promolift.operators.skew import MAX_BROADCAST_ROWS, salted_lookup_join
from promolift.sources.scratch import materialize

BLOCK_CHARS = 4_000_000

_SPAN_FIELDS = {"item_id": pa.int64(), "start": pa.int64(), "end": pa.int64()}
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            **_SPAN_FIELDS,
            "edits": pa.int32(),
            "coverage": pa.float64(),
            "is_short": pa.bool_(),
        }
    )
)


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (item_id, text) found in each document's text.

    Matching ignores case, punctuation and whitespace. Each leak has the item_id; the start and end,
    in code points, of the span covering the best match of every matched window; the minimum edit
    count over those windows; and coverage, the fraction of the item's windows that matched. Items
    short enough to match by chance are searched the same way but reported in ``short_leaks``.

    Each row is matched on its full text alone, regardless of length, so ids may be null or duplicated.
    Documents and items with no alphanumeric characters never match. An empty benchmark produces no
    leaks, and duplicate items count once. Existing ``leaks`` and ``short_leaks`` columns are
    overwritten and all other columns are preserved. Empty input returns no rows.
    """

    def filter_matches(short: bool) -> Column:
        matches = F.filter("leaks", lambda match: match.is_short == short)
        return sort_array(
            array_distinct(
                transform(matches, lambda match: match.dropFields("is_short"))
            )
        )

    matched_df = _with_matches(
        documents, "leaks", _split_benchmark(benchmark, block_chars), tolerance
    )
    return matched_df.withColumns(
        {
            "leaks": filter_matches(short=False),
            "short_leaks": filter_matches(short=True),
        }
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows for which ``with_leaks`` reports ``leaks``, preserving all columns. Empty input returns no rows."""
    name = unique_column_name(documents, "matches")
    matched_df = _with_matches(
        documents, name, _split_benchmark(benchmark, block_chars), tolerance
    )
    return matched_df.where(~array_contains(col(name).is_short, False)).drop(name)


def _with_matches(
    documents: DataFrame,
    name: str,
    blocks: Iterator[list[tuple]],
    tolerance: MatchTolerance,
) -> DataFrame:
    """Add the matches from all blocks as column ``name``. Only the last block is searched lazily."""
    join_key = unhex(md5("text")).alias("key")
    current_block = next(blocks)
    match_dfs = []
    for next_block in blocks:
        block_df = documents.select(
            join_key,
            explode_outer(_search_block(current_block, tolerance)).alias("match"),
        )
        match_dfs.append(
            materialize(block_df.where("match IS NOT NULL").distinct(), "leaks")
        )
        current_block = next_block
    if not match_dfs:
        return documents.withColumn(name, _search_block(current_block, tolerance))

    by_text_hash = reduce(DataFrame.union, match_dfs).groupBy("key")
    lookup_df = materialize(
        by_text_hash.agg(collect_list("match").alias("earlier")), "leaks"
    )
    keyed_df = documents.drop(name).select(struct("*").alias("row"), join_key, "doc_id")
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        joined_df = keyed_df.join(broadcast(lookup_df), "key", "left")
    else:
        joined_df = salted_lookup_join(keyed_df, lookup_df, "key", spread_by="doc_id")
    matched_df = joined_df.select("row.*", coalesce("earlier", array()).alias(name))
    return matched_df.withColumn(
        name, concat(name, _search_block(current_block, tolerance))
    )


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """Yield at least one block of benchmark items. Only a single-item block can exceed ``block_chars``."""
    items_df = benchmark.select(col("item_id").cast("long"), text_or_empty())
    block, n_chars = [], 0
    for item_id, text in items_df.toLocalIterator():
        if block and n_chars + len(text) >= block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text) + 1
    yield block


def _search_block(block: list[tuple], tolerance: MatchTolerance) -> Column:
    index = QgramIndex(block, tolerance)

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def find_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(index.search(texts.to_pylist()), _MATCHES_TYPE)

    return find_leaks(text_or_empty())
