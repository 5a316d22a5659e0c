"""Prefilter a large table at the scan with a Bloom filter, before an exact join with a much smaller table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

# The filter has at most 2 ** 22 words of 64 bits, giving a 3% false positive rate at 30 million keys.
WORD_BITS = 22
_BITS_PER_KEY = 4


def bloom_filter_rows(
    rows: DataFrame, lookup_keys: DataFrame, key: str, word_bits: int = WORD_BITS
) -> DataFrame:
    """Return all rows whose ``key`` is in ``lookup_keys``, plus some false positives, without shuffling ``rows``.

    The keys are broadcast as a blocked Bloom filter in which each key sets a few bits of one word.
    Only non-zero words are broadcast, and their count is bounded regardless of the number of keys.
    """
    word_index = shiftrightunsigned(xxhash64(key), 64 - word_bits)
    bits = (
        expr(f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {6 * n}) & 63))")
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
