"""Compute exact token counts for documents of any length in bounded memory.

Tokenizers use on the order of a hundred bytes per input character, so long texts are encoded in overlapping
chunks. Tokens near a chunk edge may be wrong, so adjacent chunks are spliced at a token boundary they share.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from promolift.llm.encoders import EncodedChunk, Encoder, make_encoder_loader

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128


def with_token_counts(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, excluding added BOS and EOS tokens.

    ``tokenizer_file`` is a ``.json`` file for tokenizers or a ``.model`` file for sentencepiece. It is
    read on the driver and shipped to the executors. Chunk size and overlap do not affect the counts.

    Null and empty texts have zero tokens. Rows are processed without a shuffle, so ids may be null or duplicated.
    An existing ``n_tokens`` column is replaced, other columns are preserved, and empty input produces empty output.
    """
    if not 0 < overlap < chunk_chars:
        raise ValueError("The overlap must be positive, and shorter than a chunk")
    load_encoder = make_encoder_loader(tokenizer_file)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in batches:
            yield pa.array(
                [
                    _count_tokens(encoder, text.as_py() or "", chunk_chars, overlap)
                    for text in texts
                ],
                pa.int64(),
            )

    return documents.withColumn("n_tokens", count_tokens("text"))


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full text, one chunk at a time.

    If two chunks share no safe boundary, their overlap is doubled until they do or the text ends.
    """
    left = encoder.chunk(text, 0, chunk_chars)
    start_token = 0
    while left.end < len(text):
        right = encoder.chunk(text, left.end - overlap, left.end + chunk_chars)
        while (
            boundary := _find_safe_boundary(left, right, start_token, encoder.guard)
        ) is None and left.end < len(text):
            left = encoder.chunk(text, left.start, 2 * left.end - right.start)
            right = encoder.chunk(text, right.start, left.end + chunk_chars)
        if boundary is not None:
            yield left.ids[start_token : left.boundaries[boundary]]
            left = right
            start_token = right.boundaries[boundary]
    yield left.ids[start_token:]


def _find_safe_boundary(
    left: EncodedChunk, right: EncodedChunk, start_token: int, lookahead: int
) -> int | None:
    """Return the first character offset at which the two chunks can be safely spliced, or None.

    The left chunk matches the full-text encoding from ``start_token`` up to ``lookahead`` characters before
    its end, because the tokenizer looks no further ahead, so its boundaries in that range are correct.
    Tokenizers carry no state across a boundary, so the right chunk is correct from any of those it shares.
    """
    shared = left.boundaries.keys() & right.boundaries.keys()
    return min(
        (
            pos
            for pos in shared
            if left.boundaries[pos] >= start_token and pos + lookahead <= left.end
        ),
        default=None,
    )


def _count_tokens(encoder: Encoder, text: str, chunk_chars: int, overlap: int) -> int:
    if len(text) <= chunk_chars:
        # A single chunk needs no splicing, so skip computing offsets.
        return encoder.count(text)
    return sum(map(len, encode_in_chunks(encoder, text, chunk_chars, overlap)))
