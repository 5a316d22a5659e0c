"""A common interface to the tokenizer libraries that also reports where an encoding can be safely split."""

import json
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

# Upper bound, in characters, on the lookahead of any pre-tokenizer pattern in use.
_LOOKAHEAD = 16
# Byte-level pre-tokenizer pattern: contractions, letters, numbers, other symbols, whitespace.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class EncodedChunk(NamedTuple):
    """The token ids of ``text[start:end]``.

    ``boundaries`` maps each text offset that no token can span to the index of the next token.
    """

    start: int
    end: int
    ids: list[int]
    boundaries: dict[int, int]


class JsonEncoder:
    """Encoder for a ``tokenizers`` file. Pre-tokens are encoded separately, so no token spans two of them."""

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = {
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        }
        self.guard = _LOOKAHEAD + max(map(len, self.added), default=0)

    def chunk(self, text: str, start: int, end: int) -> EncodedChunk:
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        # Normalisation can expand one character into two pre-tokens, with no text offset between them.
        non_overlapping = (
            index
            for index in range(1, len(word_ids))
            if offsets[index][0] >= offsets[index - 1][1]
        )
        word_starts = (
            index for index in non_overlapping if word_ids[index] != word_ids[index - 1]
        )
        return EncodedChunk(
            start,
            end,
            encoding.ids,
            {start + offsets[index][0]: index for index in word_starts},
        )

    def count(self, text: str) -> int:
        return len(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )


class ByteLevelEncoder(JsonEncoder):
    """Encoder for a plain byte-level BPE ``tokenizers`` file, using tiktoken because it is several times faster.

    The two libraries can disagree on special tokens and on letters that only some Unicode versions
    define. Text containing either falls back to ``tokenizers``, so the output always matches that library.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        vocab = self.tokenizer.get_vocab()
        char_to_byte = _byte_alphabet()
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): vocab[token]
            for token in vocab.keys() - self.added
        }
        self.encoding = Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.settled = set()

    def chunk(self, text: str, start: int, end: int) -> EncodedChunk:
        chunk_text = text[start:end]
        if not self._is_ordinary(chunk_text):
            return super().chunk(text, start, end)
        ids = self.encoding.encode_ordinary(chunk_text)
        offsets = np.cumsum(
            list(map(len, regex.findall(_BYTE_LEVEL_SPLIT, chunk_text))), dtype=np.int64
        )[:-1]
        byte_offsets = np.flatnonzero(
            np.frombuffer(chunk_text.encode(), np.uint8) & 0xC0 != 0x80
        )
        indices = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), byte_offsets[offsets], side="right"
        )
        return EncodedChunk(
            start, end, ids, dict(zip((start + offsets).tolist(), indices.tolist()))
        )

    def count(self, text: str) -> int:
        return (
            len(self.encoding.encode_ordinary(text))
            if self._is_ordinary(text)
            else super().count(text)
        )

    def _is_ordinary(self, text: str) -> bool:
        characters = set(text)
        self.settled.update(
            filter(_has_stable_unicode_class, characters - self.settled)
        )
        return characters <= self.settled and not any(
            added_token in text for added_token in self.added
        )


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model. No token spans a word boundary unless some piece has an inner space."""

    guard = _LOOKAHEAD

    def __init__(self, content: bytes):
        self.processor = SentencePieceProcessor(model_proto=content)
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        self.stops_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def chunk(self, text: str, start: int, end: int) -> EncodedChunk:
        encoding = self.processor.encode(text[start:end], out_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        word_starts = (
            index
            for index in range(1, len(pieces))
            if pieces[index][0] == "▁" != pieces[index - 1][-1]
        )
        boundaries = (
            {start + offsets[index][0]: index for index in word_starts}
            if self.stops_at_spaces
            else {}
        )
        return EncodedChunk(start, end, encoding["ids"], boundaries)

    def count(self, text: str) -> int:
        return len(self.processor.encode(text))


Encoder = JsonEncoder | SentencePieceEncoder


def make_encoder_loader(tokenizer_file: str) -> Callable[[], Encoder]:
    """Read a ``.json`` or ``.model`` file and return a factory that builds its encoder on any executor."""
    path = Path(tokenizer_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(
            f"{path} is neither a tokenizers file (.json) nor a sentencepiece model (.model)"
        )
    content = path.read_bytes()
    if path.suffix == ".model":
        return partial(SentencePieceEncoder, content)
    return partial(
        ByteLevelEncoder if _is_plain_byte_level(content) else JsonEncoder, content
    )


def _is_plain_byte_level(content: bytes) -> bool:
    """Check whether merging by token id, as tiktoken does, is guaranteed to match the file's merge list.

    This holds if token ids increase in merge order and every token encodes to itself. Any two adjacent
    tokens that concatenate to a vocabulary token are then exactly the pair in its merge rule.
    """
    tokenizer = Tokenizer.from_buffer(content)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if (
        model["dropout"]
        or model["continuing_subword_prefix"]
        or model["end_of_word_suffix"]
    ):
        return False
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    base_tokens = model["vocab"].keys() - {
        *merged_tokens,
        *(token["content"] for token in config["added_tokens"]),
    }
    return (
        pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and base_tokens == set(map(chr, _byte_alphabet()))
        and all(
            model["vocab"][first] < model["vocab"][second]
            for first, second in pairwise(merged_tokens)
        )
        and all(
            len(tokens) == 1 for tokens in map(tokenizer.model.tokenize, merged_tokens)
        )
    )


def _byte_alphabet() -> dict[int, int]:
    """Map each code point of a byte-level vocabulary to its byte. Non-printing bytes use code points from 256 up."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    return dict(zip(printable, printable)) | dict(
        enumerate(sorted(set(range(256)) - set(printable)), 256)
    )


def _has_stable_unicode_class(character: str) -> bool:
    """Check that Unicode versions and regex engines agree on whether this is a letter, a number or whitespace."""
    old_category = unicodedata.ucd_3_2_0.category(character)
    new_category = unicodedata.category(character)
    if new_category == "Cn" or "\x1c" <= character <= "\x1f" or character == "\u180e":
        return False
    return old_category[0] == new_category[0] or not {
        old_category[0],
        new_category[0],
    } & set("LNZ")
