"""Approximate search for benchmark passages within a single task: a q-gram filter, then banded alignment.

By the q-gram lemma, a window of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) of its q-grams with the text, and they lie on k + 1 adjacent diagonals. Bands with
fewer hits cannot contain a match, so the filter has no false negatives (Rasmussen, Stoye and Myers, 2006).
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_GAP, _SPACE = 0, ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The lowest code points that take one, two, three and four bytes in UTF-8.
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000)
_CHARS_AT_ONCE = 1 << 18
_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for a leak: ``window`` characters of an item match with an edit rate of at most ``error_rate``.

    Windows start every ``step`` characters, and the last one is aligned to the end of the item. An item
    shorter than ``window`` forms a single window. Items under ``min_bytes`` of UTF-8 can match by chance,
    so their matches are flagged as short.
    """

    window: int = 100
    step: int = 10
    error_rate: float = 0.1
    q: int = 8
    min_bytes: int = 20

    def __post_init__(self):
        if min(self.window, self.step, self.q) < 1 or not 0 <= self.error_rate < 1:
            raise ValueError(
                "Expected a positive window, step and q, and an error rate from 0 to below 1"
            )

    def budget(self, length):
        """Return the maximum number of edits allowed in a window of this length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def gram_length(self, length):
        """Return q, reduced for windows so short that the allowed edits could affect every q-gram."""
        return np.clip(length // (self.budget(length) + 1), 1, self.q)

    def shared_grams(self, length):
        return length + 1 - self.gram_length(length) * (self.budget(length) + 1)


class Piece(NamedTuple):
    text: int
    offset: int
    content: str


class NormalizedTexts(NamedTuple):
    """Lowercased texts with one space after each word, concatenated with gap symbols as separators."""

    symbols: np.ndarray
    starts: np.ndarray
    origins: np.ndarray
    original_starts: np.ndarray


def build_normalization_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or to a space if it is not alphanumeric."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )
    for code_point in np.flatnonzero(np.strings.isupper(table.view("U1"))):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _normalize_texts(
    texts: Sequence[str], table: np.ndarray, gap_length: int
) -> NormalizedTexts:
    joined = (" " * gap_length).join(["", *texts, ""])
    symbols = table.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    starts = np.cumsum([gap_length, *(len(text) + gap_length for text in texts)])
    symbols[starts[:, None] - np.arange(1, gap_length + 1)] = _GAP
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] > _SPACE
    original_positions = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        symbols.take(original_positions),
        np.searchsorted(original_positions, starts),
        original_positions,
        starts,
    )


def _gram_hashes(symbols: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(symbols) - q + 1), np.uint32)
    for shift in range(q):
        hashes += symbols[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand counts into group indices and ranks within each group: [2, 0, 1] gives [0, 0, 2] and [0, 1, 0]."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


class _Postings:
    """Inverted index of the items' q-grams for one value of q. Hash collisions can add candidates but never drop any."""

    def __init__(
        self, q: int, hashes: np.ndarray, items: np.ndarray, offsets: np.ndarray
    ):
        order = np.argsort(hashes)
        self.q = q
        self.items = items[order].astype(np.int32)
        self.offsets = offsets[order].astype(np.int32)
        self.hashes, posting_starts = np.unique(hashes[order], return_index=True)
        self.firsts = np.append(posting_starts, len(order)).astype(np.int32)
        self.unused_bits = 32 - min(26, len(self.hashes).bit_length() + 5)
        self.is_known = np.zeros(1 << (32 - self.unused_bits), bool)
        self.is_known[self.hashes >> self.unused_bits] = True

    def hits(
        self, symbols: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield shared q-grams as (item, item offset, text position), in batches that overlap by ``overlap`` positions."""
        hashes = _gram_hashes(symbols, self.q)
        positions = np.flatnonzero(self.is_known.take(hashes >> self.unused_bits))
        query_hashes = hashes[positions]
        entries = np.searchsorted(self.hashes[:-1], query_hashes)
        counts = np.where(
            self.hashes[entries] == query_hashes,
            self.firsts[entries + 1] - self.firsts[entries],
            0,
        )
        batch_ids = np.cumsum(counts) // _HITS_AT_ONCE
        batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
        for start, next_start in zip(batch_starts, [*batch_starts[1:], len(positions)]):
            end = np.searchsorted(positions, positions[next_start - 1] + overlap)
            group_idx, ranks = _expand_counts(counts[start:end])
            postings = self.firsts[entries[start:end]][group_idx] + ranks
            yield self.items[postings].astype(np.int64), self.offsets[
                postings
            ], positions[start:end][group_idx]


class QgramIndex:
    """A q-gram index over a set of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], tolerance: MatchTolerance
    ):
        self.tolerance = tolerance
        self.ids = [item_id for item_id, _ in items]
        self.table = build_normalization_table()
        self.most_edits = int(tolerance.budget(tolerance.window))
        self.lane = self.most_edits + 1
        self.band = self.lane + 2 * self.most_edits

        self.symbols, starts, _, _ = _normalize_texts(
            [text for _, text in items], self.table, self.band
        )
        ends = starts[1:] - self.band
        self.starts = starts[:-1]
        self.lengths = ends - (self.symbols[ends - 1] == _SPACE) - self.starts
        self.widths = np.minimum(self.lengths, tolerance.window)
        self.needed = tolerance.shared_grams(self.widths)
        self.n_windows = -((self.widths - self.lengths) // tolerance.step) + 1
        self.offset_bits = int(self.lengths.max(initial=1)).bit_length()

        cumulative_bytes = np.append(
            0, np.cumsum(np.searchsorted(_UTF8_LIMITS, self.symbols, "right"))
        )
        self.is_short = (
            cumulative_bytes[self.starts + self.lengths] - cumulative_bytes[self.starts]
            < tolerance.min_bytes
        )

        self.gram_lengths = tolerance.gram_length(self.widths)
        self.postings = []
        for q in np.unique(self.gram_lengths[self.lengths > 0]).tolist():
            item, offset = _expand_counts(
                np.where(self.gram_lengths == q, self.lengths - q + 1, 0)
            )
            self.postings.append(
                _Postings(
                    q,
                    _gram_hashes(self.symbols, q)[self.starts[item] + offset],
                    item,
                    offset,
                )
            )

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return each text's leaks as (item id, start, end, minimum window edits, fraction of windows matched, is_short)."""
        best_matches = defaultdict(dict)
        for chunks in self._portions(texts):
            for chunk_idx, item, window, edits, end, start in self._matches(
                [chunk.content for chunk in chunks]
            ):
                text_idx, offset, _ = chunks[chunk_idx]
                match = (edits, offset + end, offset + start)
                best_matches[text_idx, item][window] = min(
                    match, best_matches[text_idx, item].get(window, match)
                )
        leaks = [[] for _ in texts]
        for (text_idx, item), window_matches in sorted(best_matches.items()):
            edits, ends, starts = zip(*window_matches.values())
            coverage = len(window_matches) / int(self.n_windows[item])
            is_short = bool(self.is_short[item])
            leaks[text_idx].append(
                (self.ids[item], min(starts), max(ends), min(edits), coverage, is_short)
            )
        return leaks

    def _portions(self, texts: Sequence[str]) -> Iterator[list[Piece]]:
        """Batch short texts and chunk long ones, so working memory is independent of text count and length.

        Each chunk overlaps the next by more alphanumeric characters than a match can contain.
        """
        overlap_pattern = re.compile(
            rf"(?:[\W_]*+[^\W_]){{0,{self.tolerance.window + self.lane}}}[\W_]?"
        )
        batch, batch_chars = [], 0
        for text_idx, text in enumerate(texts):
            for start in range(0, len(text), _CHARS_AT_ONCE):
                end = overlap_pattern.match(
                    text, min(start + _CHARS_AT_ONCE, len(text))
                ).end()
                batch.append(Piece(text_idx, start, text[start:end]))
                batch_chars += end - start + self.band
                if batch_chars >= _CHARS_AT_ONCE:
                    yield batch
                    batch, batch_chars = [], 0
        yield batch

    def _matches(self, texts: Sequence[str]) -> Iterator[list[int]]:
        normalized = _normalize_texts(texts, self.table, self.band)
        max_match_length = self.tolerance.window + self.most_edits
        for hits in (
            hits
            for postings in self.postings
            for hits in postings.hits(normalized.symbols, max_match_length)
        ):
            regions = self._regions(*hits, len(normalized.symbols))
            for batch_start in range(0, regions.shape[1], _ALIGNMENTS_PER_BATCH):
                yield from self._verify(
                    normalized,
                    *regions[:, batch_start : batch_start + _ALIGNMENTS_PER_BATCH],
                )

    def _regions(
        self,
        items: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        text_length: int,
    ) -> np.ndarray:
        """Return rows of item, window and text position for windows that meet the q-gram threshold in some band.

        Diagonals are grouped into bins of width ``self.lane``. Each band is two adjacent bins, so bands overlap by half.
        """
        offset_bits = self.offset_bits
        offset_limit = 1 << self.offset_bits
        n_bins = (text_length + offset_limit) // self.lane + 2
        hits = np.sort(
            (items * n_bins + (positions - offsets + offset_limit) // self.lane)
            << offset_bits
            | offsets
        )
        hits = hits[np.diff(hits, prepend=-1) > 0]
        bin_starts = np.flatnonzero(np.diff(hits >> offset_bits, prepend=-1))
        bin_keys = hits[bin_starts] >> offset_bits
        counts = np.diff(bin_starts, append=len(hits))
        counts[:-1] += np.where(np.diff(bin_keys) == 1, counts[1:], 0)
        bands = bin_keys[counts >= self.needed[bin_keys // n_bins]]

        band_idx, ranks = _expand_counts(self.n_windows[bands // n_bins])
        bands = bands[band_idx]
        item, bin_idx = np.divmod(bands, n_bins)
        window = np.minimum(
            ranks * self.tolerance.step, self.lengths[item] - self.widths[item]
        )
        end_offset = window + self.widths[item] - self.gram_lengths[item] + 1
        shared_counts = sum(
            np.searchsorted(hits, (bin_key << offset_bits) + end_offset)
            - np.searchsorted(hits, (bin_key << offset_bits) + window)
            for bin_key in (bands, bands + 1)
        )
        position = window + bin_idx * self.lane - offset_limit - self.most_edits
        return np.stack([item, window, position])[:, shared_counts >= self.needed[item]]

    def _verify(
        self,
        normalized: NormalizedTexts,
        item: np.ndarray,
        window: np.ndarray,
        position: np.ndarray,
    ) -> list[list[int]]:
        """Return the candidate regions that align within the edit budget, as [text index, item, window, edits, end, start]."""
        edits, start, end = self._align(
            normalized.symbols, self.starts[item] + window, self.widths[item], position
        )
        is_match = edits <= self.tolerance.budget(self.widths[item])
        item, window, edits, start, end = np.stack([item, window, edits, start, end])[
            :, is_match
        ]
        text_idx = np.searchsorted(normalized.starts, end - 1, side="right") - 1
        start = (
            normalized.origins[np.maximum(start, normalized.starts[text_idx])]
            - normalized.original_starts[text_idx]
        )
        end = normalized.origins[end - 1] + 1 - normalized.original_starts[text_idx]
        return np.stack([text_idx, item, window, edits, end, start], axis=1).tolist()

    def _align(
        self,
        symbols: np.ndarray,
        pattern_start: np.ndarray,
        width: np.ndarray,
        position: np.ndarray,
    ) -> tuple:
        """Return the edit distance, start and end of each window's best match within its diagonal band.

        Each DP cell stores edits * band + the alignment's start column, so a single minimum tracks both.
        """
        edit_cost = np.int32(self.band)
        columns = np.arange(self.band, dtype=np.int32)[:, None]
        text = symbols.take(
            position + np.arange(width.max() + self.band)[:, None], mode="clip"
        )
        dp_row = np.repeat(columns, len(pattern_start), axis=1)
        final_row = dp_row.copy()
        for row in range(width.max()):
            next_row = dp_row + edit_cost * (
                text[row : row + self.band]
                != self.symbols.take(pattern_start + row, mode="clip")
            )
            np.minimum(next_row[:-1], dp_row[1:] + edit_cost, out=next_row[:-1])
            dp_row = (
                np.minimum.accumulate(next_row - edit_cost * columns)
                + edit_cost * columns
            )
            final_row[:, width == row + 1] = dp_row[:, width == row + 1]
        end = (final_row // edit_cost).argmin(axis=0)
        edits, start = np.divmod(final_row[end, np.arange(len(end))], edit_cost)
        return edits, position + start, position + width + end
