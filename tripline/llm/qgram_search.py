"""Approximate passage matching using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

If a passage of m characters occurs in a text with at most k edits, the two share at least m + 1 - q
(k + 1) substrings of q characters, and these lie on k + 1 adjacent diagonals. The search counts
shared q-grams in every such band of diagonals and aligns the passage only in the bands that reach
this threshold. The filter has no false negatives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tripline.llm.tasks import split_ranges_by_size, lengths_to_offsets

TEXT_SEPARATOR = 0
SPACE = ord(" ")
CASED_CODE_POINTS = 0x20000
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Memory limits for a search. They only affect how the work is divided, not what is found.
MAX_SLOT_BITS = 24
HITS_AT_ONCE = 250_000
ALIGNMENT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MatchRule:
    """Match criteria. Case is ignored, and runs of punctuation or whitespace collapse to one space.

    An item is split into passages of ``passage_chars`` that start every ``stride_chars``, with the
    last one aligned to its end; a shorter item is a single passage. A passage may differ from the
    text by ``error_rate`` edits per character, but always by fewer than one edit per ``q``
    characters. Items shorter than ``shortest_item`` characters are indistinguishable from ordinary
    text and never match.
    """

    passage_chars: int = 80
    stride_chars: int = 20
    error_rate: float = 0.1
    q: int = 8
    shortest_item: int = 24

    def __post_init__(self) -> None:
        if not 4 <= self.q <= self.shortest_item <= self.passage_chars:
            raise ValueError("need 4 <= q <= shortest_item <= passage_chars")
        if not (0 < self.stride_chars <= self.passage_chars and self.error_rate >= 0):
            raise ValueError(
                "passages must cover the item, and the error rate cannot be negative"
            )

    def edit_budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return min(int(self.error_rate * length), length // self.q - 1)

    def passage_starts(self, length: int) -> list[int]:
        """Return the passage start offsets for an item of this length."""
        last_start = max(length - self.passage_chars, 0)
        return (
            [*range(0, last_start, self.stride_chars), last_start]
            if length >= self.shortest_item
            else []
        )


class Match(NamedTuple):
    """A passage found in the text at index ``text``, with code point offsets and edit distance."""

    text: int
    passage: int
    start: int
    end: int
    edits: int


class _NormalizedTexts(NamedTuple):
    """Normalized texts joined by separators, with the original offset of each code and each text."""

    codes: np.ndarray
    origins: np.ndarray
    text_starts: np.ndarray


def _build_normalization_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = map(chr, range(CASED_CODE_POINTS))
    table[:CASED_CODE_POINTS] = [
        ord(c.casefold()[0]) if c.isalnum() else SPACE for c in chars
    ]
    return table


class PassageIndex:
    """Inverted q-gram index over item passages. ``items[p]`` is the item index of passage p."""

    def __init__(self, rule: MatchRule, texts: Sequence[str]) -> None:
        self.rule = rule
        self.table = _build_normalization_table()
        self.widest_budget = rule.edit_budget(rule.passage_chars)
        passages = list(self._passages(texts))
        self.items = np.array([item for item, _ in passages], np.int64)
        self.lengths = np.array([len(codes) for _, codes in passages], np.int64)
        self.budgets = np.array(
            [rule.edit_budget(length) for length in self.lengths], np.int64
        )
        self.needed = self.lengths + 1 - rule.q * (self.budgets + 1)
        self.codes = np.full(
            (len(passages), rule.passage_chars), TEXT_SEPARATOR, np.uint32
        )
        for row, (_, codes) in zip(self.codes, passages):
            row[: len(codes)] = codes
        self._post_grams()

    def _passages(self, texts: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
        for item, text in enumerate(texts):
            codes = self._fold([text]).codes
            non_blank = np.flatnonzero(codes > SPACE)
            codes = (
                codes[non_blank[0] : non_blank[-1] + 1] if len(non_blank) else codes[:0]
            )
            for start in self.rule.passage_starts(len(codes)):
                yield item, codes[start : start + self.rule.passage_chars]

    def _post_grams(self) -> None:
        """Build the hash table. A posting plus a text position is a packed (passage, diagonal) key."""
        width = self.rule.passage_chars
        passage, offset = np.nonzero(
            np.arange(width) <= (self.lengths - self.rule.q)[:, None]
        )
        self.slot_bits = min(len(passage).bit_length() + 3, MAX_SLOT_BITS)
        slots = self._slots(self.codes.ravel())[passage * width + offset]
        self.postings = ((passage << 32) + width - offset)[np.argsort(slots)]
        slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits)
        self.slot_starts, self.is_posted = (
            lengths_to_offsets(slot_sizes).astype(np.int32),
            slot_sizes > 0,
        )

    def _fold(self, texts: Sequence[str]) -> _NormalizedTexts:
        # Separators are wider than the largest edit budget, so no match can span two texts.
        sep_width = self.widest_budget + 1
        joined = (" " * sep_width).join(["", *texts, ""])
        codes = self.table.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        starts = (
            lengths_to_offsets([len(text) + sep_width for text in texts]) + sep_width
        )
        codes[starts[:, None] - np.arange(1, sep_width + 1)] = TEXT_SEPARATOR
        keep_mask = codes != SPACE
        keep_mask[1:] |= codes[:-1] != SPACE
        source_offsets = np.flatnonzero(keep_mask)
        return _NormalizedTexts(codes.take(source_offsets), source_offsets, starts)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions can only increase hit counts."""
        hashes = np.zeros(max(len(codes) - self.rule.q + 1, 0), np.uint32)
        for offset in range(self.rule.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return hashes >> (32 - self.slot_bits)

    def _sorted_hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted keys of shared q-grams, in batches that overlap by more than a match length."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self.is_posted.take(slots))
        slots = slots.take(positions)
        posting_starts = self.slot_starts.take(slots)
        counts = self.slot_starts.take(slots + 1) - posting_starts
        for start, stop in split_ranges_by_size(counts, HITS_AT_ONCE):
            batch = slice(start, stop + self.rule.passage_chars + self.widest_budget)
            offsets = lengths_to_offsets(counts[batch])
            indices = np.repeat(
                posting_starts[batch] - offsets[:-1], counts[batch]
            ) + np.arange(offsets[-1])
            keys = self.postings.take(indices) + np.repeat(
                positions[batch], counts[batch]
            )
            keys.sort()
            yield keys

    def _full_bands(self, keys: np.ndarray) -> np.ndarray:
        """Return the start key of each band that meets its passage's q-gram hit threshold."""
        min_hits = self.needed.min()
        shifted_keys = keys[min_hits - 1 :]
        first = np.flatnonzero(
            shifted_keys - keys[: len(shifted_keys)] <= self.widest_budget
        )
        passages = keys[first] >> 32
        last = first + self.needed[passages] - 1
        diagonal_span = keys.take(last, mode="clip") - keys[first]
        return keys[
            first[(last < len(keys)) & (diagonal_span <= self.budgets[passages])]
        ]

    def _regions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge nearby bands into regions, and return each one's passage and lowest diagonal."""
        keys = np.unique(keys - (keys & 0xFFFFFFFF) % (self.widest_budget + 1))
        return (
            keys >> 32,
            (keys & 0xFFFFFFFF) - self.rule.passage_chars - self.widest_budget,
        )

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, min_diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edit distance, start and end of each passage's best alignment in its region.

        Vectorized across regions. Each DP cell stores ``edits * band_width + start_diagonal``.
        """
        band_width = 3 * self.widest_budget + 1
        lengths = self.lengths[passages]
        diagonals = np.arange(band_width, dtype=np.int32)[:, None]
        text = codes.take(
            min_diagonals + np.arange(self.rule.passage_chars + band_width)[:, None],
            mode="clip",
        )
        row = np.repeat(diagonals, len(passages), axis=1)
        final_row = np.empty_like(row)
        for i, chars in enumerate(self.codes[passages].T):
            costs = row + (text[i : i + band_width] != chars) * np.int32(band_width)
            np.minimum(costs[:-1], row[1:] + band_width, out=costs[:-1])
            row = (
                np.minimum.accumulate(costs - diagonals * band_width)
                + diagonals * band_width
            )
            np.copyto(final_row, row, where=lengths == i + 1)
        edits, start_diagonals = np.divmod(final_row.min(axis=0), band_width)
        return (
            edits,
            min_diagonals + start_diagonals,
            min_diagonals + final_row.argmin(axis=0) + lengths,
        )

    def _verified(
        self,
        normalized: _NormalizedTexts,
        passages: np.ndarray,
        min_diagonals: np.ndarray,
    ) -> Iterator[Match]:
        edits, starts, ends = self._align(normalized.codes, passages, min_diagonals)
        midpoints = normalized.origins.take((starts + ends) // 2, mode="clip")
        text_indices = np.searchsorted(
            normalized.text_starts[1:-1], midpoints, side="right"
        )
        text_offsets = normalized.text_starts[text_indices]
        lengths = (
            normalized.text_starts[text_indices + 1]
            - text_offsets
            - self.widest_budget
            - 1
        )
        starts = np.maximum(
            normalized.origins.take(starts, mode="clip") - text_offsets, 0
        )
        ends = np.minimum(
            normalized.origins.take(ends - 1, mode="clip") + 1 - text_offsets, lengths
        )
        candidates = np.column_stack([text_indices, passages, starts, ends, edits])
        return map(Match._make, candidates[edits <= self.budgets[passages]].tolist())

    def search(self, texts: Sequence[str]) -> Iterator[Match]:
        """Yield at least one match for each passage and text that match within the edit budget."""
        if not len(self.items) or not texts:
            return
        normalized = self._fold(texts)
        for keys in self._sorted_hits(normalized.codes):
            passages, min_diagonals = self._regions(self._full_bands(keys))
            for start in range(0, len(passages), ALIGNMENT_BATCH_SIZE):
                batch = slice(start, start + ALIGNMENT_BATCH_SIZE)
                yield from self._verified(
                    normalized, passages[batch], min_diagonals[batch]
                )
