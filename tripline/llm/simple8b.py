"""Vectorized Simple-8b (Anh and Moffat, 2010) encoding and decoding of token ids.

The top four bits of each 64-bit word select how many values are packed into the other 60. Ids are
encoded in word-aligned *blocks*, so any block can be decoded independently given its offset.

A single large id would widen every slot in its word. Ids of ``ESCAPE`` or more are therefore
written as ``ESCAPE``, and the overflow (``id - ESCAPE``) is stored after the last id of the block.
"""

from __future__ import annotations

import numpy as np

from tripline.llm.tasks import lengths_to_offsets

# Values per word and bits per value, indexed by selector. The first two encode runs of zeros.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
PAYLOAD_BITS = 60
SELECTOR_WIDTHS = PAYLOAD_BITS // SELECTOR_COUNTS

IDS_PER_BLOCK = 1024
ESCAPE = 2**15 - 1


def _bit_offsets(selector: int) -> np.ndarray:
    return (np.arange(SELECTOR_COUNTS[selector]) * SELECTOR_WIDTHS[selector]).astype(
        np.uint64
    )[:, None]


def _slots(starts: np.ndarray, selector: int) -> np.ndarray:
    """Return the value indices for words that share a selector, with one column per word."""
    return starts + np.arange(SELECTOR_COUNTS[selector])[:, None]


def _choose_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values within its block."""
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(values))
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    window_max = values.copy()
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        extra_slots = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        window_max[:-extra_slots] = np.maximum(
            window_max[:-extra_slots], window_max[extra_slots:]
        )
        fits = (window_max < 1 << int(SELECTOR_WIDTHS[selector])) & (
            remaining >= SELECTOR_COUNTS[selector]
        )
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        in_bounds = positions < ends
        positions = positions[in_bounds]
        ends = ends[in_bounds]
    return np.flatnonzero(is_start)


def pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack blocks of uint32 values delimited by ``bounds``; return the words and block offsets."""
    selectors = _choose_selectors(values, bounds)
    starts = _find_word_starts(selectors, bounds)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slot_values = values.take(_slots(starts[word_indices], selector))
        words[word_indices] |= np.bitwise_or.reduce(
            slot_values << _bit_offsets(selector)
        )
    return words, np.searchsorted(starts, bounds)


def unpack_words(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack words into values and block bounds. This is the inverse of ``pack``."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.empty(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        mask = (1 << int(SELECTOR_WIDTHS[selector])) - 1
        values[_slots(starts[word_indices], selector)] = (
            words[word_indices] >> _bit_offsets(selector)
        ) & mask
    return values, starts[offsets]


def _block_id_bounds(n_ids: int) -> np.ndarray:
    return np.append(np.arange(0, n_ids, IDS_PER_BLOCK), n_ids)


def _id_mask(id_bounds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask that is true for ids and false for the overflow values ending each block."""
    lengths = np.column_stack([np.diff(id_bounds), np.diff(bounds - id_bounds)])
    return np.repeat(np.tile([True, False], len(lengths)), lengths.ravel())


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 ids; return the words and the block offsets, ending with the word count."""
    ids = ids.astype(np.uint32, copy=False)
    escaped_indices = np.flatnonzero(ids >= ESCAPE)
    id_bounds = _block_id_bounds(len(ids))
    bounds = id_bounds + np.searchsorted(escaped_indices, id_bounds)
    is_id = _id_mask(id_bounds, bounds)
    values = np.empty(len(is_id), np.uint32)
    values[is_id], values[~is_id] = (
        np.minimum(ids, ESCAPE),
        ids[escaped_indices] - ESCAPE,
    )
    return pack(values, bounds)


def decode_blocks(words: np.ndarray, offsets: np.ndarray, n_ids: int) -> np.ndarray:
    """Decode ``n_ids`` ids from consecutive blocks. Only the last block may be partial."""
    values, bounds = unpack_words(words, offsets)
    is_id = _id_mask(_block_id_bounds(n_ids), bounds)
    ids = values[is_id]
    ids[ids == ESCAPE] += values[~is_id]
    return ids
