"""Vectorized Simple-8b codec (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word are a selector that determines how many values are packed into the 60-bit payload. A value
too large for the payload is encoded as the escape word and stored in a separate array. Words never cross a block
boundary, so any contiguous range of blocks can be decoded from its offsets alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Indexed by selector: the number of values per word and the bit width of each value.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60
ESCAPE_THRESHOLD = (1 << PAYLOAD_BITS) - 1
ESCAPE_WORD = (1 << 64) - 1
VALUES_PER_BLOCK = 512
WORD_DTYPE = np.dtype("<u8")


class EncodedBlocks(NamedTuple):
    """Code words, escaped values, and per-block counts of values, words and escapes."""

    words: np.ndarray
    escapes: np.ndarray
    block_sizes: np.ndarray


def _find_densest_selectors(values: np.ndarray, values_per_block: int) -> np.ndarray:
    """For each start position, return the selector that packs the most values without crossing a block boundary."""
    remaining_in_block = np.resize(
        np.arange(values_per_block, 0, -1, dtype=np.int32), len(values)
    )
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    window_max, window_size = values, 1
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_BIT_WIDTHS[-2::-1].tolist()
    ):
        step = count - window_size
        window_max = np.maximum(window_max[:-step], window_max[step:])
        window_size = count
        # Values that fit one selector also fit all sparser ones, so each fit moves to the next denser selector.
        fits = (window_max < 1 << width) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, values_per_block: int) -> np.ndarray:
    """Return the positions where greedy packing starts a new word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors) + 1, bool)
    is_start[-1] = True
    positions = np.arange(0, len(selectors), values_per_block)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[~is_start[positions]]
    return np.flatnonzero(is_start[:-1])


def _group_by_selector(selectors: np.ndarray):
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        yield np.flatnonzero(selectors == selector), int(
            SELECTOR_COUNTS[selector]
        ), int(SELECTOR_BIT_WIDTHS[selector])


def encode(
    values: np.ndarray, values_per_block: int = VALUES_PER_BLOCK
) -> EncodedBlocks:
    """Encode unsigned integers of up to 64 bits as Simple-8b blocks."""
    values = values.astype(np.uint64)
    escape_indices = np.flatnonzero(values >= ESCAPE_THRESHOLD)
    escapes = values[escape_indices]
    values[escape_indices] = ESCAPE_THRESHOLD
    selectors = _find_densest_selectors(values, values_per_block)
    starts = _find_word_starts(selectors, values_per_block)
    words = selectors[starts].astype(WORD_DTYPE) << PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors[starts]):
        word_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count if width else 0):
            packed |= values[slot:][word_starts] << slot * width
        words[word_indices] = packed
    bounds = np.append(np.arange(0, len(values), values_per_block), len(values))
    offsets = np.column_stack(
        [
            bounds,
            np.searchsorted(starts, bounds),
            np.searchsorted(escape_indices, bounds),
        ]
    )
    return EncodedBlocks(words, escapes.astype(WORD_DTYPE), np.diff(offsets, axis=0))


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode a contiguous range of complete blocks from its code words and escaped values."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    counts = SELECTOR_COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for word_indices, count, width in _group_by_selector(selectors):
        word_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count if width else 0):
            values[slot:][word_starts] = (packed >> slot * width) & ((1 << width) - 1)
    values[starts[words == ESCAPE_WORD]] = escapes
    return values
