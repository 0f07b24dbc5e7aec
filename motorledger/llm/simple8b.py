"""Simple-8b encoding of token ids, vectorised over blocks.

See Anh and Moffat, "Index compression using 64-bit words" (2010). The top 4 bits of a word are a
selector that specifies how many equal-width ids are packed into the other 60. Words never span
blocks, so decoding can start at any block. An id too large for ``escape_bits`` is replaced by a
marker and stored in a separate escape list, so it does not increase the bit width of adjacent ids.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

IDS_PER_BLOCK = 1024
# Ids per word and bits per id, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_COUNTS = np.array(COUNTS)
_PAYLOAD_BITS = 60


class EncodedBlocks(NamedTuple):
    """Encoded ids with per-block word and escape counts. An escape stores ``id - marker``."""

    words: np.ndarray
    escapes: np.ndarray
    words_per_block: np.ndarray
    escapes_per_block: np.ndarray


def encode(ids: np.ndarray, escape_bits: int) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, zero-padding the last block."""
    marker = np.uint32(2**escape_bits - 1)
    ids = np.pad(ids.astype(np.uint32, copy=False), (0, -len(ids) % IDS_PER_BLOCK))
    values = np.minimum(ids, marker)
    is_escaped = values == marker
    best_selectors = _densest_selectors(values.reshape(-1, IDS_PER_BLOCK)).ravel()
    is_word_start = _find_word_starts(best_selectors)

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in _selectors_with_payload(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        id_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            packed |= (
                values[id_offsets + slot].astype(np.uint64) << slot * WIDTHS[selector]
            )
        words[word_indices] = packed
    block_counts = (
        mask.reshape(-1, IDS_PER_BLOCK).sum(axis=1)
        for mask in (is_word_start, is_escaped)
    )
    return EncodedBlocks(words, ids[is_escaped] - marker, *block_counts)


def decode(words: np.ndarray, escapes: np.ndarray, escape_bits: int) -> np.ndarray:
    """Decode the ids of complete blocks from their words and escapes."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = _COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), np.uint32)
    for selector in _selectors_with_payload(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        id_offsets = starts[word_indices]
        packed = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            ids[id_offsets + slot] = (packed >> slot * width) & (2**width - 1)
    ids[ids == 2**escape_bits - 1] += escapes
    return ids


def _densest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids starting at each position."""
    selectors = np.full(blocks.shape, len(COUNTS) - 1, np.uint8)
    window_max = blocks
    for selector in reversed(range(len(COUNTS) - 1)):
        count_delta = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(
            window_max[:, :-count_delta], window_max[:, count_delta:]
        )
        fits = window_max < 2 ** WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return a mask of word start positions, scanning all blocks in lockstep."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + _COUNTS[selectors[positions]]
        positions = positions[positions % IDS_PER_BLOCK != 0]
    return is_word_start


def _selectors_with_payload(selectors: np.ndarray) -> list[int]:
    return [s for s in np.flatnonzero(np.bincount(selectors)).tolist() if WIDTHS[s]]
