"""Elias-Fano encoding of sorted integers, with vectorized random access and successor search."""

from __future__ import annotations

import numpy as np

# For each byte value, the positions of its set bits, followed by those of its unset bits.
_SET_BIT_POSITIONS = np.uint8(
    [sorted(range(8), key=lambda bit: ~byte >> bit & 1) for byte in range(256)]
)


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty ascending array of integers in about 2 + log2(mean gap) bits per value.

    The result is an array of 64-bit words containing the bit width of the low parts, the number of
    high words, the high parts as unary-coded gaps after one leading zero, and the packed low parts.
    """
    values = values.astype("<i8")
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    high = np.zeros(len(values) + (int(values[-1]) >> width) + 3, bool)
    high[(values >> width) + np.arange(1, len(values) + 1)] = True
    low = np.unpackbits(
        values[:, None].view(np.uint8), axis=1, count=width, bitorder="little"
    )
    high = _pack_bits(high)
    low = _pack_bits(low.ravel())
    return np.concatenate([np.array([width, len(high)], "<u8"), high, low])


class EliasFano:
    """A view over the words produced by ``encode``, which may be memory-mapped."""

    def __init__(self, words: np.ndarray) -> None:
        self._width, n_high_words = map(int, words[:2])
        self._high = words[2 : 2 + n_high_words]
        self._low = words[2 + n_high_words :]
        self._ones = np.append(
            0, np.cumsum(np.bitwise_count(self._high), dtype=np.int64)
        )
        self._zeros = 64 * np.arange(n_high_words + 1) - self._ones

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, True) - indices - 1
        ) << self._width | self._low_parts(indices)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._width, self._zeros[-1] - 2)
        target_low = targets & ((1 << self._width) - 1)
        first, end = (
            self._select(boundary, False) - boundary
            for boundary in (bucket, bucket + 1)
        )
        # Run a vectorized binary search over the ranges that share each target's high part.
        active = np.flatnonzero(first < end)
        start = first[active]
        size = (end - first)[active]
        keys = target_low[active]
        while len(active):
            half = size >> 1
            in_upper_half = self._low_parts(start + half) < keys
            start = start + in_upper_half * (size - half)
            size = half
            first[active] = start
            remaining = np.flatnonzero(size)
            active = active[remaining]
            start = start[remaining]
            size = size[remaining]
            keys = keys[remaining]
        return first, (first < end) & (self._low_parts(first) == target_low)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        combined = self._low.take(word_idx) >> shift | self._low[1:].take(word_idx) << (
            64 - shift
        )
        return combined.view(np.int64) & ((1 << self._width) - 1)

    def _select(self, ranks: np.ndarray, bit: bool) -> np.ndarray:
        """For each 0-based rank, return the position of that occurrence of ``bit`` in the high bits."""
        prefix_counts = self._ones if bit else self._zeros
        word_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        word = self._high[word_idx] if bit else ~self._high[word_idx]
        rank = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        shift = np.zeros(len(ranks), np.uint8)
        for step, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            count = np.bitwise_count((word >> shift).astype(dtype))
            in_upper_half = rank >= count
            rank -= count * in_upper_half
            shift += np.uint8(step) * in_upper_half
        byte = (word >> shift).astype(np.uint8).astype(np.uint16)
        return 64 * word_idx + (shift + _SET_BIT_POSITIONS.take(8 * byte + rank))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded so two words can be read at any offset up to the end."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 16 + -len(packed) % 8)).view("<u8")
