"""Vectorised byte, word and n-gram operations that avoid creating a Python object per item."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motorledger.llm.arrays import lengths_to_segment_ids, concat_ranges, splitmix64

WHITESPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """Dictionary-encoded words: ``ids`` index ``distinct``, and text i has ``counts[i]`` words."""

    distinct: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def strings_to_buffer(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as one byte buffer plus offsets. Nulls are treated as empty."""
    strings = _as_binary(strings)
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def add_boundary_markers(strings: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Add a prefix and a suffix to each string. Nulls are treated as empty."""
    prefix, suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(prefix, _as_binary(strings), suffix, separator)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts on runs of separator bytes, optionally lowercasing ASCII letters first."""
    data, offsets = strings_to_buffer(add_boundary_markers(texts, b"", separators[:1]))
    content = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        content.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    words_and_separators = buffer_to_strings(
        content, np.append(boundaries, len(content))
    )
    words = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(boundaries, offsets)) // 2
    return Words(words.dictionary, words.indices.to_numpy(), counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, offsets = strings_to_buffer(strings)
    positional_hashes = splitmix64(concat_ranges(0, np.diff(offsets)) << 8 | data)
    return splitmix64(
        np.diff(np.append(np.uint64(0), np.cumsum(positional_hashes))[offsets])
    )


def hashed_ngrams(
    strings: pa.Array, orders: Sequence[int], hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams of up to 8 bytes into ``2**hash_bits`` buckets; return row and bucket ids."""
    data, offsets = strings_to_buffer(strings)
    row_ids = lengths_to_segment_ids(np.diff(offsets))
    remaining_bytes = offsets[1:][row_ids] - np.arange(len(data))
    packed_bytes = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    ngram_row_ids, buckets = [], []
    for order in orders:
        in_bounds = remaining_bytes >= order
        ngram_row_ids.append(row_ids[in_bounds])
        buckets.append(
            splitmix64(packed_bytes[in_bounds] << 8 * (8 - order)) >> (64 - hash_bits)
        )
    return np.concatenate(ngram_row_ids), np.concatenate(buckets).view(np.int64)


def _as_binary(strings: pa.Array | pa.ChunkedArray) -> pa.Array:
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    return strings.fill_null(b"") if strings.null_count else strings
