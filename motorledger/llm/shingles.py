"""MinHash sketches and exact Jaccard similarity for sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from motorledger.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
    encode_sort_keys,
    sort_and_group,
)
from motorledger.llm.texts import hash_strings, split_words

NUM_MINHASHES = 128
SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, tokens array<int>, sketch binary"
)
_SHINGLE_BATCH_SIZE = 4096


def sketch_texts(
    documents: pa.RecordBatch, shingle_size: int, seed: int
) -> pa.RecordBatch:
    """Compute ``SKETCH_SCHEMA`` rows from a batch of ``doc_id`` and ``text``.

    Equal shingle sets have equal digests. ``tokens`` is the MinHash signature over
    ``NUM_MINHASHES`` hash functions, and ``sketch`` stores two bits per value (b-bit MinHash).
    """
    shingle_sets = hashed_shingle_sets(documents["text"], shingle_size)
    multipliers = (
        splitmix64(np.arange(NUM_MINHASHES) + seed * NUM_MINHASHES).astype(np.uint32)[
            :, None
        ]
        | 1
    )
    signatures = np.full((len(shingle_sets), NUM_MINHASHES), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE].astype(
                np.uint32
            )
            np.minimum(signature, hashes.min(axis=1), out=signature)
    offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * NUM_MINHASHES
    bits = splitmix64(signatures).astype(np.uint8)[:, None] & np.uint8([[1], [2]])
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "tokens": pa.ListArray.from_arrays(
                offsets, signatures.view(np.int32).ravel()
            ),
            "sketch": [row.tobytes() for row in np.packbits(bits, axis=2)],
        }
    )


def count_matching_minhashes(sketches: np.ndarray) -> np.ndarray:
    """Return pairwise upper bounds on MinHash matches for a small batch of sketches (byte rows)."""
    bit_planes = sketches.view(np.uint64).reshape(len(sketches), 2, -1)
    diff_bits = bit_planes[:, None] ^ bit_planes
    return NUM_MINHASHES - np.bitwise_count(
        diff_bits[:, :, 0] | diff_bits[:, :, 1]
    ).sum(axis=2)


def hashed_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks."""
    words = split_words(texts)
    columns, counts = _build_shingles(
        hash_strings(words.distinct)[words.ids], words.counts, shingle_size
    )
    return _distinct_per_text(hash_rows(columns), counts)


def exact_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free integer keys."""
    words = split_words(texts)
    columns, counts = _build_shingles(words.ids + 1, words.counts, shingle_size)
    return _distinct_per_text(encode_sort_keys(columns), counts)


def pairwise_jaccard_matches(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Flag the pairs in a small batch of sets with exact Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    order, starts, _ = sort_and_group(np.concatenate(shingle_sets))
    doc_freqs = np.diff(starts, append=len(order))
    set_ids = lengths_to_segment_ids(sizes)[order]
    starts = starts[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        membership = np.zeros((len(shingle_sets), len(starts[batch])), np.float32)
        membership[
            set_ids[concat_ranges(starts[batch], doc_freqs[batch])],
            lengths_to_segment_ids(doc_freqs[batch]),
        ] = 1
        intersection += (membership @ membership.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return (intersection > 0) & (
        threshold.denominator * intersection >= threshold.numerator * union
    )


def _build_shingles(
    words: np.ndarray, word_counts: np.ndarray, shingle_size: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one zero-padded column per word position in a shingle, and shingle counts per text."""
    offsets = lengths_to_offsets(word_counts)
    padded = np.insert(words, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(
        offsets[:-1] + (shingle_size - 1) * np.arange(len(word_counts)), shingle_counts
    )
    return (
        padded[position:][starts] for position in range(shingle_size)
    ), shingle_counts


def _distinct_per_text(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    sorted_groups = (
        np.sort(values[start:end])
        for start, end in pairwise(lengths_to_offsets(counts).tolist())
    )
    return [group[run_start_mask(group)] for group in sorted_groups]
