"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values using SplitMix64."""
    hashes = values.astype(np.uint64)
    hashes += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one 64-bit hash per row from integer columns of equal length."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = splitmix64(column.astype(np.uint64) ^ hashes)
    return hashes


def encode_sort_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode non-negative columns as one int64 key per row, preserving sort order and ties."""
    keys = np.int64(0)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(np.max(keys, initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += column.astype(np.int64, copy=False)
    return keys


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def assign_run_ids(is_run_start: np.ndarray) -> np.ndarray:
    """Return the 0-based run ID of each row, given a mask of run starts."""
    return np.cumsum(is_run_start, dtype=np.int32) - 1


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        np.minimum.at(new_labels, labels, new_labels.copy())
        labels = new_labels[new_labels]


def sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices, each group's start offset in sorted order, and each row's group ID."""
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    group_ids = np.empty(len(keys), np.int32)
    group_ids[order] = assign_run_ids(is_group_start)
    return order, np.flatnonzero(is_group_start), group_ids
