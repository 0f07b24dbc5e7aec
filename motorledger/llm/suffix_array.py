"""Suffix array construction using the DC3 (difference cover modulo 3) algorithm.

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006).
"""

from __future__ import annotations

import numpy as np

from motorledger.llm.arrays import encode_sort_keys, sort_and_group


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.zeros(size + 3, np.int32)
    padded[:size] = symbols
    return _merge_remaining(padded, _sort_sample(padded, size), size)


def _sort_sample(padded: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 mod 3 by ranking their triples, recursing on ties."""
    # Include the end position if it is 1 mod 3, so the first half ends with a unique rank.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, group_starts, triple_ranks = sort_and_group(
        encode_sort_keys(padded[sample + offset] for offset in range(3))
    )
    if len(group_starts) < len(sample):
        order = build_suffix_array(triple_ranks + 1)
    return sample[order][int(size % 3 == 1) :]


def _merge_remaining(padded: np.ndarray, sample: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 0 mod 3 and merge them into the sorted sample.

    When comparing with a suffix at 1 mod 3, advancing both by one symbol gives two sample suffixes,
    whose ranks break the tie. Comparing with a suffix at 2 mod 3 requires advancing by two symbols.
    """
    rank = np.zeros(size + 2, np.int32)
    rank[sample] = np.arange(1, len(sample) + 1)
    pair_keys = encode_sort_keys([padded[:size], rank[1:-1]])
    triple_keys = encode_sort_keys([padded[:size], padded[1:-2], rank[2:]])
    mod0_suffixes = 3 * np.argsort(pair_keys[::3])
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(
        pair_keys[sample.compress(is_mod1)], pair_keys[mod0_suffixes]
    )
    insert_positions += np.searchsorted(
        triple_keys[sample.compress(~is_mod1)], triple_keys[mod0_suffixes]
    )
    return np.insert(sample, insert_positions, mod0_suffixes)
