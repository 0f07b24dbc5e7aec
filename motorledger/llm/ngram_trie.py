"""One shard of an n-gram model, stored as an Elias-Fano encoded trie in a memory-mapped file.

See Pibiri and Venturini, "Efficient data structures for massive n-gram datasets" (SIGIR 2017). Each
level stores the last word of its n-grams, grouped by context. A context's word ids are offset by
the last value of the preceding context, so the level forms one monotonic sequence, as do the
pointers to the start of each context. Probabilities are quantised to one byte each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from motorledger.llm.arrays import (
    lengths_to_offsets,
    assign_run_ids,
    run_start_mask,
    encode_sort_keys,
)
from motorledger.llm.elias_fano import EliasFano, encode

NO_WORD = 0
CERTAIN, IMPOSSIBLE = 0, 255
_LOG10_RANGE = 14
# Lookup table from code to probability. Log-scale steps get coarser as the probability decreases.
PROBABILITIES = np.append(
    10 ** (-_LOG10_RANGE * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0
)
_NGRAM_BATCH_SIZE = 1 << 14


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest one-byte code for each positive probability."""
    neg_log10 = np.clip(-np.log10(probabilities), 0, _LOG10_RANGE)
    return np.rint(np.sqrt(neg_log10 / _LOG10_RANGE) * (IMPOSSIBLE - 1)).astype(
        np.uint8
    )


def write_trie(
    stream: pa.NativeFile,
    ngrams: np.ndarray,
    counts: np.ndarray,
    unigram_counts: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Smooth n-grams with absolute discounting and write them to an Arrow file, one row per level.

    ``shares`` holds each node's discounted probability: its discounted count divided by its
    context's count. ``backoffs`` holds each context's backoff weight: the probability mass reserved
    for the next lower order. Unigram backoff weights depend on other shards, so the caller must
    compute them.

    Args:
        stream: The output file.
        ngrams: Rows of positive word ids, padded with ``NO_WORD``; may contain duplicates.
        counts: The occurrence count of each row.
        unigram_counts: The corpus-wide count of each row's first word.
        discount: The amount subtracted from each count.

    Returns:
        The distinct first words, and the number of distinct successors each has in this shard.
    """
    levels, context_totals = [], np.ones(1)
    for depth, (contexts, words, totals) in enumerate(
        _iter_levels(ngrams, counts, unigram_counts)
    ):
        child_counts = np.bincount(contexts, minlength=len(context_totals))
        deltas = np.where(run_start_mask(contexts), words, words - np.roll(words, 1))
        level = {
            "pointers": encode(lengths_to_offsets(child_counts)),
            "words": encode(lengths_to_offsets(deltas)),
        }
        level["shares"] = level["backoffs"] = np.empty(0, np.uint8)
        if depth == 0:
            first_words = words.astype(np.int64)
        else:
            level["shares"] = quantise((totals - discount) / context_totals[contexts])
        if depth == 1:
            successor_counts = child_counts
        elif depth > 1:
            backoff_weights = discount * child_counts / context_totals
            level["backoffs"] = quantise(np.where(child_counts, backoff_weights, 1))
        levels.append({name: values.tobytes() for name, values in level.items()})
        context_totals = totals

    table = pa.Table.from_pylist(levels)
    with pa.ipc.new_file(stream, table.schema) as writer:
        writer.write_table(table)
    return first_words, successor_counts


def _iter_levels(
    ngrams: np.ndarray, counts: np.ndarray, unigram_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the parent context indices, word ids and counts of the nodes at each level."""
    rows = np.argsort(encode_sort_keys(ngrams.T)).astype(np.int32)
    node_ids = np.zeros(len(rows), np.int32)
    for depth, column in enumerate(ngrams.T):
        words = column[rows]
        rows, node_ids, words = (
            values[words != NO_WORD] for values in (rows, node_ids, words)
        )
        is_run_start = run_start_mask(node_ids, words)
        contexts, node_ids = node_ids[is_run_start], assign_run_ids(is_run_start)
        totals = (
            np.bincount(node_ids, counts[rows])
            if depth
            else unigram_counts[rows[is_run_start]]
        )
        yield contexts, words[is_run_start], totals


class Trie:
    """Reader for one shard. Local files are memory-mapped; remote files are read into memory."""

    def __init__(self, filesystem: FileSystem, path: str) -> None:
        is_local = isinstance(filesystem, LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as file:
            levels = pa.ipc.open_file(file).read_all()

        def column_views(name: str, dtype: str) -> list[np.ndarray]:
            return [np.frombuffer(value.as_buffer(), dtype) for value in levels[name]]

        self._pointers = [EliasFano(words) for words in column_views("pointers", "<u8")]
        self._words = [EliasFano(words) for words in column_views("words", "<u8")]
        self._shares = column_views("shares", "u1")
        self._backoffs = column_views("backoffs", "u1")

    def codes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability and context backoff codes for each n-gram word after the first.

        An unseen word has a discounted probability of 0, and an unseen context has a backoff weight
        of 1.
        """
        codes = np.empty((len(ngrams), ngrams.shape[1] - 1, 2), np.uint8)
        # Sort so that n-grams with a common prefix share lookups and levels are read sequentially.
        order = np.argsort(encode_sort_keys(ngrams.T))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            rows = order[start : start + _NGRAM_BATCH_SIZE]
            codes[rows] = self._walk(ngrams.take(rows, axis=0).astype(np.int64))
        return codes

    def _walk(self, ngrams: np.ndarray) -> np.ndarray:
        codes = np.tile(
            np.uint8([IMPOSSIBLE, CERTAIN]), (len(ngrams), ngrams.shape[1] - 1, 1)
        )
        rows = np.arange(len(ngrams))
        node_ids = np.zeros(len(ngrams), np.int64)
        for depth, column in enumerate(ngrams.T):
            if depth > 1:
                codes[rows, depth - 1, 1] = self._backoffs[depth][node_ids]
            words = column[rows]
            is_run_start = run_start_mask(node_ids, words)
            child_ids = self._children(
                depth, node_ids[is_run_start], words[is_run_start]
            )[assign_run_ids(is_run_start)]
            rows = rows[child_ids >= 0]
            node_ids = child_ids[child_ids >= 0]
            if depth > 0:
                codes[rows, depth - 1, 0] = self._shares[depth][node_ids]
        return codes

    def _children(
        self, depth: int, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node index for each (context, word) pair, or -1 if not found."""
        is_run_start = run_start_mask(contexts)
        unique_contexts = contexts[is_run_start]
        run_ids = assign_run_ids(is_run_start)
        starts = self._pointers[depth][unique_contexts]
        ends = self._pointers[depth][unique_contexts + 1]
        positions, is_match = self._words[depth].successors(
            self._words[depth][starts][run_ids] + words
        )
        return np.where(
            is_match & (positions <= ends[run_ids]) & (words != NO_WORD),
            positions - 1,
            -1,
        )
