"""Exact substring deduplication across documents using partitioned suffix arrays.

A *window* is the first ``length`` bytes of a suffix. Equal windows are adjacent in a suffix array,
as in Lee et al., "Deduplicating training data makes language models better" (ACL 2022). A global
suffix array would shuffle about 100 bytes per byte of text, so suffixes are first partitioned to
co-locate equal windows, and a separate array is built for each partition:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, so equal
   windows have equal anchors. A *run* is a sequence of consecutive windows with the same anchor.
2. Anchors are counted across the corpus. A run with a unique anchor cannot contain a duplicate.
   Every other anchor is assigned a partition (``home``), which is salted into enough
   sub-partitions (``parts``) to keep each one small.
3. Runs are shuffled to their partitions as text segments (``piece``). Suffixes are sorted with the
   difference-cover algorithm, and comparing adjacent prefixes finds each window's first document.
4. Each sub-partition resolves its local duplicates and forwards the first occurrence of each
   window. These are sorted again in fewer sub-partitions until only one remains. This avoids skew:
   the copies of a passage are never all collected in one task, however frequent it is.

Hashes are only used for partitioning. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from motorledger.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    assign_run_ids,
    run_start_mask,
    splitmix64,
    sort_and_group,
)
from motorledger.llm.batches import MEGABYTE, map_groups
from motorledger.llm.parcels import ROUTED_PAYLOAD_SCHEMA, deal, unpack_records
from motorledger.llm.storage import shard_count, materialize, stored_briefly
from motorledger.llm.suffix_array import build_suffix_array
from motorledger.llm.texts import buffer_to_strings, strings_to_buffer

_ANCHOR_DTYPE = np.dtype([("fingerprint", "<u4"), ("place", "<i8"), ("times", "<u4")])
_PARTITION_DTYPE = np.dtype([("run", "<u4"), ("home", "<i8"), ("part_bits", "u1")])
_NO_PARTITION = -1
# Number of adjacent anchors per partition, so a duplicated passage is shuffled in long segments.
_NEIGHBOURS = 32
_POSITION_BATCH_SIZE = 1 << 15
_SEGMENTS_SCHEMA = "doc_id long, start long, home long, parts long, piece binary"
_MATCHES_SCHEMA = "doc_id long, starts array<long>, size long, parts long, piece binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Shard(NamedTuple):
    """Documents sorted by id, with their bytes concatenated into one buffer."""

    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def remove_repeated_substrings(
    documents: DataFrame,
    length: int = 50,
    shard_bytes: int = 8 * MEGABYTE,
    home_runs: int = 32_768,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, with null treated as empty. Substrings never span documents,
    may overlap, and are matched against the original input. For duplicate ids, the smallest text is
    kept. Rows with a null id cannot be ordered and are dropped. A long text is loaded in full by
    one task, at linear cost. The input may be empty; other columns are ignored.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        length: Minimum length in bytes of a repeated substring to remove.
        shard_bytes: Approximate bytes of text a task holds in memory at once.
        home_runs: Approximate maximum number of runs per sub-partition. Neither this nor
            ``shard_bytes`` affects the result.

    Returns:
        ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, as ``[start, end)``),
        and ``kept`` (the remaining bytes, which may include partial UTF-8 characters).
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    texts = documents.select(col("doc_id").cast("long"), text).dropna(subset="doc_id")
    num_shards = shard_count(texts, shard_bytes)
    shard_id = pmod(xxhash64("doc_id"), lit(num_shards))
    by_shard = texts.withColumn("route", shard_id).groupBy("route")

    anchors = by_shard.applyInArrow(
        lambda table: _route_anchors(table, length, num_shards), ROUTED_PAYLOAD_SCHEMA
    )
    assignments = anchors.groupBy("route").applyInArrow(
        lambda table: _assign_anchor_partitions(table, home_runs), ROUTED_PAYLOAD_SCHEMA
    )
    with_assignments = by_shard.cogroup(assignments.groupBy("route"))
    segments = with_assignments.applyInArrow(
        lambda table, payloads: _extract_segments(table, payloads, length),
        _SEGMENTS_SCHEMA,
    )
    with stored_briefly(segments) as stored_segments:
        spans = _find_repeated_spans(
            stored_segments, length, max(home_runs, _NEIGHBOURS)
        )
    with_spans = by_shard.cogroup(spans.withColumn("route", shard_id).groupBy("route"))
    return with_spans.applyInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    pieces: DataFrame, length: int, merge_factor: int
) -> DataFrame:
    """Return the spans, possibly overlapping, of windows that occur in an earlier document."""
    compare = partial(_sort_and_compare, length=length)
    pass_results = []
    pieces = pieces.withColumn("starts", array("start")).drop("start")
    partition_key = xxhash64("piece", pmod(xxhash64("doc_id"), col("parts")))
    while not pass_results or not pieces.isEmpty():
        pass_results.append(
            materialize(
                map_groups(pieces, ["home"], compare, _MATCHES_SCHEMA, MEGABYTE // 2)
            )
        )
        first_occurrences = pass_results[-1].dropna(subset="piece")
        pieces = first_occurrences.withColumn(
            "parts", ceil(col("parts") / merge_factor)
        )
        pieces = pieces.withColumn("home", partition_key)
    repeated = reduce(DataFrame.union, pass_results).where(isnull("piece"))
    spans = repeated.select("doc_id", explode("starts").alias("start"), "size")
    return spans.select("doc_id", "start", (col("start") + col("size")).alias("end"))


def _sort_and_compare(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find repeated windows in a batch of complete sub-partitions using a suffix array.

    Each input row is a segment that occurs at one or more ``starts`` offsets in a document.

    Returns:
        Repeated spans, with a null ``piece``, followed by unresolved windows as new segments.
        Another sub-partition may still find those windows in an earlier document.
    """
    encoded = pieces["piece"].dictionary_encode()
    parent_indices = pieces["starts"].value_parent_indices()
    columns = pieces["doc_id"], pieces["parts"], encoded.indices
    doc_ids, num_salts, segment_ids = (
        column.take(parent_indices).to_numpy() for column in columns
    )
    data, offsets = strings_to_buffer(encoded.dictionary)
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    window_counts = np.diff(offsets) - length + 1
    min_doc_ids = np.full(len(window_counts), doc_ids.max())
    np.minimum.at(min_doc_ids, segment_ids, doc_ids)

    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], window_counts)] = True
    suffixes = build_suffix_array(data.astype(np.int32) + 1)
    suffixes = suffixes[is_window[suffixes]]
    is_new_window = run_start_mask(prefixes[suffixes])
    window_ids = np.zeros(len(data), np.int32)
    window_ids[suffixes] = assign_run_ids(is_new_window)
    min_doc_ids = np.repeat(min_doc_ids, np.diff(offsets))[suffixes]
    first_doc_ids = np.minimum.reduceat(min_doc_ids, np.flatnonzero(is_new_window))[
        window_ids
    ]

    rows = lengths_to_segment_ids(window_counts[segment_ids])
    positions = concat_ranges(offsets[segment_ids], window_counts[segment_ids])
    offset_deltas = pieces["starts"].flatten().to_numpy() - offsets[segment_ids]
    is_repeated = first_doc_ids[positions] < doc_ids[rows]
    spans = _merge_adjacent_windows(
        doc_ids, offset_deltas, rows[is_repeated], positions[is_repeated], length
    )

    unresolved = np.flatnonzero(~is_repeated & (num_salts > 1)[rows])
    unresolved = unresolved[np.argsort(window_ids[positions[unresolved]])]
    rows = rows[unresolved]
    positions = positions[unresolved]
    group_starts = np.flatnonzero(run_start_mask(window_ids[positions]))
    window_bytes = buffer_to_strings(
        prefixes[positions[group_starts]].tobytes(),
        length * np.arange(len(group_starts) + 1),
    )
    starts = pa.ListArray.from_arrays(
        np.append(group_starts, len(positions)).astype(np.int32),
        positions + offset_deltas[rows],
    )
    sizes = np.full(len(group_starts), length)
    unresolved_columns = [
        doc_ids[rows[group_starts]],
        starts,
        sizes,
        num_salts[rows[group_starts]],
        window_bytes.cast(pa.binary()),
    ]
    return pa.concat_batches(
        [spans, pa.record_batch(unresolved_columns, spans.schema.names)]
    )


def _merge_adjacent_windows(
    doc_ids: np.ndarray,
    offset_deltas: np.ndarray,
    rows: np.ndarray,
    positions: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Merge consecutive windows of a segment into spans.

    Spans are grouped into one row per document and size, so an input row with many ``starts`` does
    not explode into as many output rows.
    """
    is_span_start = run_start_mask(rows, positions - np.arange(len(positions)))
    rows = rows[is_span_start]
    first = positions[is_span_start]
    last = positions[np.roll(is_span_start, -1)]
    order = np.lexsort([last - first, doc_ids[rows]])
    rows, first, sizes = rows[order], first[order], (last - first)[order] + length
    group_starts = np.flatnonzero(run_start_mask(doc_ids[rows], sizes))
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows[group_starts]],
            "starts": pa.ListArray.from_arrays(
                np.append(group_starts, len(rows)), first + offset_deltas[rows]
            ),
            "size": sizes[group_starts],
            "parts": pa.nulls(len(group_starts), pa.int64()),
            "piece": pa.nulls(len(group_starts), pa.binary()),
        }
    )


def _route_anchors(texts: pa.Table, length: int, num_routes: int) -> pa.Table:
    """Hash-partition a shard's distinct anchors, each with its first run and its run count."""
    anchors = _find_anchor_runs(_build_shard(texts), length)[2]
    order, starts, _ = sort_and_group(anchors)
    run_counts = np.zeros(len(anchors), np.uint32)
    run_counts[np.minimum.reduceat(order, starts)] = np.diff(
        starts, append=len(anchors)
    )
    first_runs = np.flatnonzero(run_counts)
    hashes = splitmix64(anchors[first_runs])
    locations = texts["route"][0].as_py() << 32 | first_runs
    records = np.rec.fromarrays(
        [hashes.astype(np.uint32), locations, run_counts[first_runs]], _ANCHOR_DTYPE
    )
    return pa.table(deal((hashes >> 32) % num_routes, records))


def _assign_anchor_partitions(payloads: pa.Table, home_runs: int) -> pa.Table:
    """Assign a partition to each anchor with multiple runs and route it back to the shards."""
    anchors = unpack_records(payloads["parcel"], _ANCHOR_DTYPE)
    order, starts, group_ids = sort_and_group(anchors["fingerprint"].copy())
    run_counts = np.add.reduceat(anchors["times"][order], starts, dtype=np.int64)
    first_locations = np.minimum.reduceat(anchors["place"][order], starts)
    salt_bits = np.ceil(np.log2(np.maximum(run_counts * _NEIGHBOURS / home_runs, 1)))
    is_repeated = run_counts[group_ids] > 1
    shard_ids, run_ids = np.divmod(anchors["place"][is_repeated], 1 << 32)
    assignments = [
        run_ids,
        first_locations[group_ids[is_repeated]] // _NEIGHBOURS,
        salt_bits[group_ids[is_repeated]],
    ]
    return pa.table(deal(shard_ids, np.rec.fromarrays(assignments, _PARTITION_DTYPE)))


def _extract_segments(texts: pa.Table, payloads: pa.Table, length: int) -> pa.Table:
    """Extract the bytes of assigned runs, merging adjacent runs with the same partition."""
    shard = _build_shard(texts)
    assignments = unpack_records(payloads["parcel"], _PARTITION_DTYPE)
    starts, ends, anchors = _find_anchor_runs(shard, length)
    group_ids = sort_and_group(anchors)[2]
    partition_ids, salt_bits = np.full(len(anchors), _NO_PARTITION), np.zeros(
        len(anchors), np.uint8
    )
    (
        partition_ids[group_ids[assignments["run"]]],
        salt_bits[group_ids[assignments["run"]]],
    ) = (assignments["home"], assignments["part_bits"])
    partition_ids, salt_bits, rows = (
        partition_ids[group_ids],
        salt_bits[group_ids],
        shard.row_at(starts),
    )

    is_segment_start = run_start_mask(partition_ids, salt_bits, rows)
    is_first, is_last = (
        mask & (partition_ids != _NO_PARTITION)
        for mask in (is_segment_start, np.roll(is_segment_start, -1))
    )
    content = memoryview(shard.data)
    bounds = zip(starts[is_first].tolist(), (ends[is_last] + length - 1).tolist())
    doc_ids = shard.doc_ids[rows[is_first]]
    num_salts = 1 << salt_bits[is_first].astype(np.int64)
    salts = splitmix64(doc_ids).view(np.int64) % num_salts
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts[is_first] - shard.offsets[rows[is_first]],
            "home": hash_rows([partition_ids[is_first], salts]).view(np.int64),
            "parts": num_salts,
            "piece": pa.array(
                [content[start:end].tobytes() for start, end in bounds], pa.binary()
            ),
        }
    )


def _remove_spans(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans and remove them from their documents."""
    shard = _build_shard(texts)
    spans = spans.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    rows = np.searchsorted(shard.doc_ids, spans["doc_id"].to_numpy())
    starts = shard.offsets[rows] + spans["start"].to_numpy()
    ends = np.maximum.accumulate(shard.offsets[rows] + spans["end"].to_numpy())
    is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(shard.data)]]
    )
    retained_bytes = strings_to_buffer(
        buffer_to_strings(shard.data, boundaries).take(np.arange(0, len(boundaries), 2))
    )[0]
    span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(shard.doc_ids)))
    retained_offsets = shard.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    bounds = [starts - shard.offsets[rows], ends - shard.offsets[rows]]
    removed_spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": np.diff(shard.offsets),
            "spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), removed_spans
            ),
            "kept": buffer_to_strings(retained_bytes, retained_offsets).cast(
                pa.binary()
            ),
        }
    )


def _build_shard(texts: pa.Table) -> _Shard:
    texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = texts.filter(run_start_mask(texts["doc_id"].to_numpy()))
    return _Shard(texts["doc_id"].to_numpy(), *strings_to_buffer(texts["text"]))


def _find_anchor_runs(
    shard: _Shard, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start window, end window (exclusive) and anchor."""
    num_windows = max(len(shard.data) - length + 1, 0)
    is_run_start = np.zeros(num_windows + 1, bool)
    is_run_start[
        np.clip([shard.offsets, shard.offsets - length + 1], 0, num_windows)
    ] = True
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, num_windows, _POSITION_BATCH_SIZE):
        batch_anchors = _compute_anchors(
            shard.data[offset : offset + _POSITION_BATCH_SIZE + length - 1], length
        )
        batch_mask = is_run_start[offset : offset + len(batch_anchors)]
        batch_mask |= run_start_mask(batch_anchors)
        # The anchor never changes in periodic text, so force a split to bound the run length.
        batch_mask[64::64] |= batch_anchors[64::64] == batch_anchors[:-64:64]
        anchors.append(batch_anchors.compress(batch_mask))
    boundaries = np.flatnonzero(is_run_start)
    in_document = (
        boundaries[:-1] + length <= shard.offsets[shard.row_at(boundaries[:-1]) + 1]
    )
    return (
        boundaries[:-1][in_document],
        boundaries[1:][in_document],
        np.concatenate(anchors)[in_document],
    )


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of at most two thirds its length."""
    width = min(max(2 * length // 3, 1), 8)
    packed_bytes = np.ndarray(
        len(data) - width + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    hashes = splitmix64(packed_bytes << 8 * (8 - width))
    while 3 * width <= length:
        hashes = hashes[:-width] * (2 * width + 1) + hashes[width:]
        width = 2 * width
    num_covered = 1
    while step := min(num_covered, length - width + 1 - num_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step
    return hashes
