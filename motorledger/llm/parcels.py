"""Pack many small records with the same destination into one binary payload for shuffling.

Operators that emit a record per word, or per few bytes of a corpus, would otherwise spend most of
their time and disk space on Spark's per-row overhead. Payloads use a byte-transposed layout (the
first byte of every record, then the second, and so on), which compresses well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from motorledger.llm.arrays import lengths_to_offsets, run_start_mask
from motorledger.llm.texts import buffer_to_strings, strings_to_buffer

PAYLOAD_SCHEMA = "struct<size: long, data: binary>"
ROUTED_PAYLOAD_SCHEMA = f"route long, parcel {PAYLOAD_SCHEMA}"
# Compression costs one call per payload, so smaller payloads are left to the shuffle codec.
_MIN_COMPRESS_BYTES = 1024


def deal(routes: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``ROUTED_PAYLOAD_SCHEMA`` row per route, preserving their order."""
    order, unique_routes, offsets = sort_routes(routes)
    return pa.record_batch(
        {
            "route": unique_routes,
            "parcel": pack_records(records.take(order, 0), offsets),
        }
    )


def sort_routes(routes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable-sort non-negative routes; return the sort order, distinct routes and group offsets."""
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(routes[order]))
    return order, routes[order[starts]].astype(np.int64), np.append(starts, len(routes))


def pack_records(records: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack records into one payload per offset range, or a single payload if there are no offsets."""
    offsets = np.array([0, len(records)]) if offsets is None else offsets
    record_size = records.itemsize * int(np.prod(records.shape[1:]))
    byte_planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), record_size)
        .T.ravel()
    )
    lengths = np.tile(np.diff(offsets), (record_size, 1))
    return compress_payloads(
        buffer_to_strings(
            _transpose_segments(byte_planes, lengths), offsets * record_size
        )
    )


def unpack_records(
    payloads: pa.Array | pa.ChunkedArray, record_dtype: np.dtype
) -> np.ndarray:
    """Unpack all payloads into a single array of records, preserving their order."""
    data, offsets = strings_to_buffer(decompress_payloads(payloads))
    record_size = record_dtype.itemsize
    byte_planes = _transpose_segments(
        data, np.tile(np.diff(offsets)[:, None] // record_size, record_size)
    )
    return np.frombuffer(byte_planes.reshape(record_size, -1).T.flatten(), record_dtype)


def uncompressed_sizes(payloads: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the uncompressed size of each payload in bytes."""
    return payloads.flatten()[0].to_numpy()


def compress_payloads(contents: pa.Array) -> pa.Array:
    """Wrap each binary string in a payload. ``data`` is compressed if shorter than ``size``."""
    sizes = np.diff(strings_to_buffer(contents)[1])
    if sizes.sum() > _MIN_COMPRESS_BYTES * len(sizes):
        codec = pa.Codec("zstd", compression_level=1)
        uncompressed = contents.to_pylist()
        contents = pa.array(
            min(c, codec.compress(c, asbytes=True), key=len) for c in uncompressed
        )
    return pa.StructArray.from_arrays(
        [sizes, contents.cast(pa.binary())], ["size", "data"]
    )


def decompress_payloads(
    payloads: pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    """Return the original binary string of each payload, decompressing where needed."""
    sizes, contents = payloads.flatten()
    if sizes.to_numpy().sum() == strings_to_buffer(contents)[1][-1]:
        return contents
    codec = pa.Codec("zstd")
    return pa.array(
        data if len(data) == size else codec.decompress(data, size, asbytes=True)
        for size, data in zip(sizes.to_pylist(), contents.to_pylist())
    )


def _transpose_segments(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reorder byte segments from row-major to column-major, given the matrix of their lengths."""
    segments = buffer_to_strings(data, lengths_to_offsets(lengths.ravel()))
    return strings_to_buffer(
        segments.take(np.arange(lengths.size).reshape(lengths.shape).T.ravel())
    )[0]
