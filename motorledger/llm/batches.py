"""Split a task's Arrow batches into chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from motorledger.llm.arrays import lengths_to_offsets, run_start_mask

MEGABYTE = 1 << 20
# Added to each row's text size, so that empty texts also count toward the chunk limit.
_ROW_OVERHEAD_BYTES = 64


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into batches with about ``limit`` bytes in their ``text`` column."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        ends = buffer_bytes + np.cumsum(_estimate_row_sizes(batch["text"]))
        while len(ends) and ends[-1] >= limit:
            count = int(np.searchsorted(ends, limit)) + 1
            yield pa.concat_batches([*buffer, batch[:count]])
            buffer = []
            buffer_bytes = 0
            batch = batch[count:]
            ends = ends[count:] - ends[count - 1]
        if len(ends):
            buffer, buffer_bytes = [*buffer, batch], ends[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = MEGABYTE,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of about ``limit`` bytes, never splitting a text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        bounds = chunk_bounds(_estimate_row_sizes(texts), limit)
        return pa.concat_arrays([func(texts[start:end]) for start, end in bounds])

    return arrow_udf(apply_in_chunks, result_type)(text.cast("string"))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = MEGABYTE,
) -> DataFrame:
    """Repartition by ``keys`` and apply ``func`` to batches of complete, contiguous groups.

    Unlike ``applyInArrow``, this batches small groups into one call per roughly ``limit`` bytes.
    The keys must be numeric and non-null, and the caller is responsible for bounding group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in filter(len, batches):
            batch = pa.concat_batches([*pending, input_batch])
            offsets = group_offsets(batch, keys)[:-1]
            sizes = np.diff(offsets) * (batch.nbytes // len(batch))
            for start, end in chunk_bounds(sizes, limit):
                yield func(batch[offsets[start] : offsets[end]])
            pending = [batch[offsets[-1] :]]
        yield from map(func, pending)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    starts = np.flatnonzero(run_start_mask(*(batch[key].to_numpy() for key in keys)))
    return np.append(starts, len(batch))


def build_long_batch(
    names: Sequence[str], parts: Iterable[Sequence[np.ndarray]]
) -> pa.RecordBatch:
    """Concatenate zero or more parts, each a tuple of integer columns, into one int64 batch."""
    columns = zip([np.empty(0, np.int64)] * len(names), *parts)
    return pa.record_batch(
        [np.concatenate(column, dtype=np.int64) for column in columns], names
    )


def _estimate_row_sizes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
