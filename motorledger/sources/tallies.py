"""Pre-aggregate cell value counts in the tasks that decode the sheets.

Most columns have low cardinality, so Spark receives far fewer rows than the sheets have cells.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from motorledger.sources.files import ContentLoader
from motorledger.sources.xlsx import decode_verbatim_blocks

# Pickle this module by value, like the decoder, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNTED_BYTES = 2**23
_VALUE_COUNT_TYPE = pa.struct(
    {"text": pa.string(), "cells": pa.int64(), "weight": pa.int64()}
)
_COLUMN_COUNTS_SCHEMA = pa.schema(
    {"place": pa.int32(), "title": pa.string(), "texts": pa.list_(_VALUE_COUNT_TYPE)}
)


def count_sheet_values(
    files_df: DataFrame, sheet: Column, weights: Column, load: ContentLoader = bytes
) -> DataFrame:
    """Compute partial counts of the non-empty, untrimmed cell values in one sheet per workbook.

    Args:
        files_df: Workbooks, as for ``decode_sheets``. Other columns are passed through.
        sheet: The sheet name.
        weights: The 0-based index of a column of integer row weights. Missing weights default to 1.
        load: Loads the workbook for a ``content`` value.

    Returns:
        One row per column and batch of rows, for Spark to aggregate: the 0-based column index
        (``place``), its header (``title``) and its distinct values (``texts``), each with a count
        (``cells``) and the sum of its row weights (``weight``).
    """
    passthrough_struct = struct(
        *[name for name in files_df.columns if name != "content"]
    ).alias("file")
    input_df = files_df.select(
        passthrough_struct, sheet.alias("sheet"), "content", weights.alias("weights")
    )
    schema = StructType(
        [input_df.schema["file"], *from_arrow_schema(_COLUMN_COUNTS_SCHEMA)]
    )
    return input_df.mapInArrow(partial(_count_batch_values, load=load), schema).select(
        "file.*", *_COLUMN_COUNTS_SCHEMA.names
    )


def _count_batch_values(
    batches: Iterator[pa.RecordBatch], load: ContentLoader
) -> Iterator[pa.RecordBatch]:
    for file in (
        batch.take([index]) for batch in batches for index in range(len(batch))
    ):
        for header, rows in _coalesce_blocks(decode_verbatim_blocks(file, load)):
            for column_index, value_counts in _count_column_values(
                rows, file["weights"][0].as_py()
            ):
                counts_list = pa.ListArray.from_arrays(
                    [0, len(value_counts)], value_counts
                )
                counts_batch = pa.record_batch(
                    [[column_index], [header.get(column_index)], counts_list],
                    schema=_COLUMN_COUNTS_SCHEMA,
                )
                yield counts_batch.add_column(0, "file", file["file"])


def _coalesce_blocks(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[int, str], pa.Array]]:
    """Merge a sheet's blocks into larger batches, yielding headers by column index and the cells."""
    buffer, buffered_bytes = [], 0
    for block in blocks:
        if not buffer:
            header = dict(enumerate(block["header"][0].as_py() or ()))
        buffer.append(block["rows"].flatten().field("cells"))
        if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) >= _COUNTED_BYTES:
            yield header, pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield header, pa.concat_arrays(buffer)


def _count_column_values(
    rows: pa.Array, weight_index: int | None
) -> Iterator[tuple[int, pa.Array]]:
    offsets = rows.offsets.to_numpy()
    row_starts = offsets[:-1]
    row_widths = np.diff(offsets)
    is_non_empty = pc.binary_length(rows.values).fill_null(0).to_numpy() > 0

    def get_non_empty_cells(column_index: int) -> tuple[np.ndarray, pa.Array]:
        row_indexes = np.flatnonzero(row_widths > column_index)
        row_indexes = row_indexes[is_non_empty[row_starts[row_indexes] + column_index]]
        return row_indexes, rows.values.take(row_starts[row_indexes] + column_index)

    weights = np.ones(len(rows), np.int64)
    if weight_index is not None and weight_index >= 0:
        row_indexes, values = get_non_empty_cells(weight_index)
        weights[row_indexes] = values.cast(pa.int64()).to_numpy()
    for column_index in range(row_widths.max(initial=0)):
        row_indexes, values = get_non_empty_cells(column_index)
        if len(values):
            encoded = values.dictionary_encode()
            codes = encoded.indices.to_numpy()
            weight_sums = np.zeros(len(encoded.dictionary), np.int64)
            np.add.at(weight_sums, codes, weights[row_indexes])
            count_arrays = encoded.dictionary, np.bincount(codes), weight_sums
            yield column_index, pa.StructArray.from_arrays(
                count_arrays, fields=list(_VALUE_COUNT_TYPE)
            )
