"""Decode XLSX sheets on the executors.

Python only extracts the cell text from a sheet. Headers, columns and types are handled by Spark
expressions in ``motorledger.sources.layouts``.
"""

from __future__ import annotations

import io
import pickle
import posixpath
import re
import sys
import tempfile
import zipfile
from collections.abc import Generator, Iterable, Iterator
from functools import cache, partial, reduce
from itertools import chain, islice
from typing import BinaryIO
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from motorledger.sources.files import ContentLoader
from motorledger.sources.plain_rows import plain_rows, unescape

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
ROWS_PER_BLOCK = 1000
# Sheet size limits of the XLSX format.
MAX_ROWS, MAX_COLUMNS = 2**20, 2**14

# Read sizes for the plain-row fast path and the XML parser, and how many bytes of decoded rows a
# task buffers in memory before spilling to disk.
_PLAIN_BYTES = 2**20
_PARSED_BYTES = 2**14
_HELD_BYTES = 2**23

_CELLS_TYPE = pa.list_(pa.string())
_ROW_TYPE = pa.struct({"sheet_row": pa.int32(), "cells": _CELLS_TYPE})
_BLOCK_SCHEMA = pa.schema(
    {
        "block_no": pa.int32(),
        "problem": pa.string(),
        "sheet_name": pa.string(),
        "sheet_no": pa.int32(),
        "header_row": pa.int32(),
        "header": _CELLS_TYPE,
        "data_rows": pa.int64(),
        "rows": pa.list_(_ROW_TYPE),
    }
)


def decode_sheets(
    files_df: DataFrame,
    sheet: Column,
    verbatim: bool = False,
    with_rows: bool = True,
    load: ContentLoader = bytes,
) -> DataFrame:
    """Decode one sheet of each workbook into blocks of at most ``ROWS_PER_BLOCK`` data rows.

    Blank rows are skipped, and the first remaining row is the header. The header is repeated in
    every block to avoid a join. Every file produces a block 0, even if only to report its
    ``problem``: a corrupt workbook returns no rows at all and never fails the task.

    Args:
        files_df: Workbooks in a binary ``content`` column. Other columns are passed through.
        sheet: The sheet name, or null for the first sheet. Sheet names cannot contain ``*``, so a
            trailing ``*`` is a prefix wildcard, which must match exactly one sheet.
        verbatim: Preserve blank rows, empty strings, and leading and trailing spaces and tabs.
        with_rows: If false, the data rows are read and counted, but not returned.
        load: Loads the workbook from a ``content`` value, which can therefore also be a path.
    """
    passthrough = struct(
        *[name for name in files_df.columns if name != "content"]
    ).alias("file")
    input_df = files_df.select(
        passthrough, sheet.cast("string").alias("sheet"), "content"
    )
    schema = StructType([input_df.schema["file"], *from_arrow_schema(_BLOCK_SCHEMA)])
    decode = partial(_decode_batches, load=load, verbatim=verbatim, with_rows=with_rows)
    return input_df.mapInArrow(decode, schema).select("file.*", *_BLOCK_SCHEMA.names)


def decode_verbatim_blocks(
    files: pa.RecordBatch, load: ContentLoader
) -> Iterator[pa.RecordBatch]:
    """Decode a batch of ``file``, ``sheet`` and ``content`` verbatim, within the calling task."""
    return _decode_batches([files], load, verbatim=True, with_rows=True)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], load: ContentLoader, **options: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, (sheet, content) in enumerate(zip(batch["sheet"], batch["content"])):
            if (data := load(content.as_py() or b"")) is None:
                continue
            passthrough = batch["file"].take([index])
            with io.BytesIO(data) if isinstance(data, bytes) else data as file:
                for block in _iter_sheet_blocks(file, sheet.as_py(), **options):
                    yield block.add_column(0, "file", passthrough)


def _iter_sheet_blocks(
    file: BinaryIO, sheet_pattern: str | None, verbatim: bool, with_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a sheet's blocks only once it has been fully read. Large sheets spill to disk."""
    metadata, chunk_count = {}, 0

    def read_chunks() -> Iterator[pa.Array]:
        try:
            metadata.update((yield from _read_sheet(file, sheet_pattern, verbatim)))
        except Exception:
            # The bytes are already fetched, so any error from any codec means the file is corrupt.
            metadata["problem"] = UNREADABLE

    with tempfile.SpooledTemporaryFile(_HELD_BYTES) as spool:
        for rows in read_chunks():
            if with_rows and len(rows):
                pickle.dump(rows, spool)
                chunk_count += 1
        spool.seek(0)
        row_blocks = [pa.array([], _ROW_TYPE)]
        if chunk_count and "problem" not in metadata:
            row_blocks = _rechunk_rows(pickle.load(spool) for _ in range(chunk_count))
        metadata_columns = pa.RecordBatch.from_pylist(
            [metadata], _BLOCK_SCHEMA
        ).columns[1:-1]
        for block_no, rows in enumerate(row_blocks):
            rows_column = pa.ListArray.from_arrays([0, len(rows)], rows)
            yield pa.record_batch(
                [[block_no], *metadata_columns, rows_column], schema=_BLOCK_SCHEMA
            )


def _rechunk_rows(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
    buffer = pa.array([], _ROW_TYPE)
    for rows in chunks:
        buffer = pa.concat_arrays([buffer, rows])
        while len(buffer) > ROWS_PER_BLOCK:
            yield buffer[:ROWS_PER_BLOCK]
            buffer = buffer[ROWS_PER_BLOCK:]
    yield buffer


def _read_sheet(
    file: BinaryIO, sheet_pattern: str | None, verbatim: bool
) -> Generator[pa.Array, None, dict]:
    """Yield the data rows of one sheet in chunks, and return the sheet's metadata."""
    with zipfile.ZipFile(file) as archive:
        workbook = dict(_read_relationships(archive, "").values())["officeDocument"]
        relationships = _read_relationships(archive, workbook)
        sheets = {}
        for sheet in ElementTree.fromstring(archive.read(workbook)).iterfind(
            "{*}sheets/{*}sheet"
        ):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            sheets[attributes["name"]] = archive.getinfo(
                relationships[attributes["id"]][1]
            )
        if (name := _resolve_sheet_name(list(sheets), sheet_pattern)) not in sheets:
            return {"problem": MISSING_SHEET}

        strings = []
        if part := dict(relationships.values()).get("sharedStrings"):
            items = _children(_pieces(archive.open(part)), "{*}sst")
            strings = [_parse_rich_text(item) for item in items]
        header_row, header, data_rows = None, [], 0
        for rows in filter(
            len, _iter_row_chunks(archive.open(sheets[name]), strings, verbatim)
        ):
            if header_row is None:
                (header_row, header), rows = rows[0].as_py().values(), rows[1:]
            data_rows += len(rows)
            yield rows
    metadata = {
        "sheet_name": name,
        "sheet_no": list(sheets).index(name) + 1,
        "data_rows": data_rows,
    }
    return {**metadata, "header_row": header_row, "header": header}


def _iter_row_chunks(
    stream: io.IOBase, strings: list[str], verbatim: bool
) -> Iterator[pa.Array]:
    """Yield all rows of a sheet, decoding plain rows in bulk and falling back to the XML parser."""
    head, start_tag, buffer = stream.read(_PLAIN_BYTES).partition(b"<sheetData>")
    last_row = 0
    shared_strings = pa.array(strings, pa.large_string())
    is_plain = _is_plain_head(head)
    has_extension = is_plain and _is_plain_head(head, b'<row x14ac:dyDescent=""/>')
    while is_plain and (xml := b"".join(buffer.rpartition(b"</row>")[:2])):
        decoded = plain_rows(xml, shared_strings, verbatim, has_extension)
        if not (
            decoded := decoded
            or _parse_xml_rows(head, xml, strings, verbatim, last_row)
        ):
            break
        row_numbers, cells = decoded
        widths = cells.value_lengths().to_numpy()
        if (
            row_numbers.min() < 1
            or row_numbers.max() > MAX_ROWS
            or widths.max() > MAX_COLUMNS
        ):
            raise ValueError("a row lies outside a sheet")
        rows = pa.StructArray.from_arrays(
            [row_numbers.astype("int32"), cells], fields=list(_ROW_TYPE)
        )
        yield rows if verbatim or widths.all() else rows.filter(widths > 0)
        last_row = int(row_numbers[-1])
        buffer = buffer[len(xml) :] + stream.read(_PLAIN_BYTES)
    remaining_xml = chain(
        _pieces(io.BytesIO(head + start_tag + buffer)), _pieces(stream)
    )
    parsed_rows = _rows(
        _children(remaining_xml, "*/{*}sheetData"), strings, verbatim, last_row
    )
    filtered_rows = (row for row in parsed_rows if verbatim or row[1])
    while block := list(islice(filtered_rows, ROWS_PER_BLOCK)):
        yield pa.array(block, _ROW_TYPE)


def _parse_xml_rows(
    head: bytes, xml: bytes, strings: list[str], verbatim: bool, number: int
) -> tuple[np.ndarray, pa.Array] | None:
    """Parse rows like ``plain_rows``, from any XML chunk that is well formed without later rows."""
    if b"sheetData" in xml:
        return None
    standalone_xml = _pieces(
        io.BytesIO(head + b"<sheetData>" + xml + b"</sheetData></worksheet>")
    )
    try:
        parsed_rows = list(
            _rows(
                _children(standalone_xml, "*/{*}sheetData"), strings, verbatim, number
            )
        )
    except ElementTree.ParseError:
        return None
    row_numbers, cells = pa.array(parsed_rows, _ROW_TYPE).flatten()
    return row_numbers.to_numpy(), cells


def _is_plain_head(head: bytes, row: bytes = b"<row/>") -> bool:
    """Check that ``head`` is UTF-8, has no DOCTYPE and directly precedes the sheet's rows."""
    if re.search(rb"""(?i)<!|encoding(?!=["']utf-8["'])""", head):
        return False
    try:
        sheet = ElementTree.fromstring(
            head + b"<sheetData>" + row + b"</sheetData></worksheet>"
        )
    except ElementTree.ParseError:
        return False
    return sheet.find("{*}sheetData") is sheet[-1] and sheet[-1].tag.startswith("{")


def _resolve_sheet_name(names: list[str], pattern: str | None) -> str | None:
    if pattern is not None and not pattern.endswith("*"):
        return pattern
    matches = (
        names[:1]
        if pattern is None
        else [name for name in names if name.startswith(pattern[:-1])]
    )
    return matches[0] if len(matches) == 1 else None


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each of a part's relationships, keyed by ID."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _pieces(stream: io.IOBase) -> Iterator[bytes]:
    return iter(partial(stream.read, _PARSED_BYTES), b"")


def _children(chunks: Iterable[bytes], path: str) -> Iterator[ElementTree.Element]:
    """Stream the children of one element, dropping each from memory once it is complete."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    for chunk in chunks:
        parser.feed(chunk)
        if (parent := document.find(path)) is not None:
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from [] if parent is None else parent


def _rows(
    elements: Iterator[ElementTree.Element],
    strings: list[str],
    verbatim: bool,
    number: int,
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and cell values of each row, continuing after row ``number``."""
    column_number = cache(_column_number)
    for row in elements:
        number = int(row.get("r", number + 1))
        cells = {}
        column = 0
        for cell in row:
            address = cell.get("r")
            column = (
                column_number(address.rstrip("0123456789")) if address else column + 1
            )
            text = _cell_text(cell, strings)
            if text is not None and not verbatim:
                text = text.strip(" \t") or None
            if text is not None:
                cells[column] = text
        if not 0 < number <= MAX_ROWS or max(cells, default=0) > MAX_COLUMNS:
            raise ValueError(f"row {number} lies outside a sheet")
        yield number, list(map(cells.get, range(1, max(cells, default=0) + 1)))


def _cell_text(cell: ElementTree.Element, strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    for child in cell:
        if child.tag.endswith("}is"):
            return _parse_rich_text(child)
        if child.tag.endswith("}v") and child.text and cell_type != "e":
            if cell_type == "s":
                return strings[int(child.text)]
            if cell_type == "b":
                return "TRUE" if child.text in ("1", "true") else "FALSE"
            return unescape(child.text)
    return None


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or multi-run string item, excluding phonetic guides."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return unescape(item[0].text or "")
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return unescape("".join(run.text or "" for run in runs))


def _column_number(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"not a column: {letters}")
    return reduce(
        lambda number, letter: number * 26 + ord(letter) - ord("A") + 1, letters, 0
    )
