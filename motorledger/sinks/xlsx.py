"""Encode XLSX workbooks: Spark renders the rows as XML, and Python tasks only zip them."""

from __future__ import annotations

import io
import re
import sys
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from itertools import chain, groupby, pairwise
from operator import itemgetter
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_add,
    datediff,
    lit,
    replace,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StructField

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EXCEL_EPOCH = date(1899, 12, 30)
_FIRST_SERIAL_DATE = date(1900, 3, 1)
_LARGEST_EXACT_NUMBER = 10**15 - 1
# Characters that XML cannot preserve, and underscores that would be parsed as an _xHHHH_ escape.
_NEEDS_ESCAPE = re.compile(
    rb"[\x00-\x08\x0B-\x1F]|\xEF\xBF[\xBE\xBF]|_(?=x[0-9A-Fa-f]{4})"
)
_ROWS_PER_CHUNK = 500

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Minimal valid stylesheet. Cell style 1 formats a serial number as a date.
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}">'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


def row_xml(row: Column, fields: Sequence[StructField], row_no: Column) -> Column:
    """Render a struct as worksheet row XML, omitting nulls. ``row_no`` is a string column."""
    cells = [
        _cell_xml(
            concat(lit(f'<c r="{_column_letters(col_no)}'), row_no),
            row[field.name],
            field,
        )
        for col_no, field in enumerate(fields, start=1)
    ]
    return concat_ws("", lit('<row r="'), row_no, lit('">'), *cells, lit("</row>"))


def parse_cell_value(text: Column, data_type: DataType) -> Column:
    """Parse cell text written by ``row_xml`` back to its original type."""
    if isinstance(data_type, DateType):
        serial_date = when(~text.contains("-"), text.try_cast("int"))
        return coalesce(date_add(lit(_EXCEL_EPOCH), serial_date), text.try_cast("date"))
    return text.try_cast(data_type)


def _cell_xml(start: Column, value: Column, field: StructField) -> Column:
    """Render a cell, given its opening XML up to and including the cell reference.

    Numbers and dates that Excel cannot represent exactly are written as text.
    """
    text = value.cast("string")
    if isinstance(field.dataType, BooleanType):
        return _value_cell_xml(start, '" t="b">', value.cast("int"))
    if isinstance(field.dataType, DateType):
        date_cell = _value_cell_xml(
            start, '" s="1">', datediff(value, lit(_EXCEL_EPOCH))
        )
        return when(value >= _FIRST_SERIAL_DATE, date_cell).otherwise(
            _inline_string_xml(start, text)
        )
    if isinstance(field.dataType, NumericType):
        is_exact = value.between(-_LARGEST_EXACT_NUMBER, _LARGEST_EXACT_NUMBER)
        return when(is_exact, _value_cell_xml(start, '">', value)).otherwise(
            _inline_string_xml(start, text)
        )
    # Few strings need escaping, and checking for a character is cheaper than replacing it.
    escaped, has_markup = text, lit(False)
    for character in "&<>":
        escaped = replace(escaped, lit(character), lit(escape(character)))
        has_markup |= text.contains(character)
    return _inline_string_xml(start, when(has_markup, escaped).otherwise(text))


def _value_cell_xml(start: Column, tag_suffix: str, value: Column) -> Column:
    return concat(start, lit(f"{tag_suffix}<v>"), value.cast("string"), lit("</v></c>"))


def _inline_string_xml(start: Column, text: Column) -> Column:
    opening_xml = '" t="inlineStr"><is><t xml:space="preserve">'
    return concat(start, lit(opening_xml), text, lit("</t></is></c>"))


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def write_partition(
    batches: Iterator[pa.RecordBatch],
    filesystem: FileSystem,
    folder: str,
    drafts: str,
    headers: Mapping[str, Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Stream sorted rows of (file name, group, sheet number, XML) into workbooks.

    Each workbook is staged in ``drafts`` and moved to ``folder`` once complete. File names are
    deterministic, so task retries are idempotent and leave no partial or duplicate files there.

    Yields:
        The file name, group and size in bytes of each workbook.
    """
    for file_name, group, rows in _group_by_workbook(batches):
        filesystem.create_dir(folder)
        filesystem.create_dir(drafts)
        temp_path = f"{drafts}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, buffer_size=2**20) as stream:
            _write_workbook(stream, headers, rows)
            size = stream.tell()
        filesystem.move(temp_path, f"{folder}/{file_name}")
        yield _manifest_row(file_name, group, size)


def encode_partition(
    batches: Iterator[pa.RecordBatch], headers: Mapping[str, Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Like ``write_partition``, but yield each workbook in ``content`` instead of saving it."""
    for file_name, group, rows in _group_by_workbook(batches):
        stream = io.BytesIO()
        _write_workbook(stream, headers, rows)
        manifest_row = _manifest_row(file_name, group, stream.tell())
        yield manifest_row.append_column("content", pa.array([stream.getvalue()]))


def _group_by_workbook(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str | None, Iterator]]:
    chunks = chain.from_iterable(map(_iter_sheet_chunks, batches))
    for (file_name, group), workbook_chunks in groupby(chunks, itemgetter(0, 1)):
        yield file_name, group, map(itemgetter(2, 3), workbook_chunks)


def _iter_sheet_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, str | None, int, bytes]]:
    """Yield chunks of consecutive rows from one sheet by slicing the contiguous Arrow buffer."""
    *keys, xml_strings = batch.columns
    xml_strings.validate(full=True)
    xml = xml_strings.cast(pa.large_binary())
    run_ends = (pc.run_end_encode(key).run_ends.to_pylist() for key in keys)
    _, offsets, content = xml.buffers()
    for start, end in pairwise(
        sorted(set(chain(range(0, len(xml), _ROWS_PER_CHUNK), *run_ends)))
    ):
        bounds = np.frombuffer(offsets, np.int64, xml.offset + end + 1)[
            xml.offset + start :
        ]
        yield *(key[start].as_py() for key in keys), content[
            bounds[0] : bounds[-1]
        ].to_pybytes()


def _manifest_row(file_name: str, group: str | None, size: int) -> pa.RecordBatch:
    columns = [[file_name], pa.array([group], pa.string()), [size]]
    return pa.record_batch(columns, ["file_name", "group", "bytes"])


def _write_workbook(
    stream: io.IOBase,
    headers: Mapping[str, Sequence[str]],
    rows: Iterable[tuple[int, bytes]],
) -> None:
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for part, xml in _package_parts(list(headers)).items():
            archive.writestr(part, _XML_DECLARATION + xml)
        pending = dict(enumerate(headers.values(), start=1))
        for sheet_no, chunks in groupby(rows, itemgetter(0)):
            _write_sheet(
                archive, sheet_no, pending.pop(sheet_no), map(itemgetter(1), chunks)
            )
        for sheet_no, header in pending.items():
            _write_sheet(archive, sheet_no, header, [])


def _write_sheet(
    archive: zipfile.ZipFile,
    sheet_no: int,
    header: Sequence[str],
    rows: Iterable[bytes],
) -> None:
    header_cells = "".join(
        f'<c r="{_column_letters(col_no)}1" t="inlineStr"><is><t>{escape(title)}</t></is></c>'
        for col_no, title in enumerate(header, start=1)
    )
    opening_xml = f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row r="1">{header_cells}</row>'
    chunks = map(
        _escaped, chain([opening_xml.encode()], rows, [b"</sheetData></worksheet>"])
    )
    # Force ZIP64: a full sheet can exceed the ZIP entry size limit, and its size is not known yet.
    with archive.open(
        f"xl/worksheets/sheet{sheet_no}.xml", "w", force_zip64=True
    ) as entry:
        entry.writelines(chunks)


def _escaped(xml: bytes) -> bytes:
    """Apply OOXML ``_xHHHH_`` escaping, running the regex only at the few candidate bytes."""
    byte_values = np.frombuffer(xml, np.uint8)
    chunks = []
    cursor = 0
    candidate_mask = (byte_values < ord(" ")) | (byte_values == 0xEF)
    candidate_mask[:-1] |= (byte_values[:-1] == ord("_")) & (
        byte_values[1:] == ord("x")
    )
    for offset in np.flatnonzero(candidate_mask).tolist():
        if match := _NEEDS_ESCAPE.match(xml, offset):
            chunks += xml[cursor:offset], b"_x%04X_" % ord(match[0].decode())
            cursor = match.end()
    return b"".join([*chunks, xml[cursor:]])


def _package_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Return the XML of every package part except the worksheets, keyed by archive path."""
    parts = [
        ("worksheet", f"worksheets/sheet{n}.xml")
        for n in range(1, len(sheet_names) + 1)
    ]
    parts.append(("styles", "styles.xml"))
    overrides_xml = "".join(
        f'<Override PartName="/xl/{path}" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{part_type}+xml"/>'
        for part_type, path in [("sheet.main", "workbook.xml"), *parts]
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(sheet_name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, sheet_name in enumerate(sheet_names, start=1)
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{overrides_xml}</Types>',
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _relationships_xml(parts),
        "xl/styles.xml": _STYLES_XML,
    }


def _relationships_xml(parts: Sequence[tuple[str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{path}"/>'
        for n, (part_type, path) in enumerate(parts, start=1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{elements}</Relationships>'
