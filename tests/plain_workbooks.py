"""A slow, simple reference workbook reader that shares no decoding logic with the library."""

from __future__ import annotations

import fnmatch
import io
import re
import zipfile
from fractions import Fraction
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

from motorledger.sources.layouts import DEALER_SALES, REGISTRATIONS, SheetLayout
from tests.builders import COLUMN_LETTERS

SheetRows = list[tuple[int, list[str | None]]]


def read_input_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


@cache
def read_tabs(content: bytes) -> dict[str, SheetRows] | None:
    """The non-blank rows of every tab, or None for what is not a workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(element, tag: str) -> str:
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    def decode_cell(cell) -> str | None:
        cell_type = cell.getAttribute("t")
        value = extract_text(cell, "v")
        text_by_type = {
            "e": "",
            "b": str(value == "1").upper(),
            "inlineStr": extract_text(cell, "t"),
        }
        text = (
            extract_text(shared_strings[int(value)], "t")
            if cell_type == "s"
            else text_by_type.get(cell_type, value)
        )
        text = re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)
        return text.strip(" \t") or None

    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        find_elements("xl/sharedStrings.xml", "si") if has_shared_strings else []
    )
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        x.getAttribute("Id"): x.getAttribute("Target").removeprefix("/xl/")
        for x in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = []
        for row in find_elements("xl/" + targets[sheet.getAttribute("r:id")], "row"):
            text_by_ref = {
                c.getAttribute("r"): decode_cell(c)
                for c in row.getElementsByTagName("c")
            }
            cells = [
                text_by_ref.get(letter + row.getAttribute("r"))
                for letter in COLUMN_LETTERS
            ]
            while cells and cells[-1] is None:
                cells.pop()
            if cells:
                rows.append((int(row.getAttribute("r")), cells))
    return sheets


def get_layout(file: dict) -> SheetLayout:
    return DEALER_SALES if file["feed"] == "dealer_sales" else REGISTRATIONS


def find_matching_sheet(
    sheets: dict[str, SheetRows], pattern: str | None
) -> str | None:
    matches = fnmatch.filter(sheets, pattern) if pattern else list(sheets)[:1]
    return matches[0] if len(matches) == 1 else None


def find_data_sheet(file: dict) -> tuple[str, SheetRows] | None:
    sheets = read_tabs(file["content"]) or {}
    is_yearly = get_layout(file) is REGISTRATIONS and file["file_name"].startswith(
        "registros"
    )
    name = find_matching_sheet(sheets, None if is_yearly else get_layout(file).sheet)
    return (name, sheets[name]) if name in sheets else None


def validate_inbox_file(file: dict) -> tuple:
    """Return the status, column count, data row count and missing headers of an inbox file."""
    if read_tabs(file["content"]) is None:
        return "unreadable", None, None, None
    if (sheet := find_data_sheet(file)) is None:
        return "missing_sheet", None, None, None
    layout, rows = get_layout(file), sheet[1]
    header = rows[0][1] if rows else []
    missing = {title for title in layout.by_header if title not in header}
    missing |= {
        title
        for position, title in layout.anchors.items()
        if header[position - 1 : position] != [title]
    }
    return (
        "bad_header" if missing else "ok",
        len(header),
        len(rows[1:]),
        sorted(missing),
    )


def whole(text: str | None, bits: int) -> int | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII):
        return None
    value = Fraction(text)
    is_valid = value.denominator == 1 and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    return int(value) if is_valid else None


def parse_typed_rows(layout: SheetLayout, rows: SheetRows) -> list[dict]:
    column_indices = {
        name: position - 1 for position, name in layout.by_position.items()
    }
    column_indices |= {
        name: rows[0][1].index(title) for title, name in layout.by_header.items()
    }

    def parse_value(cells: list, name: str) -> object:
        text = dict(enumerate(cells)).get(column_indices[name])
        bits = {"int": 32, "bigint": 64}.get(layout.types[name].simpleString())
        return whole(text, bits) if bits else text

    return [
        {"sheet_row": n} | {c: parse_value(cells, c) for c in layout.types}
        for n, cells in rows[1:]
    ]


def parse_accepted_files(files: list[dict]) -> list[dict]:
    """Return the typed data rows of all files that pass validation."""
    return [
        {"file_id": file["file_id"]} | row
        for file in files
        if validate_inbox_file(file)[0] == "ok"
        for row in parse_typed_rows(get_layout(file), find_data_sheet(file)[1])
    ]
