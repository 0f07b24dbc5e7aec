"""Build small input folders and workbooks. All names and ids in the tests are synthetic."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from motorledger.schemas import SCHEMAS
from motorledger.sources.layouts import SheetLayout

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
COLUMN_LETTERS = [*ascii_uppercase, *(a + b for a in "ABC" for b in ascii_uppercase)]

DEFAULT_VALUES = {
    "registrations": {
        "src_file": "registros 2021.xlsx",
        "reg_year": 2021,
        "reg_month": 3,
        "reg_day": 4,
        "brand": "RENAULT",
        "market_class": "VP",
    },
    "dealer_sales": {"src_file": "sales.xlsx", "sale_year": 2022, "sale_month": 6},
}


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, filling in row numbers, defaults and nulls."""
    full_rows = [
        {"src_row": n, **DEFAULT_VALUES.get(name, {}), **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(full_rows, to_arrow_schema(SCHEMAS[name]))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def zip_parts(parts: dict[str, str], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, compression)
    return buffer.getvalue()


def build_workbook_parts(
    sheets: dict[str, str], shared_strings: str | None = None
) -> dict[str, str]:
    """Build XLSX parts from row XML. Worksheet parts are numbered in reverse tab order."""

    def build_rels_xml(*relationships: tuple[str, str, str]) -> str:
        elements = [
            f'<Relationship Id="{i}" Type="{DOCUMENT_RELS_NS}/{k}" Target="{t}"/>'
            for i, k, t in relationships
        ]
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    parts, sheets_xml, relationships = {}, "", []
    for number, (name, rows_xml) in zip(range(len(sheets), 0, -1), sheets.items()):
        path = f"xl/worksheets/sheet{number}.xml"
        parts[path] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name="{name}" sheetId="{number + 4}" r:id="tab{number}"/>'
        )
        relationships.append((f"tab{number}", "worksheet", f"/{path}"))
    if shared_strings is not None:
        parts["xl/texts.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        relationships.append(("texts", "sharedStrings", "texts.xml"))
    workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    return parts | {
        "xl/workbook.xml": workbook_xml,
        "xl/_rels/workbook.xml.rels": build_rels_xml(*relationships),
        "_rels/.rels": build_rels_xml(("book", "officeDocument", "xl/workbook.xml")),
    }


def build_workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build a workbook from one grid of values per sheet, omitting cells that are None."""

    def build_row_xml(row_number: int, values: list) -> str:
        cells = [
            f'<c r="{letter}{row_number}" t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
            for letter, value in zip(COLUMN_LETTERS, values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    xml_by_sheet = {
        name: "".join(build_row_xml(*x) for x in enumerate(grid, 1))
        for name, grid in sheets.items()
    }
    return zip_parts(build_workbook_parts(xml_by_sheet))


def build_sheet_grid(layout: SheetLayout, rows: list[dict]) -> list[list]:
    """Build a header row and data rows that match the layout."""
    width = max([len(layout.types), *layout.by_position])
    by_header = iter(layout.by_header.items())
    columns = [
        (
            (
                layout.anchors.get(position, f"A?O {position}"),
                layout.by_position[position],
            )
            if position in layout.by_position
            else next(by_header, (f"EXTRA {position}", None))
        )
        for position in range(1, width + 1)
    ]
    return [
        [header for header, _ in columns],
        *([row.get(name) for _, name in columns] for row in rows),
    ]


def get_sheet_name(layout: SheetLayout) -> str:
    return (layout.sheet or "Hoja1").replace("*", " VENTAS")


def build_workbook_for_layout(layout: SheetLayout, rows: list[dict]) -> bytes:
    return build_workbook({get_sheet_name(layout): build_sheet_grid(layout, rows)})


def build_malformed_workbooks(sheet_name: str) -> list[bytes]:
    """Build two synthetic bad workbooks: an out-of-range row number and a corrupt LZMA member."""
    parts = build_workbook_parts({sheet_name: "<row><c><v>1</v></c></row>"})
    corrupt_lzma = bytearray(zip_parts(parts, zipfile.ZIP_LZMA))
    corrupt_lzma[70:90] = b"\xff" * 20
    out_of_range_parts = build_workbook_parts(
        {sheet_name: '<row r="3000000000"><c><v>1</v></c></row>'}
    )
    return [zip_parts(out_of_range_parts), bytes(corrupt_lzma)]


def put(path: Path, content: bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return each file's modification time, so tests can assert that nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
