"""Tests for bulk reading and writing of large workbooks. The malformed XML here is synthetic."""

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import current_date

from motorledger.sinks import xlsx as writing
from motorledger.sinks.workbooks import Sheet, month_stem, render_rows
from motorledger.sources import xlsx as reading
from tests.builders import (
    SPREADSHEET_NS,
    build_workbook,
    build_workbook_parts,
    zip_parts,
)
from tests.comparing import task_sizes
from tests.plain_workbooks import read_tabs

SHARED_STRINGS_XML = (
    "<si><t> año </t></si><si><t/></si><si><t>_x005F_x0041_&amp;lt;</t></si>"
)


def decode_blocks(content: bytes, verbatim: bool = False):
    batch = pa.record_batch({"file": [0], "sheet": ["data"], "content": [content]})
    return reading._decode_batches([batch], bytes, verbatim=verbatim, with_rows=True)


def test_plain_rows_are_not_decoded_cell_by_cell(monkeypatch):
    monkeypatch.setattr(reading, "_cell_text", Mock(side_effect=AssertionError))
    grid = [["n", "gap", "text"], *([str(n), None, f"<é & {n}>"] for n in range(9000))]
    rows = [
        row
        for block in decode_blocks(build_workbook({"data": grid}))
        for row in block["rows"][0]
    ]
    assert [tuple(row.as_py().values()) for row in rows] == list(enumerate(grid, 1))[1:]


@pytest.mark.parametrize("verbatim", [False, True])
def test_bulk_decoding_matches_xml_parser(monkeypatch, verbatim):
    texts = [
        "",
        " ",
        " a\t",
        "é\n",
        "&amp;lt;&quot;",
        "_x000D__xD83D__xDE00_",
        "_xD800_",
        "7",
    ]
    common_cases = [
        "/>",
        ' s="3"></c>',
        ' t="b"><v>1</v></c>',
        ' t="e"><v>#N/A</v></c>',
    ]
    common_cases += [f' s="1" t="s"><v>{n}</v></c>' for n in range(3)]
    common_cases += [f"><v>{text}</v></c>" for text in texts]
    common_cases += [
        f' t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        for text in texts
    ]
    edge_cases = [
        f"><v>{text}</v></c>"
        for text in ("&#65;", "a\rb", "&", "\x01", "]]>", "<!--x-->")
    ]
    edge_cases += [
        ' t="s"><v>9</v></c>',
        ' t="b"><v>true</v></c>',
        "><f>1</f><v>1</v></c>",
        ">",
    ]
    rng = random.Random(0)

    def build_random_row(row_number: int) -> str:
        columns = [column for column in ("A", "B", "D", "AB") if rng.random() < 0.6]
        columns += rng.choices([[], ["A"], ["ZZZ"]], [100, 2, 1])[0]
        suffixes = [
            rng.choice(edge_cases if rng.random() < 0.02 else common_cases)
            for _ in columns
        ]
        cells = "".join(
            f'<c r="{column}{row_number}"{suffix}'
            for column, suffix in zip(columns, suffixes)
        )
        row_attrs = [
            f' r="{row_number}" spans="1:3"',
            "",
            ' r="0"',
            f' r="{row_number}" x14ac:dyDescent="1"',
        ]
        return f"<row{rng.choices(row_attrs, [100, 3, 1, 3])[0]}>{cells}</row>"

    def build_random_workbook() -> bytes:
        parts = build_workbook_parts(
            {"data": "".join(map(build_random_row, range(1, 30, 3)))},
            SHARED_STRINGS_XML,
        )
        namespaces = rng.choice(
            [f'"{SPREADSHEET_NS}"', f'"{SPREADSHEET_NS}" xmlns:x14ac="urn:extension"']
        )
        return zip_parts(
            {
                name: xml.replace(f'"{SPREADSHEET_NS}"', namespaces)
                for name, xml in parts.items()
            }
        )

    def decode_workbooks() -> list:
        return [
            block.to_pylist()
            for content in workbooks
            for block in decode_blocks(content, verbatim)
        ]

    workbooks = [build_random_workbook() for _ in range(200)]
    monkeypatch.setattr(reading, "_PLAIN_BYTES", 600)
    bulk_result = decode_workbooks()
    monkeypatch.setattr(reading, "plain_rows", Mock(return_value=None))
    assert bulk_result == decode_workbooks()
    assert {block["problem"] for (block,) in bulk_result} == {None, "unreadable"}


def test_shared_strings_in_formatted_rows_are_decoded_in_bulk(monkeypatch):
    monkeypatch.setattr(reading, "_cell_text", Mock(side_effect=AssertionError))
    row_template = '<row r="{0}" spans="1:2" ht="15.5"><c r="B{0}" s="2" t="s"><v>{1}</v></c></row>'
    xml = "".join(row_template.format(n + 1, n) for n in range(3))
    (block,) = decode_blocks(
        zip_parts(build_workbook_parts({"data": xml}, SHARED_STRINGS_XML))
    )
    assert block["header"].to_pylist() == [[None, "año"]]
    assert block["rows"].to_pylist() == [
        [{"sheet_row": 3, "cells": [None, "_x0041_&lt;"]}]
    ]


def test_each_full_workbook_gets_its_own_partition(spark):
    num_workbooks = spark.sparkContext.defaultParallelism
    sheet = Sheet("tab", spark.range(100 * num_workbooks), current_date(), ["id"])
    assert task_sizes(render_rows([sheet], month_stem, 100)) == [100] * num_workbooks


def encode_test_workbooks(
    texts: list[str], file_names: list[str], sheet_numbers: list[int]
) -> list[bytes]:
    row_template = (
        '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>{1}</t></is></c></row>'
    )
    xml = [row_template.format(*numbered_text) for numbered_text in enumerate(texts, 2)]
    batch = pa.record_batch(
        {"file": file_names, "group": file_names, "sheet_no": sheet_numbers, "xml": xml}
    )
    workbooks = writing.encode_partition(
        [batch[:3], batch[3:3], batch[3:]], {"data": "n", "b": "n"}
    )
    return [workbook["content"][0].as_py() for workbook in workbooks]


def test_escape_regex_runs_only_on_candidate_bytes(monkeypatch):
    pattern_spy = Mock(wraps=writing._NEEDS_ESCAPE)
    monkeypatch.setattr(writing, "_NEEDS_ESCAPE", pattern_spy)
    texts = ["NO_INFO"] * 600 + ["a\rb", "_x0041_", chr(0xFFFF), "_xyz"]
    (content,) = encode_test_workbooks(texts, ["a.xlsx"] * len(texts), [1] * len(texts))
    assert [cells[0] for _, cells in read_tabs(content)["data"][1:]] == texts
    # Six candidates: the last four texts, plus the line break in each of the two sheets' prologs.
    assert [name for name, *_ in pattern_spy.method_calls] == ["match"] * 6


def test_rows_are_compressed_in_chunks_split_at_sheet_boundaries(monkeypatch):
    escape_spy = Mock(wraps=writing._escaped)
    monkeypatch.setattr(writing, "_escaped", escape_spy)
    file_names = ["a.xlsx"] * 700 + ["b.xlsx"] * 100
    sheet_numbers = [1] * 600 + [2] * 200
    workbooks = map(
        read_tabs, encode_test_workbooks(["x"] * 800, file_names, sheet_numbers)
    )
    assert [
        [len(rows) - 1 for rows in workbook.values()] for workbook in workbooks
    ] == [[600, 100], [0, 100]]
    assert escape_spy.call_count < 20


def test_written_workbooks_round_trip_through_bulk_decoder(monkeypatch):
    monkeypatch.setattr(reading, "_cell_text", Mock(side_effect=AssertionError))
    texts = ["CAJA", "a\r\nb", "_x0041_", "\x01", "Ñ"]
    (block,) = decode_blocks(
        *encode_test_workbooks(texts, ["a.xlsx"] * len(texts), [1] * len(texts))
    )
    assert [row["cells"][0] for row in block["rows"][0].as_py()] == texts


def test_large_sheet_is_streamed_with_bounded_memory():
    content = build_workbook({"data": [[f"{n:01000d}"] for n in range(30_001)]})
    baseline_bytes = pa.total_allocated_bytes()
    row_count = 0
    peak_bytes = 0
    for block in decode_blocks(content):
        row_count += len(block["rows"][0])
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
    assert row_count == 30_000 and peak_bytes < 8 << 20
