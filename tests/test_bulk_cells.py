"""Tests for bulk cell decoding and counting. The edge-case and malformed XML is synthetic."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import inline, lit

from motorledger.sources import tallies
from motorledger.sources import xlsx as reading
from tests.builders import build_workbook, build_workbook_parts, zip_parts
from tests.test_large_workbooks import SHARED_STRINGS_XML, decode_blocks

COMPLEX_CELL_CASES = {
    ' t="n"><f>8/2</f><v>4</v></c>': "4",
    ' t="str"><f>T("a&amp;b")</f><v>a&amp;b</v></c>': "a&b",
    '><f t="shared" ref="A1:A9" si="0">B1&gt;1</f><v>7</v></c>': "7",
    ' t="b"><f t="shared" si="0"/><v>1</v></c>': "TRUE",
    ' t="e"><f>1/0</f><v>#DIV/0!</v></c>': None,
    ' t="str"><f>T("")</f><v></v></c>': None,
    "><f>B1</f></c>": None,
    ' t="inlineStr"><is><r><t>Ñ_x00</t></r><r><t xml:space="preserve">41_</t></r></is></c>': "ÑA",
}


def build_workbook_from_cells(cells: list[str]) -> bytes:
    row_template = '<row r="{0}"><c r="A{0}"{1}<c r="B{0}"><v>0</v></c></row>'
    xml = "".join(
        row_template.format(*numbered_cell)
        for numbered_cell in enumerate(["/>", *cells], 1)
    )
    return zip_parts(build_workbook_parts({"data": xml}, SHARED_STRINGS_XML))


def read_first_column(content: bytes) -> list:
    return [
        row["cells"][0]
        for block in decode_blocks(content)
        for row in block["rows"][0].as_py()
    ]


def test_formulas_and_rich_text_are_decoded_in_bulk(monkeypatch):
    monkeypatch.setattr(reading, "_cell_text", Mock(side_effect=AssertionError))
    assert read_first_column(
        build_workbook_from_cells(list(COMPLEX_CELL_CASES))
    ) == list(COMPLEX_CELL_CASES.values())


def test_bulk_decoding_resumes_after_xml_parser_fallback(monkeypatch):
    cell_text_spy = Mock(wraps=reading._cell_text)
    monkeypatch.setattr(reading, "_cell_text", cell_text_spy)
    monkeypatch.setattr(reading, "_PLAIN_BYTES", 600)
    cells = ["><v>&#65;</v></c>", *["><v>1</v></c>"] * 500]
    assert read_first_column(build_workbook_from_cells(cells)) == ["A", *["1"] * 500]
    assert cell_text_spy.call_count < 50


@pytest.mark.parametrize("verbatim", [False, True])
def test_mixed_bulk_and_fallback_decoding_matches_xml_parser(monkeypatch, verbatim):
    edge_case_values = [
        "&#65;",
        "<![CDATA[</row>]]>",
        "a<!--</row>-->b",
        "sheetData",
        "&",
        "<v>",
    ]
    cells = [*COMPLEX_CELL_CASES] * 8 + [
        f"><v>{text}</v></c>" for text in edge_case_values
    ]
    workbooks = [
        build_workbook_from_cells(random.Random(seed).choices(cells, k=20))
        for seed in range(100)
    ]

    def decode_all() -> list:
        return [
            block.to_pylist()
            for content in workbooks
            for block in decode_blocks(content, verbatim)
        ]

    monkeypatch.setattr(reading, "_PLAIN_BYTES", 400)
    mixed_results = decode_all()
    monkeypatch.setattr(reading, "_is_plain_head", Mock(return_value=False))
    assert mixed_results == decode_all()
    assert {block["problem"] for (block,) in mixed_results} == {None, "unreadable"}


def test_repeated_values_are_pre_aggregated_before_reaching_spark(spark, monkeypatch):
    monkeypatch.setattr(tallies, "_COUNTED_BYTES", 30_000)
    grid = [
        ["brand", "units"],
        *[[" a", "3"], ["a", None, "x"], ["", "2"], ["a"]] * 1100,
    ]
    workbooks = [
        (1, build_workbook({"data": grid})),
        (2, build_workbook({"data": grid[:1]})),
        (3, b"damaged"),
    ]
    files_df = spark.createDataFrame(workbooks, "id int, content binary")
    counts_df = tallies.count_sheet_values(files_df, lit("data"), lit(1))
    partial_counts = counts_df.select("place", "title", inline("texts")).collect()
    cell_counts, weights = Counter(), Counter()
    for row in partial_counts:
        cell_counts[row[:3]] += row.cells
        weights[row[:3]] += row.weight
    assert {key: (cell_counts[key], weights[key]) for key in cell_counts} == {
        (0, "brand", " a"): (1100, 3300),
        (0, "brand", "a"): (2200, 2200),
        (1, "units", "3"): (1100, 3300),
        (1, "units", "2"): (1100, 2200),
        (2, None, "x"): (1100, 1100),
    }
    assert len(cell_counts) < len(partial_counts) <= 25
