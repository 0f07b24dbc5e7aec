"""Tests for decoding, validating and ingesting workbooks. The corrupt files here are synthetic."""

from collections import Counter
from zipfile import ZIP_BZIP2, ZIP_DEFLATED, ZIP_LZMA, ZIP_STORED

import pytest
from pyspark.sql.functions import lit
from motorledger.sources.dictionaries import ingest_lender_workbooks
from motorledger.sources.layouts import CREDITORS, DEALER_SALES, LESSORS, REGISTRATIONS
from motorledger.sources.xlsx import ROWS_PER_BLOCK, decode_sheets
from tests import plain_workbooks as plain
from tests.builders import (
    build_malformed_workbooks,
    put,
    build_workbook,
    build_workbook_parts,
    zip_parts,
)
from tests.comparing import sort_rows, to_sorted_tuples

ALL_CELL_TYPES_XML = """
<row r="1"><c r="A1" t="inlineStr"><is><t xml:space="preserve"> \t</t></is></c><c r="B1"/></row>
<row r="3">
  <c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="e"><v>#N/A</v></c><c t="b"><v>0</v></c>
  <c t="str"><f>A1</f><v> a_x000D_&amp;_x005F_x0041_ </v></c><c><f>1+1</f><v>2E0</v></c>
  <c r="AA3"><f>B9</f></c>
</row>
<row><c t="inlineStr"><is><r><t>in </t></r><r><rPr/><t>runs\xa0</t></r></is></c></row>
"""
SHARED_STRINGS_XML = (
    "<si><t>año</t><rPh><t>guide</t></rPh></si><si><r><t>a</t></r><r><t>b</t></r></si>"
)


def collect_decoded_blocks(
    spark, contents: list[bytes], sheet_name: str | None
) -> list:
    files_df = spark.createDataFrame(list(enumerate(contents)), "n int, content binary")
    return sorted(
        decode_sheets(files_df, lit(sheet_name)).collect(), key=lambda block: block[:2]
    )


def test_decodes_all_cell_types(spark):
    content = zip_parts(
        build_workbook_parts(
            {"cover": "", "data": ALL_CELL_TYPES_XML}, SHARED_STRINGS_XML
        )
    )
    (block,) = collect_decoded_blocks(spark, [content], "data")
    assert (block.sheet_no, block.header_row) == (2, 3)
    assert block.header == [None, "año", "ab", None, "FALSE", "a\r&_x0041_", "2E0"]
    assert [tuple(row) for row in block.rows] == [(4, ["in runs\xa0"])]
    (cover_block,) = collect_decoded_blocks(spark, [content], None)
    assert (cover_block.sheet_name, cover_block.header, cover_block.data_rows) == (
        "cover",
        [],
        0,
    )


def test_sheet_name_prefix_must_match_exactly_one_sheet(spark):
    workbook_sheets = [
        ["Portada", "MAT. 2022"],
        ["MAT. 2021", "MAT. 2022"],
        ["Portada"],
    ]
    contents = [
        build_workbook({name: [["header"]] for name in sheet_names})
        for sheet_names in workbook_sheets
    ]
    actual = [
        block.sheet_name or block.problem
        for block in collect_decoded_blocks(spark, contents, "MAT.*")
    ]
    assert actual == ["MAT. 2022", "missing_sheet", "missing_sheet"]
    assert collect_decoded_blocks(spark, contents, "MAT. 2022")[1].sheet_no == 2


def test_corrupt_workbooks_return_no_rows(spark):
    rows_xml = "<row><c><v>1</v></c></row>" * (3 * ROWS_PER_BLOCK)
    valid_parts = build_workbook_parts({"data": rows_xml, "other": ""})
    corrupt_files = [
        b"",
        b"\x07lock file",
        zip_parts(valid_parts)[:-30],
        zip_parts({"readme.txt": "not a workbook"}),
        zip_parts(
            {name: xml for name, xml in valid_parts.items() if "sheet1" not in name}
        ),
        zip_parts(build_workbook_parts({"data": rows_xml + "<row>"})),
        zip_parts(
            build_workbook_parts({"data": '<row><c t="s"><v>5</v></c></row>'}, "")
        ),
        zip_parts(
            build_workbook_parts({"data": '<row><c r="AAAAAAAA1"><v>5</v></c></row>'})
        ),
        *build_malformed_workbooks("data"),
    ]
    blocks = collect_decoded_blocks(spark, corrupt_files, "data")
    assert [(block.problem, block.rows) for block in blocks] == [
        ("unreadable", [])
    ] * len(corrupt_files)
    block_sizes = [
        len(block.rows)
        for block in collect_decoded_blocks(spark, [zip_parts(valid_parts)], "data")
    ]
    assert block_sizes == [ROWS_PER_BLOCK, ROWS_PER_BLOCK, ROWS_PER_BLOCK - 1]


@pytest.mark.parametrize("codec", [ZIP_STORED, ZIP_DEFLATED, ZIP_BZIP2, ZIP_LZMA])
def test_single_byte_corruption_never_fails_task_or_alters_rows(spark, codec):
    rows_xml = "<row><c><v>1</v></c></row><row><c><v>2</v></c></row>"
    content = zip_parts(build_workbook_parts({"data": rows_xml}), codec)
    bit_flips = [
        (offset, mask) for offset in range(len(content)) for mask in (0x01, 0xFF)
    ]
    corrupt_files = [
        content[:offset] + bytes([content[offset] ^ mask]) + content[offset + 1 :]
        for offset, mask in bit_flips
    ]
    valid_block, *corrupt_blocks = collect_decoded_blocks(
        spark, [content, *corrupt_files], "data"
    )
    assert valid_block.rows == [(2, ["2"])] and len(corrupt_blocks) == len(bit_flips)
    assert all(
        block.rows == ([] if block.problem else valid_block.rows)
        for block in corrupt_blocks
    )


def test_lender_workbook_ingestion_matches_reference_reader(spark, on_all_inputs):
    def check(input_dir):
        expected, key_counts = [], Counter()
        for file in plain.read_input_rows(input_dir, "lookup_files"):
            sheets = plain.read_tabs(file["content"]) or {}
            for layout in (CREDITORS, LESSORS):
                for row in plain.parse_typed_rows(layout, sheets.get(layout.sheet, [])):
                    key = (file["file_name"], layout.table, row["tax_id"])
                    key_counts[key] += 1
                    expected.append(
                        (
                            *key[:2],
                            *row.values(),
                            None not in key and key_counts[key] == 1,
                        )
                    )
        assert to_sorted_tuples(ingest_lender_workbooks(spark, input_dir)) == sort_rows(
            expected
        )

    on_all_inputs(check)
