"""Tests that rows are written to the correct workbook and position with a single shuffle."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit
from motorledger.operators import ordering
from motorledger.sinks.workbooks import Sheet, write_workbooks
from tests.plain_workbooks import read_tabs


def get_exported_sheet_rows(store, sheets: list[Sheet], max_rows: int) -> dict:
    with store.release() as release:
        write_workbooks(release, "books", sheets, max_rows=max_rows)
    files = Path(store.paths("books")[0].removeprefix("file:")).iterdir()
    rows_by_sheet = {
        (f.name, sheet_name): rows
        for f in files
        for sheet_name, rows in read_tabs(f.read_bytes()).items()
    }
    return {
        sheet_key: rows[1:] for sheet_key, rows in rows_by_sheet.items() if rows[1:]
    }


@pytest.mark.parametrize(("max_rows", "sorts"), [(50, []), (7, [["_group", "id"]])])
def test_workbook_assignment_does_not_sort_value_columns(
    spark, store, monkeypatch, max_rows, sorts
):
    number_slices_spy = Mock(wraps=ordering.number_slices)
    monkeypatch.setattr(ordering, "number_slices", number_slices_spy)
    df = spark.range(50).withColumn("note", lit("wide"))
    rows_by_sheet = get_exported_sheet_rows(
        store, [Sheet("tab", df, lit("a"), ["id"])], max_rows
    )
    assert sum(map(len, rows_by_sheet.values())) == 50
    assert [
        call.args[0].drop("_slice").columns for call in number_slices_spy.call_args_list
    ] == sorts


@pytest.mark.parametrize("max_rows", [1, 5])
def test_pages_are_full_and_ordered_with_null_and_duplicate_keys(
    spark, store, max_rows
):
    keys = [(a, b) for a in (1, 2, 3, None) for b in ("x", "y", None)]
    keys_by_sheet = {"once": keys, "thrice": [k for k in keys for _ in range(3)]}
    sheets = []
    expected = {}
    for sheet_name, sorted_keys in keys_by_sheet.items():
        keys_by_group = {"a": sorted_keys, None: sorted_keys[2:], "b": sorted_keys[:1]}
        rows = [
            (group, *key, "v")
            for group, group_keys in keys_by_group.items()
            for key in group_keys
        ]
        random.Random(0).shuffle(rows)
        df = spark.createDataFrame(rows, "g string, a int, b string, value string")
        sheets.append(Sheet(sheet_name, df, col("g"), ["a", "b"], hidden=["g", "a"]))
        for group, group_keys in keys_by_group.items():
            for index, (_, b) in enumerate(group_keys):
                file_name = f"{group or 'undated'}_{index // max_rows + 1:06d}.xlsx"
                expected.setdefault((file_name, sheet_name), []).append(
                    (index % max_rows + 2, [b, "v"])
                )
    assert get_exported_sheet_rows(store, sheets, max_rows) == expected
