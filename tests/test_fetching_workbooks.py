"""Tests that tasks read workbooks incrementally. The workbook padding is synthetic."""

import random
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from motorledger.sources import xlsx as reading
from motorledger.sources.files import with_loader
from tests.builders import build_workbook


@pytest.fixture
def loader(spark, tmp_path):
    files_df = spark.createDataFrame([], "path string")
    return lambda **options: with_loader(files_df, str(tmp_path), **options)[1]


def decode_loaded_rows(load) -> list:
    batch = pa.record_batch({"file": [0], "sheet": ["data"], "content": ["book.xlsx"]})
    blocks = reading._decode_batches([batch], load, verbatim=True, with_rows=True)
    return [block["rows"][0].as_py() for block in blocks]


def test_workbook_is_not_fully_loaded_into_memory(tmp_path, loader):
    (tmp_path / "book.xlsx").write_bytes(build_workbook({"data": [["name"], ["a"]]}))
    with zipfile.ZipFile(tmp_path / "book.xlsx", "a") as archive:
        archive.writestr("xl/media/padding.bin", random.Random(0).randbytes(32 << 20))
    load = loader()
    assert decode_loaded_rows(load) == [[{"sheet_row": 2, "cells": ["a"]}]]
    tracemalloc.start()
    try:
        decode_loaded_rows(load)
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()


def test_missing_workbook_is_not_treated_as_corrupt(loader):
    assert decode_loaded_rows(loader(skip_vanished=True)) == []
    with pytest.raises(FileNotFoundError):
        decode_loaded_rows(loader())
