"""Tests for paths that require a Hadoop file system, and for text files split across tasks."""

import csv
import io
import os
import random
import re
import uuid

import pytest
from pyspark.sql.functions import col, expr, inline
from motorledger.sinks.store import Store
from motorledger.sinks.workbooks import (
    Sheet,
    name_stem,
    read_workbooks,
    write_workbooks,
)
from motorledger.sources.calendars import ingest_calendars
from motorledger.sources.delimited import (
    decode_delimited,
    parse_fields,
    read_chunks,
    split_records,
)
from motorledger.sources.files import list_files, with_content
from motorledger.sources.layouts import DEALER_SALES
from tests.builders import put
from tests.comparing import to_sorted_tuples
from tests.plain_workbooks import read_tabs

PATH_NAMES = [
    "plain",
    "_under",
    ".dot",
    "a+b 100% ñ",
    "[1] {a,b}*",
    "_in/.a/folder",
    "x._COPYING_",
]


@pytest.fixture
def remote(tmp_path, configured) -> str:
    """Return a URI for tmp_path under viewfs, a scheme that Arrow does not support."""
    host = uuid.uuid4().hex
    configured({f"fs.viewfs.mounttable.{host}.link./share": tmp_path.as_uri()})
    return f"viewfs://{host}/share"


def test_lists_and_reads_files_of_any_name_and_size(spark, tmp_path, remote):
    contents = {name: name.encode() + b"\xff\0" for name in PATH_NAMES} | {
        "empty": b"",
        "_empty": b"",
    }
    for name, content in contents.items():
        put(tmp_path / "in box" / name, content)
    for input_dir in (f"{remote}/in box", str(tmp_path / "in box")):
        files_df = with_content(list_files(spark, input_dir), input_dir)
        expected = sorted(
            (name, len(content), content) for name, content in contents.items()
        )
        assert to_sorted_tuples(files_df, "path", "size", "content") == expected


def test_publishes_workbooks_to_remote_store(spark, tmp_path, remote):
    store = Store(spark, f"{remote}/out", keep=1)
    for row_count in (9, 4):
        df = spark.range(row_count).withColumn("dealer", expr("string(id % 2)"))
        sheet = Sheet("tab", df, col("dealer"), ["id"], hidden=["dealer"])
        with store.release() as release:
            manifest_df = write_workbooks(
                release, "books", [sheet], name_stem, max_rows=3
            )
    files = [
        f
        for f in sorted((tmp_path / "out/current/books").iterdir())
        if f.suffix != ".crc"
    ]
    assert to_sorted_tuples(manifest_df, "file_name", "bytes") == [
        (f.name, f.stat().st_size) for f in files
    ]
    assert read_tabs(files[1].read_bytes()) == {
        "tab": [(1, ["id"]), (2, ["1"]), (3, ["3"])]
    }
    restored_df = read_workbooks(store, "books", [sheet]).select(sheet.value("id"))
    assert to_sorted_tuples(restored_df) == [(0,), (1,), (2,), (3,)]
    assert not os.listdir(tmp_path / "out/books")


def test_parallel_read_preserves_record_numbers(spark, tmp_path, configured):
    configured({"spark.sql.files.maxPartitionBytes": "20000"})
    rng, buffer = random.Random(1), io.StringIO()
    notes = ["plain", 'say "hi"', "a;b", "two\r\nlines", '"\n"', "\n" * 5, "ñ"]
    rows = [
        [str(record_no), rng.choice(notes), rng.choice(notes)]
        for record_no in range(1, 6001)
    ]
    rows[2000][1] = 'over "several"; splits\n' * 3000
    csv.writer(buffer, delimiter=";").writerows(rows)
    put(tmp_path / "_days.csv", buffer.getvalue().encode("utf-8-sig"))

    chunks_df = read_chunks(
        list_files(spark, str(tmp_path)).select("path"), str(tmp_path), 500
    )
    assert chunks_df.select(col("piece")[0]).distinct().count() > 10
    records_df = split_records(chunks_df).dropna(subset="record")
    assert to_sorted_tuples(
        records_df.select("record_no", parse_fields("record"))
    ) == list(enumerate(rows, 1))


@pytest.mark.parametrize("lines_per_piece", [1, 3])
def test_unbalanced_quotes_parse_consistently_across_chunk_boundaries(
    spark, tmp_path, lines_per_piece
):
    rng, expected = random.Random(lines_per_piece), []
    field_pattern = r'(?:"(?:[^"]|"")*+"(?=[;\r\n]|\Z)|[^;\r\n]*+)'
    for file_no in range(60):
        # Fuzz input drawn only from the characters that affect parsing.
        text = "h;" + "".join(rng.choices('"";;\n\n\ra', k=60)) + "\n"
        put(tmp_path / str(file_no), text.encode())
        records = re.findall(
            rf"({field_pattern}(?:;{field_pattern})*+)(?:\r\n?|\n)", text
        )
        expected += [(str(file_no), *record) for record in enumerate(records, start=1)]
    chunks_df = read_chunks(
        list_files(spark, str(tmp_path)), str(tmp_path), lines_per_piece
    )
    actual_df = split_records(chunks_df).dropna(subset="record")
    assert to_sorted_tuples(actual_df, "file.path", "record_no", "record") == sorted(
        expected
    )


def test_parallel_read_handles_cr_line_endings(spark, tmp_path, remote, configured):
    configured({"spark.sql.files.maxPartitionBytes": "5000"})
    rng, buffer = random.Random(2), io.StringIO()
    notes = ["plain", "ñ;", "two\rlines", "two\r\nlines", '"\r"']
    rows = [[str(record_no), rng.choice(notes)] for record_no in range(1, 5001)]
    csv.writer(buffer, delimiter=";", lineterminator="\r").writerows(rows)
    put(tmp_path / "days.csv", buffer.getvalue().encode("utf-8-sig"))

    chunks_df = read_chunks(list_files(spark, remote).select("path"), remote, 50)
    assert chunks_df.select(col("piece")[0]).distinct().count() > 10
    records_df = split_records(chunks_df).dropna(subset="record")
    assert to_sorted_tuples(
        records_df.select("record_no", parse_fields("record"))
    ) == list(enumerate(rows, 1))


def test_mixed_line_endings_parse_consistently_across_chunk_boundaries(spark, tmp_path):
    rng, expected = random.Random(4), []
    field_pattern = r'(?:"(?:[^"]|"")*+"(?=[;\r\n]|\Z)|[^;\r\n]*+)'
    for file_no in range(60):
        # Fuzz input in which either CR or LF may be the more frequent line ending.
        text = "h;" + "".join(rng.choices([*'"";\n\ra', "\r\n"], k=60))
        put(tmp_path / str(file_no), text.encode(rng.choice(["utf-8", "utf-8-sig"])))
        records = re.findall(
            rf"(?!\Z)({field_pattern}(?:;{field_pattern})*+)(?:\r\n?|\n|\Z)", text
        )
        expected += [(str(file_no), *record) for record in enumerate(records, start=1)]
    chunks_df = read_chunks(
        list_files(spark, str(tmp_path)), str(tmp_path), lines_per_piece=1
    )
    assert {content[-1:] for (content,) in to_sorted_tuples(chunks_df, "content")} >= {
        b"\n",
        b"\r",
    }
    actual_df = split_records(chunks_df).dropna(subset="record")
    assert to_sorted_tuples(actual_df, "file.path", "record_no", "record") == sorted(
        expected
    )


def test_every_text_file_yields_a_block_and_invalid_utf8_is_rejected(
    spark, tmp_path, remote
):
    contents = {
        "empty": b"",
        "late": b"\n\n,\nA,B,\n\n1,2\n",
        "latin": b"A\n1\n2\n\xf1\n",
    }
    for name, content in contents.items():
        put(tmp_path / name, content)
    blocks_df = decode_delimited(
        read_chunks(list_files(spark, remote).select("path"), remote, 2)
    )
    assert set(to_sorted_tuples(blocks_df, "path", "problem")) == {
        ("empty", None),
        ("late", None),
        ("latin", "unreadable"),
    }
    rows_df = blocks_df.where("path = 'late'").select("header", inline("rows"))
    assert to_sorted_tuples(rows_df) == [(["A", "B"], 6, ["1", "2"])]


def test_ingests_calendar_directory(spark, tmp_path, output_dir, new_scratch_tables):
    put(tmp_path / "in/a/days.csv", b'DIA;MES;ANO;HABIL;NOTA\n1;1;2023;0;"New\nYear"')
    put(tmp_path / "in/b/days.csv", b"ANO,MES,DIA,NOTA,HABIL\r2023,1,2,,1\r")
    calendar_df = ingest_calendars(spark, str(tmp_path / "in"), output_dir)
    assert to_sorted_tuples(calendar_df, "is_working_day", "day_note") == [
        (0, "New\nYear"),
        (1, None),
    ]
    assert not new_scratch_tables()
