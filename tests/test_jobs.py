"""Tests for job settings, published outputs and the CLI."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from motorledger import cli
from motorledger.quality.registrations import quarantine_registrations
from motorledger.settings import Settings
from motorledger.sinks.store import Store
from tests.comparing import run_reference_query, to_sorted_tuples


def test_periods_must_be_first_day_of_month():
    with pytest.raises(ValueError, match="first days"):
        Settings(periods=(date(2022, 3, 15),))


def test_each_current_row_is_either_clean_or_quarantined(
    spark, awkward_dir, output_dir
):
    quarantine_registrations(spark, awkward_dir, output_dir)
    store = Store(spark, output_dir)
    stored_ids = [
        row_id
        for name in store
        for (row_id,) in to_sorted_tuples(store.read(name), "src_row")
    ]
    current_ids = run_reference_query("current_registrations", awkward_dir)[
        "src_row"
    ].to_pylist()
    assert sorted(stored_ids) == sorted(current_ids)
    assert sum(store.notes.values()) == len(current_ids)


def test_cli_writes_analysis_and_locate_prints_its_path(
    spark, inputs_of, output_dir, capsys
):
    file_names = ["15.032022.xlsx", "15.042022.xlsx"]
    input_dir = inputs_of(registrations=[{"src_file": name} for name in file_names])
    assert (
        cli.main(["flag_consistency", input_dir, output_dir, "--periods", "2022-04"])
        == 0
    )
    store = Store(spark, output_dir)
    assert to_sorted_tuples(store.read("flag_consistency"), "file_month") == [
        (date(2022, 4, 1),)
    ]
    assert cli.main(["locate", output_dir]) == 0
    assert store.paths("flag_consistency")[0] in capsys.readouterr().out
