"""Tests that streams process records exactly once when restarted after each new input file."""

import os
from datetime import date
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from motorledger import cli
from motorledger.sinks.folder import HadoopFolder
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs
from motorledger.sources.layouts import DEALER_SALES
from motorledger.streaming import counts, inbox, matching, sightings
from motorledger.streaming.launch import STREAM_NAMES, start_stream
from motorledger.streaming.runner import read_table_stream
from tests.builders import (
    build_arrow_table,
    build_malformed_workbooks,
    put,
    make_records,
    get_sheet_name,
    build_workbook_for_layout,
)
from tests.comparing import run_reference_query, to_sorted_tuples


@pytest.fixture
def arrive(spark, tmp_path, output_dir):
    """Return a function that adds one file per table, drains the stream and returns the store."""
    file_counter = count()

    def run_stream(start_query, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                build_arrow_table(name, rows),
                tmp_path / name / f"{next(file_counter)}.parquet",
            )
        streams = [read_table_stream(spark, tmp_path / name, name) for name in tables]
        start_query(*streams, store=Store(spark, output_dir)).awaitTermination()
        return Store(spark, output_dir)

    return run_stream


@pytest.fixture
def lookups(spark, inputs_of):
    return Inputs(
        spark, inputs_of(creditors=make_records("tax_id entity", (1, "Banco A")))
    )


def test_newer_file_supersedes_earlier_files_for_its_month(arrive, lookups):
    def run_batch(*rows):
        start_query = partial(counts.refresh_lender_counts, inputs=lookups)
        return arrive(
            start_query,
            registrations=make_records("src_file brand market_class", *rows),
        )

    first_store = run_batch(
        ("year", "Y", "VP"), ("15.012022", "old", "VP"), ("15.022022", "gone", "VP")
    )
    run_batch(("31.012022", "new", "VP"), ("28.022022", "truck", "PESADO"))
    last_store = run_batch(("31.012022", "new", "VU"), ("20.022022", "stale", "VP"))
    assert to_sorted_tuples(counts.lender_counts(last_store), "brand", "units") == [
        ("Y", 1),
        ("new", 2),
    ]
    assert last_store.paths(counts.FILE_COUNTS_TABLE, [None]) == first_store.paths(
        counts.FILE_COUNTS_TABLE, [None]
    )


def test_late_rows_are_counted_in_their_registration_week(arrive):
    def run_batch(*rows):
        columns = "src_file reg_year reg_month reg_day lien_1"
        return arrive(counts.count_weeks, registrations=make_records(columns, *rows))

    run_batch(("year", 2022, 2, 28, "SI"), ("31.032022", 2022, 3, 1, None))
    store = run_batch(("01.042022", 2022, 3, 1, "SI"), ("01.042022", 2022, 3, 7, "NO"))
    assert to_sorted_tuples(store.read(counts.WEEKS)) == [
        (date(2022, 2, 28), None, 3, 2, 1),
        (date(2022, 3, 7), None, 1, 0, 0),
    ]
    assert to_sorted_tuples(store.read(counts.LATE_ROWS), "src_file") == [
        ("01.042022",)
    ]
    store = run_batch(("02.042022", 2022, 2, 30, "SI"), ("15.032022", 2022, 1, 1, "SI"))
    assert to_sorted_tuples(store.read(counts.WEEKS)) == [
        (date(2022, 2, 28), None, 2, 1, 0)
    ]
    assert store.read(counts.LATE_ROWS).isEmpty()


def test_weekly_counts_command_excludes_superseded_rows(
    spark, medium_dir, tmp_path, output_dir
):
    all_registrations = pq.read_table(f"{medium_dir}/registrations.parquet")
    pq.write_to_dataset(all_registrations, tmp_path / "registrations.parquet")
    assert cli.main(["stream", "weekly_counts", str(tmp_path), output_dir]) == 0
    weekly_units = to_sorted_tuples(
        Store(spark, output_dir).read(counts.WEEKS), "units"
    )
    current_reg_dates = run_reference_query("classified_registrations", medium_dir)[
        "reg_date"
    ].drop_null()
    assert (
        sum(units for (units,) in weekly_units)
        == len(current_reg_dates)
        < len(all_registrations)
    )


@pytest.mark.parametrize("after_release", [False, True])
def test_mid_batch_crash_does_not_lose_or_duplicate_rows(
    arrive, monkeypatch, after_release
):
    def run_batch(*rows):
        registrations = make_records("src_row vehicle_id", *rows)
        return arrive(sightings.announce_registrations, registrations=registrations)

    def crash_on_commit(folder, *args, create_text=HadoopFolder.create_text):
        if after_release:
            create_text(folder, *args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFolder, "create_text", crash_on_commit)
        run_batch((12, "A"), (11, " A"), (13, None))
    store = run_batch((1, "A"), (2, "B"))
    assert to_sorted_tuples(store.read(sightings.FEED), "vehicle_key", "src_row") == [
        ("A", 11),
        ("B", 2),
    ]
    assert to_sorted_tuples(store.read(sightings.SET_ASIDE), "src_row") == [(13,)]
    assert "state" not in store.folder.names("_progress")


def test_alerts_deduplicate_vehicles_across_batches(arrive, lookups):
    def run_batch(*rows):
        start_query = partial(
            sightings.alert_on_unmapped, creditors=lookups.creditors, thresholds=(2, 3)
        )
        return arrive(
            start_query,
            registrations=make_records("src_row creditor_id vehicle_id", *rows),
        )

    run_batch((1, 9, "A"), (2, 9, "A"), (3, 1, "A"), (4, 1, "B"))
    store = run_batch((8, 9, "D"), (7, 9, "C"), (6, 9, "B"), (5, 9, "A "))
    alerts = to_sorted_tuples(
        store.read(sightings.ALERTS), "creditor_id", "threshold", "src_row"
    )
    assert alerts == [(9, 2, 6), (9, 3, 7)]


def test_late_arriving_earlier_lien_replaces_existing_match(arrive, lookups):
    def run_batch(sales, liens):
        return arrive(
            partial(matching.confirm_sales, creditors=lookups.creditors),
            dealer_sales=make_records("src_row vehicle_id sale_month", *sales),
            registrations=[
                {**row, "reg_year": 2022, "lien_1": "SI", "creditor_id": 1}
                for row in make_records("src_row vehicle_id reg_month reg_day", *liens)
            ],
        )

    run_batch([(1, "A", 2)], [(1, "A", 3, 9), (2, "day 89", 5, 1), (3, "day 90", 5, 2)])
    store = run_batch(
        [(2, "day89", 2), (3, "day90", 2)], [(4, "A", 2, 1), (5, "A", 1, 31)]
    )
    confirmed_df = matching.read_confirmed_sales(store)
    matches = to_sorted_tuples(
        confirmed_df, "sale_row", "registration_row", "creditor_name"
    )
    assert matches == [(1, 4, "Banco A"), (2, 2, "Banco A")]


def test_inbox_processes_old_empty_malformed_and_oddly_named_files_once(
    spark, tmp_path, output_dir
):
    office_dir = tmp_path / "inbox" / "dealer_sales" / "_oficina ñ"

    def build_sales_workbook(*vehicle_ids):
        return build_workbook_for_layout(
            DEALER_SALES, [{"vehicle_id": vehicle_id} for vehicle_id in vehicle_ids]
        )

    def drain_inbox():
        assert cli.main(["stream", "inbox", str(tmp_path / "inbox"), output_dir]) == 0
        return to_sorted_tuples(
            inbox.office_totals(Store(spark, output_dir)).drop("last_modified")
        )

    put(office_dir / "~$first.xlsx", b"")
    assert drain_inbox() == [("dealer_sales", "_oficina ñ", 0, 1, 0, 0)]
    put(office_dir / "_first.xlsx", build_sales_workbook("A", "B"))
    put(office_dir / ".still uploading", b"")
    assert drain_inbox() == [("dealer_sales", "_oficina ñ", 1, 2, 2, 2)]
    for index, content in enumerate(
        build_malformed_workbooks(get_sheet_name(DEALER_SALES))
    ):
        put(office_dir / f"{index}.xlsx", content)
    os.utime(
        put(office_dir / "from long ago.xlsx", build_sales_workbook("B", "C", "C")),
        (10**8, 10**8),
    )
    assert drain_inbox() == [("dealer_sales", "_oficina ñ", 2, 4, 5, 3)]
    assert Store(spark, output_dir).read("dealer_sales").count() == 5


@pytest.mark.parametrize("name", [name for name in STREAM_NAMES if name != "inbox"])
def test_start_stream_runs_named_stream_on_input_folder(
    spark, tmp_path, output_dir, name
):
    for table in ("registrations", "dealer_sales", "creditors", "name_aliases"):
        pq.write_to_dataset(
            build_arrow_table(table, [{}]), tmp_path / f"{table}.parquet"
        )
    start_stream(spark, name, str(tmp_path), output_dir).awaitTermination()
    assert Store(spark, output_dir).notes == {"batch_id": 0}
