"""Tests for incremental table updates with late, duplicate and interrupted deliveries."""

from collections import Counter
from datetime import date

import pytest

from motorledger import cli
from motorledger.maintenance.dictionary import merge_lender_amendments
from motorledger.maintenance.extracts import EXTRACTS_TABLE, store_delivery
from motorledger.maintenance.ledger import (
    LEDGER_TABLE,
    append_month,
    close_ledger_months,
    monthly_ledger_candidates,
)
from motorledger.maintenance.timeline import (
    TIMELINE_TABLE,
    merge_events,
    build_holder_intervals,
)
from motorledger.maintenance.vehicle_status import STATUS, update_vehicle_status
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs
from motorledger.sources.layouts import CREDITORS
from tests import plain_workbooks as plain
from tests.builders import get_file_mtimes, make_records
from tests.comparing import run_reference_query, to_sorted_tuples

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))


@pytest.fixture
def delivery(inputs_of):
    return lambda *rows: inputs_of(
        registrations=make_records("src_row src_file vehicle_id", *rows)
    )


def test_only_newer_files_overwrite_month_partitions(spark, delivery, output_dir):
    first_delivery = delivery(
        (1, "year", "A"), (2, "31.012022", "B"), (3, "15.022022", "C")
    )
    store_delivery(spark, first_delivery, output_dir)
    unchanged_paths = Store(spark, output_dir).paths(EXTRACTS_TABLE, [None, JANUARY])
    newer_delivery = delivery(
        (4, "20.022022", "C"), (5, "28.022022", "D"), (6, "another year", "E")
    )
    assert to_sorted_tuples(
        store_delivery(spark, newer_delivery, output_dir), "src_row", "file_month"
    ) == [
        (1, None),
        (2, JANUARY),
        (5, FEBRUARY),
        (6, None),
    ]
    assert set(unchanged_paths) < set(Store(spark, output_dir).paths(EXTRACTS_TABLE))
    mtimes_before = get_file_mtimes(output_dir)
    store_delivery(spark, first_delivery, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_withdrawn_rows_revert_to_previous_record_or_delete_vehicle(
    spark, delivery, output_dir
):
    yearly_rows = [(1, "year", "kept"), (2, "year", "back")]
    first_delivery = delivery(
        *yearly_rows, (3, "15.022022", "back"), (4, "15.022022", "gone")
    )
    second_delivery = delivery((5, "28.022022", "n ew"), (6, "28.022022", None))
    for input_dir in (first_delivery, second_delivery, second_delivery):
        status_df = update_vehicle_status(spark, input_dir, output_dir)
    actual = to_sorted_tuples(status_df, "vehicle_key", "src_row", "changed_in")
    assert actual == [("back", 2, 2), ("kept", 1, 1), ("new", 5, 2)]
    store = Store(spark, output_dir)
    assert to_sorted_tuples(store.read("batches")) == [(1, 3, 0, 0), (2, 1, 1, 1)]
    assert store.number == 2

    status_df = update_vehicle_status(
        spark, delivery((7, "01.032022", "gone")), output_dir
    )
    updated_store = Store(spark, output_dir)
    assert updated_store.paths("vehicle_status_base") == store.paths(
        "vehicle_status_base"
    )
    assert (
        spark.read.parquet(updated_store.paths("vehicle_status_changes")[-1]).count()
        == 1
    )
    assert to_sorted_tuples(status_df, "src_row") == [(1,), (2,), (5,), (7,)]
    assert cli.main(["compact", output_dir]) == 0
    compacted_store = Store(spark, output_dir)
    assert not compacted_store.paths("vehicle_status_changes")
    assert to_sorted_tuples(STATUS.read(compacted_store)) == to_sorted_tuples(status_df)


def test_ledger_close_resumes_without_appending_duplicate_liens(
    spark, inputs_of, output_dir
):
    input_dir = inputs_of(
        lien_history=make_records(
            "vehicle_id reg_year reg_month brand", *[("A", 2021, 3, "old")] * 2
        ),
        registrations=make_records(
            "src_file vehicle_id brand lien_2 leasing lessor_id",
            ("31.012022", " A", "in history", "SI", "SI", 7),
            ("31.012022", "B", "first", "NO", "SI", 7),
            ("31.012022", "B", "repeat", "NO", "SI", 7),
            ("28.022022", "B", "sent again", "NO", "SI", 7),
            ("28.022022", "B", "other holder", "NO", "SI", 8),
            ("28.022022", "C", "unfinanced", "NO", "NO", 8),
            ("year", "D", "yearly", "SI", "NO", 8),
        ),
        lessors=make_records("tax_id entity", (7, "Renting")),
    )
    assert (
        close_ledger_months(spark, input_dir, output_dir, through=JANUARY).count() == 3
    )
    close_ledger_months(spark, input_dir, output_dir)
    store = Store(spark, output_dir)
    append_month(
        monthly_ledger_candidates(Inputs(spark, input_dir)),
        store,
        FEBRUARY,
        "28.022022",
    )
    assert to_sorted_tuples(
        store.read(LEDGER_TABLE), "brand", "tax_id", "entity", "file_month"
    ) == [
        ("first", 7, "RENTING", JANUARY),
        ("old", None, None, None),
        ("old", None, None, None),
        ("other holder", 8, None, FEBRUARY),
    ]


def test_late_file_for_closed_month_appends_new_liens(spark, inputs_of, output_dir):
    rows = [("15.062022.xlsx", "A", "SI"), *[("30.062022.xlsx", v, "SI") for v in "AB"]]
    for delivered_rows in (rows[:1], rows, rows):
        input_dir = inputs_of(
            registrations=make_records("src_file vehicle_id lien_2", *delivered_rows)
        )
        assert cli.main(["close_ledger_months", input_dir, output_dir]) == 0
    store = Store(spark, output_dir)
    assert to_sorted_tuples(store.read(LEDGER_TABLE), "vehicle_key") == [("A",), ("B",)]
    assert store.number == 3


def test_late_event_splits_interval_without_rewriting_others(spark, store):
    def make_events_df(*rows):
        return spark.createDataFrame(
            rows, "vehicle_key string, reg_period date, tax_id long"
        )

    initial_df = make_events_df(("V", JANUARY, 1), ("V", MARCH, 1), ("W", MARCH, 5))
    with store.release() as release:
        TIMELINE_TABLE.create(release, build_holder_intervals(initial_df))
    base_paths = store.paths("lien_holder_timeline_base")
    for _ in range(2):
        merge_events(
            make_events_df(("V", FEBRUARY, 2), ("V", MARCH, 9), ("W", MARCH, 5)), store
        )
    assert store.number == 2 and store.paths("lien_holder_timeline_base") == base_paths
    assert (
        to_sorted_tuples(store.read("lien_holder_timeline_changes"), "vehicle_key")
        == [("V",)] * 3
    )
    assert to_sorted_tuples(TIMELINE_TABLE.read(store).drop("seen_in")) == [
        ("V", 1, 1, JANUARY, FEBRUARY),
        ("V", 2, 2, FEBRUARY, MARCH),
        ("V", 3, 1, MARCH, None),
        ("W", 1, 5, MARCH, None),
    ]


def test_amendment_merge_matches_sequential_upserts_and_is_idempotent(
    spark, on_all_inputs
):
    def check(input_dir):
        old_names = dict(
            row.values()
            for row in run_reference_query("first_creditors", input_dir).to_pylist()
        )
        merged = {tax_id: (name, None) for tax_id, name in old_names.items()}
        for file in sorted(
            plain.read_input_rows(input_dir, "lookup_files"),
            key=lambda f: f["file_name"],
        ):
            sheet = (plain.read_tabs(file["content"]) or {}).get(CREDITORS.sheet, [])
            amendments = {
                row["tax_id"]: row["entity"]
                for row in plain.parse_typed_rows(CREDITORS, sheet)[::-1]
            }
            merged |= {
                key: (name, file["file_name"])
                for key, name in amendments.items()
                if name
            }
        merged.pop(None, None)
        creditor_counts = Counter(
            run_reference_query("current_registrations", input_dir)[
                "creditor_id"
            ].to_pylist()
        )
        expected = []
        for key, (name, file_name) in sorted(merged.items()):
            outcome = (
                "inserted"
                if key not in old_names
                else "kept" if old_names[key] == name else "updated"
            )
            units = 0 if outcome == "kept" else creditor_counts[key]
            expected.append((key, old_names.get(key), name, file_name, outcome, units))

        output_path = Store(spark).folder.path
        for _ in range(2):
            assert (
                to_sorted_tuples(merge_lender_amendments(spark, input_dir, output_path))
                == expected
            )

    on_all_inputs(check)
