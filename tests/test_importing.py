"""Tests for calendar parsing and for importing raw files into the input tables."""

import csv
import io
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from motorledger.jobs.importing import import_raw_files
from motorledger.plans.registrations import current_registrations
from motorledger.quality.deliveries import (
    delivery_log,
    redelivery_changes,
    report_revisions,
)
from motorledger.quality.registrations import distinct_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources import layouts
from motorledger.sources.calendars import parse_calendar_lines, load_calendars
from motorledger.sources.inputs import InputError, Inputs
from tests.builders import (
    build_sheet_grid,
    put,
    make_records,
    build_workbook,
    build_workbook_for_layout,
)
from tests.comparing import to_sorted_tuples
from tests.plain_workbooks import read_tabs

FILE_SCHEMA = "file_name string, content binary"


def test_calendar_parsing_handles_delimiters_quoting_and_line_endings(spark):
    notes = ['a; b,\t"c"', " padded ", "two\r\nlines", "ñ", '"', "x" * 50_000 + '""']
    files = []
    for delimiter in ";,\t":
        for line_ending, quoting in [
            ("\n", csv.QUOTE_ALL),
            ("\r\n", csv.QUOTE_MINIMAL),
            ("\r", 0),
        ]:
            buffer = io.StringIO()
            writer = csv.writer(
                buffer, delimiter=delimiter, lineterminator=line_ending, quoting=quoting
            )
            writer.writerow(["NOTA", "ANO", "EXTRA", "MES", "DIA", "HABIL"])
            writer.writerows(
                [note, 2023, "", 1, day, 1] for day, note in enumerate(notes, 1)
            )
            files.append(
                (repr(delimiter + line_ending), buffer.getvalue().encode("utf-8-sig"))
            )
    parsed_df = parse_calendar_lines(spark.createDataFrame(files, FILE_SCHEMA))
    expected = [(date(2023, 1, day), note) for day, note in enumerate(notes, 1)]
    assert to_sorted_tuples(parsed_df, "cal_date", "day_note") == sorted(
        expected * len(files)
    )


def test_load_calendars_keeps_first_line_per_date_and_rejects_invalid_lines(
    spark, store
):
    files = [
        (
            "b.csv",
            b'DIA,MES,ANO,HABIL,NOTA\n1,1,2023,1,later\n2,1,2023,x,5" of rain\n3,1,2023',
        ),
        (
            "a.csv",
            b'DIA;MES;ANO;HABIL;NOTA\n1;1;2023;0;""\n1;1;2023;1;\n\n30;2;2023;1;\nTOTAL\n',
        ),
        ("c.csv", b"DIA;MES;ANO\n9;1;2023\n"),
        ("d.csv", b""),
    ]
    assert to_sorted_tuples(
        load_calendars(spark.createDataFrame(files, FILE_SCHEMA), store)
    ) == [
        (date(2023, 1, 1), 0, None, "a.csv"),
        (date(2023, 1, 2), None, '5" of rain', "b.csv"),
        (date(2023, 1, 3), None, None, "b.csv"),
    ]
    assert to_sorted_tuples(store.read("rejected_lines")) == [
        ("a.csv", 5, "30;2;2023;1;", "bad_date"),
        ("a.csv", 6, "TOTAL", "bad_date"),
        ("c.csv", 2, "9;1;2023", "bad_header"),
    ]


@pytest.fixture
def raw_dir(tmp_path) -> Path:
    """Create a raw directory with one vehicle repeated across files, plus some unusable files."""
    columns = (
        "vehicle_id reg_year reg_month reg_day brand market_class lien_1 creditor_id"
    )
    rows = make_records(columns, ("V 1", 2022, 2, 4, "RENAULT", "VP", "SI", "8.6E2"))
    header, row = build_sheet_grid(layouts.REGISTRATIONS, rows)
    history = ["NIT", "MARCA", "ENTIDAD FINAL", "MES INSCRIPCION PRENDA", "CONSECUTIVO"]
    history = [
        [*history, "AÑO INSCRIPCION PRENDA"],
        ["8.6E2", "KIA", "Antes", "07", "H", 2019],
    ]
    sites = make_records(
        "site_id longitude latitude", ("01", "-74,1", "4.5"), ("02", "NaN", "1e999")
    )
    content_by_path = {
        "registrations/15-Feb.xlsx": build_workbook_for_layout(
            layouts.REGISTRATIONS, rows
        ),
        "registrations/a/28-Feb.xlsx": build_workbook_for_layout(
            layouts.REGISTRATIONS, rows
        ),
        "registrations/_b/28-Feb.xlsx": build_workbook_for_layout(
            layouts.REGISTRATIONS, rows
        ),
        "registrations/registros.xlsx": build_workbook(
            {"Any": [[*header, "MARCA"], [*row, "again"]]}
        ),
        "registrations/28.022022_v2.xlsx": b"cut off",
        "lien_history/_past.xlsx": build_workbook({"Prenda MI": history}),
        "lenders/all.xlsx": build_workbook_for_layout(
            layouts.CREDITORS, [{"tax_id": 860, "entity": "Banco A"}]
        ),
        "sites/sites.xlsx": build_workbook_for_layout(layouts.SITES, sites),
        "showroom_zones/z.xlsx": build_workbook(
            {"Hoja": [["SALA REPORTES", "ZONA A", "ZONA B"]]}
        ),
        "work_calendar/days.csv": b"\nDIA;MES;N.\xc2\xba CICLO;ANO\n\n4;2;007;2022\nTOTAL",
        "notes/readme.txt": b"",
    }
    for year in (2022, 2021):
        sales = make_records(
            "vehicle_id showroom site_id", ("V1", f"sala {year}", "01")
        )
        content_by_path[f"dealer_sales/{year}.xlsx"] = build_workbook_for_layout(
            layouts.DEALER_SALES, sales
        )
    for path, content in content_by_path.items():
        put(tmp_path / "raw" / path, content)
    return tmp_path / "raw"


def test_missing_raw_directory_raises_input_error(spark, tmp_path, output_dir):
    with pytest.raises(InputError, match="absent or empty"):
        import_raw_files(spark, str(tmp_path / "nowhere"), output_dir)


def test_header_only_redelivery_withdraws_rows_for_its_month(
    spark, tmp_path, output_dir
):
    rows = make_records(
        "vehicle_id reg_year reg_month market_class", ("V", 2022, 3, "VP")
    )
    for name, file_rows in [
        ("10.032022", rows),
        ("20.032022", []),
        ("10.042022", rows),
    ]:
        put(
            tmp_path / f"raw/registrations/{name}.xlsx",
            build_workbook_for_layout(layouts.REGISTRATIONS, file_rows),
        )
    put(tmp_path / "raw/registrations/20.042022.xlsx", b"cut off")
    import_raw_files(spark, str(tmp_path / "raw"), output_dir)

    current_df = current_registrations(Inputs(spark, output_dir), DEFAULT_SETTINGS)
    assert to_sorted_tuples(current_df, "src_file") == [("10.042022.xlsx",)]
    assert to_sorted_tuples(
        delivery_log(spark, output_dir), "src_file", "replaced_by", "rows_lost"
    ) == [
        ("10.032022.xlsx", "20.032022.xlsx", 1),
        ("10.042022.xlsx", None, 0),
        ("20.032022.xlsx", None, 0),
    ]
    assert to_sorted_tuples(redelivery_changes(spark, output_dir), "change_type") == [
        ("withdrawn",)
    ]
    revisions = to_sorted_tuples(
        report_revisions(spark, output_dir), "known_on", "units"
    )
    assert [units for _, units in revisions] == [1, 0, 1]


def test_december_file_imported_in_january_replaces_previous_december(
    spark, tmp_path, output_dir
):
    grid = build_sheet_grid(layouts.REGISTRATIONS, [{"vehicle_id": "V"}])
    for name, sheet_name in [
        ("15.122022", "Industria"),
        ("31-Dec", "Industria"),
        ("cierre", "Any"),
    ]:
        put(
            tmp_path / f"raw/registrations/{name}.xlsx",
            build_workbook({sheet_name: grid}),
        )
    put(tmp_path / "raw/registrations/09-Jan.xlsx", build_workbook({"Industria": grid}))
    settings = Settings(as_of=date(2023, 1, 5), yearly_name="cierre")
    import_raw_files(spark, str(tmp_path / "raw"), output_dir, settings)
    assert to_sorted_tuples(
        current_registrations(Inputs(spark, output_dir), settings), "src_file"
    ) == [
        ("09.012023 09-Jan.xlsx",),
        ("31.122022 31-Dec.xlsx",),
        ("cierre.xlsx",),
    ]
