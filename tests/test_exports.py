"""Tests that workbook and flat-file exports contain exactly the input rows."""

import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import col, lit

from motorledger.jobs import exports
from motorledger.sinks.flat_files import read_ordered_csv, write_ordered_csv
from motorledger.sinks.workbooks import (
    Sheet,
    name_stem,
    read_workbooks,
    write_workbooks,
)
from motorledger.sinks.xlsx import write_partition
from tests.awkward import EDGE_CASE_STRINGS
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    sort_rows,
    to_sorted_tuples,
)
from tests.plain_workbooks import read_tabs

EDGE_CASE_TEXTS = [
    *EDGE_CASE_STRINGS,
    "007",
    "a\r\nb",
    "c\rd",
    "\\",
    '\\"',
    '""',
    "#x",
    "=1+1",
]
EDGE_CASE_TEXTS += ["\x01\x0b", "_x0041\x02"]

# Sheet headers that the dashboards expect in the exported workbooks.
DETAIL_HEADER = (
    "src_row,src_file,ID_VEHICULO,ANO_MATRICULA,MES_MATRICULA,DIA MI,MARCA,LINEA,FAMILIA,MTM,"
    "COMBUSTIBLE,SERVICIO,SEGMENTO,DEPARTAMENTO,ZONA,NIVEL_EMISIONES,MUNICIPIO,{},LEASING,ACREEDOR,"
    "NIT_LEASING,MODELO,CILINDRAJE,COLOR,OBSERVACIONES,FC,"
)
VALIDATED_HEADER_TEMPLATE = (
    "FC,MARCA,ZONA,{},ENTIDAD.QUE.FINANCIA.VAL.PRENDA,PRENDA1,TIPO.DE.FINANCIACION.VAL.PRENDA,"
    "CANTIDAD"
)


def test_workbook_round_trip_preserves_values(spark, store):
    rows = [
        (text, None, None, None, None) for text in [*EDGE_CASE_TEXTS, "long " * 9000]
    ] + [
        (None, 2**63 - 1, 0.1 + 0.2, date(1000, 1, 1), True),
        (None, -7, float("inf"), date(2022, 3, 4), False),
        (None, 0, 1e-300, date(9999, 12, 31), None),
    ]
    df = spark.createDataFrame(
        rows, "text string, n long, x double, day date, flag boolean"
    )
    sheet = Sheet("a & b", df, lit(None).cast("date"), ["text", "n"])
    with store.release() as release:
        write_workbooks(release, "books", [sheet])
    restored_df = read_workbooks(store, "books", [sheet]).select(
        *map(sheet.value, df.columns)
    )
    assert to_sorted_tuples(restored_df) == sort_rows(rows)


def test_large_group_is_split_across_workbooks(spark, store, output_dir):
    numbers_df = (
        spark.range(5).select(4 - col("id"), lit(date(2022, 3, 4))).toDF("n", "d")
    )
    sheets = [
        Sheet("few", numbers_df.where("n = 0").drop("d"), lit("../Ñu"), ["n"]),
        Sheet("all", numbers_df, lit("../Ñu"), ["n"], {"d": "FC"}),
    ]
    with store.release() as release:
        write_workbooks(release, "books", sheets, name_stem, max_rows=2)
    files = sorted(Path(output_dir).rglob("NU-*.xlsx"))
    workbooks = [read_tabs(file.read_bytes()) for file in files]
    assert [list(workbook) for workbook in workbooks] == [["few", "all"]] * 3
    assert [len(workbook["few"]) for workbook in workbooks] == [2, 1, 1]
    assert workbooks[1]["all"] == [
        (1, ["n", "FC"]),
        (2, ["2", "44624"]),
        (3, ["3", "44624"]),
    ]


def test_workbook_write_is_atomic_and_idempotent_on_task_retry(tmp_path):
    row_xml = '<row r="2"><c r="A2"><v>1</v></c></row>'
    batch = pa.record_batch(
        [["a.xlsx"], ["a"], [1], [row_xml]], ["file", "group", "sheet_no", "xml"]
    )
    dirs = f"{tmp_path}/delivered", f"{tmp_path}/drafts"

    def run_task(batches):
        return list(write_partition(batches, LocalFileSystem(), *dirs, {"tab": ["n"]}))

    def simulate_executor_loss():
        yield batch
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run_task(simulate_executor_loss())
    assert not os.listdir(dirs[0])
    run_task([batch])
    run_task([batch])
    (file,) = Path(dirs[0]).iterdir()
    assert read_tabs(file.read_bytes()) == {"tab": [(1, ["n"]), (2, ["1"])]}


def test_workbooks_are_partitioned_by_dealer(spark, on_all_inputs):
    def check(input_dir):
        manifest = exports.export_dealer_workbooks(
            spark, input_dir, max_rows=20
        ).toArrow()
        expected = run_reference_query("dealer_sheet_totals", input_dir)
        assert_same_rows(manifest.drop_columns("file_names"), expected)
        file_dealer_pairs = {
            (n, row["dealer"])
            for row in manifest.to_pylist()
            for n in row["file_names"]
        }
        assert len(file_dealer_pairs) == len(
            {name.lower() for name, _ in file_dealer_pairs}
        )

    on_all_inputs(check)


def parse_cell(text, data_type):
    """Parse cell text as an Arrow type. The reference reader trims text and reads "" as null."""
    if text is None or data_type == pa.string():
        return text
    if data_type != pa.date32():
        return float(text) if data_type == pa.float64() else int(text)
    return (
        date.fromisoformat(text)
        if "-" in text
        else date(1899, 12, 30) + timedelta(int(text))
    )


def get_month_label(row):
    year, month = (
        row.get(f"reg_{part}", row.get(f"sale_{part}")) for part in ("year", "month")
    )
    if {"report_date", "reg_date"} & row.keys():
        return str(row.get("report_date", row.get("reg_date")) or "undated")[:7]
    is_valid_month = year in range(1000, 10_000) and month in range(1, 13)
    return f"{year}-{month:02d}" if is_valid_month else "undated"


def test_current_dir_contains_only_latest_successful_run(
    spark, inputs_of, store, output_dir
):
    with pytest.raises(ConnectionError), store.release() as release:
        write_ordered_csv(
            spark.range(1), release.deliver_files("municipality_daily"), ["id"]
        )
        raise ConnectionError
    for brand in ("OLD", "NEW"):
        input_dir = inputs_of(registrations=[{"brand": brand}])
        exports.publish_sorted_report(spark, input_dir, output_dir)
    (file,) = Path(output_dir, "current", "municipality_daily").iterdir()
    assert file.read_text().splitlines()[1:] == ["2021-03-04,NEW,,,,1"]


def test_csv_round_trip_preserves_order_and_values(spark, output_dir, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(first, second) for first in EDGE_CASE_TEXTS for second in EDGE_CASE_TEXTS]
    df = spark.createDataFrame(rows, "a string, b string")
    write_ordered_csv(df, output_dir, ["a", "b"], rows_per_file=30)
    assert all(
        file.read_bytes().startswith(b"a,b\n")
        for file in Path(output_dir).glob("*.csv")
    )
    restored_df = read_ordered_csv(spark, output_dir, df.schema)
    assert to_sorted_tuples(restored_df) == [
        (n, *row) for n, row in enumerate(sort_rows(rows), start=1)
    ]
