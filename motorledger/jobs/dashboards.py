"""Dashboard workbook definitions and the end-to-end pipeline that builds them from raw files.

The output folder contains ``inputs`` (the imported tables), one folder per report job, and
``current/dashboards``, a stable path that holds only the latest run's workbooks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count_distinct,
    get,
    inline,
    lit,
    regexp_extract,
    size,
    struct,
    trunc,
    when,
)

from motorledger.functions.dates import month_start
from motorledger.jobs.importing import import_drive, open_raw_inbox
from motorledger.jobs.nightly import JOBS
from motorledger.plans import daily, ledger, period
from motorledger.schemas import EXTRAS_COLUMN
from motorledger.session import run_concurrently
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks import titles
from motorledger.sinks.store import Store
from motorledger.sinks.workbooks import Sheet, write_workbooks
from motorledger.sources.files import list_files, repartition_files, with_loader
from motorledger.sources.inbox import Inbox
from motorledger.sources.inputs import Inputs
from motorledger.sources.tallies import count_sheet_values

DASHBOARDS = "dashboards"
_LOAD_ORDER = ("src_row",)


@dataclass(frozen=True)
class DashboardTab:
    """Export spec for a published table: tab name, month expression, sort keys and headers."""

    name: str
    table: str
    month: Callable[[], Column]
    order: Sequence[str]
    headers: Mapping[str, str]


def _registration_month() -> Column:
    return trunc("reg_date", "month")


def _report_month() -> Column:
    return trunc("report_date", "month")


def _sale_month() -> Column:
    return month_start(col("sale_year"), col("sale_month"))


def _reg_period_month() -> Column:
    return month_start(col("reg_year"), col("reg_month"))


# Tabs per workbook. The tab names must match what the dashboards expect.
WORKBOOKS = {
    "daily": (
        DashboardTab(
            "mysheet",
            "brand_daily",
            _registration_month,
            daily.BRAND_KEYS,
            titles.DAILY_HEADERS,
        ),
        DashboardTab(
            "conces",
            "dealer_daily",
            _registration_month,
            daily.DEALER_KEYS,
            titles.DEALER_DAILY_HEADERS,
        ),
        DashboardTab(
            "linea",
            "model_line_daily",
            _registration_month,
            daily.MODEL_LINE_KEYS,
            titles.DAILY_HEADERS,
        ),
        DashboardTab(
            "dealer",
            "site_daily",
            _registration_month,
            daily.SITE_KEYS,
            titles.SITE_DAILY_HEADERS,
        ),
    ),
    "enriched": (
        DashboardTab(
            "data",
            "enriched_registrations",
            _registration_month,
            _LOAD_ORDER,
            titles.DAILY_HEADERS,
        ),
    ),
    "creditor_audit": (
        DashboardTab(
            "val_acreedor",
            "unmapped_creditors",
            _report_month,
            period.UNMAPPED_KEYS,
            titles.AUDIT_HEADERS,
        ),
    ),
    "period_brand": (
        DashboardTab(
            "mysheet",
            "brand_by_period",
            _report_month,
            period.BRAND_KEYS,
            titles.PERIOD_HEADERS,
        ),
    ),
    "lien_extract": (
        DashboardTab(
            "mysheet",
            "lien_extract",
            _report_month,
            _LOAD_ORDER,
            titles.LIEN_EXTRACT_HEADERS,
        ),
    ),
    "sales_check": (
        DashboardTab(
            "mysheet",
            "recent_dealer_sales",
            _sale_month,
            _LOAD_ORDER,
            titles.SALES_HEADERS,
        ),
        DashboardTab(
            "conces",
            "vehicle_lender",
            _report_month,
            _LOAD_ORDER,
            titles.PERIOD_HEADERS,
        ),
        DashboardTab(
            "by family",
            "liens_by_family",
            _report_month,
            period.FAMILY_KEYS,
            titles.PERIOD_HEADERS,
        ),
        DashboardTab(
            "by dealer",
            "liens_by_dealer",
            _report_month,
            period.DEALER_KEYS,
            titles.PERIOD_HEADERS,
        ),
    ),
    "ledger": (
        DashboardTab(
            "Prendas",
            "lien_ledger",
            _reg_period_month,
            ledger.LEDGER_COLUMNS,
            titles.LEDGER_HEADERS,
        ),
    ),
    "consolidated": (
        DashboardTab(
            "Prendas",
            "consolidated_liens",
            _report_month,
            _LOAD_ORDER,
            titles.LEDGER_HEADERS,
        ),
    ),
}


def parse_workbook_name(file_name_column: str) -> Column:
    """Extract the workbook name from a file name such as ``<book>_2022-03_000001.xlsx``."""
    return regexp_extract(file_name_column, r"\A(.*)_[^_]+_\d+\.xlsx\z", 1)


def build_dashboard_sheets(tables: Mapping[str, DataFrame]) -> list[Sheet]:
    """Build the sheets for the given published tables, expanding their extras into columns."""

    def build_sheet(workbook: str, tab: DashboardTab) -> Sheet:
        sheet = Sheet(
            tab.name,
            tables[tab.table],
            tab.month(),
            tab.order,
            tab.headers,
            book=workbook,
        )
        return (
            sheet.spread(EXTRAS_COLUMN)
            if EXTRAS_COLUMN in sheet.rows.columns
            else sheet
        )

    selected_tabs = [
        (workbook, tab)
        for workbook, tabs in WORKBOOKS.items()
        for tab in tabs
        if tab.table in tables
    ]
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, [partial(build_sheet, *pair) for pair in selected_tabs]
    )


def raw_files_to_dashboards(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Import raw files, publish the fourteen report tables, and export them as workbooks.

    Returns:
        A column profile of the exported workbooks; see ``profile_dashboards``.
    """
    inbox = open_raw_inbox(spark, raw_dir, settings)
    return refresh_dashboards(inbox, Store(spark, output_dir), settings)


def refresh_dashboards(
    inbox: Inbox, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the inputs, reports and workbooks, each from the previous stage's stored output."""
    spark = store.spark
    inputs = Inputs(
        spark, import_drive(inbox, store.child("inputs"), settings).folder.path
    )
    job_stores = {job: store.child(job.name) for job in JOBS}
    run_concurrently(
        spark,
        [
            partial(job.run, inputs, job_store, settings)
            for job, job_store in job_stores.items()
        ],
    )
    tables = {
        name: job_store.read(name)
        for job_store in job_stores.values()
        for name in job_store
    }
    with store.release() as release:
        write_workbooks(release, DASHBOARDS, build_dashboard_sheets(tables))
    table_columns = {
        name: df.drop(EXTRAS_COLUMN).columns for name, df in tables.items()
    }
    return profile_dashboards(spark, store.paths(DASHBOARDS)[0], table_columns)


def profile_dashboards(
    spark: SparkSession, workbook_dir: str, table_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read every workbook in a folder, as a dashboard would, and profile each non-empty column.

    Args:
        spark: The Spark session.
        workbook_dir: The folder containing the exported workbooks.
        table_columns: Each table's standard columns. Any further sheet columns count as extras.

    Returns:
        One row per table and column, with the number of non-empty cells, the number of distinct
        values, and the total units of the rows containing those cells.
    """
    workbook_name = parse_workbook_name("path")
    tab_structs = [
        when(
            workbook_name == name,
            struct(lit(tab.name), lit(tab.table), lit(table_columns[tab.table])),
        )
        for name, tabs in WORKBOOKS.items()
        for tab in tabs
    ]
    tab_metadata = inline(array_compact(array(*tab_structs))).alias(
        "tab", "table_name", "own"
    )
    sheets_df = repartition_files(
        list_files(spark, workbook_dir).select("path", tab_metadata), "path", "tab"
    )
    sheets_df, loader = with_loader(sheets_df, workbook_dir)
    value_counts = count_sheet_values(
        sheets_df, col("tab"), array_position("own", "units") - 1, loader
    )

    column_name = coalesce(get("own", "place"), "title").alias("column_name")
    is_extra = (col("place") >= size("own")).alias("is_extra")
    values_df = value_counts.select(
        "table_name", column_name, is_extra, "texts"
    ).select("*", inline("texts"))
    return values_df.groupBy("table_name", "column_name", "is_extra").agg(
        F.sum("cells").alias("filled_cells"),
        count_distinct("text").alias("distinct_values"),
        F.sum("weight").alias("units"),
    )
