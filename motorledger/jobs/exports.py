"""Exports for users and dashboards that consume workbooks or flat files instead of Parquet.

Each export overwrites the folder ``<output_dir>/current/<name>``. Report table exports also accept
the output folder of a job or nightly run as ``input_dir``, in which case they export the tables
exactly as published there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    upper,
    when,
)

from motorledger.functions.text import uppercase_columns
from motorledger.jobs.daily_market import DAILY_MARKET
from motorledger.jobs.dashboards import parse_workbook_name, build_dashboard_sheets
from motorledger.jobs.lien_ledger import LIEN_LEDGER
from motorledger.jobs.period_audit import PERIOD_AUDIT
from motorledger.operators.grouping import count_by
from motorledger.operators.scratch import materialize, scratch_scope
from motorledger.plans.aliases import alias_brands
from motorledger.plans.lenders import LEASE_TYPE
from motorledger.plans.registrations import current_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.flat_files import read_ordered_csv, write_ordered_csv
from motorledger.sinks.store import Store
from motorledger.sinks.workbooks import (
    MAX_DATA_ROWS,
    Sheet,
    name_stem,
    read_workbooks,
    write_workbooks,
)
from motorledger.sources.inputs import Inputs

LOCAL_COUNT_KEYS = ("reg_date", "brand", "department", "municipality", "lien_1")
SHOWROOM_COUNT_KEYS = ("sale_year", "sale_month", "showroom")


def export_daily_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Export the four daily count tables as one four-sheet workbook per month.

    Returns:
        Row and unit counts per month and sheet, computed by reading the workbooks back.
    """
    store = Store(spark, output_dir)
    sheets = build_dashboard_sheets(
        DAILY_MARKET.tables(spark, input_dir, settings, DAILY_MARKET.others)
    )
    with store.release() as release:
        write_workbooks(release, "daily_workbooks", sheets, max_rows=max_rows)

    units, finance_type = (
        coalesce(*[sheet.value(name) for sheet in sheets])
        for name in ("units", "finance_type")
    )
    exported_df = read_workbooks(store, "daily_workbooks", sheets).withColumn(
        "units", units
    )
    return exported_df.groupBy(
        col("group").alias("date_month"), "sheet_name", "sheet_no"
    ).agg(
        count("sheet_row").alias("data_rows"),
        coalesce(F.sum("units"), lit(0)).alias("units"),
        F.sum(when(finance_type == LEASE_TYPE, col("units")).otherwise(0)).alias(
            "lease_units"
        ),
        _collect_file_names(),
    )


def export_dealer_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Export one workbook per dealer, with its sales detail and counts by month and showroom.

    Returns:
        A manifest with one row per dealer and sheet, computed by reading the workbooks back.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    normalized_sales = inputs.dealer_sales.withColumns(
        uppercase_columns("dealer", "showroom")
    )
    detail_sheet = Sheet("detail", inputs.dealer_sales, upper("dealer"), ["src_row"])
    with scratch_scope(), store.release() as release:
        counts_df = materialize(
            count_by(normalized_sales, "dealer", *SHOWROOM_COUNT_KEYS)
        )
        counts_sheet = Sheet(
            "counts", counts_df, col("dealer"), SHOWROOM_COUNT_KEYS, hidden=["dealer"]
        )
        write_workbooks(
            release,
            "dealer_workbooks",
            [detail_sheet, counts_sheet],
            name_stem,
            max_rows,
        )

    row_position = when(isnotnull("sheet_row"), struct("file_name", "sheet_row"))
    exported_df = read_workbooks(
        store, "dealer_workbooks", [detail_sheet, counts_sheet]
    )
    return exported_df.groupBy(col("group").alias("dealer"), "sheet_name").agg(
        count("sheet_row").alias("data_rows"),
        coalesce(F.sum(counts_sheet.value("units")), count("sheet_row")).alias("units"),
        min_by(detail_sheet.value("src_row"), row_position).alias("first_row"),
        max_by(detail_sheet.value("src_row"), row_position).alias("last_row"),
        _collect_file_names(),
    )


def export_enriched_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the enriched registrations as monthly workbooks and return the file manifest."""
    tables = DAILY_MARKET.tables(spark, input_dir, settings, [DAILY_MARKET.lead])
    return _export_monthly_workbooks(
        Store(spark, output_dir), "enriched_workbooks", tables
    )


def export_period_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the period job's seven tables as monthly workbooks and return the file manifest."""
    tables = PERIOD_AUDIT.tables(spark, input_dir, settings, PERIOD_AUDIT.reports)
    return _export_monthly_workbooks(
        Store(spark, output_dir), "period_workbooks", tables
    )


def export_ledger_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the ledger and its full detail as monthly workbooks and return the file manifest."""
    tables = LIEN_LEDGER.tables(spark, input_dir, settings, LIEN_LEDGER.reports)
    return _export_monthly_workbooks(
        Store(spark, output_dir), "ledger_workbooks", tables
    )


def publish_sorted_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish daily counts by brand, municipality and lien flag as CSV files sorted by key.

    Returns:
        The rows read back from the CSV files, with a global row number.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    registrations = alias_brands(
        current_registrations(inputs, settings), inputs.name_aliases
    )
    counts_df = count_by(
        registrations.withColumns(uppercase_columns("department")), *LOCAL_COUNT_KEYS
    )
    with store.release() as release:
        write_ordered_csv(
            counts_df, release.deliver_files("municipality_daily"), LOCAL_COUNT_KEYS
        )
    return read_ordered_csv(
        spark, store.paths("municipality_daily")[0], counts_df.schema
    )


def _export_monthly_workbooks(
    store: Store, export_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Export the tables as monthly workbooks in one folder and return the file manifest."""
    with store.release() as release:
        manifest = write_workbooks(release, export_name, build_dashboard_sheets(tables))
    month = col("group").alias("date_month")
    return manifest.select(
        parse_workbook_name("file_name").alias("book"), month, "file_name", "bytes"
    )


def _collect_file_names() -> Column:
    return sort_array(collect_set("file_name")).alias("file_names")
