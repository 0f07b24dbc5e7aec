"""Read the manually maintained workbooks that map tax IDs to lenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, isnotnull, lit

from motorledger.sources.inputs import Inputs
from motorledger.sources.layouts import CREDITORS, LESSORS
from motorledger.sources.xlsx import decode_sheets


def parse_dictionary_rows(files_df: DataFrame) -> DataFrame:
    """Parse both sheets of each workbook, given as ``file_name`` and ``content``, into typed rows.

    ``is_first`` flags the first row per tax ID in a sheet, which takes precedence over duplicates.
    Window partitions never span sheets, so their size is bounded by the XLSX row limit.
    """
    sheet_by_table = create_map(
        *[lit(text) for x in (CREDITORS, LESSORS) for text in (x.table, x.sheet)]
    )
    sheets_df = files_df.select(
        "file_name", "content", explode(sheet_by_table).alias("dictionary", "tab")
    )
    rows_df = CREDITORS.typed_rows(
        decode_sheets(sheets_df, col("tab")), "file_name", "dictionary"
    )
    tax_id_window = Window.partitionBy("file_name", "dictionary", "tax_id")
    is_first = isnotnull("tax_id") & (
        col("sheet_row") == F.min("sheet_row").over(tax_id_window)
    )
    return rows_df.drop("failed_cells").withColumn("is_first", is_first)


def ingest_lender_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the creditor and lessor sheets of all workbooks among the lookup files."""
    files_df = Inputs(spark, input_dir).lookup_files
    return parse_dictionary_rows(files_df.where(col("file_name").endswith(".xlsx")))
