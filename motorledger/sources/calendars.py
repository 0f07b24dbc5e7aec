"""Ingest working-day calendars from delimited files with varying separators and column order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    get,
    isnotnull,
    isnull,
    when,
)

from motorledger.functions.dates import date_from_parts
from motorledger.operators.grouping import first_per_key
from motorledger.operators.scratch import materialize, scratch_scope
from motorledger.operators.skew import balanced_lookup
from motorledger.sinks.store import Store
from motorledger.sources.delimited import parse_fields, read_chunks, split_records
from motorledger.sources.files import file_name_of, list_files
from motorledger.sources.layouts import WORK_CALENDAR


def parse_calendar_lines(files_df: DataFrame) -> DataFrame:
    """Parse whole files or chunks, each with a ``file_name``, into one row per non-empty data line.

    The first line must contain all five headers. ``reason`` holds the rejection reason, or null for
    valid lines.
    """
    headers = WORK_CALENDAR.by_header
    records_df = materialize(split_records(files_df))
    records_df = records_df.withColumn("fields", parse_fields("record"))
    indexes = [array_position("fields", header).cast("int") - 1 for header in headers]
    layouts_df = records_df.where("record_no = 1").select(
        "file", array(*indexes).alias("indexes")
    )
    data_df = records_df.where((col("record_no") > 1) & (col("record") != ""))
    value_cols = {
        name: get("fields", get("indexes", index)).try_cast(WORK_CALENDAR.types[name])
        for index, name in enumerate(headers.values())
    }
    cal_date = date_from_parts(col("cal_year"), col("cal_month"), col("cal_day"))
    line_cols = col("record_no").cast("int").alias("line_no"), col("record").alias(
        "line"
    )
    reason = when(array_min("indexes") < 0, "bad_header").when(
        isnull("cal_date"), "bad_date"
    )
    return (
        balanced_lookup(data_df, materialize(layouts_df), "file", spread_by="record_no")
        .withColumns(value_cols)
        .withColumn("cal_date", cal_date)
        .select(
            "file.file_name",
            *line_cols,
            *value_cols,
            "cal_date",
            reason.alias("reason"),
        )
    )


def load_calendars(files_df: DataFrame, store: Store) -> DataFrame:
    """Write the ``calendar`` and ``rejected_lines`` tables, and return ``calendar``.

    The calendar is deduplicated by date, keeping the first row by file name and then line number.
    """
    with scratch_scope(), store.release() as release:
        lines_df = materialize(parse_calendar_lines(files_df))
        valid_df = lines_df.where(isnull("reason"))
        rejected_df = lines_df.where(isnotnull("reason"))
        days_df = valid_df.select(
            "cal_date", "is_working_day", "day_note", "file_name", "line_no"
        )
        deduplicated_df = first_per_key(
            days_df, "cal_date", order=["file_name", "line_no"]
        )
        release.replace("calendar", deduplicated_df.drop("line_no"))
        release.replace(
            "rejected_lines",
            rejected_df.select("file_name", "line_no", "line", "reason"),
        )
    return store.read("calendar")


def ingest_calendars(
    spark: SparkSession, calendar_dir: str, output_dir: str
) -> DataFrame:
    """Load all files under a directory as working-day calendars."""
    files_df = list_files(spark, calendar_dir).select(
        "path", file_name_of("path").alias("file_name")
    )
    with scratch_scope():
        return load_calendars(
            read_chunks(files_df, calendar_dir), Store(spark, output_dir)
        )
