"""Clean and join the working-day calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from motorledger.functions.dates import date_from_parts
from motorledger.operators.grouping import first_per_key
from motorledger.operators.joins import lookup

_DATE_PARTS = ("cal_year", "cal_month", "cal_day")


def clean_calendar(calendar: DataFrame, legacy: bool = False) -> DataFrame:
    """Build ``cal_date`` and keep the first row per valid date; other columns pass through.

    Legacy mode keeps duplicate and invalid dates.
    """
    cal_date = date_from_parts(*map(col, _DATE_PARTS))
    days = calendar.select(cal_date.alias("cal_date"), "*").drop(*_DATE_PARTS)
    if not legacy:
        days = first_per_key(days.where(col("cal_date").isNotNull()), "cal_date")
    return days.drop("src_row")


def working_days(calendar: DataFrame) -> DataFrame:
    """Return one ``work_date`` row per working day."""
    days = clean_calendar(calendar).where(col("is_working_day") == 1)
    return days.select(col("cal_date").alias("work_date"))


def with_calendar(
    report: DataFrame, calendar: DataFrame, legacy: bool = False
) -> DataFrame:
    """Add the calendar columns for ``reg_date``. Call this after aggregating to join fewer rows."""
    days = clean_calendar(calendar, legacy).withColumnRenamed("cal_date", "reg_date")
    return lookup(report, days, "reg_date", nulls_match=legacy)
