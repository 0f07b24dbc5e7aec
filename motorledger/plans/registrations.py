"""Select the current registration rows and derive their keys and dates.

The registry sends one *yearly* file for each closed year and several month-to-date files for each
open month. A file is *monthly* if its name begins with a date. Within a month, the file whose name
sorts last supersedes the others, even if it has no rows: each extract is a full snapshot of its
month, so an empty one clears that month. Rows that are not superseded are the *current*
registrations.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    make_date,
    struct,
    trunc,
    when,
)

from motorledger.functions.dates import (
    day_in_month,
    month_start,
    parse_numeric_file_date,
)
from motorledger.functions.text import normalize_key
from motorledger.operators.grouping import first_per_key
from motorledger.settings import Settings
from motorledger.sources.inputs import Inputs

DERIVED_COLUMNS = ("file_date", "file_month", "vehicle_key", "reg_period", "reg_date")


class FileNameIndex(NamedTuple):
    """The ``latest`` file per month and the range of yearly names passing the monthly prefilter."""

    latest: dict[date, str]
    lookalikes: tuple[str, str] | None


def with_file_dates(df: DataFrame) -> DataFrame:
    """Add ``file_date`` and ``file_month`` from ``src_file``; both are null for yearly files."""
    dated_df = df.withColumn("file_date", parse_numeric_file_date("src_file"))
    return dated_df.withColumn("file_month", trunc("file_date", "month"))


def monthly_file_prefilter() -> Column:
    """Return a pushdown predicate that keeps all monthly files and lets Parquet skip yearly ones."""
    return col("src_file").between("0", "4")


def with_vehicle_period(df: DataFrame) -> DataFrame:
    """Add ``vehicle_key`` (the ID without whitespace) and ``reg_period`` (the month start)."""
    period = month_start(col("reg_year"), col("reg_month"))
    return df.withColumns(
        {"vehicle_key": normalize_key("vehicle_id"), "reg_period": period}
    )


def with_vehicle_date(registrations: DataFrame) -> DataFrame:
    """Add ``vehicle_key``, ``reg_period`` and the registration date, ``reg_date``."""
    reg_date = day_in_month(col("reg_period"), col("reg_day"))
    return with_vehicle_period(registrations).withColumn("reg_date", reg_date)


def delivered_files(registrations: DataFrame) -> DataFrame:
    """Return each distinct ``src_file`` with its file dates, scanning only that column."""
    return with_file_dates(registrations.select("src_file").distinct())


def filter_current_files(files: DataFrame) -> DataFrame:
    """Filter a file listing with file dates to the yearly files and each month's latest file.

    This uses a top-1 window over a computed key. Catalyst would push an aggregate, or a later
    filter on the month, below the distinct file listing and then parse the name in every row.
    """
    yearly_name = when(isnull("file_date"), col("src_file"))
    window = Window.partitionBy(struct("file_month", yearly_name))
    row_number = F.row_number().over(window.orderBy(desc("src_file")))
    return files.withColumn("place", row_number).where(col("place") == 1).drop("place")


def file_names(inputs: Inputs) -> FileNameIndex:
    """Build the file name index used to select current rows, collecting one row per month."""
    files = delivered_files(inputs.registration_files().where(monthly_file_prefilter()))
    # The count stops Catalyst from merging this with the distinct and parsing every row's name.
    month_stats = files.groupBy("file_month").agg(
        F.min("src_file"), F.max("src_file"), count("*")
    )
    name_ranges = {
        month: (min_name, max_name)
        for month, min_name, max_name, _ in month_stats.collect()
    }
    yearly_range = name_ranges.pop(None, None)
    return FileNameIndex(
        {month: bounds[1] for month, bounds in sorted(name_ranges.items())},
        yearly_range,
    )


def latest_files(inputs: Inputs, settings: Settings) -> dict[date, str]:
    """Return the latest file name for each reported month. The file listing is cached per run."""
    latest = inputs.once(file_names).latest
    periods = settings.periods
    return {
        month: name
        for month, name in latest.items()
        if periods is None or month in periods
    }


def drop_superseded_files(df: DataFrame) -> DataFrame:
    """Keep rows from yearly files and each month's latest file, and add their file dates."""
    latest = filter_current_files(delivered_files(df)).where(isnotnull("file_date"))
    # One row per calendar month is safe to broadcast regardless of table size.
    return (
        df.join(broadcast(latest), "src_file", "left")
        .where(isnotnull("file_month") | parse_numeric_file_date("src_file").isNull())
        .select(*df.columns, "file_date", "file_month")
    )


def current_registrations(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the current registrations in all market classes, with ``DERIVED_COLUMNS`` added.

    Files are filtered by name comparison so that Parquet predicate pushdown skips superseded ones.
    """
    file_name = col("src_file")
    latest = latest_files(inputs, settings)
    is_latest = file_name.isin(*latest.values())
    yearly_range = inputs.once(file_names).lookalikes
    is_known_current = is_latest | ~monthly_file_prefilter()
    if yearly_range:
        df = inputs.registrations.where(
            is_known_current | file_name.between(*yearly_range)
        )
        df = df.where(is_known_current | parse_numeric_file_date(file_name).isNull())
    else:
        df = inputs.registrations.where(is_known_current)
    # The latest file names are known to contain valid dates, so no validation is needed.
    date_parts = [
        file_name.substr(*span).cast("int") for span in ((6, 4), (4, 2), (1, 2))
    ]
    dated_df = df.withColumn("file_date", when(is_latest, make_date(*date_parts)))
    return with_vehicle_date(
        dated_df.withColumn("file_month", trunc("file_date", "month"))
    )


def monthly_registrations(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the current registrations from monthly files."""
    is_latest = col("src_file").isin(*latest_files(inputs, settings).values())
    return current_registrations(inputs, settings).where(is_latest)


def in_market(settings: Settings) -> Column:
    """Return a predicate for registrations in the reported market."""
    return col("market_class").isin(*settings.market_classes)


def market_registrations(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the current registrations in the reported market."""
    return current_registrations(inputs, settings).where(in_market(settings))


def first_per_vehicle(df: DataFrame, *columns: str) -> DataFrame:
    """Return each non-null ``vehicle_key`` with the given columns from its first row."""
    required_columns = dict.fromkeys(["vehicle_key", "src_row", *columns])
    deduped = first_per_key(df.select(*required_columns), "vehicle_key")
    return deduped.where(col("vehicle_key").isNotNull()).select("vehicle_key", *columns)
