"""Safe date construction and parsing. Invalid dates return null, even in ANSI mode."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    dayofmonth,
    find_in_set,
    last_day,
    lit,
    make_date,
    months_between,
    regexp_replace,
    rlike,
    substring,
    upper,
    when,
)

FIRST_YEAR, LAST_YEAR = 1000, 9999
MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month. Cardinality is bounded at 108,000 distinct months."""
    is_valid = year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12)
    return when(is_valid, make_date(year, month, lit(1)))


def day_in_month(first_day: Column, day: Column) -> Column:
    """Return the date of ``day`` in the month starting on ``first_day``."""
    is_valid = day.between(1, dayofmonth(last_day(first_day)))
    return when(is_valid, date_add(first_day, day - 1))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer year, month and day columns."""
    return day_in_month(month_start(year, month), day)


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the months between two month-start dates; negative if ``end`` precedes ``start``."""
    return months_between(end, start).cast("int")


def parse_numeric_file_date(file_name: Column | str) -> Column:
    """The date of a file whose name begins with ``DD.MMYYYY``, like ``15.032022.xlsx``."""
    iso_date = regexp_replace(
        substring(file_name, 1, 9), r"(..)\.(..)(....)", "$3-$2-$1"
    )
    # Check the format first: a failed try_cast incurs the cost of an exception per row.
    return when(
        rlike(file_name, lit(r"\A\d\d\.\d\d[1-9]\d{3}")), iso_date.try_cast("date")
    )


def parse_named_file_date(file_name: Column | str, last_month: date) -> Column:
    """Parse the date from a file name such as ``28-Feb.xlsx``.

    The year is inferred so that the date falls in the twelve months ending with ``last_month``.
    """
    month = find_in_set(upper(substring(file_name, 4, 3)), lit(",".join(MONTH_NAMES)))
    year = when(month > last_month.month, last_month.year - 1).otherwise(
        last_month.year
    )
    iso_date = concat_ws(
        "-", year.cast("string"), month.cast("string"), substring(file_name, 1, 2)
    )
    return when(rlike(file_name, lit(r"\A\d\d-[A-Za-z]{3}")), iso_date.try_cast("date"))
