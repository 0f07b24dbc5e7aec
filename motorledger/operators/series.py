"""Helpers for monthly and daily time series that may have gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, month, sort_array, year

from motorledger.operators.joins import lookup


def distinct_dates(df: DataFrame, date_column: str) -> Column:
    """Return a scalar subquery with the distinct non-null dates of a column as a sorted array.

    Explode the array to fill gaps in a time series. Its size is bounded by the date range.
    """
    return df.agg(sort_array(collect_set(date_column))).scalar()


def fill_missing_dates(
    counts: DataFrame, series_keys: Sequence[str], date_column: str, dates: Column
) -> DataFrame:
    """Return one row per series and date in ``dates``, filling missing ``units`` with 0."""
    grid = counts.select(*series_keys).distinct().withColumn("_dates", dates)
    grid = grid.select(*series_keys, explode("_dates").alias(date_column))
    return lookup(grid, counts, [*series_keys, date_column], nulls_match=True).fillna(
        {"units": 0}
    )


def lag_by_months(
    value_column: str, months: int, period_column: str, series_keys: Sequence[str]
) -> Column:
    """Return the series' value exactly ``months`` calendar months earlier, or null if missing.

    Unlike ``lag``, the offset is in months rather than rows, so gaps do not shift the result.
    """
    month_index = year(period_column) * 12 + month(period_column)
    lag_window = (
        Window.partitionBy(*series_keys)
        .orderBy(month_index)
        .rangeBetween(-months, -months)
    )
    return F.max(value_column).over(lag_window)


def array_median(values: Column, size: int) -> Column:
    """Return the median of an array of ``size`` numbers, averaging the middle two if even."""
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
