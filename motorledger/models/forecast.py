"""Daily registration forecast: each brand's level multiplied by market-wide seasonality.

Seasonality is the mean market volume for each day type. Pooling it across all brands keeps it
stable for low-volume brands. A brand's level is its volume relative to that seasonality, with recent
days weighted most heavily. Both are plain aggregates, so no per-brand model needs to be fitted.

Every training row is used. Days are weighted by their month's total volume, so a nearly empty month
introduced by a mistyped date is not mistaken for a drop in demand.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    floor,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from motorledger.operators.grouping import count_by, sum_units
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.plans.aliases import alias_brands
from motorledger.plans.registrations import market_registrations
from motorledger.plans.workdays import with_calendar
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs

HALF_LIFE_DAYS = 90
# Shrink each week-of-month estimate toward its day type's overall mean, in case data is sparse.
OTHER_WEEKS_WEIGHT = 0.02
FLAT_FORECAST_DAYS = 28
HORIZON_MONTHS = 2


def forecast_daily_registrations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the ``as_of`` month and the previous month, training on rows dated before both.

    ``actual_units`` is populated up to ``as_of``. The ``forecast_scores`` table stores the total
    absolute error on those days, along with that of a baseline using each brand's 28-day mean.
    """
    inputs = Inputs(spark, input_dir)
    forecast_start = (settings.as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
    train_end = forecast_start - timedelta(days=1)
    forecast_end = date_sub(add_months(lit(forecast_start), HORIZON_MONTHS), 1)
    registrations = alias_brands(
        market_registrations(inputs, settings), inputs.name_aliases
    )
    counts = materialize(count_by(registrations, "brand", "reg_date")).dropna()
    history = counts.where(col("reg_date") <= train_end)
    seasonality = materialize(
        estimate_daily_seasonality(
            history, inputs.work_calendar, train_end, forecast_end
        )
    )

    levels = estimate_brand_levels(history, seasonality, train_end)
    days = levels.withColumn(
        "reg_date", explode(sequence(lit(forecast_start), forecast_end))
    )
    days = lookup(lookup(days, seasonality, "reg_date"), counts, ["brand", "reg_date"])
    actual = when(col("reg_date") <= settings.as_of, coalesce("units", lit(0)))
    forecast = days.select(
        "brand",
        col("reg_date").alias("forecast_date"),
        (col("level") * col("typical")).alias("forecast_units"),
        actual.alias("actual_units"),
        "flat_units",
    )
    with Store(spark, output_dir).release() as release:
        forecast = release.replace("daily_forecast", forecast)
        scores = forecast.agg(
            F.sum("actual_units").alias("actual_units"),
            F.sum(F.abs(col("forecast_units") - col("actual_units"))).alias("error"),
            F.sum(F.abs(col("flat_units") - col("actual_units"))).alias(
                "baseline_error"
            ),
        )
        release.replace("forecast_scores", scores)
    return forecast.drop("flat_units")


def estimate_daily_seasonality(
    history: DataFrame, calendar: DataFrame, train_end: date, forecast_end: Column
) -> DataFrame:
    """Return the ``typical`` volume and a ``weight`` for each day of the history and the horizon.

    There are four day types: working days, and non-working Saturdays, Sundays and weekday holidays.
    Each type is further split by week of the month, because dealers push sales at month end. The
    weight is 0 after ``train_end``.
    """
    daily_totals = sum_units(history, "reg_date")
    month_start = trunc("reg_date", "month").alias("first")
    months = sum_units(daily_totals, month_start).select(
        "first", last_day("first"), "units"
    )
    horizon = lit(train_end + timedelta(days=1)), forecast_end, lit(0)
    date_ranges = months.union(history.sparkSession.range(1).select(*horizon))
    date_ranges = date_ranges.toDF("first", "last", "volume")
    days = date_ranges.select(
        explode(sequence("first", "last")).alias("reg_date"), "volume"
    )
    days = lookup(with_calendar(days, calendar), daily_totals, "reg_date").fillna(
        {"units": 0}
    )

    weekday = F.weekday("reg_date")
    age_days = datediff(lit(train_end), "reg_date")
    is_working_day = coalesce(col("is_working_day") == 1, weekday < 5)
    day_type = when(~is_working_day, greatest(weekday, lit(4)))
    week_of_month = least(floor((dayofmonth("reg_date") - 1) / 8), lit(3))
    days = days.withColumns({"kind": day_type, "week": week_of_month})

    def smoothed_sum(value: Column) -> Column:
        weighted_sum = F.sum(col("volume").cast("double") * value)
        day_type_sum = weighted_sum.over(Window.partitionBy("kind"))
        return (
            weighted_sum.over(Window.partitionBy("kind", "week"))
            + OTHER_WEEKS_WEIGHT * day_type_sum
        )

    typical = zeroifnull(try_divide(smoothed_sum(col("units")), smoothed_sum(lit(1))))
    weight = col("volume") * F.pow(0.5, age_days / HALF_LIFE_DAYS)
    return days.select("reg_date", typical.alias("typical"), weight.alias("weight"))


def estimate_brand_levels(
    history: DataFrame, seasonality: DataFrame, train_end: date
) -> DataFrame:
    """Return each brand's seasonally adjusted ``level`` and recent daily mean (``flat_units``)."""
    expected_volume = seasonality.agg(F.sum(col("weight") * col("typical"))).scalar()
    is_recent = datediff(lit(train_end), "reg_date") < FLAT_FORECAST_DAYS
    brand_totals = (
        lookup(history, seasonality, "reg_date")
        .groupBy("brand")
        .agg(
            F.sum(col("weight") * col("units")).alias("weighted"),
            F.sum(when(is_recent, col("units")).otherwise(0)).alias("recent"),
        )
    )
    return brand_totals.select(
        "brand",
        coalesce(try_divide("weighted", expected_volume), lit(0.0)).alias("level"),
        (col("recent") / FLAT_FORECAST_DAYS).alias("flat_units"),
    )
