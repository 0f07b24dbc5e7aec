"""Time series of registration volumes.

Every series is aggregated first, so gap filling and windows process one row per day or month. This
avoids skew even when one brand or department accounts for a third of all registrations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    size,
    struct,
    transform,
    trunc,
    try_divide,
    upper,
    when,
    year,
)

from motorledger.operators.grouping import count_by, sum_units
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.operators.series import (
    distinct_dates,
    array_median,
    fill_missing_dates,
    lag_by_months,
)
from motorledger.plans.aliases import alias_brands
from motorledger.plans.registrations import current_registrations, market_registrations
from motorledger.plans.workdays import working_days
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources.inputs import Inputs


def brand_growth(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly units, year-to-date totals and year-over-year growth per brand and fuel."""
    inputs = Inputs(spark, input_dir)
    series_keys = ["brand", "fuel"]
    registrations = alias_brands(
        market_registrations(inputs, settings), inputs.name_aliases
    )
    counts = materialize(count_by(registrations, "reg_period", *series_keys)).where(
        isnotnull("reg_period")
    )
    totals = sum_units(counts, "reg_period").withColumnRenamed("units", "market")
    filled = fill_missing_dates(
        counts, series_keys, "reg_period", distinct_dates(counts, "reg_period")
    )
    ytd_window = Window.partitionBy(*series_keys, year("reg_period")).orderBy(
        "reg_period"
    )
    prev_year_units = col("units_year_before")
    return (
        lookup(filled, totals, "reg_period")
        .select(
            "reg_period",
            *series_keys,
            "units",
            (col("units") / col("market")).alias("market_share"),
            F.sum("units").over(ytd_window).alias("year_to_date"),
            lag_by_months("units", 12, "reg_period", series_keys).alias(
                "units_year_before"
            ),
        )
        .withColumn(
            "growth", try_divide(col("units") - prev_year_units, prev_year_units)
        )
    )


def working_day_pace(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each brand's month-to-date units with the prior month and project the monthly total.

    Months are aligned by working day number. A registration on a non-working day is assigned to the
    next working day in its month, or to the month's last working day if none follows.
    """
    inputs = Inputs(spark, input_dir)
    month_window = Window.partitionBy("month")
    date_window = month_window.orderBy("work_date")
    is_last_workday = lead("work_date").over(date_window).isNull()
    workdays = working_days(inputs.work_calendar).withColumn(
        "month", trunc("work_date", "month")
    )
    workdays = workdays.withColumns(
        {
            "working_day_no": row_number().over(date_window),
            "working_days": count("*").over(month_window),
            "covers_until": when(is_last_workday, last_day("month")).otherwise(
                col("work_date")
            ),
        }
    ).where(col("work_date") <= settings.as_of)

    registrations = alias_brands(
        market_registrations(inputs, settings), inputs.name_aliases
    )
    # The collected array is bounded: at most 31 daily counts per brand and month.
    counts_by_month = (
        count_by(registrations, "brand", "reg_date")
        .groupBy("brand", trunc("reg_date", "month").alias("month"))
        .agg(collect_list(struct("reg_date", "units")).alias("counts"))
    )
    mtd_counts = F.filter("counts", lambda day: day["reg_date"] <= col("covers_until"))
    mtd_sum = aggregate(
        mtd_counts, lit(0).cast("long"), lambda acc, day: acc + day["units"]
    )
    mtd = col("month_to_date")
    brand_month_window = Window.partitionBy("brand", "month").orderBy("work_date")
    prev_day_mtd = lag(mtd, 1, 0).over(brand_month_window)
    prev_month_mtd = lag_by_months(
        "month_to_date", 1, "month", ["brand", "working_day_no"]
    )
    return (
        lookup(counts_by_month, workdays, "month", "inner")
        .withColumn("month_to_date", mtd_sum)
        .repartition("brand")
        .select(
            "brand",
            "work_date",
            "working_day_no",
            (mtd - prev_day_mtd).alias("units"),
            mtd,
            prev_month_mtd.alias("previous_month_to_date"),
            (mtd / col("working_day_no") * col("working_days")).alias(
                "projected_units"
            ),
        )
    )


def daily_volume_anomalies(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    history_days: int = 20,
    spreads: float = 5,
) -> DataFrame:
    """Flag working days with anomalous department volumes, such as outages or duplicate loads.

    The baseline is the median of the preceding ``history_days`` working days. A day is anomalous if
    it differs from the baseline by more than ``spreads`` times their median absolute deviation
    (floored at 1). Both statistics are robust to earlier anomalies.
    """
    inputs = Inputs(spark, input_dir)
    counts = count_by(
        current_registrations(inputs, settings),
        upper("department").alias("department"),
        col("reg_date").alias("work_date"),
    )
    counts = materialize(counts).dropna()
    start_date = counts.agg(F.min("work_date")).scalar()
    workdays = working_days(inputs.work_calendar)
    workdays = workdays.where(col("work_date").between(start_date, lit(settings.as_of)))
    filled = fill_missing_dates(
        counts, ["department"], "work_date", distinct_dates(workdays, "work_date")
    )

    lookback_window = (
        Window.partitionBy("department")
        .orderBy("work_date")
        .rowsBetween(-history_days, -1)
    )
    baseline = col("usual_units")
    deviations = transform("history", lambda units: F.abs(units - baseline))
    threshold = spreads * greatest("spread", lit(1.0))
    return (
        filled.withColumn("history", collect_list("units").over(lookback_window))
        .where(size("history") == history_days)
        .withColumn("usual_units", array_median(col("history"), history_days))
        .withColumn("spread", array_median(deviations, history_days))
        .withColumn("is_anomaly", F.abs(col("units") - baseline) > threshold)
        .drop("history")
    )
