"""Market share, concentration and penetration metrics for vehicle lending.

All windows run over pre-aggregated counts, so partition size is bounded by the lender dictionary
and the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    date_sub,
    desc,
    grouping,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    posexplode,
    rank,
    sequence,
    struct,
    trunc,
    try_divide,
    upper,
    when,
)

from motorledger.functions.flags import is_credit, is_financed, is_lease, is_yes
from motorledger.functions.text import uppercase_columns
from motorledger.operators.grouping import count_by, aggregate_after_shuffle
from motorledger.operators.series import lag_by_months
from motorledger.plans.aliases import alias_brands
from motorledger.plans.lenders import classify_financing, with_creditor_name
from motorledger.plans.registrations import current_registrations, market_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources.inputs import Inputs


def lender_market_share(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank lenders by their share of each brand's financed vehicles per month.

    ``share_change`` is the month-over-month difference. It is null if the brand had no financed
    vehicles in the previous month.
    """
    inputs = Inputs(spark, input_dir)
    financed = (
        market_registrations(inputs, settings)
        .where(is_financed() & isnotnull("reg_period"))
        .transform(alias_brands, inputs.name_aliases)
        .transform(classify_financing, inputs.creditors)
    )
    market_window = Window.partitionBy("brand", "reg_period")
    # Repartition by brand once so that all the windows below reuse the same shuffle.
    counts = count_by(financed, "reg_period", "brand", "lender").repartition("brand")
    shares = counts.withColumns(
        {
            "share": F.col("units") / F.sum("units").over(market_window),
            "share_rank": rank().over(market_window.orderBy(desc("units"))),
        }
    )
    prev_brand_share = lag_by_months("share", 1, "reg_period", ["brand"])
    prev_lender_share = lag_by_months("share", 1, "reg_period", ["brand", "lender"])
    share_change = F.col("share") - coalesce(prev_lender_share, lit(0.0))
    return shares.withColumn(
        "share_change", when(prev_brand_share.isNotNull(), share_change)
    )


def lender_concentration(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute lender market concentration per department and quarter.

    ``concentration`` is the Herfindahl index: the sum of the lenders' squared shares.
    """
    inputs = Inputs(spark, input_dir)
    liens = current_registrations(inputs, settings).where(is_yes("lien_1"))
    liens = with_creditor_name(
        liens, inputs.creditors.withColumns(uppercase_columns("entity"))
    )
    counts = count_by(
        liens,
        upper("department").alias("department"),
        trunc("reg_period", "quarter").alias("reg_quarter"),
        "creditor_name",
        name="liens",
    ).dropna(subset=["reg_quarter", "creditor_name"])
    window = Window.partitionBy("department", "reg_quarter")
    preceding_liens = F.sum("liens").over(
        window.orderBy(desc("liens"), "creditor_name")
    ) - F.col("liens")
    return (
        counts.withColumns(
            {"total": F.sum("liens").over(window), "ahead": preceding_liens}
        )
        .groupBy("department", "reg_quarter")
        .agg(
            F.sum("liens").alias("units"),
            count("*").alias("lenders"),
            F.sum((F.col("liens") / F.col("total")) ** 2).alias("concentration"),
            min_by("creditor_name", "ahead").alias("leader"),
            count_if(F.col("ahead") * 5 < F.col("total") * 4)
            .cast("int")
            .alias("lenders_for_80"),
        )
    )


def financing_penetration_rollup(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up yearly financing penetration from municipality to national level.

    Within each area, a vehicle is attributed to its first municipality in sort order. This makes
    the distinct vehicle count additive, so the rollup only needs municipality-level totals.
    """
    geo_cols = ("sales_zone", "department", "municipality")
    levels = ("nation", "zone", "department", "municipality")
    vehicle_cols = ("reg_year", "vehicle_key")
    count_cols = ("units", "lease_units", "credit_units")
    grouping_sets = {
        level: ["reg_year", *geo_cols[:depth]] for depth, level in enumerate(levels)
    }
    df = market_registrations(Inputs(spark, input_dir), settings).where(
        isnotnull("reg_year")
    )
    df = df.withColumns(uppercase_columns(*geo_cols)).select(
        *vehicle_cols, *geo_cols, is_lease().alias("lease"), is_credit().alias("credit")
    )

    def is_first_in(area_cols: list[str]) -> Column:
        prev_area = lag(struct(*area_cols)).over(
            Window.partitionBy(*vehicle_cols).orderBy(*geo_cols)
        )
        return (
            isnotnull("vehicle_key") & ~prev_area.eqNullSafe(struct(*area_cols))
        ).cast("int")

    def flag_first_occurrences(shuffled_df: DataFrame) -> DataFrame:
        counts = shuffled_df.groupBy(*vehicle_cols, *geo_cols).agg(
            count("*").alias("units"),
            count_if("lease").alias("lease_units"),
            count_if("credit").alias("credit_units"),
        )
        return counts.withColumns(
            {f"first_in_{n}": is_first_in(cols) for n, cols in grouping_sets.items()}
        )

    def select_by_level(values: list[Column]) -> Column:
        rollup_cases = [
            when(grouping(col) == 1, value) for col, value in zip(geo_cols, values)
        ]
        return coalesce(*rollup_cases, values[-1])

    flag_cols = [f"first_in_{level}" for level in levels]
    measures = {name: F.sum(name) for name in count_cols} | {
        "penetration": (F.sum("lease_units") + F.sum("credit_units")) / F.sum("units"),
        "vehicles": select_by_level([F.sum(name) for name in flag_cols]),
    }
    geo_level = select_by_level([lit(name) for name in levels])
    return (
        aggregate_after_shuffle(df, vehicle_cols, flag_first_occurrences)
        .groupBy("reg_year", *geo_cols)
        .agg(*[F.sum(name).alias(name) for name in (*count_cols, *flag_cols)])
        .groupingSets(list(grouping_sets.values()), "reg_year", *geo_cols)
        .agg(
            geo_level.alias("geo_level"),
            *[value.alias(name) for name, value in measures.items()],
        )
        .select("reg_year", "geo_level", *geo_cols, *measures)
    )


def rolling_financing_rate(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute gap-filled rolling 7-day and 30-day totals and the financing rate per department."""
    registrations = market_registrations(Inputs(spark, input_dir), settings)
    daily = registrations.groupBy(
        upper("department").alias("department"), "reg_date"
    ).agg(count("*").alias("units"), count_if(is_financed()).alias("financed"))
    date_window = Window.partitionBy("department").orderBy("reg_date")
    gap_end = coalesce(date_sub(lead("reg_date").over(date_window), 1), "reg_date")
    exploded_dates = posexplode(sequence("reg_date", "gap_end")).alias(
        "days_into_gap", "reg_date"
    )
    is_observed = (F.col("days_into_gap") == 0).cast("int")
    series = (
        daily.where(isnotnull("reg_date"))
        .withColumn("gap_end", gap_end)
        .select("department", "units", "financed", exploded_dates)
        .withColumns(
            {name: F.col(name) * is_observed for name in ("units", "financed")}
        )
    )
    window_7d = date_window.rowsBetween(-6, 0)
    window_30d = date_window.rowsBetween(-29, 0)
    return series.select(
        "department",
        "reg_date",
        "units",
        F.sum("units").over(window_7d).alias("units_7d"),
        F.sum("units").over(window_30d).alias("units_30d"),
        F.sum("financed").over(window_30d).alias("financed_30d"),
    ).withColumn("financing_rate_30d", try_divide("financed_30d", "units_30d"))
