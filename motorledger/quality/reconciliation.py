"""Reconciliation of the registry against the dealer network's sales and the lien history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    upper,
    when,
)

from motorledger.functions.dates import months_apart
from motorledger.functions.flags import is_yes
from motorledger.operators.grouping import count_by
from motorledger.operators.skew import balanced_lookup
from motorledger.operators.stacking import union_tables
from motorledger.plans.aliases import alias_brands
from motorledger.plans.dealers import first_sales, recent_sales
from motorledger.plans.registrations import (
    current_registrations,
    market_registrations,
    with_vehicle_period,
)
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources.inputs import Inputs


def reconcile_sales_registrations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each vehicle's first sale to its first registration with a full outer join.

    This identifies sales that were never registered, network-brand registrations with no reported
    sale, and sales whose vehicle id is registered under another brand.
    """
    inputs = Inputs(spark, input_dir)
    sales = first_sales(inputs.dealer_sales, "src_row", "dealer", "sale_period")
    registrations = alias_brands(
        current_registrations(inputs, settings), inputs.name_aliases
    )
    # Fixed-width values keep this a hash aggregate, and the join reuses its partitioning.
    first_registrations = registrations.groupBy("vehicle_key").agg(
        F.min("src_row").alias("registration_row"),
        min_by(col("brand") == settings.network_brand, "src_row").alias("own_brand"),
        min_by("reg_period", "src_row").alias("reg_period"),
    )
    joined_df = sales.withColumnRenamed("src_row", "sale_row").join(
        first_registrations.where(isnotnull("vehicle_key")), "vehicle_key", "full"
    )
    status = (
        when(isnull("registration_row"), "sale_only")
        .when(isnull("sale_row"), "registration_only")
        .when(col("own_brand"), "matched")
        .otherwise("other_brand")
    )
    return joined_df.where(isnotnull("sale_row") | col("own_brand")).select(
        "vehicle_key",
        status.alias("status"),
        "sale_row",
        "registration_row",
        upper("dealer").alias("dealer"),
        months_apart("sale_period", "reg_period").alias("lag_months"),
    )


def reconcile_history_liens(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the liens found in the history, the registry or both, per month and lienholder.

    The ledger unions the monthly files with the history, so a lien in both is ``counted_twice``.
    """
    inputs = Inputs(spark, input_dir)
    keys = ["vehicle_key", "reg_period", "tax_id"]
    history = with_vehicle_period(inputs.lien_history).withColumn(
        "source", lit("history")
    )
    registry = current_registrations(inputs, settings).where(is_yes("lien_2"))
    file_type = when(isnull("file_month"), "yearly").otherwise("monthly")
    registry = registry.withColumns({"tax_id": col("creditor_id"), "source": file_type})
    combined_df = union_tables(
        history.select(*keys, "source"), registry.select(*keys, "source")
    )
    liens = combined_df.groupBy(*keys).agg(
        *[
            bool_or(col("source") == s).alias(s)
            for s in ("history", "yearly", "monthly")
        ]
    )
    in_history = col("history")
    in_registry = col("yearly") | col("monthly")
    return (
        liens.dropna(subset=keys)
        .groupBy("reg_period", "tax_id")
        .agg(
            count_if(in_history & in_registry).alias("in_both"),
            count_if(~in_registry).alias("history_only"),
            count_if(~in_history).alias("registry_only"),
            count_if(in_history & col("monthly")).alias("counted_twice"),
        )
    )


def legacy_join_inflation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much the legacy dealer join's fan-out inflates units per brand and month.

    That join duplicates a registration for every recent sale with its id, and matches null ids.
    Here sales are pre-aggregated per id and used as weights, so the duplicates are never generated.
    """
    inputs = Inputs(spark, input_dir)
    sale_counts = count_by(
        recent_sales(inputs.dealer_sales, settings), "vehicle_id", name="matches"
    )
    registrations = alias_brands(
        market_registrations(inputs, settings), inputs.name_aliases
    )
    weight = coalesce("matches", lit(1))
    is_null_id = isnull("vehicle_id")
    return (
        balanced_lookup(registrations, sale_counts, "vehicle_id", nulls_match=True)
        .groupBy("brand", "reg_period")
        .agg(
            count("*").alias("units"),
            F.sum(weight).alias("legacy_units"),
            F.sum(when(is_null_id, weight - 1).otherwise(0)).alias("extra_from_nulls"),
            F.sum(when(is_null_id, 0).otherwise(weight - 1)).alias(
                "extra_from_repeats"
            ),
        )
    )
