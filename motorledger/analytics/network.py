"""Financing metrics for dealer network sales, by dealer, zone, cohort and site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    upper,
    when,
)

from motorledger.functions.dates import months_apart
from motorledger.functions.flags import is_credit, is_financed, is_lease, is_yes
from motorledger.functions.text import uppercase_columns
from motorledger.operators.grouping import count_by, first_per_key
from motorledger.operators.joins import lookup
from motorledger.operators.nearby import sum_within_radius
from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup
from motorledger.plans.dealers import (
    canonical_zones,
    first_sales,
    join_first_registration,
    deduplicate_sites,
)
from motorledger.plans.lenders import with_creditor_name
from motorledger.plans.registrations import current_registrations, market_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources.inputs import Inputs


def top_lenders_per_dealer(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    places: int = 3,
) -> DataFrame:
    """Return the top lenders by financed sales for each dealer and quarter.

    Each vehicle is counted once, using its first sale and first registration.
    """
    inputs = Inputs(spark, input_dir)
    sales = first_sales(inputs.dealer_sales, "dealer", "sale_period").dropna()
    registrations = current_registrations(inputs, settings)
    registrations = registrations.withColumn(
        "creditor_id", when(is_financed(), col("creditor_id"))
    )
    vehicles = join_first_registration(registrations, sales, "creditor_id")
    enriched = with_creditor_name(
        vehicles, inputs.creditors.withColumns(uppercase_columns("entity"))
    )
    counts = count_by(
        enriched.where(isnotnull("creditor_name")),
        upper("dealer").alias("dealer"),
        trunc("sale_period", "quarter").alias("sale_quarter"),
        col("creditor_name").alias("lender"),
    )
    quarter_window = Window.partitionBy("dealer", "sale_quarter")
    return counts.select(
        "dealer",
        "sale_quarter",
        row_number()
        .over(quarter_window.orderBy(desc("units"), "lender"))
        .alias("place"),
        "lender",
        "units",
        (col("units") / F.sum("units").over(quarter_window)).alias("share"),
    ).where(col("place") <= places)


def finance_zone_mix(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the network's leased, credit and unfinanced vehicles per month, zone and market type.

    A showroom mapped to several zones uses the first in sort order, to avoid double counting.
    """
    inputs = Inputs(spark, input_dir)
    nulls_last = [
        isnull("finance_zone"),
        "finance_zone",
        isnull("market_type"),
        "market_type",
    ]
    zones = canonical_zones(inputs.showroom_zones, inputs.name_aliases)
    zones = first_per_key(zones, "showroom", order=nulls_last)
    sites = deduplicate_sites(inputs.sites).select(
        "site_id", upper("site_name").alias("showroom")
    )
    sales = first_sales(inputs.dealer_sales, "site_id")
    sold_vehicles = balanced_lookup(
        market_registrations(inputs, settings), sales, "vehicle_key", "inner"
    )
    conditions = {
        "lease_units": is_lease(),
        "credit_units": is_credit(),
        "unfinanced_units": ~is_financed(),
    }
    # Pre-aggregate to one row per site and month so that large sites do not skew the joins below.
    site_counts = sold_vehicles.groupBy("reg_period", "site_id").agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return (
        site_counts.transform(lookup, sites, "site_id")
        .transform(lookup, zones, "showroom")
        .groupBy("reg_period", "finance_zone", "market_type")
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )


def cohort_lien_curve(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 6,
) -> DataFrame:
    """Compute cumulative registrations and liens for each monthly sales cohort."""
    inputs = Inputs(spark, input_dir)
    sales = first_sales(inputs.dealer_sales, "sale_period").dropna()
    first_periods = (
        current_registrations(inputs, settings)
        .groupBy("vehicle_key")
        .agg(
            F.min("reg_period").alias("registered_in"),
            F.min(when(is_yes("lien_1"), col("reg_period"))).alias("lien_in"),
        )
    )
    lag_counts = count_by(
        sales.join(first_periods, "vehicle_key", "left"),
        "sale_period",
        months_apart("sale_period", "registered_in").alias("registered"),
        months_apart("sale_period", "lien_in").alias("with_lien"),
    )
    cumulative_counts = [
        F.sum(when(col(lag) <= col("months_after"), col("units")).otherwise(0)).alias(
            lag
        )
        for lag in ("registered", "with_lien")
    ]
    return (
        lag_counts.withColumn("months_after", explode(sequence(lit(0), lit(months))))
        .where(add_months("sale_period", "months_after") <= settings.as_of)
        .groupBy("sale_period", "months_after")
        .agg(F.sum("units").alias("cohort_size"), *cumulative_counts)
        .withColumn("lien_rate", col("with_lien") / col("cohort_size"))
    )


def site_neighbour_benchmark(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    radius_km: float = 50,
) -> DataFrame:
    """Compare each site's financing rate with the pooled rate of other sites within a radius."""
    inputs = Inputs(spark, input_dir)
    financed = current_registrations(inputs, settings).where(is_financed())
    financed = financed.select("vehicle_key", lit(1).alias("financed")).distinct()
    site_counts = (
        first_sales(inputs.dealer_sales, "site_id")
        .join(financed, "vehicle_key", "left")
        .groupBy("site_id")
        .agg(count("*").alias("vehicles"), count("financed").alias("financed"))
    )
    has_valid_coords = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    sites = (
        deduplicate_sites(inputs.sites)
        .where(has_valid_coords)
        .select("site_id", "latitude", "longitude")
    )
    sites = (
        sites.join(site_counts, "site_id", "left").fillna(0).withColumn("sites", lit(1))
    )
    measures = ["sites", "vehicles", "financed"]
    neighbour_totals = {name: col(f"nearby_{name}") - col(name) for name in measures}
    return sum_within_radius(materialize(sites), measures, radius_km).select(
        "site_id",
        "vehicles",
        try_divide("financed", "vehicles").alias("financing_rate"),
        neighbour_totals["sites"].alias("neighbours"),
        neighbour_totals["vehicles"].alias("neighbour_vehicles"),
        try_divide(neighbour_totals["financed"], neighbour_totals["vehicles"]).alias(
            "neighbour_rate"
        ),
    )
