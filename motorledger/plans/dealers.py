"""Transformations for dealer network sales, sites and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from motorledger.functions.dates import month_start
from motorledger.functions.text import (
    normalize_key,
    strip_whitespace,
    uppercase_columns,
    zero_pad,
)
from motorledger.operators.grouping import first_per_key
from motorledger.operators.joins import lookup
from motorledger.operators.sieve import prefiltered_lookup
from motorledger.operators.skew import balanced_lookup
from motorledger.plans.aliases import canonicalize
from motorledger.plans.registrations import first_per_vehicle
from motorledger.settings import Settings
from motorledger.sources.inputs import BUCKET_KEYS, Inputs


def with_sale_keys(sales: DataFrame) -> DataFrame:
    """Add ``vehicle_key`` and ``sale_period``, the first day of the month of sale."""
    period = month_start(col("sale_year"), col("sale_month"))
    return sales.withColumns(
        {"vehicle_key": normalize_key("vehicle_id"), "sale_period": period}
    )


def first_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Return each sold ``vehicle_key`` with the given columns from its first sale."""
    return first_per_vehicle(with_sale_keys(sales), *columns)


def with_first_sale(
    registrations: DataFrame, sales: DataFrame, *columns: str
) -> DataFrame:
    """Add the given columns from the first sale of each ``vehicle_key``.

    Bucketed tables from ``Inputs.by_vehicle`` are deduplicated and joined within their buckets.
    Otherwise, registrations are prefiltered so that only those that may match a sale are shuffled.
    """
    if not all(
        key in table.columns for key in BUCKET_KEYS for table in (registrations, sales)
    ):
        deduped_sales = first_sales(sales, *columns)
        return prefiltered_lookup(
            registrations, deduped_sales, "vehicle_key", keys=with_sale_keys(sales)
        )
    deduped_sales = first_per_key(
        sales.select(*BUCKET_KEYS, "src_row", *columns), *BUCKET_KEYS
    )
    joined = lookup(
        registrations, deduped_sales.drop("src_row"), BUCKET_KEYS, colocated=True
    )
    return joined.drop(*BUCKET_KEYS)


def join_first_registration(
    registrations: DataFrame, sales: DataFrame, *columns: str
) -> DataFrame:
    """Enrich ``first_sales`` output with the given columns from each vehicle's first registration.

    Unregistered vehicles are dropped. The join runs before deduplication because most
    registrations have no matching sale.
    """
    joined = balanced_lookup(registrations, sales, "vehicle_key", "inner")
    return first_per_vehicle(joined, *sales.drop("vehicle_key").columns, *columns)


def recent_sales(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return sales from the cutoff month through the end of the cutoff year.

    Legacy mode uses a fixed year and compares months as zero-padded strings.
    """
    year = col("sale_year")
    month = col("sale_month")
    cutoff = settings.cutoff
    if settings.legacy:
        on_or_after_cutoff = zero_pad(month, 2) >= f"{cutoff.month:02d}"
        return sales.where((year == settings.legacy_sales_year) & on_or_after_cutoff)
    return sales.where((year == cutoff.year) & (month >= cutoff.month))


def with_showroom(
    registrations: DataFrame, sales: DataFrame, aliases: DataFrame, legacy: bool = False
) -> DataFrame:
    """Add the canonical ``showroom`` and the ``site_id`` of each ``vehicle_key``'s first sale.

    Legacy mode deduplicates sales before stripping whitespace, so a registration is duplicated
    for each whitespace variant of its ID.
    """
    sales = sales.withColumns(uppercase_columns("showroom"))
    if legacy:
        raw_id_sales = sales.select("src_row", "vehicle_id", "showroom", "site_id")
        deduped_sales = first_per_key(raw_id_sales, "vehicle_id").select(
            strip_whitespace("vehicle_id").alias("vehicle_key"), "showroom", "site_id"
        )
        joined = prefiltered_lookup(
            registrations, deduped_sales, "vehicle_key", nulls_match=True
        )
    else:
        joined = with_first_sale(registrations, sales, "showroom", "site_id")
    # Apply aliases last: joining them to the sales first would invalidate Spark's size estimate.
    return canonicalize(joined, "showroom", aliases, "showroom")


def deduplicate_sites(sites: DataFrame) -> DataFrame:
    """Return the first row for each non-null ``site_id``."""
    return first_per_key(sites.where(col("site_id").isNotNull()), "site_id").drop(
        "src_row"
    )


def with_site(df: DataFrame, sites: DataFrame, legacy: bool = False) -> DataFrame:
    """Add the site name and location for ``site_id``.

    Legacy mode duplicates a row for each distinct record of its site and uses a null-safe join.
    """
    site_lookup = (
        sites.drop("src_row").distinct() if legacy else deduplicate_sites(sites)
    )
    return balanced_lookup(df, site_lookup, "site_id", nulls_match=legacy)


def canonical_zones(showroom_zones: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return distinct uppercase zone assignments, with showrooms spelled as in the site table."""
    zones = showroom_zones.select("showroom", "finance_zone", "market_type")
    zones = zones.withColumns(uppercase_columns(*zones.columns))
    return canonicalize(zones, "showroom", aliases, "zone").distinct()


def site_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every distinct site with each finance zone and market type assigned to its name.

    The two tables share no ID, so the join key is the uppercase name. Unmatched sites are kept
    with null zone columns.
    """
    inputs = Inputs(spark, input_dir)
    sites = (
        inputs.sites.drop("src_row")
        .distinct()
        .withColumn("showroom", upper("site_name"))
    )
    return lookup(
        sites, canonical_zones(inputs.showroom_zones, inputs.name_aliases), "showroom"
    )
