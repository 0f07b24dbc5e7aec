"""The seven tables of the period job: lender attribution, creditor audit and lien validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, upper, when

from motorledger.functions.text import label, uppercase_columns, zero_pad
from motorledger.operators.grouping import (
    count_by,
    first_per_key,
    aggregate_after_shuffle,
)
from motorledger.operators.joins import lookup
from motorledger.operators.sieve import prefiltered_lookup
from motorledger.operators.skew import SALT_COLUMN, balanced_lookup
from motorledger.plans.aliases import alias_brands
from motorledger.plans.dealers import recent_sales
from motorledger.plans.lenders import (
    attribute_lender,
    with_creditor_name,
    filter_unmapped_creditors,
)
from motorledger.plans.registrations import current_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources.inputs import BUCKET_KEYS, Inputs

# Lien validation labels, as displayed in the dashboards.
WITH_LIEN = "CON PRENDA"
WITHOUT_LIEN = "SIN PRENDA"
CREDIT = "CREDITO"
LEASE = "LEASING"

UNMAPPED_KEYS = ("creditor_id", "report_date")
_MARKET_KEYS = ("report_date", "brand", "sales_zone")
_VALIDATION_KEYS = ("validated_lender", "lien_1", "validated_type")
BRAND_KEYS = (*_MARKET_KEYS, "model_family", "lender", "lien_1", "market_class")
FAMILY_KEYS = (*_MARKET_KEYS, "model_family", *_VALIDATION_KEYS)
DEALER_KEYS = (*_MARKET_KEYS, "dealer", *_VALIDATION_KEYS)
_EXTRACT_COLUMNS = (
    "src_row",
    "creditor_id",
    "vehicle_id",
    "lender",
    "reg_year",
    "reg_month",
    "brand",
    "report_date",
    "market_class",
)
_VEHICLE_COLUMNS = (
    "vehicle_id",
    "src_row",
    "creditor_name",
    "lien_1",
    "model_family",
    "report_date",
    "lender",
)


def reported_registrations(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return current registrations with ``report_date``.

    This is the file date for monthly files and the registration month for yearly files.
    """
    registrations = current_registrations(inputs, settings)
    return registrations.withColumn("report_date", coalesce("file_date", "reg_period"))


def attributed_registrations(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return reported registrations with a canonical brand, an uppercase zone and a lender.

    Only the columns needed by the period tables are selected. Pass the result as ``attributed``
    to the plans below to avoid rescanning the registrations.
    """
    return (
        reported_registrations(inputs, settings)
        .withColumns(uppercase_columns("sales_zone"))
        .transform(alias_brands, inputs.name_aliases, settings.legacy)
        .transform(attribute_lender, inputs.creditors, inputs.lessors, settings.legacy)
        .select(
            *dict.fromkeys(
                [*_EXTRACT_COLUMNS, *_VEHICLE_COLUMNS, *BRAND_KEYS, "file_date"]
            )
        )
    )


def unmapped_creditors(
    inputs: Inputs, settings: Settings, attributed: DataFrame | None = None
) -> DataFrame:
    """Count registrations with no mapped creditor name by report date and creditor ID."""
    if attributed:
        return count_by(attributed.where(isnull("creditor_name")), *UNMAPPED_KEYS)
    registrations = reported_registrations(inputs, settings)
    return count_by(
        filter_unmapped_creditors(registrations, inputs.creditors, settings.legacy),
        *UNMAPPED_KEYS,
    )


def brand_by_period(
    inputs: Inputs, settings: Settings, attributed: DataFrame | None = None
) -> DataFrame:
    """Count registrations in all market classes by report date, brand, zone, family and lender."""
    return count_by(
        attributed or attributed_registrations(inputs, settings), *BRAND_KEYS
    )


def lien_extract(
    inputs: Inputs, settings: Settings, attributed: DataFrame | None = None
) -> DataFrame:
    """Return a narrow extract of all registrations, financed or not, with creditor and lender."""
    return (attributed or attributed_registrations(inputs, settings)).select(
        *_EXTRACT_COLUMNS
    )


def vehicle_lender(
    inputs: Inputs, settings: Settings, attributed: DataFrame | None = None
) -> DataFrame:
    """Return one registration per raw vehicle ID, with its lender.

    Bucketed inputs are scanned even if ``attributed`` is given, as using it would need a shuffle.
    """
    if not inputs.has_buckets():
        registrations = attributed or attributed_registrations(inputs, settings)
        return aggregate_after_shuffle(
            registrations.select(*_VEHICLE_COLUMNS, "file_date"),
            ["vehicle_id"],
            lambda df: _deduplicate_registrations(df, *_VEHICLE_COLUMNS),
        )
    registrations = reported_registrations(inputs.by_vehicle(), settings)
    passthrough_columns = [
        name for name in _VEHICLE_COLUMNS if name not in ("creditor_name", "lender")
    ]
    return (
        _deduplicate_in_buckets(
            registrations, *passthrough_columns, "creditor_id", "leasing"
        )
        .transform(attribute_lender, inputs.creditors, inputs.lessors, settings.legacy)
        .select(*_VEHICLE_COLUMNS)
    )


def recent_dealer_sales(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return recent dealer sales with all columns, plus uppercase showroom and dealer names."""
    return recent_sales(inputs.dealer_sales, settings).withColumns(
        {
            "vin": upper("vin"),
            "showroom_upper": upper("showroom"),
            "dealer_upper": upper("dealer"),
            "month_text": zero_pad(col("sale_month"), 2),
        }
    )


def validated_sales(
    inputs: Inputs, settings: Settings, vehicles: DataFrame | None = None
) -> DataFrame:
    """Validate recent sales against the registry: a sale is financed if it has a creditor name.

    It is classified as a lease if that name contains "LEASING". Legacy mode classifies these as
    credit too.

    Args:
        inputs: The input tables.
        settings: The run configuration.
        vehicles: The materialized output of ``vehicle_lender``, if available. Bucketed inputs
            take precedence because they can be filtered to sold vehicles without a shuffle.
    """
    sales = recent_dealer_sales(inputs, settings)
    # Few vehicles were sold recently, so filter the registry to them first.
    sold_ids = sales.select("vehicle_id").distinct()
    if inputs.has_buckets():
        registry = _filter_recently_sold(inputs.by_vehicle(), settings)
    else:
        registry = vehicles or reported_registrations(inputs, settings)
    is_precomputed = registry is vehicles
    join_options = {"on": "vehicle_id", "nulls_match": settings.legacy}
    registry = prefiltered_lookup(
        registry, sold_ids, how="left_semi", keys=sales, **join_options
    )
    if not is_precomputed:
        required_columns = (
            "vehicle_id",
            "src_row",
            "creditor_id",
            "lien_1",
            "report_date",
        )
        deduped = _deduplicate_registrations(registry, *required_columns)
        registry = with_creditor_name(deduped, inputs.creditors, settings.legacy)
    registry = registry.withColumnRenamed("src_row", "registration_row").select(
        "vehicle_id", "registration_row", "creditor_name", "lien_1", "report_date"
    )
    is_unmapped = col("creditor_name").isNull()
    lender = upper("creditor_name")
    finance_type = when(is_unmapped, WITHOUT_LIEN)
    if not settings.legacy:
        finance_type = finance_type.when(lender.contains(LEASE), LEASE)
    return balanced_lookup(sales, registry, **join_options).withColumns(
        {
            "cohort": label(col("sale_year"), col("month_text")),
            "lien_status": when(is_unmapped, WITHOUT_LIEN).otherwise(WITH_LIEN),
            "validated_lender": coalesce(lender, lit(WITHOUT_LIEN)),
            "validated_type": finance_type.otherwise(CREDIT),
        }
    )


def liens_by_family(
    inputs: Inputs, settings: Settings, vehicles: DataFrame | None = None
) -> DataFrame:
    """Count recent sales by model family and validated lender."""
    sales = validated_sales(inputs, settings, vehicles)
    return count_by(sales.withColumns(uppercase_columns("model_family")), *FAMILY_KEYS)


def liens_by_dealer(
    inputs: Inputs, settings: Settings, vehicles: DataFrame | None = None
) -> DataFrame:
    """Count recent sales by dealer and validated lender."""
    sales = validated_sales(inputs, settings, vehicles)
    return count_by(sales.withColumns(uppercase_columns("dealer")), *DEALER_KEYS)


def validate_liens(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the lien validation result and matching registration row for each recent sale."""
    return validated_sales(Inputs(spark, input_dir), settings).select(
        "src_row",
        "vehicle_id",
        "cohort",
        "registration_row",
        "lien_status",
        "validated_lender",
        "validated_type",
    )


def _filter_recently_sold(bucketed_inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the reported registrations whose raw vehicle ID may match a recent sale.

    Equal IDs have equal keys, so they share a bucket. Blank IDs have no key and are always kept.
    """
    registrations = reported_registrations(bucketed_inputs, settings)
    sales = recent_sales(bucketed_inputs.dealer_sales, settings).select(*BUCKET_KEYS)
    may_match = lit(settings.legacy) | isnotnull("vehicle_id")
    null_key_df = registrations.where(isnull(BUCKET_KEYS[0]) & may_match)
    return lookup(
        registrations, sales, BUCKET_KEYS, "left_semi", colocated=True
    ).unionByName(null_key_df)


def _deduplicate_registrations(
    df: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per raw vehicle ID, ordering monthly files by date, then yearly files."""
    order = [isnull("file_date"), "file_date", "src_row"]
    projected = df.select(*within, *columns, "file_date")
    return first_per_key(projected, *within, "vehicle_id", order=order).select(*columns)


def _deduplicate_in_buckets(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate within each bucket. Only salted keys are shuffled, as one row per task and ID."""
    is_salted = col(SALT_COLUMN) > 0
    unsalted = _deduplicate_registrations(
        df.where(~is_salted), *columns, within=BUCKET_KEYS
    )
    return unsalted.unionByName(
        _deduplicate_registrations(df.where(is_salted), *columns)
    )
