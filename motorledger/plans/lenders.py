"""Lender attribution: creditor and lessor lookups and their precedence rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from motorledger.functions.flags import NO, YES, is_financed, is_lease, is_yes
from motorledger.functions.text import label
from motorledger.operators.grouping import first_per_key
from motorledger.operators.skew import balanced_lookup

# Dashboards filter on these exact labels, including the trailing spaces.
LEASE_TYPE = "LEASING "
CREDIT_TYPE = "NO LEASING "
UNFINANCED_TYPE = "NO PRENDA"
LEASE_PREFIX = "LEASING"
NO_LENDER = "NO_INFO"


def deduplicate_lender_names(lender_lookup: DataFrame) -> DataFrame:
    """Return the first ``entity`` for each ``tax_id``, even if a later row is more complete."""
    return first_per_key(
        lender_lookup.select("src_row", "tax_id", "entity"), "tax_id"
    ).drop("src_row")


def with_creditor_name(
    rows: DataFrame, creditors: DataFrame, legacy: bool = False
) -> DataFrame:
    """Add ``creditor_name`` by looking up ``creditor_id``.

    Legacy mode uses a null-safe join, so a lookup row with a null tax ID matches every null ID.
    """
    names = deduplicate_lender_names(creditors).toDF("creditor_id", "creditor_name")
    return balanced_lookup(rows, names, "creditor_id", nulls_match=legacy)


def with_lessor_name(
    rows: DataFrame,
    lessors: DataFrame,
    legacy: bool = False,
    id_column: str = "lessor_id",
) -> DataFrame:
    """Add ``lessor_name`` by looking up ``id_column``, following ``with_creditor_name``."""
    names = deduplicate_lender_names(lessors).toDF(id_column, "lessor_name")
    return balanced_lookup(rows, names, id_column, nulls_match=legacy)


def filter_unmapped_creditors(
    rows: DataFrame, creditors: DataFrame, legacy: bool = False
) -> DataFrame:
    """Keep rows whose ``creditor_id`` is null, missing from the lookup, or has a null name."""
    mapped_creditors = deduplicate_lender_names(creditors).where(
        col("entity").isNotNull()
    )
    mapped_creditors = mapped_creditors.select(col("tax_id").alias("creditor_id"))
    return balanced_lookup(
        rows, mapped_creditors, "creditor_id", "left_anti", nulls_match=legacy
    )


def classify_financing(
    rows: DataFrame, creditors: DataFrame, legacy: bool = False
) -> DataFrame:
    """Add ``creditor_name`` and the market labels ``lender``, ``finance_type`` and ``financed``.

    A lease takes precedence over a lien. A lien with an unmapped creditor keeps a null lender,
    which distinguishes it from unfinanced vehicles.
    """
    has_lease, has_lien = is_lease(), is_yes("lien_1")
    finance_type = (
        when(has_lease, LEASE_TYPE)
        .when(has_lien, CREDIT_TYPE)
        .otherwise(UNFINANCED_TYPE)
    )
    return with_creditor_name(rows, creditors, legacy).withColumns(
        {
            "lender": when(has_lease, _creditor_lease_label()).otherwise(
                _lien_holder()
            ),
            "finance_type": finance_type,
            "financed": when(is_financed(), YES).otherwise(NO),
        }
    )


def attribute_lender(
    rows: DataFrame, creditors: DataFrame, lessors: DataFrame, legacy: bool = False
) -> DataFrame:
    """Add ``creditor_name`` and ``lender`` by joining ``creditor_id`` to both lookup tables.

    A lease whose creditor is a known lessor uses the lessor's name. Legacy mode treats such rows
    as not leased.
    """
    rows = with_creditor_name(rows, creditors, legacy)
    rows = with_lessor_name(rows, lessors, legacy, id_column="creditor_id")
    if legacy:
        lease_lender = when(
            is_lease() & col("lessor_name").isNull(), _creditor_lease_label()
        )
    else:
        lease_lender = when(
            is_lease(), coalesce("lessor_name", _creditor_lease_label())
        )
    return rows.withColumn("lender", lease_lender.otherwise(_lien_holder())).drop(
        "lessor_name"
    )


def _creditor_lease_label() -> Column:
    return label(lit(LEASE_PREFIX), col("creditor_name"))


def _lien_holder() -> Column:
    return when(is_yes("lien_1"), col("creditor_name")).otherwise(NO_LENDER)
