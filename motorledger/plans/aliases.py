"""Map brand and showroom spelling variants to canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, upper, when

from motorledger.operators.grouping import first_per_key
from motorledger.operators.skew import balanced_lookup

# Legacy mode replaces both spellings of this brand with a placeholder.
LEGACY_PLACEHOLDER_SPELLINGS = ("CAN-AM", "CAN AM")
LEGACY_PLACEHOLDER = "fizz"


def canonicalize(
    rows: DataFrame, column: str, aliases: DataFrame, alias_kind: str
) -> DataFrame:
    """Replace values in ``column`` using the first exactly matching rule of ``alias_kind``.

    Unmatched values are unchanged. Rules are applied once and never chained, because some of them
    remap one showroom to another.
    """
    rules = aliases.where(col("alias_kind") == alias_kind).select(
        "src_row", "spelling", "canonical"
    )
    rules = first_per_key(rules, "spelling").select(
        col("spelling").alias(column), col("canonical").alias("_canonical")
    )
    joined = balanced_lookup(rows, rules, column)
    return joined.withColumn(column, coalesce("_canonical", column)).drop("_canonical")


def alias_brands(
    rows: DataFrame, aliases: DataFrame, legacy: bool = False
) -> DataFrame:
    """Replace ``brand`` with its canonical spelling."""
    if legacy:
        brand = col("brand")
        placeholder = when(
            brand.isin(*LEGACY_PLACEHOLDER_SPELLINGS), LEGACY_PLACEHOLDER
        )
        rows = rows.withColumn("brand", placeholder.otherwise(brand))
    return canonicalize(rows, "brand", aliases, "brand")


def canonicalize_showrooms(sales: DataFrame, aliases: DataFrame) -> DataFrame:
    """Uppercase ``showroom`` in dealer sales and replace it with its canonical spelling."""
    sales = sales.withColumn("showroom", upper("showroom"))
    return canonicalize(sales, "showroom", aliases, "showroom")
