"""Maintain a stored creditor dictionary by upserting amendment workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, max_by, when

from motorledger.operators.grouping import count_by
from motorledger.operators.skew import balanced_lookup
from motorledger.plans.lenders import deduplicate_lender_names
from motorledger.plans.registrations import current_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store
from motorledger.sources.dictionaries import ingest_lender_workbooks
from motorledger.sources.inputs import Inputs

DICTIONARY = "creditor_names"
RESTATED = "restated_registrations"


def initialize_dictionary(creditors: DataFrame) -> DataFrame:
    """Build the initial dictionary table, with no amendments applied."""
    names = deduplicate_lender_names(creditors).where(isnotnull("tax_id"))
    return names.select(
        "tax_id",
        col("entity").alias("old_name"),
        col("entity").alias("new_name"),
        lit(None).cast("string").alias("amended_by"),
        lit("kept").alias("outcome"),
    )


def merge_amendments(dictionary: DataFrame, amendments: DataFrame) -> DataFrame:
    """Upsert rows of ``file_name``, ``tax_id`` and ``entity`` into a stored dictionary.

    For each id, the greatest file name takes precedence, including over the stored row. The merge
    is therefore idempotent and independent of file order and batching. Ids are never deleted.
    """
    latest = amendments.groupBy("tax_id").agg(
        F.max("file_name").alias("file_name"),
        max_by("entity", "file_name").alias("entity"),
    )
    amended_by = greatest("file_name", "amended_by")
    new_name = when(col("file_name") == amended_by, col("entity")).otherwise(
        col("new_name")
    )
    outcome = (
        when(coalesce("outcome", lit("inserted")) == "inserted", "inserted")
        .when(new_name.eqNullSafe(col("old_name")), "kept")
        .otherwise("updated")
    )
    merged = dictionary.join(latest, "tax_id", "full")
    updated_cols = {"new_name": new_name, "amended_by": amended_by, "outcome": outcome}
    return merged.withColumns(updated_cols).select(*dictionary.columns)


def merge_lender_amendments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge amendment workbooks into the stored creditor names and restate affected registrations.

    Current registrations whose creditor name has changed are written to ``restated_registrations``.

    Returns:
        The merged dictionary, with the number of restated registrations per id.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    is_valid = (
        (col("dictionary") == "creditors") & col("is_first") & isnotnull("entity")
    )
    amendments = ingest_lender_workbooks(spark, input_dir).where(is_valid)
    existing = (
        store.read(DICTIONARY)
        if DICTIONARY in store
        else initialize_dictionary(inputs.creditors)
    )
    registrations = current_registrations(inputs, settings).withColumnRenamed(
        "creditor_id", "tax_id"
    )
    with store.release() as release:
        merged = release.replace(DICTIONARY, merge_amendments(existing, amendments))
        renamed = merged.where(col("outcome") != "kept").select(
            "tax_id", "old_name", "new_name"
        )
        registrations = registrations.select(
            "src_row", "src_file", "vehicle_id", "reg_date", "tax_id"
        )
        restated = release.replace(
            RESTATED, balanced_lookup(registrations, renamed, "tax_id", "inner")
        )
    restated_counts = count_by(restated, "tax_id", name="restated_units")
    return merged.join(restated_counts, "tax_id", "left").fillna({"restated_units": 0})
