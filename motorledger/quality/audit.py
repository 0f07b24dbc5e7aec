"""Stratified samples for manually auditing lender attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, least, lit, row_number, sha2

from motorledger.functions.flags import is_yes
from motorledger.operators.grouping import count_by
from motorledger.operators.joins import lookup
from motorledger.plans.lenders import with_creditor_name
from motorledger.plans.registrations import current_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources.inputs import Inputs


def lender_audit_sample(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    per_stratum: int = 25,
    seed: str = "audit",
) -> DataFrame:
    """Sample liens stratified by lender and file month, weighted to represent the population.

    Rows are selected in order of the SHA-256 of ``<seed>:<src_row>``, so an auditor can reproduce
    the sample without Spark. Each task shuffles only its top ``per_stratum`` rows of a stratum,
    regardless of the stratum's size.
    """
    inputs = Inputs(spark, input_dir)
    stratum_keys = ["creditor_name", "file_month"]
    liens = current_registrations(inputs, settings).where(is_yes("lien_1"))
    liens = with_creditor_name(liens, inputs.creditors)
    sort_hash = sha2(concat(lit(f"{seed}:"), col("src_row").cast("string")), 256)
    sample_rank = row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(sort_hash)
    )
    sampled = liens.withColumn("draw_no", sample_rank).where(
        col("draw_no") <= per_stratum
    )
    stratum_sizes = count_by(liens, *stratum_keys, name="stratum_size")
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return lookup(sampled, stratum_sizes, stratum_keys, nulls_match=True).select(
        "src_row",
        *stratum_keys,
        "draw_no",
        "stratum_size",
        weight.alias("weight"),
        "vehicle_id",
        "creditor_id",
    )
