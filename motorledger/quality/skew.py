"""Detection of hot join keys in the registrations, which a shuffle join has to split."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from motorledger.operators.grouping import count_by
from motorledger.operators.skew import find_hot_keys
from motorledger.operators.stacking import union_tables
from motorledger.plans.registrations import current_registrations
from motorledger.session import run_concurrently
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources.inputs import Inputs

JOIN_KEYS = ("vehicle_key", "creditor_id", "lessor_id", "brand")


def hot_join_keys(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    one_in: int = 100,
) -> DataFrame:
    """List join key values, including null, in at least ``1 / one_in`` of current registrations.

    A hot vehicle key is usually a placeholder that an office enters for a missing id. Candidates
    come from the sketch that the joins use, and only those are counted, so the result is exact
    without shuffling a full key column.
    """
    df = current_registrations(Inputs(spark, input_dir), settings)
    total_rows = df.count()

    def count_candidates(key: str) -> DataFrame:
        candidates = df.where(find_hot_keys(df, [key], one_in).parts() > 1)
        key_value = col(key).cast("string").alias("key_value")
        return count_by(candidates, lit(key).alias("join_key"), key_value)

    counts = union_tables(
        *run_concurrently(spark, [partial(count_candidates, key) for key in JOIN_KEYS])
    )
    hot_keys = counts.where(col("units") * one_in >= total_rows)
    return hot_keys.withColumn("share", try_divide("units", lit(total_rows)))
