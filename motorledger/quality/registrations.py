"""Data quality checks and profiling for the registration extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    length,
    min_by,
    struct,
    when,
    xxhash64,
)

from motorledger.functions.flags import FLAG_COLUMNS, NO, YES, is_lease, is_yes
from motorledger.functions.text import is_blank
from motorledger.operators.grouping import count_by, aggregate_after_shuffle
from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup
from motorledger.plans.registrations import DERIVED_COLUMNS, current_registrations
from motorledger.schemas import data_columns
from motorledger.session import run_concurrently, session_option
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs

# Approximate input size per profiling task.
_PROFILED_BYTES, _PROFILED_ROWS = "8m", 500_000


def rejection_reasons() -> list[Column]:
    """Return one column per rejection reason, sorted by name and null unless the reason applies."""
    checks = {
        "bad_date": isnull("reg_date"),
        "bad_flag": greatest(*[~col(flag).isin(YES, NO) for flag in FLAG_COLUMNS]),
        "dated_after_file": col("reg_date") > col("file_date"),
        "lease_without_lessor": is_lease() & isnull("lessor_id"),
        "lien_without_creditor": is_yes("lien_1") & isnull("creditor_id"),
        "no_vehicle_id": isnull("vehicle_key"),
    }
    return [when(checks[reason], reason) for reason in sorted(checks)]


def quarantine_registrations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split the current registrations into clean and quarantine tables, and return the latter.

    Neither table is published unless their written row counts add up to the input row count.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    current_df = current_registrations(inputs, settings)
    reasons = rejection_reasons()
    is_clean = coalesce(*reasons).isNull()
    reason_list = array_compact(array(*reasons))
    tables = {
        "clean_registrations": current_df.where(is_clean),
        "quarantined_registrations": current_df.where(~is_clean).withColumn(
            "reasons", reason_list
        ),
    }
    with store.release() as release:

        def write_table(name: str) -> int:
            return release.replace(name, tables[name].drop(*DERIVED_COLUMNS)).count()

        writes = [partial(write_table, name) for name in tables]
        expected_count, *written_counts = run_concurrently(
            spark, [current_df.count, *writes]
        )
        if sum(written_counts) != expected_count:
            raise RuntimeError(
                f"stored {sum(written_counts)} of {expected_count} registrations"
            )
        release.notes.update(zip(tables, written_counts))
    quarantine_df = store.read("quarantined_registrations")
    return quarantine_df.select("src_row", "src_file", "vehicle_id", "reasons")


def flag_consistency(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-tabulate the three financing flags per file month.

    The market reports read ``lien_1`` and the ledger reads ``lien_2``, so ``jobs_disagree``
    marks the rows that only one of them counts as financed.
    """
    flag_states = [
        when(isnull(flag), "missing")
        .when(col(flag) == YES, "yes")
        .when(col(flag) == NO, "no")
        .otherwise("odd")
        .alias(f"{flag}_state")
        for flag in FLAG_COLUMNS
    ]
    registrations = current_registrations(Inputs(spark, input_dir), settings)
    counts = registrations.groupBy("file_month", *flag_states).agg(
        count("*").alias("units"),
        count("creditor_id").alias("with_creditor"),
        count("lessor_id").alias("with_lessor"),
    )
    has_lien_1, has_lien_2, has_lease = (
        col(f"{flag}_state") == "yes" for flag in FLAG_COLUMNS
    )
    return counts.withColumns(
        {
            "share": col("units")
            / F.sum("units").over(Window.partitionBy("file_month")),
            "jobs_disagree": ~has_lease & (has_lien_1 != has_lien_2),
        }
    )


def repeated_vehicles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the vehicles that the reports count more than once, and classify each duplicate.

    Duplicates are rare, so a cheap count per key finds them before the costly distinct counts run.
    """
    df = current_registrations(Inputs(spark, input_dir), settings)
    duplicates = materialize(
        count_by(df, "vehicle_key").where(col("units") > 1).drop("units")
    )
    duplicate_type = (
        when(col("last_date") > col("first_date"), "registered_again")
        .when(col("creditor_count") > 1, "creditor_conflict")
        .otherwise("repeat")
    )
    return (
        balanced_lookup(df, duplicates, "vehicle_key", "left_semi")
        .groupBy("vehicle_key")
        .agg(
            count("*").alias("row_count"),
            F.min("src_row").alias("first_row"),
            count_distinct("vehicle_id").alias("spellings"),
            count_distinct("creditor_id").alias("creditor_count"),
            F.min("reg_date").alias("first_date"),
            F.max("reg_date").alias("last_date"),
        )
        .withColumn("repeat_kind", duplicate_type)
    )


def distinct_registrations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate rows across all delivered files, keeping the lineage of the first occurrence."""
    df = Inputs(spark, input_dir).registrations
    data_cols = data_columns(df.schema)

    def deduplicate(shuffled_df: DataFrame) -> DataFrame:
        per_file = shuffled_df.groupBy("src_file", *data_cols).agg(
            F.min("src_row").alias("src_row"), count("*").alias("copies")
        )
        # The second aggregate is sort-based; the leading hash resolves nearly all key comparisons.
        return per_file.groupBy(xxhash64(*data_cols), *data_cols).agg(
            F.min("src_row").alias("src_row"),
            min_by("src_file", "src_row").alias("src_file"),
            F.sum("copies").alias("copies"),
            count("*").alias("file_count"),
        )

    return aggregate_after_shuffle(df, data_cols, deduplicate).select(
        *df.columns, "copies", "file_count"
    )


def profile_files(df: DataFrame) -> DataFrame:
    """Profile every data column per ``src_file``, comparing values as strings.

    A single scan computes value counts. All metrics, including the exact distinct count, are
    derived from those counts.
    """
    string_cols = [col(name).cast("string") for name in data_columns(df.schema)]
    long_df = df.select("src_file", *string_cols).unpivot(
        "src_file", None, "column_name", "value"
    )
    value, frequency = col("value"), col("copies")
    has_value = value.isNotNull()
    return (
        count_by(long_df, "src_file", "column_name", "value", name="copies")
        .groupBy("src_file", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(has_value, 0).otherwise(frequency)).alias("null_count"),
            F.sum(when(is_blank(value), frequency).otherwise(0)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(has_value, struct(-frequency, value))).alias(
                "top_value"
            ),
            F.max(when(has_value, frequency).otherwise(0)).alias("top_count"),
        )
    )


def profile_registration_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile all registration files, including superseded ones, to expose broken deliveries.

    A task holds every distinct value it reads in memory, at roughly 20x its size on disk. The small
    result is therefore materialized eagerly, with small partitions on both sides of the shuffle.
    """
    df = Inputs(spark, input_dir).registrations
    num_tasks = spark.sparkContext.defaultParallelism + df.count() // _PROFILED_ROWS
    with (
        session_option(spark, "spark.sql.files.maxPartitionBytes", _PROFILED_BYTES),
        session_option(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", _PROFILED_BYTES
        ),
        session_option(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            num_tasks,
        ),
    ):
        return materialize(profile_files(df))
