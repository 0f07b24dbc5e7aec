"""Maintain a stored copy of the current registrations, updated incrementally with each delivery."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from motorledger.operators.scratch import materialize, scratch_scope
from motorledger.operators.skew import balanced_lookup
from motorledger.operators.stacking import union_tables
from motorledger.plans.registrations import filter_current_files, with_file_dates
from motorledger.sinks.store import Release, Store, collect_distinct_months
from motorledger.sources.inputs import Inputs

EXTRACTS_TABLE = "registrations"
_FILES_TABLE = "stored_files"


class PartitionChanges(NamedTuple):
    """The rows that a delivery added to the stored table, and the rows that it overwrote."""

    added: DataFrame
    displaced: DataFrame


def overwrite_month_partitions(
    delivery: DataFrame, release: Release
) -> PartitionChanges | None:
    """Overwrite each delivered file's month partition, unless it holds the same or a later file.

    Files are compared by name only. Only rows from the selected files are written, and other
    partitions are neither read nor rewritten. Each yearly file is appended once.

    Args:
        delivery: The rows of one or more complete files, with ``src_file``.
        release: The release in which to update the table.

    Returns:
        The added and overwritten rows, or None if the delivery was stale or a duplicate.
    """
    incoming_files = delivery.select("src_file").distinct()
    all_files = union_tables(
        release.read_like(_FILES_TABLE, incoming_files),
        incoming_files,
        rank_column="is_new",
    )
    all_files = all_files.groupBy("src_file").agg(
        (F.min("is_new") == 1).alias("is_new")
    )
    current_files = materialize(filter_current_files(with_file_dates(all_files)))
    new_files = current_files.where("is_new").select("src_file", "file_month")
    months = collect_distinct_months(new_files, "file_month")
    if not months:
        return None

    new_rows = balanced_lookup(delivery, new_files, "src_file", "inner")
    overwritten_months = [month for month in months if month is not None]
    overwritten_rows = release.read_like(EXTRACTS_TABLE, new_rows, overwritten_months)
    release.replace(_FILES_TABLE, current_files.select("src_file"))
    return PartitionChanges(
        release.replace_months(
            EXTRACTS_TABLE, new_rows, "file_month", overwritten_months
        ),
        overwritten_rows,
    )


def ingest_extracts(delivery: DataFrame, store: Store) -> DataFrame:
    """Apply a delivery in a single release and return the stored table, including ``file_month``.

    Ingestion is idempotent and independent of delivery order.
    """
    with scratch_scope(), store.release() as release:
        overwrite_month_partitions(delivery, release)
    return store.read_like(
        EXTRACTS_TABLE, delivery.withColumn("file_month", lit(None).cast("date"))
    )


def store_delivery(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ingest an input folder's registrations into the stored table, partitioned by month."""
    return ingest_extracts(
        Inputs(spark, input_dir).registrations, Store(spark, output_dir)
    )
