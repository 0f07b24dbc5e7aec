"""Maintain a table with one row per vehicle and its latest financing status.

Alongside ``vehicle_status``, the store holds a narrow projection of the current registrations, used
to restore an older row when a newer one is retracted, and ``batches``, the row counts of each merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from motorledger.functions.flags import is_financed
from motorledger.maintenance.extracts import EXTRACTS_TABLE, overwrite_month_partitions
from motorledger.maintenance.keyed import KeyedTable
from motorledger.operators.grouping import first_per_key, aggregate_after_shuffle
from motorledger.operators.scratch import materialize, scratch_scope
from motorledger.operators.sieve import prefiltered_lookup
from motorledger.operators.stacking import union_tables
from motorledger.plans.lenders import with_creditor_name
from motorledger.plans.registrations import with_vehicle_date
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs

STATUS = KeyedTable("vehicle_status")
BATCHES = "batches"
MERGE_ACTIONS = ("inserted", "updated", "deleted")
_STATUS_COLUMNS = ("vehicle_key", "src_row", "reg_date", "creditor_id")


def merge_vehicle_status(
    delivery: DataFrame, creditors: DataFrame, store: Store, batch_no: int
) -> DataFrame:
    """Insert, update and delete the vehicles affected by a delivery of complete files.

    Only vehicles in the delivered or overwritten files are recomputed. Each takes the current row
    with the highest ``src_row``, and ``changed_in`` is set to ``batch_no`` if that differs from the
    stored row. Only changed vehicles are written; a stale or duplicate delivery is a no-op.

    Returns:
        The stored table.
    """
    incoming = with_vehicle_date(delivery).withColumn("is_financed", is_financed())
    incoming = incoming.select(*_STATUS_COLUMNS, "is_financed", "src_file")
    with scratch_scope(), store.release() as release:
        is_initial_load = EXTRACTS_TABLE not in release
        partition_changes = overwrite_month_partitions(incoming, release)
        if partition_changes is None and STATUS.exists(release):
            return STATUS.read(release)
        affected_keys = (
            (union_tables(*partition_changes) if partition_changes else incoming)
            .select("vehicle_key")
            .distinct()
        )
        rows = release.read_like(EXTRACTS_TABLE, incoming).select(
            *_STATUS_COLUMNS, "is_financed"
        )
        if is_initial_load:
            rows = rows.dropna(subset="vehicle_key")
        else:
            affected_keys = materialize(affected_keys)
            rows = materialize(
                prefiltered_lookup(rows, affected_keys, "vehicle_key", "left_semi")
            )
        rows = aggregate_after_shuffle(rows, ["vehicle_key"], _latest_per_vehicle)
        source = with_creditor_name(rows, creditors).select(
            *_STATUS_COLUMNS,
            "creditor_name",
            "is_financed",
            lit(batch_no).alias("changed_in"),
        )
        target = (
            STATUS.read(release, affected_keys)
            if STATUS.exists(release)
            else source.limit(0)
        )
        changes = materialize(_compute_changes(source, target))

        upserts = changes.where(col("action") != "deleted").drop("action")
        if STATUS.exists(release):
            STATUS.update(release, changes.select("vehicle_key"), upserts)
        else:
            STATUS.create(release, upserts)
        action_counts = [
            count_if(col("action") == action).alias(action) for action in MERGE_ACTIONS
        ]
        release.append(
            BATCHES, changes.agg(lit(batch_no).alias("batch_no"), *action_counts)
        )
    return STATUS.read(store)


def update_vehicle_status(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Merge an input folder's registrations into the status table as its next batch."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    return merge_vehicle_status(
        inputs.registrations, inputs.creditors, store, store.number + 1
    )


def _latest_per_vehicle(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, "vehicle_key", order=[bitwise_not("src_row")])


def _compute_changes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the source rows to upsert and the target keys to delete, each with its ``action``."""
    target = target.select("vehicle_key", col("src_row").alias("stored_row"))
    action = (
        when(isnull("stored_row"), "inserted")
        .when(isnull("src_row"), "deleted")
        .when(col("src_row") != col("stored_row"), "updated")
    )
    joined = source.join(target, "vehicle_key", "full").withColumn("action", action)
    return joined.where(isnotnull("action")).drop("stored_row")
