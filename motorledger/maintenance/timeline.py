"""Track each vehicle's lien holders over time as validity intervals (SCD Type 2).

Each stored interval keeps the months in which its holder was observed. These are needed to tell
whether, and from when, the previous holder resumes after a late-arriving event splits the interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    get,
    lag,
    lead,
    sort_array,
    struct,
)

from motorledger.functions.flags import is_yes
from motorledger.maintenance.keyed import KeyedTable
from motorledger.operators.scratch import materialize, scratch_scope
from motorledger.operators.stacking import union_tables
from motorledger.plans.registrations import monthly_registrations, with_vehicle_period
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs

TIMELINE_TABLE = KeyedTable("lien_holder_timeline")
_EVENT_COLUMNS = ("vehicle_key", "reg_period", "tax_id")


def build_holder_intervals(events: DataFrame) -> DataFrame:
    """Collapse each vehicle's consecutive events with the same holder into validity intervals.

    Only the lowest tax id per vehicle and month is kept. This also bounds a vehicle's window
    partition and list of months to one entry per calendar month, regardless of its event count.
    """
    monthly = events.groupBy("vehicle_key", "reg_period").agg(
        F.min("tax_id").alias("tax_id")
    )
    vehicle_window = Window.partitionBy("vehicle_key")
    period_window = vehicle_window.orderBy("reg_period")
    return (
        monthly.dropna()
        .withColumn(
            "begins", ~lag("tax_id").over(period_window).eqNullSafe(col("tax_id"))
        )
        .withColumn("spell_no", count_if("begins").over(period_window).cast("int"))
        .groupBy("vehicle_key", "spell_no", "tax_id")
        .agg(sort_array(collect_list("reg_period")).alias("seen_in"))
        .withColumn("valid_from", get("seen_in", 0))
        .withColumn(
            "valid_to", lead("valid_from").over(vehicle_window.orderBy("spell_no"))
        )
    )


def historical_lien_events(inputs: Inputs) -> DataFrame:
    """Return the lien history as events."""
    return with_vehicle_period(inputs.lien_history).select(*_EVENT_COLUMNS)


def current_lien_events(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the liens in the current monthly files as events."""
    registrations = monthly_registrations(inputs, settings).withColumnRenamed(
        "creditor_id", "tax_id"
    )
    return registrations.where(is_yes("lien_2")).select(*_EVENT_COLUMNS)


@scratch_scope()
def merge_events(events: DataFrame, store: Store) -> None:
    """Rebuild intervals only for vehicles whose history the events change. Events may arrive late."""
    events = materialize(events.select(*_EVENT_COLUMNS).dropna().distinct())
    existing = TIMELINE_TABLE.read(store, events.select("vehicle_key").distinct())
    existing = materialize(
        existing.withColumn("reg_period", explode("seen_in")).select(*_EVENT_COLUMNS)
    )
    by_month = union_tables(existing, events, rank_column="is_new").groupBy(
        "vehicle_key", "reg_period"
    )
    deduplicated = by_month.agg(F.min(struct("tax_id", "is_new")).alias("event"))
    deduplicated = materialize(
        deduplicated.select("vehicle_key", "reg_period", "event.*")
    )
    changed_keys = (
        deduplicated.where(col("is_new") == 1).select("vehicle_key").distinct()
    )
    if not changed_keys.isEmpty():
        with store.release() as release:
            intervals = build_holder_intervals(
                deduplicated.join(changed_keys, "vehicle_key", "left_semi")
            )
            TIMELINE_TABLE.update(release, changed_keys, intervals)


def lien_holder_timeline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the monthly files' liens into the stored timeline, seeding it from the lien history.

    Returns:
        One row per interval. ``valid_to`` is exclusive, and null for a vehicle's current holder.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    inputs.require("lien_history", "registrations")
    if not TIMELINE_TABLE.exists(store):
        with store.release() as release:
            TIMELINE_TABLE.create(
                release, build_holder_intervals(historical_lien_events(inputs))
            )
    merge_events(current_lien_events(inputs, settings), store)
    return TIMELINE_TABLE.read(store).drop("seen_in")
