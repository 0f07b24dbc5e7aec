"""Deduplicated feeds that emit each event once, even when overlapping extracts repeat it.

Deduplication keys never expire, so they are kept in stored tables rather than in streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from motorledger.operators.grouping import count_by, first_per_key
from motorledger.operators.joins import anti_join_existing
from motorledger.operators.scratch import materialize
from motorledger.operators.stacking import union_tables
from motorledger.plans.lenders import filter_unmapped_creditors
from motorledger.plans.registrations import with_vehicle_date
from motorledger.session import run_concurrently
from motorledger.sinks.store import (
    Release,
    Store,
    repartition_by_month,
    collect_distinct_months,
)
from motorledger.streaming.runner import start_store_update_query

FEED = "first_sightings"
SET_ASIDE = "unidentified_registrations"
ALERTS = "unmapped_alerts"
VEHICLE_COUNTS = "unmapped_vehicle_counts"
UNMAPPED_VEHICLES_TABLE = "unmapped_vehicles"
ALERT_THRESHOLDS = (3, 10, 100, 1000)


def announce_registrations(
    registrations: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each registration, keyed by vehicle and date, to ``first_sightings`` exactly once.

    Rows missing either key go to ``unidentified_registrations``. Later corrections are ignored.
    The feed is partitioned by month, and each batch is deduplicated against only its own months.
    """
    dedup_keys = ("vehicle_key", "reg_date")
    stream_df = with_vehicle_date(registrations).select(
        *dedup_keys, "src_row", "src_file", "brand", "lien_1", "creditor_id"
    )
    has_keys = isnotnull("vehicle_key") & isnotnull("reg_date")

    def apply_batch(batch_df: DataFrame, release: Release) -> None:
        batch_df = materialize(batch_df, store.spark)
        valid_df = batch_df.where(has_keys)
        stored_df = release.read_like(
            FEED, valid_df, collect_distinct_months(valid_df, "reg_date")
        )
        new_df = first_per_key(
            anti_join_existing(valid_df, stored_df, dedup_keys), *dedup_keys
        )
        writes = [
            partial(
                release.append,
                FEED,
                repartition_by_month(new_df, "reg_date"),
                "reg_date",
            ),
            partial(release.append, SET_ASIDE, batch_df.where(~has_keys)),
        ]
        run_concurrently(store.spark, writes)

    return start_store_update_query(stream_df, store, apply_batch, interval)


def alert_on_unmapped(
    registrations: DataFrame,
    creditors: DataFrame,
    store: Store,
    thresholds: Sequence[int] = ALERT_THRESHOLDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``unmapped_alerts`` when an unmapped creditor's vehicle count reaches a threshold.

    Rows are deduplicated by creditor and vehicle, which spreads a large creditor over all tasks
    and avoids skew. Only a creditor's first ``max(thresholds)`` new vehicles can raise an alert, so
    only those are shuffled to one partition for ranking. All new vehicles are still counted.
    """
    dedup_keys = ["creditor_id", "vehicle_key"]
    stream_df = (
        with_vehicle_date(registrations)
        .select(*dedup_keys, "src_row", "src_file")
        .dropna(subset=dedup_keys)
    )

    def apply_batch(batch_df: DataFrame, release: Release) -> None:
        deduped_df = materialize(first_per_key(batch_df, *dedup_keys), store.spark)
        new_vehicles_df = anti_join_existing(
            deduped_df,
            release.read_like(UNMAPPED_VEHICLES_TABLE, deduped_df),
            dedup_keys,
        )
        appended_df = release.append(UNMAPPED_VEHICLES_TABLE, new_vehicles_df)
        new_counts_df = count_by(appended_df, "creditor_id", name="vehicles")
        stored_counts_df = release.read_like(VEHICLE_COUNTS, new_counts_df)
        row_number = F.row_number().over(
            Window.partitionBy("creditor_id").orderBy("src_row")
        )
        running_count = coalesce("vehicles", lit(0)) + col("place")
        alerts_df = (
            appended_df.withColumn("place", row_number)
            .where(col("place") <= max(thresholds))
            .join(stored_counts_df, "creditor_id", "left")
            .where(running_count.isin(*thresholds))
            .withColumn("threshold", running_count.cast("int"))
            .select("creditor_id", "threshold", "src_row", "src_file", "vehicle_key")
        )
        totals_df = (
            union_tables(new_counts_df, stored_counts_df)
            .groupBy("creditor_id")
            .agg(F.sum("vehicles"))
        )
        writes = [
            partial(release.append, ALERTS, alerts_df),
            partial(
                release.replace, VEHICLE_COUNTS, totals_df.toDF(*new_counts_df.columns)
            ),
        ]
        run_concurrently(store.spark, writes)

    return start_store_update_query(
        filter_unmapped_creditors(stream_df, creditors), store, apply_batch, interval
    )
