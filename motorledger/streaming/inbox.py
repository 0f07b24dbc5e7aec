"""Ingest workbooks as they arrive in the inbox and maintain running totals per office."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from motorledger.jobs.landing import FILES, LAYOUTS, Landing, land_changes, vehicle_keys
from motorledger.operators.grouping import count_by, sum_units
from motorledger.operators.joins import lookup, anti_join_existing
from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup
from motorledger.operators.stacking import union_tables
from motorledger.sinks.store import Release, Store
from motorledger.sources.inbox import Inbox
from motorledger.sources.layouts import OK
from motorledger.streaming.runner import start_foreach_batch_query

TOTALS_TABLE = "office_totals"
_VEHICLES_TABLE = "office_vehicles"
_OFFICE_KEYS = ["feed", "folder"]
_TOTALS_SCHEMA = (
    "feed string, folder string, accepted_files long, rejected_files long, landed_rows long, "
    "vehicles long, last_modified timestamp"
)


def watch_inbox(
    inbox: Inbox, store: Store, interval: str | None = None, mirror: bool = False
) -> StreamingQuery:
    """Start a query that ingests each workbook version exactly once and updates ``office_totals``.

    ``store`` is a landing store. For ``mirror``, see ``motorledger.jobs.landing.land_changes``.
    Rejected files are quarantined and do not stop the stream. If a file changes, for example after
    being read while partially uploaded, only its latest version counts.

    Spark's file source would miss some files and all modifications, and would keep every path it
    has ever seen in one process. Instead, each batch diffs the inbox against the ``files`` table.
    """

    def ingest_changes(trigger_df: DataFrame, batch_id: int) -> None:
        with store.release() as release:
            if landing := land_changes(inbox, release, mirror=mirror):
                _update_totals(landing, release)

    trigger_stream_df = store.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return start_foreach_batch_query(trigger_stream_df, store, ingest_changes, interval)


def office_totals(store: Store) -> DataFrame:
    """Return file, row and distinct vehicle counts per feed and folder, as of the last batch."""
    return (
        store.read(TOTALS_TABLE)
        if TOTALS_TABLE in store
        else store.spark.createDataFrame([], _TOTALS_SCHEMA)
    )


def _update_totals(landing: Landing, release: Release) -> None:
    is_accepted = col("status") == OK
    by_office = release.read(FILES).groupBy(*_OFFICE_KEYS)
    totals_df = by_office.agg(
        count_if(is_accepted).alias("accepted_files"),
        count_if(~is_accepted).alias("rejected_files"),
        F.sum(when(is_accepted, col("data_rows")).otherwise(0)).alias("landed_rows"),
        F.max("modified_at").alias("last_modified"),
    )
    joined_df = lookup(
        totals_df, _count_vehicles(landing, release), _OFFICE_KEYS
    ).fillna({"vehicles": 0})
    release.replace(
        TOTALS_TABLE,
        joined_df.select(*totals_df.columns[:-1], "vehicles", "last_modified"),
    )


def _count_vehicles(landing: Landing, release: Release) -> DataFrame:
    """Add each office's new vehicles to its count, fully recounting offices with retracted rows."""
    files_df = release.read(FILES).select("file_id", *_OFFICE_KEYS)

    def get_office_vehicles(
        tables: list[DataFrame], office_files_df: DataFrame
    ) -> DataFrame:
        joined_df = balanced_lookup(
            vehicle_keys(tables).dropna(), office_files_df, "file_id", "inner"
        )
        return joined_df.select(*_OFFICE_KEYS, "vehicle_key")

    candidates_df = get_office_vehicles(
        [landing.added[layout.table] for layout in LAYOUTS], files_df
    )
    recount_offices_df = (
        landing.changes.where(col("retracted_rows") > 0)
        .select(*_OFFICE_KEYS)
        .distinct()
    )
    if not recount_offices_df.isEmpty():
        release.retract(_VEHICLES_TABLE, recount_offices_df)
        recount_files_df = lookup(
            files_df, recount_offices_df, _OFFICE_KEYS, "left_semi"
        )
        candidates_df = union_tables(
            candidates_df,
            get_office_vehicles(
                [release.read(layout.table) for layout in LAYOUTS], recount_files_df
            ),
        )
    candidates_df = materialize(candidates_df.distinct())
    new_vehicles_df = anti_join_existing(
        candidates_df,
        release.read_like(_VEHICLES_TABLE, candidates_df),
        candidates_df.columns,
    )
    new_counts_df = count_by(
        release.append(_VEHICLES_TABLE, new_vehicles_df), *_OFFICE_KEYS, name="vehicles"
    )
    stored_counts_df = lookup(
        release.read_like(TOTALS_TABLE, new_counts_df),
        recount_offices_df,
        _OFFICE_KEYS,
        "left_anti",
    )
    return sum_units(
        union_tables(new_counts_df, stored_counts_df.select(*new_counts_df.columns)),
        *_OFFICE_KEYS,
        name="vehicles",
    )
