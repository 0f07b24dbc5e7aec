"""Incrementally maintained counts over the registrations stream.

Each micro-batch is aggregated and merged into the stored counts for the months it affects. The
stored table is the only state, and all other month partitions are left unchanged.

Counts are stored per source file, so a file can span batches and files can arrive in any order. A
newer file retracts the counts of the file it supersedes even if it has no in-market rows itself.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    isnotnull,
    upper,
    weekday,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from motorledger.functions.flags import is_financed
from motorledger.operators.grouping import count_by, sum_units
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.operators.stacking import union_tables
from motorledger.plans.aliases import alias_brands
from motorledger.plans.lenders import classify_financing
from motorledger.plans.registrations import (
    drop_superseded_files,
    in_market,
    with_file_dates,
    with_vehicle_date,
)
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import (
    Months,
    Release,
    Store,
    is_in_months,
    collect_distinct_months,
)
from motorledger.sources.inputs import Inputs
from motorledger.streaming.runner import start_store_update_query

FILE_COUNTS_TABLE = "lender_counts_by_file"
WEEKS = "weekly_zone_counts"
LATE_ROWS = "late_registrations"
_WEEKLY_FILE_COUNTS_TABLE = "weekly_counts_by_file"
_LENDER_KEYS = ("brand", "lender", "finance_type", "financed")
_WEEK_KEYS = ("week_start", "sales_zone")


def refresh_lender_counts(
    registrations: DataFrame,
    inputs: Inputs,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the per-file counts read by ``lender_counts``."""
    group_keys = ("src_file", "in_market", *_LENDER_KEYS)

    def apply_batch(batch_df: DataFrame, release: Release) -> None:
        classified_df = classify_financing(
            alias_brands(batch_df, inputs.name_aliases), inputs.creditors
        )
        batch_counts_df = count_by(
            classified_df.withColumn("in_market", in_market(settings)), *group_keys
        )
        _merge_file_counts(batch_counts_df, release, FILE_COUNTS_TABLE, ["units"])

    return start_store_update_query(registrations, store, apply_batch, interval)


def lender_counts(store: Store) -> DataFrame:
    """Return in-market vehicle counts per file month, brand and lender, as of the last batch."""
    return sum_units(
        store.read(FILE_COUNTS_TABLE).where("in_market"), "file_month", *_LENDER_KEYS
    )


def count_weeks(
    registrations: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``weekly_zone_counts``.

    A row is late if its registration date precedes its file date by more than the lookback period.
    Late rows still count toward their registration week, and are also listed in
    ``late_registrations`` until their file is superseded.
    """
    is_late = datediff("file_date", "reg_date") > settings.lookback_days
    week_start = date_sub("reg_date", weekday("reg_date"))
    stream_df = with_vehicle_date(with_file_dates(registrations)).select(
        "src_row",
        "src_file",
        "file_month",
        "vehicle_id",
        "reg_date",
        when(in_market(settings), week_start).alias("week_start"),
        upper("sales_zone").alias("sales_zone"),
        is_financed().alias("is_financed"),
        is_late.alias("is_late"),
    )
    measures = {
        "units": count("*"),
        "financed_units": count_if("is_financed"),
        "late_units": count_if("is_late"),
    }

    def apply_batch(batch_df: DataFrame, release: Release) -> None:
        batch_df = materialize(batch_df, store.spark)
        by_file = batch_df.groupBy("src_file", *_WEEK_KEYS)
        batch_counts_df = by_file.agg(
            *[agg_expr.alias(name) for name, agg_expr in measures.items()]
        )
        changed_months, before_df, after_df = _merge_file_counts(
            batch_counts_df, release, _WEEKLY_FILE_COUNTS_TABLE, measures
        )

        late_df = batch_df.where(col("is_late") & isnotnull("week_start")).drop(
            "is_late"
        )
        late_df = union_tables(
            release.read_like(LATE_ROWS, late_df, changed_months), late_df
        )
        late_df = lookup(
            late_df, after_df.select("src_file").distinct(), "src_file", "left_semi"
        )
        release.replace_months(LATE_ROWS, late_df, "file_month", changed_months)

        retractions_df = before_df.withColumns({name: -col(name) for name in measures})
        deltas_df = (
            union_tables(after_df, retractions_df)
            .select(*_WEEK_KEYS, *measures)
            .dropna(subset="week_start")
        )
        week_months = collect_distinct_months(deltas_df, "week_start")
        weekly_df = _sum_measures(
            union_tables(release.read_like(WEEKS, deltas_df, week_months), deltas_df),
            measures,
        )
        release.replace_months(
            WEEKS, weekly_df.where(col("units") > 0), "week_start", week_months
        )

    return start_store_update_query(stream_df, store, apply_batch, interval)


def _merge_file_counts(
    batch_counts_df: DataFrame,
    release: Release,
    table_name: str,
    measures: Collection[str],
) -> tuple[Months, DataFrame, DataFrame]:
    """Merge counts by ``src_file`` into a stored table, dropping those of superseded files.

    Returns:
        The file months that changed, and their counts before and after the merge.
    """
    batch_counts_df = materialize(
        with_file_dates(batch_counts_df).drop("file_date"), release.spark
    )
    stored_df = release.read_like(
        table_name,
        batch_counts_df,
        collect_distinct_months(batch_counts_df, "file_month"),
    )
    current_df = drop_superseded_files(
        union_tables(stored_df, batch_counts_df, rank_column="is_new").drop(
            "file_month"
        )
    )
    changed_months = collect_distinct_months(
        current_df.where(col("is_new") == 1), "file_month"
    )
    in_changed_months = is_in_months("file_month", changed_months)
    merged_df = _sum_measures(
        current_df.where(in_changed_months).select(*batch_counts_df.columns), measures
    )
    after_df = release.replace_months(
        table_name, merged_df, "file_month", changed_months
    )
    return changed_months, stored_df.where(in_changed_months), after_df


def _sum_measures(counts_df: DataFrame, measures: Collection[str]) -> DataFrame:
    group_keys = counts_df.drop(*measures).columns
    return counts_df.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
