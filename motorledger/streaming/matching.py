"""Confirm dealer sales as financed as soon as their lien is registered."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    sequence,
    trunc,
    upper,
)
from pyspark.sql.streaming import StreamingQuery

from motorledger.functions.flags import is_yes
from motorledger.operators.grouping import first_per_key
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.operators.stacking import union_tables
from motorledger.plans.dealers import with_sale_keys
from motorledger.plans.lenders import with_creditor_name
from motorledger.plans.registrations import with_vehicle_date
from motorledger.session import run_concurrently
from motorledger.sinks.store import (
    Release,
    Store,
    repartition_by_month,
    collect_distinct_months,
)
from motorledger.streaming.runner import start_store_update_query

CONFIRMED_SALES_TABLE = "confirmed_sales"
_SALES_AND_LIENS_TABLE = "sales_and_liens"
_JOIN_KEYS = ("vehicle_key", "sale_period")


def confirm_sales(
    sales: DataFrame,
    registrations: DataFrame,
    creditors: DataFrame,
    store: Store,
    window_days: int = 90,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``confirmed_sales`` from two streams, either of which may lag.

    A sale is confirmed by its vehicle's earliest lien within ``window_days`` of the start of the
    sale month. A stream-stream join would pair every sale of a vehicle with every lien, and could
    not retract a match when an earlier lien arrives. Instead, each lien is exploded into the few
    sale months it can confirm, and each batch recomputes matches only for its own join keys.
    """
    sales_df = with_sale_keys(sales).select(
        *_JOIN_KEYS, col("src_row").alias("sale_row"), upper("dealer").alias("dealer")
    )
    window_start = date_sub("reg_date", window_days - 1)
    sale_months = sequence(
        trunc(window_start, "month"), "reg_period", expr("INTERVAL 1 MONTH")
    )
    liens_df = (
        with_vehicle_date(registrations.where(is_yes("lien_1")))
        .withColumn("sale_period", explode(sale_months))
        .where(col("sale_period") >= window_start)
        .select(
            *_JOIN_KEYS,
            col("src_row").alias("registration_row"),
            "reg_date",
            "creditor_id",
        )
    )

    def apply_batch(batch_df: DataFrame, release: Release) -> None:
        batch_df = materialize(batch_df, store.spark)
        affected_months = collect_distinct_months(batch_df, "sale_period")
        affected_keys_df = batch_df.select(*_JOIN_KEYS).distinct()
        history_df = lookup(
            release.read_like(_SALES_AND_LIENS_TABLE, batch_df, affected_months),
            affected_keys_df,
            _JOIN_KEYS,
            "left_semi",
        )
        combined_df = union_tables(batch_df, history_df)
        candidate_liens_df = combined_df.where(isnull("sale_row")).select(
            *liens_df.columns
        )
        earliest_liens_df = first_per_key(
            candidate_liens_df, *_JOIN_KEYS, order=["reg_date", "registration_row"]
        )
        affected_sales_df = combined_df.where(isnotnull("sale_row")).select(
            *sales_df.columns
        )
        matched_df = with_creditor_name(
            lookup(affected_sales_df, earliest_liens_df, _JOIN_KEYS, "inner"), creditors
        )
        stored_df = release.read_like(
            CONFIRMED_SALES_TABLE, matched_df, affected_months
        )
        confirmed_df = union_tables(
            matched_df, lookup(stored_df, affected_keys_df, _JOIN_KEYS, "left_anti")
        )
        # Repartition so that each task does not write a small file to every month partition.
        batch_df, confirmed_df = (
            repartition_by_month(df, "sale_period") for df in (batch_df, confirmed_df)
        )
        writes = [
            partial(release.append, _SALES_AND_LIENS_TABLE, batch_df, "sale_period"),
            partial(
                release.replace_months,
                CONFIRMED_SALES_TABLE,
                confirmed_df,
                "sale_period",
                affected_months,
            ),
        ]
        run_concurrently(store.spark, writes)

    stream_df = sales_df.unionByName(liens_df, allowMissingColumns=True).dropna(
        subset=_JOIN_KEYS
    )
    return start_store_update_query(stream_df, store, apply_batch, interval)


def read_confirmed_sales(store: Store) -> DataFrame:
    """Return each confirmed sale with its matching registration, as of the last batch."""
    return store.read(CONFIRMED_SALES_TABLE).select(
        "sale_row",
        "vehicle_key",
        "dealer",
        "registration_row",
        "reg_date",
        "creditor_name",
    )
