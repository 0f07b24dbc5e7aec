"""An append-only lien ledger that is closed month by month.

Unlike the published ledger, which is rebuilt and keeps duplicates, this one never updates a row and
inserts each lien only once. It is partitioned by year, so an append scans only the affected years.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from motorledger.functions.dates import month_start
from motorledger.functions.text import uppercase_columns
from motorledger.operators.grouping import first_per_key
from motorledger.operators.joins import anti_join_existing
from motorledger.plans.ledger import with_holder_name, with_route
from motorledger.plans.registrations import (
    latest_files,
    monthly_registrations,
    with_vehicle_period,
)
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store, collect_distinct_months
from motorledger.sources.inputs import Inputs

LEDGER_TABLE = "closed_ledger"
_LIEN_KEYS = ("vehicle_key", "reg_year", "reg_month", "tax_id")
_LEDGER_COLUMNS = (*_LIEN_KEYS, "brand", "entity", "file_month")


def monthly_ledger_candidates(
    inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the liens and leases in the current monthly files that have a ``vehicle_key``."""
    registrations = monthly_registrations(inputs, settings).where(
        isnotnull("vehicle_key")
    )
    liens_and_leases = with_route(registrations).where(
        col("route").isin("lien", "lease")
    )
    candidates = with_holder_name(liens_and_leases, inputs).withColumn(
        "tax_id", col("tax_id").cast("long")
    )
    return candidates.select("src_row", *_LEDGER_COLUMNS)


def append_month(
    candidates: DataFrame, store: Store, month: date, src_file: str
) -> None:
    """Append a month's candidates that are not yet in the ledger, and record their source file."""
    candidates = candidates.where(col("file_month") == month)
    existing = store.read(
        LEDGER_TABLE, collect_distinct_months(candidates, _reg_year_start())
    )
    new_rows = first_per_key(
        anti_join_existing(candidates, existing, _LIEN_KEYS), *_LIEN_KEYS
    )
    applied_files = store.notes.get("applied_files", {}) | {month.isoformat(): src_file}
    with store.release(applied_files=applied_files) as release:
        release.append(
            LEDGER_TABLE, new_rows.select(*_LEDGER_COLUMNS), _reg_year_start()
        )


def close_ledger_months(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    through: date = date.max,
) -> DataFrame:
    """Append, in order, every month up to ``through`` that has a new file; return the ledger.

    A new ledger is seeded from the lien history. Each month is committed as one release, so an
    interrupted run resumes after the last completed month. A month is reprocessed whenever a file
    with a greater name arrives for it.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    inputs.require("lien_history", "registrations", "creditors", "lessors")
    if LEDGER_TABLE not in store:
        history = with_vehicle_period(inputs.lien_history).withColumns(
            uppercase_columns("entity")
        )
        history = history.withColumn("file_month", lit(None).cast("date"))
        with store.release() as release:
            release.replace(
                LEDGER_TABLE, history.select(*_LEDGER_COLUMNS), _reg_year_start()
            )

    applied_files = store.notes.get("applied_files", {})
    pending_files = {
        month: src_file
        for month, src_file in latest_files(inputs, settings).items()
        if month <= through and src_file > applied_files.get(month.isoformat(), "")
    }
    candidates = monthly_ledger_candidates(
        inputs, replace(settings, periods=tuple(pending_files))
    )
    # Stage the candidates so the registrations are scanned once, however many months are pending.
    staging = Store(spark)
    with staging.release() as release:
        release.replace("offers", candidates, "file_month")
    for month, src_file in pending_files.items():
        append_month(staging.read("offers", [month]), store, month, src_file)
    return store.read(LEDGER_TABLE)


def _reg_year_start() -> Column:
    return month_start(col("reg_year"), lit(1))
