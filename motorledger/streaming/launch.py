"""Start a streaming job by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store
from motorledger.sources.inbox import Inbox
from motorledger.sources.inputs import Inputs
from motorledger.streaming.counts import count_weeks, refresh_lender_counts
from motorledger.streaming.inbox import watch_inbox
from motorledger.streaming.matching import confirm_sales
from motorledger.streaming.runner import read_table_stream
from motorledger.streaming.sightings import alert_on_unmapped, announce_registrations

STREAM_NAMES = (
    "inbox",
    "lender_counts",
    "weekly_counts",
    "sightings",
    "alerts",
    "confirmed_sales",
)


def start_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
    keep: int | None = None,
    mirror: bool = False,
) -> StreamingQuery:
    """Start the named stream over files added to the registration and sales input tables.

    For the ``inbox`` stream, ``input_dir`` is instead the root of a workbook inbox, and ``mirror``
    applies. If ``keep`` is set, each batch expires all but the latest ``keep`` releases.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir, keep)
    if name == "inbox":
        return watch_inbox(
            Inbox(spark, input_dir, settings.yearly_name), store, interval, mirror
        )

    def read_input_stream(table: str) -> DataFrame:
        inputs.require(table)
        return read_table_stream(spark, inputs.path(table), table)

    registrations_df = read_input_stream("registrations")
    match name:
        case "lender_counts":
            return refresh_lender_counts(
                registrations_df, inputs, store, settings, interval
            )
        case "weekly_counts":
            return count_weeks(registrations_df, store, settings, interval)
        case "sightings":
            return announce_registrations(registrations_df, store, interval)
        case "alerts":
            return alert_on_unmapped(
                registrations_df, inputs.creditors, store, interval=interval
            )
        case "confirmed_sales":
            sales_df = read_input_stream("dealer_sales")
            return confirm_sales(
                sales_df, registrations_df, inputs.creditors, store, interval=interval
            )
    raise ValueError(f"unknown stream {name!r}; choose from {', '.join(STREAM_NAMES)}")
