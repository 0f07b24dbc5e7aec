"""Run a job or an analysis on a directory of input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motorledger.analytics import identity, lending, network, refinancing, volumes
from motorledger.jobs import (
    colocating,
    daily_market,
    dashboards,
    exports,
    importing,
    landing,
    lien_ledger,
    migration,
    nightly,
    period_audit,
    retention,
)
from motorledger.maintenance import dictionary, extracts, timeline, vehicle_status
from motorledger.maintenance.keyed import compact_changes
from motorledger.maintenance.ledger import close_ledger_months
from motorledger.models import forecast, lender, lien_flag, segments
from motorledger.operators.scratch import scratch_scope
from motorledger.plans import dealers, ledger, period
from motorledger.quality import (
    audit,
    deliveries,
    lookups,
    reconciliation,
    registrations,
    skew,
)
from motorledger.session import build_session
from motorledger.settings import Settings
from motorledger.sinks.store import Store, validate_retention
from motorledger.sources import calendars, dictionaries, inbox
from motorledger.sources.inputs import InputError
from motorledger.streaming.launch import STREAM_NAMES, start_stream

Command = Callable[..., DataFrame]

COMMANDS: tuple[Command, ...] = (
    dashboards.raw_files_to_dashboards,
    nightly.nightly_run,
    nightly.rehearse_restart,
    daily_market.daily_market_job,
    period_audit.period_audit_job,
    lien_ledger.lien_ledger_job,
    migration.legacy_compatible_run,
    importing.import_raw_files,
    colocating.colocate_inputs,
    colocating.colocated_daily_market,
    landing.land_inbox,
    landing.sync_inbox,
    calendars.ingest_calendars,
    inbox.check_inbox_files,
    inbox.repair_workbook_headers,
    inbox.inbox_file_periods,
    dictionaries.ingest_lender_workbooks,
    exports.export_daily_workbooks,
    exports.export_enriched_workbooks,
    exports.export_period_workbooks,
    exports.export_ledger_workbooks,
    exports.export_dealer_workbooks,
    exports.publish_sorted_report,
    extracts.store_delivery,
    vehicle_status.update_vehicle_status,
    close_ledger_months,
    dictionary.merge_lender_amendments,
    timeline.lien_holder_timeline,
    period.validate_liens,
    ledger.route_liens_overlapping,
    dealers.site_directory,
    registrations.quarantine_registrations,
    registrations.flag_consistency,
    registrations.repeated_vehicles,
    registrations.distinct_registrations,
    registrations.profile_registration_files,
    deliveries.delivery_log,
    deliveries.redelivery_changes,
    deliveries.report_revisions,
    deliveries.approx_reporting_delay,
    reconciliation.reconcile_sales_registrations,
    reconciliation.reconcile_history_liens,
    reconciliation.legacy_join_inflation,
    lookups.lookup_coverage,
    lookups.dictionary_conflicts,
    lookups.suggest_creditor_matches,
    lookups.suggest_showroom_aliases,
    lookups.approx_top_unmapped,
    skew.hot_join_keys,
    audit.lender_audit_sample,
    lending.lender_market_share,
    lending.lender_concentration,
    lending.financing_penetration_rollup,
    lending.rolling_financing_rate,
    volumes.brand_growth,
    volumes.working_day_pace,
    volumes.daily_volume_anomalies,
    network.top_lenders_per_dealer,
    network.finance_zone_mix,
    network.cohort_lien_curve,
    network.site_neighbour_benchmark,
    refinancing.lender_switch_matrix,
    refinancing.lender_long_run_share,
    refinancing.lien_book_rollforward,
    refinancing.approx_distinct_vehicles,
    identity.lender_groups,
    identity.vehicle_identity_clusters,
    lien_flag.predict_missing_lien_flag,
    lender.impute_missing_lender,
    forecast.forecast_daily_registrations,
    segments.showroom_segments,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with subcommands for ``COMMANDS``, streaming and maintenance.

    Each entry in ``COMMANDS`` uses the first line of its docstring as help text.
    """
    parser = argparse.ArgumentParser(prog="motorledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = inspect.getdoc(command).partition("\n")[0].replace("``", "")
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(action=_run, command=command)
        _add_directory_args(subparser)
        params = inspect.signature(command).parameters
        if "settings" in params:
            _add_settings_args(subparser)
        if "keep" in params:
            _add_keep_arg(subparser)

    stream = subparsers.add_parser(
        "stream", help="Update stored tables from arriving files."
    )
    stream.set_defaults(action=_stream)
    stream.add_argument("name", choices=STREAM_NAMES)
    _add_directory_args(stream)
    _add_settings_args(stream)
    _add_keep_arg(stream)
    stream.add_argument(
        "--mirror", action="store_true", help="follow an inbox as sync_inbox does"
    )
    stream.add_argument(
        "--interval", help="like '5 minutes' (default: catch up once and end)"
    )

    locate = subparsers.add_parser(
        "locate", help="Print the current folders of published tables."
    )
    locate.set_defaults(action=_locate)
    locate.add_argument("output_dir")
    locate.add_argument(
        "--superseded", action="store_true", help="print the unused ones instead"
    )

    nights = subparsers.add_parser(
        "nights", help="Show the tables of every stored nightly run."
    )
    nights.set_defaults(action=_nights)
    nights.add_argument("output_dir")

    expire = subparsers.add_parser(
        "expire", help="Expire old releases, and print their folders."
    )
    expire.set_defaults(action=_expire)
    expire.add_argument("output_dir")
    _add_keep_arg(expire, required=True)

    compact = subparsers.add_parser(
        "compact", help="Fold merged changes into their tables."
    )
    compact.set_defaults(action=_compact)
    compact.add_argument("output_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("motorledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        with scratch_scope():
            options.action(spark, options)
    except InputError as error:
        print(f"motorledger: {error}", file=sys.stderr)
        return 1
    return 0


def _add_directory_args(options: argparse.ArgumentParser) -> None:
    options.add_argument("input_dir")
    options.add_argument("output_dir")


def _add_settings_args(options: argparse.ArgumentParser) -> None:
    def month(value: str) -> date:
        return date.fromisoformat(f"{value}-01")

    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD (default: today)",
    )
    options.add_argument(
        "--periods", type=month, nargs="+", help="YYYY-MM ... (default: all)"
    )
    options.add_argument(
        "--legacy", action="store_true", help="apply the legacy report rules"
    )
    options.add_argument(
        "--yearly-name",
        default=Settings.yearly_name,
        help="how the yearly workbooks' names begin",
    )
    options.add_argument(
        "--file-year",
        type=int,
        help="the year of names like 28-Feb (default: the latest so far)",
    )


def _add_keep_arg(options: argparse.ArgumentParser, required: bool = False) -> None:
    def count(value: str) -> int:
        return validate_retention(int(value))

    options.add_argument(
        "--keep", type=count, required=required, help="how many releases to keep"
    )


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        as_of=options.as_of,
        periods=tuple(options.periods) if options.periods else None,
        legacy=options.legacy,
        yearly_name=options.yearly_name,
        file_year=options.file_year,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the command and publish the result under its name, unless it writes its own output."""
    command = options.command
    params = inspect.signature(command).parameters
    kwargs = {"settings": _build_settings(options)} if "settings" in params else {}
    if "keep" in params:
        kwargs["keep"] = options.keep
    if "output_dir" in params:
        result = command(spark, options.input_dir, options.output_dir, **kwargs)
    else:
        with Store(spark, options.output_dir).release() as release:
            result = release.replace(
                command.__name__, command(spark, options.input_dir, **kwargs)
            )
    result.show(truncate=40)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    dirs = (options.input_dir, options.output_dir)
    kwargs = {
        "interval": options.interval,
        "keep": options.keep,
        "mirror": options.mirror,
    }
    start_stream(
        spark, options.name, *dirs, _build_settings(options), **kwargs
    ).awaitTermination()


def _locate(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.output_dir)
    current_locations = [
        f"{name}\t{path}" for name in store for path in store.paths(name)
    ]
    for line in store.superseded() if options.superseded else current_locations:
        print(line)


def _nights(spark: SparkSession, options: argparse.Namespace) -> None:
    for row in retention.describe_nights(spark, options.output_dir).collect():
        print(*row, sep="\t")


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    for path in retention.expire_releases(spark, options.output_dir, options.keep):
        print(path)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    for name in compact_changes(spark, options.output_dir):
        print(name)
