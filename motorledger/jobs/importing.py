"""Ingest a team's existing spreadsheets into the input tables.

The raw folder has one subfolder per feed, each of which may contain arbitrarily nested files::

    registrations/   yearly files (``Settings.yearly_name``), and DD.MMYYYY... or DD-Mon... files
    dealer_sales/    named so that they sort from oldest to newest
    lien_history/
    lenders/         workbooks with the creditor dictionary, the lessor dictionary or both
    sites/
    showroom_zones/
    work_calendar/   delimited text
    name_aliases/    optional; defaults to ``BRAND_ALIASES`` if the folder is missing

The output folder is a store that any job can use as its input folder. In addition to the nine input
tables, it contains ``files`` (the status of each file), ``quarantine`` (the rejected files) and
``registration_files``, which lets a resent file supersede its month even if it has no data rows.
Registrations and their sales are bucketed by vehicle; see ``motorledger.jobs.colocating``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    date_format,
    explode,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from motorledger.functions.dates import parse_named_file_date, parse_numeric_file_date
from motorledger.jobs.colocating import get_table_row_counts, write_colocated
from motorledger.operators.joins import lookup
from motorledger.operators.ordering import with_row_number
from motorledger.operators.scratch import materialize, scratch_scope
from motorledger.operators.stacking import union_tables
from motorledger.schemas import (
    DOUBLE,
    EXTRAS_COLUMN,
    NAME_ALIASES,
    SCHEMAS,
    data_columns,
)
from motorledger.session import (
    run_concurrently,
    session_option,
    limit_codegen_method_size,
)
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Release, Store
from motorledger.sources import layouts
from motorledger.sources.delimited import decode_delimited, read_chunks
from motorledger.sources.files import repartition_files, with_loader
from motorledger.sources.inbox import FILE_COLUMNS, Inbox, registration_sheet
from motorledger.sources.inputs import REGISTRATION_FILES, InputError
from motorledger.sources.layouts import OK, SheetLayout, with_status
from motorledger.sources.xlsx import MISSING_SHEET, decode_sheets

Feeds = Mapping[str, Sequence[SheetLayout]]

FEEDS: Feeds = {
    "registrations": [layouts.REGISTRATIONS],
    "dealer_sales": [layouts.DEALER_SALES],
    "lien_history": [layouts.LIEN_HISTORY],
    "lenders": [layouts.CREDITORS, layouts.LESSORS],
    "sites": [layouts.SITES],
    "showroom_zones": [layouts.SHOWROOM_ZONES],
    "work_calendar": [layouts.WORK_CALENDAR],
    "name_aliases": [layouts.NAME_ALIASES],
}
# Maps known brand spellings in the registry to the canonical names used in reports.
BRAND_ALIASES = {
    "CAN AM": "CAN-AM",
    "MERCEDES BENZ": "MERCEDES-BENZ",
    "MITSUBISHI FUSO": "MITSUBISHI",
    "SINOTRUK SITRAK": "SINOTRUK",
}
FILES, QUARANTINE = "files", "quarantine"
_TABLES_WITH_EXTRAS = ("registrations", "dealer_sales", "work_calendar")
_VEHICLE_JOIN_TABLES = ("registrations", "dealer_sales")
_ROWS_PER_FILE = 10**10
# The default batch size decodes 4,096 row blocks at once, which amounts to millions of rows.
_SMALL_READER_BATCH_CONF = "spark.sql.parquet.columnarReaderBatchSize", 16

_log = logging.getLogger(__name__)


def import_raw_files(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    feeds: Feeds = FEEDS,
) -> DataFrame:
    """Overwrite the nine input tables from raw files and return each table's row count."""
    inbox = open_raw_inbox(spark, raw_dir, settings)
    return get_table_row_counts(
        import_drive(inbox, Store(spark, output_dir), settings, feeds)
    )


def open_raw_inbox(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Inbox:
    """Open a raw folder. Fail if it is missing or empty, so a mistyped path cannot wipe tables."""
    inbox = Inbox(spark, raw_dir, settings.yearly_name)
    if not inbox.root.names():
        raise InputError(f"{raw_dir} is absent or empty")
    return inbox


@scratch_scope()
def import_drive(
    drive: Inbox,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    feeds: Feeds = FEEDS,
) -> Store:
    """Load all data rows of the valid files in a single release, and quarantine invalid files.

    Rows are ordered by the date in the registration file name (undated files first), then by file
    name, folder and row. For names such as ``28-Feb.xlsx``, ``src_file`` is prefixed with the full
    date so that the file supersedes earlier files for the same month.

    Args:
        drive: The inbox containing the raw files.
        store: The destination store.
        settings: Used to infer the year for file names that omit it.
        feeds: The sheet layouts of each feed. Override if tab names or headers differ.
    """
    files = materialize(_add_load_order(drive.files(), settings))
    blocks = materialize(_decode_files(drive, files, feeds))
    file_statuses = materialize(_get_file_statuses(files, blocks))
    valid_files = file_statuses.where(col("status") == OK).select("file_no")
    valid_blocks = lookup(
        blocks.where(col("status") == OK), valid_files, "file_no", "left_semi"
    )

    tables = {
        layout.table: _build_table(valid_blocks, layout)
        for feed_layouts in feeds.values()
        for layout in feed_layouts
    }
    if "name_aliases" not in drive.root.names():
        alias_rows = [
            (n, "brand", *alias)
            for n, alias in enumerate(BRAND_ALIASES.items(), start=1)
        ]
        tables["name_aliases"] = store.spark.createDataFrame(alias_rows, NAME_ALIASES)
    rejected_files = file_statuses.where(col("status") != OK).withColumnRenamed(
        "status", "reason"
    )
    tables |= {FILES: file_statuses, QUARANTINE: rejected_files}
    if "registrations" in tables:
        registration_blocks = valid_blocks.where(col("table") == "registrations")
        tables[REGISTRATION_FILES] = registration_blocks.select("src_file").distinct()
    spark = store.spark
    with limit_codegen_method_size(spark), session_option(
        spark, *_SMALL_READER_BATCH_CONF
    ), store.release() as release:
        _replace_tables(release, tables)
    if rejected_count := rejected_files.count():
        _log.warning(
            "%d files were rejected; see the table %s",
            rejected_count,
            store.paths(QUARANTINE)[0],
        )
    return store


def read_imported_rows(store: Store) -> DataFrame:
    """Return every imported row as strings, with its table and file position, for auditing."""

    def build_audit_rows(name: str) -> DataFrame:
        df = with_row_number(store.read(name), ["src_row"], "load_no")
        schema = SCHEMAS[name]
        cells = [
            (
                expr(f"format_number({column}, '0.00000')")
                if schema[column].dataType == DOUBLE
                else col(column).cast("string")
            )
            for column in data_columns(schema)
        ]
        extras = array().cast("array<string>")
        if EXTRAS_COLUMN in df.columns:
            extras = transform(
                EXTRAS_COLUMN, lambda cell: concat_ws("=", cell["name"], cell["text"])
            )
        return df.select(
            lit(name).alias("table_name"),
            "load_no",
            expr(f"src_row div {_ROWS_PER_FILE}").alias("file_no"),
            (col("src_row") % _ROWS_PER_FILE).cast("int").alias("sheet_row"),
            expr("src_file" if "src_file" in schema.names else "string(null)").alias(
                "src_file"
            ),
            array(*cells).alias("cells"),
            sort_array(extras).alias("extras"),
        )

    tasks = [partial(build_audit_rows, name) for name in store if name in SCHEMAS]
    audit_df = union_tables(*run_concurrently(store.spark, tasks))
    joined_df = lookup(
        audit_df, store.read(FILES).select("file_no", "file_id"), "file_no"
    )
    return joined_df.select(
        *["file_id" if name == "file_no" else name for name in audit_df.columns]
    )


def _replace_tables(release: Release, tables: dict[str, DataFrame]) -> None:
    """Write the tables concurrently, rebucketing both vehicle join inputs if either changes."""
    write_tasks = {
        name: partial(release.replace, name, df) for name, df in tables.items()
    }
    available_join_tables = [
        name for name in _VEHICLE_JOIN_TABLES if name in tables or name in release
    ]
    if len(available_join_tables) == 2 and tables.keys() & available_join_tables:
        join_inputs = [
            tables[name] if name in tables else release.read(name)
            for name in available_join_tables
        ]
        write_tasks["registrations"] = partial(write_colocated, release, *join_inputs)
    run_concurrently(release.spark, write_tasks.values())


def _add_load_order(files: DataFrame, settings: Settings) -> DataFrame:
    """Add ``src_file`` and a 1-based ``file_no`` that gives each file's load order."""
    is_registration = col("feed") == layouts.REGISTRATIONS.table
    named_date = when(
        is_registration, parse_named_file_date("file_name", settings.last_file_month)
    )
    file_date = coalesce(
        when(is_registration, parse_numeric_file_date("file_name")), named_date
    )
    src_file = concat_ws(" ", date_format(named_date, "dd.MMyyyy"), "file_name")
    dated_files = files.withColumns(
        {"day": concat_ws("", file_date), "src_file": src_file}
    )
    sort_keys = ["day", "file_name", "folder", "file_id"]
    return with_row_number(materialize(dated_files), sort_keys, "file_no").drop("day")


def _decode_files(drive: Inbox, files: DataFrame, feeds: Feeds) -> DataFrame:
    """Decode each file into row blocks for each target ``table``, with a ``status`` column."""
    feed_layout_pairs = [
        (feed, layout)
        for feed, feed_layouts in feeds.items()
        for layout in feed_layouts
    ]
    target_tables = array(
        *[when(col("feed") == feed, layout.table) for feed, layout in feed_layout_pairs]
    )
    target_table = explode(array_compact(target_tables)).alias("table")
    file_targets = files.select(
        "file_no", "file_name", "src_file", "path", target_table
    )

    sheet_exprs, missing_header_exprs = [], []
    for _, layout in feed_layout_pairs:
        is_registration = layout.table == layouts.REGISTRATIONS.table
        sheet = (
            registration_sheet(layout, drive.yearly_name)
            if is_registration
            else layout.sheet
        )
        sheet_exprs.append(when(col("table") == layout.table, sheet))
        missing_header_exprs.append(
            when(col("table") == layout.table, layout.missing_headers())
        )
    is_delimited = col("table") == layouts.WORK_CALENDAR.table
    delimited_blocks = decode_delimited(
        read_chunks(file_targets.where(is_delimited), drive.root.path)
    ).drop("path")
    # Distribute round-robin: hashing would give some tasks several large workbooks and others none.
    workbooks = repartition_files(file_targets.where(~is_delimited))
    workbooks, loader = with_loader(workbooks, drive.root.path, skip_vanished=True)
    sheet_blocks = decode_sheets(
        workbooks.drop("path"), coalesce(*sheet_exprs), load=loader
    )
    return with_status(
        sheet_blocks.select(*delimited_blocks.columns).union(delimited_blocks),
        coalesce(*missing_header_exprs),
    )


def _get_file_statuses(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Give each file the most severe ``status`` of its sheets; one of two sheets may be missing."""
    status = col("status")
    severity = when(status == MISSING_SHEET, 0).when(status == OK, 1).otherwise(2)
    worst_status = max_by(struct("status", "missing_headers"), severity).alias("worst")
    status_by_file = (
        blocks.groupBy("file_no").agg(worst_status).select("file_no", "worst.*")
    )
    file_statuses = lookup(
        files.select(*FILE_COLUMNS, "file_no"), status_by_file, "file_no"
    )
    return file_statuses.fillna({"status": "unknown_feed"})


def _build_table(blocks: DataFrame, layout: SheetLayout) -> DataFrame:
    table_blocks = blocks.where(col("table") == layout.table)
    has_extras = layout.table in _TABLES_WITH_EXTRAS
    typed_df = layout.typed_rows(table_blocks, "file_no", "src_file", extras=has_extras)
    columns = dict.fromkeys(
        ["src_row", *SCHEMAS[layout.table].names, *[EXTRAS_COLUMN] * has_extras]
    )
    src_row = col("file_no") * _ROWS_PER_FILE + col("sheet_row")
    return typed_df.withColumn("src_row", src_row).select(*columns)
