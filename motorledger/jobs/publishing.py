"""Shared logic for the three report jobs: validate inputs, write tables and commit a release."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Event
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from motorledger.operators.ordering import report_order
from motorledger.operators.scratch import materialize, scratch_scope
from motorledger.operators.stacking import union_tables
from motorledger.session import eager_shuffle_cleanup, run_concurrently
from motorledger.settings import Settings
from motorledger.sinks.store import Release, Store
from motorledger.sources.inputs import Inputs

ProgressCallback = Callable[[str, str], None]

_log = logging.getLogger(__name__)


def log_progress(job_name: str, table_name: str) -> None:
    """Log that a job has written a table. This is the default progress callback."""
    _log.info("%s wrote %s", job_name, table_name)


@dataclass(frozen=True)
class Report:
    """Definition of a published table.

    Attributes:
        plan: Builds the DataFrame from inputs and settings. The table is named after this function.
        order: Optional sort keys for the stored rows.
        split_by: Optional date column used to partition the stored rows by month.
        uses_lead: Whether ``plan`` accepts the job's stored lead table.
        uses_base: Whether ``plan`` accepts the job's base DataFrame instead.
    """

    plan: Callable[..., DataFrame]
    order: tuple[str, ...] = ()
    split_by: str | None = None
    uses_lead: bool = False
    uses_base: bool = False

    @property
    def name(self) -> str:
        """The table's name in the output folder."""
        return self.plan.__name__

    def rows(
        self, inputs: Inputs, settings: Settings, lead_df: DataFrame | None
    ) -> DataFrame:
        """Build the table's DataFrame, reusing the stored lead table if the plan accepts it."""
        return self.plan(inputs, settings, *([lead_df] if self.uses_lead else []))

    def write(self, release: Release, df: DataFrame) -> DataFrame:
        """Overwrite the table using its sort order and partitioning, and return a scan of it."""
        if self.order:
            df = df.orderBy(*report_order(*self.order))
        return release.replace(self.name, df, self.split_by)

    def publish(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        settings: Settings,
    ) -> DataFrame:
        """Publish only this table and read it back."""
        inputs = Inputs(spark, input_dir)
        store = Store(spark, output_dir)
        with scratch_scope(), store.release() as release:
            self.write(release, self.plan(inputs, settings))
        return store.read(self.name)


@dataclass(frozen=True)
class Job:
    """A group of tables that are published together.

    Attributes:
        name: The job's name.
        reads: The required input tables.
        lead: The table containing the job's expensive computation. It is written first so that
            downstream tables can scan it instead of recomputing it.
        others: The remaining tables, which are written concurrently.
        base: Builds an unpublished intermediate DataFrame shared by several tables. Each run
            materializes it in a scratch table.
    """

    name: str
    reads: tuple[str, ...]
    lead: Report
    others: tuple[Report, ...]
    base: Callable[[Inputs, Settings], DataFrame] | None = None

    @property
    def reports(self) -> tuple[Report, ...]:
        """All of the job's reports, starting with the lead."""
        return (self.lead, *self.others)

    def run(
        self,
        inputs: Inputs,
        store: Store,
        settings: Settings,
        progress: ProgressCallback = log_progress,
        **metadata: Any,
    ) -> None:
        """Overwrite all of the job's tables in a single release, which also records ``metadata``.

        Fails fast: no new writes start after one fails, since the release will be discarded.
        """
        inputs.require(*self.reads)
        failed = Event()
        with scratch_scope(), eager_shuffle_cleanup(inputs.spark), store.release(
            **metadata
        ) as release:

            def write_report(report: Report, *upstream_dfs: DataFrame) -> None:
                if failed.is_set():
                    return
                try:
                    written_df = report.write(
                        release, report.plan(inputs, settings, *upstream_dfs)
                    )
                    progress(self.name, report.name)
                except BaseException:
                    failed.set()
                    raise
                if report is self.lead:
                    downstream_tasks = [
                        partial(write_report, r, written_df)
                        for r in self.others
                        if r.uses_lead
                    ]
                    run_concurrently(inputs.spark, downstream_tasks)

            def write_from_base() -> None:
                base_df = self.base and materialize(self.base(inputs, settings))
                run_concurrently(
                    inputs.spark,
                    [
                        partial(write_report, r, base_df)
                        for r in root_reports
                        if r.uses_base
                    ],
                )

            root_reports = [self.lead, *(r for r in self.others if not r.uses_lead)]
            independent_tasks = [
                partial(write_report, r) for r in root_reports if not r.uses_base
            ]
            run_concurrently(inputs.spark, [*independent_tasks, write_from_base])

    def tables(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings,
        reports: Sequence[Report],
    ) -> dict[str, DataFrame]:
        """Read the given reports from a folder if published, else compute them from its inputs."""
        for store in (Store(spark, f"{folder}/{self.name}"), Store(spark, folder)):
            if all(report.name in store for report in reports):
                return {report.name: store.read(report.name) for report in reports}
        inputs = Inputs(spark, folder)
        base_df = self.base and materialize(self.base(inputs, settings))

        def build_table(report: Report, lead_df: DataFrame | None = None) -> DataFrame:
            if report.uses_base:
                df = report.plan(inputs, settings, base_df)
            else:
                df = report.rows(inputs, settings, lead_df)
            # The sorted tables are aggregates, which cost far more to recompute than to scan.
            return materialize(df) if report.order or report is self.lead else df

        def build_tables(
            batch: Sequence[Report], *upstream_dfs: DataFrame
        ) -> dict[Report, DataFrame]:
            return dict(
                zip(
                    batch,
                    run_concurrently(
                        spark, [partial(build_table, r, *upstream_dfs) for r in batch]
                    ),
                )
            )

        report_dfs = build_tables(
            [self.lead, *(r for r in reports if r is not self.lead and not r.uses_lead)]
        )
        report_dfs |= build_tables(
            [r for r in reports if r.uses_lead], report_dfs[self.lead]
        )
        return {report.name: report_dfs[report] for report in reports}

    def read_back(
        self, store: Store, project: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a projection to each published table, add ``table_name``, and union the results."""
        tables = {
            report.name: project(store.read(report.name)) for report in self.reports
        }
        return union_tables(
            *[df.withColumn("table_name", lit(name)) for name, df in tables.items()]
        )


def unit_count(df: DataFrame) -> Column:
    """Return the number of vehicles per row: ``units`` for a count table, otherwise 1."""
    return (col("units") if "units" in df.columns else lit(1).cast("long")).alias(
        "units"
    )


def totals() -> list[Column]:
    """Return the row count and total units aggregates used to summarize a job's output."""
    return [
        count("*").alias("row_count"),
        coalesce(F.sum("units"), lit(0)).alias("units"),
    ]
