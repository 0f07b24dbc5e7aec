"""Load and validate the input tables of a run."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motorledger.operators.skew import SALT_COLUMN
from motorledger.schemas import EXTENSIBLE_TABLES, SCHEMAS
from motorledger.session import run_concurrently
from motorledger.sinks.store import Store

Fact = TypeVar("Fact")

# Auxiliary tables that an import writes alongside the inputs, and its internal bucketing columns.
REGISTRATION_FILES = "registration_files"
VEHICLE_SALES = "vehicle_sales"
BUCKET_KEYS = ("_vehicle_key", SALT_COLUMN)
_BUCKETED_TABLES = {"registrations": "registrations", "dealer_sales": VEHICLE_SALES}


class InputError(ValueError):
    """Raised when an input is missing or does not meet a job's requirements."""


class Inputs:
    """Expose a folder's tables as attributes: ``inputs.sites`` scans ``<folder>/sites.parquet``.

    Each table is opened once, so all outputs of a run see the same files. Tables are read with
    their declared schema, which would fill a missing column with nulls and produce plausible but
    wrong reports; opening such a table raises ``InputError`` instead. A DataFrame passed by keyword
    overrides the table of that name. The folder may also be a store, such as an import's output.
    """

    def __init__(self, spark: SparkSession, folder: str, **tables: DataFrame) -> None:
        if unknown_tables := tables.keys() - SCHEMAS.keys():
            raise InputError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened = {
            name: df.to(_resolve_schema(name, df.schema)) for name, df in tables.items()
        }
        self._given = set(tables)
        self._store = Store(spark, self.folder)
        self._facts: dict[Callable, object] = {}
        self._finding_facts = Lock()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        return self._opened[name]

    def require(self, *names: str) -> None:
        """Open tables concurrently, so a job fails on invalid input before it writes anything."""
        run_concurrently(self.spark, [partial(getattr, self, name) for name in names])

    def once(self, compute: Callable[[Inputs], Fact]) -> Fact:
        """Compute a small value from the tables on first use and cache it for later callers."""
        with self._finding_facts:
            if compute not in self._facts:
                self._facts[compute] = compute(self)
        return self._facts[compute]

    def registration_files(self) -> DataFrame:
        """Return the ``src_file`` of every accepted registration file, possibly with duplicates.

        Only an import records files without data rows. Otherwise the names come from the rows.
        """
        if REGISTRATION_FILES in self._store and "registrations" not in self._given:
            return self._store.read(REGISTRATION_FILES)
        return self.registrations.select("src_file")

    def has_buckets(self) -> bool:
        """Return whether registrations and sales are bucketed by vehicle and not overridden."""
        return (
            VEHICLE_SALES in self._store and not self._given & _BUCKETED_TABLES.keys()
        )

    def by_vehicle(self) -> Inputs:
        """Return inputs for a vehicle join, using bucketed tables for both sides if available.

        Both tables then include the ``BUCKET_KEYS``; see ``motorledger.jobs.colocating``.
        """
        if not self.has_buckets():
            return self
        bucketed_tables = {
            name: self._store.read(stored_name)
            for name, stored_name in _BUCKETED_TABLES.items()
        }
        bucketed_inputs = copy(self)
        bucketed_inputs._opened = self._opened | bucketed_tables
        return bucketed_inputs

    def path(self, name: str) -> str:
        """Return the path of a table: a single Parquet file or a folder of Parquet files."""
        (path,) = self._store.paths(name) or [f"{self.folder}/{name}.parquet"]
        return path

    def _open(self, name: str) -> DataFrame:
        path = self.path(name)
        is_in_store = bool(self._store.paths(name))
        try:
            actual_schema = (
                self._store.schema(name)
                if is_in_store
                else self.spark.read.parquet(path).schema
            )
        except AnalysisException as error:
            raise InputError(
                f"{name} cannot be read ({error.getCondition()})"
            ) from error
        return self.spark.read.schema(_resolve_schema(name, actual_schema)).parquet(
            path
        )


def _resolve_schema(name: str, actual_schema: StructType) -> StructType:
    """Check for missing columns and return the declared schema, plus extra columns if allowed."""
    declared_schema = SCHEMAS[name]
    if missing_columns := [
        column for column in declared_schema.names if column not in actual_schema.names
    ]:
        raise InputError(f"{name} lacks {', '.join(missing_columns)}")
    extra_fields = [
        field
        for field in actual_schema
        if field.name not in (*declared_schema.names, *BUCKET_KEYS)
    ]
    return (
        StructType([*declared_schema, *extra_fields])
        if name in EXTENSIBLE_TABLES
        else declared_schema
    )
