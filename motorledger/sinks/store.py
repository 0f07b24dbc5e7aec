"""A versioned table store with atomic multi-table commits.

Overwriting in place exposes partial writes to readers and loses the old table if the job fails.
Instead, Spark writes each change to new version directories, and a small commit record then lists
the directories that make up the current release::

    brand_daily/5f0c.../part-00000.parquet
    enriched_registrations/91ab.../month=2022-03/part-00000.parquet
    _releases/00000002.json

Files for external consumers are *delivered* instead: once committed, they are available at the
stable path ``current/<name>``.

Earlier releases remain readable and immutable until they are *expired*. Expiry deletes the
directories that no retained release references, provided that the current run wrote them.
Directories written by other runs are only reported, never deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract, substring, trunc, when
from pyspark.sql.types import StructType

from motorledger.operators.joins import lookup
from motorledger.operators.scratch import scratch_folder
from motorledger.operators.skew import balanced_lookup
from motorledger.session import session_option
from motorledger.sinks.buckets import BucketSpec
from motorledger.sinks.folder import HadoopFolder

Months = Collection[date | None]
PartitionBy = Column | str | None

_RECORDS = "_releases"
_EXPIRED = "_expired"
_DELIVERED = "current"
_NULL_MONTH = "none"
_VERSION_PATTERN = "[0-9a-f]{32}"
# Each task keeps writers open for up to this many month partitions and buffers one row group per
# writer. Spark falls back to sorting only for the rows that remain once the limit is reached.
_OPEN_MONTHS, _ROW_GROUP_BYTES = 48, 16 << 20

# This run's uncommitted releases. No commit record references their directories yet.
_pending_releases: set[Release] = set()


class Snapshot:
    """A view of the tables in one release, each stored as a list of directories.

    Attributes:
        number: Sequential release number within the store, starting at 1.
        notes: Metadata committed with the tables, such as the last batch applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: HadoopFolder,
        number: int,
        tables: dict,
        notes: dict,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.number = number
        self.notes: dict[str, Any] = notes
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def paths(self, name: str, months: Months | None = None) -> list[str]:
        """Return a table's directories, optionally pruned to the given month partitions."""
        parts = (
            [staged]
            if (staged := self._out_of_place(name))
            else self._parts(name, months)
        )
        return [f"{self.folder.path}/{part}" for part in parts]

    def schema(self, name: str) -> StructType:
        """Return a table's schema, which is available even if it has no data files."""
        return StructType.fromJson(self._tables[name]["schema"])

    def read(self, name: str, months: Months | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given month partitions."""
        return self._scan(name, self._parts(name, months))

    def read_like(
        self, name: str, rows: DataFrame, months: Months | None = None
    ) -> DataFrame:
        """Like ``read``, but treat a missing table as empty, with the schema of ``rows``."""
        return self.read(name, months) if name in self else rows.where(lit(False))

    def months(self, name: str) -> list[date]:
        """Return a table's month partitions in order, excluding the null partition."""
        labels = {
            _parse_partition_month(part)
            for part in self._parts(name)
            if "/month=" in part
        } - {_NULL_MONTH}
        return [date.fromisoformat(f"{label}-01") for label in sorted(labels)]

    def _parts(self, name: str, months: Months | None = None) -> list[str]:
        parts = self._tables[name]["parts"] if name in self else []
        if months is None:
            return parts
        month_labels = {
            month.isoformat()[:7] if month else _NULL_MONTH for month in months
        }
        return [part for part in parts if _parse_partition_month(part) in month_labels]

    def _scan(self, name: str, parts: Iterable[str]) -> DataFrame:
        table = self._tables[name]
        schema = self.schema(name)
        if not (paths := [f"{self.folder.path}/{part}" for part in parts]):
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_cols)
        if "buckets" in table:
            return BucketSpec(*table["buckets"]).read(self.spark, *paths, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _out_of_place(self, name: str) -> str | None:
        """Return a delivery's staging directory, unless its stable path already resolves to it."""
        staged = self._tables.get(name, {}).get("staged")
        if staged and self.folder.link_target(f"{_DELIVERED}/{name}") != staged:
            return staged if self.folder.exists(staged) else None
        return None

    def _versions(self) -> set[str]:
        """Return the ``<table>/<version>`` directories that this release references."""
        referenced = (
            t.get("staged", part) for t in self._tables.values() for part in t["parts"]
        )
        return {part.partition("/month=")[0] for part in referenced}


class Store(Snapshot):
    """The current release of an output directory, which defaults to a new scratch directory.

    An instance is pinned to the release it opened or last committed, so reads are consistent
    across tables. The store assumes a single writer; a stale writer fails rather than overwriting
    a concurrent commit. If ``keep`` is set, each commit through this instance expires all but the
    latest ``keep`` releases.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, keep: int | None = None
    ) -> None:
        super().__init__(
            spark,
            HadoopFolder(spark, folder or scratch_folder(spark, "output")),
            0,
            {},
            {},
        )
        self.keep = keep if keep is None else validate_retention(keep)
        if release_numbers := self._numbers(_RECORDS):
            self._show(**self._record(release_numbers[-1]))

    def child(self, name: str) -> Store:
        """Open an independent store in a subdirectory, with the same retention setting."""
        return Store(self.spark, f"{self.folder.path}/{name}", self.keep)

    def children(self) -> list[Store]:
        """Return the existing stores in the immediate subdirectories."""
        names = self.folder.names()
        return [
            self.child(name)
            for name in names
            if self.folder.exists(f"{name}/{_RECORDS}")
        ]

    def history(self) -> list[Snapshot]:
        """Return the unexpired releases currently on disk, oldest first."""
        return [
            Snapshot(self.spark, self.folder, **self._record(n))
            for n in self._kept_numbers()
        ]

    def superseded(self) -> list[str]:
        """List directories from earlier or failed runs that the current release does not use."""
        unreferenced = set(self._versions_on_disk(self)) - self._versions()
        return [f"{self.folder.path}/{version}" for version in sorted(unreferenced)]

    @contextmanager
    def release(self, **notes: Any) -> Iterator[Release]:
        """Open a transaction that commits if the block succeeds and rolls back if it raises."""
        self._finish_deliveries()
        release = Release(self, notes)
        _pending_releases.add(release)
        try:
            yield release
        except BaseException:
            for version in release._written:
                self.folder.discard(version)
            raise
        else:
            if (release._tables, release.notes) != (self._tables, self.notes):
                self._publish(release)
        finally:
            _pending_releases.remove(release)
        if self.keep and self.number == release.number:
            self.expire(self.keep)

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` releases; see ``expire_before``."""
        retained = self._kept_numbers()[-validate_retention(keep) :]
        return self.expire_before(retained[0]) if retained else []

    def expire_before(self, number: int) -> list[str]:
        """Expire releases before ``number`` and delete unreferenced files written by this run.

        The latest release is never expired. Releases are removed from the history before any file
        is deleted, so every release still listed after a crash is intact.

        Returns:
            Unreferenced directories that were not deleted because another run wrote them. They
            are safe to delete while no job is writing.
        """
        latest = Store(self.spark, self.folder.path)
        latest._finish_deliveries()
        cutoff = min(number, latest.number) - 1
        if cutoff > self._last_expired():
            self.folder.create_text(_numbered_json_path(_EXPIRED, cutoff), "{}")
        # List the directories first, so a release that starts concurrently does not lose files.
        unreferenced = set(self._versions_on_disk(latest))
        for release in (*_pending_releases.copy(), *self.history()):
            unreferenced -= release._versions()
        orphans = [
            version
            for version in sorted(unreferenced)
            if not self.folder.discard(version)
        ]
        for metadata_dir, first_retained in (
            (_RECORDS, cutoff + 1),
            (_EXPIRED, cutoff),
        ):
            for expired_number in (
                n for n in self._numbers(metadata_dir) if n < first_retained
            ):
                self.folder.discard(_numbered_json_path(metadata_dir, expired_number))
        return [f"{self.folder.path}/{version}" for version in orphans]

    def _publish(self, release: Release) -> None:
        if self._is_overtaken():
            raise FileExistsError(
                f"{self.folder.path} has a release after {self.number}"
            )
        record = {
            "number": release.number,
            "notes": release.notes,
            "tables": release._tables,
        }
        self.folder.create_text(
            _numbered_json_path(_RECORDS, release.number), json.dumps(record)
        )
        self._show(**record)
        self._finish_deliveries()

    def _finish_deliveries(self) -> None:
        """Point the stable paths at committed deliveries, including those of interrupted runs.

        This is an atomic swap on file systems with symlinks. Otherwise, the previous delivery is
        moved back to its version directory and the new one is moved into place.
        """
        for name, table in self._tables.items():
            if (staged := self._out_of_place(name)) and not self._is_overtaken():
                (stable_path,) = table["parts"]
                if self.folder.exists(stable_path) and not self.folder.link_target(
                    stable_path
                ):
                    self.folder.move(
                        stable_path, table.get("succeeds") or f"{staged}-earlier"
                    )
                if not self.folder.link(stable_path, staged):
                    self.folder.move(staged, stable_path)

    def _versions_on_disk(self, names: Iterable[str]) -> list[str]:
        paths = (
            f"{name}/{version}" for name in names for version in self.folder.names(name)
        )
        return [
            version for version in paths if re.search(f"/{_VERSION_PATTERN}", version)
        ]

    def _is_overtaken(self) -> bool:
        next_record_path = _numbered_json_path(_RECORDS, self.number + 1)
        return (
            self.folder.exists(next_record_path) or self._last_expired() > self.number
        )

    def _kept_numbers(self) -> list[int]:
        last_expired = self._last_expired()
        return [number for number in self._numbers(_RECORDS) if number > last_expired]

    def _last_expired(self) -> int:
        return max(self._numbers(_EXPIRED), default=0)

    def _numbers(self, metadata_dir: str) -> list[int]:
        names = self.folder.names(metadata_dir)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _record(self, number: int) -> dict:
        return json.loads(self.folder.read_text(_numbered_json_path(_RECORDS, number)))

    def _show(self, number: int, notes: dict, tables: dict) -> None:
        self.number, self.notes, self._tables = number, notes, tables


class Release(Snapshot):
    """An open transaction on a store. Different tables may be written from different threads.

    ``partition_by`` is a date column used to partition the table by month. This needs no shuffle
    or sort, so many tasks can write a large month in parallel. Each method that takes ``rows``
    returns a DataFrame that reads back the written data.
    """

    def __init__(self, store: Store, notes: dict) -> None:
        tables = dict(store._tables)
        notes = store.notes | notes
        super().__init__(store.spark, store.folder, store.number + 1, tables, notes)
        self._written: list[str] = []

    def replace(
        self, name: str, rows: DataFrame, partition_by: PartitionBy = None
    ) -> DataFrame:
        """Overwrite the table with ``rows``."""
        return self._write(name, rows, partition_by, kept=[])

    def append(
        self, name: str, rows: DataFrame, partition_by: PartitionBy = None
    ) -> DataFrame:
        """Append ``rows`` to the table."""
        return self._write(name, rows, partition_by, kept=self._parts(name))

    def retract(
        self, name: str, keys: DataFrame, partition_by: PartitionBy = None
    ) -> None:
        """Delete the rows that match ``keys``, using all of its columns as the join key.

        Scans the key columns and rewrites only the directories that contain a matching row.
        """
        if not self._parts(name):
            return
        keys_df = (
            self.read(name).select(*keys.columns, "_metadata.file_path").distinct()
        )
        part = regexp_extract(
            "file_path", rf"/({_VERSION_PATTERN}(/month=[^/]+)?)/[^/]+\z", 1
        )
        matched_df = (
            lookup(keys_df, keys, keys.columns, "left_semi").select(part).distinct()
        )
        if affected := {f"{name}/{row[0]}" for row in matched_df.collect()}:
            affected_df = self._scan(name, sorted(affected))
            remaining_df = balanced_lookup(affected_df, keys, keys.columns, "left_anti")
            self._write(
                name,
                remaining_df,
                partition_by,
                [p for p in self._parts(name) if p not in affected],
            )

    def replace_months(
        self, name: str, rows: DataFrame, partition_by: Column | str, months: Months
    ) -> DataFrame:
        """Drop the given month partitions and append ``rows``. Other months are not rewritten."""
        dropped_parts = set(self._parts(name, months))
        retained_parts = [
            part for part in self._parts(name) if part not in dropped_parts
        ]
        return self._write(name, rows, partition_by, retained_parts)

    def replace_bucketed(
        self, name: str, rows: DataFrame, buckets: BucketSpec, order: Sequence[str]
    ) -> DataFrame:
        """Overwrite the table with bucketed, sorted ``rows``. Later writes drop the bucket spec."""
        version = self._new_version(name)
        buckets.write(rows, f"{self.folder.path}/{version}", order)
        schema = rows.schema.jsonValue()
        self._tables[name] = {"schema": schema, "parts": [version], "buckets": buckets}
        return self.read(name)

    def replace_files(self, name: str) -> str:
        """Create an empty directory for non-Parquet files, superseding the previous version."""
        version = self._new_version(name)
        self.folder.create_folder(version)
        self._tables[name] = {"parts": [version]}
        return f"{self.folder.path}/{version}"

    def deliver_files(self, name: str) -> str:
        """Like ``replace_files``, but also publish the files at ``current/<name>`` on commit."""
        previous = self._tables.get(name, {}).get("staged")
        path = self.replace_files(name)
        stable_path = f"{_DELIVERED}/{name}"
        self._tables[name] = {
            "staged": self._parts(name)[0],
            "succeeds": previous,
            "parts": [stable_path],
        }
        return path

    def clear(self, name: str) -> None:
        """Truncate the table if it exists."""
        if name in self:
            self._tables[name] = self._tables[name] | {"parts": []}

    def _write(
        self, name: str, rows: DataFrame, partition_by: PartitionBy, kept: list[str]
    ) -> DataFrame:
        version = self._new_version(name)
        path = f"{self.folder.path}/{version}"
        if partition_by is None:
            rows.write.parquet(path)
            parts = [version]
        else:
            month = coalesce(substring(partition_by, 1, 7), lit(_NULL_MONTH))
            writer = rows.withColumn("month", month).write.partitionBy("month")
            max_writers_conf = "spark.sql.maxConcurrentOutputFileWriters", str(
                _OPEN_MONTHS
            )
            with session_option(rows.sparkSession, *max_writers_conf):
                writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
            parts = [
                f"{version}/{n}"
                for n in self.folder.names(version)
                if n.startswith("month=")
            ]
        self._tables[name] = {"schema": rows.schema.jsonValue(), "parts": kept + parts}
        return self.spark.read.schema(rows.schema).parquet(
            path, recursiveFileLookup=True
        )

    def _new_version(self, name: str) -> str:
        version = self.folder.new_name(f"{name}/")
        self._written.append(version)
        return version

    def _versions(self) -> set[str]:
        return set(self._written)


def validate_retention(keep: int) -> int:
    """Return ``keep``, or raise ``ValueError`` if it would not retain the current release."""
    if keep < 1:
        raise ValueError("at least one release must be kept")
    return keep


def repartition_by_month(rows: DataFrame, date_col: Column | str) -> DataFrame:
    """Rebalance by month, so a small month goes to one task and a large one is split as needed."""
    with_month_df = rows.withColumn("_month", trunc(date_col, "month"))
    return with_month_df.hint("rebalance", "_month").drop("_month")


def collect_distinct_months(
    rows: DataFrame, date_col: Column | str
) -> list[date | None]:
    """Collect the distinct months. The result is bounded by the date range, not the row count."""
    return [
        row[0] for row in rows.select(trunc(date_col, "month")).distinct().collect()
    ]


def is_in_months(date_col: Column | str, months: Months) -> Column:
    """Return a predicate for dates in ``months``, where None matches null dates."""
    month = trunc(date_col, "month")
    return when(month.isNull(), None in months).otherwise(
        month.isin(list(filter(None, months)))
    )


def _numbered_json_path(metadata_dir: str, number: int) -> str:
    return f"{metadata_dir}/{number:08d}.json"


def _parse_partition_month(part: str) -> str:
    return part.rpartition("/month=")[2]
