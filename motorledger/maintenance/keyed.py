"""A merge-on-read table in which each merge writes only the changed keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from motorledger.operators.stacking import union_tables
from motorledger.sinks.store import Release, Store

_BASE, _CHANGES = "_base", "_changes"


@dataclass(frozen=True)
class KeyedTable:
    """A base table ``<name>_base`` and a change log ``<name>_changes``, merged on read.

    Each merge appends all current rows of the keys that it changed, or a tombstone for a deleted
    key. A key's latest merge supersedes its earlier rows. ``compact`` applies the log to the base.
    """

    name: str
    key: str = "vehicle_key"

    def exists(self, store: Store | Release) -> bool:
        """Return whether the table has been created."""
        return self.name + _BASE in store

    def create(self, release: Release, df: DataFrame) -> None:
        """Create or overwrite the table with ``df``."""
        release.replace(self.name + _BASE, df)
        release.clear(self.name + _CHANGES)

    def update(self, release: Release, keys: DataFrame, upserts: DataFrame) -> None:
        """Replace the rows of the distinct ``keys`` with ``upserts``, deleting keys that have none."""
        merge_no = len(release.paths(self.name + _CHANGES)) + 1
        changes = keys.join(upserts.withColumn("present", lit(True)), self.key, "left")
        release.append(
            self.name + _CHANGES, changes.withColumn("merge_no", lit(merge_no))
        )

    def read(self, store: Store | Release, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys``."""

        def scan(suffix: str) -> DataFrame:
            df = store.read(self.name + suffix)
            return df if keys is None else df.join(keys, self.key, "left_semi")

        if not store.paths(self.name + _CHANGES):
            return scan(_BASE)
        base, changes = scan(_BASE), scan(_CHANGES)
        recency_rank = rank().over(
            Window.partitionBy(self.key).orderBy(desc("merge_no"))
        )
        latest = changes.withColumn("age", recency_rank).where("age = 1 AND present")
        return union_tables(
            base.join(changes, self.key, "left_anti"), latest.select(*base.columns)
        )

    def compact(self, store: Store) -> None:
        """Rewrite the base table with the current rows and clear the change log."""
        with store.release() as release:
            self.create(release, self.read(store))


def compact_changes(spark: SparkSession, folder: str) -> list[str]:
    """Compact all changed tables in a folder and return their names. Do not run during a merge."""
    store = Store(spark, folder)
    names = [
        n.removesuffix(_CHANGES)
        for n in store
        if n.endswith(_CHANGES) and store.paths(n)
    ]
    for name in names:
        KeyedTable(name, key=store.read(name + _CHANGES).columns[0]).compact(store)
    return names
