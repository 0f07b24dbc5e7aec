"""Bucketed Parquet directories that can be joined on their bucket keys without a shuffle.

Spark tracks bucketing only in its catalog. A directory is registered as an external table only
while it is being written or opened, so no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """Bucket keys and bucket count. Tables with the same spec are co-partitioned."""

    keys: Sequence[str]
    count: int

    def write(self, df: DataFrame, path: str, order: Sequence[str]) -> None:
        """Write one file per bucket to a new directory, sorted to enable data skipping."""
        writer = df.repartition(self.count, *self.keys).write.bucketBy(
            self.count, *self.keys
        )
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.sortBy(*order).saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory created by ``write`` as a bucketed table."""
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS "
                f"LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"motorledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
