"""Helpers for materializing and cleaning up intermediate tables and writing files from tasks."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from motorledger.operators.scratch import scratch_folder, scratch_table_path
from motorledger.sinks.folder import HadoopFolder

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is copied several times off-heap, and tasks split them anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to a new table, by default under ``spark.checkpoint.dir``, and scan that.

    The table outlives lost executors, so the shuffle files that led to it are released at once.
    """
    spark = rows.sparkSession
    path = path or scratch_table_path(spark)
    original_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
    for key, value in _WRITE_CONF.items():
        spark.conf.set(key, value)
    try:
        rows.write.options(**{"parquet.page.size.row.check.min": "1"}).parquet(path)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit. Intended for large intermediates."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    try:
        yield materialize(rows, path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def require_empty_folder(spark: SparkSession, path: str) -> HadoopFolder:
    """Return the output folder, raising if it is not empty. Existing files are never deleted."""
    folder = HadoopFolder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder


def total_text_bytes(rows: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, used to size partitions."""
    return rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def shard_count(rows: DataFrame, shard_bytes: int) -> int:
    """Return the shard count for about ``shard_bytes`` of text each, with at least one per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, -(-total_text_bytes(rows) // shard_bytes))


@contextmanager
def new_file(filesystem: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(temp_path) as stream:
            yield stream
        filesystem.move(temp_path, path)
    finally:
        if filesystem.get_file_info(temp_path).type == FileType.File:
            filesystem.delete_file(temp_path)
