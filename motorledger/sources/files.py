"""List and read files as DataFrame rows, regardless of name, on any file system Spark can access.

Spark's built-in file sources silently skip empty files and names that start with a dot or an
underscore. This module lists a folder in full and then reads only the requested files.

If Python tasks can access a folder directly (``Folder.is_direct``), they list and read it.
Otherwise it is listed through Hadoop and read by Spark's sources, using the session's credentials.
"""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from motorledger.operators.scratch import scratch_table_path
from motorledger.sinks.folder import HadoopFolder, task_filesystem

# Maps a ``content`` value to bytes, an open file the caller must close, or None for a missing file.
ContentLoader = Callable[..., bytes | BinaryIO | None]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_at": _TIMESTAMP_TYPE}
)
_ENTRY_SCHEMA = _FILE_SCHEMA.append(pa.field("is_folder", pa.bool_()))
_NAMES_AT_ONCE, _COPIED_BYTES = 100_000, 2**20
# Paths that Spark's file sources would skip or interpret as a glob pattern.
_SPARK_UNSAFE_PATH_PATTERN = re.compile(r"(\A|/)[._][^/]*\Z|\._COPYING_\Z|[{}\[\]*?\\]")
_SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(//[^/]*)?"
_VIEWFS_PREFIX = "motorledger-view-"


def file_name_of(path: Column | str) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's files with their relative ``path``, ``size`` and ``modified_at``."""
    root = HadoopFolder(spark, folder)
    return (
        _list_in_tasks(spark, root)
        if root.is_direct
        else _list_with_hadoop(spark, root)
    )


def make_file_reader(spark: SparkSession, folder: str) -> Callable[[str], bytes]:
    """Return a function for tasks to read files by relative path in a directly accessible folder."""
    filesystem, root_path = task_filesystem(HadoopFolder(spark, folder).path)

    def read_file(path: str) -> bytes:
        with filesystem.open_input_file(f"{root_path}/{path}") as file:
            return file.read()

    return read_file


def with_content(
    files_df: DataFrame, folder: str, skip_vanished: bool = False
) -> DataFrame:
    """Add each file's ``content``, resolving ``path`` relative to ``folder``.

    With ``skip_vanished``, files deleted from a directly accessible folder since it was listed are
    skipped.
    """
    root = HadoopFolder(files_df.sparkSession, folder)
    if not root.is_direct:
        scan_df = scan_files(
            files_df, root, files_df.sparkSession.read.format("binaryFile")
        )
        contents_df = scan_df.select(
            scanned_path(col("_metadata.file_path"), root), "content"
        )
        joined_df = files_df.join(contents_df, "path", "left")
        return joined_df.select(
            *files_df.columns, coalesce("content", lit(b"")).alias("content")
        )
    read_file = make_file_reader(files_df.sparkSession, folder)

    def append_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                try:
                    yield batch.take([index]).append_column(
                        "content", pa.array([read_file(path)])
                    )
                except FileNotFoundError:
                    if not skip_vanished:
                        raise

    return files_df.mapInArrow(
        append_content, f"{files_df.schema.toDDL()}, content binary"
    )


def with_loader(
    files_df: DataFrame, folder: str, skip_vanished: bool = False
) -> tuple[DataFrame, ContentLoader]:
    """Like ``with_content``, but also return a loader that tasks must call on each ``content``.

    For a directly accessible folder, the loader streams the file to the task's local disk. This
    avoids holding the file in memory and keeps fetch errors from being mistaken for corruption.
    """
    root = HadoopFolder(files_df.sparkSession, folder)
    if not root.is_direct:
        return with_content(files_df, folder), bytes
    filesystem, root_path = task_filesystem(root.path)

    def copy_to_temp_file(path: str) -> BinaryIO | None:
        try:
            source = filesystem.open_input_stream(
                f"{root_path}/{path}", compression=None
            )
        except FileNotFoundError:
            if skip_vanished:
                return None
            raise
        with source:
            shutil.copyfileobj(
                source, temp_file := tempfile.TemporaryFile(), _COPIED_BYTES
            )
        temp_file.seek(0)
        return temp_file

    return files_df.withColumn("content", col("path")), copy_to_temp_file


def sniff_files(
    files_df: DataFrame,
    root: HadoopFolder,
    length: int,
    predicate: Callable[[bytes], bool],
) -> list[str]:
    """Return paths of files whose first ``length`` bytes satisfy ``predicate``, to plan a scan."""
    paths_df = files_df.select("path")
    if not root.is_direct:
        return [
            path
            for (path,) in paths_df.toLocalIterator()
            if predicate(root.read_start(path, length))
        ]
    filesystem, root_path = task_filesystem(root.path)

    def matches(path: str) -> bool:
        with filesystem.open_input_file(f"{root_path}/{path}") as file:
            return predicate(file.read(length))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(map(matches, batch["path"].to_pylist()), pa.bool_())
            )

    return [
        path
        for (path,) in paths_df.mapInArrow(
            filter_batches, "path string"
        ).toLocalIterator()
    ]


def scan_files(
    files_df: DataFrame, root: HadoopFolder, reader: DataFrameReader
) -> DataFrame:
    """Scan the files in ``path`` with a Spark reader, including those it would normally skip.

    Such files are mounted under safe names in a Hadoop ViewFs scoped to this scan. As with any
    scan, the driver holds the list of paths in memory. Empty files produce no rows.
    """
    mount_table = _VIEWFS_PREFIX + uuid.uuid4().hex
    locations = []
    options = {
        "fs.viewfs.impl.disable.cache": True,
        "fs.viewfs.enable.inner.cache": False,
    }
    for (path,) in files_df.select("path").distinct().toLocalIterator():
        if _SPARK_UNSAFE_PATH_PATTERN.search(path):
            link_name = path.encode().hex()
            options[f"fs.viewfs.mounttable.{mount_table}.link./{link_name}"] = root.uri(
                path
            )
            locations.append(f"viewfs://{mount_table}/{link_name}")
        else:
            locations.append(f"{root.path}/{path}")
    return reader.options(**options).load(locations)


def scanned_path(file_path: Column, root: HadoopFolder) -> Column:
    """Derive the relative ``path`` of a ``scan_files`` row from its ``_metadata.file_path``."""
    encoded_path = regexp_replace(file_path, _SCHEME_AND_HOST_PATTERN, "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    start = len(re.sub(_SCHEME_AND_HOST_PATTERN, "", root.path).rstrip("/")) + 2
    mounted_path = when(
        file_path.startswith(f"viewfs://{_VIEWFS_PREFIX}"),
        unhex(file_name_of(file_path)),
    )
    relative_path = substring(decoded_path, start, F.length(decoded_path))
    return coalesce(mounted_path.cast("string"), relative_path).alias("path")


def repartition_files(
    files_df: DataFrame, *keys: str, num_partitions: int = 0
) -> DataFrame:
    """Repartition files into ``num_partitions``, with at least one partition per core.

    Encoding or decoding files costs far more than shuffling them. The partition count is explicit
    because adaptive query execution sizes tasks by bytes rather than by CPU cost.
    """
    spark = files_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_cores = spark.sparkContext.defaultParallelism
    return files_df.repartition(
        max(num_cores, num_partitions or shuffle_partitions), *keys
    )


def _list_in_tasks(spark: SparkSession, folder: HadoopFolder) -> DataFrame:
    """List files in parallel, distributing first-level and then second-level subfolders to tasks."""
    filesystem, root_path = task_filesystem(folder.path)

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder).cast(_ENTRY_SCHEMA)
            for path in batch["path"].filter(is_folder).to_pylist():
                selector = FileSelector(
                    f"{root_path}/{path}".rstrip("/"), recursive=recursive
                )
                entries = [
                    {
                        "path": file_info.path.removeprefix(f"{root_path}/"),
                        "size": file_info.size,
                        "modified_at": file_info.mtime,
                        "is_folder": file_info.type == FileType.Directory,
                    }
                    for file_info in filesystem.get_file_info(selector)
                ]
                yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    schema = from_arrow_schema(_ENTRY_SCHEMA)
    root_df = spark.createDataFrame(
        pa.Table.from_pylist([{"path": "", "is_folder": True}], _ENTRY_SCHEMA)
    )
    entries_df = root_df.mapInArrow(partial(expand_folders, recursive=False), schema)
    for recursive in (False, True):
        entries_df = repartition_files(entries_df, "path").mapInArrow(
            partial(expand_folders, recursive=recursive), schema
        )
    return entries_df.where(~col("is_folder")).drop("is_folder")


def _list_with_hadoop(spark: SparkSession, folder: HadoopFolder) -> DataFrame:
    """List files through Hadoop, writing batches to a scratch table to bound memory usage."""
    table_path = scratch_table_path(spark)
    entries = folder.walk()
    while True:
        batch = [
            (path, size, 1000 * mtime_ms)
            for path, size, mtime_ms in islice(entries, _NAMES_AT_ONCE)
        ]
        arrow_table = pa.Table.from_struct_array(
            pa.array(batch, pa.struct(list(_FILE_SCHEMA)))
        )
        spark.createDataFrame(arrow_table).write.parquet(table_path, mode="append")
        if len(batch) < _NAMES_AT_ONCE:
            return spark.read.schema(from_arrow_schema(_FILE_SCHEMA)).parquet(
                table_path
            )
