"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from motorledger.sinks.folder import HadoopFolder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet.

    Only a local session may leave that setting unset; it gets a temporary folder.
    """
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_table_path(spark: SparkSession) -> str:
    """Return a new intermediate table path, deleted when the enclosing ``scratch_scope`` exits."""
    if (scope := _current_scope.get()) is None:
        return scratch_folder(spark, "table")
    root = HadoopFolder(spark, _scratch_root(spark))
    name = root.new_name("table-")
    scope.callback(root.discard, name)
    return f"{root.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit, even if it raises.

    The block must write out any results needed afterwards, since a lazy plan can no longer scan the
    deleted tables. Scopes can be nested and propagate to actions run by ``run_concurrently``.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss. Unlike ``checkpoint()``, it is columnar and
    gives Spark accurate size statistics, so a later join broadcasts it only if it really is small.

    Args:
        df: The DataFrame to materialize.
        read_session: The session used to read the table. Defaults to the session of ``df``.
    """
    spark = read_session or df.sparkSession
    path = scratch_table_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="motorledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/motorledger/{sc.applicationId}"
