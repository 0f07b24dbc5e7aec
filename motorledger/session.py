"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job compiles more plans than the default 100-entry cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sketch aggregates fall back to sorting at this many groups per task; the default is 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8

# Maps each overridden (session, option) to its original value and the number of active contexts.
_option_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_option_overrides_lock = Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("motorledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


@contextmanager
def session_option(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session option. If contexts overlap, the last to exit restores it.

    The override is visible to other threads using the session, so it must not affect query results.
    """
    key = spark, name
    with _option_overrides_lock:
        original_value, ref_count = _option_overrides.get(key) or (
            spark.conf.get(name, None),
            0,
        )
        spark.conf.set(name, value)
        _option_overrides[key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _option_overrides_lock:
            if ref_count := _option_overrides.pop(key)[1] - 1:
                _option_overrides[key] = original_value, ref_count
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files once it finishes."""
    return session_option(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark avoids generated methods too large to JIT-compile."""
    return session_option(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle.

    The actions inherit the caller's job group and scratch scope. Once all have finished, the first
    failure is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
