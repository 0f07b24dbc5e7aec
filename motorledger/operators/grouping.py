"""Counting and deduplication. Both use map-side aggregation, so hot keys do not cause skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct, xxhash64

from motorledger.operators.skew import find_hot_keys

# Approximate per-task memory budget for a sort or hash table, and per-row and per-cell sizes in it.
TASK_BYTES = 256 << 20
_ROW_BYTES, _CELL_BYTES = 128, 20


def count_by(rows: DataFrame, *keys: Column | str, name: str = "units") -> DataFrame:
    """Count rows per key combination, including groups with null keys."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def sum_units(counts: DataFrame, *keys: Column | str, name: str = "units") -> DataFrame:
    """Roll up the counts in column ``name`` to the given keys."""
    return counts.groupBy(*keys).agg(F.sum(name).alias(name))


def first_per_key(
    rows: DataFrame, *keys: str, order: Sequence[Column | str] = ("src_row",)
) -> DataFrame:
    """Deduplicate by keeping the first row for each key, treating null as a key value.

    Unlike ``dropDuplicates``, the result does not depend on partitioning, provided that ``order``
    (ascending, nulls first) has no ties. All columns are shuffled, so prune them before calling.
    """
    columns = rows.columns
    payload = struct(*[name for name in columns if name not in keys])
    sort_key = order[0] if len(order) == 1 else struct(*order)
    # This is a sort-based aggregate. Grouping by a hash first avoids comparing IDs with equal prefixes.
    first_rows = rows.groupBy(xxhash64(*keys), *keys).agg(
        min_by(payload, sort_key).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*columns)


def aggregate_after_shuffle(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply aggregations or windows that group by at least ``keys``, for high-cardinality keys.

    Map-side aggregation gains nothing for rare keys, yet buffers or spills a task's entire input.
    Those rows are instead shuffled once, into partitions of about ``TASK_BYTES``, and every step runs
    within those partitions. Hot keys still use map-side aggregation. Two narrow scans run eagerly to
    count the rows and find the hot keys.
    """
    num_partitions = math.ceil(
        rows.count() * (_ROW_BYTES + _CELL_BYTES * len(rows.columns)) / TASK_BYTES
    )
    if num_partitions <= 1:
        return aggregate(rows)
    num_partitions = max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = find_hot_keys(rows, keys, num_partitions)
    rare_result = aggregate(
        rows.where(hot_keys.parts() == 1).repartition(num_partitions, *keys)
    )
    return (
        rare_result.unionByName(aggregate(rows.where(hot_keys.parts() > 1)))
        if hot_keys.hashes
        else rare_result
    )
