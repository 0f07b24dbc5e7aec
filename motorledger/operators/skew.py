"""Salted joins that mitigate data skew.

A single pass with a heavy-hitter sketch detects hot keys. Their rows are spread over several salt
values, and the matching lookup rows are replicated once per salt value. All other keys use a
single salt value. This requires neither broadcast joins nor adaptive query execution.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from motorledger.operators.joins import lookup

SALT_COLUMN = "_part"
# A key is hot at 1/2 of the average rows per task; each salt value targets 1/16 of that average.
_HOT_KEYS_PER_TASK, _PARTS_PER_TASK = 2, 16
# Limits the sketch error to 1/9 of a task's rows. Spark allows at most one million counters.
_COUNTERS_PER_TASK, _MOST_COUNTERS = 32, 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table. Their number is bounded by the task count, not the data size.

    Attributes:
        keys: Schema of the key columns.
        hashes: Key hashes grouped by their number of salt values. A cold key whose hash collides
            with one of these is also salted, which does not affect the result.
    """

    keys: StructType
    hashes: Mapping[int, Sequence[int]]

    def parts(self) -> Column:
        """Return the number of salt values for each row's key."""
        key_hash = xxhash64(
            *[col(key.name).try_cast(key.dataType) for key in self.keys]
        )
        cases = [
            when(key_hash.isin(hashes), num_salts)
            for num_salts, hashes in self.hashes.items()
        ]
        return coalesce(*cases, lit(1))

    def deal(self, rows: DataFrame, hash_column: str) -> DataFrame:
        """Add ``SALT_COLUMN`` by hashing ``hash_column``, so task retries are deterministic."""
        return rows.withColumn(
            SALT_COLUMN, pmod(xxhash64(hash_column), self.parts()).cast("int")
        )

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT_COLUMN`` value of its key."""
        return table.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self.parts() - 1))
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> HotKeys:
    """Detect keys, including null, that would cause skew when shuffled across ``tasks`` tasks.

    ``tasks`` defaults to the number of shuffle partitions. All rows are scanned, but only the
    sketches are shuffled.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_counters = min(_COUNTERS_PER_TASK * tasks, _MOST_COUNTERS)
    sketch_args = lit(min(_HOT_KEYS_PER_TASK * tasks, num_counters)), lit(num_counters)
    sketch = call_function("approx_top_k", xxhash64(*keys), *sketch_args)
    total_rows, top_keys = rows.agg(F.count("*"), sketch).first()
    hashes = defaultdict(list)
    for key_hash, count in top_keys or ():
        if _HOT_KEYS_PER_TASK * tasks * count >= total_rows:
            num_salts = 2 ** math.ceil(
                math.log2(_PARTS_PER_TASK * tasks * count / total_rows)
            )
            hashes[num_salts].append(key_hash)
    return HotKeys(rows.select(*keys).schema, dict(hashes))


def balanced_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    spread_by: str = "src_row",
) -> DataFrame:
    """Join like ``lookup``, but salt hot keys if the table is too large to broadcast.

    Hot key detection eagerly scans the join keys of ``rows`` once. The salt is a hash of the
    ``spread_by`` column, or of all columns if that column is missing.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if (
        rows.isStreaming
        or is_broadcastable(table)
        or not (hot_keys := find_hot_keys(rows, keys)).hashes
    ):
        return lookup(rows, table, keys, how, nulls_match=nulls_match)
    salted = hot_keys.deal(rows, spread_by if spread_by in rows.columns else "*")
    return lookup(
        salted,
        hot_keys.repeat(table),
        [*keys, SALT_COLUMN],
        how,
        nulls_match=nulls_match,
    ).drop(SALT_COLUMN)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast threshold in bytes; negative if broadcasts are disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold."""
    threshold = broadcast_threshold(table.sparkSession)
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
