"""Skew-safe aggregation and deduplication that avoid moving a large group or table to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import isnotnull, lit, min_by, pmod, struct, xxhash64

from motorledger.llm.storage import materialize
from motorledger.operators.joins import lookup

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-group aggregates to each row, grouping by ``keys`` and treating nulls as equal.

    A plain window would sort each group in a single task. Instead, groups are salted with a hash of
    ``spread_by``, only the per-salt partial aggregates are combined, and the results are joined
    back on the salted key.

    Args:
        rows: The input. It is scanned twice, so it should be materialized.
        keys: The grouping columns.
        spread_by: The column to salt by. It should vary within a large group.
        aggregates: Maps each new column to an aggregate function and its input. The function must
            be valid on its own partial results, like ``min`` or ``sum``.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    partial_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()
    ]
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
    }
    per_salt = salted.groupBy(*keys, "_salt").agg(*partial_aggs).withColumns(final_aggs)
    return lookup(salted, per_salt, [*keys, "_salt"], nulls_match=True).drop("_salt")


def deduplicate_by_id(rows: DataFrame, key: str, by: Column) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the smallest ``by`` for each key.

    Duplicates are detected from the key column alone, and only their rows are aggregated in full.
    """
    rows = rows.where(isnotnull(key))
    duplicate_keys = materialize(
        rows.groupBy(key).count().where("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return rows
    min_row = min_by(struct("*"), by).alias("row")
    deduplicated = (
        lookup(rows, duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(min_row)
        .select("row.*")
    )
    return lookup(rows, duplicate_keys, key, "left_anti").union(deduplicated)
