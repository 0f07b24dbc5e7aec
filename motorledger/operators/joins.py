"""The lookup join used by all enrichment steps."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    colocated: bool = False,
    suffix: str = "_lookup",
) -> DataFrame:
    """Join ``table`` to ``rows`` on the given keys, appending its columns.

    No broadcast hint is set. Spark broadcasts the table if it is smaller than
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides, in which case adaptive
    query execution (AQE) splits skewed partitions. AQE only does so when both sides come directly
    from a shuffle, which is not true of a table that was just deduplicated on the key. A null-key
    flag is therefore added to the join keys to force a separate shuffle of the table. To handle skew
    without AQE, use ``motorledger.operators.skew.balanced_lookup``.

    Args:
        rows: The rows to enrich. Their columns come first, in their original order.
        table: The lookup table. Duplicate keys multiply the matching rows.
        on: The join keys, which must have the same names on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        nulls_match: Whether to compare keys with null-safe equality.
        colocated: Whether both sides are bucketed identically on the keys. If so, the null-key flag
            is omitted so that neither side is shuffled.
        suffix: Appended to columns of ``table`` whose names collide with those in ``rows``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table_keys = [f"_table_{key}" for key in keys]
    left_columns = set(rows.columns)
    renames = {name: name + suffix for name in table.columns if name in left_columns}
    table = table.withColumnsRenamed(renames | dict(zip(keys, table_keys)))

    equals = Column.eqNullSafe if nulls_match else operator.eq
    conditions = [
        equals(col(key), col(table_key)) for key, table_key in zip(keys, table_keys)
    ]
    if not colocated:
        conditions.append(_null_key_flag(keys) == _null_key_flag(table_keys))
    return rows.join(table, conditions, how).drop(*table_keys)


def anti_join_existing(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are absent from a much larger table, using null-safe equality.

    A plain anti join would shuffle the entire existing table. Filtering it to the incoming keys
    first requires only a scan, as long as those keys are few enough to broadcast.
    """
    incoming_keys = rows.select(*keys).distinct()
    matched_keys = lookup(
        existing.select(*keys), incoming_keys, keys, "left_semi", nulls_match=True
    ).distinct()
    return lookup(rows, matched_keys, keys, "left_anti", nulls_match=True)


def _null_key_flag(keys: Sequence[str]) -> Column:
    return when(reduce(operator.or_, map(isnull, keys)), 1).otherwise(0)
