"""Tile pairs of large blocks for exhaustive comparison in bounded-size groups.

This is the exact fallback for members of a dense cluster that distance bounds cannot resolve. Its
cost is the product of the block sizes, so callers should prune as many pairs as possible first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from motorledger.llm.storage import materialize
from motorledger.operators.skew import balanced_lookup


def split_into_tiles(
    members: DataFrame, blocks: DataFrame, pairs: DataFrame, key: str
) -> DataFrame:
    """Hash-partition blocks into slices and create one ``tile`` per slice pair of each block pair.

    Args:
        members: Rows of ``key`` and ``block``.
        blocks: Materialized rows of ``block`` and its number of ``slices``.
        pairs: Rows of ``block`` and ``other``, in both orders. A block may be paired with itself.
        key: Name of the member id column.

    Returns:
        Rows of ``tile``, ``key`` and ``side``. The side is 1 or 2 for the two slices of a tile, or
        0 when a slice is compared with itself.
    """
    slice_counts = blocks.select("block", "slices")
    members_with_counts = balanced_lookup(
        members.select(key, "block"), slice_counts, "block", "inner", spread_by=key
    )
    slice_id = xxhash64("block", pmod(xxhash64(key), col("slices")))

    slice_pairs = pairs.where("block <= other").join(slice_counts, "block")
    slice_pairs = slice_pairs.join(slice_counts.toDF("other", "others"), "other")
    for index_col, count_col in (("row", "slices"), ("column", "others")):
        slice_pairs = slice_pairs.withColumn(
            index_col, explode(sequence(lit(0), col(count_col) - 1))
        )
    tile_slices = array_distinct(
        array(xxhash64("block", "row"), xxhash64("other", "column"))
    )
    tiles = slice_pairs.where("block < other OR row <= column").select(
        xxhash64(tile_slices).alias("tile"),
        size(tile_slices).alias("sides"),
        posexplode(tile_slices).alias("at", "slice"),
    )
    side = (col("sides") - 1 + col("at")).alias("side")
    return (
        members_with_counts.withColumn("slice", slice_id)
        .join(materialize(tiles), "slice")
        .select("tile", key, side)
    )
