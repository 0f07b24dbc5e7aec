"""Compute subtree sums over a trie using depth bands.

Exploding each value to all its ancestors multiplies the row count by the depth, while aggregating
level by level costs one shuffle per level. Instead, depths are bucketed into fixed-height bands,
and each value is propagated only to ancestors within its band. The *band roots*, the top nodes of
each band, form a tree that is shallower by a factor of the band height. Their totals are computed
recursively, and each is then added to the band above as a single value. The row count therefore
grows by at most a factor of the band height, and the number of passes is logarithmic in the depth.

A node is keyed by its ``depth`` and ``conv_id``, the smallest id among its conversations. Each row
of ``node_memberships`` maps a conversation (``conv_id``) at a given ``depth`` to the node it passes
through, identified by that node's smallest conversation id (``owner``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    inline,
    sort_array,
    struct,
)

from motorledger.llm.storage import materialize

NODE_KEYS = ["conv_id", "depth"]


def depth_band(band_height: int) -> Column:
    """Return the zero-based band index of a row's ``depth``."""
    return expr(f"depth div {band_height}")


def compute_subtree_totals(
    node_values: DataFrame,
    node_memberships: DataFrame,
    max_depth: int,
    band_height: int,
) -> DataFrame:
    """Sum each non-key column of ``node_values`` over every node and its descendants.

    Args:
        node_values: At most one row per node. Nodes with no values in their subtree are omitted
            from the result.
        node_memberships: One row per conversation for each depth it reaches, starting at 0.
        max_depth: Maximum depth of the trie.
        band_height: Number of levels per band, at least 2.
    """
    value_cols = [name for name in node_values.columns if name not in NODE_KEYS]
    sums = [F.sum(c).alias(c) for c in value_cols]
    band = depth_band(band_height)
    depth_in_band = col("depth") % band_height
    path_nodes = sort_array(
        collect_list(struct("depth", col("owner").alias("conv_id")))
    )
    paths = node_memberships.groupBy("conv_id", band.alias("band")).agg(
        path_nodes.alias("path")
    )

    def with_path(df: DataFrame) -> DataFrame:
        return df.withColumn("band", band).join(paths, ["conv_id", "band"])

    if max_depth >= band_height:
        root_keys = get("path", 0)["conv_id"].alias("conv_id"), col("band").alias(
            "depth"
        )
        band_totals = materialize(
            with_path(node_values).where("band > 0").groupBy(*root_keys).agg(*sums)
        )
        root_memberships = node_memberships.where(depth_in_band == 0).withColumn(
            "depth", band
        )
        root_totals = compute_subtree_totals(
            band_totals, root_memberships, max_depth // band_height, band_height
        )
        # Assign each band root's total to its parent, one level up the same conversation's path.
        parent_values = root_totals.where("depth > 0").withColumn(
            "depth", col("depth") * band_height - 1
        )
        node_values = node_values.unionByName(materialize(parent_values))
    ancestors = inline(F.slice("path", 1, (depth_in_band + 1).cast("int")))
    return (
        with_path(node_values)
        .select(ancestors, *value_cols)
        .groupBy(*NODE_KEYS)
        .agg(*sums)
    )
