"""Resolve similarity-join nodes that MinHash tokens cannot split, without missing any link.

Such a dense *cluster* mostly holds near-duplicates of a few texts, or pages that share a template.
Every cluster goes through the same steps, regardless of size:

1. Its members are split into slices and compared with the most central member, the *pivot*. Each
   member has a *group*, identified by a document that it is known to be connected to. A member is
   *unlinked* unless its group is the pivot.
2. One slice of the unlinked members, the *probes*, is compared with every slice of the cluster.
   This resolves the probes and groups the other large sets of near-duplicates around their probes.
3. The rest is partitioned by the rarest shingles of the unlinked members (prefix filtering), after
   Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008). Two
   sets share nothing rarer than their rarest common shingle, so its rank bounds their intersection,
   and groups are compared only on shingles whose bound still allows a link. Unlike splitting by
   MinHash token, this has no false negatives.
4. Small branches are compared exhaustively. Large ones become clusters again.

The last three steps repeat as long as they halve the number of remaining pairs. The remaining
cross-group pairs are then compared in tiles.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from motorledger.llm.batches import map_texts
from motorledger.llm.shingles import hashed_shingle_sets
from motorledger.llm.storage import materialize, stored_briefly
from motorledger.llm.tiles import split_into_tiles
from motorledger.operators.skew import balanced_lookup

MEMBER_COLUMNS = ["pivot", "doc_id", "weight", "group"]
UNLINKED_CONDITION = "`group` != pivot"


def merge_dense_nodes(dense_nodes: DataFrame) -> DataFrame:
    """Merge dense nodes that share a ``pivot``, the member that appears in the most dense nodes.

    Every tree has such a node, and the text that lands in it most often is the most central one.
    """
    node_count = count("*").over(Window.partitionBy("doc_id"))
    pivot = min_by("doc_id", struct(-col("staying"), "doc_id")).alias("pivot")
    pivots = materialize(
        dense_nodes.withColumn("staying", node_count).groupBy("node").agg(pivot)
    )
    members = _skew_join(dense_nodes, pivots, "node").select(
        "pivot", "doc_id", "weight"
    )
    return materialize(members.distinct())


def build_pivot_cells(clusters: DataFrame, leaf_size: int) -> DataFrame:
    """Split each cluster into cells that all contain its pivot, linking most of it in linear time."""
    slice_counts = clusters.groupBy("pivot").agg(
        ceil(F.sum("weight") / leaf_size).alias("slices")
    )
    cells = _assign_slices(
        _skew_join(clusters, slice_counts, "pivot"), col("doc_id") == col("pivot")
    )
    return cells.select("cell", "doc_id", "pivot")


def assign_groups(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``group`` to the pivot for members linked to it, and to their own id for the rest."""
    pivot_links = links.toDF("doc_id", "pivot")
    linked, unlinked = (
        clusters.join(pivot_links, pivot_links.columns, how)
        for how in ("left_semi", "left_anti")
    )
    grouped = linked.withColumn("group", col("pivot"))
    return materialize(grouped.union(unlinked.withColumn("group", col("doc_id"))))


def find_unresolved_clusters(
    members: DataFrame, leaf_size: int
) -> tuple[DataFrame, int]:
    """Find the clusters that still have unlinked members.

    Returns:
        Their ``slices`` and ``loose_slices`` (unlinked slice) counts, and the total number of slice
        pairs left to compare.
    """
    slice_counts = members.groupBy("pivot").agg(
        ceil(F.sum("weight") / leaf_size).alias("slices"),
        ceil(F.sum(when(expr(UNLINKED_CONDITION), col("weight"))) / leaf_size).alias(
            "loose_slices"
        ),
    )
    slice_counts = materialize(slice_counts.dropna())
    return (
        slice_counts,
        slice_counts.agg(F.sum(col("slices") * col("loose_slices"))).first()[0] or 0,
    )


def build_probe_cells(members: DataFrame, slice_counts: DataFrame) -> DataFrame:
    """Split each unresolved cluster into cells, replicating its probes (``scout``) to every cell."""
    is_sampled = pmod(xxhash64("loose_slices", "doc_id"), col("loose_slices")) == 0
    flagged = _skew_join(members, slice_counts, "pivot").withColumn(
        "scout", expr(UNLINKED_CONDITION) & is_sampled
    )
    return _assign_slices(flagged, col("scout")).select(
        "cell", *MEMBER_COLUMNS, "scout"
    )


def branch_by_rare_shingles(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    leaf_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign unlinked members to a node for each shingle that could be a new link's rarest one.

    Linked members are added to the nodes whose shingle they contain. Their shingles are reduced
    map-side, so a large group of near-duplicates costs a scan but almost no shuffle. A large node
    with linked members stays in its cluster; any other moves to the cluster of its minimum group.

    Returns:
        The ``node`` and ``doc_id`` of the small nodes, and the members of the clusters. For every
        cross-group link, both endpoints appear together in one of these nodes or clusters.
    """

    def hash_shingles(text_batch: pa.Array) -> pa.Array:
        hashes = [
            shingles.view("i8")
            for shingles in hashed_shingle_sets(text_batch, shingle_words)
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    shingles = map_texts(col("text"), hash_shingles, "array<long>").alias("shingles")
    hashed = members.join(texts, "doc_id").select(
        *MEMBER_COLUMNS,
        expr(UNLINKED_CONDITION).alias("loose"),
        xxhash64("text").alias("version"),
        shingles,
    )
    with stored_briefly(hashed) as shingle_sets:
        with_sizes = shingle_sets.withColumn("size", size("shingles").cast("long"))
        postings = with_sizes.withColumn("shingle", explode("shingles")).drop(
            "shingles"
        )
        postings = postings.withColumn("node", xxhash64("pivot", "shingle")).drop(
            "shingle"
        )
        candidates = _find_candidate_shingles(postings, threshold)
        linked_weight = F.max("firm_weight")
        nodes = candidates.groupBy("node").agg(
            (linked_weight + F.sum("weight") <= leaf_size).alias("is_leaf"),
            ((linked_weight > 0) | (F.min("group") != F.max("group"))).alias(
                "is_mixed"
            ),
            when(linked_weight > 0, F.min("pivot"))
            .otherwise(F.min("group"))
            .alias("crowd"),
        )
        linked = postings.where("NOT loose").select("node", *MEMBER_COLUMNS)
        node_members = candidates.select(*linked.columns).union(linked)
        assigned = _skew_join(
            node_members, materialize(nodes.where("is_mixed")), "node"
        ).withColumns(
            {"node": when(col("is_leaf"), col("node")), "pivot": col("crowd")}
        )
        assigned = materialize(assigned.select("node", *MEMBER_COLUMNS).distinct())
    leaves = assigned.dropna(subset="node").select("node", "doc_id")
    return leaves, assigned.where(isnull("node")).select(*MEMBER_COLUMNS)


def build_cross_group_cells(members: DataFrame, leaf_size: int) -> DataFrame:
    """Build cells covering every pair of groups in a cluster. Large groups are not self-joined."""
    is_large = F.sum("weight") > leaf_size
    block = xxhash64("pivot", when(is_large, col("group"))).alias("block")
    size_aggs = F.sum("weight").alias("size"), (~is_large).alias("is_pool")
    groups = materialize(members.groupBy("pivot", "group").agg(block, *size_aggs))
    slice_count = ceil(F.sum("size") / leaf_size).alias("slices")
    blocks = materialize(groups.groupBy("pivot", "block", "is_pool").agg(slice_count))
    pairs = blocks.join(blocks.select("pivot", col("block").alias("other")), "pivot")
    pairs = pairs.where("is_pool OR block != other").select("block", "other")
    tiles = split_into_tiles(
        _skew_join(members, groups, "pivot", "group"), blocks, pairs, "doc_id"
    )
    return tiles.select("tile", "doc_id", lit(None).cast("long")).toDF(
        "cell", "doc_id", "pivot"
    )


def _assign_slices(members: DataFrame, is_replicated: Column) -> DataFrame:
    """Assign each member the ``cell`` of one of its cluster's ``slices``, or all if replicated."""
    all_slices = when(is_replicated, sequence(lit(0), col("slices") - 1))
    slice_ids = all_slices.otherwise(array(pmod(xxhash64("doc_id"), col("slices"))))
    sliced = members.withColumn("slice", explode(slice_ids))
    return sliced.withColumn("cell", xxhash64("pivot", "slice"))


def _find_candidate_shingles(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the shingles of unlinked members that pass the prefix filter.

    A shingle passes if it and all shingles at least as frequent are enough for a new link. Only
    shingles shared by multiple groups count. ``firm_weight`` is the total weight of the linked
    members that contain the shingle.
    """
    shingle_stats = postings.groupBy("node").agg(
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.sum(when(col("loose"), 0).otherwise(col("weight"))).alias("firm_weight"),
        (F.min("group") != F.max("group")).alias("is_shared"),
    )
    with stored_briefly(shingle_stats.where("is_shared")) as shared_shingles:
        doc_window = Window.partitionBy("pivot", "doc_id", "version").orderBy(
            desc("holders"), "node"
        )
        ranked = _skew_join(postings.where("loose"), shared_shingles, "node")
        ranked = ranked.withColumn(
            "most_shared", dense_rank().over(doc_window).cast("long")
        )
        # At Jaccard threshold a / b, two sets link if (a + b) * overlap >= a * (sum of their sizes).
        a, b = threshold.as_integer_ratio()
        size_sum = col("size") + greatest("least_size", "most_shared")
        candidates = ranked.where((a + b) * col("most_shared") >= a * size_sum)
        return materialize(candidates.select("node", *MEMBER_COLUMNS, "firm_weight"))


def _skew_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    return balanced_lookup(df, lookup_df, keys, "inner", spread_by="doc_id")
