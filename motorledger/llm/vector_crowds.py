"""Count similarity edges in dense clusters of near-duplicate vectors with few pairwise comparisons.

No projection can split such a cluster (the ``crowd`` column), so it ends up as an oversized node in
every tree. Those nodes are merged so that each cluster is processed once. Its members are assigned
to a few centroids and then bucketed into rings by their angle to the centroid. For two such
*blocks*, the triangle inequality usually proves that either all or none of their pairs are edges.
Only the remaining block pairs are compared.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from motorledger.llm.storage import materialize, stored_briefly
from motorledger.llm.tiles import split_into_tiles
from motorledger.operators.components import connected_components
from motorledger.operators.skew import balanced_lookup

# Upper bounds of the rings, as multiples of the maximum edge angle. A final ring holds the rest.
_RING_BOUNDS = np.array([1 / 4, 3 / 8, 0.499, 5 / 8, 3 / 4, 1, 3 / 2, 2])
# Minimum number of vectors in a slice per centroid, which bounds the number of blocks.
_MIN_CENTRE_MEMBERS = 4
# Tolerance well above the floating-point error of a computed angle.
_EPSILON = 1e-6
_CENTRES_SCHEMA = "crowd long, slices long, centre long, embedding array<double>"
_ASSIGNMENTS_SCHEMA = (
    "vec_id long, copies long, crowd long, centre long, ring long, angle double"
)


class DenseClusters(NamedTuple):
    """The guaranteed edges and remaining candidate pairs within dense clusters.

    Attributes:
        members: The cluster id (``crowd``) of each ``vec_id`` that belongs to a cluster.
        proven: Rows of ``vec_id``, a count of guaranteed edges (``links``) and a neighbor
            (``other``).
        tiles: Rows of ``tile``, ``side`` and ``vec_id`` for the pairs that must be compared.
    """

    members: DataFrame
    proven: DataFrame
    tiles: DataFrame


def resolve_dense_clusters(
    dense_nodes: DataFrame, vectors: DataFrame, threshold: float, leaf_size: int
) -> DenseClusters:
    """Merge oversized nodes that share a vector, and account for each pair in them exactly once.

    Args:
        dense_nodes: Materialized rows of ``node`` and ``vec_id``.
        vectors: Rows of ``vec_id``, ``embedding`` and its number of ``copies``.
        threshold: Minimum cosine similarity for an edge.
        leaf_size: Target number of vectors per slice.
    """
    min_nodes = materialize(
        dense_nodes.groupBy("vec_id").agg(F.min("node").alias("other"))
    )
    overlaps = dense_nodes.join(min_nodes, "vec_id").select("node", "other").distinct()
    components = materialize(connected_components(overlaps).toDF("other", "crowd"))
    members = balanced_lookup(min_nodes, components, "other", spread_by="vec_id")
    members = materialize(
        members.select("vec_id", coalesce("crowd", "other").alias("crowd"))
    )

    max_angle = math.acos(threshold)
    assignments, centroids = _assign_member_blocks(
        members, vectors, max_angle, leaf_size
    )
    block_stats = assignments.groupBy("crowd", "centre", "block").agg(
        F.min("angle").alias("inner"),
        F.max("angle").alias("outer"),
        F.sum("copies").alias("copies"),
        F.min("vec_id").alias("vec_id"),
        ceil(count("*") / leaf_size).alias("slices"),
    )
    blocks = materialize(block_stats)
    cogrouped = blocks.groupBy("crowd").cogroup(centroids.groupBy("crowd"))
    schema = "block long, other long, is_proven boolean"
    pairs = materialize(
        cogrouped.applyInArrow(
            lambda a, b: _candidate_block_pairs(a, b, max_angle), schema
        )
    )
    tiles = split_into_tiles(
        assignments, blocks, pairs.where("NOT is_proven"), "vec_id"
    )
    return DenseClusters(
        members, _guaranteed_edges(assignments, blocks, pairs.where("is_proven")), tiles
    )


def normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension and return them as a float64 matrix."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Rescale first to avoid overflow or underflow when squaring extreme components.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_member_blocks(
    members: DataFrame, vectors: DataFrame, max_angle: float, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Compute each cluster's centroids from one sample slice and assign every member a ``block``.

    The choice of centroids affects only how many comparisons are skipped, never the resulting edges.
    """
    aggregates = ceil(count("*") / leaf_size).alias("slices"), F.min("vec_id").alias(
        "least"
    )
    cluster_stats = materialize(members.groupBy("crowd").agg(*aggregates))
    members_with_stats = balanced_lookup(
        members, cluster_stats, "crowd", "inner", spread_by="vec_id"
    )
    member_slice, sample_slice = (
        pmod(xxhash64(name), col("slices")) for name in ("vec_id", "least")
    )
    with stored_briefly(
        members_with_stats.withColumn("slice", member_slice).join(vectors, "vec_id")
    ) as member_vectors:
        sample = member_vectors.where(col("slice") == sample_slice).groupBy("crowd")
        centroids = materialize(
            sample.applyInArrow(
                lambda rows: _find_centroids(rows, max_angle), _CENTRES_SCHEMA
            )
        )
        replicated_centroids = centroids.withColumn(
            "slice", explode(sequence(lit(0), col("slices") - 1))
        )
        cogrouped = member_vectors.groupBy("crowd", "slice").cogroup(
            replicated_centroids.groupBy("crowd", "slice")
        )
        assignments = cogrouped.applyInArrow(
            lambda a, b: _assign_nearest_centroids(a, b, max_angle), _ASSIGNMENTS_SCHEMA
        )
        return (
            materialize(
                assignments.withColumn("block", xxhash64("crowd", "centre", "ring"))
            ),
            centroids,
        )


def _find_centroids(sample: pa.Table, max_angle: float) -> pa.Table:
    """Pick centroids greedily, each the mean of the highest-degree remaining vector's neighbors."""
    unit_vectors = normalize_vectors(sample.sort_by("vec_id")["embedding"])
    centroids = []
    adjacency = _pairwise_angles(unit_vectors, unit_vectors) <= max_angle + _EPSILON
    while not centroids or adjacency.sum(axis=1).max() >= _MIN_CENTRE_MEMBERS:
        neighbors = adjacency[adjacency.sum(axis=1).argmax()].copy()
        centroids.append(unit_vectors[neighbors].mean(axis=0))
        adjacency[neighbors] = adjacency[:, neighbors] = False
    cluster_cols = sample.select(["crowd", "slices"]).take([0] * len(centroids))
    with_centroid_ids = cluster_cols.append_column(
        "centre", pa.array(np.arange(len(centroids)))
    )
    return with_centroid_ids.append_column("embedding", pa.array(centroids))


def _assign_nearest_centroids(
    members: pa.Table, centroids: pa.Table, max_angle: float
) -> pa.Table:
    angles = _pairwise_angles(
        normalize_vectors(members["embedding"]), _sorted_centroid_vectors(centroids)
    )
    nearest_angle = angles.min(axis=1)
    assignment_cols = {
        "centre": angles.argmin(axis=1),
        "ring": np.searchsorted(_RING_BOUNDS * max_angle, nearest_angle),
    }
    passthrough_cols = {name: members[name] for name in ("vec_id", "copies", "crowd")}
    return pa.table(passthrough_cols | assignment_cols | {"angle": nearest_angle})


def _candidate_block_pairs(
    blocks: pa.Table, centroids: pa.Table, max_angle: float
) -> pa.Table:
    """Return the block pairs that may contain an edge, in both orders.

    ``is_proven`` is true when every member pair of the two blocks is guaranteed to be an edge.
    """
    block_ids, inner, outer = (
        blocks[name].to_numpy() for name in ("block", "inner", "outer")
    )
    block_centroids = _sorted_centroid_vectors(centroids)[blocks["centre"].to_numpy()]
    centroid_angles = _pairwise_angles(block_centroids, block_centroids)
    radius_sums = outer[:, None] + outer
    # This lower bound holds across centroids because each vector is assigned to its nearest one.
    ring_gaps = inner[:, None] - outer
    row, column = np.nonzero(
        np.max([centroid_angles - radius_sums, ring_gaps, ring_gaps.T], axis=0)
        <= max_angle + _EPSILON
    )
    is_proven = (centroid_angles + radius_sums)[row, column] <= max_angle - _EPSILON
    return pa.table(
        {"block": block_ids[row], "other": block_ids[column], "is_proven": is_proven}
    )


def _guaranteed_edges(
    assignments: DataFrame, blocks: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Count each member's edges from proven block pairs, and emit enough edges for connectivity.

    A member is adjacent to every member of the blocks paired with its own. The minimum ``vec_id``
    of each block serves as its representative in the emitted edges.
    """
    neighbor_blocks = blocks.select("block", "copies", "vec_id").toDF(
        "other", "links", "partner"
    )
    block_edges = pairs.join(neighbor_blocks, "other")
    block_totals = block_edges.groupBy("block").agg(
        F.sum("links").alias("links"),
        F.min("partner").alias("other"),
        bool_or(col("block") == col("other")).alias("counts_itself"),
    )
    edge_count = col("links") - when(col("counts_itself"), col("copies")).otherwise(0)
    member_totals = balanced_lookup(
        assignments, materialize(block_totals), "block", "inner", spread_by="vec_id"
    )
    representative_edges = block_edges.join(blocks.select("block", "vec_id"), "block")
    representative_edges = representative_edges.select("vec_id", lit(0), "partner")
    return member_totals.select("vec_id", edge_count.alias("links"), "other").union(
        representative_edges
    )


def _sorted_centroid_vectors(centroids: pa.Table) -> np.ndarray:
    return normalize_vectors(centroids.sort_by("centre")["embedding"])


def _pairwise_angles(
    left_unit_vectors: np.ndarray, right_unit_vectors: np.ndarray
) -> np.ndarray:
    return np.arccos(np.clip(left_unit_vectors @ right_unit_vectors.T, -1, 1))
