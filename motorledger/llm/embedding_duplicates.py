"""Group near-duplicate vectors with a forest of random-projection spill trees.

See Dasgupta and Sinha, "Randomized partition trees for nearest neighbor search" (2015). A node is
split at the median of its vectors' projections on a random direction, and the vectors close to the
median spill into both children. Each level of the forest costs one aggregation and one join over
the projections. Full vectors are shuffled only to the leaves, where exact cosines are computed.

A pair is counted only in the first leaf that contains both vectors. Each leaf can therefore return
a count and one edge per vector, so the full list of pairs is never materialized.

If the median falls in a dense cluster of near-duplicates, the node is split on both sides of the
cluster instead. This isolates the cluster level by level, and ``vector_crowds`` then resolves it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from motorledger.llm.arrays import label_connected_components
from motorledger.llm.batches import group_offsets, build_long_batch, map_groups
from motorledger.llm.groups import deduplicate_by_id
from motorledger.llm.storage import materialize
from motorledger.llm.vector_crowds import resolve_dense_clusters, normalize_vectors
from motorledger.operators.components import with_component
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import scratch_scope, scratch_table_path
from motorledger.operators.skew import balanced_lookup

_LINK_COLUMNS = ["vec_id", "links", "other"]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    trees: int = 12,
    leaf_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. A vector is never linked if its label is null, or if
    it is null, empty, zero or has a null or non-finite component. Vectors of different lengths are
    never linked, and identical vectors always are. For duplicate ids, the row with the smallest
    label and vector is kept; rows with a null id are dropped. The input may be empty, and other
    columns are ignored.

    Args:
        embeddings: Rows of ``vec_id``, ``label`` and ``embedding``.
        threshold: Minimum cosine similarity of a link. There are no false positives.
        trees: Number of trees. For uniformly distributed vectors, a split separates a pair at the
            threshold 4.5% of the time. Twelve trees then give 99.8% recall for such pairs among a
            hundred million vectors with the same label.
        leaf_size: Nodes up to this size are not split.
        seed: Random seed for the projection directions.

    Returns:
        ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (smallest id
        in the connected component) and ``kept`` (whether the vector has that id).
    """
    if not 0 < threshold < 1 or trees < 1 or leaf_size < 1:
        raise ValueError(
            "threshold must be between 0 and 1, and trees and leaf_size positive"
        )
    output_path = scratch_table_path(embeddings.sparkSession)
    with scratch_scope():
        rows = _with_digests(embeddings)
        # Collapse exact duplicates so that each distinct vector is indexed only once.
        first_aggs = [first(name).alias(name) for name in ("family", "embedding")]
        dedup_aggs = F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        vectors = materialize(
            rows.dropna(subset="digest").groupBy("digest").agg(*dedup_aggs, *first_aggs)
        )
        links = materialize(
            _find_links(vectors.drop("digest"), threshold, trees, leaf_size, seed)
        )

        edges = links.where("vec_id != other").select(
            col("vec_id").alias("node"), "other"
        )
        link_counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
        linked = lookup(
            vectors.select("digest", "vec_id", "copies"), link_counts, "vec_id"
        )
        linked = materialize(
            with_component(linked, "vec_id", edges, "component").drop("vec_id")
        )
        component = coalesce("component", "vec_id")
        result = balanced_lookup(rows, linked, "digest", spread_by="vec_id").select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component.alias("component_id"),
            (component == col("vec_id")).alias("kept"),
        )
        return materialize(result, output_path)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a ``family`` blocking key and a ``digest`` (null if unlinkable)."""
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    embedding_col = col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    rows = embeddings.select(col("vec_id").cast("long"), "label", embedding_col)
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    can_link = isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)
    digest = array(*(xxhash64(lit(i), "label", "embedding") for i in range(2)))
    return deduplicate_by_id(rows, "vec_id", struct("label", "embedding")).withColumns(
        {
            "family": xxhash64("label", size("embedding")),
            "digest": when(can_link, digest),
        }
    )


def _find_links(
    vectors: DataFrame, threshold: float, trees: int, leaf_size: int, seed: int
) -> DataFrame:
    """Return rows of ``vec_id``, a partial ``links`` count and a connected ``other`` vector."""
    leaves, dense_nodes = _build_forest(vectors, threshold, trees, leaf_size, seed)
    vector_leaves = leaves.groupBy("vec_id").agg(
        sort_array(collect_list("node")).alias("leaves")
    )
    if dense_nodes is None:
        return _compare_tiles(
            _build_leaf_tiles(vector_leaves, vectors, lit(None).cast("long")), threshold
        )
    clusters = resolve_dense_clusters(dense_nodes, vectors, threshold, leaf_size)
    leaf_tiles = _build_leaf_tiles(
        lookup(vector_leaves, clusters.members, "vec_id"), vectors, col("crowd")
    )
    cluster_tiles = clusters.tiles.join(vectors, "vec_id").withColumn(
        "earlier", array()
    )
    tiles = leaf_tiles.union(cluster_tiles.select(*leaf_tiles.columns))
    return _compare_tiles(tiles, threshold).union(clusters.proven)


def _build_forest(
    vectors: DataFrame, threshold: float, trees: int, leaf_size: int, seed: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``node`` and ``vec_id`` rows for the leaves, and for the dense clusters if any exist.

    After a median split, each child has at most two thirds of its parent's vectors. The tree depth
    is derived from that bound, so a node still oversized at the last level holds a dense cluster.
    """
    max_family_size = (
        vectors.groupBy("family").count().agg(F.max("count")).first()[0] or 0
    )
    depth = math.ceil(math.log(max(max_family_size / leaf_size, 1), 1.5))
    # The projections of a pair at the threshold differ by about the distance between the two.
    distance = math.sqrt(2 - 2 * threshold)
    margin = distance / 3

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                directions = np.random.default_rng(seed).normal(
                    size=(dim, trees * (depth + 1))
                )
                projections = (
                    normalize_vectors(dim_batch["embedding"]) @ directions
                ).astype(np.float32)
                offsets = np.arange(0, projections.size + 1, depth + 1, dtype=np.int32)
                row_idx, tree_idx = np.divmod(np.arange(len(dim_batch) * trees), trees)
                ids = dim_batch["vec_id"].take(row_idx)
                roots = dim_batch["family"].to_numpy()[row_idx] ^ tree_idx
                by_level = pa.ListArray.from_arrays(offsets, projections.ravel())
                yield pa.record_batch(
                    {"vec_id": ids, "node": roots, "heights": by_level}
                )

    projection = col("heights")[0]
    is_large = col("size") > leaf_size
    low, median, high = (col("thirds")[i] for i in range(3))
    is_dense = least(median - low, high - median) <= margin
    offset = projection - median
    gap = when(is_dense, 2 * distance).otherwise(0)
    in_cluster = is_dense & (F.abs(offset) <= gap + margin)
    branches = enumerate([offset <= margin - gap, offset >= gap - margin, in_cluster])
    children = array(
        *(
            when(condition, xxhash64("node", lit(branch)))
            for branch, condition in branches
        )
    )

    nodes = vectors.mapInArrow(project, "vec_id long, node long, heights array<float>")
    leaves = []
    for levels_left in range(depth, -1, -1):
        quantiles = percentile_approx(projection, [1 / 3, 1 / 2, 2 / 3], 1000).alias(
            "thirds"
        )
        node_stats = materialize(
            nodes.groupBy("node").agg(count("*").alias("size"), quantiles)
        )
        with_stats = balanced_lookup(
            nodes, node_stats, "node", "inner", spread_by="vec_id"
        )
        leaves.append(with_stats.where(~is_large).select("node", "vec_id"))
        if node_stats.where(is_large).isEmpty():
            return reduce(DataFrame.union, leaves), None
        if levels_left:
            child = explode(array_compact(children)).alias("node")
            next_projections = F.slice("heights", 2, levels_left).alias("heights")
            nodes = materialize(
                with_stats.where(is_large).select("vec_id", child, next_projections)
            )
    return reduce(DataFrame.union, leaves), materialize(
        with_stats.where(is_large).select("node", "vec_id")
    )


def _build_leaf_tiles(
    vector_leaves: DataFrame, vectors: DataFrame, cluster_id: Column
) -> DataFrame:
    """Emit one row per vector and leaf, with its preceding leaves and cluster in ``earlier``."""
    leaf = posexplode("leaves").alias("place", "tile")
    exploded = vector_leaves.join(vectors, "vec_id").select("*", leaf)
    earlier = array_compact(
        array_append(F.slice("leaves", 1, col("place")), cluster_id)
    )
    exploded = exploded.withColumns({"side": lit(0), "earlier": earlier})
    return exploded.select("tile", "side", "vec_id", "copies", "embedding", "earlier")


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    def compare_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bounds = pairwise(group_offsets(batch, ["tile"]).tolist())
        return build_long_batch(
            _LINK_COLUMNS,
            (_compare(batch[start:end], threshold) for start, end in bounds),
        )

    return map_groups(
        tiles,
        ["tile"],
        compare_batch,
        ", ".join(f"{name} long" for name in _LINK_COLUMNS),
    )


def _compare(tile: pa.RecordBatch, threshold: float) -> tuple[np.ndarray, ...]:
    """Return the ids, link counts and component representatives of a tile's linked vectors.

    Pairs that share an earlier leaf or a cluster are skipped, as they are counted there. If the
    tile has two slices, only pairs across the slices are compared.
    """
    unit_vectors = normalize_vectors(tile["embedding"])
    sides = tile["side"].to_numpy()
    left_rows = np.flatnonzero(sides != 2)
    right_rows = np.flatnonzero(sides != 1)
    left_idx, right_idx = np.nonzero(
        unit_vectors[left_rows] @ unit_vectors[right_rows].T >= threshold
    )
    edges = np.stack([left_rows[left_idx], right_rows[right_idx]])
    matched_rows, edges = np.unique(edges[:, edges[0] != edges[1]], return_inverse=True)
    if not len(matched_rows):
        return matched_rows, matched_rows, matched_rows
    edges = edges.reshape(2, -1)
    adjacency = np.zeros((len(matched_rows), len(matched_rows)), bool)
    adjacency[edges, edges[::-1]] = True

    tile = tile.take(matched_rows)
    earlier_ids, earlier_idx = np.unique(
        tile["earlier"].flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(tile), len(earlier_ids)), np.float32)
    membership[tile["earlier"].value_parent_indices().to_numpy(), earlier_idx] = 1
    adjacency &= membership @ membership.T == 0

    vec_ids = tile["vec_id"].to_numpy()
    links = adjacency @ tile["copies"].to_numpy()
    return (
        vec_ids[links > 0],
        links[links > 0],
        vec_ids[label_connected_components(adjacency)][links > 0],
    )
