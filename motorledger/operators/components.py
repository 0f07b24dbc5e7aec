"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each step
every node merges into its neighbour with the smallest hash. The graph shrinks by a constant factor
in expectation, so long chains take a logarithmic number of steps and the total work is linear.
Before each step, every task also contracts the components within its own partition, which avoids
many small steps at the end. Edges to the same node share a partition unless there are too many,
so a star of duplicates around its first member merges in a single step. The centre of a large star
is a hot key in the relabelling joins, where it is split across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, stack, when, xxhash64

from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup

# With Spark's default of 10,000 rows per Arrow batch, a task holds two million edges at a time.
_BATCHES_PER_CHUNK = 200


def shared_token_edges(node_tokens: DataFrame) -> DataFrame:
    """Build edges between nodes that share a token, given rows of ``node`` and ``token``.

    Each node is linked only to its token's minimum node. This gives the same components as linking
    all pairs, with at most one edge per row however frequent a token is. Null tokens are ignored.
    """
    hubs = node_tokens.groupBy("token").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    shared_tokens = hubs.where(col("other") != col("last"))
    edges = balanced_lookup(
        node_tokens, shared_tokens, "token", "inner", spread_by="node"
    )
    return edges.where(col("node") != col("other")).select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``: the minimum reachable node ID.

    Args:
        edges: Undirected edges between the non-null long columns ``node`` and ``other``.
    """
    mappings = []
    for step in count():
        edges = materialize(
            _contract_local_components(edges.hint("rebalance", "other"), step)
        )
        if mappings and edges.isEmpty():
            break
        mapping = materialize(_merge_targets(edges, step))
        mappings.append(mapping)
        # Only star centres can be hot keys: each task emits any other node once.
        centres = mapping.toDF("other", "other_target")
        relabelled = lookup(
            balanced_lookup(edges, centres, "other", spread_by="node"), mapping, "node"
        )
        relabelled = relabelled.select(
            col("target").alias("node"), col("other_target").alias("other")
        )
        edges = relabelled.where(col("node") != col("other"))

    # Compose the mappings in reverse, so each join processes only that step's nodes, not all nodes.
    roots = mappings.pop()
    for depth, mapping in enumerate(reversed(mappings), start=1):
        resolved = balanced_lookup(
            mapping, roots.toDF("target", "root"), "target", spread_by="node"
        )
        roots = resolved.select("node", coalesce("root", "target").alias("target"))
        if depth % 8 == 0 or depth == len(mappings):
            roots = materialize(roots)
    component_ids = roots.groupBy("target").agg(F.min("node").alias("component"))
    return balanced_lookup(roots, component_ids, "target", spread_by="node").select(
        "node", "component"
    )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component ID of ``node_col`` as ``output_col``; isolated nodes use their own ID."""
    components = connected_components(edges).toDF(node_col, output_col)
    return lookup(df, components, node_col).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _hash_rank(node_col: str, step: int) -> Column:
    return xxhash64(node_col, lit(step))


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to its ``target``: the lowest-ranked of itself and its neighbours this step."""
    both_directions = stack(lit(2), "node", "other", "other", "node").alias(
        "node", "other"
    )
    node_rank = _hash_rank("node", step)
    neighbour_rank = _hash_rank("other", step)
    min_neighbours = (
        edges.select(both_directions)
        .groupBy("node")
        .agg(min_by("other", neighbour_rank).alias("other"))
    )
    target = when(node_rank < neighbour_rank, col("node")).otherwise(col("other"))
    return min_neighbours.select("node", target.alias("target"))


def _contract_local_components(edges: DataFrame, step: int) -> DataFrame:
    """Replace each partition-local component with a star centred on its lowest-ranked node."""

    def find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
        """Return the minimum reachable index for each node, given a 2 x N array of edges."""
        root = np.arange(num_nodes)
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        return root

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            endpoint_ids = np.concatenate(columns[:2])
            ranks = np.concatenate(columns[2:])
            # Reindex the nodes from 0 in rank order.
            ids, first_positions, indices = np.unique(
                endpoint_ids, return_index=True, return_inverse=True
            )
            rank_order = np.argsort(ranks[first_positions])
            ids = ids[rank_order]
            indices = np.argsort(rank_order)[indices]
            centres = ids[find_roots(indices.reshape(2, -1), len(ids))]
            yield pa.record_batch({"node": ids, "other": centres}).filter(
                ids != centres
            )

    ranked = edges.select(
        "node", "other", _hash_rank("node", step), _hash_rank("other", step)
    )
    return ranked.mapInArrow(contract_partition, "node long, other long")
