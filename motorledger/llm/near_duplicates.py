"""Cluster near-duplicate texts with a Chosen Path set similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). Each tree
node selects one MinHash token and splits its documents by that token's value, so two sets land in
the same child with probability equal to their similarity. Small nodes are compared pairwise, and
enough independent trees are built to reach the target recall. Dense nodes, which are still too
large at the maximum depth, are handled by the ``crowds`` module.

Sketches are only used to generate candidates. Candidates are grouped into *cells* of bounded size,
where links are verified against the full shingle sets. A cell emits one link per document rather
than every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    floor,
    get,
    lit,
    pmod,
    xxhash64,
)

from motorledger.llm.arrays import label_connected_components, splitmix64
from motorledger.llm.batches import group_offsets, map_groups, rebatch_by_text_size
from motorledger.llm.crowds import (
    UNLINKED_CONDITION,
    MEMBER_COLUMNS,
    branch_by_rare_shingles,
    merge_dense_nodes,
    find_unresolved_clusters,
    build_pivot_cells,
    build_probe_cells,
    build_cross_group_cells,
    assign_groups,
)
from motorledger.llm.shingles import (
    SKETCH_SCHEMA,
    NUM_MINHASHES,
    count_matching_minhashes,
    exact_shingle_sets,
    pairwise_jaccard_matches,
    sketch_texts,
)
from motorledger.llm.storage import materialize, stored_briefly
from motorledger.llm.texts import strings_to_buffer
from motorledger.operators.components import with_component
from motorledger.operators.joins import lookup

# All nodes are split down to _FIRST_DEPTH; oversized nodes are split further, down to _LAST_DEPTH.
_FIRST_DEPTH, _LAST_DEPTH = 4, 6
# A document adds 1 to its node's size, plus 1 for every _SHINGLES_PER_WEIGHT shingles.
_SHINGLES_PER_WEIGHT = 2048
_LINKS_SCHEMA = "node long, other long"
_REGROUPED_SCHEMA = "pivot long, doc_id long, weight long, scout boolean, group long"


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    leaf_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link texts whose shingle sets meet a Jaccard threshold, and label the connected components.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms
    a single shingle. A null or blank text has an empty set and is never linked. Rows with a
    duplicate id are merged into one, keeping the maximum set size and the minimum component id.
    Rows with a null id are dropped. Long texts are processed in full, in linear time, and use more
    of a cell's capacity. The input may be empty; other columns are ignored.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        shingle_words: The number of words per shingle.
        threshold: The minimum Jaccard similarity of a link. Pairs below it are never linked.
        recall: The probability of finding a link exactly at the threshold. More similar pairs are
            far more likely to be found, and identical sets always are.
        leaf_size: Nodes up to this size are compared pairwise.
        seed: The seed for the hash functions.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and
        ``kept`` (whether the document has that id).
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "shingle_words must be positive, and threshold and recall from 0 to 1"
        )
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = texts.dropna(subset="doc_id")
    num_trees, min_matches = choose_search_params(threshold, recall)
    threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sketch_texts(chunk, shingle_words, seed)
            for chunk in rebatch_by_text_size(batches)
        )

    with (
        stored_briefly(texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)) as sketches,
        stored_briefly(_deduplicate_sets(sketches)) as sets,
    ):
        finder = _LinkFinder(
            sets, shingle_words, threshold_fraction, min_matches, leaf_size
        )
        links = finder.links(*_build_trees(sets, num_trees, leaf_size), texts)
        components = with_component(
            sets.select("digest", "doc_id"), "doc_id", links, "group"
        )
        return materialize(
            _assign_document_components(sketches, components.drop("doc_id"))
        )


def choose_search_params(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of trees and the minimum matching MinHashes for a candidate pair.

    All trees share the same tokens, so the false negative rate is summed over the number of tokens
    that match. The minimum-match filter may use up to a quarter of the allowed rate.
    """
    match_counts = np.arange(NUM_MINHASHES + 1)
    binomial_coeffs = np.array(
        [float(math.comb(NUM_MINHASHES, k)) for k in match_counts]
    )
    pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (NUM_MINHASHES - match_counts)
    )
    min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 4))
    miss_prob = np.where(
        match_counts < min_matches, 1, 1 - (match_counts / NUM_MINHASHES) ** _LAST_DEPTH
    )
    return (
        next(
            num_trees
            for num_trees in count(1)
            if pmf @ miss_prob**num_trees <= 1 - recall
        ),
        min_matches,
    )


@dataclass(frozen=True)
class _LinkFinder:
    """Finds near-duplicate links between documents that share a tree node."""

    sets: DataFrame
    shingle_words: int
    threshold: Fraction
    least_agreement: int
    leaf_size: int

    def links(
        self, leaves: DataFrame, dense_nodes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return enough links to connect the near-duplicates in the leaves and dense nodes."""
        clusters = merge_dense_nodes(dense_nodes)
        cells = _build_leaf_cells(leaves, self.least_agreement).union(
            build_pivot_cells(clusters, self.leaf_size)
        )
        # Cells grow with the corpus, so never broadcast; a shuffle hash join avoids sorting text.
        with stored_briefly(cells.hint("shuffle_hash").join(texts, "doc_id")) as filled:
            links = self._compare(filled, _find_cell_links, _LINKS_SCHEMA)
            if clusters.isEmpty():
                return links
            member_texts = (
                filled.dropna(subset="pivot").select(*texts.columns).distinct()
            )
            with stored_briefly(member_texts) as cluster_texts:
                return reduce(
                    DataFrame.union, self._settle(clusters, links, cluster_texts), links
                )

    def _settle(
        self, clusters: DataFrame, links: DataFrame, texts: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield additional links for cluster members not yet connected to their pivot."""
        members = assign_groups(clusters, links)
        branch_leaves = []
        prev_num_pairs = math.inf
        while True:
            counts, num_pairs = find_unresolved_clusters(members, self.leaf_size)
            if not 0 < 2 * num_pairs <= prev_num_pairs:
                break
            cells = build_probe_cells(members, counts)
            prev_num_pairs = num_pairs
            regrouped = self._compare(
                cells.join(texts, "doc_id"), _reassign_groups, _REGROUPED_SCHEMA
            )
            yield regrouped.select("doc_id", "group").where("doc_id != group")
            members = regrouped.where("NOT scout").select(*MEMBER_COLUMNS)
            if members.where(UNLINKED_CONDITION).isEmpty():
                num_pairs = 0
                break
            settings = self.shingle_words, self.threshold, self.leaf_size
            leaves, members = branch_by_rare_shingles(members, texts, *settings)
            branch_leaves.append(
                leaves.join(self.sets.select("doc_id", "sketch"), "doc_id")
            )
        if branch_leaves:
            cells = _build_leaf_cells(
                reduce(DataFrame.union, branch_leaves), self.least_agreement
            )
            cells = (
                cells.union(build_cross_group_cells(members, self.leaf_size))
                if num_pairs
                else cells
            )
            yield self._compare(
                cells.join(texts, "doc_id"), _find_cell_links, _LINKS_SCHEMA
            )

    def _compare(
        self, filled: DataFrame, compare_fn: Callable, schema: str
    ) -> DataFrame:
        compare = partial(
            compare_fn, shingle_words=self.shingle_words, threshold=self.threshold
        )
        return materialize(map_groups(filled, ["cell"], compare, schema))


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty shingle sets by digest, keeping the minimum ``doc_id``."""
    weight = 1 + floor(first("n_shingles") / _SHINGLES_PER_WEIGHT)
    shared_cols = [first(name).alias(name) for name in ("tokens", "sketch")]
    by_digest = sketches.where(col("n_shingles") > 0).groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"), weight.alias("weight"), *shared_cols
    )


def _assign_document_components(
    sketches: DataFrame, components: DataFrame
) -> DataFrame:
    joined = lookup(
        sketches.select("doc_id", "n_shingles", "digest"), components, "digest"
    )
    documents = joined.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.min(coalesce("group", "doc_id")).alias("component_id"),
    )
    return documents.withColumn("kept", col("doc_id") == col("component_id"))


def _build_trees(
    sets: DataFrame, num_trees: int, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of leaf nodes, and of dense nodes still oversized at the maximum depth."""
    token = get("tokens", pmod("node", lit(NUM_MINHASHES)).cast("int"))
    roots = explode(array(*(xxhash64(lit(tree)) for tree in range(num_trees))))
    members = sets.withColumn("node", roots)
    for depth in range(1, _LAST_DEPTH + 1):
        members = members.withColumn("node", xxhash64("node", token))
        members = members.withColumn(f"node_{depth}", col("node"))
    node_cols = [f"node_{depth}" for depth in range(_FIRST_DEPTH, _LAST_DEPTH + 1)]
    members = members.select("doc_id", "weight", "sketch", *node_cols)
    leaves = []
    for node_col in node_cols:
        members = members.withColumnRenamed(node_col, "node")
        sizes = members.groupBy("node").agg(F.sum("weight").alias("size"))
        oversized = materialize(sizes.where(col("size") > leaf_size).select("node"))
        leaves.append(
            members.join(oversized, "node", "left_anti").select(
                "node", "doc_id", "sketch"
            )
        )
        dense_nodes = members.join(oversized, "node", "left_semi")
        if oversized.isEmpty():
            return reduce(DataFrame.union, leaves), dense_nodes.limit(0)
        dense_nodes = materialize(dense_nodes)
        members = dense_nodes.drop("node")
    return reduce(DataFrame.union, leaves), dense_nodes


def _build_leaf_cells(leaves: DataFrame, min_matches: int) -> DataFrame:
    """Compare each leaf's sketches pairwise and build a cell per connected component of matches."""

    def assign_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids = batch["doc_id"].to_numpy()
        offsets = group_offsets(batch, ["node"])
        sketches = strings_to_buffer(batch["sketch"])[0].reshape(len(batch), -1)
        labels = np.arange(len(batch))
        for leaf in np.flatnonzero(np.diff(offsets) > 1):
            start, end = offsets[leaf : leaf + 2]
            is_candidate = count_matching_minhashes(sketches[start:end]) >= min_matches
            labels[start:end] = start + label_connected_components(is_candidate)
        # Hash the members into the cell id, so a cell found by several trees is verified only once.
        cell_ids = np.zeros(len(batch), np.uint64)
        np.add.at(cell_ids, labels, splitmix64(doc_ids))
        cells = pa.record_batch(
            {"cell": cell_ids.view(np.int64)[labels], "doc_id": doc_ids}
        )
        return cells.filter(np.bincount(labels)[labels] > 1)

    cells = map_groups(
        leaves, ["node"], assign_cells, "cell long, doc_id long"
    ).distinct()
    return cells.withColumn("pivot", lit(None).cast("long"))


def _find_cell_links(
    cells: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> pa.RecordBatch:
    """Link each document to its component's root in the cell: the pivot, or else the minimum id."""
    cells = cells.append_column(
        "follows", pc.not_equal(cells["doc_id"], cells["pivot"])
    )
    cells = cells.sort_by(
        [(name, "ascending") for name in ("cell", "follows", "doc_id")]
    )
    doc_ids = cells["doc_id"].to_numpy()
    root_ids = doc_ids[_find_component_roots(cells, shingle_words, threshold)]
    return pa.record_batch({"node": doc_ids, "other": root_ids}).filter(
        doc_ids != root_ids
    )


def _reassign_groups(
    cells: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> pa.RecordBatch:
    """Reassign each member to a connected group in its cell: the pivot's first, then a probe's."""
    cells = cells.append_column("loose", pc.not_equal(cells["group"], cells["pivot"]))
    cells = cells.append_column("stays", pc.invert(cells["scout"]))
    cells = cells.sort_by(
        [(name, "ascending") for name in ("cell", "loose", "stays", "group")]
    )
    groups = cells["group"].take(_find_component_roots(cells, shingle_words, threshold))
    return cells.select(["pivot", "doc_id", "weight", "scout"]).append_column(
        "group", groups
    )


def _find_component_roots(
    cells: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> np.ndarray:
    """Return the first row index of each row's component in its cell, using exact Jaccard."""
    sets = exact_shingle_sets(cells["text"], shingle_words)
    bounds = pairwise(group_offsets(cells, ["cell"]).tolist())
    roots = [
        lo
        + label_connected_components(pairwise_jaccard_matches(sets[lo:hi], threshold))
        for lo, hi in bounds
    ]
    return np.concatenate(roots)
