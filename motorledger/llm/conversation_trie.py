"""Build a trie of shared conversation prefixes and measure the bytes saved by deduplicating them.

A node is a distinct prefix of turns, and its *members* are the conversations with that prefix.
Texts are hashed during the scan. Each node is then identified by a digest of its turn digests,
using 128 bits of SHA-256 at every step so that it is infeasible to craft a collision between two
different prefixes.

Rows are never collected per conversation or per node, which avoids skew: neither a million-turn
conversation nor a prefix shared by a third of the corpus ends up in a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    isnotnull,
    left,
    lit,
    max_by,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
)

from motorledger.llm.groups import with_group_totals
from motorledger.llm.storage import materialize, stored_briefly
from motorledger.llm.subtrees import NODE_KEYS, depth_band, compute_subtree_totals
from motorledger.operators.joins import lookup
from motorledger.operators.ordering import with_row_number
from motorledger.operators.skew import balanced_lookup

# Members are collected in ranges of 2**_ID_RANGE_BITS consecutive ids.
_ID_RANGE_BITS = 12
_DIGEST_BATCH_SIZE = 10_000


class PrefixTrie(NamedTuple):
    """A trie as two tables. A node is keyed by its minimum member id, ``conv_id``, and ``depth``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), ``n_convs`` (member
            count), ``n_bytes`` (text size of its last turn, the turn of ``conv_id`` at that depth),
            ``n_children``, and two subtree totals that include the node itself: ``n_leaves`` (leaf
            count) and ``saved_bytes`` (the sum of ``n_bytes * (n_convs - 1)``).
        ends: The terminal node of each conversation, whose id is in ``member``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_turn_digests(conversations: DataFrame) -> DataFrame:
    """Order and hash the turns given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Null turns sort first, and ties are broken by role and text; only tied rows carry their text
    through the sort. A null role or text is treated as empty. Duplicate rows count as separate
    turns, and rows with a null ``conv_id`` are dropped. The only cost of a long text is hashing it.
    The input may be empty, and extra columns are ignored.

    Returns:
        ``conv_id``, ``depth`` (1-based turn position), ``digest`` (hash of role and text) and
        ``n_bytes`` (UTF-8 size of the text).
    """
    turns = _normalize_turns(conversations)
    ties = materialize(turns.groupBy("conv_id", "turn").count().where("count > 1"))
    flagged = balanced_lookup(
        turns, ties, ["conv_id", "turn"], nulls_match=True, spread_by="text"
    )
    sort_cols = {
        "is_numbered": isnotnull("turn"),
        "turn": col("turn"),
        "tie_break": when(isnotnull("count"), struct("role", "text")),
    }
    value_cols = {
        "digest": _turn_digest(),
        "n_bytes": octet_length("text").cast("long"),
    }
    digests = flagged.withColumns(sort_cols | value_cols).select(
        "conv_id", *sort_cols, *value_cols
    )
    with stored_briefly(digests) as cached:
        return with_row_number(
            cached, list(sort_cols), "depth", within=["conv_id"]
        ).select(*NODE_KEYS, *value_cols)


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, band_height: int = 32
) -> PrefixTrie:
    """Build the prefix trie of the conversations, with a root at depth 0 that has no text.

    If there are no conversations, the trie has no nodes, not even a root.

    Args:
        turns: Rows in the schema of ``build_turn_digests``, with each conversation's depths
            starting at 1.
        conv_ids: The ``conv_id`` of additional conversations, which may have no turns.
        band_height: Maximum number of rows that one node or turn is exploded into or grouped with.
            It does not affect the result; see ``motorledger.llm.subtrees``.
    """
    if band_height < 2:
        raise ValueError("band_height must be at least 2")
    with stored_briefly(turns.select(*NODE_KEYS, "digest", "n_bytes")) as turns:
        max_depth = turns.agg(F.max("depth")).first()[0] or 0
        ids = turns.where("depth = 1").select("conv_id")
        ids = (
            ids.union(conv_ids.select("conv_id")).dropna().distinct()
            if conv_ids
            else ids
        )
        rooted_turns = turns.union(
            ids.select("conv_id", lit(0), _truncated_sha256(lit("")), lit(0))
        )
        with stored_briefly(
            _compute_prefix_digests(rooted_turns, max_depth, band_height)
        ) as prefixes:
            member_aggs = {"owner": (F.min, "conv_id"), "n_convs": (F.sum, lit(1))}
            paths = materialize(
                with_group_totals(prefixes, ["opening"], "conv_id", **member_aggs).drop(
                    "opening"
                )
            )
    end_node_aggs = max_by("owner", "depth").alias("conv_id"), F.max("depth").alias(
        "depth"
    )
    ends = paths.groupBy(col("conv_id").alias("member")).agg(*end_node_aggs)
    return PrefixTrie(_build_nodes(paths, max_depth, band_height), ends)


def with_last_turns(
    nodes: DataFrame, turns: DataFrame, conversations: DataFrame
) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn; both are null for the root.

    Applied to all nodes, this stores every shared prefix once: a conversation is the sequence of
    turns on the path from the root to its terminal node. Existing ``role`` and ``text`` columns are
    replaced. Each task deduplicates its texts before the join, and a text shared by many nodes is
    split across join partitions to avoid skew.

    Args:
        nodes: All or a subset of the trie's nodes.
        turns: The turn digests that the trie was built from.
        conversations: The source rows of those digests.
    """
    texts = _normalize_turns(conversations).select(
        _turn_digest().alias("_turn"), "role", "text"
    )
    digests = turns.select(*NODE_KEYS, col("digest").alias("_turn"))
    node_digests = materialize(lookup(nodes.drop("role", "text"), digests, NODE_KEYS))
    return balanced_lookup(node_digests, texts.dropDuplicates(["_turn"]), "_turn").drop(
        "_turn"
    )


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """For each terminal node, hash the sorted, comma-joined ids that end there as ``ends_sha256``.

    SHA-256 does not support partial aggregation. The ids are therefore sorted and serialized per id
    range in parallel, and a task only streams a node's serialized ranges through the hash.
    """

    def hash_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for node, id_ranges in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256()
            for i, (*_, members) in enumerate(id_ranges):
                digest.update(f",{members}".encode() if i else members.encode())
            yield dict(zip(NODE_KEYS, node), ends_sha256=digest.hexdigest())

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest_rows = hash_nodes(batches)
        while chunk := list(islice(digest_rows, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk)

    members_csv = array_join(
        sort_array(collect_list("member")).cast("array<string>"), ","
    )
    id_range = shiftright("member", _ID_RANGE_BITS).alias("stretch")
    id_ranges = ends.groupBy(*NODE_KEYS, id_range).agg(members_csv.alias("members"))
    sorted_ranges = id_ranges.repartition(*NODE_KEYS).sortWithinPartitions(
        *NODE_KEYS, "stretch"
    )
    return sorted_ranges.mapInArrow(
        hash_batches, "conv_id long, depth long, ends_sha256 string"
    )


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    content_cols = [
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")
    ]
    turns = conversations.select(col("conv_id").cast("long"), "turn", *content_cols)
    return turns.dropna(subset="conv_id")


def _turn_digest() -> Column:
    return _truncated_sha256(concat_ws(":", octet_length("role"), "role", "text"))


def _truncated_sha256(content: Column) -> Column:
    return unhex(left(sha2(content, 256), lit(32)))


def _compute_prefix_digests(
    turns: DataFrame, max_depth: int, band_height: int
) -> DataFrame:
    """Replace each turn's ``digest`` with ``opening``, the digest of the prefix ending at it.

    This combines the running digest within the turn's depth band with the digest of all earlier
    bands. The latter is computed recursively, by treating a conversation's complete bands as the
    turns of a shorter conversation.
    """
    band_digests = collect_list("digest").over(
        Window.partitionBy("conv_id", "band").orderBy("depth")
    )
    band_prefix = aggregate(
        band_digests, lit(b""), lambda acc, digest: concat(acc, digest)
    )
    prefixes = turns.withColumn("band", depth_band(band_height)).withColumn(
        "opening", _truncated_sha256(band_prefix)
    )
    if max_depth < band_height:
        return prefixes.drop("band", "digest")
    prefixes = materialize(prefixes.drop("digest"))
    full_bands = prefixes.where(col("depth") % band_height == band_height - 1).select(
        "conv_id", "band", "opening"
    )
    cumulative = _compute_prefix_digests(
        full_bands.toDF(*NODE_KEYS, "digest"), max_depth // band_height - 1, band_height
    )
    shifted = cumulative.select("conv_id", col("depth") + 1, "opening")
    prefix_digest = coalesce(
        _truncated_sha256(concat("before", lit(b"/"), "opening")), "opening"
    )
    joined = lookup(
        prefixes, shifted.toDF("conv_id", "band", "before"), ["conv_id", "band"]
    )
    return joined.withColumn("opening", prefix_digest).drop("band", "before")


def _build_nodes(paths: DataFrame, max_depth: int, band_height: int) -> DataFrame:
    """Build each node from its minimum member's path row; the previous row gives its parent."""
    parent_ids = paths.select("conv_id", col("depth") + 1, "owner").toDF(
        *NODE_KEYS, "parent_conv_id"
    )
    nodes = materialize(
        lookup(paths.where("conv_id = owner").drop("owner"), parent_ids, NODE_KEYS)
    )
    parents = nodes.select("parent_conv_id", col("depth") - 1).toDF(*NODE_KEYS)
    child_counts = parents.groupBy(*NODE_KEYS).agg(count("*").alias("n_children"))
    nodes = materialize(
        lookup(nodes, child_counts, NODE_KEYS).fillna({"n_children": 0})
    )
    metrics = {
        "n_leaves": (col("n_children") == 0).cast("long"),
        "saved_bytes": (col("n_convs") - 1) * col("n_bytes"),
    }
    values = (
        nodes.withColumns(metrics)
        .select(*NODE_KEYS, *metrics)
        .where("n_leaves > 0 OR saved_bytes > 0")
    )
    return lookup(
        nodes, compute_subtree_totals(values, paths, max_depth, band_height), NODE_KEYS
    )
