"""Test the prefix trie against a dictionary of all prefixes. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from motorledger.llm.conversation_trie import (
    build_turn_digests,
    build_prefix_trie,
    with_last_turns,
)
from motorledger.llm.groups import with_group_totals
from motorledger.llm.queries import describe_trie
from tests.comparing import sort_rows, to_sorted_tuples, task_sizes
from tests.llm.corpora import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_trie(rows, extra_conv_ids=()):
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in extra_conv_ids})
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    turns_by_conv.pop(None, None)
    ids_by_prefix = defaultdict(list)
    ids_by_end_node = defaultdict(list)
    for conv_id in sorted(turns_by_conv):
        turns = tuple(turn[2:] for turn in sorted(turns_by_conv[conv_id]))
        ids_by_end_node[turns].append(str(conv_id))
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += node not in child_counts
            saved_bytes[node[:depth]] += (len(ids) - 1) * len(
                node[-1][1].encode() if node else ""
            )
    return sort_rows(
        (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
        )
        + (
            leaf_counts[node],
            saved_bytes[node],
            hashlib.sha256(",".join(ids_by_end_node[node]).encode()).hexdigest(),
        )
        for node, ids in ids_by_prefix.items()
    )


@pytest.mark.parametrize("band_height", [3, 32])
def test_branching_trie_is_independent_of_band_height(spark, band_height):
    rng, conversations = random.Random(0), [[]]
    for _ in range(150):
        prefix = max(rng.choices(conversations, k=3), key=len)
        suffix = rng.choices(["yes", "no", "año"], k=rng.randrange(7))
        conversations.append((prefix[: len(prefix) - rng.randrange(5)] + suffix)[:33])
    # Identical turns that occur one band deeper must map to different nodes.
    conversations += [["same"] * 33, ["other"] * 3 + ["same"] * 30]
    ids = rng.sample(range(-50_000, 50_000), len(conversations))
    rows = [
        (i, 10 * n, "user", text)
        for i, texts in zip(ids, conversations)
        for n, text in enumerate(texts)
    ]
    conv_ids_df = table(spark, [(conv_id,) for conv_id in [*ids, None]], "conv_id long")
    trie = build_prefix_trie(
        build_turn_digests(table(spark, rows[::-1], TURN_SCHEMA)),
        conv_ids_df,
        band_height,
    )
    assert to_sorted_tuples(describe_trie(trie)) == compute_expected_trie(rows, ids)


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    rows = [
        (1, None, None, None),
        (2, 5, "", ""),
        (None, 0, "user", "lost"),
        (3, 0, "a", "b:c"),
    ]
    rows += [
        (4, 0, "a:b", "c"),
        (5, 0, "user", "b"),
        (5, 0, "user", "a"),
        (5, None, "z", "z"),
    ]
    rows += [(6, -1, "z", "z"), (6, 1, "user", "a"), *[(6, 2, "user", "b")] * 2]
    rows += [(conv_id, 0, "user", "ñ" * 500_000) for conv_id in (7, 8)]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(-9000, 9000, 9)]
    trie = build_prefix_trie(build_turn_digests(table(spark, rows, TURN_SCHEMA)))
    assert to_sorted_tuples(describe_trie(trie)) == compute_expected_trie(rows)


def test_conversations_can_be_reconstructed_from_nodes(spark, unaided):
    rng = random.Random(1)
    messages = [("user", "hi"), ("bot", "hi"), ("bot", "año"), (None, None)]
    conversations = {
        conv_id: rng.choices(messages, k=rng.randrange(1, 7)) for conv_id in range(300)
    }
    rows = [
        (i, n, *message)
        for i, turns in conversations.items()
        for n, message in enumerate(turns)
    ]
    conversations_df = table(spark, rows, TURN_SCHEMA)
    digests_df = build_turn_digests(conversations_df)
    trie = build_prefix_trie(digests_df)
    nodes_df = with_last_turns(
        trie.nodes.withColumn("text", lit(0)), digests_df, conversations_df
    )
    nodes = {(node.conv_id, node.depth): node for node in nodes_df.collect()}

    def get_path_from_root(conv_id, depth):
        node = nodes[conv_id, depth]
        parent_path = (
            get_path_from_root(node.parent_conv_id, depth - 1) if depth else []
        )
        return [*parent_path, (node.role, node.text)]

    assert len(nodes) < len(rows) / 2
    assert {
        conv_id: get_path_from_root(*end_node)
        for conv_id, *end_node in trie.ends.collect()
    } == {
        conv_id: [(None, None), *((role or "", text or "") for role, text in turns)]
        for conv_id, turns in conversations.items()
    }


def test_scales_to_very_long_conversations(spark):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 conv_id", "id turn", "'u' role", "'x' text"
    )
    nodes_df = build_prefix_trie(build_turn_digests(turns_df)).nodes
    actual = to_sorted_tuples(nodes_df, "depth", "n_convs", "n_leaves", "saved_bytes")
    assert actual == [(depth, 2, 1, 20_001 - max(depth, 1)) for depth in range(20_001)]


def test_group_totals_spread_skewed_key_across_partitions(spark, configured, unaided):
    configured({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(8000).withColumn("key", when(col("id") % 2 == 1, col("id")))
    totals_df = with_group_totals(skewed_df, ["key"], "id", size=(F.sum, lit(1)))
    assert Counter(to_sorted_tuples(totals_df, "size")) == {(1,): 4000, (4000,): 4000}
    assert task_sizes(totals_df)[0] < 1000


def test_empty_input_produces_no_root_node(spark):
    assert (
        describe_trie(
            build_prefix_trie(build_turn_digests(table(spark, [], TURN_SCHEMA)))
        ).collect()
        == []
    )
