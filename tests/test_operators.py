"""Tests for the generic DataFrame operators, against reference results and under data skew."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from motorledger.operators.components import connected_components, shared_token_edges
from motorledger.operators.grouping import first_per_key
from motorledger.operators.joins import lookup, anti_join_existing
from motorledger.operators.markov import stationary_distribution
from motorledger.operators.nearby import sum_within_radius
from motorledger.operators.ordering import with_row_number
from motorledger.operators.scratch import materialize, scratch_folder
from motorledger.operators.spelling import generate_candidate_pairs, fuzzy_match_names
from motorledger.operators.stacking import union_tables
from tests.comparing import sort_rows, to_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 5])
def test_first_per_key_is_independent_of_partitioning(spark, partitions):
    rows = [
        (3, 1, "A"),
        (1, 1, None),
        (2, 1, "Z"),
        (5, None, "late"),
        (4, None, "early"),
    ]
    df = spark.createDataFrame(rows, "src_row long, key int, name string")
    deduplicated_df = first_per_key(df.repartition(partitions), "key")
    assert to_sorted_tuples(deduplicated_df) == [(1, 1, None), (4, None, "early")]


def test_lookup_handles_null_keys_duplicate_keys_and_column_collisions(spark):
    df = spark.createDataFrame(
        [(0, None, "a"), (1, None, "b"), (2, 7, "c")], ["n", "k", "v"]
    )
    lookup_df = spark.createDataFrame(
        [(None, "none"), (7, "x"), (7, "y")], "k int, v string"
    )
    joined_df = lookup(df, lookup_df, "k")
    assert joined_df.columns == ["n", "k", "v", "v_lookup"]
    assert to_sorted_tuples(joined_df, "n", "v_lookup") == [
        (0, None),
        (1, None),
        (2, "x"),
        (2, "y"),
    ]
    null_safe_df = lookup(df, lookup_df, "k", nulls_match=True)
    assert to_sorted_tuples(null_safe_df, "n", "v_lookup") == [
        (0, "none"),
        (1, "none"),
        (2, "x"),
        (2, "y"),
    ]
    assert to_sorted_tuples(lookup(df, lookup_df, "k", "left_anti"), "n") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(
    spark, configured, how
):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = materialize(
        spark.range(0, 60_000, 1, 8).select(skewed_key, md5(F.hex("id")).alias("load"))
    )
    joined_df = lookup(df, df.groupBy("key").count(), "key", how)
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_anti_join_existing_is_null_safe(spark):
    incoming_df = spark.createDataFrame(
        [(1, None), (1, 2), (3, None), (3, None)], "a int, b int"
    )
    existing_df = spark.createDataFrame([(1, None), (1, None), (9, 9)], "a int, b int")
    assert to_sorted_tuples(
        anti_join_existing(incoming_df, existing_df, ["a", "b"])
    ) == [(1, 2), (3, None), (3, None)]


def test_union_widens_to_string_and_rejects_mismatched_columns(spark):
    numeric_df = spark.createDataFrame([(123456789, 1)], "tax_id long, n int")
    string_df = spark.createDataFrame([(2, "")], "n int, tax_id string")
    assert to_sorted_tuples(
        union_tables(numeric_df, string_df, rank_column="rank")
    ) == [("", 2, 1), ("123456789", 1, 0)]
    with pytest.raises(ValueError, match="'n'"):
        union_tables(numeric_df, string_df.drop("n"))


def test_row_numbers_are_consecutive_across_partitions(spark, configured):
    configured(NO_COALESCE_CONF)
    groups = {"big": [*range(500), None], None: [2, 1], "small": [5]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    numbered_df = with_row_number(
        spark.createDataFrame(rows[::-1], "g string, v int"), ["v"], "n", ["g"]
    )
    expected = [
        (group, value, row_number)
        for group, values in groups.items()
        for row_number, (value,) in enumerate(sort_rows(zip(values)), start=1)
    ]
    assert to_sorted_tuples(numbered_df) == sort_rows(expected)


@pytest.mark.parametrize("options", [{}, NO_COALESCE_CONF])
def test_each_long_chain_forms_one_connected_component(spark, configured, options):
    configured(options)
    nodes = random.Random(3).sample(range(-400, 400), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert to_sorted_tuples(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_shared_token_edge_count_is_linear_in_group_size(spark):
    members_df = spark.range(300).select(
        col("id").alias("node"), lit("shared").alias("token")
    )
    assert shared_token_edges(members_df).count() == 299


def test_stationary_distribution_handles_self_loop_and_dangling_node(spark):
    nodes_df = spark.createDataFrame(
        [(0, 0.75), (1, 0.25), (2, 0.0)], "node long, entry double"
    )
    transitions_df = spark.createDataFrame(
        [(0, 0, 3), (0, 1, 1), (1, 2, 5)], ["node", "other", "weight"]
    )
    distribution_df = stationary_distribution(nodes_df, transitions_df, 0.2)
    shares = np.array(to_sorted_tuples(distribution_df, "node", "share"))[:, 1]
    propagated = 0.2 * shares @ np.array([[0.75, 0.25, 0], [0, 0, 1], [0, 0, 0]])
    assert shares == pytest.approx(
        propagated + (1 - propagated.sum()) * np.array([0.75, 0.25, 0])
    )


def test_fuzzy_match_equals_brute_force_cross_join(spark):
    rng = np.random.default_rng(0)
    words = [("".join(rng.choice(list("ABC"), rng.integers(14))),) for _ in range(300)]
    texts_df = spark.createDataFrame(words[20:], "text string").distinct()
    names_df = spark.createDataFrame(words[:30], "name string").selectExpr(
        "name", "name AS label"
    )
    pairs_df = texts_df.crossJoin(names_df).selectExpr(
        "*", "levenshtein(text, name) AS distance"
    )
    expected_df = first_per_key(
        pairs_df.where("distance <= 5"), "text", order=["distance", "label"]
    )
    assert to_sorted_tuples(
        fuzzy_match_names(texts_df, names_df, 5)
    ) == to_sorted_tuples(expected_df, "text", "distance", "label")
    assert (
        generate_candidate_pairs(texts_df, names_df, 0).where("text != name").isEmpty()
    )


def test_sum_within_radius_handles_antimeridian_and_pole(spark):
    points = [(0, 179.9, 1), (0, -179.9, 2), (0, -179.9, 4)]
    points += [(89.9, 0, 8), (89.9, 180, 16), (1, 0, 32)]
    rows = [(float(lat), float(lon), n) for lat, lon, n in points]
    points_df = spark.createDataFrame(rows, "latitude double, longitude double, n int")
    sums = dict(
        to_sorted_tuples(sum_within_radius(points_df, ["n"], 50), "n", "nearby_n")
    )
    assert sums == {1: 7, 2: 7, 4: 7, 8: 24, 16: 24, 32: 32}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)
    assert path != scratch_folder(spark, "test")
