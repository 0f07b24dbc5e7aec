"""Test text and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from motorledger.llm import embedding_duplicates as forest
from motorledger.llm import near_duplicates as chosen_path
from motorledger.llm import queries
from motorledger.llm.batches import map_groups
from motorledger.llm.crowds import branch_by_rare_shingles
from motorledger.llm.embedding_duplicates import find_embedding_duplicates
from motorledger.llm.near_duplicates import near_duplicates, choose_search_params
from tests.llm.corpora import (
    collect_by_id,
    mutate_text,
    generate_text,
    read_shared_rows,
    table,
    words_of,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def find_connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def find_similar_text_pairs(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left & right and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return shingles, edges


def compute_expected_text_clusters(rows, shingle_size, threshold_pct):
    shingles, edges = find_similar_text_pairs(rows, shingle_size, threshold_pct)
    component_ids = find_connected_components(shingles, edges)
    return {
        doc_id: (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    }


def run_candidate_pruning(spark, rows, shingle_size):
    """Prune one cluster of ungrouped documents; return same-leaf pairs and the remaining IDs."""
    texts_df = table(spark, rows).select("doc_id", "text")
    cluster_df = texts_df.selectExpr(
        "-1L pivot", "doc_id", "1L weight", "doc_id AS group"
    )
    leaves_df, remaining_df = branch_by_rare_shingles(
        cluster_df, texts_df, shingle_size, Fraction(4, 5), leaf_size=8
    )
    ids_by_node = defaultdict(set)
    for node, doc_id in leaves_df.collect():
        ids_by_node[node].add(doc_id)
    candidate_pairs = {
        pair for ids in ids_by_node.values() for pair in combinations(sorted(ids), 2)
    }
    return candidate_pairs, {row.doc_id for row in remaining_df.collect()}


def compute_expected_vector_clusters(rows, threshold=0.93):
    unit_vectors = {
        vec_id: (label, len(vector), np.array(vector) / math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None and vector and None not in vector
        if 0 < math.hypot(*vector) < math.inf
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(unit_vectors.items(), 2)
        if left[:2] == right[:2] and left[2] @ right[2] >= threshold
    ]
    component_ids = find_connected_components([row[0] for row in rows], edges)
    endpoints = np.array(edges)
    return {
        vec_id: (vec_id, (endpoints == vec_id).sum(), min_id, min_id == vec_id)
        for vec_id, min_id in component_ids.items()
    }


def track_shuffle_row_counts(monkeypatch, module, key):
    """Return a list that records the row count of each shuffle on ``key`` in ``module``."""
    row_counts = []

    def map_groups_spy(df, keys, *args):
        row_counts.extend([df.count()] if keys == [key] else [])
        return map_groups(df, keys, *args)

    monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return row_counts


def test_shared_documents_match_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_shared_rows(medium_dir, "documents")
    ]
    assert collect_by_id(
        queries.near_duplicate_groups(spark, medium_dir)
    ) == compute_expected_text_clusters(rows, 3, 85)


@pytest.mark.parametrize("leaf_size", [4, 256])
def test_handles_transitive_matches_dense_clusters_and_edge_case_texts(
    spark, leaf_size
):
    base_text = generate_text(0, 200)
    long_text = generate_text(1, 30_000)
    words = [f"w{i}" for i in range(400)]
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words two",
        "Ñu",
        "ñu",
    ]
    # The first pair has a Jaccard similarity of exactly 0.8; the second is just below it.
    texts += [
        " ".join(words[a:b]) for a, b in ((0, 104), (0, 84), (200, 304), (200, 283))
    ]
    texts += [
        " ".join(long_text.split()[start : start + 100]) for start in range(0, 160, 8)
    ]
    texts += [long_text, mutate_text(long_text, 0, 50)] + [base_text] * 10
    texts += [mutate_text(base_text, seed, 1 + seed % 7) for seed in range(70)]
    rows = [(index * 37 % 211 - 100, text) for index, text in enumerate(texts)]
    result_df = near_duplicates(
        table(spark, [*rows, rows[4], (None, base_text)]), leaf_size=leaf_size
    )
    assert collect_by_id(result_df) == compute_expected_text_clusters(rows, 5, 80)


def test_shared_boilerplate_does_not_inflate_candidate_pairs(spark):
    template = generate_text(0, 200)
    pages = [
        f"{template} {generate_text(seed, 26 + seed % 20)}" for seed in range(1, 201)
    ]
    variants = [mutate_text(generate_text(1000, 400), seed, 14) for seed in range(200)]
    rows = list(enumerate([*pages, *variants, mutate_text(pages[7], 0, 1)]))
    assert find_similar_text_pairs(rows, 5, 80)[1] == [(7, 400)]
    candidate_pairs, remaining_ids = run_candidate_pruning(spark, rows, 5)
    assert (
        (7, 400) in candidate_pairs
        and len(candidate_pairs) < len(rows)
        and not remaining_ids
    )


def test_candidate_pruning_preserves_all_similar_pairs(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(60):
        base_words = rng.choices(
            words, [1 / (1 + i) ** 1.5 for i in range(400)], k=rng.randint(4, 40)
        )
        for _ in range(8):
            variant = base_words[rng.randint(0, 3) :] + rng.sample(
                words, rng.randint(0, 2)
            )
            rows.append((len(rows), " ".join(variant)))
    candidate_pairs, remaining_ids = run_candidate_pruning(spark, rows, 1)
    edges = set(find_similar_text_pairs(rows, 1, 80)[1])
    assert edges & candidate_pairs and edges - candidate_pairs
    assert all(remaining_ids.issuperset(edge) for edge in edges - candidate_pairs)


def test_shuffle_scales_linearly_for_two_clusters_just_below_threshold(
    spark, monkeypatch, record_property
):
    shared_words = [f"w{i}" for i in range(88)]
    shuffle_totals = []
    texts = [
        " ".join(shared_words + [f"{side}{i}" for i in range(12)]) for side in "ab"
    ]
    for cluster_size in (1500, 6000):
        rows = [
            (number, f"{texts[number % 2]} own{number}")
            for number in range(2 * cluster_size)
        ]
        row_counts = track_shuffle_row_counts(monkeypatch, chosen_path, "cell")
        actual = collect_by_id(near_duplicates(table(spark, rows)))
        assert {n: actual[n] for n in range(300)} == compute_expected_text_clusters(
            rows[:300], 5, 80
        )
        assert all(row.component_id == row.doc_id % 2 for row in actual.values())
        shuffle_totals.append(sum(row_counts))
    record_property("cell_rows", shuffle_totals)
    assert shuffle_totals[1] <= 5 * shuffle_totals[0]


def test_single_edge_merges_two_dense_clusters(spark):
    words = [f"w{i}" for i in range(130)]
    templates = words[:100], words[:88] + words[100:112]
    rows = [(n, " ".join([*templates[n % 2], f"own{n}"])) for n in range(200)]
    # One text in each cluster shares an extra passage, which puts that pair above the threshold.
    rows += [
        (200 + n, " ".join(words[112:] + template))
        for n, template in enumerate(templates)
    ]
    expected = compute_expected_text_clusters(rows, 5, 80)
    assert {row[2] for row in expected.values()} == {0}
    assert collect_by_id(near_duplicates(table(spark, rows), leaf_size=16)) == expected


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert choose_search_params(1.0, 0.999) == (1, 128)
    assert (
        choose_search_params(0.9, 0.9)[0]
        < choose_search_params(0.8, 0.9)[0]
        < choose_search_params(0.8, 0.999)[0]
    )


def test_shared_embeddings_match_brute_force(spark, small_dir):
    rows = [tuple(row.values()) for row in read_shared_rows(small_dir, "embeddings")]
    assert collect_by_id(
        queries.embedding_groups(spark, small_dir), "vec_id"
    ) == compute_expected_vector_clusters(rows)


def test_deep_trees_find_pairs_and_clusters_without_matching_invalid_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = []
    for cosine in [0.931, 0.929] * 100:
        base, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        vectors += [base, 3 * (cosine * base + math.sqrt(1 - cosine**2) * orthogonal)]
    vectors += list(rng.normal(size=32) + 0.1 * rng.normal(size=(150, 32)))
    points = [(vector.tolist(), 0) for vector in vectors + [vectors[0]] * 20]
    points += [(points[0][0], label) for label in (1, None, None)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    points += [
        (vector, 0)
        for vector in invalid_vectors * 2
        + [[1.0, 1.0], [1e300, 1e300], [1.0, 1.0, 0.0]]
    ]
    rows = [(index * 37 % 701 - 100, *point) for index, point in enumerate(points)]
    embeddings_df = table(spark, [*rows, rows[0], (None, *points[0])], EMBEDDING_SCHEMA)
    assert collect_by_id(
        find_embedding_duplicates(embeddings_df, leaf_size=64), "vec_id"
    ) == compute_expected_vector_clusters(rows)


@pytest.mark.parametrize("copies", [4000, 20_000])
def test_counts_dense_cluster_edges_without_pairwise_comparison(
    spark, monkeypatch, record_property, copies
):
    rng = np.random.default_rng(0)
    row_counts = track_shuffle_row_counts(monkeypatch, forest, "tile")
    cluster = rng.normal(size=64) + 0.1 * rng.normal(size=(copies, 64))
    rows = [
        (n, vector, 0)
        for n, vector in enumerate([*cluster.tolist(), *(-cluster[:3]).tolist()])
    ]
    grouped = find_embedding_duplicates(table(spark, rows, EMBEDDING_SCHEMA)).groupBy(
        "n_links", "component_id"
    )
    assert sorted(grouped.count().collect()) == [
        (2, copies, 3),
        (copies - 1, 0, copies),
    ]
    record_property("tile_rows", sum(row_counts))
    assert sum(row_counts) < copies


def test_dispersed_or_partially_connected_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x_axis, y_axis, z_axis = np.linalg.qr(rng.normal(size=(16, 3)))[0].T
    centres = [
        x_axis,
        0.93 * x_axis + 0.37 * y_axis,
        0.98 * x_axis - 0.2 * y_axis,
        z_axis,
    ]
    cluster_params = zip(centres, [0.01, 0.02, 0.002, 0.065])
    clusters = [
        centre + stddev * rng.normal(size=(200, 16))
        for centre, stddev in cluster_params
    ]
    vectors = rng.permutation(np.concatenate([*clusters, rng.normal(size=(300, 16))]))
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(vectors.tolist() + vectors[:50].tolist())
    ]
    result_df = find_embedding_duplicates(
        table(spark, rows, EMBEDDING_SCHEMA), leaf_size=64
    )
    assert collect_by_id(result_df, "vec_id") == compute_expected_vector_clusters(rows)


def test_empty_tables(spark):
    assert near_duplicates(table(spark, [])).collect() == []
    assert find_embedding_duplicates(table(spark, [], EMBEDDING_SCHEMA)).collect() == []
