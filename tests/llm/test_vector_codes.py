"""Test product quantization and Orchard's algorithm against brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from motorledger.llm.orchard import OrchardIndex
from motorledger.llm.queries import vector_codes
from motorledger.llm.vector_codes import load_quantizer, train_quantizer
from tests.comparing import sort_rows, to_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, read_shared_rows, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def find_nearest_brute_force(points, centroids):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def compute_expected_codes(rows):
    rows = [row for row in rows if row[1] is not None and None not in row[1]]
    rows = sort_rows(row for row in rows if all(map(math.isfinite, row[1])))
    padded_dim = 4 * math.ceil(max(len(vector) for _, vector, _ in rows) / 4)
    int_vectors = [
        [math.floor(1024 * x) for x in [*row[1], *[0] * padded_dim][:padded_dim]]
        for row in rows
    ]
    results, codebook_values = [], []
    for subvectors in np.split(np.array(int_vectors), 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            assignments = find_nearest_brute_force(subvectors, centroids)[0]
            for cluster in set(assignments):
                centroids[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        results.append(find_nearest_brute_force(subvectors, centroids))
        codebook_values += map(str, centroids.ravel())
    codes, errors = np.transpose(results, (1, 2, 0)).tolist()
    digest = hashlib.sha256(",".join(codebook_values).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += sum(error)
    return sort_rows(
        (row[0], bytes(code).hex(), sum(error), error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors)
    )


@settings(deadline=None)
@given(
    st.integers(1, 70),
    st.integers(1, 5),
    st.sampled_from([1, 3, 50, 10**8]),
    st.integers(0, 99),
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    n_centroids, dim, max_abs, seed
):
    values = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (n_centroids + 200, dim)
    )
    centroids = values[:n_centroids]
    points = values[n_centroids:]
    assert np.array_equal(
        OrchardIndex(centroids).nearest(points),
        find_nearest_brute_force(points, centroids),
    )


@pytest.mark.parametrize("entry_reach", [2046, 2049, 40_000])
@pytest.mark.parametrize("point_reach", [2046, 2049, 40_000])
def test_distances_are_exact_below_and_above_float32_precision_limit(
    entry_reach, point_reach
):
    jitter = np.random.default_rng(0).integers(-1, 2, (300, 4))
    centroids = jitter[:40] + [entry_reach, 0, 0, 0]
    points = jitter[40:] - [point_reach, 0, 0, 0]
    assert np.array_equal(
        OrchardIndex(centroids).nearest(points),
        find_nearest_brute_force(points, centroids),
    )


@pytest.mark.parametrize(("width", "most"), [(2, 40), (32, 256)])
def test_search_stops_early_without_recomputing_distances(width, most):
    values = np.random.default_rng(0).integers(-1000, 1000, (1256, width))
    index = OrchardIndex(values[:256])
    index.distances = Mock(wraps=index.distances)
    index.nearest(values[256:])
    assert (
        sum(len(call.args[1]) for call in index.distances.call_args_list) <= 1000 * most
    )


def test_shared_embeddings_match_reference(spark, medium_dir):
    rows = [tuple(row.values()) for row in read_shared_rows(medium_dir, "embeddings")]
    assert to_sorted_tuples(vector_codes(spark, medium_dir)) == compute_expected_codes(
        rows
    )


@pytest.mark.parametrize("count", [3, 700])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, tmp_path, count):
    grid_vectors = np.random.default_rng(0).integers(-6, 6, (count, 10)) / 1500
    edge_cases = [None, [], [1.0, None], [math.nan], [-math.inf], [-1e-9, 9e4]]
    vectors = [*edge_cases, *grid_vectors.tolist(), *[grid_vectors[0].tolist()] * count]
    rows = [
        (n * 37 % 2003 - 50, vector, n % 3 or None) for n, vector in enumerate(vectors)
    ]
    rows += [rows[7], (None, [0.5] * 10, 1), (rows[8][0], [-0.5], 2)]
    table(spark, rows, EMBEDDING_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert to_sorted_tuples(
        vector_codes(spark, str(tmp_path))
    ) == compute_expected_codes(rows)


def test_reconstruction_error_matches_decoded_vector(spark):
    int_vectors = np.random.default_rng(1).integers(-99, 99, (200, 6))
    vectors_df = table(
        spark,
        [(n, row, None) for n, row in enumerate((int_vectors / 8).tolist())],
        EMBEDDING_SCHEMA,
    )
    quantizer = train_quantizer(vectors_df, parts=3, entries=10, scale=8)
    encoded_df = quantizer.encode(vectors_df.withColumn("code", lit("taken")))
    assert set(CONFLICTING_COLUMN_NAMES) < set(encoded_df.columns)
    for vec_id, error, decoded in encoded_df.select(
        "vec_id", "error", quantizer.decode("code")
    ).collect():
        assert ((8 * np.array(decoded) - int_vectors[vec_id]) ** 2).sum() == error
    assert spark.range(1).select(
        quantizer.decode(lit(None).cast("binary"))
    ).first() == (None,)


@pytest.mark.parametrize("count", [0, 300])
def test_save_and_load_preserve_codes_and_decoded_vectors(spark, tmp_path, count):
    values = np.random.default_rng(2).normal(size=(count, 7)).tolist()
    vectors_df = table(
        spark, [(n, row, None) for n, row in enumerate(values)], EMBEDDING_SCHEMA
    )
    trained = train_quantizer(vectors_df, parts=3, iterations=1, scale=16)
    trained.save(spark, str(tmp_path))
    loaded = load_quantizer(spark, str(tmp_path))
    assert np.array_equal(loaded.codebooks.value, trained.codebooks.value)
    before, after = (
        to_sorted_tuples(
            quantizer.encode(vectors_df).select(
                "vec_id", "code", "error", quantizer.decode("code")
            )
        )
        for quantizer in (trained, loaded)
    )
    assert before == after and len(after) == count
    with pytest.raises(FileExistsError):
        loaded.save(spark, str(tmp_path))


def test_decode_rejects_codes_from_incompatible_codebooks(spark):
    vectors_df = table(spark, [(1, [1.0, 2.0], None)], EMBEDDING_SCHEMA)
    quantizer = train_quantizer(vectors_df, parts=2, iterations=0)
    for code in (bytes(4), b"\0\1"):
        with pytest.raises(PySparkException, match="not made with these codebooks"):
            spark.range(1).select(quantizer.decode(lit(code))).collect()


def test_handles_empty_table_and_rejects_overflowing_vectors(spark, tmp_path):
    table(spark, [], EMBEDDING_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert vector_codes(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="overflow"):
        train_quantizer(table(spark, [(1, [1e30], 0)], EMBEDDING_SCHEMA))
