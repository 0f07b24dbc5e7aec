"""Test source mixing against iterative budget reallocation and a full sort of each source."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from motorledger.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    word_count_and_diversity,
)
from motorledger.llm.queries import source_mix
from tests.comparing import to_sorted_tuples, task_sizes
from tests.llm.corpora import collect_by_id, read_shared_rows, table, words_of

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, n long, quality double"
WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def run_mix_sources(documents_df, weights_df=None, **options):
    weights_df = weights_df or assign_cyclic_weights(documents_df, (1, 2, 3))
    return mix_sources(documents_df, weights_df, col("n"), col("quality"), **options)


def test_shared_documents_meet_source_targets(spark, medium_dir):
    actual = collect_by_id(source_mix(spark, medium_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    largest_docs = {}
    documents = read_shared_rows(medium_dir, "documents")
    for document in documents:
        row = actual[document["doc_id"]]
        source = document["source"]
        assert row.size == len(words_of(document["text"])) and row.taken <= 3 * row.size
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        largest_docs[source] = max(
            largest_docs.get(source, row), row, key=lambda doc: doc.size
        )
    for source, target in compute_expected_targets(sizes).items():
        row = largest_docs[source]
        assert (row.source_size, row.target) == pytest.approx((sizes[source], target))
        assert abs(sampled_sizes[source] - target) <= row.size / 2


@pytest.mark.parametrize("slice_rows", [5, 100_000])
def test_selects_prefix_in_sampling_key_order(spark, slice_rows):
    doc_counts = {"Z": 600, "a": 3, "b": 40, "é": 200, "": 150, None: 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, source, 1 + i * 7 % 40, 0.1 + i % 5) for i, source in enumerate(sources)
    ]
    documents_df = table(spark, rows, SIZED_DOCUMENT_SCHEMA).withColumn(
        "hash", xxhash64("doc_id", lit(0))
    )
    mixed_rows = run_mix_sources(documents_df, slice_rows=slice_rows).collect()
    sizes = {
        source: sum(row.n for row in mixed_rows if row.source == source)
        for source in doc_counts
    }
    for source, target in compute_expected_targets(sizes).items():
        epochs, remaining_budget = divmod(target, sizes[source])
        source_rows = [row for row in mixed_rows if row.source == source]
        for row in sorted(
            source_rows,
            key=lambda row: -((row.hash % 2**64 / 2**64) ** (1 / row.quality)),
        ):
            assert row.target == pytest.approx(target) and row["a.b"] == "extra"
            assert row.copies == epochs + (row.n / 2 <= remaining_budget)
            remaining_budget -= row.n


def test_balances_tasks_with_many_sources_and_a_hot_key(spark, unaided):
    source_expr = "if(id % 2 = 0, null, concat('host', id)) source"
    columns = "id doc_id", source_expr, "1 + id * id % 97 n", "1d quality"
    mixed_df = run_mix_sources(spark.range(6000).selectExpr(*columns))
    sizes = Counter()
    rows = mixed_df.collect()
    for row in rows:
        sizes[row.source] += row.n
    assert {row.source: row.target for row in rows} == pytest.approx(
        compute_expected_targets(sizes)
    )
    assert len(rows) == 6000 and task_sizes(mixed_df)[0] < 1500


def test_budget_above_all_caps_uses_max_epochs(spark):
    documents_df = table(
        spark, [(1, "a", 10, 1.0), (2, "b", 70, 1.0)], SIZED_DOCUMENT_SCHEMA
    )
    assert to_sorted_tuples(
        run_mix_sources(documents_df, share=9.0), "target", "copies"
    ) == [(30.0, 3), (210.0, 3)]


def test_handles_edge_case_rows_and_weights(spark):
    qualities = [
        (1, None),
        (2, float("nan")),
        (3, -1.0),
        (4, 1.0),
        (4, 1.0),
        (None, 1.0),
    ]
    rows = [(doc_id, "a", 10, quality) for doc_id, quality in qualities]
    rows += [(5, "a", None, 1.0), (6, "void", 0, 1.0), (7, "off", 60, 1.0)]
    weights = [("a", 1.0), ("a", 2.0), ("void", 9.0), ("off", None), ("x", 5.0)]
    mixed_df = run_mix_sources(
        table(spark, rows, SIZED_DOCUMENT_SCHEMA),
        table(spark, weights, WEIGHT_SCHEMA),
        share=0.25,
    )
    assert to_sorted_tuples(mixed_df, "doc_id", "target", "copies") == [
        *[(doc_id, 30.0, 0) for doc_id in (1, 2, 3)],
        *[(4, 30.0, 1)] * 2,
        (5, 30.0, 0),
        (6, 0.0, 0),
        (7, 0.0, 0),
        (None, 30.0, 1),
    ]
    assert run_mix_sources(table(spark, [], SIZED_DOCUMENT_SCHEMA)).collect() == []


def test_word_count_and_diversity(spark):
    texts_df = table(spark, list(enumerate([None, " ", "a\xa0b\vc", "a " * 99_999])))
    actual = to_sorted_tuples(
        texts_df.select("doc_id", *word_count_and_diversity(col("text")))
    )
    assert actual[:3] == [(0, 0, None), (1, 0, None), (2, 2, 1.0)]
    assert actual[3] == (3, 99_999, pytest.approx(0.0602, 1e-3))
