"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re
from unittest.mock import Mock

import pytest

from motorledger.llm import decontamination
from motorledger.llm.decontamination import WORD_PATTERN, find_contamination
from motorledger.llm.queries import benchmark_overlap
from tests.comparing import assert_same_rows, run_reference_query
from tests.llm.corpora import ascii_lower, collect_by_id, generate_text, table

ITEM_SCHEMA = "item_id long, text string"


def compute_expected_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = re.findall(WORD_PATTERN, ascii_lower(text))
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    results = {}
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, ascii_lower(text))
        match_mask, matched_item_ids = bytearray(len(words)), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    match_mask[start : start + width] = b"\1" * width
                    matched_item_ids |= item_ids - {None}
        spans = [match.span() for match in re.finditer(b"\1+", match_mask)]
        is_contaminated = 20 * sum(match_mask) >= max(len(words), 1)
        results[doc_id] = (
            doc_id,
            len(words),
            sum(match_mask),
            spans,
            sorted(matched_item_ids),
            is_contaminated,
        )
    return results


def test_report_matches_reference_sql_and_uses_no_python_udfs(spark, small_dir):
    report_df = benchmark_overlap(spark, small_dir)
    assert_same_rows(report_df, run_reference_query("benchmark_overlap", small_dir))
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().sparkPlan().toString()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 26])
def test_handles_short_repetitive_and_edge_case_items(
    spark, configured, broadcast_bytes
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(40)]

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["heads", "tails"], k=num_words))

    items = [(size, generate_repetitive_text(size)) for size in (7, 9, 12, 13, 14, 60)]
    items += [
        (1, "Ñu"),
        (2, "x-y"),
        (3, "p q r"),
        (40, " ".join(unique_words)),
        (40, "again"),
    ]
    items += [(41, None), (42, "?!"), (None, "nameless"), (43, "so " * 30), items[0]]
    texts = [None, "", "ñu Ñu", "X_Y x z y", "p q", "again nameless", "so " * 500]
    texts += [
        " ".join(unique_words[:12]),
        ", ".join(unique_words[5:18]).upper(),
        " ".join(unique_words * 2),
    ]
    texts += [
        f"{generate_text(0, size)} {' '.join(unique_words[-13:])}"
        for size in (247, 248, 30_000)
    ]
    rows = list(
        enumerate(
            texts + [generate_repetitive_text(rng.randrange(200)) for _ in range(40)]
        )
    )
    rows += [rows[3], (None, "again")]
    input_dfs = table(spark, rows), table(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(*input_dfs, broadcast_bytes=broadcast_bytes)
    assert collect_by_id(result_df) == compute_expected_contamination(rows, items)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_bytes)


def test_join_candidates_are_prefiltered_even_with_short_item(spark, monkeypatch):
    lookup_spy = Mock(wraps=decontamination.balanced_lookup)
    monkeypatch.setattr(decontamination, "balanced_lookup", lookup_spy)
    items = [(seed, generate_text(seed, 40)) for seed in range(30)]
    documents_df = table(
        spark,
        [(0, items[0][1]), *((n, generate_text(n, 300)) for n in range(100, 200))],
    )
    for extra_items in ([], [(30, "absent")]):
        find_contamination(
            documents_df,
            table(spark, items + extra_items, ITEM_SCHEMA),
            broadcast_bytes=0,
        )
        candidates_df, index_df = lookup_spy.call_args.args[:2]
        assert {row.doc_id for row in candidates_df.collect()} == {0}
        assert (
            candidates_df.join(index_df, "fingerprint").count()
            == candidates_df.count()
            < 20
        )


def test_empty_tables(spark):
    empty_items_df = table(spark, [], ITEM_SCHEMA)
    assert collect_by_id(
        find_contamination(table(spark, [(1, "a b")]), empty_items_df)
    )[1] == (1, 2, 0, [], [], 0)
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
