"""Test repeated substring removal against a brute-force sliding-window search."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from motorledger.llm import repeats
from motorledger.llm.batches import map_groups
from motorledger.llm.queries import repeated_passages
from motorledger.llm.repeats import remove_repeated_substrings
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    collect_by_id,
    mutate_text,
    generate_text,
    read_shared_rows,
    table,
)


def compute_expected_repeats(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (doc_id, len(data), spans, deduplicated)
    return results


def test_digests_match_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_shared_rows(medium_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in compute_expected_repeats(
            rows, 50
        ).values()
    ]
    assert to_sorted_tuples(repeated_passages(spark, medium_dir)) == expected


@pytest.mark.parametrize("home_runs", [2, 100, 32_768])
def test_handles_duplicates_boundaries_and_periodic_texts(spark, home_runs):
    base_text = generate_text(0, 200)
    long_text = generate_text(1, 20_000)
    digits = "".join(map(str, range(100, 140)))
    texts = [None, "", "short", "short", generate_text(2, 30) * 3]
    texts += [digits, digits[:49], digits[3:53], digits[:30], digits[30:60]]
    texts += [
        "ab" * 400,
        "ba" * 300,
        "\0" * 70,
        "\0" * 60,
        long_text,
        "é" + long_text[-5000:],
    ]
    texts += [base_text] * 5 + [mutate_text(base_text, seed, 3) for seed in range(20)]
    rows = [(7 * index - 50, text) for index, text in enumerate(texts)]
    invalid_rows = [(None, base_text), rows[4], (rows[2][0], "zzz" + base_text)]
    result_df = remove_repeated_substrings(
        table(spark, invalid_rows + rows[::-1]), 50, 20_000, home_runs
    )
    assert collect_by_id(result_df) == compute_expected_repeats(rows, 50)


@pytest.mark.parametrize("length", [1, 13])
def test_custom_window_lengths_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(60)]
    assert collect_by_id(
        remove_repeated_substrings(table(spark, rows), length, home_runs=64)
    ) == compute_expected_repeats(rows, length)


def test_boilerplate_in_every_document_does_not_skew_sort_groups(spark, monkeypatch):
    max_group_sizes = []

    def map_groups_spy(df, keys, *args):
        max_group_sizes.append(
            df.groupBy(*keys).count().agg({"count": "max"}).first()[0]
        )
        return map_groups(df, keys, *args)

    monkeypatch.setattr(repeats, "map_groups", map_groups_spy)
    rows = [
        (n, f"{generate_text(n, 3)} {generate_text(-1, 20)} {generate_text(n + 1, 3)}")
        for n in range(3000)
    ]
    assert collect_by_id(
        remove_repeated_substrings(table(spark, rows), home_runs=1024)
    ) == compute_expected_repeats(rows, 50)
    assert max(max_group_sizes) < 300


def test_repeated_window_with_many_offsets_yields_one_row():
    starts = list(range(0, 2000, 2))
    batch_data = {
        "doc_id": [1, 2],
        "starts": [starts] * 2,
        "parts": [1, 1],
        "piece": [b"ab" * 25] * 2,
    }
    (actual,) = repeats._sort_and_compare(pa.record_batch(batch_data), 50).to_pylist()
    assert (actual["doc_id"], actual["starts"], actual["size"]) == (2, starts, 50)


def test_empty_table(spark):
    assert remove_repeated_substrings(table(spark, [])).collect() == []
