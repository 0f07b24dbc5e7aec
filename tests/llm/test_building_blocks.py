"""Test the codecs and array routines that run inside tasks against reference implementations."""

import bisect

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from motorledger.llm import elias_fano, simple8b
from motorledger.llm.arrays import label_connected_components, encode_sort_keys
from motorledger.llm.batches import rebatch_by_text_size
from motorledger.llm.ngram_trie import PROBABILITIES, quantise
from motorledger.llm.parcels import deal, unpack_records
from motorledger.llm.storage import new_file
from motorledger.llm.suffix_array import build_suffix_array
from motorledger.llm.texts import split_words
from tests.llm.corpora import words_of

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.integers(1, 3), max_size=120))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, int)).tolist() == expected


@no_deadline
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**20, 2**40])] * 4), max_size=40))
def test_sort_keys_preserve_order_of_rows_wider_than_int64(rows):
    keys = encode_sort_keys(np.array(rows, np.int64).reshape(-1, 4).T).tolist()
    assert [
        row for _, row in sorted(zip(keys, rows), key=lambda pair: pair[0])
    ] == sorted(rows)
    assert len(set(keys)) == len(set(rows))


@no_deadline
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**40), min_size=1, max_size=300),
    st.lists(st.integers(0, 2**45), max_size=20),
)
def test_elias_fano_random_access_and_successor_search(gaps, extra_targets):
    values = np.cumsum(gaps).tolist()
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values)))
    assert encoded[np.arange(len(values))].tolist() == values
    targets = [*values, *(value + 1 for value in values), 0, *extra_targets]
    indices, is_match = encoded.successors(np.array(targets))
    assert indices.tolist() == [
        bisect.bisect_left(values, target) for target in targets
    ]
    assert is_match.tolist() == [target in values for target in targets]


@no_deadline
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 400)), max_size=12),
    st.sampled_from([1, 8, 15, 32]),
)
def test_simple8b_round_trips(segments, escape_bits):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, size) for bits, size in segments)]
    )
    blocks = simple8b.encode(ids, escape_bits)
    decoded = simple8b.decode(blocks.words, blocks.escapes, escape_bits)
    assert decoded[: len(ids)].tolist() == ids.tolist()
    assert blocks.words_per_block.sum() == len(blocks.words)
    assert blocks.escapes_per_block.sum() == len(blocks.escapes)


def test_simple8b_uses_densest_packing():
    blocks = simple8b.encode(
        np.array([0] * 240 + [1] * 60 + [1, 2, 3, 40_000]), escape_bits=15
    )
    escaped_word = 12 << 60 | 32_767 << 45 | 3 << 30 | 2 << 15 | 1
    assert blocks.words[:3].tolist() == [0, 2 << 60 | 2**60 - 1, escaped_word]
    assert blocks.escapes.tolist() == [40_000 - 32_767]


@no_deadline
@given(st.lists(st.none() | st.text("aAÄß \n\t\x00\x1c\xa0", max_size=12), max_size=8))
def test_words_are_split_on_ascii_whitespace(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [word.decode() for word in words.distinct.take(words.ids).to_pylist()]
    assert actual == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


@pytest.mark.parametrize("size", [0, 10, 20_000])
def test_packing_preserves_record_order_within_each_route(size):
    dtype = np.dtype([("number", "<i8"), ("pair", "u1", (2,))])
    records = np.zeros(size, dtype)
    records["number"], records["pair"] = (
        -np.arange(size),
        np.arange(2 * size).reshape(-1, 2) % 251,
    )
    routes = np.arange(size) * 7 % 3
    packed = deal(routes, records)
    assert packed["route"].to_pylist() == sorted(set(routes))
    assert (
        unpack_records(packed["parcel"], dtype)
        == records[np.argsort(routes, kind="stable")]
    ).all()


def test_rebatching_bounds_chunk_size_and_preserves_rows():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300, 1)] + [None]
    batches = [
        pa.record_batch({"text": part}) for part in (texts[:3], texts[3:4], texts[4:])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in rebatch_by_text_size(batches, 700)]
    assert chunks == [texts[:2], texts[2:5], texts[5:]]


def test_connected_components_are_labelled_by_minimum_index():
    chain = np.random.default_rng(0).permutation(np.arange(1, 200))
    adjacency = np.zeros((200, 200), bool)
    adjacency[chain[:-1], chain[1:]] = adjacency[chain[1:], chain[:-1]] = True
    assert label_connected_components(adjacency).tolist() == [0] + [1] * 199


def test_quantised_probabilities_are_within_ten_percent():
    probabilities = np.logspace(-8, 0, 1000)
    assert np.allclose(
        PROBABILITIES[quantise(probabilities)], probabilities, rtol=0.1, atol=0
    )


def test_failed_write_leaves_no_file(tmp_path):
    with pytest.raises(RuntimeError), new_file(
        LocalFileSystem(), f"{tmp_path}/file"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())
