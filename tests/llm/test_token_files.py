"""Test token files against encoding full texts directly with the tokenizer."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motorledger.llm.queries import TOKENIZER_NAME, token_digests
from motorledger.llm.token_files import (
    TokenFile,
    read_tokens,
    write_token_file,
    write_tokens,
)
from motorledger.llm.tokenizing import TextEncoder
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import generate_text, read_shared_rows, table

FRAGMENTS = [*"aZé中😀1.' \n\t\r\x1c\x85\xa0 　", "  ", "'s", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))


def compute_expected_tokens(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts), end_id=7)
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_shared_document_digests_match_reference(spark, small_dir, tokenizer_file):
    rows = [
        (row["doc_id"], row["text"]) for row in read_shared_rows(small_dir, "documents")
    ]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_expected_tokens(rows, tokenizer_file)
    ]
    assert to_sorted_tuples(token_digests(spark, small_dir)) == expected


def test_edge_case_rows_round_trip(spark, output_dir, tokenizer_file):
    texts = [
        None,
        "",
        "!!!",
        " ",
        "a <|endoftext|> b",
        generate_text(0, 60_000),
        "x" * 3000,
    ]
    rows = [(5 - 3 * index, text) for index, text in enumerate(texts)] + [
        (9, "b"),
        (9, "a"),
    ] * 2
    manifest_df = write_tokens(
        table(spark, [*rows, (None, "lost")]), output_dir, tokenizer_file
    )
    assert to_sorted_tuples(read_tokens(spark, output_dir)) == list(
        compute_expected_tokens(rows, tokenizer_file)
    )
    assert set(os.listdir(output_dir)) == {
        "manifest",
        *(row.file for row in manifest_df.collect()),
    }
    with pytest.raises(FileExistsError):
        write_tokens(table(spark, rows), output_dir, tokenizer_file)


def test_empty_table(spark, output_dir, tokenizer_file):
    assert write_tokens(table(spark, []), output_dir, tokenizer_file).collect() == []
    assert read_tokens(spark, output_dir).collect() == []


def test_token_file_supports_random_access():
    ids = np.random.default_rng(0).zipf(1.2, 5000).clip(max=2**32 - 1).astype(np.uint32)
    documents = enumerate(np.split(ids, [700, 3000]))
    chunks = [
        (np.array([doc_id]), tokens, np.array([len(tokens)]))
        for doc_id, tokens in documents
    ]
    stream = pa.BufferOutputStream()
    write_token_file(stream, chunks, escape_bits=10)
    content = stream.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert token_file.offsets.tolist() == [0, 700, 3000, 5000]
    for start, end in [(0, 5000), (1023, 1025), (2048, 3072), (4999, 5000), (10, 10)]:
        assert token_file.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(content[:-1]))
