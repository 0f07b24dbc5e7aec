"""Test the sharded trie language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorledger.llm import language_model
from motorledger.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from motorledger.llm.ngram_trie import PROBABILITIES, quantise
from motorledger.llm.queries import language_model_scores
from tests.comparing import sort_rows, to_sorted_tuples
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    read_shared_rows,
    table,
    words_of,
)

END_TOKEN = " "


class ReferenceLanguageModel:
    def __init__(
        self, texts, order=3, rounded=lambda p: PROBABILITIES[quantise(np.float64(p))]
    ):
        self.order = order
        self.rounded = rounded
        self.counts = Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            self.counts.update(ngram[start:] for start in range(len(ngram)))
        self.totals, self.followers = Counter(), Counter(
            ngram[:-1] for ngram in self.counts
        )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def ngrams(self, text):
        tokens = (END_TOKEN, *words_of(text), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        count, context = self.counts[ngram], ngram[:-1]
        total = self.totals[context]
        n_successors = self.followers[context]
        if not context:
            return (count + 0.1) / (total + 0.1 * (n_successors + 1))
        discounted_prob = self.rounded((count - 0.9) / total) if count else 0
        backoff = self.rounded(0.9 * n_successors / total) if total else 1
        return discounted_prob + backoff * self.probability(ngram[1:])

    def scores(self, text):
        ngrams = self.ngrams(text)
        unigrams = [ngram[-1:] for ngram in ngrams]
        log_probs = [
            sum(math.log10(self.probability(ngram)) for ngram in sequence)
            for sequence in (unigrams, ngrams)
        ]
        return (
            len(unigrams),
            sum(unigram in self.counts for unigram in unigrams),
            *log_probs,
        )


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceLanguageModel(["a b a c", "b a", ""], rounded=float)
    for context in [(END_TOKEN,), ("a",), ("b", "a"), ("c", "a"), ("new", "new")]:
        total = sum(
            model.probability((*context, word))
            for word in ("a", "b", "c", END_TOKEN, "new")
        )
        assert total == pytest.approx(1)


def test_shared_document_scores_match_reference(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_shared_rows(small_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceLanguageModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    actual = collect_by_id(language_model_scores(spark, small_dir))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            reference.totals[()],
        )
        scores = row.n_tokens, row.n_known, row.base_score, row.score
        assert scores == pytest.approx(reference.scores(texts[doc_id]))


@pytest.mark.parametrize("order", [2, 4])
def test_saved_model_scores_unseen_and_edge_case_texts(spark, output_dir, order):
    train_texts = [
        None,
        "",
        "one",
        "One two",
        "one two",
        "la la " * 500,
        generate_text(99, 8000, "ka lo mi"),
    ]
    train_texts += [generate_text(seed, 40, "ka lo") for seed in range(50)]
    train_language_model(
        table(spark, list(enumerate(train_texts))), output_dir, order, block_bytes=6000
    )
    texts = (
        train_texts
        + ["new", "one new two", "one two one"]
        + [generate_text(i, 200) for i in range(100)]
    )
    rows = [*enumerate(texts), (2, "one"), (None, "two")]
    model = load_language_model(spark, output_dir)
    result_df = score_texts(table(spark, rows), model, block_bytes=4000)
    reference = ReferenceLanguageModel(train_texts, order)
    expected = sort_rows((doc_id, *reference.scores(text)) for doc_id, text in rows)
    assert to_sorted_tuples(result_df) == [pytest.approx(row) for row in expected]
    with pytest.raises(FileExistsError):
        train_language_model(table(spark, []), output_dir)


def test_skewed_bigram_is_aggregated_across_partitions(spark, output_dir, monkeypatch):
    original_counted_ngrams = language_model._counted_ngrams
    partition_sizes = []

    def counted_ngrams_spy(*args):
        batches_df = original_counted_ngrams(*args)
        partition_sizes.extend(
            batches_df.groupBy("route", "part").agg(F.sum("parcel.size")).collect()
        )
        return batches_df

    monkeypatch.setattr(language_model, "_counted_ngrams", counted_ngrams_spy)
    texts = [
        " ".join(f"of the {word}" for word in generate_text(seed, 30).split())
        for seed in range(300)
    ]
    documents_df = table(spark, list(enumerate(texts)))
    model = train_language_model(documents_df, output_dir, block_bytes=3000)

    shard_sizes = Counter()
    for shard, _, size in partition_sizes:
        shard_sizes[shard] += size
    assert max(shard_sizes.values()) > shard_sizes.total() / 4
    assert max(size for _, _, size in partition_sizes) < max(shard_sizes.values()) / 3
    reference = ReferenceLanguageModel(texts)
    expected = [
        pytest.approx((i, *reference.scores(text))) for i, text in enumerate(texts)
    ]
    assert to_sorted_tuples(score_texts(documents_df, model)) == expected


def test_empty_tables(spark, output_dir):
    model = train_language_model(table(spark, []), output_dir)
    assert score_texts(table(spark, []), model).collect() == []
    assert to_sorted_tuples(score_texts(table(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
