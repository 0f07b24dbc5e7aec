"""A k-nearest-neighbours (k-NN) text quality classifier.

Each text is encoded as a hashed term frequency vector, then reduced to a few dimensions by latent
semantic analysis (LSA) fitted on the labelled texts. The labelled vectors are broadcast, and each
text is compared with all of them in batches by exact cosine similarity. Its score is the
similarity-weighted vote of its nearest neighbours.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from motorledger.llm.arrays import hash_rows, lengths_to_segment_ids, run_start_mask
from motorledger.llm.batches import MEGABYTE, map_texts
from motorledger.llm.texts import hash_strings, strings_to_buffer, split_words

_WORD_TERMS = 512
_SHAPE_TERMS = 256
# The last two terms are the repeated trigram count and a flag for texts with no words.
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2
_CHUNK_BYTES = MEGABYTE // 2
_TEXTS_PER_BLOCK = 256
# Word shapes preserve punctuation and map other characters to their character class.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: the broadcast term mean, latent axes, example unit vectors and labels."""

    examples: Broadcast

    def score(self, text: Column, neighbours: int = 15) -> Column:
        """Score each text's likelihood of being high quality, from 0 to 1, by k-NN vote.

        A null text is treated as empty. The score is 0.5 if there are no examples or none is
        similar. Long texts are processed in full, in linear time. The input may be empty. Scoring
        requires no shuffle and reads no other columns.
        """
        examples = self.examples

        def score_chunk(texts: pa.Array) -> pa.Array:
            mean, axes, vectors, labels = examples.value
            queries = _project_to_latent(compute_term_vectors(texts), mean, axes)
            return pa.array(knn_vote(queries, vectors, labels, neighbours))

        return map_texts(text, score_chunk, "double", _CHUNK_BYTES)


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 32,
) -> QualityClassifier:
    """Fit the latent axes on labelled texts and broadcast their vectors as the k-NN examples.

    Labels other than 0 and 1, and labels with null or unknown ids, are ignored. Duplicate ids are
    merged into one example, using the mean label and the lexicographically smallest text. Other
    columns are ignored.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``quality``, which is 1 for good and 0 for bad.
        max_examples: The maximum number of labelled texts, sampled by a hash of their id. Each
            example adds 3 KB on the driver during fitting and ``dimensions`` doubles to the
            broadcast.
        dimensions: The number of latent axes.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def serialize_term_vectors(chunk: pa.Array) -> pa.Array:
        return pa.array([vector.tobytes() for vector in compute_term_vectors(chunk)])

    terms_col = map_texts(
        col("text"), serialize_term_vectors, "binary", _CHUNK_BYTES
    ).alias("terms")
    sample = texts.select("doc_id", "label", terms_col).toArrow().sort_by("doc_id")
    term_vectors = (
        strings_to_buffer(sample["terms"])[0].view(np.float32).reshape(-1, NUM_TERMS)
    )
    mean, axes = _fit_latent_axes(term_vectors, dimensions)
    examples = (
        mean,
        axes,
        _project_to_latent(term_vectors, mean, axes),
        sample["label"].to_numpy(),
    )
    return QualityClassifier(documents.sparkSession.sparkContext.broadcast(examples))


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return each text's ``NUM_TERMS`` term frequencies, divided by word count and square-rooted.

    Each word contributes its hash, the hash of its shape, and whether it ends a trigram that has
    already occurred in the text.
    """
    words = split_words(texts, lower=False)
    text_ids = lengths_to_segment_ids(words.counts)
    word_terms = (hash_strings(words.distinct) % _WORD_TERMS).view(np.int64)
    shape_terms = (_hash_word_shapes(words.distinct) % _SHAPE_TERMS).view(
        np.int64
    ) + _WORD_TERMS
    indices = np.concatenate(
        [
            text_ids * NUM_TERMS + word_terms[words.ids],
            text_ids * NUM_TERMS + shape_terms[words.ids],
        ]
    )
    counts = (
        np.bincount(indices, minlength=len(texts) * NUM_TERMS)
        .astype(np.float32)
        .reshape(-1, NUM_TERMS)
    )

    trigrams = hash_rows([words.ids[:-2], words.ids[1:-1], words.ids[2:]]) >> 24
    trigrams = np.sort(
        (text_ids[2:] << 40 | trigrams.view(np.int64))[text_ids[:-2] == text_ids[2:]]
    )
    counts[:, -2] = np.bincount(
        trigrams[~run_start_mask(trigrams)] >> 40, minlength=len(texts)
    )
    counts[:, -1] = words.counts == 0
    return np.sqrt(counts / np.maximum(words.counts, 1).astype(np.float32)[:, None])


def knn_vote(
    queries: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Average the labels of each query's nearest examples, weighted by positive cosine similarity.

    Inputs must be unit vectors. Examples tied with the k-th neighbour are included, so the result
    does not depend on example order.
    """
    scores = np.full(len(queries), 0.5)
    if not len(examples):
        return scores
    kth_index = max(len(examples) - neighbours, 0)
    for start in range(0, len(queries), _TEXTS_PER_BLOCK):
        block = slice(start, start + _TEXTS_PER_BLOCK)
        similarities = queries[block] @ examples.T
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        weights = np.where(
            similarities >= np.maximum(kth_similarity - 1e-12, 0), similarities, 0
        )
        total_weight = weights.sum(axis=1)
        np.divide(
            weights @ labels, total_weight, out=scores[block], where=total_weight > 0
        )
    return np.minimum(scores, 1)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash the character classes of each word's first and last two bytes, and its length bucket."""
    data, offsets = strings_to_buffer(words)
    char_classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    first, last = offsets[:-1], offsets[1:] - 1
    positions = (first, np.minimum(first + 1, last), np.maximum(last - 1, first), last)
    return hash_rows(
        [
            *(char_classes[position] for position in positions),
            np.frexp(np.diff(offsets))[1],
        ]
    )


def _fit_latent_axes(
    term_vectors: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean term vector and the top right singular vectors of the centred data."""
    mean = term_vectors.sum(axis=0, dtype=np.float64) / max(len(term_vectors), 1)
    centred = term_vectors - mean
    eigenvalues, axes = np.linalg.eigh(centred.T @ centred)
    return mean, np.ascontiguousarray(axes[:, eigenvalues > 1e-9][:, -dimensions:])


def _project_to_latent(
    term_vectors: np.ndarray, mean: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    vectors = (term_vectors - mean) @ axes
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
