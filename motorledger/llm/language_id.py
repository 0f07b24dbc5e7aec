"""Language identification for texts that may mix languages.

See Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (TACL 2014). Each language is a distribution over hashed byte n-grams, which gives every
word a likelihood in every language. A text is modelled as a mixture: expectation-maximisation (EM)
estimates each language's share of the words, and a language is selected only if it raises the log
likelihood by more than a penalty.

Any number of languages is supported. They are stored and scored in blocks, and each block competes
only with the languages selected from earlier blocks, so memory does not grow with their number.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from motorledger.llm.arrays import lengths_to_offsets
from motorledger.llm.batches import MEGABYTE, map_texts, rebatch_by_text_size
from motorledger.llm.storage import stored_briefly
from motorledger.llm.texts import hashed_ngrams, split_words, add_boundary_markers

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
# Probability mass that each language spreads uniformly over all buckets. Unlike additive smoothing,
# this gives an unseen n-gram the same likelihood regardless of a language's training set size.
_UNSEEN_PROBABILITY_MASS = 0.01
# Floor on relative likelihoods, so no single word favours a language by more than a million to one.
_MIN_LIKELIHOOD = 1e-6
# EM stops for a text when an iteration improves the log likelihood per word by less than this.
_TOLERANCE = 1e-4
_RESULT_SCHEMA = "struct<lang: string, score: double, mixture: map<string, double>>"


class _LanguageProfile(NamedTuple):
    """A language's non-empty hash buckets and their log probabilities."""

    buckets: np.ndarray
    logs: np.ndarray

    def table(self, hash_bits: int) -> np.ndarray:
        table = np.full(
            1 << hash_bits,
            np.log(_UNSEEN_PROBABILITY_MASS / (1 << hash_bits)),
            np.float32,
        )
        table[self.buckets] = self.logs
        return table


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: the sorted languages and one broadcast variable per block of profiles."""

    languages: tuple[str, ...]
    blocks: tuple[Broadcast, ...]
    hash_bits: int

    def identify(
        self, text: Column, penalty: float = 10.0, word_penalty: float = 0.02
    ) -> Column:
        """Return a struct column with each text's primary ``lang``, ``score`` and ``mixture``.

        The mixture maps the selected languages to their shares of the words, and the score is the
        share of the primary language. Ties go to the language that sorts first. A text that is null
        or has no letters gets ``und`` with score 0 and an empty mixture, as does every text if the
        model has no languages. Texts are not truncated; memory use is a few numbers per word for
        each language in a block. The input may be empty. Nothing is shuffled, and no other column
        is read.

        Args:
            text: The text column.
            penalty: Log likelihood gain required to select an additional language.
            word_penalty: Extra gain required per word of the text.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def identify_chunk(texts: pa.Array) -> pa.Array:
            has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            lang_ids, weights = np.zeros((1, 0), int), np.zeros((1, 0))
            if self.languages and has_letters.true_count:
                lang_ids, weights = self._select(
                    texts.filter(has_letters), penalty, word_penalty
                )
            is_scored = has_letters.to_numpy(zero_copy_only=False) & bool(
                self.languages
            )
            results = _build_result_array(
                *(np.pad(x, ((0, 0), (1, 0))) for x in (lang_ids, weights)), labels
            )
            return results.take(np.cumsum(is_scored) * is_scored)

        block_size = len(self.blocks[0].value) if self.blocks else 0
        return map_texts(
            text, identify_chunk, _RESULT_SCHEMA, 8 * MEGABYTE // (block_size + 1)
        )

    def _select(
        self, texts: pa.Array, penalty: float, word_penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected language indices (ascending) and weights, one column per text."""
        words = split_words(texts, _SEPARATORS)
        word_idx, buckets = _hash_word_ngrams(words.distinct, self.hash_bits)
        penalties = penalty + word_penalty * words.counts
        lang_ids = np.zeros((0, len(texts)), int)
        weights = np.zeros((0, len(texts)))
        likelihoods, max_log_prob, lang_offset = (
            np.zeros((0, len(words.ids)), np.float32),
            -np.inf,
            0,
        )
        for block in self.blocks:
            tables = (
                _LanguageProfile(*profile).table(self.hash_bits)
                for profile in block.value
            )
            # All n-gram orders cover the same bytes, so average their log probabilities.
            log_probs = np.stack(
                [np.bincount(word_idx, t[buckets]) for t in tables]
            ) / len(NGRAM_ORDERS)
            # Scale each word's likelihoods relative to its most likely language so far.
            prev_max, max_log_prob = max_log_prob, np.maximum(
                max_log_prob, log_probs.max(axis=0)
            )
            block_probs, rescale = (
                np.exp(x - max_log_prob).astype(np.float32)
                for x in (log_probs, prev_max)
            )
            likelihoods = np.concatenate(
                [likelihoods * rescale[words.ids], block_probs.take(words.ids, axis=1)]
            )
            np.maximum(likelihoods, _MIN_LIKELIHOOD, out=likelihoods)

            candidate_ids = np.tile(
                np.arange(lang_offset, lang_offset + len(log_probs))[:, None],
                len(texts),
            )
            allowed = np.concatenate([weights > 0, np.ones(candidate_ids.shape, bool)])
            weights = select_mixtures(likelihoods, words.counts, penalties, allowed)
            selected_idx = np.argsort(weights == 0, axis=0, kind="stable")[
                : (weights > 0).sum(axis=0).max()
            ]
            lang_ids = np.take_along_axis(
                np.concatenate([lang_ids, candidate_ids]), selected_idx, axis=0
            )
            weights = np.take_along_axis(weights, selected_idx, axis=0)
            lang_offset = lang_offset + len(log_probs)
            likelihoods = np.take_along_axis(
                likelihoods, np.repeat(selected_idx, words.counts, axis=1), axis=0
            )
        return lang_ids, weights


def train_language_identifier(
    documents: DataFrame, hash_bits: int = 16, block_size: int = 32
) -> LanguageIdentifier:
    """Train an identifier by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with a null language are skipped, duplicate rows count each time and other columns are
    ignored. Each task pre-aggregates its counts, so a dominant language does not cause skew.

    Args:
        documents: The labelled texts. May be empty.
        hash_bits: N-grams are hashed into 2**hash_bits buckets; only non-empty ones are stored.
        block_size: Number of languages per block. Together with ``hash_bits`` it bounds how much is
            collected and broadcast at once (16 MB by default).
    """
    labelled = documents.select(col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    languages = tuple(
        sorted(row.lang for row in labelled.select("lang").distinct().collect())
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(float)
        for chunk in rebatch_by_text_size(batches, 2 * MEGABYTE):
            for lang in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                words = split_words(texts, _SEPARATORS)
                word_idx, buckets = _hash_word_ngrams(words.distinct, hash_bits)
                frequencies = np.bincount(words.ids)[word_idx]
                counts[lang.as_py()] += np.bincount(
                    buckets, frequencies, 1 << hash_bits
                )
                if len(counts) > block_size:
                    yield _nonzero_counts_batch(*counts.popitem())
        yield from map(_nonzero_counts_batch, counts, counts.values())

    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket int, count double"
    )
    broadcast = documents.sparkSession.sparkContext.broadcast
    bucket_counts = partial_counts.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )
    with stored_briefly(bucket_counts) as totals:
        blocks = (
            languages[start : start + block_size]
            for start in range(0, len(languages), block_size)
        )
        profiles = tuple(
            broadcast(_build_profiles(totals, block, hash_bits)) for block in blocks
        )
    return LanguageIdentifier(languages, profiles, hash_bits)


def select_mixtures(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    penalties: np.ndarray,
    allowed: np.ndarray,
) -> np.ndarray:
    """Return the mixture weight of each language (row) in each text (column); 0 if not selected.

    Selection is greedy, in descending order of weight in the full mixture of allowed languages.
    Each candidate is tried both as an addition and as a replacement for the lowest-weight selected
    language. The full mixture also gives an upper bound on the log likelihood, which lets most
    texts stop early.

    Args:
        likelihoods: A languages-by-words matrix, with the words of all texts concatenated.
        counts: Number of words in each text, at least one.
        penalties: Log likelihood gain required to add a language, per text.
        allowed: A languages-by-texts mask of the languages that each text may select.
    """
    initial_mask = np.zeros((len(likelihoods), len(counts)), bool)
    full_weights, upper_bound = fit_mixtures(likelihoods, counts, allowed)
    top_lang, *candidates = np.argsort(-full_weights, axis=0, kind="stable")
    initial_mask[top_lang, np.arange(len(counts))] = True
    weights, log_lik = fit_mixtures(likelihoods, counts, initial_mask)
    for candidate in candidates:
        can_improve = (upper_bound - log_lik > penalties) | (
            (weights > 0).sum(axis=0) > 1
        )
        can_improve &= allowed[candidate, np.arange(len(counts))]
        if not can_improve.any():
            continue
        active = np.flatnonzero(can_improve)
        positions = np.arange(can_improve.sum())
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, counts), axis=1
        )
        add_mask = weights[:, active] > 0
        min_weight_lang = np.where(add_mask, weights[:, active], np.inf).argmin(axis=0)
        add_mask[candidate[active], positions] = True
        swap_mask = add_mask.copy()
        swap_mask[min_weight_lang, positions] = False
        for trial_mask in (add_mask, swap_mask):
            new_weights, new_log_lik = fit_mixtures(
                active_likelihoods, counts[active], trial_mask
            )
            num_added = trial_mask.sum(axis=0) - (weights[:, active] > 0).sum(axis=0)
            better = new_log_lik - log_lik[active] > num_added * penalties[active]
            weights[:, active[better]], log_lik[active[better]] = (
                new_weights[:, better],
                new_log_lik[better],
            )
    return weights


def fit_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return the weights and log likelihoods."""
    weights = allowed / allowed.sum(axis=0)
    log_lik = np.full(len(counts), -np.inf)
    active = np.arange(len(counts))
    while len(active):
        starts = lengths_to_offsets(counts)[:-1]
        joint = (
            np.repeat(weights[:, active].astype(np.float32), counts, axis=1)
            * likelihoods
        )
        marginal = joint.sum(axis=0)
        expected_counts = np.add.reduceat(joint / marginal, starts, axis=1).astype(
            np.float64
        )
        weights[:, active] = expected_counts / expected_counts.sum(axis=0)
        new_log_lik = np.add.reduceat(np.log(marginal), starts)
        improving = new_log_lik - log_lik[active] > _TOLERANCE * counts
        log_lik[active] = new_log_lik
        if not improving.all():
            likelihoods = likelihoods.compress(np.repeat(improving, counts), axis=1)
            active = active[improving]
            counts = counts[improving]
    return weights, log_lik


def _hash_word_ngrams(words: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return hashed_ngrams(
        add_boundary_markers(words, b" ", b" "), NGRAM_ORDERS, hash_bits
    )


def _nonzero_counts_batch(lang: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts).astype(np.int32)
    labels = pa.repeat(lang, len(buckets))
    return pa.record_batch(
        {"lang": labels, "bucket": buckets, "count": counts[buckets]}
    )


def _build_profiles(
    totals: DataFrame, languages: Sequence[str], hash_bits: int
) -> list[tuple]:
    bucket_counts = totals.where(col("lang").isin(*languages)).toArrow()
    profiles = []
    for lang in languages:
        lang_counts = bucket_counts.filter(pc.equal(bucket_counts["lang"], lang))
        probs = lang_counts["count"].to_numpy() / max(
            lang_counts["count"].to_numpy().sum(), 1
        )
        log_probs = np.log(
            (1 - _UNSEEN_PROBABILITY_MASS) * probs
            + _UNSEEN_PROBABILITY_MASS / (1 << hash_bits)
        )
        profiles.append(
            (lang_counts["bucket"].to_numpy(), log_probs.astype(np.float32))
        )
    return profiles


def _build_result_array(
    lang_ids: np.ndarray, weights: np.ndarray, labels: pa.Array
) -> pa.Array:
    lang_ids, weights = lang_ids.T, weights.T
    score = weights.max(axis=1)
    top_lang = lang_ids[np.arange(len(score)), weights.argmax(axis=1)]
    primary_lang = np.where(score > 0, top_lang, len(labels) - 1)
    offsets = lengths_to_offsets(np.count_nonzero(weights, axis=1)).astype(np.int32)
    mixture = pa.MapArray.from_arrays(
        offsets, labels.take(lang_ids[weights > 0]), weights[weights > 0]
    )
    fields = [labels.take(primary_lang), score, mixture]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "mixture"])
