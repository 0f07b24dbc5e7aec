"""Allow or block URLs using rules, falling back to logistic regression when no rule matches.

The model uses hashed character n-grams of the host and path as features, so it also catches hosts
that are not yet on any blocklist.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from motorledger.llm.arrays import run_start_mask
from motorledger.llm.batches import MEGABYTE, map_texts
from motorledger.llm.texts import hashed_ngrams, add_boundary_markers

ALLOW, BLOCK = "allow", "block"
NGRAM_ORDERS = (3, 4, 5)
# Host and path have 2**_HASH_BITS features each, for a model size of 2 MB.
_HASH_BITS = 17
_INTERCEPT_INDEX = 2 << _HASH_BITS
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_GRADIENT_TOLERANCE = 1e-6
_NUM_FOLDS = 5
_THRESHOLDS = np.arange(1, 20) / 20


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted logistic regression model and its cross-validated error rates on held-out hosts.

    Attributes:
        weights: The host n-gram weights, the path n-gram weights and the intercept.
        threshold: The probability above which a URL is blocked.
        wrongly_blocked: False positive rate: the fraction of ``allow`` examples that were blocked.
        missed: False negative rate: the fraction of ``block`` examples that were allowed.
    """

    weights: Broadcast
    threshold: float = 0.5
    wrongly_blocked: float = 0.0
    missed: float = 0.0

    def block_probability(self, url: Column) -> Column:
        """Predict each URL's block probability, using only the intercept if it has no host or path."""
        weights = self.weights

        def predict(addresses: pa.Array) -> pa.Array:
            row, feature, value = _build_features(addresses)
            return pa.array(_sigmoid(np.bincount(row, value * weights.value[feature])))

        return map_texts(
            concat(*extract_host_and_path(url)), predict, "double", MEGABYTE // 2
        )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (from the first ``://`` up to ``/``, ASCII-lowercased) and the path.

    Both end at ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, i)
        for i in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def train_url_classifier(
    examples: DataFrame,
    ridges: Sequence[float] = (1e-2, 1e-3, 1e-4),
    false_positive_cost: float = 2.0,
    max_examples: int = 20_000,
) -> UrlClassifier:
    """Tune the L2 penalty and threshold by host-grouped cross-validation, then fit on all examples.

    Rows with a verdict other than ``allow`` or ``block`` are ignored, and duplicates count once.
    With no examples, every URL gets probability 0.5 and is allowed.

    Args:
        examples: Rows of ``url`` and ``verdict``.
        ridges: Positive candidate L2 penalties. The one with the lowest held-out log loss is used.
        false_positive_cost: Cost of a wrongly blocked URL relative to a missed one. The threshold
            with the lowest held-out cost is used, with ties going to the one closest to 0.5.
        max_examples: Maximum number of examples collected to the driver, sampled by hash.
    """
    if min(ridges) <= 0:
        raise ValueError("ridges must be positive")
    host, path = extract_host_and_path(col("url"))
    labelled = examples.where(col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("address"),
        "verdict",
        (crc32(host) % _NUM_FOLDS).alias("fold"),
    )
    sample_df = (
        labelled.distinct().orderBy(xxhash64("address", "verdict")).limit(max_examples)
    )
    sample = sample_df.toArrow()
    broadcast = examples.sparkSession.sparkContext.broadcast
    if not sample.num_rows:
        return UrlClassifier(broadcast(np.zeros(_INTERCEPT_INDEX + 1)))

    matrix = _build_features(sample["address"].combine_chunks())
    labels = sample["verdict"].to_numpy() == BLOCK
    margins = {
        r: _held_out_margins(matrix, labels, sample["fold"].to_numpy(), r)
        for r in ridges
    }
    best_ridge = min(
        ridges,
        key=lambda r: np.logaddexp(0, np.where(labels, -1, 1) * margins[r]).sum(),
    )
    predictions = _sigmoid(margins[best_ridge]) > _THRESHOLDS[:, None]
    false_positives = (predictions & ~labels).sum(axis=1)
    false_negatives = (~predictions & labels).sum(axis=1)
    best_index = np.lexsort(
        [
            np.abs(_THRESHOLDS - 0.5),
            false_positive_cost * false_positives + false_negatives,
        ]
    )[0]
    weights = _fit_subset(matrix, labels, np.ones(len(labels), bool), best_ridge)
    error_rates = false_positives[best_index] / max(
        (~labels).sum(), 1
    ), false_negatives[best_index] / max(labels.sum(), 1)
    return UrlClassifier(
        broadcast(weights), *map(float, (_THRESHOLDS[best_index], *error_rates))
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Mapping[str, str] | None = None,
    block_threshold: float | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    All rows are kept, including duplicates, and existing columns with those names are overwritten.
    A null, empty or malformed URL matches no rule and falls back to the classifier. Long URLs are
    processed in full, in linear time. The input may be empty, and no shuffle is required.

    Args:
        pages: Rows with a ``url``.
        classifier: The model used when no rule matches.
        rules: Verdicts by host and path prefix, such as ``{"example.net/en/": "allow"}``. A rule
            also matches subdomains. The longest matching rule wins, then the longer host.
        block_threshold: The probability above which to block. Defaults to ``classifier.threshold``.
    """
    rules = dict(rules or {})
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError("a rule maps 'host/path' to 'allow' or 'block'")
    host, path = extract_host_and_path(col("url"))
    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    )
    rule_matches = [when(_matches_rule(rule), rule) for rule in rules_by_priority]
    rule_verdicts = [
        when(col("rule") == rule, verdict) for rule, verdict in rules.items()
    ]
    threshold = classifier.threshold if block_threshold is None else block_threshold
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", coalesce(*rule_matches, lit(None).cast("string")))
        .withColumn("block_probability", classifier.block_probability(col("url")))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def fit_logistic(
    row: np.ndarray,
    column: np.ndarray,
    value: np.ndarray,
    labels: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Minimize L2-regularized log loss on a COO matrix by Nesterov accelerated gradient descent."""
    lipschitz = np.bincount(row, value**2).max() / 4 + ridge
    momentum = (lipschitz**0.5 - ridge**0.5) / (lipschitz**0.5 + ridge**0.5)
    weights = lookahead = np.zeros(column.max() + 1)
    while True:
        residuals = _sigmoid(np.bincount(row, value * lookahead[column])) - labels
        gradient = (
            np.bincount(column, value * residuals[row]) / len(labels)
            + ridge * lookahead
        )
        if np.square(gradient).sum() < _GRADIENT_TOLERANCE**2:
            return lookahead
        next_weights = lookahead - gradient / lipschitz
        weights, lookahead = next_weights, next_weights + momentum * (
            next_weights - weights
        )


def _fit_subset(
    matrix: Sequence[np.ndarray],
    labels: np.ndarray,
    train_mask: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit on the examples selected by ``train_mask`` and return the full weight vector."""
    weights = np.zeros(_INTERCEPT_INDEX + 1)
    if train_mask.any():
        row, feature, value = (entries[train_mask[matrix[0]]] for entries in matrix)
        active_features, column = np.unique(feature, return_inverse=True)
        weights[active_features] = fit_logistic(
            np.cumsum(train_mask)[row] - 1, column, value, labels[train_mask], ridge
        )
    return weights


def _held_out_margins(
    matrix: Sequence[np.ndarray], labels: np.ndarray, folds: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the out-of-fold log odds of each example."""
    (row, feature, value), margins = matrix, np.zeros(len(labels))
    for fold in np.unique(folds):
        weights = _fit_subset(matrix, labels, folds != fold, ridge)
        margins[folds == fold] = np.bincount(row, value * weights[feature])[
            folds == fold
        ]
    return margins


def _matches_rule(rule: str) -> Column:
    domain, _, path = rule.partition("/")
    in_domain = (col("host") == domain) | col("host").endswith(f".{domain}")
    return in_domain & col("path").startswith(f"/{path}")


def _build_features(addresses: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a COO matrix of an intercept and separately L2-normalized host and path n-grams."""
    num_rows = len(addresses)
    entries = [
        (np.arange(num_rows), np.full(num_rows, _INTERCEPT_INDEX), np.ones(num_rows))
    ]
    parts = pc.extract_regex(addresses, "(?s)(?P<host>[^/]*)(?P<path>.*)").flatten()
    for part_index, part in enumerate(parts):
        row, bucket = hashed_ngrams(
            add_boundary_markers(part, b".", b"."), NGRAM_ORDERS, _HASH_BITS
        )
        packed_keys = np.sort(row << _HASH_BITS | bucket)
        row, bucket = np.divmod(
            packed_keys[run_start_mask(packed_keys)], 1 << _HASH_BITS
        )
        entries.append(
            (row, bucket + (part_index << _HASH_BITS), np.bincount(row)[row] ** -0.5)
        )
    return tuple(map(np.concatenate, zip(*entries)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
