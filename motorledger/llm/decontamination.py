"""Find benchmark passages in training texts by winnowing, using only built-in Spark functions.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(SIGMOD 2003). Only the minimum k-gram hash in each sliding window is kept, so two texts that share
a full window share a fingerprint. Texts are joined on fingerprint, and each match is extended in
both directions by comparing the actual words. The result is exact: no window is missed, and hash
collisions cause no false positives.

The corpus is scanned once. Its fingerprints are prefiltered with a bounded-size Bloom filter of the
benchmark fingerprints, and only those that pass carry their context words into the join.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_min,
    array_position,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from motorledger.llm.storage import materialize
from motorledger.operators.skew import balanced_lookup

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The `mark` column packs a k-gram's position into these low bits of its hash, so min gives both.
_POSITION_MASK = (1 << 31) - 1
# The fraction of a window that a k-gram covers: 8 of 13 words, which keeps 2 in 7 fingerprints.
_NGRAM_RATIO = 0.6
# Maximum number of 64-bit Bloom filter rows, and probes per fingerprint. Six million fingerprints
# give a 2% false positive rate.
_SIEVE_ROWS, _SIEVE_PROBES = 1 << 20, 3
_TEXT_COLUMNS = ["doc_id", "version", "n_words"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    contaminated_percent: int = 5,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Report the words of each document that are covered by a matching benchmark window.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. ASCII
    letters are lowercased, and non-alphanumeric ASCII characters separate words.

    Null and empty texts have no words and match nothing. Rows are deduplicated on id and text, and
    a null id is treated like any other id. Items that share an id count once, and an item with a
    null id still matches words but is not listed. A long text is processed as one array of words in
    a single task, in linear time. Either table may be empty, and extra columns are ignored.

    Args:
        documents: Rows of ``doc_id`` and ``text``.
        benchmark: Rows of ``item_id`` and ``text``.
        window: Number of words in a window.
        contaminated_percent: Minimum percentage of matched words for a document to be flagged as
            contaminated. At least one match is always required.
        broadcast_bytes: Maximum estimated size at which the benchmark index is broadcast. Above it,
            a shuffle join is used, with skewed fingerprints split across partitions.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (maximal runs of matched words, as 0-based
        half-open ranges from ``start`` to ``end``), sorted ``item_ids``, and ``contaminated``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    index, spans = _build_benchmark_index(benchmark, window)
    prefiltered = _prefilter_fingerprints(documents, index, spans, window)
    candidates = prefiltered.dropna(subset="fingerprint")
    if _estimate_index_bytes(index, window) <= broadcast_bytes:
        matches = candidates.join(broadcast(index), "fingerprint")
    else:
        matches = balanced_lookup(
            candidates, index, "fingerprint", "inner", spread_by="doc_id"
        )
    doc_matches = _aggregate_matches(
        _extend_matches(matches).unionByName(
            prefiltered.select(*_TEXT_COLUMNS), allowMissingColumns=True
        )
    )
    n_hit = size("hit").cast("long")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= contaminated_percent * col("n_words")
    )
    return doc_matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        _positions_to_spans(col("hit")).alias("spans"),
        "item_ids",
        is_contaminated.alias("contaminated"),
    )


def _words(text: str) -> Column:
    non_null_text = coalesce(text, lit(""))
    lowercased = translate(
        non_null_text, string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _build_benchmark_index(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark's fingerprint index and the sliding window sizes used to build it.

    A short item needs a shorter sliding window, which yields more fingerprints that are also less
    selective. Each item is therefore indexed only at its own size. Rounding the shorter sizes down
    to powers of two limits the number of distinct sizes.
    """
    items = materialize(benchmark.select("item_id", _words("text").alias("words")))
    items = items.withColumn("needed", least(size("words"), lit(window))).where(
        "needed > 0"
    )
    lengths = [row.needed for row in items.select("needed").distinct().collect()] or [
        window
    ]
    span_by_length = {
        n: n if n == window else 1 << (n.bit_length() - 1) for n in lengths
    }
    spans = sorted(set(span_by_length.values()))

    def winnow_items(span: int) -> DataFrame:
        span_items = items.where(
            col("needed").isin([n for n in lengths if span_by_length[n] == span])
        )
        return _winnow_fingerprints(span_items, [span])

    index = _with_context_words(
        reduce(DataFrame.union, map(winnow_items, spans)), window
    )
    index = index.withColumnsRenamed({"before": "item_before", "after": "item_after"})
    return materialize(index.drop("slot", "position").distinct()), spans


def _prefilter_fingerprints(
    documents: DataFrame, index: DataFrame, spans: Sequence[int], window: int
) -> DataFrame:
    """Return the document fingerprints that pass the index's Bloom filter.

    Every document keeps at least one row, with a null fingerprint if necessary.
    """
    bloom_row, bit_mask = _bloom_filter_position(col("fingerprint"))
    bloom_filter = index.groupBy(bloom_row.alias("sieve_row")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    text_hash = xxhash64("text").alias("version")
    texts = documents.select("doc_id", text_hash, _words("text").alias("words"))
    fingerprints = _winnow_fingerprints(
        texts.withColumn("n_words", size("words").cast("long")), spans
    )

    bloom_row, bit_mask = _bloom_filter_position(
        col("mark").bitwiseAND(~_POSITION_MASK)
    )
    might_contain = col("sieve_bits").bitwiseAND(bit_mask) == bit_mask
    filtered = fingerprints.join(
        broadcast(bloom_filter), bloom_row == col("sieve_row"), "left"
    )
    filtered = filtered.where(might_contain | (zeroifnull("slot") == 0))
    filtered = filtered.select(
        *_TEXT_COLUMNS, "words", when(might_contain, col("mark")).alias("mark")
    )
    return materialize(_with_context_words(filtered, window))


def _bloom_filter_position(fingerprint: Column) -> tuple[Column, Column]:
    """Return the Bloom filter row and bit mask for a fingerprint."""
    hashed = xxhash64(fingerprint)
    one = lit(1).cast("long")
    bit_offsets = (
        shiftright(hashed, 58 - 6 * n).bitwiseAND(63) for n in range(_SIEVE_PROBES)
    )
    bits = (
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    return hashed.bitwiseAND(_SIEVE_ROWS - 1), reduce(Column.bitwiseOR, bits)


def _winnow_fingerprints(texts: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Winnow ``words`` into one row per fingerprint (``mark``), with its array index (``slot``).

    For each size in ``spans``, every run of that many words contains a fingerprint. A text without
    fingerprints gets a single row with nulls in both columns.
    """
    hashed = texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    ngram_sizes = {span: math.ceil(_NGRAM_RATIO * span) for span in spans}
    with_ngrams = hashed.withColumns(
        {f"marks_{span}": _ngram_fingerprints(k) for span, k in ngram_sizes.items()}
    )
    minima = [
        _window_minima(col(f"marks_{span}"), span - k + 1)
        for span, k in ngram_sizes.items()
    ]
    winnowed = with_ngrams.select(
        *texts.columns, array_distinct(concat(*minima)).alias("kept")
    )
    return winnowed.select(
        *texts.columns, posexplode_outer("kept").alias("slot", "mark")
    )


def _with_context_words(fingerprints: DataFrame, window: int) -> DataFrame:
    """Unpack ``mark`` and add up to one window of context words ``before`` and ``after`` it."""
    position = col("mark").bitwiseAND(_POSITION_MASK).cast("int")
    lookback = least(position, lit(window - 1))
    context_cols = {
        "fingerprint": col("mark").bitwiseAND(~_POSITION_MASK),
        "position": position,
        "before": F.slice("words", position - lookback + 1, lookback),
        "after": F.slice("words", position + 1, window),
    }
    return fingerprints.withColumns(context_cols).drop("words", "mark")


def _ngram_fingerprints(k: int) -> Column:
    def pack_fingerprint(_: Column, position: Column) -> Column:
        ngram_hash = xxhash64(F.slice("hashes", position + 1, k))
        return ngram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(position.cast("long"))

    return transform(_window_starts(col("hashes"), k), pack_fingerprint)


def _window_minima(values: Column, width: int) -> Column:
    starts = _window_starts(values, width)
    return transform(
        starts, lambda _, start: array_min(F.slice(values, start + 1, width))
    )


def _window_starts(values: Column, width: int) -> Column:
    return F.slice(values, 1, greatest(size(values) - width + 1, lit(0)))


def _estimate_index_bytes(index: DataFrame, window: int) -> int:
    """Estimate the index's in-memory size, allowing up to 16 bytes of overhead per word."""
    text = concat_ws("", col("item_id").cast("string"), "item_before", "item_after")
    return index.agg(F.sum(octet_length(text) + 32 * window + 128)).first()[0] or 0


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Add the ``span`` of equal words around each match, or null if it is shorter than a window."""

    def common_prefix_length(doc_words: Column, item_words: Column) -> Column:
        is_equal = zip_with(doc_words, item_words, lambda a, b: a.eqNullSafe(b))
        return array_position(array_append(is_equal, False), False) - 1

    start = col("position") - common_prefix_length(
        reverse("before"), reverse("item_before")
    )
    end = col("position") + common_prefix_length(col("after"), col("item_after"))
    extended = matches.withColumns({"start": start, "end": end})
    covers_window = col("end") - col("start") >= col("needed")
    return extended.withColumn("span", when(covers_window, struct("start", "end")))


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate to one row per text, with sorted matched positions (``hit``) and ``item_ids``."""
    matched_item = when(col("span").isNotNull(), col("item_id"))
    texts = matches.groupBy(*_TEXT_COLUMNS).agg(
        collect_set("span").alias("spans"),
        sort_array(collect_set(matched_item)).alias("item_ids"),
    )
    span_positions = transform(
        "spans", lambda span: sequence(span["start"], span["end"] - 1)
    )
    return texts.withColumn("hit", sort_array(array_distinct(flatten(span_positions))))


def _positions_to_spans(positions: Column) -> Column:
    run_starts = array_except(
        positions, transform(positions, lambda position: position + 1)
    )
    run_ends = array_except(
        positions, transform(positions, lambda position: position - 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
