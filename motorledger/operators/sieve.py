"""Bloom filter joins that avoid shuffling unmatched rows when the match rate is low.

A Bloom filter on the lookup table's join keys identifies rows that cannot match. Those rows skip
the shuffle, and the rest go through the exact join. The filter is a table of at most 32 MB, sized
for about 30 million keys. More keys raise the false positive rate but do not affect the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from motorledger.operators.scratch import materialize
from motorledger.operators.skew import (
    balanced_lookup,
    broadcast_threshold,
    is_broadcastable,
)

# Blocked Bloom filter: each key sets bits in one 64-bit word, and each row stores a page of words.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 5
_WORDS_PER_PAGE = 64
_MOST_PAGES = 2**16


def prefiltered_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "left",
    *,
    nulls_match: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join like ``balanced_lookup``, but shuffle only the rows that may match a large table.

    A left join scans ``rows`` twice, so it should be cheap to compute. Pass ``keys`` if there is a
    cheaper source of join keys than ``table``; it must contain all of the table's ``on`` values.
    The Bloom filter is skipped if broadcasts are disabled for the session.
    """
    keys = (keys or table).select(on)
    can_prefilter = (
        not rows.isStreaming and keys.schema[on].dataType == rows.schema[on].dataType
    )
    if (
        not can_prefilter
        or broadcast_threshold(rows.sparkSession) < 0
        or is_broadcastable(table)
    ):
        return balanced_lookup(rows, table, on, how, nulls_match=nulls_match)
    candidates, unmatched = _split_by_key_filter(
        rows, keys if nulls_match else keys.dropna(), on
    )
    joined = balanced_lookup(candidates, table, on, how, nulls_match=nulls_match)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _split_by_key_filter(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches with a Bloom filter on ``keys``."""
    num_pages = min(keys.count() // (_KEYS_PER_WORD * _WORDS_PER_PAGE) + 1, _MOST_PAGES)
    key_hash = col("_hash")
    one = lit(1).cast("long")
    page_index = pmod(shiftright(key_hash, 6), lit(num_pages))
    word_index = pmod(key_hash, lit(_WORDS_PER_PAGE)).cast("int")
    bit_positions = (
        shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    key_mask = reduce(Column.bitwiseOR, bit_masks)

    word_indices = sequence(lit(0), lit(_WORDS_PER_PAGE - 1))
    bloom_filter = materialize(
        keys.select(xxhash64(on).alias("_hash"))
        .groupBy(page_index.alias("_page"), word_index.alias("word"))
        .agg(bit_or(key_mask).alias("bits"))
        .groupBy("_page")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
        .select(
            "_page", transform(word_indices, lambda n: col("words")[n]).alias("_words")
        )
    )
    probe_df = rows.withColumn("_hash", xxhash64(on))
    probe_df = probe_df.join(
        broadcast(bloom_filter), page_index == col("_page"), "left"
    )
    may_match = coalesce(
        get("_words", word_index).bitwiseAND(key_mask) == key_mask, lit(False)
    )
    return tuple(
        probe_df.where(condition).drop("_hash", *bloom_filter.columns)
        for condition in (may_match, ~may_match)
    )
