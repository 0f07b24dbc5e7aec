"""Build a corpus vocabulary with word counts and ids, and map words to their vocabulary entries.

The vocabulary grows with the corpus, so it is never broadcast. Texts are batched into *blocks*, and
only a block's distinct words are shuffled, as packed payloads, to hash-partitioned vocabulary shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from motorledger.llm.arrays import lengths_to_offsets
from motorledger.llm.batches import rebatch_by_text_size
from motorledger.llm.parcels import (
    ROUTED_PAYLOAD_SCHEMA,
    PAYLOAD_SCHEMA,
    pack_records,
    sort_routes,
    unpack_records,
    decompress_payloads,
    compress_payloads,
)
from motorledger.llm.texts import (
    buffer_to_strings,
    hash_strings,
    strings_to_buffer,
    split_words,
    add_boundary_markers,
)

# Terminates each text and is the context of its first word. It is whitespace, so no word equals it.
END_TOKEN = b"\n"
# Lookup result for each word of a block. All fields are 0 for an out-of-vocabulary word.
VOCAB_ENTRY_DTYPE = np.dtype([("id", "<i8"), ("count", "<i8"), ("backoff", "u1")])
_BLOCK_SCHEMA = f"""doc_ids array<long>, lengths array<long>, tokens {PAYLOAD_SCHEMA},
    words array<struct<route: long, words: {PAYLOAD_SCHEMA}, counts: {PAYLOAD_SCHEMA}>>"""


def tokenize_into_blocks(
    texts: DataFrame, num_shards: int, block_bytes: int
) -> DataFrame:
    """Return one row per block of whole texts, with ``tokens`` indexing its distinct ``words``.

    Materialize the result before reusing it, because the ``block`` ids are nondeterministic.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_block(chunk, num_shards)
            for chunk in rebatch_by_text_size(batches, block_bytes)
        )

    return texts.mapInArrow(encode_batches, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def build_vocabulary(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Return ``route``, ``word``, ``id`` and ``count`` rows. Frequent words get low ids, from 1."""

    def build_shard(payloads: pa.Table) -> pa.Table:
        words = split_words(decompress_payloads(payloads["words"]), b" ", lower=False)
        counts = np.zeros(len(words.distinct), np.int64)
        np.add.at(
            counts, words.ids, unpack_records(payloads["counts"], np.dtype("<i8"))
        )
        routes = np.full(len(counts), payloads["route"][0].as_py())
        distinct_words = words.distinct.cast(pa.binary())
        shard = pa.table({"route": routes, "word": distinct_words, "count": counts})
        shard = shard.sort_by([("count", "descending"), ("word", "ascending")])
        return shard.append_column(
            "id", pa.array(1 + routes + num_shards * np.arange(len(counts)))
        )

    schema = "route long, word binary, count long, id long"
    return (
        blocks.select(inline("words"))
        .groupBy("route")
        .applyInArrow(build_shard, schema)
    )


def look_up_words(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each ``block``'s packed vocabulary ``entries``, aligned with its distinct words."""

    def look_up_in_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        words = split_words(
            decompress_payloads(shard_requests["words"]), b" ", lower=False
        )
        indices = pc.index_in(
            words.distinct, value_set=shard["word"].cast(pa.large_binary())
        )
        fields = [
            shard[name].take(indices).fill_null(0).to_numpy()
            for name in VOCAB_ENTRY_DTYPE.names
        ]
        payloads = pack_records(
            np.rec.fromarrays(fields, VOCAB_ENTRY_DTYPE).take(words.ids),
            lengths_to_offsets(words.counts),
        )
        return shard_requests.select(["block", "route"]).append_column(
            "parcel", payloads
        )

    requests = blocks.select("block", inline("words")).drop("counts")
    cogrouped = requests.groupBy("route").cogroup(vocabulary.groupBy("route"))
    responses = cogrouped.applyInArrow(
        look_up_in_shard, f"block long, {ROUTED_PAYLOAD_SCHEMA}"
    )
    sorted_payloads = sort_array(collect_list(struct("route", "parcel")))
    return responses.groupBy("block").agg(sorted_payloads["parcel"].alias("entries"))


def _encode_block(texts: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    words = split_words(texts["text"])
    distinct_words = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], pa.large_binary())]
    )
    order, routes, bounds = sort_routes(hash_strings(distinct_words) % num_shards)
    tokens = np.insert(
        words.ids, lengths_to_offsets(words.counts)[1:], len(words.distinct)
    )
    tokens = np.argsort(order).astype("<u4")[tokens]
    data, offsets = strings_to_buffer(
        add_boundary_markers(distinct_words.take(order), b"", b" ")
    )
    shard_arrays = [
        routes,
        compress_payloads(buffer_to_strings(data, offsets[bounds])),
        pack_records(np.bincount(tokens), bounds),
    ]
    return pa.record_batch(
        {
            "doc_ids": _wrap_as_list_array(texts["doc_id"]),
            "lengths": _wrap_as_list_array(pa.array(words.counts + 1)),
            "tokens": pack_records(tokens),
            "words": _wrap_as_list_array(
                pa.StructArray.from_arrays(shard_arrays, ["route", "words", "counts"])
            ),
        }
    )


def _wrap_as_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
