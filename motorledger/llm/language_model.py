"""Train an n-gram language model on a whole corpus, and score texts with it.

The model is interpolated absolute discounting (Ney, Essen and Kneser, 1994) over an additively
smoothed unigram distribution. Nothing is pruned, so it grows with the corpus, and no task ever
loads all of it. The model directory contains:

- ``vocabulary``: a Parquet table with the id, count and backoff of every word;
- ``tries``: the n-grams in Elias-Fano tries, hash-partitioned by their first two words, which
  spreads a frequent word over all shards and co-locates the continuations of a longer context;
- ``model.json``: the settings, written last.

During scoring, each block of texts looks up each of its distinct n-grams in one shard. The response
has the discounted probability and backoff weight of every prefix, and the values of adjacent
n-grams are combined into a token's probability.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from motorledger.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    splitmix64,
    encode_sort_keys,
    sort_and_group,
)
from motorledger.llm.batches import MEGABYTE, chunk_bounds
from motorledger.llm.ngram_trie import (
    CERTAIN,
    NO_WORD,
    PROBABILITIES,
    Trie,
    quantise,
    write_trie,
)
from motorledger.llm.parcels import (
    ROUTED_PAYLOAD_SCHEMA,
    deal,
    pack_records,
    uncompressed_sizes,
    sort_routes,
    unpack_records,
)
from motorledger.llm.storage import new_file, shard_count, materialize, stored_briefly
from motorledger.llm.vocabulary import (
    VOCAB_ENTRY_DTYPE,
    build_vocabulary,
    look_up_words,
    tokenize_into_blocks,
)
from motorledger.sinks.folder import HadoopFolder, task_filesystem

# Pseudocount added to every word, including the single unknown word.
ADDITIVE_SMOOTHING = 0.1
BLOCK_BYTES = 8 * MEGABYTE
# An n-gram payload is salted if it exceeds its block's mean payload size by this factor.
_OVERSIZE_FACTOR = 4
_FOLLOWERS_DTYPE = np.dtype([("rank", "<u4"), ("followers", "<u4")])
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A model's directory, settings and training counts of ``tokens`` and distinct ``words``."""

    folder: str
    order: int
    discount: float
    shards: int
    tokens: int
    words: int
    largest_id: int

    @property
    def ngram_type(self) -> np.dtype:
        """The dtype of an n-gram's word ids, using the smallest integer type that fits them."""
        return np.dtype((np.min_scalar_type(self.largest_id), (self.order,)))

    @property
    def counted_type(self) -> np.dtype:
        """The record dtype for an n-gram, its count and the count of its first word."""
        return np.dtype(
            [("ngram", self.ngram_type), ("count", "<i8"), ("first_count", "<f4")]
        )


class _Block(NamedTuple):
    """A block's vocabulary entries, tokens, and the n-gram starting just before each token."""

    entries: np.ndarray
    tokens: np.ndarray
    ngrams: np.ndarray
    ngram_of: np.ndarray
    routes: np.ndarray


def train_language_model(
    documents: DataFrame,
    model_dir: str,
    order: int = 3,
    discount: float = 0.9,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Count all n-grams in each full ``text`` and write the model.

    Texts are split on ASCII whitespace, with A to Z lower-cased, and an end-of-text token is
    appended. A null or empty text yields only that token. Duplicate rows count each time, and other
    columns are ignored. Empty input gives an empty vocabulary and probability 1 for every text.

    Args:
        documents: The corpus.
        model_dir: A new or empty directory accessible to all executors.
        order: Maximum n-gram length, at least 2.
        discount: Amount subtracted from each n-gram count to reserve probability mass for unseen
            n-grams, between 0 and 1.
        block_bytes: Approximate amount of text per shard, and held in memory by a task at once. It
            does not affect scores.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    folder = HadoopFolder(documents.sparkSession, model_dir)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    texts = documents.select(
        lit(None).cast("long").alias("doc_id"), col("text").cast("string")
    )
    num_shards = shard_count(texts, block_bytes)

    with ExitStack() as stack:
        with stored_briefly(
            tokenize_into_blocks(texts, num_shards, block_bytes)
        ) as blocks:
            words = stack.enter_context(
                stored_briefly(build_vocabulary(blocks, num_shards))
            )
            unsmoothed = words.withColumn("backoff", lit(CERTAIN))
            encoded = stack.enter_context(_encode_blocks(blocks, unsmoothed))
        vocab_stats = words.agg(F.sum("count"), count("*"), F.max("id")).first()
        model = LanguageModel(
            folder.path,
            order,
            discount,
            num_shards,
            *(stat or 0 for stat in vocab_stats),
        )
        followers = stack.enter_context(_write_tries(encoded, model, block_bytes))
        materialize(
            _with_backoffs(words, followers, discount), f"{folder.path}/vocabulary"
        )
    settings = {
        name: value for name, value in asdict(model).items() if name != "folder"
    }
    folder.create_text("model.json", json.dumps(settings))
    return model


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a trained model from ``model_dir``."""
    folder = HadoopFolder(spark, model_dir)
    return LanguageModel(folder.path, **json.loads(folder.read_text("model.json")))


def score_texts(
    documents: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the log probability of each full ``text``.

    Every row is scored, even if its ``doc_id`` is null or duplicated. Null and empty texts are both
    scored as just the end-of-text token. The input may be empty; other columns are ignored.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (number of in-vocabulary tokens), and the text's log10
        probability under the unigram model (``unigram_score``) and the full model (``score``).
    """
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    vocabulary = documents.sparkSession.read.parquet(f"{model.folder}/vocabulary")
    with ExitStack() as stack:
        with stored_briefly(
            tokenize_into_blocks(texts, model.shards, block_bytes)
        ) as blocks:
            encoded = stack.enter_context(_encode_blocks(blocks, vocabulary))
        responses = stack.enter_context(stored_briefly(_query_tries(encoded, model)))
        cogrouped = encoded.groupBy("block").cogroup(responses.groupBy("block"))
        return materialize(
            cogrouped.applyInArrow(
                lambda row, payloads: _score_block(row, payloads, model), _SCORES_SCHEMA
            )
        )


@contextmanager
def _encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary table of the blocks with their words replaced by vocabulary entries."""
    with ExitStack() as stack:
        with stored_briefly(look_up_words(blocks, vocabulary)) as entries:
            joined = blocks.drop("words").join(entries, "block")
            encoded = stack.enter_context(stored_briefly(joined))
        yield encoded


def _counted_ngrams(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each block's n-gram count payloads, keyed by shard and sub-partition (``part``).

    A frequent bigram skews its shard with an oversized payload from every block. Those payloads get
    a positive ``salt`` and go to the matching part. All others go to part 0, along with an empty
    placeholder for each salted payload, so that part 0 can tell whether it has the whole shard.
    """
    # The square root balances the payloads per part against the partial sums merged per shard.
    num_salts = math.isqrt(model.shards) + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _decode_block(row, model)
            records = np.empty(len(block.ngrams), model.counted_type)
            records["ngram"], records["count"] = block.ngrams, np.bincount(
                block.ngram_of
            )
            first_words = np.roll(block.tokens, 1)
            records["first_count"][block.ngram_of] = block.entries["count"][first_words]
            payloads = deal(block.routes, records)
            sizes = uncompressed_sizes(payloads["parcel"])
            salt = 1 + splitmix64(row["block"].to_numpy()).view(np.int64) % num_salts
            yield payloads.append_column(
                "salt", pa.array(salt * (sizes > _OVERSIZE_FACTOR * sizes.mean()))
            )

    # Even a shard without n-grams gets a file, so that a missing file is always an error.
    empty_payload = struct(lit(0).cast("long").alias("size"), lit(b"").alias("data"))
    shard_placeholders = encoded.sparkSession.range(model.shards).select(
        "id", empty_payload, lit(0)
    )
    salted = encoded.mapInArrow(
        count_ngrams, f"{ROUTED_PAYLOAD_SCHEMA}, salt long"
    ).union(shard_placeholders)
    exploded = salted.withColumn("part", explode(array_distinct(array(lit(0), "salt"))))
    part_payload = when(col("part") == col("salt"), col("parcel"))
    return exploded.withColumn("parcel", part_payload.otherwise(empty_payload))


@contextmanager
def _write_tries(
    encoded: DataFrame, model: LanguageModel, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield distinct follower counts by vocabulary shard; evaluating them writes the tries.

    A part that has its whole shard writes the trie directly. The parts of a salted shard return
    partial sums, which a second stage merges and writes.
    """
    filesystem, tries_dir = task_filesystem(f"{model.folder}/tries")
    schema = f"{ROUTED_PAYLOAD_SCHEMA}, written boolean"

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, is_complete = np.empty(0, model.counted_type), True
        for batch in batches:
            is_complete = is_complete and not batch["salt"].to_numpy().any()
            for start, end in chunk_bounds(
                uncompressed_sizes(batch["parcel"]), 4 * block_bytes
            ):
                new_records = unpack_records(batch["parcel"][start:end], records.dtype)
                records = np.concatenate([_sum_counts(records), new_records])
        if is_complete:
            fields = [records[name] for name in records.dtype.names]
            with new_file(filesystem, _trie_path(tries_dir, batch)) as stream:
                ids, followers = write_trie(stream, *fields, model.discount)
            ranks, routes = np.divmod(ids - 1, model.shards)
            result = deal(
                routes, np.rec.fromarrays([ranks, followers], _FOLLOWERS_DTYPE)
            )
        else:
            partial_sums = pack_records(_sum_counts(records))
            result = pa.record_batch(
                {"route": batch["route"][:1], "parcel": partial_sums}
            )
        yield result.append_column("written", pa.repeat(is_complete, len(result)))

    parts = _counted_ngrams(encoded, model).groupBy("route", "part")
    with stored_briefly(parts.applyInArrow(build_shard, schema)) as first_pass:
        pending_shards = (
            first_pass.where(~col("written"))
            .withColumn("salt", lit(0))
            .groupBy("route")
        )
        yield first_pass.where("written").union(
            pending_shards.applyInArrow(build_shard, schema)
        ).drop("written")


def _sum_counts(records: np.ndarray) -> np.ndarray:
    sort_order, starts, _ = sort_and_group(encode_sort_keys(records["ngram"].T))
    distinct = records.take(sort_order[starts])
    distinct["count"] = np.add.reduceat(records["count"][sort_order], starts)
    return distinct


def _with_backoffs(
    words: DataFrame, followers: DataFrame, discount: float
) -> DataFrame:
    def add_backoffs(shard: pa.Table, payloads: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        records = unpack_records(payloads["parcel"], _FOLLOWERS_DTYPE)
        follower_counts = np.bincount(records["rank"], records["followers"])
        backoffs = quantise(discount * follower_counts / shard["count"].to_numpy())
        return shard.append_column("backoff", pa.array(backoffs.astype(np.int16)))

    cogrouped = words.groupBy("route").cogroup(followers.groupBy("route"))
    return cogrouped.applyInArrow(
        add_backoffs, f"{words.schema.toDDL()}, backoff short"
    )


def _query_tries(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up each block's n-grams and return a payload of quantised codes per block and shard."""
    filesystem, tries_dir = task_filesystem(f"{model.folder}/tries")
    num_blocks = encoded.count()
    schema = f"{ROUTED_PAYLOAD_SCHEMA}, block long"

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _decode_block(row, model)
            payloads = deal(block.routes, block.ngrams)
            sizes = uncompressed_sizes(payloads["parcel"])
            block_ids = row["block"].to_numpy().repeat(len(payloads))
            # Salt shards in proportion to their load, so each task gets about one block of lookups.
            salts = splitmix64(block_ids).view(np.int64) % np.maximum(
                num_blocks * sizes // sizes.sum(), 1
            )
            request_batch = payloads.append_column("block", pa.array(block_ids))
            yield request_batch.append_column("salt", pa.array(salts))

    grouped_requests = encoded.mapInArrow(
        build_requests, f"{schema}, salt long"
    ).groupBy("route", "salt")
    return grouped_requests.applyInArrow(
        lambda requests: _lookup_shard_ngrams(requests, filesystem, tries_dir, model),
        schema,
    )


def _lookup_shard_ngrams(
    requests: pa.Table, filesystem: FileSystem, tries_dir: str, model: LanguageModel
) -> pa.Table:
    trie = Trie(filesystem, _trie_path(tries_dir, requests))
    codes = trie.codes(unpack_records(requests["parcel"], model.ngram_type))
    lengths = uncompressed_sizes(requests["parcel"]) // model.ngram_type.itemsize
    payloads = pack_records(codes, lengths_to_offsets(lengths))
    return pa.table(
        {"route": requests["route"], "parcel": payloads, "block": requests["block"]}
    )


def _score_block(row: pa.Table, responses: pa.Table, model: LanguageModel) -> pa.Table:
    block = _decode_block(row, model)
    codes = unpack_records(
        responses.sort_by("route")["parcel"], np.dtype(("u1", (model.order - 1, 2)))
    )
    inverse_order = np.empty(len(codes), np.int64)
    inverse_order[sort_routes(block.routes)[0]] = np.arange(len(codes))
    codes = codes.take(inverse_order[block.ngram_of], axis=0)
    codes[:, 0, 1] = block.entries["backoff"][np.roll(block.tokens, 1)]

    counts = block.entries["count"]
    unigram_probs = (counts + ADDITIVE_SMOOTHING) / (
        model.tokens + ADDITIVE_SMOOTHING * (model.words + 1)
    )
    token_probs = unigram_probs[block.tokens]
    # An n-gram shifted in from the previous text ends in NO_WORD, so it has no effect.
    for lag in range(model.order - 1):
        prob_codes, backoff_codes = (np.roll(code, lag) for code in codes[:, lag].T)
        token_probs *= PROBABILITIES[backoff_codes]
        token_probs += PROBABILITIES[prob_codes]

    lengths = row["lengths"][0].values.to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (counts > 0)[block.tokens], starts, dtype=np.int64
            ),
            "unigram_score": np.add.reduceat(
                np.log10(unigram_probs)[block.tokens], starts
            ),
            "score": np.add.reduceat(np.log10(token_probs), starts),
        }
    )


def _decode_block(row: pa.RecordBatch | pa.Table, model: LanguageModel) -> _Block:
    entries = unpack_records(row["entries"][0].values, VOCAB_ENTRY_DTYPE)
    tokens = unpack_records(row["tokens"], np.dtype("<u4"))
    ends = np.cumsum(row["lengths"][0].values.to_numpy()) - 1
    # Block-local ranks preserve the order of the ids, and more of them fit into a sort key.
    ids, ranks = np.unique(np.append(NO_WORD, entries["id"]), return_inverse=True)
    token_ranks = ranks[1:].astype(np.int32)[tokens]
    columns = [np.roll(token_ranks, 1), token_ranks]
    while len(columns) < model.order:
        columns.append(np.roll(columns[-1], -1))
        columns[-1][ends] = NO_WORD
    distinct, ngram_idx = _distinct_rows(columns)
    ngrams = ids.astype(model.ngram_type.base)[distinct]
    return _Block(
        entries, tokens, ngrams, ngram_idx, hash_rows(ngrams.T[:2]) % model.shards
    )


def _distinct_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sort_order, starts, group_ids = sort_and_group(encode_sort_keys(columns))
    return np.column_stack(columns).take(sort_order[starts], axis=0), group_ids


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _trie_path(tries_dir: str, group: pa.Table) -> str:
    return f"{tries_dir}/shard-{group['route'][0].as_py():08d}.arrow"
