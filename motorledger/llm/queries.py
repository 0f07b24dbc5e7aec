"""Report queries that run each operator on a full input table with production settings."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from motorledger.llm.conversation_trie import PrefixTrie, compute_end_digests
from motorledger.llm.decontamination import find_contamination
from motorledger.llm.embedding_duplicates import find_embedding_duplicates
from motorledger.llm.groups import with_group_totals
from motorledger.llm.language_id import train_language_identifier
from motorledger.llm.language_model import score_texts, train_language_model
from motorledger.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    word_count_and_diversity,
)
from motorledger.llm.near_duplicates import near_duplicates
from motorledger.llm.quality import QualityClassifier, train_quality_classifier
from motorledger.llm.repeats import remove_repeated_substrings
from motorledger.llm.starter_urls import generate_starter_examples
from motorledger.llm.storage import materialize
from motorledger.llm.token_files import read_tokens, write_tokens
from motorledger.llm.url_filter import classify_urls, train_url_classifier
from motorledger.llm.vector_codes import train_quantizer
from motorledger.llm.warc import PAGE_ID, header_field, index_records
from motorledger.llm.web_archive import archive_pages, read_archive
from motorledger.operators.scratch import scratch_folder

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = read_table(spark, input_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    identifier = train_language_identifier(documents.where(~is_held_out))
    predictions = documents.select(
        "doc_id", identifier.identify(col("text")).alias("found")
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.mixture").alias("n_languages"),
    )


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link and group duplicate embeddings within each label at a cosine threshold of 0.93."""
    return find_embedding_duplicates(
        read_table(spark, input_dir, "embeddings"), threshold=0.93
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the starter model."""
    classifier = train_url_classifier(generate_starter_examples(spark))
    classified = classify_urls(
        read_table(spark, input_dir, "pages"), classifier, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and an output digest."""
    return remove_repeated_substrings(
        read_table(spark, input_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and report their checksums."""
    return write_and_verify_tokens(
        read_table(spark, input_dir, "documents"), output_dir
    )


def write_and_verify_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and return each document's offset, token count and checksum.

    ``output_dir`` defaults to a directory under ``spark.checkpoint.dir``. ``tokenizer_dir``
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    output_dir = output_dir or scratch_folder(spark, "tokens")
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    write_tokens(documents, output_dir, str(Path(tokenizer_dir, TOKENIZER_NAME)))
    checksum = crc32("ids").alias("ids_crc32")
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, input_dir, "documents")
    return near_duplicates(documents, shingle_words=3, threshold=0.85)


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: matched words and items."""
    tables = (read_table(spark, input_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the documents."""
    documents = read_table(spark, input_dir, "documents")
    is_held_out = _assign_fold(10) == 0
    model_dir = model_dir or scratch_folder(spark, "model")
    model = train_language_model(documents.where(~is_held_out), model_dir)
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix using ``SOURCE_WEIGHTS``."""
    word_count, diversity = word_count_and_diversity(col("text"))
    columns = "doc_id", "source", word_count.alias("size"), diversity.alias("variety")
    doc_stats = materialize(read_table(spark, input_dir, "documents").select(*columns))
    mixed = mix_sources(
        doc_stats,
        assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS),
        col("size"),
        col("variety"),
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    score = build_quality_classifier(spark, input_dir).score(col("text")).alias("score")
    documents = read_table(spark, input_dir, "documents")
    scored = documents.select("doc_id", (_assign_fold(5) == 0).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def build_quality_classifier(spark: SparkSession, input_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents, excluding the held-out 20%."""
    labels = read_table(spark, input_dir, "labels").where(_assign_fold(5) != 0)
    return train_quality_classifier(read_table(spark, input_dir, "documents"), labels)


def vector_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quantize each embedding to a 4-byte code and report the error per vector and per label."""
    embeddings = read_table(spark, input_dir, "embeddings")
    quantizer = train_quantizer(embeddings)
    encoded = materialize(
        quantizer.encode(embeddings).select("vec_id", "label", "code", "error")
    )
    codebooks_csv = ",".join(map(str, quantizer.codebooks.value.ravel().tolist()))
    return with_group_totals(
        encoded, ["label"], "vec_id", label_error=(F.sum, "error")
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node with a digest of the conversations ending there. Bytes count as tokens."""
    return trie.nodes.join(
        compute_end_digests(trie.ends), ["conv_id", "depth"], "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        col("saved_bytes").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def archived_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read the archive back and report each record's metadata."""
    archive_dir = archive_dir or scratch_folder(spark, "archive")
    archive_pages(read_table(spark, input_dir, "pages"), archive_dir)
    page_id = header_field(col("record"), PAGE_ID).cast("long").alias("page_id")
    return index_records(
        read_archive(spark, archive_dir).select(page_id, "record")
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
        "is_intact",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
