"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

    python corpus_pipeline.py INPUT_DIR TOKEN_DIR

The input directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage
consumes the full output of the previous one, and all but the last preserve their input columns,
regardless of name. Every stage accepts an empty table and processes long texts in linear time,
without truncation. This file is part of ``motorledger.llm``.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
)

from motorledger.llm.decontamination import find_contamination
from motorledger.llm.groups import deduplicate_by_id
from motorledger.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    word_count_and_diversity,
)
from motorledger.llm.near_duplicates import near_duplicates
from motorledger.llm.queries import (
    MIN_QUALITY_SCORE,
    SOURCE_WEIGHTS,
    build_quality_classifier,
    read_table,
    write_and_verify_tokens,
)
from motorledger.llm.storage import require_empty_folder, materialize, stored_briefly
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import scratch_scope, scratch_table_path
from motorledger.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labelled input documents.

    Each row is scored on its text alone. Null text is treated as an empty string.
    """
    score = build_quality_classifier(spark, sf_dir).score(col("text"))
    return docs.where(score >= MIN_QUALITY_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (five-word shingles, 0.8 similarity).

    Texts with no words are never treated as near duplicates. For duplicate ids, one row with the
    minimum text is kept. Rows with a null id are dropped because later stages cannot reference them.
    """
    duplicate_ids = materialize(
        near_duplicates(docs).where("NOT kept").select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs, "doc_id", by=coalesce("text", lit("")))
    return lookup(unique_docs, duplicate_ids, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages.

    Null and empty texts are kept. Rows with the same id, including null, are dropped as a group.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    flagged_ids = materialize(contamination.where("contaminated").select("doc_id"))
    return docs.join(
        flagged_ids, docs["doc_id"].eqNullSafe(flagged_ids["doc_id"]), "left_anti"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting zero to three copies of each row.

    A null source is treated as its own source. Texts with no words are dropped. Rows with duplicate
    or null ids are counted individually; those that also share the same text are sampled together.
    """
    with_stats = docs.select(
        "doc_id", "source", struct("*"), *word_count_and_diversity(col("text"))
    )
    rows = materialize(with_stats.toDF("doc_id", "source", "row", "size", "variety"))
    mixed = mix_sources(
        rows, assign_cyclic_weights(rows, SOURCE_WEIGHTS), col("size"), col("variety")
    )
    return mixed.select(inline(array_repeat("row", col("copies"))))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tokens for every row with an id, including duplicates, and return a read-back report.

    A null or empty text is encoded as just the end-of-text token.
    """
    return write_and_verify_tokens(docs, output_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each.

    Token files are written under ``spark.checkpoint.dir`` unless ``output_dir`` specifies a new
    directory. Each intermediate table is deleted once the next is written, so only the token files
    and their report remain.
    """
    if output_dir:
        require_empty_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    report_path = scratch_table_path(spark)
    *transform_stages, (_, write_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in transform_stages:
            with cleanup_stack.pop_all(), scratch_scope():
                docs = cleanup_stack.enter_context(
                    stored_briefly(stage(spark, docs, sf_dir))
                )
        with scratch_scope():
            return materialize(
                write_stage(spark, docs, sf_dir, output_dir), report_path
            )


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir")
    parser.add_argument("token_dir")
    args = parser.parse_args()
    report = run(build_session(), args.input_dir, args.token_dir)
    report.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
