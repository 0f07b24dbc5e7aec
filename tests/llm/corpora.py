"""Helpers for generating small synthetic corpora and loading the shared test tables."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "route",
    "block",
    "node",
    "words",
    "tokens",
    "size",
    "key",
    "row",
    "kept",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo ñe ßu"
) -> str:
    """Generate random words of one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def table(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame of up to three partitions, with extra columns to expose name conflicts."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def read_shared_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(input_dir, f"{table_name}.parquet")).to_pylist()
