"""Write and read a corpus as files of Simple-8b encoded token ids.

A token directory contains ``tokens-<number>.s8b`` files, range-partitioned by ``doc_id``, and a
Parquet table ``manifest``. The manifest is written last and lists the committed files. Each file is
a sequence of little-endian arrays:

1. the 64-bit words of all blocks;
2. the escaped values, in the narrowest unsigned type that fits them;
3. the block offsets into the words, then into the escaped values, each with a final end offset;
4. the ``doc_id`` of each document, and the document offsets into the token ids;
5. a ``Footer`` of longs, followed by the ``MAGIC`` bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from motorledger.llm.arrays import lengths_to_offsets
from motorledger.llm.batches import MEGABYTE, chunk_bounds, rebatch_by_text_size
from motorledger.llm.simple8b import IDS_PER_BLOCK, decode, encode
from motorledger.llm.storage import (
    require_empty_folder,
    new_file,
    materialize,
    total_text_bytes,
)
from motorledger.llm.texts import buffer_to_strings
from motorledger.llm.tokenizing import TextEncoder
from motorledger.sinks.folder import HadoopFolder, task_filesystem

MAGIC = b"TOKS8B01"
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
_IDS_PER_READ = 1 << 20


class Footer(NamedTuple):
    """Array lengths and escape encoding parameters of a token file."""

    words: int
    escapes: int
    blocks: int
    documents: int
    escape_bits: int
    escape_bytes: int


class TokenFile:
    """Random-access token file reader. Document i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - len(MAGIC) - 8 * len(Footer._fields)
        if (
            footer_offset < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("not a complete token file")
        fields = self._array("<i8", footer_offset, 0, len(Footer._fields))
        self._footer = footer = Footer(*fields.tolist())
        sizes = [
            footer.blocks + 1,
            footer.blocks + 1,
            footer.documents,
            footer.documents + 1,
        ]
        index_arrays = np.split(
            self._array("<i8", footer_offset, -sum(sizes), 0), np.cumsum(sizes[:-1])
        )
        self._word_offsets, self._escape_offsets, self.doc_ids, self.offsets = (
            index_arrays
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        footer = self._footer
        block_range = [start // IDS_PER_BLOCK, -(-end // IDS_PER_BLOCK)]
        words = self._array("<u8", 0, *self._word_offsets[block_range])
        escape_dtype = f"<u{footer.escape_bytes}"
        escapes = self._array(
            escape_dtype, 8 * footer.words, *self._escape_offsets[block_range]
        )
        return decode(words, escapes, footer.escape_bits)[start % IDS_PER_BLOCK :][
            : end - start
        ]

    def _array(self, dtype: str, base_offset: int, start: int, end: int) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        return np.frombuffer(
            self._file.read_at(
                itemsize * (end - start), base_offset + itemsize * start
            ),
            dtype,
        )


def write_token_file(
    stream: pa.NativeFile,
    chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    escape_bits: int,
) -> tuple[int, int]:
    """Write ``(doc_ids, token_ids, lengths)`` chunks and return the document and token counts."""
    documents = []
    block_metadata = []
    pending_ids = np.empty(0, np.uint32)

    def write_blocks(token_ids: np.ndarray) -> None:
        words, *metadata = encode(token_ids, escape_bits)
        stream.write(words.astype("<u8", copy=False))
        block_metadata.append(metadata)

    for doc_ids, token_ids, lengths in chunks:
        documents.append((doc_ids.copy(), lengths))
        token_ids = np.concatenate([pending_ids, token_ids])
        full_blocks, pending_ids = np.split(
            token_ids, [len(token_ids) - len(token_ids) % IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
    write_blocks(pending_ids)

    doc_ids, lengths = map(np.concatenate, zip(*documents))
    escapes, word_counts, escape_counts = map(np.concatenate, zip(*block_metadata))
    escape_bytes = np.min_scalar_type(escapes.max(initial=0)).itemsize
    sizes = (word_counts.sum(), len(escapes), len(word_counts), len(doc_ids))
    index_arrays = (
        lengths_to_offsets(word_counts),
        lengths_to_offsets(escape_counts),
        doc_ids,
        lengths_to_offsets(lengths),
    )
    stream.write(escapes.astype(f"<u{escape_bytes}"))
    stream.write(
        np.concatenate(
            [*index_arrays, Footer(*sizes, escape_bits, escape_bytes)], dtype="<i8"
        )
    )
    stream.write(MAGIC)
    return len(doc_ids), int(lengths.sum())


def write_tokens(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int = 0,
    escape_bits: int = 15,
    file_bytes: int = 96 * MEGABYTE,
) -> DataFrame:
    """Tokenize each ``text``, write token files sorted by ``doc_id``, and return the manifest.

    A null or empty text produces only ``end_id``. Rows with duplicate ids are all written, sorted
    by text. Rows with a null id cannot be ordered and are dropped. Empty input produces an empty
    manifest, and other columns are ignored. Texts are never truncated, so each must fit in a task's
    memory.

    Args:
        documents: The corpus.
        output_dir: A new or empty directory accessible to all executors.
        tokenizer_file: Path on the driver to a JSON file of the ``tokenizers`` library.
        end_id: End-of-document token id, appended to each document.
        escape_bits: Ids of 2**escape_bits - 1 and above are escaped. With 15, each word packs at
            least four ids.
        file_bytes: Approximate maximum bytes of input text per file, and therefore per task.
    """
    if not 1 <= escape_bits <= 32:
        raise ValueError("escape_bits must be from 1 to 32")
    spark = documents.sparkSession
    folder = require_empty_folder(spark, output_dir)
    filesystem, root = task_filesystem(folder.path)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_chunks(
        chunks: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        encoder = TextEncoder(tokenizer_json.value)
        for chunk in chunks:
            yield chunk["doc_id"].to_numpy(), *encoder.encode(chunk["text"], end_id)
            pa.default_memory_pool().release_unused()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = rebatch_by_text_size(batches, 2 * MEGABYTE)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoded = encode_chunks(chain([first_chunk], chunks))
        file_name = f"tokens-{TaskContext.get().partitionId():08d}.s8b"
        with new_file(filesystem, f"{root}/{file_name}") as stream:
            row = (
                file_name,
                *write_token_file(stream, encoded, escape_bits),
                stream.tell(),
            )
        # Arrow's memory pool retains freed memory, and the Python worker is reused across tasks.
        pa.default_memory_pool().release_unused()
        columns = ["file", "n_documents", "n_tokens", "n_bytes"]
        yield pa.RecordBatch.from_pylist([dict(zip(columns, row))])

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = texts.dropna(subset="doc_id")
    parallelism = spark.sparkContext.defaultParallelism
    num_files = parallelism * max(
        1, math.ceil(total_text_bytes(texts) / file_bytes / parallelism)
    )
    sorted_texts = texts.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest = sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "start", start_offset
    )
    return materialize(manifest, f"{folder.path}/manifest")


def read_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Decode a token directory into one row per document.

    Returns:
        Rows of ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``
        (including the end-of-document token), and ``ids`` as little-endian unsigned 32-bit
        integers.
    """
    folder = HadoopFolder(spark, token_dir)
    filesystem, root = task_filesystem(folder.path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _iter_document_batches(TokenFile(file), entry["start"])

    manifest = spark.read.parquet(f"{folder.path}/manifest").select("file", "start")
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    for start, end in chunk_bounds(np.diff(file.offsets), _IDS_PER_READ):
        offsets = file.offsets[start : end + 1]
        token_ids = file.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[start:end],
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": buffer_to_strings(token_ids, 4 * (offsets - offsets[0])).cast(
                    pa.binary()
                ),
            }
        )
