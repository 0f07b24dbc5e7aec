"""Compress vectors to a few bytes each with product quantization.

See Jegou, Douze and Schmid, "Product quantization for nearest neighbor search" (TPAMI 2011). Each
vector is split into subvectors, and each subvector is replaced by the index of its nearest codebook
entry. Codebooks are trained on all vectors with Lloyd's algorithm (k-means), and nearest entries
are found with Orchard's algorithm. Integer arithmetic makes results independent of partitioning.

Each iteration is a single scan. Tasks pre-aggregate their subvectors per entry and shuffle only the
partial sums, so neither a frequently used entry nor many duplicate vectors cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    forall,
    greatest,
    lit,
    size,
)

from motorledger.llm.orchard import OrchardIndex
from motorledger.llm.storage import require_empty_folder
from motorledger.llm.texts import buffer_to_strings, strings_to_buffer

# With 256 entries and 8 bytes per component, this caps the broadcast codebooks at 32 MB.
MAX_DIMENSIONS = 16_384
_COMPONENT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ProductQuantizer:
    """Quantizer with broadcast codebooks of shape (parts, entries, width), in units of 1/scale."""

    codebooks: Broadcast
    scale: int

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add the ``code`` (one byte per subvector) and squared ``error`` of each ``embedding``.

        Rows whose vector is null, or has a null or non-finite component, are dropped. All other
        rows are kept, including duplicates, and existing columns with those two names are
        overwritten. Ties go to the lowest entry index. A vector whose dimension or magnitude is too
        large for the codebooks fails the job. The input may be empty, and no shuffle is required.
        """
        codebooks, scale = self.codebooks, self.scale

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            indexes = None
            for batch in batches:
                indexes = indexes or [
                    OrchardIndex(codebook) for codebook in codebooks.value
                ]
                for subvectors in _split_subvectors(
                    batch, codebooks.value.shape, scale
                ):
                    nearest, errors = zip(
                        *map(OrchardIndex.nearest, indexes, subvectors)
                    )
                    codes = np.column_stack(nearest).astype(np.uint8)
                    packed_codes = buffer_to_strings(
                        codes, np.arange(0, codes.size + 1, len(subvectors))
                    )
                    fields = [packed_codes.cast(pa.binary()), pa.array(sum(errors))]
                    yield pa.StructArray.from_arrays(fields, ["code", "error"])

        encoded = arrow_udf(encode_batches, "code binary, error long")(
            _embedding_as_double()
        )
        return _filter_finite_vectors(vectors).withColumns(
            {name: encoded[name] for name in ("code", "error")}
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct each code's vector as doubles, including padding. Null codes decode to null.

        A code with the wrong length or an out-of-range entry index fails the job.
        """
        codebooks, scale = self.codebooks, self.scale

        def decode_batch(codes: pa.Array) -> pa.Array:
            (parts, num_entries, width), (entry_ids, code_offsets) = (
                codebooks.value.shape,
                strings_to_buffer(codes),
            )
            expected_lengths = parts * codes.is_valid().to_numpy(zero_copy_only=False)
            if (np.diff(code_offsets) != expected_lengths).any() or (
                entry_ids >= num_entries
            ).any():
                raise ValueError("a code was not made with these codebooks")
            centroids = codebooks.value[np.arange(parts), entry_ids.reshape(-1, parts)]
            offsets = (code_offsets * width).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, centroids.ravel() / scale, mask=codes.is_null()
            )

        return arrow_udf(decode_batch, "array<double>")(code)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the codebooks to a new or empty directory as Parquet, one row per codebook.

        Codes cannot be decoded without them; use ``load_quantizer`` to load them in a later session.
        """
        folder = require_empty_folder(spark, model_dir)
        codebooks = self.codebooks.value
        components = pa.array(
            [codebook.ravel() for codebook in codebooks], pa.list_(pa.int64())
        )
        table = pa.table({"part": np.arange(len(codebooks)), "components": components})
        metadata_cols = {"width": lit(codebooks.shape[2]), "scale": lit(self.scale)}
        # Coalesce to a single file so the write is atomic.
        codebooks_df = (
            spark.createDataFrame(table).withColumns(metadata_cols).coalesce(1)
        )
        codebooks_df.write.parquet(f"{folder.path}/codebooks")


def load_quantizer(spark: SparkSession, model_dir: str) -> ProductQuantizer:
    """Load a saved quantizer, validating the size of its codebooks before broadcasting them."""
    codebooks_df = spark.read.parquet(f"{model_dir}/codebooks")
    aggregates = count("*"), F.max("width"), F.max("scale"), F.sum(size("components"))
    parts, width, scale, num_components = codebooks_df.agg(*aggregates).first()
    if not parts or num_components > 256 * MAX_DIMENSIONS:
        raise ValueError(f"{model_dir} holds no codebooks of a possible size")
    values = (
        codebooks_df.toArrow()
        .sort_by("part")["components"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    codebooks = values.reshape(parts, num_components // (parts * width), width)
    return ProductQuantizer(spark.sparkContext.broadcast(codebooks), scale)


def train_quantizer(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    iterations: int = 4,
    scale: int = 1024,
) -> ProductQuantizer:
    """Train one codebook per subvector on all vectors that ``encode`` keeps.

    Each component x is converted to floor(scale * x). Vectors, even empty ones, are zero-padded to
    the maximum length and then to a multiple of ``parts``. Codebooks are initialized from the
    vectors with the smallest ids, with null ids last and ties broken by vector. With fewer rows than
    ``entries`` the codebooks are smaller, and for empty input they are empty. Duplicate rows all
    count, and other columns are ignored.

    Args:
        vectors: Rows of ``vec_id`` and ``embedding``.
        parts: Number of subvectors, which is also the code length in bytes.
        entries: Size of each codebook, at most 256.
        iterations: Number of k-means iterations. Each sets every entry to the floored mean of its
            assigned subvectors and leaves unused entries unchanged.
        scale: Fixed-point scale factor. Rejected if squared distances would overflow a long.
    """
    if parts < 1 or not 1 <= entries <= 256 or scale < 1:
        raise ValueError("parts and scale must be positive, and entries from 1 to 256")
    valid_vectors = _filter_finite_vectors(vectors).select(
        "vec_id", _embedding_as_double().alias("embedding")
    )
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    max_length, max_magnitude = valid_vectors.agg(
        F.max(size("embedding")), F.max(magnitude)
    ).first()
    width = max(math.ceil((max_length or 0) / parts), 1)
    if parts * width > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} components")
    _check_distance_overflow((max_magnitude or 0) * scale, parts * width)

    seed_rows = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    seeds = _split_subvectors(
        seed_rows["embedding"].combine_chunks(), (parts, entries, width), scale
    )
    codebooks = np.concatenate([np.empty((parts, 0, width), np.int64), *seeds], axis=1)
    broadcast = valid_vectors.sparkSession.sparkContext.broadcast
    for _ in range(iterations if codebooks.size else 0):
        codebooks = _update_codebooks(
            valid_vectors.select("embedding"), broadcast(codebooks), scale
        )
    return ProductQuantizer(broadcast(codebooks), scale)


def _update_codebooks(
    vectors: DataFrame, codebooks: Broadcast, scale: int
) -> np.ndarray:
    """Run one k-means iteration, accumulating each entry's count as an extra component."""
    parts, entries, width = codebooks.value.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = [OrchardIndex(codebook) for codebook in codebooks.value]
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for subvectors in _split_subvectors(
                batch["embedding"], codebooks.value.shape, scale
            ):
                for index, points, part_sums in zip(indexes, subvectors, sums):
                    np.add.at(
                        part_sums,
                        index.nearest(points)[0],
                        np.insert(points, width, 1, axis=1),
                    )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    sums_by_cell = vectors.mapInArrow(
        compute_partial_sums, "cell long, total long"
    ).groupBy("cell")
    totals = sums_by_cell.agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((parts, entries, width + 1), np.int64)
    sums.put(totals["cell"].to_numpy(), totals["total"].to_numpy())
    counts = sums[..., -1:]
    return np.where(
        counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks.value
    )


def _embedding_as_double() -> Column:
    return col("embedding").cast("array<double>")


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(forall(_embedding_as_double(), lambda x: F.abs(x) < math.inf))


def _split_subvectors(
    vectors: pa.Array, shape: tuple[int, int, int], scale: int
) -> Iterator[np.ndarray]:
    """Yield batches of fixed-point subvectors as integer arrays of shape (parts, rows, width)."""
    parts, _, width = shape
    batch_size = max(_COMPONENT_BATCH_SIZE // (parts * width), 1)
    for start in range(0, len(vectors), batch_size):
        batch = vectors[start : start + batch_size]
        lengths = batch.value_lengths().to_numpy()
        values = scale * batch.flatten().to_numpy()
        if lengths.max() > parts * width:
            raise ValueError(
                f"the codebooks are for vectors of {parts * width} components"
            )
        _check_distance_overflow(np.abs(values).max(initial=0), parts * width)
        padded = np.zeros((len(batch), parts * width), np.int64)
        padded[np.arange(parts * width) < lengths[:, None]] = np.floor(values)
        yield np.ascontiguousarray(padded.reshape(-1, parts, width).swapaxes(0, 1))


def _check_distance_overflow(max_magnitude: float, dimensions: int) -> None:
    if 2 * (max_magnitude + 1) >= math.sqrt(2**63 / dimensions):
        raise ValueError("squared distances would overflow; normalise the vectors")
