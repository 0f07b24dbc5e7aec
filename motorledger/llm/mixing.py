"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006). Each
document gets an exponentially distributed key, divided by its quality weight. A source's documents
are selected in key order until their cumulative size fills the budget left after its full epochs.

No task sorts an entire source. Keys are bucketed into slices, a running total is computed over the
slices, and only the slice where the budget runs out is sorted by key. This yields one cutoff key
per source, which is used to filter its documents. No task holds all sources either, so ``source``
can have high cardinality, such as the domains of a web crawl.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from motorledger.llm.storage import materialize
from motorledger.operators.joins import lookup
from motorledger.operators.ordering import with_row_number
from motorledger.operators.skew import balanced_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-12


def word_count_and_diversity(text: Column) -> tuple[Column, Column]:
    """Return the word count and a lexical diversity score from 0 to 1, for use as a quality weight.

    The score is the ratio of the log distinct word count to the log total word count (Herdan's C),
    which is largely independent of text length. A null text has a word count of 0.
    """
    words = regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)
    diversity = try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words)))
    return F.size(words).cast("long"), diversity


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_row_number(
        materialize(documents.select("source").distinct()), ["source"], "place"
    )
    cycle_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    weight = get(lit([float(weight) for weight in weight_cycle]), cycle_index)
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    slice_rows: int = 100_000,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Every row is returned with ``size``, ``source_size``, ``target`` and ``copies``, overwriting any
    existing columns with those names. Documents are never split, so a source misses its target by
    at most half a document. Apart from rounding when summing fractional weights, the result is
    independent of row order and partitioning.

    Null is a valid source and a valid id. A null or negative size is treated as 0, and such
    documents are not selected. Documents with a null, NaN or non-positive quality are sampled last.
    Rows with the same id and quality tie: all count toward the budget, and they are selected
    together as if they were one document.

    Args:
        documents: Rows with ``doc_id`` and ``source``; may be empty.
        weights: Rows with ``source`` and ``weight``. Weights are summed per source, and a source
            with no positive weight gets a target of 0.
        size: The document's token count.
        quality: The document's sampling weight.
        share: The size of the mix, as a multiple of the total size of all documents.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources in proportion to their weights.
        seed: The random seed for sampling.
        slice_rows: The expected maximum number of documents sorted per task. Does not affect the
            result.
    """
    keyed = documents.select(
        struct("*").alias("row"),
        "source",
        greatest(size.cast("long"), lit(0)).alias("size"),
        _log_sampling_key(quality, seed).alias("key"),
    )
    doc_stats = materialize(keyed.drop("row"))
    budgets = materialize(
        _compute_source_budgets(doc_stats, weights, share, max_epochs, slice_rows)
    )
    plan = materialize(
        lookup(
            budgets,
            _compute_sampling_cutoffs(doc_stats, budgets),
            "source",
            nulls_match=True,
        )
    )

    sampled = coalesce(col("key") < col("cut_off"), lit(False)).cast("int")
    copies = when(col("size") > 0, col("epochs") + sampled).otherwise(0)
    row = col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, col(name))
    joined = balanced_lookup(keyed, plan, "source", nulls_match=True, spread_by="key")
    return joined.select(row.withField("copies", copies).alias("row")).select("row.*")


def _log_sampling_key(quality: Column, seed: int) -> Column:
    """Return the log sampling key. Its density is at most 1/e, so fixed-width slices stay small."""
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    return log(-log(uniform) / least(weight, lit(1 / _MIN_QUALITY)))


def _compute_source_budgets(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    slice_rows: int,
) -> DataFrame:
    """Split each source's ``target`` into full ``epochs`` and a remainder (``rest``) to sample."""
    source_sizes = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weight = col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < float("inf")))
    valid_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sources = materialize(
        lookup(source_sizes, valid_weights, "source", nulls_match=True).fillna(
            {"weight": 0.0}
        )
    )

    cap = max_epochs * col("source_size")
    target = least(
        cap.cast("double"), weight * _solve_size_per_weight(sources, cap, share)
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    return sources.withColumn("target", target).select(
        "source",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (col("target") - epochs * col("source_size")).alias("rest"),
        # Use a power of two so that slice boundaries are exact in floating point.
        F.pow(2.0, ceil(log2(1 + col("documents") / slice_rows))).alias("resolution"),
    )


def _solve_size_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Solve for the size per unit of weight after redistributing the excess of capped sources.

    Each iteration runs one aggregation and takes one Newton step. The size of the mix is a concave,
    piecewise linear function of this value, so it converges exactly in a few iterations.
    """
    weight, size_per_weight = col("weight"), 0.0
    while True:
        is_below_cap = weight * size_per_weight < cap
        capped_size = zeroifnull(F.sum(when(~is_below_cap, cap)))
        remaining_size = share * F.sum("source_size") - capped_size
        (next_estimate,) = sources.agg(
            try_divide(remaining_size, F.sum(when(is_below_cap, weight)))
        ).first()
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _compute_sampling_cutoffs(doc_stats: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute the ``cut_off`` for each source with a remainder; keys below it are sampled."""
    remainders = budgets.where(col("rest") > 0).select("source", "rest", "resolution")
    non_empty = doc_stats.where("size > 0")
    sliced = balanced_lookup(
        non_empty, remainders, "source", "inner", nulls_match=True, spread_by="key"
    )
    sliced = sliced.withColumn("slice", floor(col("key") * col("resolution")))

    def cumulative_size_before(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    slices = sliced.groupBy("source", "rest", "slice").agg(F.sum("size").alias("size"))
    slices = slices.withColumn("room", col("rest") - cumulative_size_before("slice"))
    cutoff_slices = slices.where("room >= 0 AND room < size").select(
        "source", "slice", "room"
    )

    keys = lookup(sliced, cutoff_slices, ["source", "slice"], "inner", nulls_match=True)
    slice_end = ((col("slice") + 1) / col("resolution")).alias("edge")
    keys = keys.groupBy("source", "room", slice_end, "key").agg(
        F.sum("size").alias("size")
    )
    midpoint_in_budget = cumulative_size_before("key") + col("size") / 2 <= col("room")
    bounds = keys.withColumn(
        "bound", when(midpoint_in_budget, col("edge")).otherwise(col("key"))
    )
    return bounds.groupBy("source").agg(F.min("bound").alias("cut_off"))
