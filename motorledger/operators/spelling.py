"""Fuzzy name matching by edit distance, without a cross join.

If a name is split into d + 1 segments, d edits leave at least one unchanged, so any text within
that distance contains one of the segments. These segments serve as blocking keys. Matching starts
at distance 0, where the segment is the whole name, and only unmatched texts are retried at larger
distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    explode,
    flatten,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    transform,
)

from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.operators.stacking import union_tables

_DISTANCE_THRESHOLDS = (0, 2, 4)


def fuzzy_match_names(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``distance`` and ``label`` of the closest ``name`` for each matched ``text``.

    Ties are broken by the smallest ``label``.

    Args:
        texts: DataFrame with a ``text`` column.
        names: DataFrame with ``name`` and ``label`` columns.
        max_distance: Maximum number of insertions, deletions and substitutions.
    """
    max_name_length = names.agg(F.max(length("name"))).scalar()
    texts = texts.where(length("text") <= max_name_length + max_distance).distinct()
    matches = []
    for threshold in [
        *(limit for limit in _DISTANCE_THRESHOLDS if limit < max_distance),
        max_distance,
    ]:
        distance = levenshtein("text", "name", threshold)
        candidates = generate_candidate_pairs(texts, names, threshold).withColumn(
            "distance", distance
        )
        best_match = F.min(struct("distance", "label")).alias("best")
        nearest = candidates.where(col("distance") >= 0).groupBy("text").agg(best_match)
        matches.append(materialize(nearest.select("text", "best.*")))
        texts = texts.join(matches[-1], "text", "left_anti")
    return union_tables(*matches)


def generate_candidate_pairs(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return a superset of the (text, name) pairs that are within ``max_distance`` edits."""
    text = col("text")
    name = col("name")
    num_segments = max_distance + 1

    def extract_segment(index: Column) -> Column:
        start, end = (
            floor(n * length(name) / num_segments).cast("int")
            for n in (index, index + 1)
        )
        return name.substr(start + 1, end - start)

    def extract_ngrams(width: Column) -> Column:
        starts = sequence(lit(1), greatest(length(text) - width + 1, lit(1)))
        return transform(starts, lambda start: text.substr(start, width))

    min_width = floor(
        greatest(length(text) - max_distance, lit(0)) / num_segments
    ).cast("int")
    widths = sequence(
        min_width, ceil((length(text) + max_distance) / num_segments).cast("int")
    )
    ngrams = explode(array_distinct(flatten(transform(widths, extract_ngrams))))
    segments = explode(transform(sequence(lit(0), lit(max_distance)), extract_segment))
    join_inputs = texts.withColumn("piece", ngrams), names.withColumn("piece", segments)
    pairs = lookup(*join_inputs, "piece", "inner").drop("piece")
    return pairs.where(F.abs(length(text) - length(name)) <= max_distance).distinct()
