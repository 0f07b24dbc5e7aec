"""Report sort order, plus row numbering and pagination for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize


def report_order(*keys: str) -> list[Column]:
    """Return the sort order used by all published reports: ascending by key, nulls last."""
    return [asc_nulls_last(key) for key in keys]


def with_row_number(
    rows: DataFrame, order: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in report order, restarting for each ``within`` group.

    A ``row_number`` window would sort each group in a single task. Range partitioning instead splits
    large groups into evenly sized slices, which are numbered in parallel.
    """
    ordered = rows.orderBy(*report_order(*within, *order))
    slices = ordered.withColumn("_slice", spark_partition_id())
    return number_slices(slices, "_slice", name, within).drop("_slice")


def number_slices(
    rows: DataFrame, slice_column: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows that are already sorted into consecutive slices, each within a single partition.

    The window processes only one count per slice and group. The rows are materialized because their
    generated IDs are non-deterministic and could change if recomputed after an executor loss.
    """
    keys = [*within, slice_column]
    indexed = materialize(rows.withColumn("_place", monotonically_increasing_id()))
    slice_stats = indexed.groupBy(*keys).agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy(slice_column)
    )
    offsets = materialize(
        slice_stats.select(*keys, (running_count - col("_last")).alias("_offset"))
    )
    return (
        lookup(indexed, offsets, keys, nulls_match=True)
        .withColumn(name, col("_place") + col("_offset"))
        .drop("_place", "_offset")
    )


def paginate(
    rows: DataFrame, order: Sequence[str], group: str, size: int, max_pages: int
) -> DataFrame:
    """Split each group, in report order, into pages of ``size`` rows and add a 0-based ``_page``.

    Normally only the keys are sorted, to find the page boundaries. Full rows are sorted if every
    column is a key, or if duplicate keys span a page boundary. In those cases ``_line``, the row's
    position within its page, is also added.

    Args:
        rows: The input rows, which may be scanned more than once.
        order: The sort keys.
        group: The grouping column. Page numbers restart for each of its values.
        size: The number of rows on every page except a group's last.
        max_pages: The number of pages in the largest group.
    """
    paged = rows.withColumn("_page", lit(0))
    if max_pages <= 1:
        return paged
    has_non_key_columns = order and set(rows.columns) - {group, *order}
    if not has_non_key_columns or not (
        boundaries := _find_page_boundaries(rows, order, group, size)
    ):
        page = expr(f"int((_line - 1) div {size})")
        line = (col("_line") - 1) % size
        numbered = with_row_number(rows, order, "_line", [group])
        return numbered.withColumns({"_page": page, "_line": line})
    paged = lookup(
        paged.withColumn("_key", _sort_key(order)), boundaries, group, nulls_match=True
    )
    # Binary search over the boundaries: each step determines one bit of the page number.
    for bit in reversed(range((max_pages - 1).bit_length())):
        candidate_page = col("_page") + 2**bit
        is_at_or_after_start = get("_starts", candidate_page - 1) <= col("_key")
        paged = paged.withColumn(
            "_page", when(is_at_or_after_start, candidate_page).otherwise(col("_page"))
        )
    return paged.drop("_key", "_starts")


def _find_page_boundaries(
    rows: DataFrame, order: Sequence[str], group: str, size: int
) -> DataFrame | None:
    """Return each group's start keys for pages after the first, or None if a key spans two pages."""
    numbered = with_row_number(
        rows.select(*dict.fromkeys([group, *order])), order, "_number", [group]
    )
    row_number = col("_number")
    boundary_rows = numbered.where(row_number % size <= 1).select(
        group, row_number, _sort_key(order).alias("_key")
    )
    boundary_rows = materialize(boundary_rows)
    page_starts = boundary_rows.where((row_number > 1) & ((row_number - 1) % size == 0))
    page_ends = boundary_rows.where(row_number % size == 0).withColumn(
        "_number", row_number + 1
    )
    if not page_starts.intersect(page_ends).isEmpty():
        return None
    start_keys = sort_array(collect_list("_key")).alias("_starts")
    return materialize(page_starts.groupBy(group).agg(start_keys))


def _sort_key(order: Sequence[str]) -> Column:
    """Build a struct whose ordering matches ``report_order``."""
    fields = [field for name in order for field in (isnull(name), col(name))]
    return struct(*[field.alias(f"_{i}") for i, field in enumerate(fields)])
