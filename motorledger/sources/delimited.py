"""Read delimited text into numbered records in parallel, with support for multiline fields.

Spark's CSV reader supports one separator per scan, provides no line numbers, and reads a multiline
file in a single task. This module instead splits each file into *chunks* at line boundaries. A
chunk alone cannot tell whether it starts inside a quoted field, so its end state is first computed
for both cases. Window functions over these summaries, one small row per chunk, then resolve each
chunk's start state and first record number. Only records that span a chunk boundary are shuffled
for reassembly.

A quote opens a field only if it has a closing quote directly before a separator or line terminator.
Any other quote is literal text, so an unmatched quote does not consume the following lines.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    element_at,
    exists,
    expr,
    get,
    is_valid_utf8,
    isnotnull,
    lag,
    last,
    lead,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rpad,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
)

from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup
from motorledger.sinks.folder import HadoopFolder
from motorledger.sources.files import scan_files, scanned_path, sniff_files
from motorledger.sources.xlsx import ROWS_PER_BLOCK, UNREADABLE

# In these patterns, SEP is a placeholder for the file's separator.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN}(?![^SEP\r\n])|[^SEP\r\n]*+)"
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:SEP{_FIELD_PATTERN})*+)(?:\r\n?|\n|\z)"
_CHUNK_KEYS = ["file", "piece"]
_SNIFF_BYTES = 1 << 16


def read_chunks(
    files_df: DataFrame, folder: str, lines_per_piece: int = 2000
) -> DataFrame:
    """Scan the files that ``path`` names, in splits of ``spark.sql.files.maxPartitionBytes``.

    A file is cut at its line feeds, or at its carriage returns if it begins with more of those.
    That choice changes no record.

    Returns:
        The columns of ``files``, the ``content`` of each piece, and ``piece``, by which the pieces
        of a file are in order. Every file has at least one.
    """

    def is_cr_terminated(sample: bytes) -> bool:
        return sample.count(b"\r") > sample.count(b"\n") + sample.endswith(b"\r")

    root = HadoopFolder(files_df.sparkSession, folder)
    files_df = materialize(files_df)
    cr_paths = sniff_files(files_df, root, _SNIFF_BYTES, is_cr_terminated)
    is_cr_file = col("path").isin(cr_paths)
    chunks_df = _scan_chunks(
        files_df.where(~is_cr_file), root, "\n", lines_per_piece
    ).drop("file_size")
    if cr_paths:
        chunks_df = chunks_df.union(
            _strip_added_terminator(
                _scan_chunks(files_df.where(is_cr_file), root, "\r", lines_per_piece)
            )
        )
    enriched_df = balanced_lookup(
        chunks_df, files_df, "path", "inner", spread_by="piece"
    )
    return enriched_df.unionByName(
        files_df.withColumn("content", lit(b"")), allowMissingColumns=True
    )


def split_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record, including empty lines. A file may also yield null records.

    Args:
        chunks_df: The output of ``read_chunks``, or whole files with their ``content``. The other
            columns must uniquely identify each file.

    Returns:
        Those columns as the ``file`` struct, the file's ``is_utf8`` flag and ``separator`` (the
        first semicolon, comma or tab in its first non-empty line), the 1-based ``record_no``, and
        the ``record`` without its line terminator.
    """
    decoded_df = _with_separators(_decode_chunks(chunks_df))
    resolved_df = decoded_df.join(
        materialize(_resolve_chunk_boundaries(decoded_df)), _CHUNK_KEYS
    )
    records = _extract_records(col("starts_open"), col("ends_open"))
    exploded_df = resolved_df.select(
        "*", posexplode_outer(records).alias("at", "record")
    )

    # Strip the sentinel quotes added at chunk boundaries.
    prefix_len = (col("starts_open") & (col("at") == 0)).cast("int")
    suffix_len = (col("ends_open") & (col("at") == col("count") - 1)).cast("int")
    text = substring(
        "record", 1 + prefix_len, length("record") - prefix_len - suffix_len
    )
    record_no = (col("first_no") + col("at")).alias("record_no")
    keys = ["file", "is_utf8", "separator", record_no]
    is_fragment = coalesce(prefix_len + suffix_len > 0, lit(False))
    fragments = sort_array(collect_list(struct("piece", text.alias("text"))))["text"]
    reassembled_df = (
        exploded_df.where(is_fragment)
        .groupBy(*keys)
        .agg(array_join(fragments, "").alias("record"))
    )
    return exploded_df.where(~is_fragment).select(*keys, "record").union(reassembled_df)


def parse_fields(record: Column | str) -> Column:
    """Split a record on the row's ``separator`` and unquote its fields; empty ones become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        text = when(field.rlike(r'(?s)\A".*"\z'), unescaped).otherwise(field)
        return when(text != "", text)

    raw_fields = regexp_extract_all(
        concat("separator", record), _pattern_for_separator(f"SEP({_FIELD_PATTERN})")
    )
    return transform(raw_fields, unquote)


def decode_delimited(chunks_df: DataFrame) -> DataFrame:
    """Decode the same input as ``split_records`` into blocks in the ``decode_sheets`` format.

    Records are numbered from 1, including blank ones, and the first non-blank record is the header.
    Files that are not valid UTF-8 are marked unreadable. Every file yields at least one block.
    """
    records_df = split_records(chunks_df).withColumn("cells", parse_fields("record"))
    row = struct(col("record_no").cast("int").alias("sheet_row"), "cells")
    rows = sort_array(collect_list(when(exists("cells", isnotnull), row))).alias("rows")
    block_no = expr(f"record_no div {ROWS_PER_BLOCK}").alias("block_no")
    blocks_df = materialize(records_df.groupBy("file", "is_utf8", block_no).agg(rows))
    headers_df = materialize(
        blocks_df.groupBy("file").agg(F.min(get("rows", 0)).alias("first"))
    )

    header = coalesce("first.cells", array())
    width = array_max(
        transform(header, lambda text, index: when(text.isNotNull(), index + 1))
    )
    return balanced_lookup(blocks_df, headers_df, "file", spread_by="block_no").select(
        "file.*",
        when(~col("is_utf8"), UNREADABLE).alias("problem"),
        F.slice(header, 1, zeroifnull(width)).alias("header"),
        F.filter("rows", lambda x: x["sheet_row"] > col("first.sheet_row")).alias(
            "rows"
        ),
    )


def _scan_chunks(
    files_df: DataFrame, root: HadoopFolder, line_sep: str, lines_per_piece: int
) -> DataFrame:
    """Return ``path``, ``piece``, ``content`` and ``file_size`` of chunks ending in ``line_sep``."""
    scan_df = scan_files(
        files_df,
        root,
        files_df.sparkSession.read.format("text").option("lineSep", line_sep),
    )
    line_id = monotonically_increasing_id().alias("place")
    metadata_cols = [
        f"_metadata.{name}" for name in ("file_path", "file_size", "file_block_start")
    ]
    lines_df = scan_df.select(*metadata_cols, line_id, "value")
    chunk_id = array("file_block_start", expr(f"place div {lines_per_piece}")).alias(
        "piece"
    )
    sorted_lines = sort_array(collect_list(struct("place", "value")))["value"]
    content = (
        concat(array_join(sorted_lines, line_sep), lit(line_sep))
        .cast("binary")
        .alias("content")
    )
    chunks_df = lines_df.groupBy("file_path", "file_size", chunk_id).agg(content)
    return chunks_df.select(
        scanned_path(col("file_path"), root), "piece", "content", "file_size"
    )


def _strip_added_terminator(chunks_df: DataFrame) -> DataFrame:
    """Strip a final terminator that is not in the source file. After an LF, it would add a line."""
    chunks_df = materialize(chunks_df)
    size_diff = F.sum(length("content")) - F.max("file_size")
    added_bytes = size_diff.isin(1, 1 - len(BOM_UTF8)).cast("int").alias("added")
    last_chunks_df = chunks_df.groupBy("path").agg(
        F.max("piece").alias("piece"), added_bytes
    )
    trimmed_content = substring(
        "content", 1, length("content") - zeroifnull("added")
    ).alias("content")
    return chunks_df.join(last_chunks_df, ["path", "piece"], "left").select(
        "path", "piece", trimmed_content
    )


def _decode_chunks(chunks_df: DataFrame) -> DataFrame:
    raw_text = coalesce(col("content").cast("string"), lit(""))
    text = make_valid_utf8(raw_text)
    if "piece" not in chunks_df.columns:
        # Only whole files need the BOM stripped; Spark's text reader already does it for chunks.
        text = regexp_replace(text, r"\A\x{FEFF}", "")
        chunks_df = chunks_df.withColumn("piece", lit([0]))
    file_key = struct(*chunks_df.drop("piece", "content").columns)
    columns = file_key, coalesce("piece", array()), is_valid_utf8(raw_text), text
    return materialize(chunks_df.select(*columns).toDF(*_CHUNK_KEYS, "is_utf8", "text"))


def _with_separators(chunks_df: DataFrame) -> DataFrame:
    """Add the file-level ``separator`` and ``is_utf8`` flag to each chunk.

    If a chunk boundary splits a CRLF, the LF is moved back to the preceding chunk.
    """
    candidate_separator = regexp_extract("text", r"\A[\r\n]*+[^;,\t\r\n]*+([;,\t])", 1)
    non_empty_chunk_id = when(col("text").rlike(r"[^\r\n]"), col("piece"))
    boundary_chars = {"head": substring("text", 1, 1), "tail": substring("text", -1, 1)}
    summary_df = chunks_df.withColumns(
        {"found": candidate_separator, "filled": non_empty_chunk_id} | boundary_chars
    ).drop("text")
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("piece")
    separator = rpad(concat_ws("", min_by("found", "filled").over(file_window)), 1, ",")
    metadata_cols = {
        "separator": separator,
        "is_utf8": bool_and("is_utf8").over(file_window),
        "gives": concat(lag("tail", 1, "").over(ordered_window), "head") == "\r\n",
        "takes": concat("tail", lead("head", 1, "").over(ordered_window)) == "\r\n",
    }
    metadata_df = materialize(
        summary_df.withColumns(metadata_cols).select(*_CHUNK_KEYS, *metadata_cols)
    )
    trimmed_text = when(col("gives"), substr("text", lit(2))).otherwise(col("text"))
    realigned_text = concat_ws("", trimmed_text, when(col("takes"), "\n"))
    joined_df = chunks_df.drop("is_utf8").join(metadata_df, _CHUNK_KEYS)
    return joined_df.withColumn("text", realigned_text).drop("gives", "takes")


def _resolve_chunk_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's quote state, record count and first record number.

    ``starts_open`` and ``ends_open`` indicate that the chunk starts or ends inside a quoted field.
    """
    quote_states = lit(False), lit(True)
    quote_prefixed_text = concat(lit('"'), "text")
    has_valid_close = rlike(
        quote_prefixed_text,
        _pattern_for_separator(rf"\A{_QUOTED_PATTERN}(?![^SEP\r\n])"),
    )
    # The trailing sentinel quote parses as a separate record unless it closes a field.
    left_open = [
        element_at(_extract_records(start, lit(True)), -1) != '"'
        for start in quote_states
    ]
    record_counts = [
        size(_extract_records(start, end))
        for start in quote_states
        for end in quote_states
    ]
    summary_df = chunks_df.select(
        *_CHUNK_KEYS,
        when(quote_prefixed_text.rlike(rf"\A{_QUOTED_PATTERN}"), has_valid_close).alias(
            "closes"
        ),
        array(*left_open).alias("left_open"),
        array(*record_counts).alias("counts"),
    )

    ordered_window = Window.partitionBy("file").orderBy("piece")
    lookahead_window = ordered_window.orderBy(desc("piece")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_closed_later = coalesce(
        last("closes", ignorenulls=True).over(lookahead_window), lit(False)
    )
    exit_states = {
        f"exit_{state}": col("left_open")[state] & is_closed_later for state in (0, 1)
    }
    # A chunk either resets the quote state to a fixed value, preserves it, or toggles it. The
    # state is therefore the parity of the toggles since the last reset.
    reset_count = count_if(col("exit_0") == col("exit_1")).over(ordered_window)
    toggle_count = count_if("exit_0").over(
        Window.partitionBy("file", "settings").orderBy("piece")
    )
    starts_open = col("starts_open").cast("int")
    record_count = get("counts", 2 * starts_open + col("ends_open").cast("int"))
    first_record_no = (
        F.sum(record_count - starts_open).over(ordered_window) - record_count + 1
    )
    return (
        summary_df.withColumns(exit_states)
        .withColumn("settings", reset_count)
        .withColumn("ends_open", toggle_count % 2 == 1)
        .withColumn("starts_open", lag("ends_open", 1, False).over(ordered_window))
        .withColumns({"count": record_count, "first_no": first_record_no})
        .select(*_CHUNK_KEYS, "starts_open", "ends_open", "count", "first_no")
    )


def _extract_records(starts_open: Column, ends_open: Column) -> Column:
    """Extract records from ``text``, adding a sentinel quote where a field spans a chunk boundary."""
    padded_text = concat_ws("", when(starts_open, '"'), "text", when(ends_open, '"'))
    return regexp_extract_all(padded_text, _pattern_for_separator(_RECORD_PATTERN))


def _pattern_for_separator(template: str) -> Column:
    return replace(lit(template), lit("SEP"), col("separator"))
