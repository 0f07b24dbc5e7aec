"""Build and parse WARC 1.1 records (ISO 28500) with column expressions; read and write WARC files.

A ``record`` is a binary value made up of a *header*, a *payload* and a *trailer* (a blank line).
The header is everything before the payload, so it includes the HTTP header if there is one.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    endswith,
    explode,
    get,
    isnull,
    least,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from motorledger.llm.batches import MEGABYTE
from motorledger.llm.groups import with_group_totals
from motorledger.llm.payload_digests import (
    digest_algorithm,
    compute_matching_digest,
    normalize_digest,
)
from motorledger.llm.storage import require_empty_folder, new_file, materialize
from motorledger.operators.skew import balanced_lookup
from motorledger.sinks.folder import HadoopFolder, task_filesystem
from motorledger.sources.files import list_files, repartition_files

RESPONSE, REVISIT = "response", "revisit"
BLANK_LINE = "\r\n\r\n"
# Extension header field holding the id of the record's source page.
PAGE_ID = "Page-ID"
# Standard WARC profile for a revisit that omits a payload stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\r\ncontent-length:[ \t]*(\d+)")


def page_payload() -> Column:
    """Return a page's ``html`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("html").cast("binary"), lit(b"")).alias("payload")


def build_page_headers(
    pages: DataFrame, captured_at: datetime, revisit_bytes: int
) -> DataFrame:
    """Return the ``page_id``, record ``header`` and payload ``digest`` of each page.

    A revisit has no payload, so its ``digest`` is null. Only digests are shuffled, not payloads.
    """
    payload = page_payload()
    metadata_cols = (
        col("page_id").cast("long"),
        _target_uri(),
        sha2(payload, 256),
        length(payload),
    )
    metadata = pages.select(*metadata_cols).toDF("page_id", "uri", "digest", "size")
    copy_no = explode(sequence(lit(1), "count")).alias("copy")
    numbered = materialize(
        metadata.groupBy(*metadata.columns).count().select(*metadata.columns, copy_no)
    )
    capture_key = struct(
        isnull("page_id").alias("is_nameless"), "page_id", "uri", "copy"
    )
    captures = numbered.withColumn("own", capture_key)
    ranked = with_group_totals(captures, ["digest"], "own", first=(F.min, "own"))

    is_revisit = (col("size") >= revisit_bytes) & (col("own") != col("first"))
    date = lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    revisit_fields = {
        "WARC-Profile": lit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id("first"),
        "WARC-Refers-To-Target-URI": col("first.uri"),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": lit("length"),
    }
    warc_fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("own"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        PAGE_ID: col("page_id"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header = concat(_format_header("WARC/1.1", warc_fields), http_header).alias(
        "header"
    )
    return ranked.select(
        "page_id", header, when(~is_revisit, col("digest")).alias("digest")
    )


def header_field(record: Column, name: str) -> Column:
    """Return the first value of a WARC header field, or null. Names are case-insensitive."""
    header = substring_index(record.cast("string"), BLANK_LINE, 1)
    values = regexp_extract_all(
        header, lit(rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)")
    )
    return get(values, 0)


def split_record(record: Column) -> tuple[Column, Column, Column]:
    """Split a record losslessly into ``header``, ``payload`` and ``trailer``, even if malformed."""
    is_http = lower(header_field(record, "Content-Type")).startswith("application/http")
    header_ends = [
        octet_length(substring_index(record.cast("string"), BLANK_LINE, n))
        for n in (1, 2)
    ]
    blank_line = lit(BLANK_LINE.encode())
    trailer = when(endswith(record, blank_line), blank_line).otherwise(lit(b""))
    block_end = length(record) - length(trailer)
    header_len = least(
        when(is_http, header_ends[1]).otherwise(header_ends[0]) + len(BLANK_LINE),
        block_end,
    )
    header = substring(record, 1, header_len)
    payload = substring(record, header_len + 1, block_end - header_len)
    return header.alias("header"), payload.alias("payload"), trailer.alias("trailer")


def index_records(records: DataFrame) -> DataFrame:
    """Extract metadata from each ``record``, resolving a revisit's payload from its original.

    The original is the record that the revisit references. Many crawlers omit the reference, in
    which case it is the earliest record whose payload matches the revisit's digest and that
    declares a digest of the same algorithm; ties are broken by the lowest record id. Null and
    duplicate records each keep a row, and the input may be empty.

    Returns:
        The other input columns, plus these, which replace columns of the same name:
        ``record_type``, ``target_uri``, the ``payload_bytes`` and SHA-256 ``payload_digest`` of the
        full payload, ``is_intact`` (whether it matches the digest declared in the header; null if
        this cannot be verified), and ``original``: for a revisit, the other columns and
        ``target_uri`` of its original. If the original is missing, the payload metadata is null.
    """
    metadata = materialize(_extract_record_metadata(records))
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    join_key = explode(array_compact(array("record_id", "own.measured"))).alias(
        "refers_to"
    )
    sort_key = struct(isnull("date"), "date", "record_id", "own.payload_digest")
    originals = (
        metadata.where(~is_revisit)
        .drop("refers_to")
        .select("*", join_key)
        .groupBy("refers_to")
    )
    originals = originals.agg(min_by(struct("row", "own"), sort_key).alias("named"))
    resolved = balanced_lookup(
        metadata.where(is_revisit), originals, "refers_to", spread_by="record_id"
    )
    payload_info = when(is_revisit, col("named.own")).otherwise(col("own"))
    declared_digest = col("stated")
    computed_digests = (
        concat(lit("sha256:"), payload_info["payload_digest"]),
        payload_info["measured"],
    )
    digest_checks = [
        when(
            digest_algorithm(digest) == digest_algorithm(declared_digest),
            digest == declared_digest,
        )
        for digest in computed_digests
    ]
    index_fields = {
        "record_type": col("record_type"),
        "payload_bytes": payload_info["payload_bytes"],
        "payload_digest": payload_info["payload_digest"],
        "is_intact": coalesce(*digest_checks),
        "original": col("named.row"),
    }
    row = reduce(
        lambda acc, field: acc.withField(*field), index_fields.items(), col("row")
    )
    indexed = resolved.unionByName(
        metadata.where(~is_revisit), allowMissingColumns=True
    )
    return indexed.select(row.alias("row")).select("row.*")


def write_warc_files(records: DataFrame, warc_dir: str) -> DataFrame:
    """Write each partition's ``record`` values as a ``.warc.gz`` file, one gzip member per record.

    The folder must be new or empty. A file appears under its final name only once fully written.

    Returns:
        A manifest of ``file`` and ``n_records``, also written to the ``manifest`` subfolder.
    """
    folder = require_empty_folder(records.sparkSession, warc_dir)
    filesystem, root = task_filesystem(folder.path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = chain.from_iterable(batch["record"] for batch in batches)
        if (first := next(values, None)) is None:
            return
        file_name = f"records-{TaskContext.get().partitionId():08d}.warc.gz"
        with new_file(filesystem, f"{root}/{file_name}") as stream:
            members = (
                gzip.compress(value.as_py(), 6, mtime=0)
                for value in chain([first], values)
            )
            count = sum(1 for _ in map(stream.write, members))
        yield pa.record_batch({"file": [file_name], "n_records": [count]})

    manifest = (
        records.select("record")
        .dropna()
        .mapInArrow(write_partition, "file string, n_records long")
    )
    return materialize(manifest, f"{folder.path}/manifest")


def read_warc_files(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read all WARC files under a folder as ``path``, 1-based ``record_no`` and raw ``record``.

    Each file is streamed by one task. A truncated or malformed file fails the job with an error
    that names the file.
    """
    filesystem, root = task_filesystem(HadoopFolder(spark, warc_dir).path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as raw:
                stream = (
                    gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
                )
                try:
                    yield from _batch_records(path, iter_warc_records(stream))
                except (ValueError, EOFError, gzip.BadGzipFile) as error:
                    raise ValueError(
                        f"{path} is no complete WARC file: {error}"
                    ) from error

    files = list_files(spark, warc_dir).where(col("path").rlike(r"\.warc(\.gz)?\z"))
    partitioned_files = repartition_files(files.select("path"), "path")
    return partitioned_files.mapInArrow(
        read_partition, "path string, record_no long, record binary"
    )


def iter_warc_records(stream: io.BufferedIOBase) -> Iterator[bytes]:
    """Split a stream into records by ``Content-Length``, so payloads may contain arbitrary bytes."""
    while version := stream.read(len("WARC/")):
        if version != b"WARC/":
            raise ValueError("a record does not begin with its version")
        lines = [version + stream.readline()]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            raise ValueError("a record does not state its length")
        block = stream.read(int(length_match[1]))
        trailer = stream.read(len(BLANK_LINE))
        if trailer != BLANK_LINE.encode():
            raise ValueError("a record does not end where it says")
        yield header + block + trailer


def _extract_record_metadata(records: DataFrame) -> DataFrame:
    """Extract each record's header fields and ``own`` payload size and digests; drop the bytes."""
    record, uri_col = col("record"), "target_uri"
    passthrough_names = [
        n.replace("`", "``")
        for n in records.columns
        if n.lower() not in ("record", uri_col)
    ]
    fields = [col(f"`{name}`") for name in passthrough_names]
    row = struct(*fields, header_field(record, "WARC-Target-URI").alias(uri_col)).alias(
        "row"
    )
    declared_digest = header_field(record, "WARC-Payload-Digest").alias("stated")
    parts = records.select(row, record, declared_digest, split_record(record)[1])
    payload_info = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        compute_matching_digest(col("payload"), col("stated")).alias("measured"),
    )
    return parts.withColumn("stated", normalize_digest(col("stated"))).select(
        "row",
        "stated",
        header_field(record, "WARC-Type").alias("record_type"),
        header_field(record, "WARC-Record-ID").alias("record_id"),
        header_field(record, "WARC-Date").try_cast("timestamp").alias("date"),
        coalesce(header_field(record, "WARC-Refers-To"), "stated").alias("refers_to"),
        payload_info.alias("own"),
    )


def _batch_records(path: str, records: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record_no, record in enumerate(records, start=1):
        buffer.append({"path": path, "record_no": record_no, "record": record})
        if (buffered_bytes := buffered_bytes + len(record)) >= 4 * MEGABYTE:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header as its first line, its non-null fields and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    text = concat_ws("\r\n", lit(first_line), *lines)
    return concat(text, lit(BLANK_LINE)).cast("binary")


def _target_uri() -> Column:
    """Percent-encode spaces and control characters in ``url`` so it cannot break its header line."""

    def escape(text: Column, code_point: int) -> Column:
        return replace(text, lit(chr(code_point)), lit(f"%{code_point:02X}"))

    url = col("url").cast("string")
    escaped = when(url.rlike(r"[\x00-\x20]"), reduce(escape, range(0x21), url))
    return escaped.when(url != "", url).otherwise("about:blank")


def _record_id(capture_col: str) -> Column:
    """Derive a UUIDv8 from the capture key and payload digest, so ids are stable across reruns."""
    digest = sha2(concat(to_json(capture_col), "digest"), 256)
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
