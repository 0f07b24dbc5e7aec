"""Tests that the content-addressed archive round-trips WARC records. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
from email.parser import BytesHeaderParser

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from motorledger.llm.payload_digests import compute_matching_digest, normalize_digest
from motorledger.llm.queries import archived_pages
from motorledger.llm.warc import (
    iter_warc_records,
    index_records,
    read_warc_files,
    write_warc_files,
)
from motorledger.llm.web_archive import (
    archive_pages,
    archive_records,
    audit_archive,
    read_archive,
)
from tests.builders import put
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    sort_rows,
    to_sorted_tuples,
    task_sizes,
)
from tests.llm.corpora import table

PAGE_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 99\r\n\r\n" * 3
# Pairs of (page row, ID of the original page if this row is a revisit).
CASES = [
    ((7, "http://a.example/", "ñ" * 50), -3),
    ((-3, None, "ñ" * 50), None),
    ((None, "", "ñ" * 50), -3),
    *[((page_id, "http://b.example/", "x" * 99), None) for page_id in (1, 2)],
    ((3, "http://c.example/a b\r\nWARC-Type: revisit", None), None),
    ((4, "http://ñ.example/", ""), None),
    ((5, "http://d.example/", FAKE_WARC_HEADERS), None),
    ((5, "http://d.example/", FAKE_WARC_HEADERS), 5),
    ((6, "http://e.example/", "long\0" * 1_000_000), None),
]


def build_external_record(record_type: str, content_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\ncontent-type: {content_type}\r\nX-Name: é\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode("latin-1")
        + block
        + b"\r\n\r\n"
    )


def build_resource_records(spark, payload_chars: str):
    """Return a DataFrame with one resource record per character, using it as the payload."""
    records = [
        build_external_record("resource", "text/plain", char.encode())
        for char in payload_chars
    ]
    return spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))


def build_crawler_record(
    record_type: str, day: int, declared_payload: bytes, payload: bytes = b""
) -> bytes:
    """Build a typical crawler record, with a base32 SHA-1 digest and no WARC-Refers-To header."""
    digest = base64.b32encode(hashlib.sha1(declared_payload).digest()).decode()
    fields = (
        f"WARC-Date: 2020-01-{day:02d}T00:00:00Z\r\nWARC-Payload-Digest: sha1:{digest}"
    )
    return build_external_record(record_type, f"text/plain\r\n{fields}", payload)


def read_stored_payloads(archive_dir) -> str:
    return b"".join(
        sorted(pq.read_table(archive_dir / "payloads")["payload"].to_pylist())
    ).decode()


def test_archived_pages_match_reference_query(spark, medium_dir):
    assert_same_rows(
        archived_pages(spark, medium_dir),
        run_reference_query("archived_pages", medium_dir),
    )


def test_edge_case_pages_are_deduplicated_and_exported_as_valid_warc(spark, tmp_path):
    table(spark, [page for page, _ in CASES], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    archive_dir = str(tmp_path / "archive")
    expected_rows = []
    expected_records = []
    for (page_id, _, html), original_id in CASES:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected_rows.append(
            (page_id, len(payload), digest, record_type, original_id, True)
        )
        expected_records.append(
            (record_type, f"sha256:{digest}", b"" if original_id else payload)
        )
    assert to_sorted_tuples(
        archived_pages(spark, str(tmp_path), archive_dir)
    ) == sort_rows(expected_rows)
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 5

    write_warc_files(
        read_archive(spark, archive_dir).repartition(3), str(tmp_path / "warc")
    )
    data = gzip.decompress(
        b"".join(file.read_bytes() for file in tmp_path.glob("warc/*.gz"))
    )
    headers, actual_records = [], []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        fields = BytesHeaderParser().parsebytes(header.removeprefix(b"WARC/1.1\r\n"))
        headers.append(fields)
        size = int(fields["Content-Length"])
        payload = data[:size].partition(b"\r\n\r\n")[2]
        data = data[size + 4 :]
        actual_records.append(
            (*fields.get_all("WARC-Type"), fields["WARC-Payload-Digest"], payload)
        )
    assert sorted(actual_records) == sorted(expected_records)
    record_ids = {fields["WARC-Record-ID"] for fields in headers}
    assert len(record_ids) == len(CASES)
    assert {fields["WARC-Refers-To"] for fields in headers} - record_ids == {None}
    exported_df = read_warc_files(spark, str(tmp_path / "warc"))
    assert to_sorted_tuples(exported_df, "record") == to_sorted_tuples(
        read_archive(spark, archive_dir), "record"
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n\xff"
    http_content_type = "application/http; msgtype=response"
    records = [
        build_external_record(
            "warcinfo", "application/warc-fields", b"software: none\r\n"
        ),
        build_external_record(
            "response", http_content_type, b"HTTP/1.0 200 \xe9\r\nA:  b\r\n\r\n" + image
        ),
        build_external_record("resource", "image/png", image),
        build_external_record(
            "response", http_content_type, b"HTTP/1.0 200 OK\n\nbare line feeds"
        ),
        build_external_record("revisit", http_content_type, b""),
    ]
    put(tmp_path / "warc/a.warc", b"".join(records))
    put(tmp_path / "warc/_b/b.warc.gz", b"".join(map(gzip.compress, records)))
    archive_records(
        read_warc_files(spark, str(tmp_path / "warc")), str(tmp_path / "archive")
    )
    restored_df = read_archive(spark, str(tmp_path / "archive"))
    numbered_records = list(enumerate(records, start=1))
    assert to_sorted_tuples(restored_df) == [
        (path, *x) for path in ("_b/b.warc.gz", "a.warc") for x in numbered_records
    ]
    assert (
        pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist().count(image)
        == 1
    )
    index = to_sorted_tuples(
        index_records(restored_df.where("path = 'a.warc'")),
        "record_no",
        "payload_bytes",
    )
    assert index == [(1, 16), (2, len(image)), (3, len(image)), (4, 0), (5, None)]


def test_record_truncated_at_any_offset_round_trips(spark, tmp_path):
    record = build_external_record(
        "response", "application/http", b"HTTP/1.0 200 OK\r\n\r\n\xfftext"
    )
    truncated_rows = [(size, record[:size]) for size in range(len(record) + 1)]
    archive_records(
        spark.createDataFrame(truncated_rows, "trailer long, record binary"),
        str(tmp_path),
    )
    assert to_sorted_tuples(read_archive(spark, str(tmp_path))) == truncated_rows


def test_normalizes_digests_across_algorithms_and_encodings(spark):
    cases = [
        (b"", raw_digest, None)
        for raw_digest in (None, "", "sha1:", "sha1:ABC", "crc32:00000000")
    ]
    for algorithm in ("md5", "sha1", "SHA-256", "sha512"):
        for payload in (bytes([size]) * size for size in range(40)):
            digest = hashlib.new(algorithm.lower().replace("-", ""), payload)
            base32_digest, hex_digest = (
                base64.b32encode(digest.digest()).decode(),
                digest.hexdigest(),
            )
            encodings = (
                hex_digest,
                hex_digest.upper(),
                base32_digest,
                base32_digest.rstrip("=").lower(),
            )
            cases += [
                (payload, f"{algorithm}:{encoded}", f"{digest.name}:{hex_digest}")
                for encoded in encodings
            ]
    df = spark.createDataFrame(cases, "payload binary, written string, expected string")
    df = df.withColumn("stated", normalize_digest(col("written")))
    df = df.withColumn(
        "measured", compute_matching_digest(col("payload"), col("stated"))
    )
    assert [
        row for row in df.collect() if not row.stated == row.measured == row.expected
    ] == []


def test_revisit_without_refers_to_resolves_to_earliest_intact_record(spark):
    records = [
        build_crawler_record("response", 1, b"page", b"forged"),
        build_crawler_record("response", 3, b"page", b"page"),
        build_crawler_record("response", 2, b"page", b"page"),
        build_crawler_record("revisit", 4, b"page"),
        build_crawler_record("revisit", 5, b"never seen"),
        None,
    ]
    index_df = index_records(
        spark.createDataFrame(enumerate(records), "n long, record binary")
    )
    assert to_sorted_tuples(
        index_df, "n", "payload_bytes", "is_intact", "original.n"
    ) == [
        (0, 6, False, None),
        (1, 4, True, None),
        (2, 4, True, None),
        (3, 4, True, 2),
        (4, None, None, None),
        (5, None, None, None),
    ]


def test_index_requires_only_record_column_and_overwrites_conflicting_columns(spark):
    base_index_df = index_records(build_resource_records(spark, "aa"))
    conflict_df = build_resource_records(spark, "aa").withColumns(
        {name: lit(0) for name in [*base_index_df.columns, "row"]}
    )
    conflict_index_df = index_records(conflict_df)
    assert sorted(conflict_index_df.columns) == sorted([*base_index_df.columns, "row"])
    for index_df in (base_index_df, conflict_index_df):
        assert (
            to_sorted_tuples(index_df, "record_type", "payload_bytes")
            == [("resource", 1)] * 2
        )


def test_rejects_tampered_payload(spark, tmp_path):
    archive_pages(
        table(spark, [(1, "http://a.example/", "true")], PAGE_SCHEMA),
        str(tmp_path / "good"),
    )
    for name in ("headers", "payloads"):
        original = pq.read_table(tmp_path / "good" / name)
        tampered = (
            original.set_column(1, "payload", pa.array([b"lies"]))
            if name == "payloads"
            else original
        )
        pq.write_to_dataset(tampered, tmp_path / "forged" / name)
    with pytest.raises(PySparkException, match="missing or altered"):
        read_archive(spark, str(tmp_path / "forged")).collect()
    with pytest.raises(FileExistsError):
        archive_pages(table(spark, [], PAGE_SCHEMA), str(tmp_path / "good"))


def test_incremental_crawls_store_only_new_payloads(spark, tmp_path, unaided):
    crawls = [("aab", "ab"), ("bcc", "c"), ("acd", "d"), ("", "")]
    parent_dir = None
    for crawl_no, (payloads, new_payloads) in enumerate(crawls):
        archive_dir = tmp_path / str(crawl_no)
        records_df = build_resource_records(spark, payloads)
        archive_records(records_df, str(archive_dir), parent_dir)
        assert read_stored_payloads(archive_dir) == new_payloads
        assert to_sorted_tuples(
            read_archive(spark, str(archive_dir))
        ) == to_sorted_tuples(records_df)
        parent_dir = str(archive_dir)
    with pytest.raises(FileNotFoundError, match="no complete archive"):
        archive_records(records_df, str(tmp_path / "orphan"), str(tmp_path / "absent"))


def test_parent_archive_does_not_change_page_records(spark, tmp_path):
    pages_df = table(spark, [page for page, _ in CASES[:-1]], PAGE_SCHEMA)
    parent_dir = str(tmp_path / "first")
    child_dir = str(tmp_path / "again")
    archive_pages(pages_df, parent_dir)
    archive_pages(pages_df, child_dir, parent_dir=parent_dir)
    assert pq.read_table(f"{child_dir}/payloads").num_rows == 0
    assert_same_rows(read_archive(spark, child_dir), read_archive(spark, parent_dir))


def test_corruption_is_reported_and_not_inherited_by_child_archive(spark, tmp_path):
    valid_dir, corrupt_dir, child_dir = (
        tmp_path / name for name in ("good", "damaged", "heir")
    )
    records_df = build_resource_records(spark, "aabc")
    digest_a, digest_b, digest_c = (
        hashlib.sha256(char.encode()).hexdigest() for char in "abc"
    )
    archive_records(records_df, str(valid_dir))
    pq.write_to_dataset(pq.read_table(valid_dir / "headers"), corrupt_dir / "headers")
    # Simulate corruption: one payload is altered and another is missing.
    pq.write_to_dataset(
        pa.table({"digest": [digest_a, digest_c], "payload": [b"?", b"c"]}),
        corrupt_dir / "payloads",
    )
    expected = [
        (digest_a, f"file:{corrupt_dir}", "altered", 2),
        (digest_b, f"file:{corrupt_dir}", "missing", 1),
    ]
    assert to_sorted_tuples(audit_archive(spark, str(corrupt_dir))) == sorted(expected)

    archive_records(records_df, str(child_dir), str(corrupt_dir))
    assert read_stored_payloads(child_dir) == "ab"
    assert audit_archive(spark, str(child_dir)).isEmpty()


def test_preserves_arbitrary_column_names_and_null_records(spark, tmp_path):
    columns = ["header", "Payload", "digest", "generation", "origin_x", "a.b", "record"]
    rows = [
        (*"uvwxyz", build_external_record("resource", "text/plain", b"a")),
        (*"uvwxyz", None),
    ]
    archive_records(spark.createDataFrame(rows, columns), str(tmp_path))
    restored_df = read_archive(spark, str(tmp_path))
    assert restored_df.columns == columns and to_sorted_tuples(restored_df) == rows


def test_rejects_file_truncated_mid_record():
    record = build_external_record("resource", "text/plain", b"\r\n\r\ntext")
    for size in range(1, len(record)):
        with pytest.raises(ValueError, match="a record does not"):
            list(iter_warc_records(io.BytesIO(record + record[:size])))


def test_skewed_payload_join_is_spread_across_tasks(spark, tmp_path, unaided):
    pages_df = spark.range(4000).selectExpr(
        "id page_id", "'' url", "string(id % 2 * id) html"
    )
    archive_pages(pages_df, str(tmp_path))
    assert task_sizes(read_archive(spark, str(tmp_path)))[0] < 1000


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []
