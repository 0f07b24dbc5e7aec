"""A content-addressed web archive that deduplicates payloads and can restore every record.

An archive folder contains two Parquet tables:

* ``payloads``: each distinct ``payload``, keyed by its SHA-256 ``digest``;
* ``headers``: each record's exact ``header`` and ``trailer``, the ``digest`` and ``generation`` of
  its payload, and its provenance columns.

Most of a new crawl duplicates the previous one. An archive may therefore reference a *parent*, in
which case it stores only the payloads that have no intact copy in any ancestor. Its *generation* is
its number of ancestors. Archives are immutable once written.

The headers are written last, so their presence marks an archive as complete. Reading joins the
tables and verifies every payload's digest: a missing or corrupt payload fails the job instead of
producing an incorrect record. Only built-in Spark functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    get,
    isnull,
    length,
    lit,
    raise_error,
    sha2,
    when,
)

from motorledger.llm.storage import require_empty_folder, materialize, stored_briefly
from motorledger.llm.warc import (
    BLANK_LINE,
    build_page_headers,
    page_payload,
    split_record,
)
from motorledger.operators.skew import balanced_lookup
from motorledger.sinks.folder import HadoopFolder

UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ANCESTORS_FILE = "ancestors.json"
_PAYLOAD_KEYS = ["digest", "generation"]
# The caller's columns are stored with this prefix to avoid name collisions with archive columns.
_ORIGIN_PREFIX = "origin_"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
    revisit_bytes: int = 100,
    parent_dir: str | None = None,
) -> None:
    """Archive one WARC record for each row of ``page_id``, ``url`` and ``html``.

    Among pages with identical payloads, the lowest id becomes the response and the rest become
    revisits. Null ids sort last, and ties are broken by URL. Duplicate rows each get a record with
    a unique id. Null HTML becomes an empty payload, and a null or empty URL becomes
    ``about:blank``. Each page is stored as a single value regardless of size. The input may be
    empty, and other columns are ignored.

    Args:
        pages: The pages to archive.
        archive_dir: A new or empty folder.
        captured_at: The capture time written to the records.
        revisit_bytes: Minimum payload size for a revisit. Smaller payloads are always responses,
            as a revisit would save no space.
        parent_dir: An earlier archive to deduplicate payloads against; this does not affect the
            records. The parent and its ancestors must not be moved or deleted afterwards.
    """
    folder = require_empty_folder(pages.sparkSession, archive_dir)
    ancestors = _read_lineage(pages.sparkSession, parent_dir)
    headers = build_page_headers(pages, captured_at, revisit_bytes)
    headers = headers.withColumnRenamed("page_id", f"{_ORIGIN_PREFIX}page_id")
    headers = headers.withColumn("trailer", lit(BLANK_LINE.encode()))
    _write(headers, pages.select(page_payload()), folder, ancestors)


def archive_records(
    records: DataFrame, archive_dir: str, parent_dir: str | None = None
) -> None:
    """Archive arbitrary WARC records, such as those from ``read_warc_files``, in a new or empty folder.

    ``read_archive`` restores each ``record`` byte for byte, even if it is truncated or malformed,
    along with the other columns, which may have any name. Null records and duplicate rows are
    preserved, and the input may be empty. See ``archive_pages`` for ``parent_dir``.
    """
    folder = require_empty_folder(records.sparkSession, archive_dir)
    ancestors = _read_lineage(records.sparkSession, parent_dir)
    prefixed = records.toDF(
        *[n if n == "record" else _ORIGIN_PREFIX + n for n in records.columns]
    )
    split = prefixed.select("*", *split_record(col("record"))).drop("record")
    with stored_briefly(split) as parts:
        digest = when(length("payload") > 0, sha2("payload", 256))
        headers = parts.withColumn("digest", digest).drop("payload")
        _write(headers, parts.select("payload").dropna(), folder, ancestors)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Restore every ``record``, spreading widely shared payloads across tasks to avoid join skew."""
    payloads = _read_payloads(spark, _read_lineage(spark, archive_dir))
    integrity_error = raise_error(
        format_string("the payload %s is missing or altered", "digest")
    )
    verified_payload = when(isnull("digest"), lit(b"")).when(
        _digest_matches(), col("payload")
    )
    record = concat("header", verified_payload.otherwise(integrity_error), "trailer")
    headers = spark.read.parquet(f"{archive_dir}/headers")
    joined = balanced_lookup(headers, payloads, _PAYLOAD_KEYS, spread_by="header")
    restored = joined.withColumn("record", record).drop(
        "header", "payload", "trailer", *_PAYLOAD_KEYS
    )
    return restored.toDF(
        *[name.removeprefix(_ORIGIN_PREFIX) for name in restored.columns]
    )


def audit_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List every payload that would make ``read_archive`` fail. A valid archive returns no rows.

    Payloads are hashed during the scan, so only their keys are shuffled.

    Returns:
        The ``digest``, the ``archive`` expected to contain it, the ``problem`` (``missing`` or
        ``altered``) and ``n_records``, the number of records that reference it.
    """
    lineage = _read_lineage(spark, archive_dir)
    stored = _read_payloads(spark, lineage).select(
        *_PAYLOAD_KEYS, _digest_matches().alias("is_intact")
    )
    headers = spark.read.parquet(f"{archive_dir}/headers").dropna(subset="digest")
    referenced = headers.groupBy(*_PAYLOAD_KEYS).agg(count("*").alias("n_records"))
    problem = when(isnull("is_intact"), "missing").when(~col("is_intact"), "altered")
    archive = get(lit(lineage), "generation").alias("archive")
    checked = referenced.join(stored, _PAYLOAD_KEYS, "left")
    return checked.select(
        "digest", archive, problem.alias("problem"), "n_records"
    ).dropna()


def _digest_matches() -> Column:
    return sha2("payload", 256) == col("digest")


def _read_lineage(spark: SparkSession, archive_dir: str | None) -> list[str]:
    """Return the paths of an archive's ancestors in generation order, followed by its own."""
    if archive_dir is None:
        return []
    folder = HadoopFolder(spark, archive_dir)
    if not any(name.endswith(".parquet") for name in folder.names("headers")):
        raise FileNotFoundError(f"{folder.path} is no complete archive")
    ancestors = (
        json.loads(folder.read_text(_ANCESTORS_FILE))
        if folder.exists(_ANCESTORS_FILE)
        else []
    )
    return [*ancestors, folder.path]


def _read_payloads(spark: SparkSession, lineage: Sequence[str]) -> DataFrame:
    tables = [
        spark.read.parquet(f"{folder}/payloads").withColumn(
            "generation", lit(generation)
        )
        for generation, folder in enumerate(lineage)
    ]
    return reduce(DataFrame.unionByName, tables)


def _write(
    headers: DataFrame, payloads: DataFrame, folder: HadoopFolder, ancestors: list[str]
) -> None:
    keyed_payloads = payloads.select(sha2("payload", 256).alias("digest"), "payload")
    # Each task deduplicates map-side first, so a common payload is shuffled only once per task.
    keyed_payloads = keyed_payloads.dropDuplicates(["digest"])
    generation = lit(len(ancestors))
    if ancestors:
        folder.create_text(_ANCESTORS_FILE, json.dumps(ancestors))
        # Verify the ancestors' payloads so that a valid copy is never dropped for a corrupt one.
        intact = _read_payloads(headers.sparkSession, ancestors).where(
            _digest_matches()
        )
        inherited = materialize(
            intact.groupBy("digest").agg(F.min("generation").alias("generation"))
        )
        keyed_payloads = keyed_payloads.join(inherited, "digest", "left_anti")
        headers = balanced_lookup(headers, inherited, "digest", spread_by="header")
        generation = coalesce("generation", generation)
    materialize(keyed_payloads, f"{folder.path}/payloads")
    materialize(headers.withColumn("generation", generation), f"{folder.path}/headers")
