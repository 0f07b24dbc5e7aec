"""Exactly-once updates of a store from a stream.

These jobs set no watermark: the registry reports rows months late, and none may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motorledger.operators.scratch import scratch_scope
from motorledger.schemas import SCHEMAS
from motorledger.sinks.store import Release, Store

# By default, the file source skips files over a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "3650000d"


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder), recursiveFileLookup=True)


def start_store_update_query(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Release], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch to the store as a single release.

    The release also records the batch ID. If the query stops after the release but before Spark
    commits its checkpoint, the replayed batch is detected and skipped. The checkpoint is kept in
    the store's folder, so a restart needs only that folder. Use a separate folder for each stream.

    Args:
        stream_df: The input rows, or the updated rows of a streaming aggregation.
        store: The store that holds the tables and the checkpoint.
        apply_batch: Applies one micro-batch to the release.
        interval: The trigger interval, such as ``5 minutes``. If omitted, the query processes the
            available input and stops.
    """

    def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_id", -1):
            # A replayed batch must still be computed so that Spark updates its own state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.release(batch_id=batch_id) as release:
            apply_batch(batch_df, release)

    return start_foreach_batch_query(stream_df, store, apply_idempotently, interval)


def start_foreach_batch_query(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per batch, checkpointing in the store's folder."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder.path}/_progress")
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
        .start()
    )
