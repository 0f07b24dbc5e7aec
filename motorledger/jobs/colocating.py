"""Bucket registrations and sales so that reports can join them by vehicle without a shuffle.

The vehicle join is the only report join in which both sides grow. The shuffle happens once, at
write time: both sides are bucketed identically by vehicle key.

A hot key, such as null or a placeholder, would skew one bucket, so its registrations are salted.
The salt is part of the bucket key and starts at 1 for hot keys, so salt 0 means that one bucket
holds all rows of the key. The sales side is the narrow table ``vehicle_sales``: each vehicle's
first sale per month, replicated for every salt value of its key.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from motorledger.functions.text import normalize_key
from motorledger.jobs.daily_market import daily_market_job
from motorledger.operators.grouping import first_per_key
from motorledger.operators.skew import SALT_COLUMN, find_hot_keys
from motorledger.operators.stacking import union_tables
from motorledger.schemas import REPORT_INPUTS
from motorledger.session import run_concurrently
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.buckets import BucketSpec
from motorledger.sinks.store import Release, Store
from motorledger.sources.inputs import (
    BUCKET_KEYS,
    REGISTRATION_FILES,
    VEHICLE_SALES,
    Inputs,
)

# A single task sorts each bucket, on both write and join. This many rows need about 400 MB.
ROWS_PER_BUCKET = 750_000
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
_SALE_COLUMNS = ("src_row", "sale_year", "sale_month", "showroom", "dealer", "site_id")


def write_colocated(
    release: Release,
    registrations: DataFrame,
    sales: DataFrame,
    bucket_count: int | None = None,
) -> None:
    """Overwrite ``registrations`` and ``vehicle_sales`` with identically bucketed tables.

    Defaults to one bucket per core, or more if buckets would exceed ``ROWS_PER_BUCKET``.
    Registration buckets are sorted by source file so that scans can still skip superseded files.
    """
    spark, join_key = release.spark, BUCKET_KEYS[0]
    if bucket_count is None:
        required_buckets = min(
            math.ceil(registrations.count() / ROWS_PER_BUCKET), _MAX_BUCKETS
        )
        bucket_count = max(required_buckets, spark.sparkContext.defaultParallelism)
    keyed_registrations = registrations.withColumn(
        join_key, normalize_key("vehicle_id")
    )
    hot_keys = find_hot_keys(keyed_registrations, [join_key], bucket_count)
    keyed_sales = sales.select(
        normalize_key("vehicle_id").alias(join_key), *_SALE_COLUMNS
    ).dropna(subset=join_key)
    first_sales = first_per_key(keyed_sales, join_key, "sale_year", "sale_month")
    salt = col(SALT_COLUMN) + (hot_keys.parts() > 1).cast("int")
    salted_registrations = hot_keys.deal(keyed_registrations, "src_row").withColumn(
        SALT_COLUMN, salt
    )
    replicated_sales = hot_keys.repeat(first_sales).withColumn(SALT_COLUMN, salt)

    write_bucketed = partial(
        release.replace_bucketed, buckets=BucketSpec(BUCKET_KEYS, bucket_count)
    )
    write_tasks = [
        partial(
            write_bucketed,
            "registrations",
            salted_registrations,
            order=["src_file", "src_row"],
        ),
        partial(
            write_bucketed,
            VEHICLE_SALES,
            replicated_sales,
            order=["sale_year", "sale_month"],
        ),
    ]
    run_concurrently(spark, write_tasks)


def colocate_inputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    bucket_count: int | None = None,
) -> DataFrame:
    """Copy Parquet inputs into the bucketed import layout and return each table's row count."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    inputs.require(*REPORT_INPUTS)
    unbucketed_tables = {
        name: getattr(inputs, name) for name in REPORT_INPUTS if name != "registrations"
    }
    unbucketed_tables[REGISTRATION_FILES] = inputs.registration_files().distinct()
    with store.release() as release:
        join_inputs = inputs.registrations, inputs.dealer_sales
        copy_tasks = [
            partial(release.replace, *table) for table in unbucketed_tables.items()
        ]
        run_concurrently(
            spark,
            [
                partial(write_colocated, release, *join_inputs, bucket_count),
                *copy_tasks,
            ],
        )
    return get_table_row_counts(store)


def colocated_daily_market(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bucket the inputs into the ``inputs`` subfolder and run the daily market job on them."""
    output_path = Store(spark, output_dir).folder.path
    colocate_inputs(spark, input_dir, f"{output_path}/inputs")
    return daily_market_job(spark, f"{output_path}/inputs", output_path, settings)


def get_table_row_counts(store: Store) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table in the store."""
    count_dfs = [store.read(name).agg(lit(name), count("*")) for name in store]
    return union_tables(*[df.toDF("table_name", "row_count") for df in count_dfs])
