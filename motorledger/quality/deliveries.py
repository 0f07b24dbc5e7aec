"""Quality reports on changes between successive deliveries of the month-to-date extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    percentile_approx,
    stack,
    struct,
    upper,
    when,
    xxhash64,
)

from motorledger.functions.flags import is_financed
from motorledger.operators.grouping import (
    count_by,
    first_per_key,
    aggregate_after_shuffle,
)
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.operators.series import distinct_dates
from motorledger.operators.skew import balanced_lookup
from motorledger.plans.registrations import (
    delivered_files,
    in_market,
    monthly_file_prefilter,
    with_file_dates,
    with_vehicle_date,
    with_vehicle_period,
)
from motorledger.schemas import data_columns
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sources.inputs import Inputs


def delivery_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every registration file with its date, row count and the file that supersedes it.

    ``replaced_by`` is null for the files that the reports use. Extracts are month-to-date, so a
    file with fewer rows than one it supersedes was probably truncated. ``rows_lost`` is the
    shortfall.
    """
    inputs = Inputs(spark, input_dir)
    counts = count_by(inputs.registrations, "src_file", name="row_count")
    files = lookup(
        inputs.registration_files().distinct(), counts, "src_file", nulls_match=True
    )
    files = with_file_dates(materialize(files.fillna({"row_count": 0})))
    latest_files = files.groupBy("file_month").agg(
        F.max("src_file").alias("latest"),
        max_by("row_count", "src_file").alias("latest_rows"),
    )
    return lookup(files, latest_files, "file_month").select(
        *files.columns,
        nullif("latest", "src_file").alias("replaced_by"),
        greatest(col("row_count") - col("latest_rows"), lit(0)).alias("rows_lost"),
    )


def redelivery_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Diff each monthly file against its predecessor for added, withdrawn or corrected vehicles.

    A row takes part in up to two comparisons, once as old and once as new. A single aggregation
    both deduplicates each file to its first row per vehicle and pairs the old and new rows.
    """
    inputs = Inputs(spark, input_dir)
    registrations = inputs.registrations.where(monthly_file_prefilter())
    value_cols = sorted(set(data_columns(registrations.schema)) - {"vehicle_id"})
    previous_file = lag("src_file").over(
        Window.partitionBy("file_month").orderBy("src_file")
    )
    file_pairs = (
        _monthly_files(inputs.registration_files().where(monthly_file_prefilter()))
        .select(previous_file.alias("old_file"), col("src_file").alias("new_file"))
        .dropna()
        .withColumn("src_file", explode(array("old_file", "new_file")))
    )
    df = balanced_lookup(registrations, materialize(file_pairs), "src_file", "inner")
    df = with_vehicle_period(df).where(isnotnull("vehicle_key"))

    def first_row_in_file(file_col: str) -> Column:
        row_order = when(col("src_file") == col(file_col), col("src_row"))
        return min_by(struct("src_row", *value_cols), row_order)

    keys = ["vehicle_key", "old_file", "new_file"]

    def pair_rows(shuffled_df: DataFrame) -> DataFrame:
        return shuffled_df.groupBy(xxhash64("vehicle_key"), *keys).agg(
            first_row_in_file("old_file").alias("old"),
            first_row_in_file("new_file").alias("new"),
        )

    pairs = aggregate_after_shuffle(
        df.select(*keys, "src_file", "src_row", *value_cols), keys, pair_rows
    )
    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()
    changed_cols = [
        when(in_both & ~old[name].eqNullSafe(new[name]), name) for name in value_cols
    ]
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .when(coalesce(*changed_cols).isNotNull(), "corrected")
    )
    return pairs.select(
        "old_file",
        "new_file",
        "vehicle_key",
        change_type.alias("change_type"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
        old["src_row"].alias("old_row"),
        new["src_row"].alias("new_row"),
    ).where(isnotnull("change_type"))


def report_revisions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconstruct the monthly market totals as of each delivery date.

    Rows are counted once per file. Each file's counts are added on its delivery date and subtracted
    when it is superseded, so every point-in-time snapshot is a running sum and needs no rescan.
    """
    inputs = Inputs(spark, input_dir)
    market_df = with_vehicle_period(inputs.registrations.where(in_market(settings)))
    counts = market_df.groupBy("src_file", "reg_period").agg(
        count("*").alias("units"), count_if(is_financed()).alias("financed")
    )
    counts = materialize(with_file_dates(counts))
    files = materialize(
        _monthly_files(inputs.registration_files().where(monthly_file_prefilter()))
    )
    delivery_dates = distinct_dates(files, "file_date")
    valid_to = lead("file_date").over(
        Window.partitionBy("file_month").orderBy("file_date")
    )
    validity_ranges = (
        files.groupBy("file_month", "file_date")
        .agg(F.max("src_file").alias("src_file"))
        .select("src_file", col("file_date").alias("enters"), valid_to.alias("leaves"))
    )
    valid_from = when(isnull("file_date"), get(delivery_dates, 0)).otherwise(
        col("enters")
    )
    versioned_counts = (
        lookup(counts, validity_ranges, "src_file")
        .withColumn("enters", valid_from)
        .dropna(subset=["reg_period", "enters"])
    )
    events = stack(lit(2), "enters", lit(1), "leaves", lit(-1)).alias(
        "changed_on", "sign"
    )
    deltas = (
        versioned_counts.select("reg_period", "units", "financed", events)
        .where(isnotnull("changed_on"))
        .groupBy("reg_period", "changed_on")
        .agg(
            *[
                F.sum(col("sign") * col(name)).alias(name)
                for name in ("units", "financed")
            ]
        )
    )

    running_window = Window.partitionBy("reg_period").orderBy("changed_on")
    snapshots = deltas.select(
        "reg_period",
        "changed_on",
        lead("changed_on").over(running_window).alias("next_change"),
        col("units").alias("change"),
        F.sum("units").over(running_window).alias("units"),
        F.sum("financed").over(running_window).alias("financed_units"),
    ).withColumn("dates", delivery_dates)

    def is_valid_on(day: Column) -> Column:
        return (day >= col("changed_on")) & coalesce(
            day < col("next_change"), lit(True)
        )

    revision = when(col("known_on") == col("changed_on"), col("change")).otherwise(0)
    return snapshots.withColumn(
        "known_on", explode(F.filter("dates", is_valid_on))
    ).select(
        "known_on", "reg_period", "units", "financed_units", revision.alias("revision")
    )


def approx_reporting_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate per department how many days a registration takes to appear in an extract.

    This shows whether a 30-day lookback is enough. The quantiles come from mergeable sketches
    with a rank error of 1/10,000; the other metrics are exact.
    """
    registrations = Inputs(spark, input_dir).registrations.where(
        monthly_file_prefilter()
    )
    files = materialize(_monthly_files(registrations))
    monthly_df = balanced_lookup(registrations, files, "src_file", "inner")
    keys = ["vehicle_key", "reg_date"]
    df = with_vehicle_date(monthly_df).select(
        *keys, "file_date", "src_row", "department"
    )
    first_seen_df = first_per_key(df, *keys, order=["file_date", "src_row"]).dropna(
        subset=keys
    )
    delay = datediff("file_date", "reg_date")
    quantiles = percentile_approx(delay, [0.5, 0.9, 0.99], 10_000)
    return first_seen_df.groupBy(upper("department").alias("department")).agg(
        count("*").alias("units"),
        count_if(delay > 30).alias("over_30_days"),
        F.max(delay).alias("max_delay"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ],
    )


def _monthly_files(registrations: DataFrame) -> DataFrame:
    return delivered_files(registrations).where(isnotnull("file_date"))
