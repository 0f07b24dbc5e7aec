"""Cluster showrooms into segments by how their customers finance their vehicles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from motorledger.functions.flags import is_lease, is_yes
from motorledger.operators.grouping import sum_units
from motorledger.operators.joins import lookup
from motorledger.operators.scratch import materialize
from motorledger.plans.aliases import canonicalize_showrooms
from motorledger.plans.dealers import first_sales, join_first_registration
from motorledger.plans.registrations import current_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs

SHARE_FEATURES = ["lease_share", "lien_share", "leader_share"]
_SEEDS = range(1, 21)


def showroom_profiles(
    inputs: Inputs, settings: Settings, min_vehicles: int
) -> DataFrame:
    """Compute each showroom's shares of vehicles leased, under lien, and with the top creditor."""
    sales = first_sales(inputs.dealer_sales, "showroom")
    registrations = current_registrations(inputs, settings)
    vehicles = join_first_registration(
        registrations, sales, "leasing", "lien_1", "creditor_id"
    )
    vehicles = canonicalize_showrooms(vehicles, inputs.name_aliases)
    counts = materialize(
        vehicles.groupBy("showroom", "creditor_id").agg(
            count("*").alias("units"),
            count_if(is_lease()).alias("leases"),
            count_if(is_yes("lien_1")).alias("liens"),
        )
    )
    creditor_counts = sum_units(counts, "creditor_id").dropna()
    top_creditor = creditor_counts.agg(
        min_by("creditor_id", struct(-col("units"), "creditor_id"))
    )
    top_creditor_units = when(
        col("creditor_id") == top_creditor.scalar(), col("units")
    ).otherwise(0)
    numerators = dict(zip(SHARE_FEATURES, ("leases", "liens", "leading")))
    return (
        counts.withColumn("leading", top_creditor_units)
        .groupBy("showroom")
        .agg(
            F.sum("units").alias("vehicles"),
            *[
                (F.sum(numerator) / F.sum("units")).alias(share)
                for share, numerator in numerators.items()
            ],
        )
        .where(isnotnull("showroom") & (col("vehicles") >= min_vehicles))
    )


def assign_segments(profiles: DataFrame, segments: int) -> DataFrame:
    """Add ``segment_no`` using k-means on ``SHARE_FEATURES``.

    Segments are numbered in order of their minimum ``showroom`` value. If there are no more distinct
    points than segments, each distinct point becomes its own segment.
    """
    if profiles.select(*SHARE_FEATURES).distinct().count() <= segments:
        clustered = profiles.withColumn("cluster", array(*SHARE_FEATURES))
    else:
        clustered = _run_kmeans(profiles, segments)
    # There is only one row per segment here, so the collected list stays small.
    min_showrooms = clustered.groupBy("cluster").agg(F.min("showroom").alias("least"))
    sorted_clusters = min_showrooms.agg(
        sort_array(collect_list(struct("least", "cluster"))).alias("all")
    )
    cluster_indices = sorted_clusters.select(
        posexplode("all.cluster").alias("index", "cluster")
    )
    segment_no = (col("index") + 1).alias("segment_no")
    return lookup(clustered, cluster_indices, "cluster").select(
        *profiles.columns, segment_no
    )


def showroom_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    segments: int = 4,
    min_vehicles: int = 5,
) -> DataFrame:
    """Assign each showroom to a segment, and save each segment's size and mean shares."""
    profiles = materialize(
        showroom_profiles(Inputs(spark, input_dir), settings, min_vehicles)
    )
    with Store(spark, output_dir).release() as release:
        showrooms = release.replace(
            "showroom_segments", assign_segments(profiles, segments)
        )
        means = [avg(share).alias(share) for share in SHARE_FEATURES]
        summary = showrooms.groupBy("segment_no").agg(
            count("*").alias("showrooms"), *means
        )
        release.replace("segment_means", summary)
    return showrooms


def _run_kmeans(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    points = VectorAssembler(inputCols=SHARE_FEATURES, outputCol="features").transform(
        profiles
    )
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters, seed=seed, tol=1e-9, maxIter=1000, predictionCol="cluster"
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points)
    raise RuntimeError(f"no start gave {num_clusters} non-empty segments")
