"""Predict the probability that a vehicle is under lien when its flag is missing or invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, greatest, least, lit, log, when

from motorledger.functions.flags import NO, YES
from motorledger.models.training import (
    TEST,
    TRAIN,
    fit_class_probabilities,
    split_name,
    is_validation_row,
    with_probabilities,
)
from motorledger.operators.grouping import count_by
from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup
from motorledger.plans.registrations import current_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs

# The other flags and the tax IDs are excluded: they leak the label and are missing when it is.
FEATURES = (
    "brand",
    "model_family",
    "market_class",
    "fuel",
    "service",
    "segment",
    "department",
    "sales_zone",
)
_MIN_PROBABILITY = 1e-6


def predict_missing_lien_flag(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the lien ``probability`` for every current registration.

    The predictions and model are saved along with ``lien_flag_scores``, which compares log loss on
    the held-out monthly rows against a baseline that predicts each brand's historical lien rate.
    """
    label = when(col("lien_1") == YES, 1).when(col("lien_1") == NO, 0)
    registrations = current_registrations(Inputs(spark, input_dir), settings)
    registrations = registrations.withColumn("label", label).withColumn(
        "split_name", split_name()
    )
    class_no = col("label").alias("class_no")
    counts = materialize(
        count_by(registrations, "split_name", is_validation_row(), class_no, *FEATURES)
    )
    with Store(spark, output_dir).release() as release:
        fit = fit_class_probabilities(
            counts, FEATURES, 2, release.replace_files("lien_flag_model")
        )
        release.replace(
            "lien_flag_scores", fit.describe(_compute_metrics(counts, fit.chances))
        )
        predictions = with_probabilities(registrations, fit.chances).select(
            "src_row", "split_name", "label", _lien_probability().alias("probability")
        )
        return release.replace("lien_flag_chances", predictions)


def _lien_probability() -> Column:
    return greatest(
        least(get("chances", 1), lit(1 - _MIN_PROBABILITY)), lit(_MIN_PROBABILITY)
    )


def _compute_metrics(counts: DataFrame, probabilities: DataFrame) -> DataFrame:
    train, test = (counts.where(col("split_name") == name) for name in (TRAIN, TEST))

    def log_loss(probability: Column) -> Column:
        true_class_probability = when(col("class_no") == 1, probability).otherwise(
            1 - probability
        )
        return F.sum(-log(true_class_probability) * col("units")) / F.sum("units")

    smoothed_rate = (F.sum(col("class_no") * col("units")) + 1) / (F.sum("units") + 2)
    brand_rates = train.groupBy("brand").agg(smoothed_rate.alias("brand_rate"))
    scored = with_probabilities(test, probabilities)
    return balanced_lookup(scored, brand_rates, "brand", nulls_match=True).agg(
        F.sum("units").alias("test_rows"),
        log_loss(_lien_probability()).alias("log_loss"),
        log_loss(coalesce("brand_rate", lit(0.5))).alias("baseline_log_loss"),
    )
