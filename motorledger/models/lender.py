"""Impute the lender for liens whose creditor is missing or unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    get,
    isnotnull,
    lit,
    when,
)

from motorledger.functions.flags import is_yes
from motorledger.functions.text import uppercase_columns
from motorledger.models.training import (
    TEST,
    TRAIN,
    fit_class_probabilities,
    split_name,
    is_validation_row,
    with_probabilities,
)
from motorledger.operators.grouping import count_by, first_per_key, sum_units
from motorledger.operators.scratch import materialize
from motorledger.operators.skew import balanced_lookup
from motorledger.plans.lenders import with_creditor_name
from motorledger.plans.registrations import current_registrations
from motorledger.settings import DEFAULT_SETTINGS, Settings
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs

FEATURES = ("brand", "model_family", "segment", "service", "department", "sales_zone")
OTHER = "OTHER"


def impute_missing_lender(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    named_lenders: int = 20,
) -> DataFrame:
    """Classify every current lien as one of the top lenders or ``OTHER``, with a confidence score.

    The predictions and model are saved along with ``lender_scores``, which compares accuracy on the
    held-out monthly rows against a baseline that always predicts the brand's most frequent lender.
    """
    inputs = Inputs(spark, input_dir)
    liens = current_registrations(inputs, settings).where(is_yes("lien_1"))
    liens = with_creditor_name(
        liens, inputs.creditors.withColumns(uppercase_columns("entity"))
    )
    liens = liens.withColumnRenamed("creditor_name", "label").withColumn(
        "split_name", split_name()
    )
    counts = materialize(
        count_by(liens, "split_name", is_validation_row(), "label", *FEATURES)
    )

    lender_counts = sum_units(counts.where(col("split_name") == TRAIN), "label")
    top_lenders = [
        row.label
        for row in lender_counts.orderBy(desc("units"), "label").take(named_lenders)
    ]
    classes = list(dict.fromkeys([*top_lenders, OTHER]))
    label = when(col("label").isin(top_lenders), col("label")).when(
        isnotnull("label"), OTHER
    )
    counts = counts.withColumn("class_no", array_position(lit(classes), label) - 1)
    with Store(spark, output_dir).release(lender_classes=classes) as release:
        model_dir = release.replace_files("lender_model")
        fit = fit_class_probabilities(counts, FEATURES, len(classes), model_dir)
        release.replace(
            "lender_scores", fit.describe(_compute_metrics(counts, fit.chances))
        )
        predictions = with_probabilities(liens, fit.chances).select(
            "src_row",
            "split_name",
            label.alias("label"),
            get(lit(classes), _predicted_class()).alias("predicted_lender"),
            array_max("chances").alias("confidence"),
        )
        return release.replace("imputed_lenders", predictions)


def _predicted_class() -> Column:
    return (array_position("chances", array_max("chances")) - 1).cast("int")


def _compute_metrics(counts: DataFrame, probabilities: DataFrame) -> DataFrame:
    train, test = (counts.where(col("split_name") == name) for name in (TRAIN, TEST))

    def accuracy(prediction: Column) -> Column:
        correct_units = when(prediction == col("class_no"), col("units")).otherwise(0)
        return F.sum(correct_units) / F.sum("units")

    brand_counts = sum_units(train, "brand", "class_no")
    majority_classes = first_per_key(
        brand_counts, "brand", order=[-col("units"), "class_no"]
    )
    majority_classes = majority_classes.select(
        "brand", col("class_no").alias("favourite")
    )
    scored = with_probabilities(test, probabilities)
    return balanced_lookup(scored, majority_classes, "brand", nulls_match=True).agg(
        F.sum("units").alias("test_rows"),
        accuracy(_predicted_class()).alias("accuracy"),
        accuracy(coalesce("favourite", lit(0))).alias("baseline_accuracy"),
    )
