"""Shared classifier utilities: train/test split, feature hashing and training on grouped counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    log,
    pmod,
    trim,
    upper,
    when,
    xxhash64,
)

from motorledger.operators.grouping import sum_units
from motorledger.operators.scratch import materialize, scratch_folder
from motorledger.operators.skew import balanced_lookup
from motorledger.session import run_concurrently

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Feature hashing fixes the model size regardless of cardinality and handles unseen values.
HASH_SIZE = 2**13
# Candidate L2 penalties, expressed as an equivalent number of rows. Ties go to the earliest.
PRIOR_STRENGTHS = (10.0, 1.0, 100.0)
TOLERANCE = 1e-5
_MAX_INT = 2**31 - 1


class FitResult(NamedTuple):
    """Class probabilities (``chances``) for every feature combination, plus training metadata."""

    chances: DataFrame
    prior_rows: float | None = None
    iterations: int = 0

    def describe(self, scores: DataFrame) -> DataFrame:
        """Add the selected prior strength and the iteration count to a row of metrics."""
        prior_rows = lit(self.prior_rows).cast("double")
        return scores.withColumns(
            {"prior_rows": prior_rows, "iterations": lit(self.iterations)}
        )


def split_name() -> Column:
    """Assign labelled rows to a split: closed yearly files to train, later monthly files to test."""
    return (
        when(isnull("label"), UNLABELLED)
        .when(isnull("file_month"), TRAIN)
        .otherwise(TEST)
    )


def is_validation_row() -> Column:
    """Return whether a training row is in the 20% validation set used to tune the penalty."""
    return (pmod(xxhash64("src_row"), lit(5)) == 0).alias("validates")


def fit_class_probabilities(
    counts: DataFrame, features: Sequence[str], num_classes: int, model_dir: str
) -> FitResult:
    """Fit a logistic regression on categorical features, ignoring case and surrounding spaces.

    Training and scoring both run on distinct feature combinations, so their cost does not grow with
    the number of registrations. If the training data has fewer than two classes, smoothed base rates
    are returned instead of fitting a model. The penalty is tuned within the training split, and each
    fit runs until its loss improves by less than ``TOLERANCE``.

    Args:
        counts: The ``units`` per ``split_name``, ``validates``, ``class_no`` and feature
            combination. Only the training split is used for fitting.
        features: The categorical column names.
        num_classes: The number of classes, which are indexed from 0.
        model_dir: An empty directory in which to save the fitted model.
    """
    train = counts.where(col("split_name") == TRAIN)
    combinations = counts.select(*features).distinct()
    class_counts = dict(sum_units(train, "class_no").collect())
    total_units = sum(class_counts.values())
    if len(class_counts) < 2:
        base_rates = [
            (class_counts.get(i, 0) + 1) / (total_units + num_classes)
            for i in range(num_classes)
        ]
        return FitResult(combinations.withColumn("chances", lit(base_rates)))

    normalized = {f"_{name}": coalesce(upper(trim(name)), lit("")) for name in features}
    hasher = FeatureHasher(
        numFeatures=HASH_SIZE, inputCols=[*normalized], outputCol="features"
    )
    train = sum_units(
        train.withColumns(normalized), "validates", "class_no", *normalized
    )
    examples = hasher.transform(materialize(train))
    prior_strength = _select_prior_strength(examples)
    model, iterations = _fit_logistic_regression(
        examples, prior_strength / total_units, f"{model_dir}/model"
    )
    scored = model.transform(hasher.transform(combinations.withColumns(normalized)))
    probabilities = vector_to_array(col("probability")).alias("chances")
    return FitResult(
        materialize(scored.select(*features, probabilities)), prior_strength, iterations
    )


def _select_prior_strength(examples: DataFrame) -> float:
    """Return the prior strength with the lowest validation log loss, training on the other rows."""
    spark = examples.sparkSession
    train = examples.where(~col("validates"))
    class_counts = [units for _, units in sum_units(train, "class_no").collect()]
    if len(class_counts) < 2:
        return PRIOR_STRENGTHS[0]
    true_class_probability = get(
        vector_to_array(col("probability")), col("class_no").cast("int")
    )

    def validation_loss(strength: float) -> float:
        model, _ = _fit_logistic_regression(
            train, strength / sum(class_counts), scratch_folder(spark, "model")
        )
        scored = model.transform(examples.where("validates"))
        return (
            scored.agg(F.sum(-log(true_class_probability) * col("units"))).first()[0]
            or 0.0
        )

    losses = run_concurrently(
        spark, [partial(validation_loss, strength) for strength in PRIOR_STRENGTHS]
    )
    return PRIOR_STRENGTHS[losses.index(min(losses))]


def _fit_logistic_regression(
    examples: DataFrame, reg_param: float, path: str
) -> tuple[LogisticRegressionModel, int]:
    model = LogisticRegression(
        labelCol="class_no",
        weightCol="units",
        regParam=reg_param,
        standardization=False,
        maxIter=_MAX_INT,
        tol=TOLERANCE,
    ).fit(examples)
    model.save(path)
    # Reload to drop the training summary, which holds the session and cannot be serialized to tasks.
    return LogisticRegressionModel.load(path), model.summary.totalIterations


def with_probabilities(df: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Join the ``chances`` column from ``fit_class_probabilities`` on the feature columns."""
    return balanced_lookup(
        df, probabilities, probabilities.drop("chances").columns, nulls_match=True
    )
