"""Failure risk model that predicts which runs will hit an error when copied.

Failures tend to involve outliers: very many or very long entries, many or large files, non-finite values that a target
may reject, or runs still in progress. Each size is therefore encoded as a log-transformed feature, plus binary
indicators for order-of-magnitude thresholds.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.learning.linear import LinearModel, logistic
from runshift.model import DELETED, ENTRY_KINDS, Tables
from runshift.operators.entries import to_long_entries
from runshift.operators.inventory import count_keys, with_counts
from runshift.workspace import stage_and_count

UNFINISHED_STATUSES = ("RUNNING", "SCHEDULED")
SIZE_THRESHOLDS = {
    "tags": (),
    "params": (10, 100),
    "metrics": (10,),
    "files": (0, 10),
    "bytes": (10_000, 100_000),
    "longest_value": (100, 1_000),
}
# L2 regularization strength, expressed as a number of examples. Its effect decreases as the training set grows.
PRIOR_STRENGTH = 30


def build_risk_features(source: Tables) -> DataFrame:
    """Returns run_id and numeric features derived only from each run's own row, entries and files."""
    entry_stats = (
        to_long_entries(source)
        .groupBy("run_id")
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(name)
                for name, kind in ENTRY_KINDS.items()
            ],
            F.max(F.length("text_value")).alias("longest_value"),
            F.count_if(F.abs("metric_value") >= math.inf).alias("non_finite"),
        )
    )
    runs = with_counts(
        with_counts(source.runs, entry_stats), count_keys(files=source.artifacts)
    )
    features = {
        "is_unfinished": F.col("status").isin(*UNFINISHED_STATUSES),
        "is_deleted": F.col("lifecycle_stage") == DELETED,
        "has_non_finite": F.col("non_finite") > 0,
    }
    for size_col, thresholds in SIZE_THRESHOLDS.items():
        features[f"log_{size_col}"] = F.log1p(size_col)
        features |= {
            f"{size_col}_over_{threshold}": F.col(size_col) > threshold
            for threshold in thresholds
        }
    return runs.select(
        "run_id",
        *[value.cast("double").alias(name) for name, value in features.items()],
    ).fillna(0.0)


def fit_risk_model(features: DataFrame, labels: DataFrame) -> LinearModel:
    """Fits a logistic regression to the runs in `labels` (run_id, faulty).

    Falls back to an intercept-only model of the smoothed base rate if only one class is present.
    """
    labeled_df = features.join(
        labels.select("run_id", F.col("faulty").cast("double").alias("label")), "run_id"
    )
    training_df, [num_examples, num_faulty] = stage_and_count(
        labeled_df, F.lit(True), F.col("label") == 1
    )
    if num_faulty in (0, num_examples):
        return LinearModel(math.log((num_faulty + 1) / (num_examples - num_faulty + 1)))
    # With few features, iteratively reweighted least squares needs far fewer passes than gradient descent.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=PRIOR_STRENGTH / num_examples, tol=1e-3
    )
    return LinearModel.fit(estimator, training_df, features.drop("run_id").columns)


def risk(model: LinearModel) -> Column:
    """Returns the predicted fault probability, computed from the columns of `build_risk_features`."""
    return logistic(model.apply())
