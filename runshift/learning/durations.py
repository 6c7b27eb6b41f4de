"""Copy duration model: a fixed cost per run, plus a cost per param, metric key, file and byte."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.learning.linear import LinearModel
from runshift.model import Tables
from runshift.operators.inventory import count_keys, with_counts

WORKLOAD_FEATURES = ("params", "metrics", "files", "bytes")
REWEIGHTING_ITERATIONS = 4
# Huber-style loss: quadratic for relative errors below this threshold and linear above it.
RESIDUAL_THRESHOLD = 0.1


@dataclass(frozen=True)
class DurationModel:
    """Linear cost model in milliseconds, with the shortest observed duration as a lower bound on predictions."""

    costs: LinearModel
    shortest_ms: float

    def predict(self) -> Column:
        return F.greatest(self.costs.apply(), F.lit(float(self.shortest_ms)))


def build_workload_features(source: Tables) -> DataFrame:
    """Returns run_id and the `WORKLOAD_FEATURES` columns for each source run."""
    counts = count_keys(
        params=source.params, metrics=source.metrics, files=source.artifacts
    )
    return with_counts(source.runs.select("run_id"), counts)


def timed_copies(ledger: DataFrame) -> DataFrame:
    """Returns the distinct ledger entries with a positive duration, renaming source_run_id to run_id."""
    return (
        ledger.where("duration_ms > 0")
        .distinct()
        .withColumnRenamed("source_run_id", "run_id")
    )


def fit_duration_model(training_df: DataFrame) -> DurationModel:
    """Fits a model that predicts duration_ms from the `WORKLOAD_FEATURES` columns.

    Variance grows with duration, and stalled copies produce outliers. The fit therefore starts from the median and
    uses iteratively reweighted least squares (IRLS) to reduce absolute relative error, with one pass per iteration.
    """
    count, median_ms, min_ms, max_ms = training_df.agg(
        F.count("*"),
        F.percentile_approx("duration_ms", 0.5),
        F.min("duration_ms"),
        F.max("duration_ms"),
    ).first()
    model = DurationModel(LinearModel(median_ms or 1), min_ms or 1)
    if count <= len(WORKLOAD_FEATURES) + 1 or min_ms == max_ms:
        return model
    estimator = LinearRegression(
        labelCol="duration_ms", weightCol="weight", solver="normal", regParam=1e-3
    )
    for _ in range(REWEIGHTING_ITERATIONS):
        predicted = model.predict()
        relative_error = F.greatest(
            F.abs(F.col("duration_ms") / predicted - 1), F.lit(RESIDUAL_THRESHOLD)
        )
        weighted_df = training_df.withColumn(
            "weight", (median_ms / predicted) ** 2 / relative_error
        )
        model = DurationModel(
            LinearModel.fit(estimator, weighted_df, WORKLOAD_FEATURES), min_ms
        )
    return model
