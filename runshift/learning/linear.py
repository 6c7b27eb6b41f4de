"""Linear models trained with Spark ML and scored with native column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column, in a compact form that is easy to inspect, store and compare."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, training_df: DataFrame, feature_cols: Sequence[str]
    ) -> LinearModel:
        vector = array_to_vector(
            F.array(*[F.col(name).cast("double") for name in feature_cols])
        )
        model = estimator.fit(training_df.withColumn("features", vector))
        return cls(
            _round_weight(model.intercept),
            dict(zip(feature_cols, map(_round_weight, model.coefficients.toArray()))),
        )

    def apply(self) -> Column:
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(float(self.intercept)))


def logistic(log_odds: Column) -> Column:
    """Converts log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def _round_weight(weight: float) -> float:
    """Rounds to six significant digits for reproducibility, as the low-order bits depend on task completion order."""
    return float(f"{weight:.6g}")
