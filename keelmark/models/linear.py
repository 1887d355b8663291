"""Linear and logistic regression models, fitted with Spark ML and scored with column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, greatest, least, lit

# Clip log-odds to keep probabilities strictly between 0 and 1, even for a model trained on a single class.
_MAX_LOG_ODDS = 20.0

# Just enough regularization to make the solution unique when features are constant or collinear.
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    weights: Mapping[str, float]
    intercept: float = 0.0

    def value(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        log_odds = least(
            greatest(self.value(), lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)
        )
        return 1 / (1 + exp(-log_odds))


def _fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    if examples.isEmpty():
        return LinearModel({})
    feature_vector = array_to_vector(array(*features).cast("array<double>"))
    model = estimator.fit(
        examples.select(
            feature_vector.alias("features"), expr(f"double({label}) AS label")
        )
    )
    return LinearModel(
        dict(zip(features, map(float, model.coefficients), strict=True)),
        model.intercept,
    )


def fit_through_origin(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit least squares without an intercept in one pass. With no examples, the model always predicts 0."""
    return _fit(
        LinearRegression(solver="normal", fitIntercept=False, regParam=_L2_PENALTY),
        examples,
        features,
        label,
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit logistic regression on a boolean label in a few Newton steps. With no examples, it always predicts 0.5."""
    return _fit(
        GeneralizedLinearRegression(family="binomial", regParam=_L2_PENALTY),
        examples,
        features,
        label,
    )
