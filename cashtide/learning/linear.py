"""Linear models with distributed training and scoring through SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import literal, aliased_columns

# Small ridge penalty for numerical stability when features are constant or collinear.
_RIDGE = 1e-6
# MLlib returns an infinite intercept when all labels are equal, so clip it to this bound.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @property
    def score(self) -> str:
        """SQL expression for the linear predictor."""
        terms = (
            f"{literal(weight)} * {feature}" for feature, weight in self.weights.items()
        )
        return f"({' + '.join([literal(self.intercept), *terms])})"


def fit_least_squares(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
    intercept: bool = True,
) -> LinearModel:
    """Fit weighted least squares by solving the normal equations.

    They are computed in a single aggregation, and their size depends only on the number of features.
    """
    terms = [*features, "1" if intercept else "0", label]
    terms_df = train_df.selectExpr(
        f"{weight} AS weight",
        *(f"double({term}) AS x{i}" for i, term in enumerate(terms)),
    )
    upper = np.triu_indices(len(terms))
    sums = terms_df.selectExpr(
        f"array({', '.join(f'sum(weight * x{i} * x{j})' for i, j in zip(*upper))})"
    ).first()[0]
    moments = np.zeros((len(terms), len(terms)))
    moments[upper] = moments.T[upper] = [value or 0.0 for value in sums]
    gram, rhs = moments[:-1, :-1], moments[:-1, -1]
    *weights, bias = np.linalg.lstsq(gram + _RIDGE * np.diag(gram.diagonal()), rhs)[0]
    return LinearModel(bias, dict(zip(features, weights)))


def fit_median_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    small_error: float,
    num_iterations: int = 4,
) -> LinearModel:
    """Fit an approximate median regression, which is robust to long-tailed labels.

    Uses iteratively reweighted least squares (IRLS): each row is weighted by the inverse of its
    previous absolute residual, with the residual floored at ``small_error``. This approximates
    least absolute deviations in a few iterations, where a gradient method takes dozens.
    """
    model = fit_least_squares(train_df, features, label)
    for _ in range(num_iterations - 1):
        weight = f"1 / greatest(abs({label} - {model.score}), {literal(small_error)})"
        model = fit_least_squares(train_df, features, label, weight)
    return model


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression on a boolean label."""
    estimator = LogisticRegression(
        family="binomial", regParam=_RIDGE, maxIter=40, tol=1e-4
    )
    model = estimator.fit(
        train_df.select(
            feature_vector(features), *aliased_columns(label=f"double({label})")
        )
    )
    intercept = max(-_MAX_LOG_ODDS, min(_MAX_LOG_ODDS, model.intercept))
    return LinearModel(intercept, dict(zip(features, model.coefficients.toArray())))


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric expressions into the ``features`` vector column that MLlib expects."""
    values = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(F.expr(f"array({values})")).alias("features")
