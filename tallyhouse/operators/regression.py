"""Linear models fitted with Spark aggregates and returned as Column expressions, so prediction stays in codegen."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, sqrt


def fit_least_squares(
    rows: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
    prior_rows: float = 1,
) -> Column:
    """Fit a ridge regression with intercept in one pass and return its prediction column. Inputs must not be null.

    Coefficients shrink toward 0 as if ``prior_rows`` additional rows had shown no correlation. This keeps the model
    defined for any row count: a single row predicts its own label, and empty input predicts 0.
    """
    values = [lit(1), *features, label, lit(1) if weight is None else weight]
    training_data = rows.select(
        *[value.cast("double").alias(f"v{i}") for i, value in enumerate(values)]
    )
    size = len(features) + 2
    upper_indices = np.triu_indices(size)
    gram = np.zeros((size, size))
    weighted_sum_exprs = [
        f"sum(v{size} * v{i} * v{j})" for i, j in [(0, size), *zip(*upper_indices)]
    ]
    sum_squared_weights, *products = training_data.selectExpr(
        *weighted_sum_exprs
    ).first()
    if not sum_squared_weights:
        return lit(0.0)
    gram[upper_indices] = gram.T[upper_indices] = products
    effective_rows = gram[0, 0] ** 2 / sum_squared_weights

    means = gram[0, 1:] / gram[0, 0]
    covariances = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    variances = covariances.diagonal()[:-1]
    # A feature that is constant up to rounding error gets a zero coefficient.
    scales = np.where(variances > 1e-12 * means[:-1] ** 2, variances, np.inf) ** -0.5
    regularized = (
        covariances[:-1, :-1] * np.outer(scales, scales)
        + np.eye(len(features)) * prior_rows / effective_rows
    )
    coefficients = scales * np.linalg.solve(regularized, scales * covariances[:-1, -1])
    terms = (
        feature * coefficient
        for feature, coefficient in zip(features, coefficients.tolist())
    )
    return sum(terms, lit(float(means[-1] - coefficients @ means[:-1])))


def fit_reweighted(
    rows: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight_fn: Callable[[Column], Column],
    passes: int,
    prior_rows: float = 1,
) -> Column:
    """Fit a linear model by iteratively reweighted least squares, starting from a prediction of 0.

    Each of the ``passes`` iterations weights rows by applying ``weight_fn`` to the previous fit's residuals.
    """
    prediction = lit(0.0)
    for _ in range(passes):
        prediction = fit_least_squares(
            rows, features, label, weight_fn(label - prediction), prior_rows
        )
    return prediction


def fit_least_absolute(
    rows: DataFrame,
    features: Sequence[Column],
    label: Column,
    small_error: float = 1.0,
    passes: int = 6,
) -> Column:
    """Fit an approximate least absolute deviations model. Errors below ``small_error`` get equal weight."""
    return fit_reweighted(
        rows,
        features,
        label,
        lambda error: 1 / greatest(F.abs(error), lit(small_error)),
        passes,
    )


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean square of the non-null errors."""
    return sqrt(avg(F.pow(error, 2)))
