"""Linear and logistic regression, solved to the exact optimum from aggregated moments."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    covar_pop,
    exp,
    expr,
    lit,
    var_pop,
)

from lakelearn.operators.batches import VectorBatches
from lakelearn.settings import NEWTON_STEPS


class LinearModel(NamedTuple):
    coefficients: list[float]
    intercept: float

    def value(self, features_col: str) -> Column:
        """Return the linear prediction for an array column of features."""
        terms = (
            col(features_col)[i] * weight for i, weight in enumerate(self.coefficients)
        )
        return sum(terms, lit(self.intercept))

    def probability(self, features_col: str) -> Column:
        """Return the predicted probability, treating the linear prediction as log odds."""
        return 1 / (1 + exp(-self.value(features_col)))

    def without(self, index: int) -> LinearModel:
        """Return a copy of the model with the coefficient at ``index`` set to zero."""
        return self._replace(
            coefficients=[
                0.0 if i == index else c for i, c in enumerate(self.coefficients)
            ]
        )


def fit_linear_by_group(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str, min_span: float = 0.0
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group in a single aggregation. Both must be finite.

    Returns ``n``, ``mean_y``, ``slope``, ``intercept``, ``r2``, ``residual`` (RMSE) and ``determined``.
    If ``x`` is constant or spans less than ``min_span``, ``determined`` is false and the fit falls back
    to the mean. Spark's centred moments remain numerically stable far from the origin.
    """
    moments = df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        var_pop(x).alias("var_x"),
        var_pop(y).alias("var_y"),
        covar_pop(x, y).alias("covariance"),
        (F.max(x) - F.min(x)).alias("span"),
        (F.max(y) == F.min(y)).alias("flat"),
    )
    fits = moments.withColumn(
        "determined", expr("span > 0 AND var_x > 0") & (col("span") >= min_span)
    )
    fits = fits.withColumn(
        "slope", expr("IF(determined AND NOT flat, covariance / var_x, 0)")
    )
    return fits.selectExpr(
        *group_cols,
        "n",
        "determined",
        "mean_y",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "IF(flat, 1, least(try_divide(slope * covariance, var_y), 1)) AS r2",
        "sqrt(greatest(var_y - slope * covariance, 0)) AS residual",
    )


def fit_ridge(
    df: DataFrame, features_col: str, width: int, target_col: str, penalty: float
) -> LinearModel | None:
    """Fit ridge regression, minimizing mean squared error plus ``penalty`` times the sum of squared coefficients.

    The intercept is not penalized. The normal equations are built from a single aggregation.
    Returns None if the input is empty.
    """
    values = df.select(
        *(col(features_col)[i].alias(f"x{i}") for i in range(width)),
        col(target_col).alias(f"x{width}"),
    )
    upper_indices = np.triu_indices(width + 1)
    num_rows, means, covariances = values.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg(x{i})' for i in range(width + 1))})",
        f"array({', '.join(f'covar_pop(x{i}, x{j})' for i, j in zip(*upper_indices))})",
    ).first()
    if not num_rows:
        return None
    cov_matrix = np.zeros((width + 1, width + 1))
    cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = covariances
    coefficients = np.linalg.solve(
        cov_matrix[:width, :width] + penalty * np.eye(width), cov_matrix[:width, width]
    )
    return LinearModel(
        coefficients.tolist(), float(means[width] - coefficients @ means[:width])
    )


def fit_logistic(
    df: DataFrame, features_col: str, width: int, label_col: str, penalty: float
) -> LinearModel | None:
    """Fit logistic regression, minimizing mean log loss plus ``penalty`` times the sum of squared coefficients.

    The intercept is not penalized. Newton's method converges to full precision in a few passes, each
    aggregating a gradient and a Hessian. Returns None unless ``label_col`` contains both 0 and 1.
    """
    example = concat(features_col, array(lit(1.0), col(label_col)))
    l2_diagonal = np.append(np.full(width, 2 * penalty), 0.0)
    weights = np.zeros(width + 1)
    step = np.zeros(width + 1)
    best_loss = np.inf
    max_iterations = NEWTON_STEPS.of(df.sparkSession)
    with VectorBatches.of(df, example).cached() as batches:
        for _ in range(max_iterations):
            trial_weights = weights - step
            totals = batches.sum(
                lambda matrix, w=trial_weights: _log_loss_terms(
                    matrix[:, :-1], matrix[:, -1], w
                )
            )
            if totals is None or not 0 < totals[1] < totals[0]:
                return None
            loss, gradient, hessian = (total / totals[0] for total in totals[2:])
            loss += l2_diagonal @ trial_weights**2 / 2
            if loss > best_loss + 1e-12:
                step = step / 2
                continue
            weights, best_loss = trial_weights, loss
            step = np.linalg.solve(
                hessian + np.diag(l2_diagonal), gradient + l2_diagonal * weights
            )
            # Convergence is quadratic, so the remaining error is roughly the square of this step.
            if np.abs(step).max() < 1e-6:
                break
        else:
            NEWTON_STEPS.warn_reached("Logistic regression", max_iterations)
    *coefficients, intercept = (weights - step).tolist()
    return LinearModel(coefficients, intercept)


def _log_loss_terms(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple:
    """Return the row count, positive label count, and summed log loss with its gradient and Hessian."""
    margins = x @ weights
    softplus = np.logaddexp(0.0, margins)
    probs = np.exp(margins - softplus)
    return (
        len(y),
        y.sum(),
        (softplus - y * margins).sum(),
        x.T @ (probs - y),
        (x.T * (probs * (1 - probs))) @ x,
    )
