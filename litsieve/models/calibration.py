"""Calibration of raw scores to relevance probabilities by fitting a sigmoid to the labels (Platt scaling)."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr

_MAX_ITERATIONS = 200


def calibrate(histogram: DataFrame) -> DataFrame:
    """Return the ``probability`` for each score in a :func:`~litsieve.operators.evaluation.score_histogram`."""
    slope, intercept = fit_sigmoid(histogram.filter("positive + negative > 0"))
    return histogram.select(
        "score",
        "records",
        _sigmoid(col("score") * slope + intercept).alias("probability"),
    )


def fit_sigmoid(histogram: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that minimize cross-entropy, using Newton's method with one aggregation per step.

    Targets are smoothed away from 0 and 1, which keeps the optimum finite even if the classes are perfectly separable.
    """
    n_examples = expr("positive + negative")
    n_pos, n_neg, mean_score, min_score, max_score = histogram.agg(
        F.sum("positive"),
        F.sum("negative"),
        F.sum(n_examples * col("score").cast("double")) / F.sum(n_examples),
        F.min("score"),
        F.max("score"),
    ).first()
    if mean_score is None:
        return 0.0, 0.0
    pos_target = (n_pos + 1) / (n_pos + 2)
    neg_target = 1 / (n_neg + 2)
    mean_target = (n_pos * pos_target + n_neg * neg_target) / (n_pos + n_neg)
    prior_log_odds = math.log(mean_target / (1 - mean_target))
    if min_score == max_score:
        return 0.0, prior_log_odds

    score_range = max_score - min_score
    points = histogram.select(
        ((col("score") - mean_score) / score_range).alias("x"),
        (n_examples / (n_pos + n_neg)).alias("weight"),
        (
            (col("positive") * pos_target + col("negative") * neg_target) / n_examples
        ).alias("target"),
    )
    slope, intercept = _minimize(points, np.array([0.0, prior_log_odds])).tolist()
    return slope / score_range, intercept - slope * mean_score / score_range


def _minimize(points: DataFrame, initial_params: np.ndarray) -> np.ndarray:
    best_params = initial_params
    best_loss = math.inf
    step = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _loss_and_derivatives(points, best_params + step)
        if loss > best_loss:
            step /= 2
            continue
        best_params, best_loss = best_params + step, loss
        step = -np.linalg.lstsq(hessian, gradient)[0]
        if -gradient @ step < 1e-11 * loss:
            return best_params + step
    raise ArithmeticError("The calibration did not converge")


def _loss_and_derivatives(
    points: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss, its gradient and its Hessian."""
    slope, intercept = params.tolist()
    fitted = points.withColumn("z", col("x") * slope + intercept).withColumn(
        "p", _sigmoid(col("z"))
    )
    loss, grad_slope, grad_intercept, hess_slope, hess_cross, hess_intercept = (
        fitted.selectExpr(
            "sum(weight * (greatest(z, 0) - target * z + log1p(exp(-abs(z)))))",
            "sum(weight * (p - target) * x)",
            "sum(weight * (p - target))",
            "sum(weight * p * (1 - p) * x * x)",
            "sum(weight * p * (1 - p) * x)",
            "sum(weight * p * (1 - p))",
        ).first()
    )
    return (
        loss,
        np.array([grad_slope, grad_intercept]),
        np.array([[hess_slope, hess_cross], [hess_cross, hess_intercept]]),
    )


def _sigmoid(z: Column) -> Column:
    return 1 / (1 + exp(-z))
