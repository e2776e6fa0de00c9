"""Shared training utilities for the small classifiers: bounded sampling of labelled texts, a loss and an optimizer."""

import pickle
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, xxhash64

from litsieve.operators.scaling import prepare_lookup_join
from litsieve.sources.scratch import stage

MAX_EXAMPLES = 20_000
FOLDS = 4


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labelled documents by a hash of their ``doc_id``.

    Each example is a distinct non-null ``text`` with its ``fold`` and its ``targets``: the mean of each label column
    over the rows with that text, or null if there are no values. Deduplicating by text prevents duplicates from being
    overweighted or leaking across folds.
    """
    doc_labels = labels.select(
        "doc_id",
        *(col(name).cast("double").alias(f"_{n}") for n, name in enumerate(label_cols)),
    )
    target_cols = doc_labels.columns[1:]
    doc_labels = (
        doc_labels.dropna("all", subset=target_cols)
        .groupBy("doc_id")
        .agg(*(avg(name).alias(name) for name in target_cols))
    )
    sampled = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(prepare_lookup_join(sampled, max_examples), "doc_id")
    )
    examples = texts.groupBy("text").agg(array(*map(avg, target_cols)).alias("targets"))
    return stage(
        examples.selectExpr(
            "*", "xxhash64(text) AS example", f"pmod(xxhash64(text), {FOLDS}) AS fold"
        )
    )


def fit_in_task(examples: DataFrame, fit: Callable[[pa.Table], list]) -> list:
    """Fit a model to the bounded sample's features in one task, so only the weights are collected to the driver.

    ``fit`` receives the examples in a deterministic, cluster-independent order and must return plain lists of arrays.
    """

    def fit_and_serialize(table: pa.Table) -> pa.Table:
        return pa.table({"weights": [pickle.dumps(fit(table.sort_by("example")))]})

    rows = (
        examples.groupBy().applyInArrow(fit_and_serialize, "weights binary").collect()
    )
    return pickle.loads(rows[0].weights) if rows else fit(examples.limit(0).toArrow())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy and its gradient with respect to the logits."""
    return np.sum(np.logaddexp(0, logits) - targets * logits), sigmoid(logits) - targets


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize a positive function with L-BFGS. ``loss`` must return both its value and its gradient.

    Stops when the relative improvement over the last five steps falls below ``tolerance``.
    """
    value, gradient = loss(params)
    history = deque(maxlen=8)
    recent_values = deque([np.inf], maxlen=5)
    while recent_values[0] - value > tolerance * max(value, 1e-6) and gradient.any():
        recent_values.append(value)
        step = -_lbfgs_direction(gradient, history)
        while (trial := loss(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        params, (value, gradient) = params + step, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
