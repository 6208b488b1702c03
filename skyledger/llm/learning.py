"""Shared utilities for the trained filters: bounded label sampling and logistic regression."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

LinearOperator = Callable[[np.ndarray], np.ndarray]

_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-10


def to_binary_labels(labels: DataFrame) -> DataFrame:
    """Return the maximum `label` per `doc_id`, ignoring null ids and labels other than 0 or 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows deterministically by hash. Intended for narrow rows."""
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(max_rows)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    matvec: LinearOperator,
    rmatvec: LinearOperator,
    penalties: np.ndarray,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Find the weights w that minimise `counts . log(1 + exp(-matvec(w))) + penalties . w**2 / 2`.

    `matvec` is a linear map from weights to signed margins, positive for correct predictions, and
    `rmatvec` is its transpose. Uses L-BFGS and stops when a step no longer reduces the loss.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = matvec(weights)
        loss = np.sum(counts * np.logaddexp(0, -margins)) + penalties @ weights**2 / 2
        return loss, penalties * weights - rmatvec(counts * sigmoid(-margins))

    weights, history = np.zeros(len(penalties)), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = compute_loss_and_gradient(weights)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if not loss - trial[0] > _TOLERANCE * max(loss, 1):
            return weights
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from (step, gradient delta) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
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
