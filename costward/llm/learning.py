"""Shared classifier utilities: the holdout split and small convex solvers."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout fold. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | float,
    penalty: float,
) -> np.ndarray:
    """Fit a weighted logistic regression with an L2 penalty and return its coefficients."""

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        value = np.sum(weights * (np.logaddexp(0, logits) - targets * logits))
        return value, features.T @ (weights * (sigmoid(logits) - targets))

    return minimize(loss, features.shape[1], penalty)


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    penalty: float,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a convex ``loss`` plus an L2 penalty using L-BFGS.

    ``loss`` returns its value and gradient. Stops when the relative improvement in the objective
    is at most ``tolerance``.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(params)
        return value + penalty / 2 * params @ params, gradient + penalty * params

    params, history = np.zeros(size), deque(maxlen=10)
    value, gradient = objective(params)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if value - trial[0] <= tolerance * abs(value):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
