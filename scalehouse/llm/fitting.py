"""Lightweight optimisers for data that fits in a single process, such as a sample, shard or histogram."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def adam(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
):
    """Update ``params`` in place with Adam (Kingma and Ba, 2015). The learning rate decays linearly to 0."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.8**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, with L-BFGS starting from ``params``."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(steps):
        direction = _quasi_newton_step(gradient, history)
        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 4
        if direction @ (trial[1] - gradient) < 1e-9:
            break
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / (np.linalg.norm(gradient) + 1)
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        ) * param_delta
    return step


def fit_calibration(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float = 0.01,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a logistic regression on smoothed targets (Platt, 1999) and return the feature weights, then the bias.

    ``counts`` is the number of examples each row represents, and defaults to one per row.
    """
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    counts = np.ones(len(labels)) if counts is None else counts
    n_positives = np.where(labels, counts, 0).sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (counts.sum() - n_positives + 2),
    )

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ weights
        value = (
            np.sum(counts * (np.logaddexp(0, logits) - targets * logits))
            + ridge * weights @ weights / 2
        )
        return (
            value,
            (counts * (sigmoid(logits) - targets)) @ design_matrix + ridge * weights,
        )

    return minimise(loss, np.zeros(design_matrix.shape[1]), steps=100)


def apply_calibration(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return calibrated probabilities using the weights from :func:`fit_calibration`."""
    return sigmoid(features @ weights[:-1] + weights[-1])
