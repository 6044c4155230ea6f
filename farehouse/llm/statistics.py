"""Numerical helpers for model fitting and statistical tests."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def binomial_cdf(max_successes: int, trials: int, p: float) -> np.ndarray:
    """Return the exact binomial CDF at 0, 1, ..., `max_successes`. Requires 0 < `p` < 1."""
    successes = np.arange(1, max_successes + 1)
    log_ratios = np.log((trials - successes + 1) / successes * p / (1 - p))
    log_pmf = trials * np.log1p(-p) + np.append(0, np.cumsum(log_ratios))
    return np.exp(np.logaddexp.accumulate(log_pmf))


def minimize(objective: Objective, n_params: int, max_steps: int = 100) -> np.ndarray:
    """Minimize a smooth convex `objective` with L-BFGS. It must return its value and gradient."""
    params = np.zeros(n_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_newton_step(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        grad_diff = new_gradient - gradient
        if value - new_value <= 1e-7 * abs(value) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
