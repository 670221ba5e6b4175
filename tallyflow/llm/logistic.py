"""A small logistic regression for a handful of features."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Probability for log-odds, without overflow."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights by Newton's method with a small ridge penalty."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (y - p) - penalty * weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1]), slope)
        weights += change * min(1.0, 5 / max(np.abs(change).max(), 1e-9))
        if np.abs(change).max() < 1e-6:
            break
    return weights
