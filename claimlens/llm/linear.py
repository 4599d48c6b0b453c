"""Small logistic models, fitted in memory on bounded samples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Logistic(NamedTuple):
    """Weights for features that are first brought to mean 0 and deviation 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights + self.bias


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, sample_weight: np.ndarray | None = None, steps: int = 25) -> Logistic:
    """Ridge logistic regression by Newton steps; ``y`` may hold probabilities."""
    mean, scale = x.mean(0), x.std(0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    sample = np.ones(len(x)) if sample_weight is None else sample_weight
    penalty = np.full(z.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = sigmoid(z @ w)
        gradient = z.T @ (sample * (p - y)) + penalty * w
        curve = (z * (sample * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, gradient)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return Logistic(mean, scale, w[:-1], float(w[-1]))
