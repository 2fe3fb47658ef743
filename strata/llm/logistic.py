"""Logistic regression on a bounded number of rows, for models trained from labelled samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale) @ self.weights + self.intercept


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> Logistic:
    """Newton's method with an L2 penalty on standardised features, a row of `x` for each case. Without rows of both classes
    the weights are zero and the intercept is the smoothed log odds of the class seen."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    rate = (y.sum() + 1) / (len(y) + 2)
    mean = x.mean(axis=0) if len(y) else np.zeros(x.shape[1])
    scale = x.std(axis=0) if len(y) else np.ones(x.shape[1])
    scale[scale < 1e-9] = 1.0
    w = np.append(np.zeros(x.shape[1]), np.log(rate / (1 - rate)))
    if 0 < y.sum() < len(y):
        z = np.column_stack([(x - mean) / scale, np.ones(len(y))])
        ridge = np.diag([penalty] * x.shape[1] + [1e-6])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            step = np.linalg.solve(z.T * (p * (1 - p) + 1e-9) @ z + ridge, z.T @ (y - p) - ridge @ w)
            w = w + step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
            if np.abs(step).max() < 1e-8:
                break
    return Logistic(mean, scale, w[:-1], float(w[-1]))
