"""A small logistic regression on sparse hashed features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


class Sparse(NamedTuple):
    """Rows of (feature, value) pairs; ``row`` says which row a pair belongs to."""

    n: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> Sparse:
        sizes = [len(features) for features, _ in rows]
        joined = [np.concatenate([r[k] for r in rows]) if rows else np.empty(0) for k in (0, 1)]
        row = np.repeat(np.arange(len(rows)), sizes)
        return cls(len(rows), row, joined[0].astype(np.int64), joined[1].astype(np.float32))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Weighted sums; the last weight is the intercept."""
        return weights[-1] + np.bincount(self.row, self.value * weights[self.feature], minlength=self.n)


def fit_logistic(
    rows: Sparse, target: np.ndarray, weight: np.ndarray, start: np.ndarray, steps: int = 120, ridge: float = 1e-4
) -> np.ndarray:
    """Weights that minimise the weighted log loss plus a ridge penalty, by Adam steps over all rows."""
    weights, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    share = weight / max(weight.sum(), 1e-9)
    for step in range(1, steps + 1):
        error = (sigmoid(rows.scores(weights)) - target) * share
        slope = np.bincount(rows.feature, rows.value * error[rows.row], minlength=len(weights)).astype(float)
        slope[-1] += error.sum()
        slope[:-1] += ridge * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights
