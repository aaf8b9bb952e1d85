"""Logistic regression, fitted in NumPy on a bounded sample and applied to all rows in Spark."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with

_MAX_NEWTON_STEPS = 50
_MAX_STEP_SIZE = 2.0


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert ``log_odds`` to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LinearModel:
    """Predicts log-odds as a weighted sum of features plus a bias."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        return features @ self.weights + self.bias

    def column(self, features: Column) -> Column:
        """Build a Spark expression that computes log-odds from an array column of features."""
        terms = zip_with(
            features, lit(self.weights.tolist()), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(float(self.bias)), lambda acc, term: acc + term)

    def then(self, outer: "LinearModel") -> "LinearModel":
        """Compose with ``outer``, which takes this model's log-odds as its only feature."""
        (scale,) = outer.weights
        return LinearModel(scale * self.weights, scale * self.bias + outer.bias)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> LinearModel:
    """Fit by Newton's method, with an L2 ``penalty`` on the weights of standardised features.

    One pseudo-observation per class keeps the coefficients finite for single-class or empty input.
    """
    n_samples, n_features = features.shape
    mean = features.sum(axis=0) / max(n_samples, 1)
    stddev = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(n_samples, 1)) + 1e-3
    design = np.vstack([(features - mean) / stddev, np.zeros((2, n_features))])
    design = np.column_stack([design, np.ones(n_samples + 2)])
    labels = np.append(labels, [0, 1])
    ridge = np.append(np.full(n_features, penalty), 1e-9)
    coefs = np.zeros(n_features + 1)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + ridge * coefs)
        step_size = np.abs(step).max()
        coefs -= step / max(step_size / _MAX_STEP_SIZE, 1)
        if step_size < 1e-8:
            break
    weights = coefs[:-1] / stddev
    return LinearModel(weights, coefs[-1] - mean @ weights)
