"""Estimate churn odds ratios for a small set of features.

The coefficients themselves are the output, so they are fitted with Newton's method. With so few
coefficients it reaches the exact minimum in about six aggregations, whereas the Spark ML optimiser
takes several times as many passes and stops at seven digits of precision.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from ordermason.functions.frames import create_literal_df
from ordermason.ml.scaling import standardized_logs
from ordermason.session import materialize

EXPLANATORY_FEATURES = (
    "days_since_last_order",
    "orders_l90d",
    "spend_l90d",
    "cancellation_rate_pct",
    "plan_tier",
    "days_on_platform",
)

_MAX_ITERATIONS = 100
# Convergence is quadratic: the error after a step is about the square of the step size.
_CONVERGENCE_TOLERANCE = 1e-7


def odds_ratios(
    examples: DataFrame,
    features: Sequence[str] = EXPLANATORY_FEATURES,
    penalty: float = 0.01,
) -> DataFrame:
    """Return each feature's churn odds ratio per standard deviation of its log-transformed value.

    The coefficients come from a single ridge logistic regression over all features, which adds
    ``penalty / 2`` times their sum of squares to the mean log loss. The ``intercept`` row holds the
    odds for an average contractor. The result is empty unless both classes are present.
    """
    examples = materialize(examples.select(*features, "churned"))
    terms, weights = [*features, "intercept"], []
    if examples.agg(F.min("churned") < F.max("churned")).first()[0]:
        scaled_cols = standardized_logs(examples, features)
        train_df = examples.select(*scaled_cols, lit(1.0).alias("intercept"), "churned")
        weights = _fit(
            train_df, terms, penalties=np.array([penalty] * len(features) + [0])
        )
    return create_literal_df(
        examples.sparkSession,
        [
            {"term": term, "odds_ratio": math.exp(weight)}
            for term, weight in zip(terms, weights)
        ],
        "term string, odds_ratio double",
    )


def _fit(
    train_df: DataFrame, terms: Sequence[str], penalties: np.ndarray
) -> np.ndarray:
    weights = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights + step
        loss, gradient, hessian = _log_loss(train_df, terms, trial_weights)
        loss += penalties @ trial_weights**2 / 2
        if loss > best_loss and not math.isclose(loss, best_loss):
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(
            hessian + np.diag(penalties), gradient + penalties * weights
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"The weights have not settled after {_MAX_ITERATIONS} passes."
    )


def _log_loss(
    train_df: DataFrame, terms: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian at ``weights`` in a single pass."""
    margin = " + ".join(
        f"{term} * {weight:.17e}" for term, weight in zip(terms, weights)
    )
    gradient_exprs = [f"avg((chance - churned) * {term})" for term in terms]
    pairs = combinations_with_replacement(terms, 2)
    hessian_exprs = [
        f"avg(chance * (1 - chance) * {left} * {right})" for left, right in pairs
    ]
    loss, gradient, upper_triangle = (
        train_df.withColumn("margin", expr(margin))
        .withColumn("chance", expr("1 / (1 + exp(-margin))"))
        .selectExpr(
            "avg(greatest(margin, 0) - churned * margin + log1p(exp(-abs(margin))))",
            f"array({', '.join(gradient_exprs)})",
            f"array({', '.join(hessian_exprs)})",
        )
        .first()
    )
    hessian = np.zeros((len(terms), len(terms)))
    hessian[np.triu_indices(len(terms))] = upper_triangle
    return loss, np.array(gradient), hessian + np.triu(hessian, 1).T
