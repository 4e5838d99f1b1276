"""Linear regression from moments aggregated in Spark; only a small system is solved locally.

Coefficients are regularized towards a prior rather than zero, so the model still gives reasonable
forecasts with little or no training data.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numeric import clip

# Regularization strength: the prior is equivalent to this many examples with one-degree features.
PRIOR_WEIGHT = 20.0


def moment_sums(features: Sequence[str], target: str, weight: str = "1") -> Column:
    """Build an aggregate of weighted feature-feature and unweighted feature-target products."""

    def build_product_sql(a: str, b: str) -> str:
        # Sort the operands so that symmetric entries share one expression and are summed only once.
        return " * ".join([a, b] if b == target else [weight, *sorted([a, b])])

    sum_exprs = (
        f"sum({build_product_sql(a, b)})" for a in features for b in (*features, target)
    )
    return F.expr(
        f"transform(array({', '.join(sum_exprs)}), total -> zeroifnull(total))"
    )


def solve(moments: Sequence[float], prior: Mapping[str, float]) -> dict[str, float]:
    """Solve for the coefficients, given the `moment_sums` of the features in `prior`."""
    num_features = len(prior)
    sums = np.reshape(moments, (num_features, num_features + 1))
    rhs = sums[:, num_features] + PRIOR_WEIGHT * np.array(list(prior.values()))
    coefficients = np.linalg.solve(
        sums[:, :num_features] + PRIOR_WEIGHT * np.eye(num_features), rhs
    )
    return dict(zip(prior, coefficients.tolist()))


def predict(coefficients: Mapping[str, float | Column]) -> Column:
    """Return the sum of the feature columns weighted by their coefficients."""
    return sum(F.col(name) * value for name, value in coefficients.items())


def fit_huber(
    examples: DataFrame,
    target: str,
    prior: Mapping[str, float],
    knee: float,
    tolerance: float = 0.002,
) -> dict[str, float]:
    """Minimize the Huber loss with Newton's method; errors beyond `knee` are penalized linearly.

    A step that does not reduce the loss is halved. Iteration stops when no coefficient changes by
    more than `tolerance`.
    """
    num_features = len(prior)
    prior_coefs = np.array(list(prior.values()))
    best_coefs = prior_coefs
    best_loss = np.inf
    step = np.zeros(num_features)
    while True:
        trial_coefs = best_coefs + step
        error = F.col(target) - predict(dict(zip(prior, trial_coefs.tolist())))
        residuals = examples.select(*prior, error.alias("error")).withColumns(
            {
                "pull": clip(F.col("error"), knee),
                "curved": (F.abs("error") <= knee).cast("double"),
            }
        )
        loss = F.zeroifnull(F.sum(F.col("pull") * (F.col("error") - F.col("pull") / 2)))
        moments, loss = residuals.agg(
            moment_sums(list(prior), "pull", "curved"), loss
        ).first()
        loss += PRIOR_WEIGHT * ((trial_coefs - prior_coefs) ** 2).sum() / 2
        if loss < best_loss:
            sums = np.reshape(moments, (num_features, num_features + 1))
            best_coefs = trial_coefs
            best_loss = loss
            neg_gradient = sums[:, num_features] - PRIOR_WEIGHT * (
                trial_coefs - prior_coefs
            )
            step = np.linalg.solve(
                sums[:, :num_features] + PRIOR_WEIGHT * np.eye(num_features),
                neg_gradient,
            )
        else:
            step = step / 2
        if np.abs(step).max() <= tolerance:
            return dict(zip(prior, (best_coefs + step).tolist()))
