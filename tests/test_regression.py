"""Tests that Huber regression satisfies its optimality conditions."""

import numpy as np
import pytest

from isotherm.models import regression
from tests.building import table

EXAMPLE_SCHEMA = "a DOUBLE, b DOUBLE, y DOUBLE"


@pytest.mark.parametrize("prior", [(1.0, 0.0), (40.0, -40.0)])
def test_fit_huber_converges_from_near_and_distant_priors(spark, prior):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    target = features @ [2.0, -1.0] + rng.standard_cauchy(len(features)) * 0.1
    training_df = table(
        spark, list(map(tuple, np.c_[features, target].tolist())), EXAMPLE_SCHEMA
    )
    fitted = regression.fit_huber(
        training_df, "y", dict(zip("ab", prior)), knee=0.3, tolerance=1e-6
    )
    coefficients = np.array(list(fitted.values()))
    negative_gradient = features.T @ np.clip(
        target - features @ coefficients, -0.3, 0.3
    )
    assert negative_gradient == pytest.approx(
        regression.PRIOR_WEIGHT * (coefficients - prior), abs=0.01
    )
    assert coefficients == pytest.approx([2.0, -1.0], abs=0.1)


def test_fit_huber_returns_prior_for_empty_input(spark):
    prior = {"a": 1.0, "b": 0.5}
    assert (
        regression.fit_huber(table(spark, [], EXAMPLE_SCHEMA), "y", prior, knee=0.3)
        == prior
    )
