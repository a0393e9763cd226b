"""The Newton solver of logistic regression at its minimum."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.logistic import logistic_optimum


def _rows(spark, x, y, w):
    return spark.createDataFrame([(r.tolist(), float(t), float(u)) for r, t, u in zip(x, y, w)], "x array<double>, y double, w double")


@pytest.mark.parametrize("lam", [0.0, 0.01])
def test_gradient_vanishes_at_the_optimum(spark, lam):
    random = np.random.default_rng(3)
    x = random.normal(size=(500, 4)) * [1, 20, 0.1, 1]
    x[:, 3] = 1.0  # says the same as the bias
    y, w = (random.random(500) < 1 / (1 + np.exp(-(x @ [1, -0.2, 5, 0] + 2)))).astype(float), random.integers(1, 9, 500).astype(float)
    beta = logistic_optimum(_rows(spark, x, y, w), 4, lam)
    z = np.column_stack([x, np.ones(500)])
    p = 1 / (1 + np.exp(-z @ beta))
    assert np.abs(z.T @ (w * (p - y)) / w.sum() + 2 * lam * beta).max() < 1e-8


def test_separable_classes_have_no_optimum(spark):
    x = np.arange(-10.0, 10.0)[:, None] + 0.5
    with pytest.raises(RuntimeError, match="no minimum"):
        logistic_optimum(_rows(spark, x, x[:, 0] > 0, np.ones(20)), 1)
    assert np.isfinite(logistic_optimum(_rows(spark, x, x[:, 0] > 0, np.ones(20)), 1, lam=0.1)).all()
