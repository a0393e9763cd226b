"""Order-line jobs against NumPy on the same split."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quarry.operators import logistic
from quarry.plans import lineitem
from tests.oracle import assert_frames_match, duck


def _parts(spark, data_dir):
    rows = lineitem.charge_rows(spark, data_dir).toPandas()
    x, test = rows[[f"{c}_x" for c in lineitem.FEATURES]].to_numpy(), (rows.split == "test").to_numpy()
    return np.column_stack([x, np.ones(len(x))]), rows.y.to_numpy(), test


def test_regression_equals_plain_descent(spark, small_dir):
    x, y, test = _parts(spark, small_dir)
    assert 0.08 < test.mean() < 0.12 and x.min() == 0 and x.max() == 1
    w = np.zeros(5)
    for _ in range(200):
        w -= 0.3 * 2 * x[~test].T @ (x[~test] @ w - y[~test]) / (~test).sum()
    p, t = x[test] @ w, y[test]
    mse = ((p - t) ** 2).mean()
    assert tuple(lineitem.lineitem_charge_regression(spark, small_dir).first()) == pytest.approx(
        (len(t), mse, 1 - mse / t.var(), p.mean(), abs(p.mean() - t.mean()) / t.mean()))


def test_classification_equals_plain_descent(spark, small_dir):
    x, y, test = _parts(spark, small_dir)
    label, beta = (y > y.mean()).astype(float), np.zeros(5)
    sigmoid = lambda rows: 1 / (1 + np.exp(-rows @ beta))
    for step in range(20):
        beta = beta - 10 * 0.99 ** (step // 5) * x[~test].T @ (sigmoid(x[~test]) - label[~test]) / (~test).sum()
    p = np.clip(sigmoid(x[~test]), 1e-15, 1 - 1e-15)
    loss = -(label[~test] * np.log(p) + (1 - label[~test]) * np.log(1 - p)).mean()
    got = lineitem.lineitem_charge_classification(spark, small_dir, steps=20).first()
    assert (got["n_test"], got["accuracy"], got["final_loss"]) == pytest.approx((test.sum(), ((sigmoid(x[test]) > 0.5) == label[test]).mean(), loss))


def test_feature_profile(spark, small_dir):
    assert_frames_match(lineitem.lineitem_feature_profile(spark, small_dir), duck(lineitem.FEATURE_PROFILE_SQL, small_dir), ["column"])


def test_descent_reads_a_bounded_number_of_cells(spark):
    """Continuous features never repeat, yet the steps must not go over each row; the fit stays that of all rows."""
    rng = np.random.default_rng(5)
    x = rng.random((40_000, 2))  # made up for the test
    y = (x @ [3.0, -1.0] + rng.normal(0, 0.3, len(x)) > 1).astype(float)
    rows = spark.createDataFrame(pd.DataFrame({"x": list(x), "y": y})).cache()
    assert logistic.cells_of(rows, 2, np.array([8.0, 4.0])).count() <= 2 * 41 * 21
    beta, wide = np.zeros(3), np.column_stack([x, np.ones(len(x))])
    for _ in range(15):
        beta = beta - 8 * wide.T @ (1 / (1 + np.exp(-wide @ beta)) - y) / len(x)
    assert logistic.fit_logistic_by_cells(rows, 2, [8.0] * 15) == pytest.approx(beta, rel=1e-5, abs=1e-5)
    rows.unpersist()
