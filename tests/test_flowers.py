"""Flower jobs: expected-result SQL, NumPy back-propagation and the label check."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.prepare import one_hot
from quarry.plans import flowers
from tests.oracle import assert_frames_match, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standard_scale_and_one_hot_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_frames_match(flowers.flower_standard_scale(spark, data_dir),
                        duck(flowers.STANDARD_SCALE_SQL, data_dir), ["row_id"], rel=1e-9, abs_=1e-12)
    assert_frames_match(flowers.flower_one_hot(spark, data_dir), duck(flowers.ONE_HOT_SQL, data_dir),
                        ["row_id"])


def test_one_hot_rejects_gaps(spark):
    df = spark.createDataFrame([(1, 0), (2, 2)], "row_id long, target int")
    with pytest.raises(ValueError):
        one_hot(df, "target")


def _numpy_rows(data_dir):
    rows = duck(flowers.STANDARD_SCALE_SQL, data_dir).dropna()
    x = rows[["sepal_length", "sepal_width", "petal_length", "petal_width"]].to_numpy(float)
    y = np.eye(3)[rows.target.to_numpy()]
    p = duck("SELECT name, shape, \"values\" FROM model_params WHERE model = 'flower_mlp'", data_dir)
    w = {r.name: np.array(r.values, dtype=float).reshape(r.shape) for r in p.itertuples()}
    return rows, x, y, w


def _step(x, y, w):
    h = 1 / (1 + np.exp(-(x @ w["W1"] + w["b1"])))
    o = 1 / (1 + np.exp(-(h @ w["W2"] + w["b2"])))
    d_o = (y - o) * o * (1 - o)
    d_h = (d_o @ w["W2"].T) * h * (1 - h)
    loss = (0.5 * (y - o) ** 2).mean()
    return loss, {"W1": x.T @ d_h, "b1": d_h.sum(0), "W2": h.T @ d_o, "b2": d_o.sum(0)}, o


def test_gradient_and_scores_match_numpy(spark, small_dir):
    rows, x, y, w = _numpy_rows(small_dir)
    _, deltas, o = _step(x, y, w)
    got = {r["name"]: np.array(r["delta"]) for r in flowers.flower_mlp_gradient(spark, small_dir).collect()}
    for name, d in deltas.items():
        assert np.allclose(got[name], d.ravel(), rtol=1e-9, atol=1e-12)
    scores = flowers.flower_mlp_scores(spark, small_dir).toPandas().set_index("row_id").loc[rows.row_id]
    assert np.allclose(np.stack(scores.outputs.to_numpy()), o, rtol=1e-12)
    expected = np.argmax(np.round(o), axis=1)
    assert (scores.predicted.to_numpy() == expected).all()


def test_fit_matches_numpy(spark, small_dir):
    _, x, y, w = _numpy_rows(small_dir)
    got = flowers.flower_mlp_fit(spark, small_dir, epochs=4).orderBy("epoch").toPandas()
    for epoch in range(4):
        loss, d, _ = _step(x, y, w)
        assert got.loss[epoch] == pytest.approx(loss, rel=1e-9)
        w = {n: w[n] + 0.1 * d[n] for n in w}


def test_deep_mlp_reaches_pass_mark(spark, mid_dir):
    out = flowers.flower_deep_mlp(spark, mid_dir, max_iter=200).first()
    assert out["n_layers"] == 4 and 1 <= out["n_iter"] <= 200 and out["final_loss"] > 0
    assert out["accuracy"] >= 0.5


def test_split_share(spark, mid_dir):
    pdf = flowers.flower_split(spark, mid_dir).toPandas()
    assert abs((pdf.split == "test").mean() - 0.2) < 0.03


def test_mlp_scores_sql(spark, mid_dir):
    assert_frames_match(flowers.flower_mlp_scores(spark, mid_dir), duck(flowers.MLP_SCORES_SQL, mid_dir),
                        ["row_id"], rel=1e-9, abs_=1e-12)
