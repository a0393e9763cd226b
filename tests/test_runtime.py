"""Kernel-timing jobs against expected-result SQL, worked cases and invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.schedule import step_decay
from quarry.operators.linear import Moments, descend
from quarry.plans import runtime
from quarry.sources import models
from tests.oracle import assert_frames_match, duck

SQL_CASES = [
    ("runtime_log_target", runtime.LOG_TARGET_SQL, ["row_index"]),
    ("runtime_threshold_label", runtime.THRESHOLD_LABEL_SQL, ["row_index"]),
    ("runtime_minmax_scale", runtime.MINMAX_SCALE_SQL, ["row_index"]),
    ("runtime_standard_scale", runtime.STANDARD_SCALE_SQL, ["row_index"]),
    ("runtime_linear_scores", runtime.LINEAR_SCORES_SQL, ["row_index"]),
    ("runtime_regression_metrics", runtime.REGRESSION_METRICS_SQL, None),
    ("runtime_logistic_scores", runtime.LOGISTIC_SCORES_SQL, ["row_index"]),
    ("runtime_accuracy", runtime.ACCURACY_SQL, None),
    ("runtime_profile", runtime.PROFILE_SQL, ["column"]),
    ("ingest_kernel_timings", runtime.CLEAN_TIMINGS_SQL, ["row_index"]),
]


@pytest.mark.parametrize("name,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_expected_sql(spark, small_dir, name, sql, key):
    job = getattr(runtime, name)
    assert_frames_match(job(spark, small_dir), duck(sql, small_dir), key, rel=1e-9, abs_=1e-9)


def test_odd_rows_profile_and_ingest(spark, data_root):
    odd = f"{data_root}/odd"
    assert_frames_match(runtime.runtime_profile(spark, odd), duck(runtime.PROFILE_SQL, odd),
                        ["column"])
    assert_frames_match(runtime.ingest_kernel_timings(spark, odd),
                        duck(runtime.CLEAN_TIMINGS_SQL, odd), ["row_index"])


def test_approx_profile_ranks(spark, small_dir):
    approx = runtime.runtime_profile_approx(spark, small_dir).toPandas().set_index("column")
    raw = duck("SELECT * FROM kernel_timings", small_dir)
    for col, row in approx.iterrows():
        values = np.sort(raw[col].dropna().to_numpy(dtype=float))
        n = len(values)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert q in values
            lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_split_is_stable_and_balanced(spark, mid_dir):
    a = runtime.runtime_split(spark, mid_dir).toPandas().set_index("row_index").sort_index()
    b = runtime.runtime_split(spark, mid_dir).repartition(3).toPandas().set_index("row_index")
    assert a["split"].equals(b.sort_index()["split"])
    shares = a["split"].value_counts(normalize=True)
    assert abs(shares["train"] - 0.8) < 0.02 and abs(shares["test"] - 0.1) < 0.02
    other = runtime.runtime_split(spark, mid_dir, seed=7).toPandas().set_index("row_index")
    assert not a["split"].equals(other.sort_index()["split"])


def test_gradient_step_worked_case():
    # x = [0, 1], y = [1, 3], w = 1, b = 0, λ = 10, lr = 0.01.
    x, y = np.array([[0.0], [1.0]]), np.array([1.0, 3.0])
    m = Moments(2.0, x.sum(0), x.T @ x, x.T @ y, y.sum(), y @ y)
    loss, gw, gb = m.loss_and_grad(np.array([1.0]), 0.0, 10.0)
    assert loss == pytest.approx(2.5) and gw[0] == pytest.approx(18) and gb == pytest.approx(-3)
    log = descend([m], np.array([1.0]), 0.0, 10.0, [0.01])
    assert log[0]["w"][0] == pytest.approx(0.82) and log[0]["b"] == pytest.approx(0.03)


def test_step_decay_schedule():
    rates = step_decay(10.0, 0.99, 5, 0.1, 12)
    assert rates[:5] == [10.0] * 5 and rates[5] == pytest.approx(9.9) and rates[10] == pytest.approx(9.801)
    assert min(step_decay(1.0, 0.5, 1, 0.1, 20)) == 0.1


def test_linear_fit_matches_direct_descent(spark, small_dir):
    log = runtime.runtime_linear_fit(spark, small_dir, steps=5).orderBy("step").toPandas()
    rows = duck("WITH " + runtime._SCALED_SQL + " SELECT x, log_run_time FROM s", small_dir)
    x = np.array(rows["x"].tolist(), dtype=float)
    y = rows["log_run_time"].to_numpy()
    params = duck("SELECT name, \"values\" FROM model_params WHERE model = 'runtime_linear'", small_dir)
    w = np.array(params.set_index("name").loc["W", "values"], dtype=float)
    b = float(params.set_index("name").loc["b", "values"][0])
    for step, lr in enumerate(step_decay(0.01, 0.99, 10, 0.0001, 5)):
        r = x @ w + b - y
        assert log.loss[step] == pytest.approx((r ** 2).mean(), rel=1e-9)
        w, b = w - lr * (2 * x.T @ r / len(y) + 20 * w), b - lr * 2 * r.mean()
        assert np.allclose(log.w[step], w, rtol=1e-9) and log.b[step] == pytest.approx(b, rel=1e-9)


def test_bce_gradient_matches_numpy(spark, small_dir):
    got = runtime.runtime_bce_gradient(spark, small_dir).first()
    rows = duck("WITH " + runtime._SCALED_SQL + " SELECT x, log_run_time FROM s", small_dir)
    x = np.hstack([np.array(rows["x"].tolist(), dtype=float), np.ones((len(rows), 1))])
    y = (rows["log_run_time"].to_numpy() > runtime.SLOW_THRESHOLD).astype(float)
    beta = np.array(duck("SELECT \"values\" FROM model_params WHERE model = 'runtime_logistic'",
                         small_dir).iloc[0, 0], dtype=float)
    p = 1 / (1 + np.exp(-(x @ beta)))
    q = np.clip(p, 1e-15, 1 - 1e-15)
    assert got["n"] == len(y)
    assert got["loss"] == pytest.approx(-(y * np.log(q) + (1 - y) * np.log(1 - q)).mean(), rel=1e-9)
    assert np.allclose(got["grad"], x.T @ (p - y) / len(y), rtol=1e-9, atol=1e-12)


def test_logistic_fit_decreases_loss(spark, small_dir):
    log = runtime.runtime_logistic_fit(spark, small_dir, steps=60).orderBy("step").toPandas()
    assert len(log) == 60 and log.lr[0] == 10.0 and log.lr[5] == pytest.approx(9.9)
    assert log.loss.iloc[-10:].mean() < log.loss.iloc[:10].mean()


def test_regression_job_near_ridge_optimum(spark, mid_dir):
    out = runtime.runtime_regression_job(spark, mid_dir, epochs=100).first()
    assert out["n"] > 0 and out["relative_error"] < 0.05
    assert out["r2"] > -1


def test_mse_gradient_oracle(spark, small_dir):
    got = runtime.runtime_mse_gradient(spark, small_dir).first()
    rows = duck("WITH " + runtime._SCALED_SQL + " SELECT x, log_run_time FROM s", small_dir)
    x = np.array(rows["x"].tolist(), dtype=float)
    y = rows["log_run_time"].to_numpy()
    params = duck("SELECT name, \"values\" FROM model_params WHERE model = 'runtime_linear'",
                  small_dir).set_index("name")
    w, b = np.array(params.loc["W", "values"], dtype=float), float(params.loc["b", "values"][0])
    r = x @ w + b - y
    assert got["loss"] == pytest.approx((r ** 2).mean(), rel=1e-9)
    assert np.allclose(got["grad_w"], 2 * x.T @ r / len(y) + 20 * w, rtol=1e-9)
    assert got["grad_b"] == pytest.approx(2 * r.mean(), rel=1e-9)


def test_profile_column_name_and_nulls(spark, data_root):
    out = runtime.runtime_profile(spark, f"{data_root}/odd").where(F.col("column") == "Run_time")
    assert out.count() == 1


def test_ordered_split_and_assembly(spark):
    from quarry.operators.prepare import assemble_features, merge_splits, ordered_split

    df = spark.createDataFrame([(i, float(i), float(2 * i), i % 2) for i in range(20)],
                               "__index_level_0__ long, a double, b double, y int")
    split = ordered_split(df, ["__index_level_0__"], [("train", 0.8), ("test", 0.2)]).toPandas()
    assert sorted(split[split.split == "test"].__index_level_0__) == [16, 17, 18, 19]
    feats = assemble_features(df, ["a", "b"], target="y", with_bias=True).first()
    assert feats["features"] == [0.0, 0.0, 1.0] and feats["label"] == 0
    assert "__index_level_0__" not in assemble_features(df, ["a"]).columns
    assert merge_splits([df, df]).count() == 40


def test_jobs_near_exact_minimisers(spark, mid_dir):
    from pyspark.sql import functions as F

    from quarry.operators import linear, logistic
    from quarry.sources.kernel_timings import load_clean_timings

    scaled, x = runtime._scaled(load_clean_timings(spark, mid_dir))
    split = runtime.hash_split(123, [F.col("row_index")], runtime.SPLIT_SHARES)
    rows = scaled.withColumn("split", split)
    train = rows.where(F.col("split") != "test")
    test = rows.where(F.col("split") == "test")
    w, b = linear.ridge_minimiser(linear.moments(train, x, F.col("log_run_time")), 10.0)
    best = test.agg(*linear.regression_metrics(linear.linear_predict(x, w, b), F.col("log_run_time"))).first()
    job = runtime.runtime_regression_job(spark, mid_dir).first()
    assert job["n"] == best["n"]
    assert job["mse"] == pytest.approx(best["mse"], rel=0.05)
    assert job["mean_prediction"] == pytest.approx(best["mean_prediction"], abs=0.05)

    labelled = train.withColumn("label", runtime.threshold_label(F.col("log_run_time"), runtime.SLOW_THRESHOLD))
    beta = logistic.logistic_optimum(logistic.weighted_rows(labelled, x, F.col("label")), len(x))
    pred = (logistic.logistic_probability(x, beta) > 0.5).cast("int")
    labels = runtime.threshold_label(F.col("log_run_time"), runtime.SLOW_THRESHOLD)
    acc = test.agg(F.avg((pred == labels).cast("double"))).first()[0]
    out = runtime.runtime_classification_job(spark, mid_dir, steps=1000).first()
    assert out["accuracy"] == pytest.approx(acc, abs=0.03)


def test_model_selection_equals_direct_fits(spark, mid_dir, tmp_path):
    clean = runtime.load_clean_timings(spark, mid_dir).toPandas()
    digit, y = clean.row_index % 10, clean.log_run_time

    def fit(rows, penalty):
        x = clean[runtime.KERNEL_PARAMS].astype(float)
        low, high = x[rows].min(), x[rows].max()
        x = ((x - low) / (high - low)).to_numpy()
        z = np.vstack([x[rows] - x[rows].mean(0), np.sqrt(penalty * rows.sum()) * np.eye(14)])
        w = np.linalg.lstsq(z, np.append(y[rows] - y[rows].mean(), np.zeros(14)), rcond=None)[0]
        return (x - x[rows].mean(0)) @ w + y[rows].mean()

    got = runtime.runtime_model_selection(spark, mid_dir, out_dir=str(tmp_path)).toPandas().set_index("penalty")
    expected = {p: float(((fit(digit < 8, p) - y)[digit == 8] ** 2).mean()) for p in runtime.PENALTIES}
    assert got.validation_mse.to_dict() == pytest.approx(expected, rel=1e-9)
    best = min(expected, key=expected.get)
    assert got.chosen.to_dict() == {p: p == best for p in expected}
    error = (fit(digit < 9, best) - y)[digit == 9]
    assert got.test_mse[best] == pytest.approx((error ** 2).mean()) and got.r2[best] == pytest.approx(1 - (error ** 2).mean() / y[digit == 9].var(ddof=0))
    assert got.drop(best)[["test_mse", "r2", "relative_error"]].isna().all(axis=None)
    saved = models.arrays_of(models.load_model_table(spark, f"{tmp_path}/model", "runtime_linear"), "runtime_linear")
    x = (clean[runtime.KERNEL_PARAMS] - saved["low"].ravel()) / (saved["high"] - saved["low"]).ravel()
    assert np.allclose(x @ saved["W"].ravel() + saved["b"].ravel()[0], fit(digit < 10, best))


@pytest.mark.parametrize("name,sql", [("runtime_mse_gradient", "MSE_GRADIENT_SQL"),
                                      ("runtime_bce_gradient", "BCE_GRADIENT_SQL"),
                                      ("runtime_minibatches", "MINIBATCHES_SQL")])
def test_more_runtime_sql(spark, small_dir, name, sql):
    key = ["epoch", "batch_id"] if name == "runtime_minibatches" else None
    assert_frames_match(getattr(runtime, name)(spark, small_dir), duck(getattr(runtime, sql), small_dir), key,
                        rel=1e-9, abs_=1e-12)


def test_kernel_config_summary(spark, mid_dir):
    got = runtime.kernel_config_summary(spark, mid_dir).toPandas()
    expected = duck(runtime.CONFIG_SUMMARY_SQL, mid_dir)
    key = list(runtime.KERNEL_PARAMS)
    merged = got.merge(expected, on=key, suffixes=("", "_e"))
    assert len(got) == len(expected) == len(merged)
    assert (merged.n_runs == merged.n_runs_e).all()
    assert np.allclose(merged.mean_log_run_time, merged.mean_log_run_time_e, rtol=1e-9)
    small = merged[merged.n_runs <= 2]
    assert np.allclose(small.median_log_run_time, small.median_log_run_time_e)


def test_linear_fit_recursive_sql(spark, small_dir):
    assert_frames_match(runtime.runtime_linear_fit(spark, small_dir), duck(runtime.LINEAR_FIT_SQL, small_dir),
                        ["step"], rel=1e-8, abs_=1e-10)
