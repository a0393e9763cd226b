"""Pole policy jobs and training-run bookkeeping."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import pole, runs
from tests.oracle import assert_frames_match, duck

SQL_CASES = [
    (pole.pole_episode_metrics, pole.EPISODE_METRICS_SQL, ["run_id"]),
    (runs.rolling_metrics, runs.ROLLING_METRICS_SQL, ["run_id", "step"]),
    (runs.reward_moving_average, runs.REWARD_MOVING_AVERAGE_SQL, ["run_id", "step"]),
    (runs.run_history, runs.RUN_HISTORY_SQL, ["run_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_expected_sql(spark, data_root, folder, job, sql, key):
    data_dir = f"{data_root}/{folder}"
    assert_frames_match(job(spark, data_dir), duck(sql, data_dir), key, rel=1e-9, abs_=1e-9)


def test_returns_to_go_worked_case(spark):
    steps = spark.createDataFrame([(1, 2, 1.0), (1, 0, 1.0), (1, 1, 1.0)],
                                  "episode_id long, t long, reward double")
    rows = pole.returns_to_go(steps, gamma=0.5).orderBy("t").collect()
    assert [r["g"] for r in rows] == pytest.approx([1.75, 1.5, 1.0])
    g = np.array([1.75, 1.5, 1.0])
    assert rows[0]["normalised"] == pytest.approx((1.75 - g.mean()) / (g.std() + pole.NORM_EPS))


def test_policy_scores_sum_to_one(spark, small_dir):
    scores = pole.pole_policy_scores(spark, small_dir)
    bad = scores.where(F.abs(F.aggregate("probs", F.lit(0.0), lambda a, p: a + p) - 1) > 1e-12)
    assert bad.count() == 0


def test_sample_actions_follow_probabilities(spark, mid_dir):
    draws = pole.pole_sample_actions(spark, mid_dir).join(
        pole.pole_policy_scores(spark, mid_dir).select("episode_id", "t", "probs"), ["episode_id", "t"])
    pdf = draws.toPandas()
    p1 = pdf.probs.map(lambda p: p[1]).to_numpy()
    assert abs(pdf.action.sum() - p1.sum()) <= 4 * math.sqrt((p1 * (1 - p1)).sum())
    expected = np.where(pdf.action == 1, np.log(p1), np.log(1 - p1))
    assert np.allclose(pdf.log_prob, expected, atol=1e-12)
    again = pole.pole_sample_actions(spark, mid_dir).toPandas()
    assert again.set_index(["episode_id", "t"]).action.sort_index().equals(
        pdf.set_index(["episode_id", "t"]).action.sort_index())


def test_policy_gradient_finite_differences(spark, small_dir):
    out = {r["name"]: r for r in pole.pole_policy_gradient(spark, small_dir).collect()}
    params = duck("SELECT name, shape, \"values\" FROM model_params WHERE model = 'pole_policy'", small_dir)
    w = {r.name: np.array(r.values, dtype=float).reshape(r.shape) for r in params.itertuples()}
    steps = duck("WITH " + pole._POLE_STEPS_SQL + " SELECT * FROM steps ORDER BY episode_id, t",
                 small_dir)
    g = np.zeros(len(steps))
    for _, idx in steps.groupby("episode_id").groups.items():
        acc = 0.0
        for i in sorted(idx, key=lambda j: steps.t[j], reverse=True):
            acc = steps.reward[i] + 0.9 * acc
            g[i] = acc
    x = np.stack(steps.obs.map(lambda o: np.asarray(o, dtype=float)))
    a = steps.action.to_numpy()
    m = steps.episode_id.nunique()

    def loss(p):
        h = np.maximum(x @ p["fc1.weight"].T + p["fc1.bias"], 0)
        z = h @ p["fc2.weight"].T + p["fc2.bias"]
        z = z - z.max(axis=1, keepdims=True)
        logp = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
        return -(g * logp[np.arange(len(a)), a]).sum() / m

    assert out["fc1.weight"]["loss"] == pytest.approx(loss(w), rel=1e-9)
    for name in ("fc2.bias", "fc1.bias"):
        for k in range(2):
            bumped = {n: v.copy() for n, v in w.items()}
            bumped[name].ravel()[k] += 1e-6
            lower = {n: v.copy() for n, v in w.items()}
            lower[name].ravel()[k] -= 1e-6
            numeric = (loss(bumped) - loss(lower)) / 2e-6
            assert out[name]["grad"][k] == pytest.approx(numeric, rel=1e-4, abs=1e-6)
    grad = np.array(out["fc2.bias"]["grad"])
    assert np.allclose(out["fc2.bias"]["updated"], w["fc2.bias"] - 0.02 * grad / (np.abs(grad) + 1e-8))


def test_metrics_upsert_keeps_latest(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = runs.ingest_train_metrics(spark, data_dir).toPandas()
    raw = duck("SELECT * FROM train_metrics", data_dir)
    assert len(got) == raw[["run_id", "step"]].drop_duplicates().shape[0]
    latest = raw.groupby(["run_id", "step"]).logged_at.max().reset_index()
    merged = got.merge(latest, on=["run_id", "step"], suffixes=("", "_max"))
    assert (pd.to_datetime(merged.logged_at, utc=True) == pd.to_datetime(merged.logged_at_max, utc=True)).all()


def test_settings_upsert_and_best_run(spark, data_root):
    data_dir = f"{data_root}/odd"
    table = runs.register_run_settings(spark, data_dir).toPandas()
    assert table.run_id.is_unique
    best = runs.best_run_per_task(spark, data_dir).toPandas()
    history = runs.run_history(spark, data_dir).toPandas()
    cands = history[(~history.diverged) & history.final_loss.notna()]
    for r in best.itertuples():
        c = cands[cands.task == r.task].sort_values(["final_loss", "run_id"])
        assert r.run_id == c.run_id.iloc[0] and r.n_candidates == len(c)


def test_model_params_roundtrip(spark, small_dir):
    from quarry.plans.model_store import model_params_roundtrip
    from quarry.sources import models

    back = model_params_roundtrip(spark, small_dir).toPandas().sort_values(["model", "name"])
    given = duck("SELECT DISTINCT model, name, shape, \"values\" FROM model_params", small_dir) \
        .sort_values(["model", "name"])
    assert len(back) == len(given) == 11
    for a, b in zip(back.itertuples(), given.itertuples()):
        assert (a.model, a.name) == (b.model, b.name)
        assert list(a.shape) == list(b.shape) and list(a.values) == list(b.values)
    path = models.save_model_table(spark.createDataFrame(back), f"{spark.conf.get('spark.checkpoint.dir')}/m2")
    with pytest.raises(KeyError):
        models.load_model_table(spark, path, "no_such_model")


def test_metrics_merge_is_idempotent(spark, data_root):
    import tempfile

    data_dir = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="metrics-")
    first = runs.ingest_train_metrics(spark, data_dir, out_dir=out).toPandas()
    second = runs.ingest_train_metrics(spark, data_dir, out_dir=out).toPandas()
    key = ["run_id", "step"]
    a = first.sort_values(key).reset_index(drop=True)
    b = second.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) and (a[key] == b[key]).all().all()
    assert ((a.logged_at == b.logged_at) | (a.logged_at.isna() & b.logged_at.isna())).all()


MORE_SQL = [
    ("register_run_settings", "SETTINGS_SQL", ["run_id"]),
    ("best_run_per_task", "BEST_RUN_SQL", ["task"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", MORE_SQL, ids=[c[0] for c in MORE_SQL])
def test_run_tables_match_sql(spark, data_root, folder, name, sql, key):
    data_dir = f"{data_root}/{folder}"
    assert_frames_match(getattr(runs, name)(spark, data_dir), duck(getattr(runs, sql), data_dir), key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pole_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_frames_match(pole.pole_returns_to_go(spark, data_dir), duck(pole.RETURNS_TO_GO_SQL, data_dir),
                        ["episode_id", "t"], rel=1e-9, abs_=1e-9)
    got = pole.ingest_pole_steps(spark, data_dir)
    expected = duck(pole.INGEST_SQL, data_dir)
    assert got.count() == len(expected)


def test_model_roundtrip_sql(spark, small_dir):
    from quarry.plans.model_store import ROUNDTRIP_SQL, model_params_roundtrip

    assert_frames_match(model_params_roundtrip(spark, small_dir), duck(ROUNDTRIP_SQL, small_dir), ["model", "name"])


def test_policy_scores_sql(spark, small_dir):
    assert_frames_match(pole.pole_policy_scores(spark, small_dir), duck(pole.POLICY_SCORES_SQL, small_dir),
                        ["episode_id", "t"], rel=1e-9, abs_=1e-12)
