"""Jobs that evaluate models, policies and settings, against SQL, NumPy and enumeration."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from quarry.operators.decisions import trial_outcome
from quarry.plans import car, digits, flowers, pole, runs, runtime
from quarry.sources import models
from tests.oracle import assert_frames_match, duck


@pytest.mark.parametrize("job, sql, key", [
    (runtime.runtime_error_report, runtime.ERROR_REPORT_SQL, ["parameter", "value"]),
    (runs.run_settings_effects, runs.SETTINGS_EFFECTS_SQL, ["task", "setting", "value"]),
    (car.car_policy_goal_rate, car.POLICY_GOAL_RATE_SQL, ["run_id", "snapshot"])])
def test_reports_match_sql(spark, small_dir, job, sql, key):
    assert_frames_match(job(spark, small_dir), duck(sql, small_dir), key)


def test_goal_rate_of_short_snapshots(spark, small_dir):
    sql = car.POLICY_GOAL_RATE_SQL.replace("100000", "40")
    assert_frames_match(car.car_policy_goal_rate(spark, small_dir, every=40), duck(sql, small_dir), ["run_id", "snapshot"])


def test_trial_outcome_equals_enumeration():
    # Cell 0 leads to 1 or wins, cell 1 goes back or on to cell 2, whose action was never logged.
    moves = pd.DataFrame([(0, 3, 1, False, 2, -1.0), (0, 3, 0, True, 1, -0.5), (1, 1, 0, False, 1, -2.0),
                          (1, 1, 2, False, 3, -1.5), (2, 0, None, None, None, None)],
                         columns=["state", "starts", "next_state", "terminal", "n", "reward"]).assign(spread=0.0)
    logged = {0: [(1, False, -1.0)] * 2 + [(0, True, -0.5)], 1: [(0, False, -2.0)] + [(2, False, -1.5)] * 3, 2: []}
    results = []  # (probability, won, stuck, return) of every course of four turns

    def follow(state, turns, prob, total):
        if not turns:
            results.append((prob, 0, 0, total))
        elif not logged[state]:
            results.append((prob, 0, 1, total))
        for after, ends, reward in logged[state] if turns else []:
            p = prob / len(logged[state])
            if ends:
                results.append((p, 1, 0, total + reward))
            else:
                follow(after, turns - 1, p, total + reward)

    follow(0, 4, 0.75, 0.0)
    follow(1, 4, 0.25, 0.0)
    p, won, stuck, total = np.array(results).T
    mean = p @ total
    assert trial_outcome(moves, 4) == pytest.approx((p @ won, p @ stuck, mean, np.sqrt(p @ (total - mean) ** 2)))


def test_planned_policy_has_the_same_trial_in_both_jobs(spark, small_dir):
    trial = car.car_agent_trial(spark, small_dir).toPandas()
    assert sorted(trial["agent"].unique()) == ["tabular", "tabular_pessimistic", "value_iteration"]
    assert (trial[trial.agent != "tabular"]["stuck_rate"] < 1).all()
    search = car.car_discount_search(spark, small_dir).toPandas()
    a = trial[trial.agent == "value_iteration"].set_index("run_id")
    b = search[(search.discount == 0.999) & search.converged].set_index("run_id")
    assert len(b) and np.allclose(a.loc[b.index, "win_rate"], b["win_rate"]) \
        and np.allclose(a.loc[b.index, "mean_return"], b["mean_return"])
    stopped = car.car_discount_search(spark, small_dir, max_sweeps=3).toPandas()
    assert (stopped["sweeps"] == 3).all() and not stopped["converged"].any()


def test_flower_cross_validation_matches_numpy(spark, small_dir):
    got = flowers.flower_cross_validation(spark, small_dir, epochs=8).toPandas().set_index("fold")
    rows = flowers.complete(flowers.distinct_flowers(spark, small_dir)).toPandas()
    x, y = rows[flowers.FLOWER_MEASURES].to_numpy(), np.eye(3)[rows["target"]]
    given = models.given_model(spark, small_dir, flowers.MODEL)
    for f, row in got.iterrows():
        test = (rows["row_id"] % 5 == f).to_numpy()
        z = (x - x[~test].mean(axis=0)) / x[~test].std(axis=0)
        w1, b1, w2, b2 = (given[n].copy() for n in ("W1", "b1", "W2", "b2"))
        for _ in range(8):
            h = 1 / (1 + np.exp(-(z @ w1 + b1)))
            o = 1 / (1 + np.exp(-(h @ w2 + b2)))
            loss = (0.5 * (y - o)[~test] ** 2).mean()
            d_o = ((y - o) * o * (1 - o))[~test] / (~test).sum()
            d_h = d_o @ w2.T * (h * (1 - h))[~test]
            w1, b1 = w1 + 12 * z[~test].T @ d_h, b1 + 12 * d_h.sum(axis=0)
            w2, b2 = w2 + 12 * h[~test].T @ d_o, b2 + 12 * d_o.sum(axis=0)
        o = 1 / (1 + np.exp(-(1 / (1 + np.exp(-(z[test] @ w1 + b1))) @ w2 + b2)))
        assert (row["n_train"], row["n_test"]) == ((~test).sum(), test.sum())
        assert row["final_loss"] == pytest.approx(loss, rel=1e-9)
        assert row["accuracy"] == pytest.approx((np.rint(o).argmax(axis=1) == rows["target"][test]).mean())
    assert got["n_test"].sum() == len(rows)


def test_policy_pretraining_follows_the_numeric_gradient(spark, small_dir, tmp_path):
    log = pole.pole_policy_pretrain(spark, small_dir, updates=3, save_every=1, out_dir=str(tmp_path)).toPandas()
    steps = pole.distinct_steps(spark, small_dir, ["episode_id", "t", "obs", "action"]).toPandas()
    x, a = np.array(steps["obs"].tolist(), dtype=float), steps["action"].to_numpy()

    def logits(w):
        return np.maximum(x @ w["fc1.weight"].T + w["fc1.bias"], 0) @ w["fc2.weight"].T + w["fc2.bias"]

    def loss(w):
        z = logits(w)
        return (np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(a)), a]).mean()

    saved = [models.given_model(spark, small_dir, pole.POLICY_MODEL)] + [
        models.arrays_of(models.load_model_table(spark, f"{tmp_path}/model/{k}"), pole.POLICY_MODEL) for k in (1, 2, 3)]
    assert log["loss"].tolist() == pytest.approx([loss(w) for w in saved[:3]])
    assert log["agreement"].tolist() == pytest.approx([(logits(w).argmax(axis=1) == a).mean() for w in saved[:3]])
    moved = {"m": 0.0, "v": 0.0}
    for k, (w, after) in enumerate(itertools.pairwise(saved), 1):
        up, down = ({**w, "fc2.bias": w["fc2.bias"] + np.array([d, 0])} for d in (1e-5, -1e-5))
        g = (loss(up) - loss(down)) / 2e-5
        moved = {"m": 0.9 * moved["m"] + 0.1 * g, "v": 0.999 * moved["v"] + 0.001 * g * g}
        step = 0.02 * moved["m"] / (1 - 0.9 ** k) / (np.sqrt(moved["v"] / (1 - 0.999 ** k)) + 1e-8)
        assert after["fc2.bias"][0] == pytest.approx(w["fc2.bias"][0] - step, abs=1e-6)


def test_digit_classifier_matches_numpy(spark, mid_dir):
    got = digits.digit_classifier_job(spark, mid_dir).toPandas()
    rows = digits.coords_of(spark, mid_dir).toPandas()
    x, test = np.array(rows["coords"].tolist()), (rows["split"] == "test").to_numpy()
    labels, scores = np.unique(rows["label"][~test]), []
    for k in labels:
        mine = x[~test & (rows["label"] == k).to_numpy()]
        cov = np.cov(mine.T, bias=True) + 1e-6 * np.eye(6)
        d = x[test] - mine.mean(axis=0)
        scores.append(np.log(len(mine)) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d))
    table = pd.crosstab(rows["label"][test].to_numpy(), labels[np.argmax(scores, axis=0)])
    for r in got.itertuples():
        assert r.n == table.loc[r.label, r.predicted] and r.share == pytest.approx(r.n / table.loc[r.label].sum())
    assert got["n"].sum() == test.sum()
