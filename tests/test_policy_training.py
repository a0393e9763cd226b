"""Policy training on logged episodes against a plain replay with numeric derivatives."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.plans import pole
from quarry.sources import models


def test_returns_equal_the_recurrence():
    rewards = np.random.default_rng(1).normal(size=200)
    g = np.zeros(201)
    for t in range(199, -1, -1):
        g[t] = rewards[t] + 0.9 * g[t + 1]
    for length in (200, 64, 1):
        assert np.allclose(pole.discounted_returns(rewards[-length:], 0.9), g[200 - length:200])


def _loss(flat, shapes, obs, action, g):
    w = pole._named(flat, shapes)
    logits = np.maximum(obs @ w["fc1.weight"].T + w["fc1.bias"], 0) @ w["fc2.weight"].T + w["fc2.bias"]
    return -(g * (logits[np.arange(len(obs)), action] - np.log(np.exp(logits).sum(axis=1)))).sum()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_equals_a_plain_replay(spark, data_root, folder, tmp_path):
    log = pole.pole_policy_training(spark, f"{data_root}/{folder}", save_every=3, out_dir=str(tmp_path)).toPandas().sort_values(["run_id", "step"])
    steps = pole.distinct_steps(spark, f"{data_root}/{folder}").toPandas()
    given = models.given_model(spark, f"{data_root}/{folder}", pole.POLICY_MODEL)
    shapes = {n: given[n].shape for n in pole.POLICY_ARRAYS}
    assert len(log) == steps.episode_id.nunique() and not log.duplicated(["run_id", "step"]).any()
    run_id = log.groupby("run_id").size().idxmax()
    mine, flat = log[log.run_id == run_id], pole._flat(given)
    order = steps[steps.run_id == run_id].groupby("episode_id").logged_at.min().reset_index().sort_values(["logged_at", "episode_id"]).episode_id
    assert list(mine.episode_id) == list(order) and list(mine.step) == list(range(1, len(order) + 1))
    m = v = np.zeros_like(flat)
    for k, row in enumerate(mine.head(5).itertuples(), 1):
        episode = steps[steps.episode_id == row.episode_id].sort_values("t")
        data = np.array(episode.obs.tolist(), float), episode.action.to_numpy(), pole.discounted_returns(episode.reward.fillna(0).to_numpy(), 0.9)
        assert row.loss == pytest.approx(_loss(flat, shapes, *data), rel=1e-6) and row.reward == pytest.approx(episode.reward.sum())
        step = np.eye(len(flat)) * 1e-6
        d = np.array([(_loss(flat + e, shapes, *data) - _loss(flat - e, shapes, *data)) / 2e-6 for e in step])
        total = pole._gradient_block(pole._named(flat, shapes))({"obs": data[0], "action": data[1], "g": data[2]})[2:]
        assert np.allclose(total, d, atol=1e-4 * max(1, np.abs(d).max()))
        m, v = 0.9 * m + 0.1 * total, 0.999 * v + 0.001 * total ** 2
        flat = flat - 0.02 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.999 ** k)) + 1e-8)
        if k == 3:
            saved = models.arrays_of(models.load_model_table(spark, f"{tmp_path}/checkpoints"), f"pole_policy/{run_id}/3")
            assert np.allclose(pole._flat(saved), flat, atol=1e-9)
    assert models.load_model_table(spark, f"{tmp_path}/final").select("model").distinct().count() == log.run_id.nunique()
