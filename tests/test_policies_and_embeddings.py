"""Cross-validated policies, Q-learning values and clusters of embeddings against plain computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import decisions
from quarry.plans import car


def test_policies_are_planned_without_the_learner_they_are_tried_on(spark, small_dir, tmp_path):
    got = car.car_policy_cross_validation(spark, small_dir, out_dir=str(tmp_path)).toPandas().set_index("run_id").sort_index()
    steps = car.transitions(spark, small_dir).checkpoint()
    assert set(got.index) == {r["run_id"] for r in steps.select("run_id").distinct().collect()}
    for fold in sorted(got.fold.unique())[:2]:
        others, own = steps.where(F.col("run_id") % 5 != int(fold)), steps.where(F.col("run_id") % 5 == int(fold))
        states, _, best, _ = decisions.solve_values(decisions.transition_model(others, []).toPandas(), car.GAMMA, 0.001)
        plan = {tuple(s): int(a) for s, a in zip(states, best)}
        saved = spark.read.parquet(f"{tmp_path}/policies").where(F.col("fold") == int(fold)).collect()
        assert {tuple(r["state"]): r["action"] for r in saved} == plan
        log = own.toPandas()
        log["state"], log["next_state"] = log.state.map(tuple), log.next_state.map(tuple)
        for run_id, mine in log.groupby("run_id"):
            outcomes = {key: list(zip(rows.next_state, rows.terminal, rows.reward)) for key, rows in mine.groupby(["state", "action"])}
            value = dict.fromkeys(set(mine.state) | set(mine.next_state), (0.0, 0.0, 0.0))
            for _ in range(200):
                value = {s: tuple(np.mean([(1.0, 0.0, r) if ends else np.add(value[after], (0, 0, r)) for after, ends, r in found], axis=0))
                         if (found := outcomes.get((s, plan.get(s)))) else (0.0, 1.0, 0.0) for s in value}
            starts = mine.sort_values("t").groupby("episode_id").state.first()
            assert tuple(got.loc[run_id, ["win_rate", "stuck_rate", "mean_return"]].astype(float)) == pytest.approx(tuple(np.mean([value[s] for s in starts], axis=0)))
            assert got.n_train[run_id] == others.count() and got.fold[run_id] == run_id % 5
            break


def test_td_errors_follow_from_the_final_table(spark, small_dir):
    steps = car.transitions(spark, small_dir).toPandas()
    q = {(r.run_id, tuple(r.state), r.action): r.q for r in car.car_q_learning(spark, small_dir).toPandas().itertuples()}
    found = car.car_td_errors(spark, small_dir).toPandas().set_index(["episode_id", "t"])
    assert len(found) == len(steps)
    for r in steps.itertuples():
        target = r.reward + (0 if r.terminal else 0.999 * max(q.get((r.run_id, tuple(r.next_state), a), 0.0) for a in (0, 1, 2)))
        mine = found.loc[(r.episode_id, r.t)]
        assert (mine.target, mine.q, mine.td_error) == pytest.approx((target, q[r.run_id, tuple(r.state), r.action], target - q[r.run_id, tuple(r.state), r.action]))
