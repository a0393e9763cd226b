"""Transition logs: expected-result SQL, worked MDP cases and brute-force replays."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import decisions
from quarry.plans import car, events
from tests.oracle import assert_frames_match, duck

CAR_SQL = [
    ("car_shape_reward", car.SHAPE_REWARD_SQL, ["episode_id", "t"]),
    ("car_discretize_states", car.DISCRETIZE_STATES_SQL, ["episode_id", "t"]),
    ("car_transition_model", car.TRANSITION_MODEL_SQL, ["run_id", "state", "action", "next_state"]),
    ("car_episode_returns", car.EPISODE_RETURNS_SQL, ["episode_id"]),
    ("car_episode_metrics", car.EPISODE_METRICS_SQL, ["run_id"]),
    ("car_episode_check", car.EPISODE_CHECK_SQL, ["episode_id"]),
]
EVENT_SQL = [
    ("event_transitions", events.TRANSITIONS_SQL, ["event_id", "user_id", "t"]),
    ("event_transition_model", events.TRANSITION_MODEL_SQL, ["state", "action", "next_state"]),
    ("event_episode_returns", events.EPISODE_RETURNS_SQL, ["user_id", "episode"]),
    ("event_rolling_value", events.ROLLING_VALUE_SQL, ["event_id", "user_id", "k"]),
]


def _sortable(df: pd.DataFrame) -> pd.DataFrame:
    for c in df.columns:
        if df[c].map(lambda v: isinstance(v, (list, np.ndarray))).any():
            df[c] = df[c].map(lambda v: tuple(int(x) for x in v))
    return df


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,key", CAR_SQL + EVENT_SQL, ids=[c[0] for c in CAR_SQL + EVENT_SQL])
def test_matches_expected_sql(spark, data_root, folder, name, sql, key):
    data_dir = f"{data_root}/{folder}"
    module = car if name.startswith("car") else events
    got = getattr(module, name)(spark, data_dir)
    expected = _sortable(duck(sql, data_dir))

    class Wrapped:
        def toPandas(self):
            return _sortable(got.toPandas())

    assert_frames_match(Wrapped(), expected, key, rel=1e-9, abs_=1e-9)


def test_value_iteration_worked_case(spark):
    edges = spark.createDataFrame(
        [(1, "A", 0, "T", 1.0, 1.0), (1, "A", 1, "T", 1.0, 1.0), (1, "B", 0, "A", 1.0, 0.0)],
        "g int, state string, action int, next_state string, prob double, reward double")
    out = decisions.value_iteration(edges, ["g"], T.StringType(), gamma=0.5, eps=0.001)
    rows = {r["state"]: r for r in out.collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"]["value"] == pytest.approx(1.0) and rows["B"]["value"] == pytest.approx(0.5)
    assert rows["A"]["action"] == 1 and rows["B"]["action"] == 0 and rows["A"]["sweeps"] == 2


def test_transition_model_worked_case(spark):
    steps = spark.createDataFrame(
        [(1, "A", 0, "B", 1.0), (1, "A", 0, "B", 3.0), (1, "A", 0, "C", 0.0)],
        "run_id int, state string, action int, next_state string, reward double")
    rows = {r["next_state"]: r for r in decisions.transition_model(steps, ["run_id"]).collect()}
    assert rows["B"]["prob"] == pytest.approx(2 / 3) and rows["B"]["reward"] == pytest.approx(2.0)
    assert rows["C"]["prob"] == pytest.approx(1 / 3) and rows["C"]["reward"] == 0.0


def _steps(spark, rows):
    return spark.createDataFrame(rows, "run_id int, seq int, state string, action int, "
                                       "reward double, next_state string, terminal boolean")


def test_q_learning_worked_case_and_order(spark):
    forward = _steps(spark, [(1, 1, "A", 0, 1.0, "T", True), (1, 2, "B", 0, 0.0, "A", False)])
    q = {(r["state"], r["action"]): r["q"] for r in
         decisions.q_learning(forward, ["run_id"], ["seq"], T.StringType(), gamma=0.5).collect()}
    assert q[("A", 0)] == pytest.approx(0.1) and q[("B", 0)] == pytest.approx(0.005)
    backward = _steps(spark, [(1, 2, "A", 0, 1.0, "T", True), (1, 1, "B", 0, 0.0, "A", False)])
    q = {(r["state"], r["action"]): r["q"] for r in
         decisions.q_learning(backward, ["run_id"], ["seq"], T.StringType(), gamma=0.5).collect()}
    assert q[("B", 0)] == 0.0


def _replay(rows: pd.DataFrame, gamma: float) -> dict:
    q: dict = {}
    n: dict = {}
    for r in rows.itertuples():
        s, s2 = tuple(r.state), tuple(r.next_state)
        target = r.reward if r.terminal else r.reward + gamma * max(q.get((s2, b), 0.0) for b in (0, 1, 2))
        old = q.get((s, r.action), 0.0)
        q[(s, r.action)] = old + 0.1 * (target - old)
        n[(s, r.action)] = n.get((s, r.action), 0) + 1
    return {k: (v, n[k]) for k, v in q.items()}


def test_steps_sorted_once_serve_several_replays(spark, monkeypatch):
    rows = [(g, k, "AB"[k % 2], k % 3, float(k), "BA"[k % 2], k == 6) for g in (1, 2) for k in range(7)]
    steps, sorts = _steps(spark, rows[::-1]), []
    number = decisions.number_within
    monkeypatch.setattr(decisions, "number_within", lambda *a, **k: sorts.append(1) or number(*a, **k))
    chunks = decisions.steps_by_chunk(steps, ["run_id"], ["seq"], chunk_rows=3)
    assert len(chunks) == 3
    for start in (0.0, -10.0):
        shared = decisions.q_learning(steps, ["run_id"], ["seq"], T.StringType(), initial_q=start, chunks=chunks)
        q: dict = {}
        for g, _, s, a, r, s2, done in rows:
            target = r if done else r + 0.999 * max(q.get((g, s2, b), start) for b in (0, 1, 2))
            q[g, s, a] = q.get((g, s, a), start) + 0.1 * (target - q.get((g, s, a), start))
        assert {(r["run_id"], r["state"], r["action"]): r["q"] for r in shared.collect()} == pytest.approx(q)
    assert len(sorts) == 1


def test_car_q_learning_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = car.car_q_learning(spark, data_dir).toPandas()
    rows = duck("WITH " + car._STEPS_SQL + " SELECT * FROM tr ORDER BY run_id, seq, episode_id, t",
                data_dir)
    for run_id, grp in rows.groupby("run_id"):
        expected = _replay(grp, 0.999)
        mine = got[got.run_id == run_id]
        assert len(mine) == len(expected)
        for r in mine.itertuples():
            q, count = expected[(tuple(int(v) for v in r.state), r.action)]
            assert r.q == pytest.approx(q, rel=1e-12, abs=1e-12) and r.updates == count


def test_td_errors_and_q_policy_consistent(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    td = car.car_td_errors(spark, data_dir)
    assert td.count() == car.car_shape_reward(spark, data_dir).count()
    assert td.where(F.abs(F.col("target") - F.col("q") - F.col("td_error")) > 1e-12).count() == 0
    policy = car.car_q_policy(spark, data_dir).toPandas()
    assert policy.action.isin([0, 1, 2]).all()


def test_sync_q_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = car.car_q_learning_sync(spark, data_dir, sweeps=5).toPandas()
    rows = duck("WITH " + car._STEPS_SQL + " SELECT * FROM tr", data_dir)
    rows["s"] = rows.state.map(lambda v: tuple(v))
    rows["s2"] = rows.next_state.map(lambda v: tuple(v))
    q = {}
    for _ in range(5):
        targets: dict = {}
        for r in rows.itertuples():
            t = r.reward if r.terminal else r.reward + 0.999 * max(q.get((r.s2, b), 0.0) for b in (0, 1, 2))
            targets.setdefault((r.s, r.action), []).append(t - q.get((r.s, r.action), 0.0))
        q = {k: q.get(k, 0.0) + 0.1 * float(np.mean(v)) for k, v in targets.items()}
    assert len(got) == len(q)
    for r in got.itertuples():
        assert r.q == pytest.approx(q[(tuple(r.state), r.action)], rel=1e-9, abs=1e-12)


def test_epsilon_schedule_values(spark):
    df = spark.createDataFrame([(19999,), (20000,), (100001,)], "n long")
    eps = [r[0] for r in df.select(decisions.epsilon_schedule(F.col("n"))).collect()]
    assert eps[0] == 1.0 and eps[1] == 0.15 and eps[2] == pytest.approx(0.15 / math.log(2))


def test_epsilon_greedy_follows_policy(spark, data_root):
    out = car.car_epsilon_greedy(spark, f"{data_root}/sf0.01").toPandas()
    assert out.action.isin([0, 1, 2]).all() and (out.epsilon == 1.0).all()
    assert out.explored.mean() == pytest.approx(1.0)


def test_epsilon_greedy_takes_the_planned_action_unless_it_explores(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    out = car.car_epsilon_greedy(spark, data_dir, explore_until=20).toPandas()
    late = out[out.n >= 20]
    assert (late.epsilon == 0.15).all() and 0.05 < late.explored.mean() < 0.25
    steps = car.transitions(spark, data_dir).toPandas().set_index(["episode_id", "t"])
    plan = {(r.run_id, tuple(r.state)): r.action for r in car.car_value_iteration(spark, data_dir).toPandas().itertuples()}
    for r in late[~late.explored].itertuples():
        step = steps.loc[(r.episode_id, r.t)]
        assert r.action == plan[step.run_id, tuple(step.state)]
    assert late[late.explored].action.nunique() == 3


def test_model_based_policy_snapshots(spark, data_root):
    out = car.car_model_based_policy(spark, f"{data_root}/sf0.01", every=500).toPandas()
    steps = duck("WITH " + car._STEPS_SQL + " SELECT run_id, count(*) AS n FROM tr GROUP BY 1",
                 f"{data_root}/sf0.01")
    expected = {(r.run_id, k) for r in steps.itertuples() for k in range(1, r.n // 500 + 1)}
    assert set(zip(out.run_id, out.snapshot)) == expected


def test_policy_tables_roundtrip(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    back = car.car_policy_tables_roundtrip(spark, data_dir).toPandas()
    direct = car.car_q_learning(spark, data_dir).toPandas()
    assert len(back) == len(direct) and (back.default_q == 0.0).all()
    merged = back.assign(s=back.state.map(tuple)).merge(direct.assign(s=direct.state.map(tuple)),
                                                        on=["run_id", "s", "action"])
    assert (merged.q_x == merged.q_y).all()


def test_event_q_learning_replay(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = events.event_q_learning(spark, data_dir).toPandas()
    rows = duck(events.TRANSITIONS_SQL + " ORDER BY user_id, t", data_dir)
    rows["reward"] = rows.reward.fillna(0.0)
    for user, grp in rows.groupby("user_id"):
        q: dict = {}
        for r in grp.itertuples():
            target = r.reward if r.terminal else r.reward + 0.999 * max(q.get((r.next_state, b), 0.0) for b in (0, 1, 2))
            q[(r.state, r.action)] = q.get((r.state, r.action), 0.0) + 0.1 * (target - q.get((r.state, r.action), 0.0))
        mine = got[got.user_id == user]
        assert len(mine) == len(q)
        for r in mine.itertuples():
            assert r.q == pytest.approx(q[(r.state, r.action)], rel=1e-12, abs=1e-12)


def test_sweep_loop_matches_in_task_solver(spark, data_root):
    edges = car.car_transition_model(spark, f"{data_root}/sf0.001").where(F.col("run_id") <= 3)
    a = decisions.value_iteration_in_tasks(edges, ["run_id"], T.ArrayType(T.IntegerType()), gamma=0.9, eps=0.01)
    b = decisions.value_iteration_sweeps(edges, ["run_id"], gamma=0.9, eps=0.01)
    left = {(r.run_id, tuple(r.state)): (r.value, r.action, r.sweeps) for r in a.collect()}
    right = {(r.run_id, tuple(r.state)): (r.value, r.action, r.sweeps) for r in b.collect()}
    assert left.keys() == right.keys()
    for k, (v, act, n) in left.items():
        assert right[k][0] == pytest.approx(v, rel=1e-9, abs=1e-9) and right[k][1:] == (act, n)


def test_sweep_loop_worked_case(spark):
    edges = spark.createDataFrame(
        [("A", 0, "T", 1.0, 1.0), ("A", 1, "T", 1.0, 1.0), ("B", 0, "A", 1.0, 0.0)],
        "state string, action int, next_state string, prob double, reward double")
    rows = {r["state"]: r for r in decisions.value_iteration_sweeps(edges, [], gamma=0.5).collect()}
    assert rows["A"]["value"] == pytest.approx(1.0) and rows["B"]["value"] == pytest.approx(0.5)
    assert rows["A"]["action"] == 1 and rows["B"]["action"] == 0 and rows["A"]["sweeps"] == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_car_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = car.car_return_moving_average(spark, data_dir, w=2)
    expected = duck(car.RETURN_MOVING_AVERAGE_SQL.replace("29 PRECEDING", "1 PRECEDING").replace("k > 30", "k > 2"),
                    data_dir)
    assert_frames_match(got, expected, ["run_id", "episode_index"], rel=1e-9, abs_=1e-9)
    ingested = car.ingest_car_transitions(spark, data_dir)
    assert ingested.count() == len(duck(car.INGEST_SQL, data_dir))


def _brute_force_vi(edges: pd.DataFrame, gamma: float, eps: float):
    """Plain dictionary value iteration (the semantics written out directly)."""
    out: dict = {}
    for s, a, s2, p, r in edges[["s", "action", "s2", "prob", "reward"]].itertuples(index=False):
        out.setdefault(s, {}).setdefault(a, []).append((s2, p, 0.0 if r is None or r != r else r))
    v = {s: 0.0 for s in out}
    sweeps = 0
    while True:
        new = {s: max(sum(p * (r + gamma * v.get(s2, 0.0)) for s2, p, r in nxt) for nxt in acts.values())
               for s, acts in out.items()}
        if max(abs(new[s] - v[s]) for s in out) < eps:
            break
        v, sweeps = new, sweeps + 1
    policy = {}
    for s, acts in out.items():
        q = {a: sum(p * (r + gamma * v.get(s2, 0.0)) for s2, p, r in nxt) for a, nxt in acts.items()}
        best = max(q.values())
        policy[s] = max(a for a, val in q.items() if val == best)
    return v, policy, sweeps


def test_car_value_iteration_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    edges = duck(car.TRANSITION_MODEL_SQL, data_dir)
    edges["s"] = edges.state.map(lambda x: tuple(int(i) for i in x))
    edges["s2"] = edges.next_state.map(lambda x: tuple(int(i) for i in x))
    got = car.car_value_iteration(spark, data_dir).toPandas()
    for run_id, grp in edges.groupby("run_id"):
        v, policy, sweeps = _brute_force_vi(grp, 0.999, 0.001)
        mine = got[got.run_id == run_id]
        assert len(mine) == len(v)
        for r in mine.itertuples():
            s = tuple(int(i) for i in r.state)
            assert r.value == pytest.approx(v[s], rel=1e-9, abs=1e-9)
            assert r.action == policy[s] and r.sweeps == sweeps


def test_event_value_iteration_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    edges = duck(events.TRANSITION_MODEL_SQL, data_dir).rename(columns={"state": "s", "next_state": "s2"})
    v, policy, sweeps = _brute_force_vi(edges, 0.999, 0.001)
    got = events.event_value_iteration(spark, data_dir).toPandas()
    assert len(got) == len(v)
    for r in got.itertuples():
        assert r.value == pytest.approx(v[r.state], rel=1e-9) and r.action == policy[r.state]
        assert r.sweeps == sweeps


def test_model_based_snapshot_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    every = 700
    got = car.car_model_based_policy(spark, data_dir, every=every).toPandas()
    rows = duck("WITH " + car._STEPS_SQL + " SELECT * FROM tr ORDER BY run_id, seq, episode_id, t", data_dir)
    checked = 0
    for run_id, grp in rows.groupby("run_id"):
        for k in range(1, len(grp) // every + 1):
            part = grp.iloc[:k * every].copy()
            part["s"] = part.state.map(lambda x: tuple(int(i) for i in x))
            part["s2"] = part.next_state.map(lambda x: tuple(int(i) for i in x))
            counts = part.groupby(["s", "action", "s2"]).agg(n=("reward", "size"), reward=("reward", "mean"))
            counts = counts.reset_index()
            counts["prob"] = counts.n / counts.groupby(["s", "action"]).n.transform("sum")
            v, policy, _ = _brute_force_vi(counts, 0.999, 0.001)
            mine = got[(got.run_id == run_id) & (got.snapshot == k)]
            assert len(mine) == len(v)
            for r in mine.itertuples():
                s = tuple(int(i) for i in r.state)
                assert r.value == pytest.approx(v[s], rel=1e-9, abs=1e-9) and r.action == policy[s]
            checked += 1
    assert checked > 0


def test_chunked_replay_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    steps = car.transitions(spark, data_dir)
    got = decisions.q_learning(steps, ["run_id"], ["seq", "episode_id", "t"], T.ArrayType(T.IntegerType()),
                               gamma=0.999, chunk_rows=100).toPandas()
    rows = duck("WITH " + car._STEPS_SQL + " SELECT * FROM tr ORDER BY run_id, seq, episode_id, t", data_dir)
    expected = {}
    for run_id, grp in rows.groupby("run_id"):
        for (s, a), v in _replay(grp, 0.999).items():
            expected[(run_id, s, a)] = v
    mine = {(r.run_id, tuple(int(i) for i in r.state), r.action): (r.q, r.updates) for r in got.itertuples()}
    assert mine.keys() == expected.keys()
    for k, (q, n) in expected.items():
        assert mine[k][1] == n and mine[k][0] == pytest.approx(q, rel=1e-12, abs=1e-12)


def test_policy_agreement(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = car.car_policy_agreement(spark, data_dir).toPandas().set_index("run_id")
    steps = car.transitions(spark, data_dir).toPandas()
    policy = car.car_value_iteration(spark, data_dir).toPandas()
    plan = {(r.run_id, tuple(r.state)): r.action for r in policy.itertuples()}
    steps["planned"] = [plan[(r.run_id, tuple(r.state))] for r in steps.itertuples()]
    for run_id, grp in steps.groupby("run_id"):
        agree = grp.action == grp.planned
        assert got.loc[run_id, "n_steps"] == len(grp)
        assert got.loc[run_id, "agreement"] == pytest.approx(agree.mean())


def test_sweep_limit_is_an_error(spark):
    edges = pd.DataFrame({"state": [0], "action": [0], "next_state": [0], "prob": [1.0], "reward": [1.0]})
    with pytest.raises(RuntimeError, match="not converged"):
        decisions.solve_values(edges, 0.999, 0.001, max_sweeps=5)
    table = spark.createDataFrame(edges.assign(run_id=1))
    with pytest.raises(RuntimeError, match="not converged"):
        decisions.value_iteration_sweeps(table, ["run_id"], max_sweeps=1)
