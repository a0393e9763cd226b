"""Decision analytics over logged transitions: models, planning and Q-learning.

A transition row holds (state, action, reward, next_state, terminal) plus the
keys of its learner and episode.  States can be any groupable value (an
array of grid-cell indexes, an event type, ...).

Scale notes:

* Transition models are grouped counts with map-side partial aggregation;
  their size is bounded by the state and action spaces, not by the log.
* Value iteration runs inside one task per learner (``applyInPandas``) on the
  learner's edge table, which the state space bounds.  Thousands of sweeps
  then cost milliseconds each instead of one Spark job each.
* Exact Q-learning depends on the order of updates, so each learner's steps
  are numbered, written by chunk, and replayed chunk after chunk; learners run
  in parallel.  The order-free synchronous variant sweeps over blocks of the
  aggregated edge table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.blocks import RowBlocks
from quarry.operators.ordering import number_within
from quarry.session import checkpoint_root, list_names, ship_code, work_path

ACTIONS = (0, 1, 2)


def _key(value):
    """Hashable form of a state (arrays become tuples)."""
    if isinstance(value, np.ndarray) and value.dtype.kind == "i":
        return tuple(value.tolist())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(int(v) for v in value)
    return value


def _unkey(value):
    return list(value) if isinstance(value, tuple) else value


# ------------------------------------------------------------ transition model

def transition_model(steps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: n(s,a,s′), prob = n(s,a,s′)/n(s,a), mean reward of those steps.

    Expects columns state, action, next_state, reward.  The mean skips null
    rewards (NULL when all are null).  ``terminal`` plays no part.
    """
    keys = [*group_cols, "state", "action", "next_state"]
    counts = steps.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("reward").alias("reward"))
    per_pair = Window.partitionBy(*group_cols, "state", "action")
    return counts.select(*keys, "n", (F.col("n") / F.sum("n").over(per_pair)).alias("prob"),
                         "reward")


# ------------------------------------------------------------ value iteration

def solve_values(edges: pd.DataFrame, gamma: float, eps: float, max_sweeps: int = 1_000_000,
                 must_converge: bool = True) -> tuple[list, np.ndarray, np.ndarray, int]:
    """Value iteration on one edge table (state, action, next_state, prob, reward).

    From V = 0, each sweep sets V_new(s) = max_a Σ prob·(reward + γ·V(s′)),
    with V = 0 for states without outgoing edges.  Sweeps continue while the
    largest change is at least ``eps``; the sweep below ``eps`` is not
    adopted.  Returns (states with outgoing edges, their values, greedy
    actions with ties to the largest action, adopted sweeps).  After
    ``max_sweeps`` adopted sweeps it fails, or with ``must_converge`` off
    returns what it has.
    """
    src = [_key(s) for s in edges["state"]]
    dst = [_key(s) for s in edges["next_state"]]
    index: dict = {}
    for s in src:
        index.setdefault(s, len(index))
    n_out = len(index)
    for s in dst:
        index.setdefault(s, len(index))
    si = np.fromiter((index[s] for s in src), dtype=np.int64, count=len(src))
    di = np.fromiter((index[s] for s in dst), dtype=np.int64, count=len(dst))
    actions = edges["action"].to_numpy(dtype=np.int64)
    prob = edges["prob"].to_numpy(dtype=float)
    reward = edges["reward"].fillna(0.0).to_numpy(dtype=float)
    action_values = np.unique(actions)
    a_pos = np.searchsorted(action_values, actions)
    pair = si * len(action_values) + a_pos
    n_pairs = n_out * len(action_values)
    present = np.zeros(n_pairs, dtype=bool)
    present[pair] = True
    base = np.bincount(pair, weights=prob * reward, minlength=n_pairs)

    def q_of(v: np.ndarray) -> np.ndarray:
        q = base + gamma * np.bincount(pair, weights=prob * v[di], minlength=n_pairs)
        return np.where(present, q, -np.inf).reshape(n_out, len(action_values))

    v = np.zeros(len(index))
    sweeps = 0
    while sweeps < max_sweeps:
        v_new = q_of(v).max(axis=1)
        if np.max(np.abs(v_new - v[:n_out])) < eps:
            break
        v[:n_out] = v_new
        sweeps += 1
    else:
        if must_converge:
            raise RuntimeError(f"value iteration has not converged after {max_sweeps} sweeps")
    q = q_of(v)
    # Largest action on ties: take the argmax over the reversed action axis.
    best = len(action_values) - 1 - np.argmax(q[:, ::-1], axis=1)
    states = list(index)[:n_out]
    return states, v[:n_out].copy(), action_values[best], sweeps


def value_iteration_in_tasks(edges: DataFrame, group_cols: Sequence[str], state_type: T.DataType,
                             gamma: float | str = 0.999, eps: float = 0.001,
                             max_sweeps: int = 1_000_000, must_converge: bool = True) -> DataFrame:
    """Per group: value iteration inside one task per group (``applyInPandas``).

    ``gamma`` is the discount, or the name of the group column that holds it.
    """
    ship_code(edges.sparkSession)
    group_cols = list(group_cols)
    fields = [edges.schema[c] for c in group_cols]
    schema = T.StructType(fields + [T.StructField("state", state_type),
                                    T.StructField("value", T.DoubleType()),
                                    T.StructField("action", T.IntegerType()),
                                    T.StructField("sweeps", T.IntegerType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        discount = float(pdf[gamma].iloc[0]) if isinstance(gamma, str) else gamma
        states, values, best, sweeps = solve_values(pdf, discount, eps, max_sweeps, must_converge)
        out = {c: [pdf[c].iloc[0]] * len(states) for c in group_cols}
        out.update({"state": [_unkey(s) for s in states], "value": values,
                    "action": best.astype(np.int32), "sweeps": np.int32(sweeps)})
        return pd.DataFrame(out)

    cols = [*group_cols, "state", "action", "next_state", "prob", "reward"]
    return edges.select(*cols).groupBy(*group_cols).applyInPandas(solve, schema)


def q_backup(edges: DataFrame, values: DataFrame, group_cols: Sequence[str], gamma: float) -> DataFrame:
    """Q(s,a) = Σ prob·(reward + γ·V(s′)) by a left equi-join on next_state; unseen V = 0."""
    group_cols = list(group_cols)
    v_next = values.select(*group_cols, F.col("state").alias("next_state"), F.col("value").alias("_v_next"))
    joined = edges.join(v_next, [*group_cols, "next_state"], "left")
    term = F.col("prob") * (F.coalesce(F.col("reward"), F.lit(0.0))
                            + F.lit(gamma) * F.coalesce(F.col("_v_next"), F.lit(0.0)))
    return joined.groupBy(*group_cols, "state", "action").agg(F.sum(term).alias("q"))


def value_iteration_sweeps(edges: DataFrame, group_cols: Sequence[str], gamma: float = 0.999,
                           eps: float = 0.001, max_sweeps: int = 1_000_000) -> DataFrame:
    """Value iteration as a loop of Spark jobs, for models too large for one task.

    Each sweep is a ``q_backup`` join and a grouped maximum; a group stops at
    the first sweep whose largest change is below ``eps`` (that sweep is not
    adopted) while the other groups go on.  Values and the per-group status
    are checkpointed every sweep, so the lineage stays one sweep long.
    """
    spark = edges.sparkSession
    from quarry.session import checkpoint_root

    checkpoint_root(spark)
    group_cols = list(group_cols) or ["_vi_all"]
    if "_vi_all" in group_cols and "_vi_all" not in edges.columns:
        edges = edges.withColumn("_vi_all", F.lit(0))
    edges = edges.select(*group_cols, "state", "action", "next_state", "prob", "reward").checkpoint()
    values = edges.select(*group_cols, "state").distinct().withColumn("value", F.lit(0.0)).checkpoint()
    status = edges.select(*group_cols).distinct() \
        .withColumn("active", F.lit(True)).withColumn("sweeps", F.lit(0)).checkpoint()
    for _ in range(max_sweeps):
        live = status.where("active").select(*group_cols)
        q = q_backup(edges.join(live, group_cols, "left_semi"), values, group_cols, gamma)
        v_new = q.groupBy(*group_cols, "state").agg(F.max("q").alias("v_new"))
        change = (v_new.join(values, [*group_cols, "state"])
                  .groupBy(*group_cols).agg(F.max(F.abs(F.col("v_new") - F.col("value"))).alias("delta")))
        adopt = change.where(F.col("delta") >= F.lit(eps)).select(*group_cols)
        updates = v_new.join(adopt, group_cols, "left_semi")
        values = (values.join(updates, [*group_cols, "state"], "left")
                  .select(*group_cols, "state", F.coalesce("v_new", "value").alias("value"))).checkpoint()
        adopted = adopt.withColumn("_adopted", F.lit(True))
        status = (status.join(adopted, group_cols, "left")
                  .select(*group_cols,
                          (F.col("active") & F.coalesce("_adopted", F.lit(False))).alias("active"),
                          (F.col("sweeps") + F.when(F.col("_adopted"), 1).otherwise(0)).alias("sweeps"))
                  ).checkpoint()
        if status.where("active").limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"value iteration has not converged after {max_sweeps} sweeps")
    q = q_backup(edges, values, group_cols, gamma)
    best = q.groupBy(*group_cols, "state").agg(
        F.max_by("action", F.struct(F.col("q"), F.col("action"))).alias("action"))
    out = values.join(best, [*group_cols, "state"]).join(status.select(*group_cols, "sweeps"), group_cols)
    out = out.select(*group_cols, "state", "value", F.col("action").cast("int").alias("action"),
                     F.col("sweeps").cast("int").alias("sweeps"))
    return out.drop("_vi_all") if "_vi_all" in out.columns else out


def value_iteration(edges: DataFrame, group_cols: Sequence[str], state_type: T.DataType,
                    gamma: float = 0.999, eps: float = 0.001,
                    in_tasks: bool = True) -> DataFrame:
    """Per group: value, greedy action (largest on ties) and adopted sweeps.

    A group's edge table is bounded by its state and action spaces, not by
    the log, so each group is solved inside one task.  For state spaces too
    large for that, ``in_tasks=False`` runs the sweeps as Spark joins.
    """
    if in_tasks:
        return value_iteration_in_tasks(edges, group_cols, state_type, gamma, eps)
    return value_iteration_sweeps(edges, group_cols, gamma, eps)


# ----------------------------------------------------------------- Q-learning

def replay_steps(q: dict, counts: dict, pdf: pd.DataFrame, gamma: float, alpha: float, actions,
                 initial_q: float = 0.0) -> None:
    """Apply the rows of ``pdf`` (already in order) to the Q table ``q`` in place."""
    states = [_key(s) for s in pdf["state"]]
    nexts = [_key(s) for s in pdf["next_state"]]
    acts = pdf["action"].astype(int).tolist()
    rewards = pdf["reward"].fillna(0.0).astype(float).tolist()
    terms = pdf["terminal"].fillna(False).astype(bool).tolist()
    for s, a, r, s2, done in zip(states, acts, rewards, nexts, terms):
        target = r if done else r + gamma * max([q.get((s2, b), initial_q) for b in actions])
        old = q.get((s, a), initial_q)
        q[(s, a)] = old + alpha * (target - old)
        counts[(s, a)] = counts.get((s, a), 0) + 1


def encode_table(q: dict, counts: dict) -> tuple[list, list, list]:
    keys = list(q)
    return ([json.dumps([_unkey(k[0]), int(k[1])]) for k in keys],
            [float(q[k]) for k in keys], [int(counts[k]) for k in keys])


def decode_table(keys, values, counts) -> tuple[dict, dict]:
    q, n = {}, {}
    for text, v, c in zip(keys, values, counts):
        state, action = json.loads(text)
        q[(_key(state), int(action))] = float(v)
        n[(_key(state), int(action))] = int(c)
    return q, n


def steps_by_chunk(steps: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   chunk_rows: int = 1_000_000) -> list[DataFrame]:
    """Each group's steps, numbered in order as ``_qn`` (skew-proof) and written in chunks of ``chunk_rows``."""
    spark = steps.sparkSession
    group_cols, order_cols = list(group_cols), list(order_cols)
    cols = [*group_cols, *[c for c in order_cols if c not in group_cols],
            "state", "action", "reward", "next_state", "terminal"]
    numbered = number_within(steps.select(*cols), group_cols, order_cols, "_qn")
    numbered = numbered.withColumn("_qchunk", F.floor((F.col("_qn") - 1) / F.lit(chunk_rows)).cast("long"))
    by_chunk = work_path(spark, "steps-by-chunk")
    numbered.write.partitionBy("_qchunk").parquet(by_chunk)
    row_schema = numbered.drop("_qchunk").schema
    chunks = sorted(int(name.split("=")[1]) for name in list_names(spark, by_chunk) if "=" in name)
    return [spark.read.schema(row_schema).parquet(f"{by_chunk}/_qchunk={chunk}") for chunk in chunks]


def replay_by_chunk(steps: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], gamma: float = 0.999,
                    alpha: float = 0.1, actions=ACTIONS, chunk_rows: int = 1_000_000, initial_q: float = 0.0,
                    start: DataFrame | None = None, chunks: list[DataFrame] | None = None
                    ) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Replay each group's steps in order and give, chunk after chunk, the steps applied and the Q tables reached.

    A Q table is one row (group, keys, qs, ns), as ``unpack_tables`` reads it;
    ``start`` has those to go on from.  The order matters, so a group's steps
    are applied one after another, but never all in one task: chunk c of every
    group is cogrouped with the group's Q table carried from chunk c − 1.  The
    tables (bounded by states × actions) are checkpointed after every chunk,
    so a lost executor repeats at most one chunk.  Give ``chunks``, from
    ``steps_by_chunk``, to replay the same steps several times.
    """
    spark = steps.sparkSession
    ship_code(spark)
    group_cols = list(group_cols)
    if chunks is None:
        chunks = steps_by_chunk(steps, group_cols, order_cols, chunk_rows)
    table_schema = packed_schema(steps, group_cols)

    def step(key, rows: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        if len(table):
            q, n = decode_table(table["keys"].iloc[0], table["qs"].iloc[0], table["ns"].iloc[0])
        else:
            q, n = {}, {}
        if len(rows):
            replay_steps(q, n, rows.sort_values("_qn"), gamma, alpha, actions, initial_q)
        keys, values, counts = encode_table(q, n)
        out = {c: [v] for c, v in zip(group_cols, key)}
        out.update({"keys": [keys], "qs": [values], "ns": [counts]})
        return pd.DataFrame(out)

    tables = spark.createDataFrame([], table_schema) if start is None else start.select(*table_schema.names)
    for rows in chunks:
        tables = (rows.groupBy(*group_cols).cogroup(tables.groupBy(*group_cols))
                  .applyInPandas(step, table_schema)).checkpoint()
        yield rows, tables


def packed_schema(steps: DataFrame, group_cols: Sequence[str]) -> T.StructType:
    """Columns of Q tables with one row per group."""
    return T.StructType([steps.schema[c] for c in group_cols] + [
        T.StructField("keys", T.ArrayType(T.StringType())), T.StructField("qs", T.ArrayType(T.DoubleType())),
        T.StructField("ns", T.ArrayType(T.LongType()))])


def unpack_tables(tables: DataFrame, group_cols: Sequence[str], state_type: T.DataType) -> DataFrame:
    """Rows (group, state, action, q, updates) of Q tables with one row per group."""
    exploded = tables.select(*group_cols, F.inline(F.arrays_zip(
        F.col("keys").alias("k"), F.col("qs").alias("q"), F.col("ns").alias("updates"))))
    state_json = F.get_json_object("k", "$[0]")
    state_col = (F.from_json(state_json, state_type) if isinstance(state_type, T.ArrayType)
                 else F.get_json_object("k", "$[0]").cast(state_type))
    return exploded.select(*group_cols, state_col.alias("state"),
                           F.get_json_object("k", "$[1]").cast("int").alias("action"),
                           "q", F.col("updates").cast("long").alias("updates"))


def q_learning(steps: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
               state_type: T.DataType, gamma: float = 0.999, alpha: float = 0.1,
               actions=ACTIONS, chunk_rows: int = 1_000_000, initial_q: float = 0.0,
               chunks: list[DataFrame] | None = None) -> DataFrame:
    """Final Q table per group after replaying its steps in order.

    Every Q value starts at ``initial_q``; each step moves Q(s,a) by ``alpha``
    toward r (terminal) or r + γ·maxₐ′ Q(s′,a′).  A null reward counts 0.
    Returns (group, state, action, q, updates) for every pair updated at least
    once.  ``replay_by_chunk`` says how long histories are replayed, and what
    ``chunks`` is for.
    """
    tables = steps.sparkSession.createDataFrame([], packed_schema(steps, group_cols))
    for _, tables in replay_by_chunk(steps, group_cols, order_cols, gamma, alpha, actions, chunk_rows, initial_q,
                                     chunks=chunks):
        pass
    return unpack_tables(tables, group_cols, state_type)


def q_by_action(q_table: DataFrame, group_cols: Sequence[str], actions=ACTIONS,
                initial_q: float = 0.0) -> DataFrame:
    """One row per (group, state) with q_<a> columns; absent pairs have ``initial_q``."""
    aggs = [F.coalesce(F.max(F.when(F.col("action") == a, F.col("q"))), F.lit(initial_q)).alias(f"q_{a}")
            for a in actions]
    return q_table.groupBy(*group_cols, "state").agg(*aggs)


def greedy_first(actions=ACTIONS) -> tuple[Column, Column]:
    """(action, value) of the first maximum among the q_<a> columns."""
    qs = [F.col(f"q_{a}") for a in actions]
    best = F.greatest(*qs)
    choice = None
    for a, qa in zip(actions, qs):
        choice = F.when(qa == best, F.lit(a)) if choice is None else choice.when(qa == best, F.lit(a))
    return choice.cast("int"), best


def td_errors(steps: DataFrame, q_table: DataFrame, group_cols: Sequence[str],
              gamma: float = 0.999, actions=ACTIONS) -> DataFrame:
    """target, q and td_error of each step against its group's Q table (absent pairs 0)."""
    group_cols = list(group_cols)
    q_pair = q_table.select(*group_cols, "state", "action", F.col("q").alias("_td_q"))
    best = q_by_action(q_table, group_cols, actions).select(
        *group_cols, F.col("state").alias("next_state"),
        F.greatest(*[F.col(f"q_{a}") for a in actions]).alias("_td_next"))
    joined = (steps.join(q_pair, [*group_cols, "state", "action"], "left")
                   .join(best, [*group_cols, "next_state"], "left"))
    reward = F.coalesce(F.col("reward"), F.lit(0.0))
    target = F.when(F.col("terminal"), reward).otherwise(
        reward + F.lit(gamma) * F.coalesce(F.col("_td_next"), F.lit(0.0)))
    q = F.coalesce(F.col("_td_q"), F.lit(0.0))
    return joined.withColumn("target", target).withColumn("q", q) \
                 .withColumn("td_error", F.col("target") - F.col("q")).drop("_td_q", "_td_next")


def sync_q_sweeps(steps: DataFrame, sweeps: int = 50, gamma: float = 0.999, alpha: float = 0.1,
                  actions=ACTIONS, state_type: T.DataType | None = None) -> DataFrame:
    """Order-free Q-learning: every sweep moves each Q(s,a) by α·mean TD error.

    Steps are first reduced to (state, action, next_state, terminal) with a
    count and a reward sum, which is all a sweep needs.  These edges stay on
    the executors in blocks of bounded size; a sweep sends them the Q vector
    and adds up their shares of the targets.  The driver holds one number for
    each observed state and action.
    """
    spark = steps.sparkSession
    checkpoint_root(spark)
    edges = steps.groupBy("state", "action", "next_state", "terminal").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("reward"), F.lit(0.0))).alias("r_sum")).checkpoint()
    pairs = edges.groupBy("state", "action").agg(F.sum("n").alias("n"), F.sum("r_sum").alias("r_sum")).collect()
    fields = [T.StructField("state", state_type or steps.schema["state"].dataType), T.StructField("action", T.IntegerType())]
    index = spark.createDataFrame([(r["state"], r["action"], i) for i, r in enumerate(pairs)], T.StructType([*fields, T.StructField("pair", T.IntegerType())]))
    # For every next state, the places of its actions; -1 reads the 0 behind the last one.
    places = index.groupBy(F.col("state").alias("next_state")).agg(
        F.array(*[F.coalesce(F.max(F.when(F.col("action") == a, F.col("pair"))), F.lit(-1)) for a in actions]).alias("next"))
    going = edges.where(~F.coalesce("terminal", F.lit(False))).join(index, ["state", "action"]).join(places, "next_state").select("pair", "next", "n")
    blocks = RowBlocks(going, {"pair": 0, "next": len(actions), "n": 0})
    n, r_sum = (np.array([r[c] for r in pairs], dtype=float) for c in ("n", "r_sum"))
    q = np.zeros(len(pairs))

    def ahead(values: np.ndarray) -> Callable[[dict], np.ndarray]:
        """Per pair, the summed values of the best next actions in a block."""
        return lambda block: np.bincount(block["pair"].astype(int), weights=block["n"] * values[block["next"].astype(int)].max(axis=1), minlength=len(values) - 1)

    try:
        for _ in range(sweeps if pairs else 0):
            q = q + alpha * ((r_sum + gamma * blocks.total(ahead(np.append(q, 0.0)), len(q))) / n - q)
    finally:
        blocks.release()
    rows = [(r["state"], r["action"], float(value), r["n"]) for r, value in zip(pairs, q)]
    return spark.createDataFrame(rows, T.StructType([*fields, T.StructField("q", T.DoubleType()), T.StructField("n", T.LongType())]))


# ------------------------------------------------------------- policy trials

def trial_outcome(moves: pd.DataFrame, turns: int) -> tuple[float, float, float, float]:
    """(win rate, stuck rate, mean, deviation of the return) of one policy, as exact expectations.

    ``moves`` has, for each cell's planned action, the logged outcomes
    (next_state, terminal) with their count n and the mean and variance of
    their reward; n is missing where the action was never logged.  ``starts``
    says how many episodes begin in the cell.  The outcomes of k turns follow
    from those of k - 1.
    """
    states = [_key(s) for s in moves["state"]]
    index: dict = {}
    for s in states:
        index.setdefault(s, len(index))
    size = len(index) + 1  # the last place stands for cells without a planned action
    starts = np.zeros(size)
    starts[[index[s] for s in states]] = moves["starts"].fillna(0).to_numpy(dtype=float)
    known = moves["n"].notna().to_numpy()
    src = np.array([index[s] for s, k in zip(states, known) if k], dtype=np.int64)
    moves = moves[known]
    dst = np.array([index.get(_key(s), size - 1) for s in moves["next_state"]], dtype=np.int64)
    n, reward, spread = (moves[c].to_numpy(dtype=float) for c in ("n", "reward", "spread"))
    prob = n / np.bincount(src, weights=n, minlength=size)[src]
    ends = moves["terminal"].to_numpy(dtype=float)
    goes_on = 1.0 - ends
    no_move = np.ones(size)
    no_move[src] = 0.0

    def expected(x: np.ndarray) -> np.ndarray:
        return np.bincount(src, weights=prob * x, minlength=size)

    win, stuck, mean, var = np.zeros((4, size))
    for _ in range(turns):
        win, stuck = expected(ends + goes_on * win[dst]), no_move + expected(goes_on * stuck[dst])
        total = reward + goes_on * mean[dst]
        mean = expected(total)
        var = expected(spread + goes_on * var[dst] + (total - mean[src]) ** 2)
    share = starts / starts.sum()
    average = share @ mean
    return share @ win, share @ stuck, average, float(np.sqrt(share @ (var + (mean - average) ** 2)))


def try_policies(steps: DataFrame, policies: DataFrame, group_col: str, plan_col: str,
                 turns: int = 200) -> DataFrame:
    """Try each policy of each group on the group's own logged steps.

    ``policies`` has (group, plan, state, action).  A trial begins where an
    episode of the group began, every episode equally likely.  In each turn
    one of the steps logged for the cell and the planned action happens, all
    equally likely.  It ends when won (a terminal step), stuck (no such step)
    or after ``turns`` turns.  Returns win_rate, stuck_rate, mean_return and
    std_return per group and plan.
    """
    ship_code(steps.sparkSession)
    moves = steps.groupBy(group_col, "state", "action", "next_state", "terminal").agg(
        F.count(F.lit(1)).alias("n"), F.avg("reward").alias("reward"), F.var_pop("reward").alias("spread"))
    starts = steps.groupBy(group_col, "episode_id").agg(F.min_by("state", "t").alias("state")) \
                  .groupBy(group_col, "state").agg(F.count(F.lit(1)).alias("starts"))
    planned = policies.select(group_col, plan_col, "state", "action") \
                      .join(starts, [group_col, "state"], "left").join(moves, [group_col, "state", "action"], "left")
    measures = ["win_rate", "stuck_rate", "mean_return", "std_return"]
    schema = T.StructType([policies.schema[group_col], policies.schema[plan_col],
                           *[T.StructField(c, T.DoubleType()) for c in measures]])

    def run(key, pdf):
        return pd.DataFrame([[*key, *trial_outcome(pdf, turns)]], columns=schema.names)

    return planned.groupBy(group_col, plan_col).applyInPandas(run, schema)


# ------------------------------------------------------------------ episodes

def episode_returns(steps: DataFrame, episode_cols: Sequence[str], gamma: float,
                    t_col: str = "t", reward_col: str = "reward") -> list[Column]:
    """Aggregates per episode: length, discounted return Σγᵗr (null r = 0), total."""
    r = F.col(reward_col)
    return [F.count(F.lit(1)).alias("length"),
            F.sum(F.pow(F.lit(gamma), F.col(t_col)) * F.coalesce(r, F.lit(0.0))).alias("discounted_return"),
            F.sum(r).alias("total_return")]


def epsilon_schedule(n: Column, explore_until: int = 20_000, base: float = 0.15,
                     decay_after: int = 100_000) -> Column:
    """1 while n < explore_until; base up to decay_after; base / ln(n − decay_after + 1) after."""
    return (F.when(n < F.lit(explore_until), F.lit(1.0))
             .when(n <= F.lit(decay_after), F.lit(base))
             .otherwise(F.lit(base) / F.log(n - F.lit(decay_after - 1))))
