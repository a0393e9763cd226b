"""Jobs on the pole-balancing agent's step log and its policy network.

The policy is a small dense network (4 → 24 ReLU → 2 softmax) given as a
model table.  Scoring is a column expression per row (narrow enough for the
JVM); the policy gradient sums per-row contributions over cached blocks in
one pass; returns-to-go are folded backwards inside each episode, whose
length the step cap bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.blocks import RowBlocks
from quarry.functions.random import uniform
from quarry.operators.ordering import number_within
from quarry.session import ship_code, work_path
from quarry.sources import models
from quarry.sources.tables import read_table

POLICY_MODEL = "pole_policy"
POLICY_ARRAYS = ["fc1.weight", "fc1.bias", "fc2.weight", "fc2.bias"]
GAMMA = 0.9
NORM_EPS = 1.1920928955078125e-07  # float32 machine epsilon, added to the deviation
ADAM = {"lr": 0.02, "beta1": 0.9, "beta2": 0.999, "eps": 1e-8}


def valid_step() -> Column:
    obs = F.col("obs")
    four = (F.size(obs) == 4) & obs[0].isNotNull() & obs[1].isNotNull() \
        & obs[2].isNotNull() & obs[3].isNotNull()
    return F.coalesce(four & F.col("action").isin(0, 1) & (F.col("t") >= 0), F.lit(False))


LOG_COLUMNS = ["run_id", "episode_id", "t", "obs", "action", "reward", "terminal", "logged_at"]


def distinct_steps(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid steps, one row per (episode_id, t); copies are exact, so a hash distinct suffices."""
    raw = read_table(spark, data_dir, "pole_steps")
    return raw.where(valid_step()).select(*(columns or LOG_COLUMNS)).distinct()


def policy_logits(obs: Column, weights: dict[str, np.ndarray]) -> list[Column]:
    """logits = max(0, obs·W1ᵀ + b1)·W2ᵀ + b2 as column expressions."""
    w1, b1 = weights["fc1.weight"], weights["fc1.bias"]
    w2, b2 = weights["fc2.weight"], weights["fc2.bias"]
    x = [obs[i].cast("double") for i in range(w1.shape[1])]
    hidden = []
    for j in range(w1.shape[0]):
        z = F.lit(float(b1[j]))
        for i, xi in enumerate(x):
            z = z + xi * F.lit(float(w1[j, i]))
        hidden.append(F.greatest(z, F.lit(0.0)))
    logits = []
    for k in range(w2.shape[0]):
        z = F.lit(float(b2[k]))
        for j, hj in enumerate(hidden):
            z = z + hj * F.lit(float(w2[k, j]))
        logits.append(z)
    return logits


def scored_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct steps with probs (softmax of the logits) and log_prob of the logged action."""
    weights = models.given_model(spark, data_dir, POLICY_MODEL)
    steps = distinct_steps(spark, data_dir, ["episode_id", "t", "obs", "action"])
    logits = policy_logits(F.col("obs"), weights)
    with_logits = steps.withColumn("_logits", F.array(*logits))
    top = F.array_max("_logits")
    lse = top + F.log(F.aggregate(F.col("_logits"), F.lit(0.0), lambda acc, z: acc + F.exp(z - top)))
    log_probs = F.transform("_logits", lambda z: z - lse)
    out = with_logits.withColumn("_logp", log_probs).drop("_logits")
    return out.withColumn("probs", F.transform("_logp", lambda lp: F.exp(lp))) \
              .withColumn("log_prob", F.element_at("_logp", F.col("action") + 1)).drop("_logp")


def pole_policy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_steps(spark, data_dir).select("episode_id", "t", "probs", "log_prob")


def pole_sample_actions(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """An action drawn from the policy for every logged state, with its log-probability."""
    scored = scored_steps(spark, data_dir)
    u = uniform(seed, F.col("episode_id"), F.col("t"))
    action = F.when(u < F.col("probs")[1], F.lit(1)).otherwise(F.lit(0))
    return scored.select("episode_id", "t", action.alias("action"), "probs") \
                 .select("episode_id", "t", "action",
                         F.log(F.element_at("probs", F.col("action") + 1)).alias("log_prob"))


def discounted_returns(rewards: np.ndarray, gamma: float, block: int = 64) -> np.ndarray:
    """G_t = r_t + γ·G_{t+1} for one episode: blocks by a matrix product, then the carry between them."""
    rows = np.append(rewards, np.zeros(-len(rewards) % block)).reshape(-1, block)
    ahead = np.arange(block)[:, None] - np.arange(block)
    found = rows @ np.where(ahead >= 0, gamma ** np.maximum(ahead, 0.0), 0.0)
    carry = gamma ** np.arange(block, 0.0, -1)
    for k in range(len(found) - 2, -1, -1):
        found[k] += carry * found[k + 1, 0]
    return found.ravel()[:len(rewards)]


def _returns_schema() -> T.StructType:
    return T.StructType([T.StructField("episode_id", T.LongType()), T.StructField("t", T.LongType()),
                         T.StructField("g", T.DoubleType()), T.StructField("normalised", T.DoubleType())])


def returns_to_go(steps: DataFrame, gamma: float = GAMMA, eps: float = NORM_EPS) -> DataFrame:
    """G_t = r_t + γ·G_{t+1} per episode by a backward fold, raw and normalised.

    Each episode is one group; its length is bounded by the logging step cap.
    """
    ship_code(steps.sparkSession)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        g = discounted_returns(pdf["reward"].fillna(0.0).to_numpy(dtype=float), gamma)
        norm = (g - g.mean()) / (g.std() + eps)
        return pd.DataFrame({"episode_id": pdf["episode_id"].to_numpy(), "t": pdf["t"].to_numpy(),
                             "g": g, "normalised": norm})

    return steps.select("episode_id", "t", "reward").groupBy("episode_id") \
                .applyInPandas(fold, _returns_schema())


def pole_returns_to_go(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_to_go(distinct_steps(spark, data_dir, ["episode_id", "t", "reward"]))


def pole_episode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = distinct_steps(spark, data_dir, ["run_id", "episode_id", "t", "reward"])
    episodes = steps.groupBy("run_id", "episode_id").agg(F.sum("reward").alias("ret"))
    return episodes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.avg("ret").alias("mean_return"),
        F.stddev_pop("ret").alias("std_return"), F.max("ret").alias("max_return"))


def _gradient_block(weights: dict[str, np.ndarray]):
    w1, b1 = weights["fc1.weight"], weights["fc1.bias"]
    w2, b2 = weights["fc2.weight"], weights["fc2.bias"]

    def fn(block):
        # One row for each unit, changed in place: short rows and new arrays take most of the time otherwise.
        x, a, g = block["obs"], block["action"].astype(int), block["g"]
        h = w1 @ x.T
        h += b1[:, None]
        np.maximum(h, 0.0, out=h)
        logits = w2 @ h + b2[:, None]
        logits -= logits.max(axis=0)
        log_p = logits - np.log(np.exp(logits).sum(axis=0))
        p = np.exp(log_p)
        taken = np.arange(len(p))[:, None] == a
        # d(−g·log π_a)/d logits = g·(p − onehot)
        d_logits = g * (p - taken)
        d_w2 = d_logits @ h.T
        d_b2 = d_logits.sum(axis=1)
        d_h = w2.T @ d_logits
        d_h *= h > 0
        d_w1 = d_h @ x
        d_b1 = d_h.sum(axis=1)
        loss = -(g * np.where(taken, log_p, 0.0).sum(axis=0)).sum()
        agree = (p.argmax(axis=0) == a).sum()
        return np.concatenate([[loss, agree], d_w1.ravel(), d_b1, d_w2.ravel(), d_b2])

    return fn


def pole_policy_gradient(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """REINFORCE loss over all logged episodes, its gradient and one Adam step from zero moments."""
    weights = models.given_model(spark, data_dir, POLICY_MODEL)
    steps = distinct_steps(spark, data_dir, ["episode_id", "t", "obs", "action", "reward"])
    g = returns_to_go(steps).select("episode_id", "t", "g")
    rows = steps.join(g, ["episode_id", "t"]).select(
        F.transform("obs", lambda v: v.cast("double")).alias("obs"), "action", "g")
    n_episodes = steps.select("episode_id").distinct().count()
    blocks = RowBlocks(rows, {"obs": 4, "action": 0, "g": 0})
    names = POLICY_ARRAYS
    sizes = [weights[n].size for n in names]
    try:
        total = blocks.total(_gradient_block(weights), 2 + sum(sizes))
    finally:
        blocks.release()
    loss = total[0] / n_episodes
    flat = total[2:] / n_episodes
    out, updated_arrays, start = [], {}, 0
    for name, size in zip(names, sizes):
        grad = flat[start:start + size]
        start += size
        # Adam from zero moments with bias correction: m̂ = g, v̂ = g².
        m_hat, v_hat = grad, grad * grad
        updated = weights[name].ravel() - ADAM["lr"] * m_hat / (np.sqrt(v_hat) + ADAM["eps"])
        updated_arrays[name] = updated.reshape(weights[name].shape)
        out.append((name, [float(v) for v in grad], [float(v) for v in updated], float(loss)))
    out_dir = out_dir or work_path(spark, "pole_policy_gradient")
    models.save_model_table(models.model_frame(spark, POLICY_MODEL, updated_arrays), f"{out_dir}/model")
    return spark.createDataFrame(out, "name string, grad array<double>, updated array<double>, loss double")


def pole_policy_pretrain(spark: SparkSession, data_dir: str, updates: int = 1000, save_every: int = 100,
                         out_dir: str | None = None) -> DataFrame:
    """Fit the policy network to the logged actions, as a start for policy-gradient training.

    Every update uses all distinct steps.  One row per update with the loss
    and the share of steps whose likelier action is the logged one, both
    before it.  The weights are saved every ``save_every`` updates.
    """
    weights = models.given_model(spark, data_dir, POLICY_MODEL)
    steps = distinct_steps(spark, data_dir, ["episode_id", "t", "obs", "action"])
    blocks = RowBlocks(steps.select("obs", "action", F.lit(1.0).alias("g")), {"obs": 4, "action": 0, "g": 0})
    shapes = [weights[n].shape for n in POLICY_ARRAYS]
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    flat = np.concatenate([weights[n].ravel() for n in POLICY_ARRAYS])
    m, v, log = np.zeros_like(flat), np.zeros_like(flat), []
    out_dir = out_dir or work_path(spark, "pole_policy_pretrain")
    try:
        for k in range(1, updates + 1 if blocks.n_rows else 1):
            total = blocks.total(_gradient_block(weights), 2 + len(flat)) / blocks.n_rows
            log.append((k, float(total[0]), float(total[1])))
            m = ADAM["beta1"] * m + (1 - ADAM["beta1"]) * total[2:]
            v = ADAM["beta2"] * v + (1 - ADAM["beta2"]) * total[2:] ** 2
            rate = ADAM["lr"] / (1 - ADAM["beta1"] ** k)
            flat = flat - rate * m / (np.sqrt(v / (1 - ADAM["beta2"] ** k)) + ADAM["eps"])
            weights = {n: a.reshape(s) for n, a, s in zip(POLICY_ARRAYS, np.split(flat, ends[:-1]), shapes)}
            if k % save_every == 0:
                models.save_model_table(models.model_frame(spark, POLICY_MODEL, weights), f"{out_dir}/model/{k}")
    finally:
        blocks.release()
    return spark.createDataFrame(log, "step int, loss double, agreement double")


UPDATES = "run_id long, step int, episode_id long, loss double, reward double, state array<double>"


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[n].ravel() for n in POLICY_ARRAYS])


def _named(flat: np.ndarray, shapes: dict[str, tuple]) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in shapes.values()])
    return {n: part.reshape(shape) for (n, shape), part in zip(shapes.items(), np.split(flat, ends[:-1]))}


def replay_episodes(steps: pa.Table, state: np.ndarray, shapes: dict[str, tuple], gamma: float) -> list[tuple]:
    """One policy-gradient update for each episode, in order, as rows of ``UPDATES``.

    ``state`` holds the weights and both moments.  The last row carries it on.
    """
    weights, m, v = np.split(state, 3)
    steps = steps.sort_by([("update", "ascending"), ("t", "ascending")])
    obs = np.array(steps.column("obs").to_pylist(), dtype=float)
    update, action, reward = (steps.column(c).to_numpy() for c in ("update", "action", "reward"))
    first = np.flatnonzero(np.append(True, update[1:] != update[:-1]))
    rows = []
    for lo, hi in zip(first, np.append(first[1:], len(update))):
        k = int(update[lo])
        block = {"obs": obs[lo:hi], "action": action[lo:hi], "g": discounted_returns(reward[lo:hi], gamma)}
        total = _gradient_block(_named(weights, shapes))(block)
        m = ADAM["beta1"] * m + (1 - ADAM["beta1"]) * total[2:]
        v = ADAM["beta2"] * v + (1 - ADAM["beta2"]) * total[2:] ** 2
        weights = weights - ADAM["lr"] * m / (1 - ADAM["beta1"] ** k) / (np.sqrt(v / (1 - ADAM["beta2"] ** k)) + ADAM["eps"])
        rows.append((steps.column("run_id")[0].as_py(), k, steps.column("episode_id")[int(lo)].as_py(), float(total[0]), float(reward[lo:hi].sum()), None))
    return rows[:-1] + [(*rows[-1][:-1], np.concatenate([weights, m, v]).tolist())]


def pole_policy_training(spark: SparkSession, data_dir: str, save_every: int = 100, gamma: float = GAMMA, out_dir: str | None = None) -> DataFrame:
    """Train a policy for every learner on its logged episodes in order, with one update per episode.

    Each learner starts from the given policy network; its episodes follow by
    their earliest ``logged_at``, then by id.  Updates of a learner depend on
    each other, so all learners advance together by ``save_every`` updates at
    a time: a task holds that many episodes of one learner and its weights.
    After each such round the weights are kept, which is also where a lost
    executor's work begins again.  ``checkpoints`` in ``out_dir`` holds them as
    a model table, ``final`` those after each learner's last episode.
    """
    ship_code(spark)
    given = models.given_model(spark, data_dir, POLICY_MODEL)
    shapes = {n: given[n].shape for n in POLICY_ARRAYS}
    start = np.append(_flat(given), np.zeros(2 * _flat(given).size))
    out_dir = out_dir or work_path(spark, "pole_policy_training")

    steps = distinct_steps(spark, data_dir, ["run_id", "episode_id", "t", "obs", "action", "reward", "logged_at"])
    episodes = steps.groupBy("run_id", "episode_id").agg(F.min("logged_at").alias("began"))
    ordered = number_within(episodes, ["run_id"], ["began", "episode_id"], "update").select("run_id", "episode_id", "update")
    steps.drop("logged_at").withColumn("reward", F.coalesce("reward", F.lit(0.0))).join(ordered, ["run_id", "episode_id"]) \
         .withColumn("round", F.floor((F.col("update") - 1) / save_every)).write.partitionBy("round").parquet(f"{out_dir}/episodes")
    steps = spark.read.parquet(f"{out_dir}/episodes")

    def advance(key, mine, known):
        state = np.array(known.column("state")[0].as_py()) if known.num_rows else start
        rows = replay_episodes(mine, state, shapes, gamma) if mine.num_rows else []
        types = (pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.float64()))
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, types)], [f.split()[0] for f in UPDATES.split(", ")])

    state = spark.createDataFrame([], UPDATES)
    rounds = (steps.agg(F.max("round")).first()[0] or 0) + 1
    for number in range(rounds):
        path = f"{out_dir}/updates/round={number}"
        steps.where(F.col("round") == number).groupBy("run_id").cogroup(state.groupBy("run_id")).applyInArrow(advance, UPDATES).write.parquet(path)
        state = spark.read.schema(UPDATES).parquet(path).where("state is not null")

    log = spark.read.schema(UPDATES).parquet(*[f"{out_dir}/updates/round={number}" for number in range(rounds)])
    ends = np.cumsum([0, *[int(np.prod(s)) for s in shapes.values()]]).tolist()
    arrays = F.inline(F.array(*[F.struct(F.lit(n).alias("name"), F.array(*map(F.lit, shape)).alias("shape"), F.slice("state", lo + 1, hi - lo).alias("values"))
                                for (n, shape), lo, hi in zip(shapes.items(), ends, ends[1:])]))
    kept = log.where("state is not null")
    last = kept.groupBy("run_id").agg(F.max_by("state", "step").alias("state"))
    kept.where(F.col("step") % save_every == 0).select(F.format_string(f"{POLICY_MODEL}/%d/%d", "run_id", "step").alias("model"), arrays).write.parquet(f"{out_dir}/checkpoints")
    last.select(F.format_string(f"{POLICY_MODEL}/%d", "run_id").alias("model"), arrays).write.parquet(f"{out_dir}/final")
    return log.drop("state")


# ------------------------------------------ expected-result SQL (DuckDB dialect)

_POLE_STEPS_SQL = """
steps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_id, t ORDER BY logged_at) AS rn
    FROM pole_steps
    WHERE len(obs) = 4 AND obs[1] IS NOT NULL AND obs[2] IS NOT NULL AND obs[3] IS NOT NULL
      AND obs[4] IS NOT NULL AND action IN (0, 1) AND t >= 0)
  WHERE rn = 1)"""

EPISODE_METRICS_SQL = "WITH " + _POLE_STEPS_SQL + """,
e AS (SELECT run_id, episode_id, sum(reward) AS ret FROM steps GROUP BY ALL)
SELECT run_id, count(*) AS n_episodes, avg(ret) AS mean_return, stddev_pop(ret) AS std_return,
       max(ret) AS max_return
FROM e GROUP BY run_id"""


def ingest_pole_steps(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the pole log into an exactly-once steps table; invalid rows quarantined."""
    from quarry.streaming.logs import ingest_log

    out_dir = out_dir or work_path(spark, "pole_ingest")
    return ingest_log(spark, data_dir, "pole_steps", valid_step(), ["episode_id", "t"], out_dir,
                      max_files_per_trigger)

INGEST_SQL = "WITH " + _POLE_STEPS_SQL + "\nSELECT " + ", ".join(LOG_COLUMNS) + " FROM steps"

RETURNS_TO_GO_SQL = "WITH " + _POLE_STEPS_SQL + """,
r AS (SELECT episode_id, t, coalesce(reward, 0) AS reward,
             row_number() OVER (PARTITION BY episode_id ORDER BY t) AS i FROM steps),
g AS (SELECT a.episode_id, a.t, sum(power(0.9, b.i - a.i) * b.reward) AS g
      FROM r a JOIN r b ON a.episode_id = b.episode_id AND b.i >= a.i GROUP BY a.episode_id, a.t)
SELECT episode_id, t, g,
       (g - avg(g) OVER e) / (stddev_pop(g) OVER e + 1.1920928955078125e-07) AS normalised
FROM g WINDOW e AS (PARTITION BY episode_id)"""

POLICY_SCORES_SQL = "WITH " + _POLE_STEPS_SQL + """,
m AS (SELECT max(CASE WHEN name = 'fc1.weight' THEN "values" END) AS w1,
             max(CASE WHEN name = 'fc1.bias' THEN "values" END) AS b1,
             max(CASE WHEN name = 'fc2.weight' THEN "values" END) AS w2,
             max(CASE WHEN name = 'fc2.bias' THEN "values" END) AS b2
      FROM model_params WHERE model = 'pole_policy'),
h AS (SELECT episode_id, t, action, w2, b2,
             list_transform(range(0, 24), lambda j: greatest(0, b1[j + 1]
               + list_sum(list_transform(range(0, 4), lambda i: CAST(obs[i + 1] AS DOUBLE) * w1[4 * j + i + 1]))))
               AS h
      FROM steps, m),
l AS (SELECT episode_id, t, action,
             list_transform(range(0, 2), lambda k: b2[k + 1]
               + list_sum(list_transform(range(0, 24), lambda j: h[j + 1] * w2[24 * k + j + 1]))) AS z
      FROM h),
s AS (SELECT *, list_max(z) + ln(list_sum(list_transform(z, lambda v: exp(v - list_max(z))))) AS lse FROM l)
SELECT episode_id, t, list_transform(z, lambda v: exp(v - lse)) AS probs, z[action + 1] - lse AS log_prob
FROM s"""
