"""Jobs on the hill-climbing car's transition log.

Each ``run_id`` is an independent learner.  Steps are de-duplicated on
(episode_id, t), states are grid cells of position and velocity, and the
shaped reward replaces the logged one.  Learners are solved in parallel;
models and Q tables are bounded by the 21×21 grid and three actions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.random import uniform
from quarry.operators import decisions
from quarry.operators.ordering import number_within, trailing_window
from quarry.operators.prepare import bin_edges, discretize
from quarry.session import checkpoint_root, work_path
from quarry.sources.tables import read_table

POSITION_RANGE = (-1.2, 0.6)
VELOCITY_RANGE = (-0.07, 0.07)
N_EDGES = 20
HIGH = (0.6, 0.07)
GAMMA = 0.999
STEP_CAP = 1000
WORST_RETURN = -1870.0  # of an episode at the step cap, the pessimistic start of Q values
STATE_TYPE = T.ArrayType(T.IntegerType())

POSITION_EDGES = bin_edges(*POSITION_RANGE, N_EDGES)
VELOCITY_EDGES = bin_edges(*VELOCITY_RANGE, N_EDGES)


def valid_step() -> Column:
    """obs and next_obs hold two non-null values, the action is 0..2 and t ≥ 0."""
    def two_values(c: str) -> Column:
        arr = F.col(c)
        return (F.size(arr) == 2) & arr[0].isNotNull() & arr[1].isNotNull()
    return F.coalesce(two_values("obs") & two_values("next_obs") & F.col("action").isin(0, 1, 2)
                      & (F.col("t") >= 0), F.lit(False))


LOG_COLUMNS = ["run_id", "episode_id", "t", "seq", "obs", "action", "reward", "next_obs",
               "terminal", "logged_at"]


def distinct_steps(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid steps, one row per (episode_id, t), with the given columns.

    Rows sharing (episode_id, t) are exact copies, so a hash ``distinct``
    over the needed columns (the key included) removes them: map-side
    de-duplication, no sort, and only those columns are read.
    """
    raw = read_table(spark, data_dir, "car_transitions")
    cols = columns or LOG_COLUMNS
    return raw.where(valid_step()).select(*cols).distinct()


def cell(obs: Column) -> Column:
    return F.array(discretize(obs[0], POSITION_EDGES), discretize(obs[1], VELOCITY_EDGES))


def shaped_reward(next_obs: Column) -> Column:
    """−(0.6 − x) − (0.07 − |v|) on the position x and velocity v after the step."""
    x, v = next_obs[0].cast("double"), next_obs[1].cast("double")
    return -(F.lit(HIGH[0]) - x) - (F.lit(HIGH[1]) - F.abs(v))


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct steps with state, next_state and the shaped reward as ``reward``."""
    steps = distinct_steps(spark, data_dir, ["run_id", "episode_id", "t", "seq", "action",
                                             "terminal", "obs", "next_obs"])
    return steps.select("run_id", "episode_id", "t", "seq", "action", "terminal",
                        cell(F.col("obs")).alias("state"),
                        cell(F.col("next_obs")).alias("next_state"),
                        shaped_reward(F.col("next_obs")).alias("reward"))


def car_shape_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = distinct_steps(spark, data_dir, ["episode_id", "t", "next_obs"])
    return steps.select("episode_id", "t", shaped_reward(F.col("next_obs")).alias("shaped_reward"))


def car_discretize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = distinct_steps(spark, data_dir, ["episode_id", "t", "obs", "next_obs"])
    return steps.select("episode_id", "t", cell(F.col("obs")).alias("state"),
                        cell(F.col("next_obs")).alias("next_state"))


def car_transition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner: transition probabilities and mean shaped rewards between cells."""
    return decisions.transition_model(transitions(spark, data_dir), ["run_id"])


def car_value_iteration(spark: SparkSession, data_dir: str, gamma: float = GAMMA,
                        eps: float = 0.001, out_dir: str | None = None) -> DataFrame:
    """Per learner: value iteration on its estimated model; value and policy tables are saved."""
    model = decisions.transition_model(transitions(spark, data_dir), ["run_id"])
    solved = decisions.value_iteration(model, ["run_id"], STATE_TYPE, gamma, eps)
    out_dir = out_dir or work_path(spark, "car_value_iteration")
    solved.write.mode("overwrite").parquet(f"{out_dir}/values")
    saved = spark.read.parquet(f"{out_dir}/values")
    saved.select("run_id", "state", "action").write.mode("overwrite").parquet(f"{out_dir}/policy")
    return saved.select("run_id", "state", "value", "action", "sweeps")


def car_model_based_policy(spark: SparkSession, data_dir: str, every: int = 100_000,
                           gamma: float = GAMMA, eps: float = 0.001) -> DataFrame:
    """Per learner, the policy re-planned from cumulative counts after every ``every`` steps.

    Steps are numbered per learner in seq order (skew-proof numbering).  Edge
    counts and reward sums are taken per block of ``every`` steps, spread over
    the snapshots at and after the block, and accumulated by a window over the
    snapshot number; each (learner, snapshot) model is then solved in its own
    task.  Steps after the last full block reach no snapshot.
    """
    steps = transitions(spark, data_dir)
    numbered = number_within(steps, ["run_id"], ["seq", "episode_id", "t"], "n")
    sizes = numbered.groupBy("run_id").agg(F.max("n").alias("_steps"))
    blocks = numbered.withColumn("block", F.ceil(F.col("n") / F.lit(every)).cast("int"))
    per_block = (blocks.groupBy("run_id", "block", "state", "action", "next_state")
                 .agg(F.count(F.lit(1)).alias("c"), F.sum("reward").alias("r")))
    edge_first = (per_block.groupBy("run_id", "state", "action", "next_state")
                  .agg(F.min("block").alias("first_block")))
    grid = (edge_first.join(sizes, "run_id")
            .withColumn("last", F.floor(F.col("_steps") / F.lit(every)).cast("int"))
            .where(F.col("first_block") <= F.col("last"))
            .withColumn("snapshot", F.explode(F.sequence("first_block", "last")))
            .drop("first_block", "last", "_steps"))
    dense = grid.join(per_block.withColumnRenamed("block", "snapshot"),
                      ["run_id", "snapshot", "state", "action", "next_state"], "left")
    upto = (Window.partitionBy("run_id", "state", "action", "next_state").orderBy("snapshot")
            .rowsBetween(Window.unboundedPreceding, 0))
    cum = dense.select("run_id", "snapshot", "state", "action", "next_state",
                       F.sum(F.coalesce("c", F.lit(0))).over(upto).alias("n"),
                       F.sum(F.coalesce("r", F.lit(0.0))).over(upto).alias("r_sum"))
    pair = Window.partitionBy("run_id", "snapshot", "state", "action")
    model = cum.select("run_id", "snapshot", "state", "action", "next_state",
                       (F.col("n") / F.sum("n").over(pair)).alias("prob"),
                       (F.col("r_sum") / F.col("n")).alias("reward"))
    solved = decisions.value_iteration(model, ["run_id", "snapshot"], STATE_TYPE, gamma, eps)
    return solved.select("run_id", F.col("snapshot").cast("int").alias("snapshot"), "state",
                         "action", "value")


def car_q_learning(spark: SparkSession, data_dir: str, gamma: float = GAMMA,
                   out_dir: str | None = None) -> DataFrame:
    """Per learner, the Q table after replaying its steps in seq order; saved with default 0."""
    q = decisions.q_learning(transitions(spark, data_dir), ["run_id"], ["seq", "episode_id", "t"],
                             STATE_TYPE, gamma=gamma)
    out_dir = out_dir or work_path(spark, "car_q_learning")
    q.withColumn("default_q", F.lit(0.0)).write.mode("overwrite").parquet(f"{out_dir}/q")
    return spark.read.parquet(f"{out_dir}/q").select("run_id", "state", "action", "q", "updates")


def car_q_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy action (first on ties) and value of every visited cell under the learned Q."""
    steps = transitions(spark, data_dir)
    q = decisions.q_learning(steps, ["run_id"], ["seq", "episode_id", "t"], STATE_TYPE)
    visited = steps.select("run_id", "state").distinct()
    per_state = decisions.q_by_action(q, ["run_id"])
    joined = visited.join(per_state, ["run_id", "state"], "left").fillna(0.0)
    action, value = decisions.greedy_first()
    return joined.select("run_id", "state", action.alias("action"), value.alias("value"))


def car_agent_trial(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per learner, how its planned and its learned policies do when tried on its own logged steps.

    Three agents: value iteration on the learner's model, the greedy policy of
    its Q table, and the same with Q values that start at the worst possible
    return, which keeps it from actions it never took.  Win rate, stuck rate
    and return within 200 turns are exact expectations.  The policies are
    saved, and the trials use the saved tables.
    """
    checkpoint_root(spark)
    steps = transitions(spark, data_dir).checkpoint()  # read by every agent and by the trials
    out_dir = out_dir or work_path(spark, "car_agent_trial")
    model = decisions.transition_model(steps, ["run_id"])
    policies = {"value_iteration": decisions.value_iteration(model, ["run_id"], STATE_TYPE, GAMMA, 0.001)}
    visited = steps.select("run_id", "state").distinct()
    order = ["seq", "episode_id", "t"]
    chunks = decisions.steps_by_chunk(steps, ["run_id"], order)  # sorted once for both agents
    for agent, initial_q in (("tabular", 0.0), ("tabular_pessimistic", WORST_RETURN)):
        q = decisions.q_learning(steps, ["run_id"], order, STATE_TYPE, GAMMA, initial_q=initial_q, chunks=chunks)
        known = visited.join(decisions.q_by_action(q, ["run_id"], initial_q=initial_q), ["run_id", "state"])
        policies[agent] = known.withColumn("action", decisions.greedy_first()[0])
    for agent, policy in policies.items():
        policy.select("run_id", F.lit(agent).alias("agent"), "state", "action") \
              .write.mode("append").parquet(f"{out_dir}/policies")
    return decisions.try_policies(steps, spark.read.parquet(f"{out_dir}/policies"), "run_id", "agent")


def car_policy_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Try on every learner's steps a policy planned from those of other learners only.

    Learners are dealt into folds by their id.  Each fold is judged by a plan
    on the pooled steps of all others.  Counts are taken once per fold and
    then shared, so the log is read once, not once for each plan.
    """
    steps = transitions(spark, data_dir).withColumn("fold", F.pmod("run_id", F.lit(folds)).cast("int")).checkpoint()
    edge = ["state", "action", "next_state"]
    counts = steps.groupBy("fold", *edge).agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("total"))
    others = F.explode(F.array_except(F.array(*map(F.lit, range(folds))), F.array("fold"))).alias("judged")
    pooled = counts.select(others, *edge, "n", "total").groupBy("judged", *edge).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("judged", "state", "action"))
    model = pooled.select(F.col("judged").alias("fold"), *edge, share.alias("prob"), (F.col("total") / F.col("n")).alias("reward"))
    out_dir = out_dir or work_path(spark, "car_policy_cross_validation")
    decisions.value_iteration(model, ["fold"], STATE_TYPE, GAMMA, 0.001).select("fold", "state", "action").write.parquet(f"{out_dir}/policies")

    policy = spark.read.parquet(f"{out_dir}/policies")
    asked = steps.select("run_id", "fold", "state").distinct().join(policy, ["fold", "state"], "left")
    sizes = {r["fold"]: r["count"] for r in steps.groupBy("fold").count().collect()}
    n_train = F.element_at(F.array(*[F.lit(sum(sizes.values()) - sizes.get(f, 0)).cast("long") for f in range(folds)]), F.col("fold") + 1)
    return decisions.try_policies(steps, asked, "run_id", "fold").select(
        "run_id", "fold", n_train.alias("n_train"), "win_rate", "stuck_rate", "mean_return")


def car_discount_search(spark: SparkSession, data_dir: str, max_sweeps: int = 10_000) -> DataFrame:
    """Per learner and discount: whether planning converges, and how the policy does when tried.

    A plan that still changes after ``max_sweeps`` sweeps is flagged and tried
    all the same, under the values it has by then.
    """
    steps = transitions(spark, data_dir)
    discounts = F.explode(F.array(*[F.lit(g) for g in (0.9, 0.99, 0.999, 1.0)]))
    model = decisions.transition_model(steps, ["run_id"]).withColumn("discount", discounts)
    plans = decisions.value_iteration_in_tasks(model, ["run_id", "discount"], STATE_TYPE, "discount", 0.001,
                                               max_sweeps, must_converge=False).checkpoint()
    sweeps = plans.groupBy("run_id", "discount").agg(F.max("sweeps").alias("sweeps"))
    return sweeps.join(decisions.try_policies(steps, plans, "run_id", "discount"), ["run_id", "discount"]).select(
        "run_id", "discount", "sweeps", (F.col("sweeps") < max_sweeps).alias("converged"),
        "win_rate", "stuck_rate", "mean_return")


def car_policy_goal_rate(spark: SparkSession, data_dir: str, every: int = 100_000) -> DataFrame:
    """Per learner and re-plan: the goal rate of the episodes that began under it.

    Policies are re-planned after every ``every`` steps of a learner; snapshot
    0 is the time before the first re-plan.  Snapshots without an episode
    have no goal rate.
    """
    steps = distinct_steps(spark, data_dir, ["run_id", "episode_id", "t", "seq", "terminal"])
    numbered = number_within(steps, ["run_id"], ["seq", "episode_id", "t"], "n")
    episodes = numbered.groupBy("run_id", "episode_id").agg(
        F.min("n").alias("first"), F.max("n").alias("last"), F.max("terminal").alias("won")).checkpoint()
    snapshots = episodes.groupBy("run_id").agg(F.max("last").alias("n")).select(
        "run_id", F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / every).cast("int"))).alias("snapshot"))
    begun = episodes.groupBy("run_id", F.floor((F.col("first") - 1) / every).cast("int").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("n_episodes"), F.avg(F.col("won").cast("double")).alias("goal_rate"))
    return snapshots.join(begun, ["run_id", "snapshot"], "left").select(
        "run_id", "snapshot", F.coalesce("n_episodes", F.lit(0)).alias("n_episodes"), "goal_rate")


def car_td_errors(spark: SparkSession, data_dir: str, gamma: float = GAMMA) -> DataFrame:
    steps = transitions(spark, data_dir)
    q = decisions.q_learning(steps, ["run_id"], ["seq", "episode_id", "t"], STATE_TYPE, gamma=gamma)
    out = decisions.td_errors(steps, q, ["run_id"], gamma)
    return out.select("episode_id", "t", "target", "q", "td_error")


def car_q_learning_sync(spark: SparkSession, data_dir: str, sweeps: int = 50) -> DataFrame:
    """Pooled order-free Q-learning: 50 synchronous sweeps of mean TD error."""
    return decisions.sync_q_sweeps(transitions(spark, data_dir), sweeps=sweeps, gamma=GAMMA,
                                   state_type=STATE_TYPE)


def car_episode_returns(spark: SparkSession, data_dir: str, gamma: float = GAMMA) -> DataFrame:
    steps = transitions(spark, data_dir)
    agg = steps.groupBy("episode_id").agg(
        F.first("run_id").alias("run_id"), F.count(F.lit(1)).alias("length"),
        F.bool_or("terminal").alias("reached_goal"),
        F.sum(F.pow(F.lit(gamma), F.col("t")) * F.col("reward")).alias("discounted_return"),
        F.sum("reward").alias("total_return"))
    return agg.select("episode_id", "run_id", "length", "reached_goal", "discounted_return",
                      "total_return")


def car_episode_metrics(spark: SparkSession, data_dir: str, max_steps: int = STEP_CAP) -> DataFrame:
    """Per learner: mean and population deviation of episode return, goal share."""
    steps = transitions(spark, data_dir).where(F.col("t") < F.lit(max_steps))
    episodes = steps.groupBy("run_id", "episode_id").agg(
        F.sum("reward").alias("ret"), F.bool_or("terminal").alias("success"))
    return episodes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.avg("ret").alias("mean_return"),
        F.stddev_pop("ret").alias("std_return"),
        F.avg(F.col("success").cast("double")).alias("success_rate"))


def car_return_moving_average(spark: SparkSession, data_dir: str, w: int = 30) -> DataFrame:
    """Per learner, the trailing ``w``-episode mean of total return, from episode w + 1 on."""
    steps = transitions(spark, data_dir)
    episodes = steps.groupBy("run_id", "episode_id").agg(
        F.min("seq").alias("first_seq"), F.sum("reward").alias("ret"))
    numbered = number_within(episodes, ["run_id"], ["first_seq", "episode_id"], "episode_index")
    rolled = trailing_window(numbered, ["run_id"], "episode_index", w,
                             lambda win: {"moving_average": F.avg("ret").over(win)})
    return rolled.where(F.col("episode_index") > F.lit(w)) \
                 .select("run_id", "episode_index", "moving_average")


def car_episode_check(spark: SparkSession, data_dir: str, cap: int = STEP_CAP) -> DataFrame:
    """Per episode: contiguity, broken observation links, early terminals and the cap."""
    steps = distinct_steps(spark, data_dir, ["run_id", "episode_id", "t", "obs", "next_obs", "terminal"])
    following = steps.select("episode_id", (F.col("t") - 1).alias("t"), F.col("obs").alias("_next_obs"))
    linked = steps.join(following, ["episode_id", "t"], "left")
    per_episode = linked.groupBy("episode_id").agg(
        F.first("run_id").alias("run_id"), F.count(F.lit(1)).alias("n_steps"),
        F.max("t").alias("max_t"),
        F.sum(F.when(F.col("_next_obs").isNotNull() & (F.col("next_obs") != F.col("_next_obs")), 1)
              .otherwise(0)).cast("long").alias("broken_links"),
        F.max(F.when(F.col("terminal"), F.col("t"))).alias("_last_terminal_t"),
        F.sum(F.col("terminal").cast("long")).alias("_terminals"),
        F.collect_set(F.when(F.col("terminal"), F.col("t"))).alias("_terminal_ts"))
    early = F.size(F.filter("_terminal_ts", lambda tt: tt < F.col("max_t"))).cast("long")
    out = per_episode.select(
        "episode_id", "run_id", "n_steps", "max_t",
        (F.col("max_t") + 1 - F.col("n_steps")).alias("missing_steps"), "broken_links",
        early.alias("early_terminal"),
        ((F.col("_terminals") == 0) & (F.col("n_steps") == F.lit(cap))).alias("capped"))
    return out.withColumn("valid", (F.col("missing_steps") == 0) & (F.col("broken_links") == 0)
                          & (F.col("early_terminal") == 0))


def car_epsilon_greedy(spark: SparkSession, data_dir: str, seed: int = 7, explore_until: int = 20_000) -> DataFrame:
    """Per step: exploration probability on the learner's schedule and the epsilon-greedy action.

    A learner always explores before its step ``explore_until``.
    """
    steps = transitions(spark, data_dir)
    numbered = number_within(steps, ["run_id"], ["seq", "episode_id", "t"], "n")
    model = decisions.transition_model(steps, ["run_id"])
    policy = decisions.value_iteration(model, ["run_id"], STATE_TYPE, GAMMA, 0.001) \
        .select("run_id", "state", F.col("action").alias("_policy"))
    joined = numbered.join(policy, ["run_id", "state"], "left")
    eps = decisions.epsilon_schedule(F.col("n"), explore_until)
    explore = uniform(seed, F.lit(0), F.col("episode_id"), F.col("t")) < eps
    random_action = F.floor(uniform(seed, F.lit(1), F.col("episode_id"), F.col("t")) * 3).cast("int")
    action = F.when(explore | F.col("_policy").isNull(), random_action).otherwise(F.col("_policy"))
    return joined.select("episode_id", "t", "n", eps.alias("epsilon"), explore.alias("explored"),
                         action.alias("action"))


def car_policy_tables_roundtrip(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Write value, policy and Q tables with typed keys and the Q default; reload in a new session."""
    out_dir = out_dir or work_path(spark, "car_policy_tables")
    steps = transitions(spark, data_dir)
    model = decisions.transition_model(steps, ["run_id"])
    values = decisions.value_iteration(model, ["run_id"], STATE_TYPE, GAMMA, 0.001)
    values.select("run_id", "state", "value", "sweeps").write.mode("overwrite").parquet(f"{out_dir}/values")
    values.select("run_id", "state", "action").write.mode("overwrite").parquet(f"{out_dir}/policy")
    q = decisions.q_learning(steps, ["run_id"], ["seq", "episode_id", "t"], STATE_TYPE)
    q.select("run_id", "state", "action", "q", F.lit(0.0).alias("default_q")) \
     .write.mode("overwrite").parquet(f"{out_dir}/q")
    fresh = spark.newSession()
    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("state", STATE_TYPE),
                           T.StructField("action", T.IntegerType()), T.StructField("q", T.DoubleType()),
                           T.StructField("default_q", T.DoubleType())])
    return fresh.read.schema(schema).parquet(f"{out_dir}/q")


# ------------------------------------------ expected-result SQL (DuckDB dialect)

def _edges_sql(edges: list[float]) -> str:
    return "[" + ", ".join(repr(e) for e in edges) + "]"


def _cell_sql(col: str) -> str:
    return (f"list_value(CAST(len(list_filter({_edges_sql(POSITION_EDGES)}, lambda e: e <= CAST({col}[1] AS DOUBLE))) AS INTEGER), "
            f"CAST(len(list_filter({_edges_sql(VELOCITY_EDGES)}, lambda e: e <= CAST({col}[2] AS DOUBLE))) AS INTEGER))")


_STEPS_SQL = """
steps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_id, t ORDER BY seq) AS rn
    FROM car_transitions
    WHERE len(obs) = 2 AND obs[1] IS NOT NULL AND obs[2] IS NOT NULL
      AND len(next_obs) = 2 AND next_obs[1] IS NOT NULL AND next_obs[2] IS NOT NULL
      AND action IN (0, 1, 2) AND t >= 0)
  WHERE rn = 1),
tr AS (
  SELECT run_id, episode_id, t, seq, action, terminal,
         """ + _cell_sql("obs") + """ AS state,
         """ + _cell_sql("next_obs") + """ AS next_state,
         -(0.6 - CAST(next_obs[1] AS DOUBLE)) - (0.07 - abs(CAST(next_obs[2] AS DOUBLE))) AS reward
  FROM steps)"""

SHAPE_REWARD_SQL = "WITH " + _STEPS_SQL + "\nSELECT episode_id, t, reward AS shaped_reward FROM tr"

DISCRETIZE_STATES_SQL = "WITH " + _STEPS_SQL + "\nSELECT episode_id, t, state, next_state FROM tr"

TRANSITION_MODEL_SQL = "WITH " + _STEPS_SQL + """,
c AS (SELECT run_id, state, action, next_state, count(*) AS n, avg(reward) AS reward
      FROM tr GROUP BY ALL)
SELECT run_id, state, action, next_state, n,
       n / sum(n) OVER (PARTITION BY run_id, state, action) AS prob, reward
FROM c"""

EPISODE_RETURNS_SQL = "WITH " + _STEPS_SQL + """
SELECT episode_id, any_value(run_id) AS run_id, count(*) AS length, bool_or(terminal) AS reached_goal,
       sum(power(0.999, t) * reward) AS discounted_return, sum(reward) AS total_return
FROM tr GROUP BY episode_id"""

EPISODE_METRICS_SQL = "WITH " + _STEPS_SQL + """,
e AS (SELECT run_id, episode_id, sum(reward) AS ret, bool_or(terminal) AS success
      FROM tr WHERE t < 1000 GROUP BY ALL)
SELECT run_id, count(*) AS n_episodes, avg(ret) AS mean_return, stddev_pop(ret) AS std_return,
       avg(CAST(success AS DOUBLE)) AS success_rate
FROM e GROUP BY run_id"""

EPISODE_CHECK_SQL = "WITH " + _STEPS_SQL + """,
l AS (SELECT s.*, n.obs AS following_obs
      FROM steps s LEFT JOIN steps n ON n.episode_id = s.episode_id AND n.t = s.t + 1),
e AS (SELECT episode_id, any_value(run_id) AS run_id, count(*) AS n_steps, max(t) AS max_t,
             sum(CASE WHEN following_obs IS NOT NULL AND next_obs <> following_obs THEN 1 ELSE 0 END) AS broken_links,
             count(*) FILTER (WHERE terminal) AS terminals,
             list(t) FILTER (WHERE terminal) AS terminal_ts
      FROM l GROUP BY episode_id)
SELECT episode_id, run_id, n_steps, max_t, max_t + 1 - n_steps AS missing_steps,
       CAST(broken_links AS BIGINT) AS broken_links,
       CAST(coalesce(len(list_filter(terminal_ts, lambda x: x < max_t)), 0) AS BIGINT) AS early_terminal,
       terminals = 0 AND n_steps = 1000 AS capped,
       max_t + 1 - n_steps = 0 AND broken_links = 0
         AND coalesce(len(list_filter(terminal_ts, lambda x: x < max_t)), 0) = 0 AS valid
FROM e"""


# ------------------------------------------------------------------ streaming

def _stream_transitions(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    from quarry.streaming.logs import log_stream

    stream = log_stream(spark, data_dir, "car_transitions", max_files_per_trigger)
    steps = stream.where(valid_step()).dropDuplicates(["episode_id", "t"])
    return steps.select("run_id", "episode_id", "t", "seq", "logged_at", "action", "terminal",
                        cell(F.col("obs")).alias("state"), cell(F.col("next_obs")).alias("next_state"),
                        shaped_reward(F.col("next_obs")).alias("reward"))


def ingest_car_transitions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the car log into an exactly-once transitions table; invalid rows quarantined."""
    from quarry.streaming.logs import ingest_log

    out_dir = out_dir or work_path(spark, "car_ingest")
    return ingest_log(spark, data_dir, "car_transitions", valid_step(), ["episode_id", "t"], out_dir,
                      max_files_per_trigger)


def car_stream_transition_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = 1000, replan_every: int = 5
                                ) -> DataFrame:
    """Per-learner transition model kept current from the live log, re-planned periodically."""
    from quarry.streaming.logs import stream_transition_model

    out_dir = out_dir or work_path(spark, "car_stream_model")

    def replan(model: DataFrame, batch_id: int) -> None:
        policy = decisions.value_iteration(model, ["run_id"], STATE_TYPE, GAMMA, 0.001)
        policy.write.mode("overwrite").parquet(f"{out_dir}/policy/{batch_id}")

    steps = _stream_transitions(spark, data_dir, max_files_per_trigger)
    return stream_transition_model(spark, steps, out_dir, replan, replan_every)


def car_stream_q_learning(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Online Q-learning per learner in arrival order, carried across micro-batches."""
    from quarry.streaming.logs import stream_q_learning

    out_dir = out_dir or work_path(spark, "car_stream_q")
    steps = _stream_transitions(spark, data_dir, max_files_per_trigger)
    return stream_q_learning(spark, steps, STATE_TYPE, out_dir, gamma=GAMMA)

INGEST_SQL = "WITH " + _STEPS_SQL + "\nSELECT " + ", ".join(LOG_COLUMNS) + " FROM steps"

RETURN_MOVING_AVERAGE_SQL = "WITH " + _STEPS_SQL + """,
e AS (SELECT run_id, episode_id, min(seq) AS first_seq, sum(reward) AS ret FROM tr GROUP BY ALL),
k AS (SELECT run_id, ret, row_number() OVER (PARTITION BY run_id ORDER BY first_seq, episode_id) AS k FROM e),
a AS (SELECT run_id, k, avg(ret) OVER (PARTITION BY run_id ORDER BY k
        ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_average FROM k)
SELECT run_id, k AS episode_index, moving_average FROM a WHERE k > 30"""


def car_policy_agreement(spark: SparkSession, data_dir: str, gamma: float = GAMMA,
                         eps: float = 0.001) -> DataFrame:
    """Per learner: how often its logged actions match the greedy policy of its own model.

    The policy is the value-iteration policy of the learner's estimated
    model; steps from cells without outgoing edges cannot occur, so every
    step has a planned action.  Also reports the mean shaped reward of the
    agreeing and disagreeing steps.
    """
    steps = transitions(spark, data_dir)
    policy = decisions.value_iteration(decisions.transition_model(steps, ["run_id"]), ["run_id"],
                                       STATE_TYPE, gamma, eps).select(
        "run_id", "state", F.col("action").alias("planned"))
    joined = steps.join(policy, ["run_id", "state"], "left")
    agree = F.col("action") == F.col("planned")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg(agree.cast("double")).alias("agreement"),
        F.avg(F.when(agree, F.col("reward"))).alias("mean_reward_agreeing"),
        F.avg(F.when(~agree, F.col("reward"))).alias("mean_reward_disagreeing"))


POLICY_GOAL_RATE_SQL = "WITH " + _STEPS_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq, episode_id, t) AS n FROM steps),
e AS (SELECT run_id, (min(n) - 1) // 100000 AS snapshot, bool_or(terminal) AS won FROM n GROUP BY run_id, episode_id),
k AS (SELECT run_id, unnest(range(0, max(n) // 100000 + 1)) AS snapshot FROM n GROUP BY run_id)
SELECT k.run_id, CAST(k.snapshot AS INTEGER) AS snapshot, count(e.won) AS n_episodes,
       avg(CAST(e.won AS DOUBLE)) AS goal_rate
FROM k LEFT JOIN e ON k.run_id = e.run_id AND k.snapshot = e.snapshot GROUP BY ALL"""
