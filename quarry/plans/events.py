"""Decision analytics over product event histories.

Each user's events, ordered by time, become logged transitions: the state is
the event type, the action comes from the event's ``k`` property, the reward
is the next event's value and reaching a purchase ends an episode.  The same
model, planning and Q-learning operators as for the car log then apply, with
one learner per user or all users pooled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import decisions
from quarry.operators.ordering import number_within, trailing_window
from quarry.operators.scans import Wanted, scan
from quarry.sources.tables import read_table

GAMMA = 0.999
GOAL_EVENT = "purchase"


def action_from_props(props) -> F.Column:
    """k mod 3 (0..2) when the JSON text has an integer field k, else NULL."""
    k = F.get_json_object(props, "$.k")
    value = F.when(k.rlike(r"^-?[0-9]+$"), k.try_cast("long"))
    return F.pmod(value, F.lit(3)).cast("int")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events")
    return events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, ordered by (ts, event_id): state, action, reward, next state, terminal, episode."""
    events = clean_events(spark, data_dir).withColumn("action", action_from_props(F.col("props")))
    events = events.where(F.col("event_type").isNotNull() & F.col("action").isNotNull())
    goal = (F.col("event_type") == GOAL_EVENT).cast("long")
    steps = scan(events.select("event_id", "user_id", "ts", F.col("event_type").alias("state"), "value", "action", goal.alias("goal")),
                 "user_id", ["ts", "event_id"], Wanted(later_sums={"episode": "goal"}, following={"next_state": "state", "reward": "value"}))
    return steps.where("next_state is not null").select(
        "event_id", "user_id", "episode", (F.col("k") - 1).alias("t"), "state", "action", "reward", "next_state",
        (F.col("next_state") == GOAL_EVENT).alias("terminal"))


def event_transition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled transition probabilities and mean rewards between event types."""
    steps = event_transitions(spark, data_dir)
    return decisions.transition_model(steps, [])


def event_value_iteration(spark: SparkSession, data_dir: str, gamma: float = GAMMA,
                          eps: float = 0.001) -> DataFrame:
    """Value and best action (largest on ties) of each event type under the pooled model."""
    model = event_transition_model(spark, data_dir).withColumn("_all", F.lit(0))
    solved = decisions.value_iteration(model, ["_all"], T.StringType(), gamma, eps)
    return solved.select("state", "value", "action", "sweeps")


def event_episode_returns(spark: SparkSession, data_dir: str, gamma: float = GAMMA) -> DataFrame:
    """Per (user, episode): length, ended in a purchase, discounted and total return."""
    steps = event_transitions(spark, data_dir)
    starts = steps.groupBy("user_id", "episode").agg(F.min("t").alias("_t0"))
    rel = steps.join(starts, ["user_id", "episode"]).withColumn("_i", F.col("t") - F.col("_t0"))
    agg = rel.groupBy("user_id", "episode").agg(
        F.count(F.lit(1)).alias("length"), F.bool_or("terminal").alias("ended"),
        F.sum(F.pow(F.lit(gamma), F.col("_i")) * F.coalesce("reward", F.lit(0.0))).alias("discounted_return"),
        F.sum("reward").alias("total_return"))
    return agg


def event_q_learning(spark: SparkSession, data_dir: str, gamma: float = GAMMA) -> DataFrame:
    """One Q-learner per user, replaying its transitions in t order."""
    steps = event_transitions(spark, data_dir)
    q = decisions.q_learning(steps, ["user_id"], ["t"], T.StringType(), gamma=gamma)
    return q.select("user_id", "state", "action", "q", "updates")


def event_rolling_value(spark: SparkSession, data_dir: str, w: int = 5) -> DataFrame:
    """Trailing mean of value over the last ``w`` events, and the same from event w + 1 on."""
    events = clean_events(spark, data_dir).select("event_id", "user_id", "ts", "value")
    numbered = number_within(events, ["user_id"], ["ts", "event_id"], "k")
    rolled = trailing_window(numbered, ["user_id"], "k", w,
                             lambda win: {"rolling_mean": F.avg("value").over(win)})
    full = F.when(F.col("k") > F.lit(w), F.col("rolling_mean"))
    return rolled.select("event_id", "user_id", "k", "rolling_mean", full.alias("full_window_mean"))


# ------------------------------------------ expected-result SQL (DuckDB dialect)

_TRANSITIONS_SQL = """
ev AS (
  SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
ok AS (
  SELECT *, CAST(json_extract_string(props, '$.k') AS BIGINT) AS k
  FROM ev
  WHERE event_type IS NOT NULL
    AND regexp_full_match(coalesce(json_extract_string(props, '$.k'), ''), '-?[0-9]+')),
o AS (
  SELECT event_id, user_id, event_type AS state, CAST(((k % 3) + 3) % 3 AS INTEGER) AS action,
         lead(event_type) OVER w AS next_state, lead(value) OVER w AS reward,
         row_number() OVER w - 1 AS t
  FROM ok WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
tr AS (
  SELECT event_id, user_id,
         coalesce(sum(CAST(next_state = 'purchase' AS BIGINT)) OVER (
           PARTITION BY user_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS episode,
         t, state, action, reward, next_state, next_state = 'purchase' AS terminal
  FROM o WHERE next_state IS NOT NULL)"""

TRANSITIONS_SQL = "WITH " + _TRANSITIONS_SQL + "\nSELECT * FROM tr"

TRANSITION_MODEL_SQL = "WITH " + _TRANSITIONS_SQL + """,
c AS (SELECT state, action, next_state, count(*) AS n, avg(reward) AS reward FROM tr GROUP BY ALL)
SELECT state, action, next_state, n, n / sum(n) OVER (PARTITION BY state, action) AS prob, reward
FROM c"""

EPISODE_RETURNS_SQL = "WITH " + _TRANSITIONS_SQL + """,
r AS (SELECT *, t - min(t) OVER (PARTITION BY user_id, episode) AS i FROM tr)
SELECT user_id, episode, count(*) AS length, bool_or(terminal) AS ended,
       sum(power(0.999, i) * coalesce(reward, 0)) AS discounted_return, sum(reward) AS total_return
FROM r GROUP BY user_id, episode"""

ROLLING_VALUE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
k AS (SELECT event_id, user_id, value,
             row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS k FROM ev),
r AS (SELECT event_id, user_id, k,
             avg(value) OVER (PARTITION BY user_id ORDER BY k ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
               AS rolling_mean FROM k)
SELECT event_id, user_id, k, rolling_mean, CASE WHEN k > 5 THEN rolling_mean END AS full_window_mean
FROM r"""
