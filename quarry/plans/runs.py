"""Training-run bookkeeping: metric logs, run settings, histories and curves.

Metric logs may repeat a (run, step) after a restart; the latest logged
version wins.  Settings are upserted by run id.  Curves are computed with
bounded windows (halo blocks), so one very long run is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import number_within, trailing_window
from quarry.operators.scans import Wanted, scan
from quarry.session import completed_versions, work_path
from quarry.sources.keyed_table import KeyedTable
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming.logs import log_stream

METRIC_COLUMNS = ["run_id", "step", "logged_at", "loss", "reward", "lr", "step_seconds"]
SETTING_COLUMNS = [f.name for f in SCHEMAS["run_settings"].fields]
TUNED = ["lr", "lr_decay", "decay_every", "batch_size", "epochs", "steps", "reg_lambda", "discount", "exploration",
         "hidden_units", "n_components", "num_bins"]


def latest_versions(df: DataFrame, keys: list[str], order_col: str, columns: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_col`` (map-side partial aggregation)."""
    others = [c for c in columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others]).select(*columns)


def upserted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "train_metrics")
    return latest_versions(raw, ["run_id", "step"], "logged_at", METRIC_COLUMNS)


def ingest_train_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the metric log into a table keyed by (run_id, step); the latest version wins.

    A checkpointed stream reads only files that are new since the last run,
    and each micro-batch is merged once, also after a stop.  Steps of a run
    that follow each other lie together, so new ones rewrite little.
    """
    out_dir = out_dir or work_path(spark, "train_metrics")
    table = KeyedTable(spark, f"{out_dir}/table", SCHEMAS["train_metrics"], ["run_id", "step"], "logged_at",
                       bucket="struct(run_id, step div 100000)")
    query = (log_stream(spark, data_dir, "train_metrics").writeStream.foreachBatch(table.merge)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()


def merge_latest(spark: SparkSession, new_rows: DataFrame, table_path: str, keys: list[str],
                 order_col: str, columns: list[str]) -> DataFrame:
    """Upsert ``new_rows`` into the Parquet table at ``table_path`` (versioned folders)."""
    versions = completed_versions(spark, table_path)
    combined = new_rows.select(*columns)
    if versions:
        current = spark.read.parquet(f"{table_path}/{versions[-1]}").select(*columns)
        combined = current.unionByName(combined)
    merged = latest_versions(combined, keys, order_col, columns)
    target = f"{table_path}/{(versions[-1] + 1) if versions else 0}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*columns)


def settings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "run_settings")
    return latest_versions(raw, ["run_id"], "created_at", SETTING_COLUMNS)


def register_run_settings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert run settings by run_id and report logged runs that have no settings row."""
    out_dir = out_dir or work_path(spark, "run_settings")
    new_rows = read_table(spark, data_dir, "run_settings")
    table = merge_latest(spark, new_rows, f"{out_dir}/table", ["run_id"], "created_at", SETTING_COLUMNS)
    logged = (read_table(spark, data_dir, "train_metrics").select("run_id", F.lit("train_metrics").alias("source"))
              .unionByName(read_table(spark, data_dir, "car_transitions")
                           .select("run_id", F.lit("car_transitions").alias("source")))
              .unionByName(read_table(spark, data_dir, "pole_steps")
                           .select("run_id", F.lit("pole_steps").alias("source")))
              .distinct())
    missing = logged.join(table.select("run_id"), "run_id", "left_anti")
    missing.write.mode("overwrite").parquet(f"{out_dir}/missing_settings")
    return table


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: settings beside steps logged, final loss, best finite loss and divergence."""
    settings = settings_table(spark, data_dir)
    loss = F.col("loss")
    summary = upserted_metrics(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.max_by(loss, F.col("step")).alias("final_loss"),
        F.min(F.when(loss.isNotNull() & _finite(loss), F.struct(loss.alias("l"), F.col("step").alias("s"))))
        .alias("_best"),
        F.bool_or(loss.isNotNull() & ~_finite(loss)).alias("_bad"))
    joined = settings.join(summary, "run_id", "left")
    return joined.select(
        "run_id", "task", "lr", "reg_lambda", "batch_size",
        F.coalesce("n_steps", F.lit(0)).cast("long").alias("n_steps"), "final_loss",
        F.col("_best.l").alias("min_loss"), F.col("_best.s").alias("min_loss_step"),
        F.coalesce("_bad", F.lit(False)).alias("diverged"))


def best_run_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, the non-diverged run with the lowest final loss (smallest run_id on ties)."""
    history = run_history(spark, data_dir)
    candidates = history.where(~F.col("diverged") & F.col("final_loss").isNotNull())
    best = candidates.groupBy("task").agg(
        F.min(F.struct("final_loss", "run_id", "lr")).alias("_b"),
        F.count(F.lit(1)).alias("n_candidates"))
    return best.select("task", F.col("_b.run_id").alias("run_id"),
                       F.col("_b.final_loss").alias("final_loss"), F.col("_b.lr").alias("lr"),
                       "n_candidates")


def run_settings_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task and value of each setting: logged runs, diverged runs, and the final loss of the others.

    Shows which learning rate, batch size and so on served a task best.  Runs
    without a logged step and settings that are null or NaN do not count.
    """
    outcome = run_history(spark, data_dir).where("n_steps > 0").select("run_id", "final_loss", "diverged")
    runs = settings_table(spark, data_dir).join(outcome, "run_id")
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("setting"), F.col(c).cast("double").alias("value")) for c in TUNED]))
    values = runs.select("task", "diverged", F.when(~F.col("diverged"), F.col("final_loss")).alias("loss"), each.alias("s"))
    return values.select("task", "s.*", "diverged", "loss").where("value is not null and not isnan(value)") \
        .groupBy("task", "setting", "value").agg(
            F.count(F.lit(1)).alias("n_runs"), F.count_if("diverged").alias("n_diverged"),
            F.avg("loss").alias("mean_final_loss"), F.min("loss").alias("min_final_loss"))


def rolling_metrics(spark: SparkSession, data_dir: str, window: int = 100) -> DataFrame:
    """Per run and step: means over the last ``window`` steps and the latest learning rate."""
    steps = upserted_metrics(spark, data_dir)
    means = {f"avg_{c}": c for c in ("loss", "reward", "step_seconds")}
    rolled = scan(steps.drop("logged_at"), "run_id", ["step"], Wanted(latest={"rate": "lr"}, means=means, window=window))
    return rolled.select("run_id", "step", *means, F.col("rate").alias("lr"))


def reward_moving_average(spark: SparkSession, data_dir: str, w: int = 30) -> DataFrame:
    """Trailing ``w``-episode mean of logged reward per run, skipping the first full window."""
    rewards = upserted_metrics(spark, data_dir).where(F.col("reward").isNotNull()) \
        .select("run_id", "step", "reward")
    numbered = number_within(rewards, ["run_id"], ["step"], "_k")
    rolled = trailing_window(numbered, ["run_id"], "_k", w,
                             lambda win: {"moving_average": F.avg("reward").over(win)})
    return rolled.where(F.col("_k") > F.lit(w)).select("run_id", "step", "moving_average")


# ------------------------------------------ expected-result SQL (DuckDB dialect)

_UPSERTED_SQL = """
m AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC) AS rn
        FROM train_metrics) WHERE rn = 1)"""

ROLLING_METRICS_SQL = "WITH " + _UPSERTED_SQL + """
SELECT run_id, step,
       avg(loss) OVER w AS avg_loss, avg(reward) OVER w AS avg_reward,
       avg(step_seconds) OVER w AS avg_step_seconds,
       last_value(lr IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY step
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lr
FROM m WINDOW w AS (PARTITION BY run_id ORDER BY step ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)"""

REWARD_MOVING_AVERAGE_SQL = "WITH " + _UPSERTED_SQL + """,
r AS (SELECT run_id, step, reward, row_number() OVER (PARTITION BY run_id ORDER BY step) AS k
      FROM m WHERE reward IS NOT NULL),
a AS (SELECT run_id, step, k, avg(reward) OVER (PARTITION BY run_id ORDER BY k
        ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_average FROM r)
SELECT run_id, step, moving_average FROM a WHERE k > 30"""

_SETTINGS_SQL = """
s AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY created_at DESC) AS rn
        FROM run_settings) WHERE rn = 1)"""

RUN_HISTORY_SQL = "WITH " + _UPSERTED_SQL + ", " + _SETTINGS_SQL + """,
h AS (SELECT run_id, count(*) AS n_steps, arg_max(loss, step) AS final_loss,
             min(loss) FILTER (WHERE isfinite(loss)) AS min_loss,
             bool_or(isnan(loss) OR isinf(loss)) AS bad
      FROM m GROUP BY run_id),
b AS (SELECT m.run_id, min(m.step) AS min_loss_step FROM m JOIN h ON m.run_id = h.run_id
      WHERE m.loss = h.min_loss GROUP BY m.run_id)
SELECT s.run_id, s.task, s.lr, s.reg_lambda, s.batch_size, coalesce(h.n_steps, 0) AS n_steps,
       h.final_loss, h.min_loss, b.min_loss_step, coalesce(h.bad, false) AS diverged
FROM s LEFT JOIN h ON s.run_id = h.run_id LEFT JOIN b ON s.run_id = b.run_id"""

SETTINGS_SQL = "WITH " + _SETTINGS_SQL + "\nSELECT * FROM s"

BEST_RUN_SQL = "WITH " + _UPSERTED_SQL + ", " + _SETTINGS_SQL + """,
h AS (SELECT run_id, arg_max(loss, step) AS final_loss,
             coalesce(bool_or(isnan(loss) OR isinf(loss)), false) AS diverged
      FROM m GROUP BY run_id),
c AS (SELECT s.task, s.run_id, h.final_loss, s.lr FROM s JOIN h ON s.run_id = h.run_id
      WHERE NOT h.diverged AND h.final_loss IS NOT NULL)
SELECT task, arg_min(run_id, (final_loss, run_id)) AS run_id, min(final_loss) AS final_loss,
       arg_min(lr, (final_loss, run_id)) AS lr, count(*) AS n_candidates
FROM c GROUP BY task"""

SETTINGS_EFFECTS_SQL = "WITH h AS (" + RUN_HISTORY_SQL + "), " + _SETTINGS_SQL + """,
r AS (SELECT s.task, h.diverged, h.final_loss, """ + ", ".join(f"CAST(s.{c} AS DOUBLE) AS {c}" for c in TUNED) + """
      FROM s JOIN h ON s.run_id = h.run_id WHERE h.n_steps > 0),
u AS (UNPIVOT r ON """ + ", ".join(TUNED) + """ INTO NAME setting VALUE value)
SELECT task, setting, value, count(*) AS n_runs, count(*) FILTER (WHERE diverged) AS n_diverged,
       avg(final_loss) FILTER (WHERE NOT diverged) AS mean_final_loss,
       min(final_loss) FILTER (WHERE NOT diverged) AS min_final_loss
FROM u WHERE NOT isnan(value) GROUP BY ALL"""
