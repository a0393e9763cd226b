"""Checkpointed streaming jobs over the agent logs.

* ``ingest_log``: read a log as a stream with its declared schema, send
  invalid rows to a quarantine, drop re-delivered steps with streaming state
  (no watermark: a copy is recognised however late it arrives) and append
  the rest through the exactly-once file sink.
* ``stream_transition_model``: keep per-learner transition counts and reward
  sums as streaming aggregation state; every micro-batch writes a complete
  snapshot named by its batch id (re-running a batch rewrites the same
  snapshot), and every few batches the policy is re-planned.
* ``stream_q_learning``: one Q table per learner, carried in a snapshot named
  by its batch id together with restore points; steps count in the order of
  their arrival time, in whatever order files bring them.

All progress lives in the checkpoint folder, so a stopped job resumes where
it stopped without losing or re-applying a step.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.decisions import replay_by_chunk, unpack_tables
from quarry.session import completed_versions, is_dir, list_names
from quarry.sources.tables import SCHEMAS, table_path


def log_stream(spark: SparkSession, data_dir: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one log table with its declared schema (never inferred).

    The table may be a single Parquet file inside ``data_dir`` or a folder of
    files; new files appearing there are picked up by later micro-batches.
    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    processed in bounded pieces (the jobs default to 1,000 files).
    """
    import os

    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(data_dir, table)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)


def ingest_log(spark: SparkSession, data_dir: str, table: str, valid: Column, key: list[str],
               out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate, de-duplicate on ``key`` across micro-batches, append; returns the table."""
    stream = log_stream(spark, data_dir, table, max_files_per_trigger)
    tagged = stream.withColumn("_ok", valid)
    good = tagged.where(F.col("_ok")).drop("_ok").dropDuplicates(key)
    bad = tagged.where(~F.col("_ok")).drop("_ok").withColumn("reason", F.lit("invalid_step"))
    q_good = (good.writeStream.format("parquet").option("path", f"{out_dir}/{table}")
              .option("checkpointLocation", f"{out_dir}/_checkpoints/{table}")
              .trigger(availableNow=True).start())
    q_bad = (bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
             .trigger(availableNow=True).start())
    q_good.awaitTermination()
    q_bad.awaitTermination()
    return spark.read.schema(SCHEMAS[table]).parquet(f"{out_dir}/{table}")


def stream_transition_model(spark: SparkSession, steps: DataFrame, out_dir: str,
                            replan: Callable[[DataFrame, int], None] | None = None,
                            replan_every: int = 1) -> DataFrame:
    """Maintain per-run transition counts from a stream of transitions.

    ``steps`` is a streaming frame with run_id, state, action, next_state,
    reward (already validated and de-duplicated).  Returns the model of the
    latest snapshot: n, prob and mean reward per (run_id, state, action,
    next_state).
    """
    counts = steps.groupBy("run_id", "state", "action", "next_state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reward").alias("r_sum"))
    snapshots = f"{out_dir}/snapshots"

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{snapshots}/{batch_id}")
        if replan is not None and batch_id % replan_every == 0:
            replan(normalised(spark.read.parquet(f"{snapshots}/{batch_id}")), batch_id)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    versions = completed_versions(spark, snapshots)
    if not versions:
        raise RuntimeError(f"no transition-model snapshot was written under {snapshots}")
    return normalised(spark.read.parquet(f"{snapshots}/{versions[-1]}"))


def normalised(counts: DataFrame) -> DataFrame:
    pair = Window.partitionBy("run_id", "state", "action")
    return counts.select("run_id", "state", "action", "next_state", "n",
                         (F.col("n") / F.sum("n").over(pair)).alias("prob"),
                         (F.col("r_sum") / F.col("n")).alias("reward"))


ARRIVAL = ["logged_at", "seq", "episode_id", "t"]


def stream_q_learning(spark: SparkSession, steps: DataFrame, state_type: T.DataType, out_dir: str,
                      gamma: float = 0.999, alpha: float = 0.1, actions=(0, 1, 2), chunk_rows: int = 1_000_000) -> DataFrame:
    """Q-learning per run over a stream, each run's table carried across micro-batches.

    ``steps`` is a streaming frame with run_id, the columns of ``ARRIVAL``,
    state, action, reward, next_state and terminal, without repeated steps.
    Steps count in the order of their arrival, so neither the layout of the
    files nor the size of the micro-batches changes the result.

    A snapshot holds each run's latest table and earlier ones as restore
    points, taken every ``chunk_rows`` steps and at the end of a micro-batch.
    When a step turns up that others have overtaken, its run goes back to the
    last point before that step and replays only what came after it.  A
    micro-batch that is run again after a stop rewrites its own steps and
    snapshot.  Returns the latest Q tables.
    """
    last_type = ", ".join(f"{c}: {steps.schema[c].dataType.simpleString()}" for c in ARRIVAL)
    schema = f"run_id {steps.schema['run_id'].dataType.simpleString()}, keys array<string>, qs array<double>, ns array<long>, last struct<{last_type}>"
    kept, snapshots = f"{out_dir}/steps", f"{out_dir}/snapshots"
    columns = ["run_id", *ARRIVAL, "state", "action", "reward", "next_state", "terminal"]
    arrival = F.struct(*ARRIVAL)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(f"{kept}/{batch_id}")
        new = spark.read.schema(batch.select(*columns).schema).parquet(f"{kept}/{batch_id}")
        # Every micro-batch before this one has finished, or this one would not have begun.
        earlier = sorted(int(v) for v in list_names(spark, snapshots) if v.isdigit() and int(v) < batch_id)
        points = spark.read.schema(schema).parquet(f"{snapshots}/{earlier[-1]}") if earlier else spark.createDataFrame([], schema)
        first = new.groupBy("run_id").agg(F.min(arrival).alias("first"))
        valid = points.join(first, "run_id", "left").where("first is null or last < first").drop("first")
        start = _latest(valid.join(first, "run_id", "left_semi"))
        new = new.unionByName(_overtaking(new, [f"{kept}/{v}" for v in earlier], points, first, start))
        reached = [valid]
        for rows, tables in replay_by_chunk(new, ["run_id"], ARRIVAL, gamma, alpha, actions, chunk_rows, start=start):
            reached.append(tables.join(rows.groupBy("run_id").agg(F.max(arrival).alias("last")), "run_id"))
        _thinned(reduce(DataFrame.unionByName, reached)).write.mode("overwrite").parquet(f"{snapshots}/{batch_id}")

    query = (steps.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    versions = completed_versions(spark, snapshots)
    if not versions:
        raise RuntimeError(f"no Q-table snapshot was written under {snapshots}")
    return unpack_tables(_latest(spark.read.schema(schema).parquet(f"{snapshots}/{versions[-1]}")), ["run_id"], state_type)


def _latest(points: DataFrame) -> DataFrame:
    """The last restore point of each run."""
    return points.groupBy("run_id").agg(F.max_by(F.struct("keys", "qs", "ns", "last"), "last").alias("p")).select("run_id", "p.*")


def _overtaking(new: DataFrame, folders: list[str], points: DataFrame, first: DataFrame, start: DataFrame) -> DataFrame:
    """Earlier steps to replay: those after the restore point of each run that got a late step."""
    late = points.groupBy("run_id").agg(F.max("last").alias("reached")).join(first, "run_id").where("first < reached") \
                 .join(start.select("run_id", "last"), "run_id", "left").select("run_id", "last")
    found = late.agg(F.count("*").alias("runs"), F.count("last.logged_at").alias("dated"), F.min("last.logged_at").alias("since")).first()
    if not found["runs"]:
        return new.limit(0)
    old = new.sparkSession.read.schema(new.schema).parquet(*folders)
    if found["dated"] == found["runs"]:  # lets the scan skip files that are older than every point
        old = old.where(F.col("logged_at") >= F.lit(found["since"]))
    return old.join(late, "run_id").where(F.col("last").isNull() | (F.struct(*ARRIVAL) > F.col("last"))).select(*new.columns)


def _thinned(points: DataFrame) -> DataFrame:
    """Restore points that lie ever further apart towards a run's beginning.

    Of the points that lie between 2^k and 2^(k+1) steps back, the oldest
    stays.  A run so has a logarithmic number of them, and a late step costs
    a small multiple of the steps that overtook it.
    """
    counted = points.withColumn("done", F.aggregate("ns", F.lit(0).cast("long"), lambda total, n: total + n))
    back = F.max("done").over(Window.partitionBy("run_id")) - F.col("done")
    aged = counted.withColumn("age", F.floor(F.log2(back + 1)))
    oldest = Window.partitionBy("run_id", "age").orderBy("last")
    return aged.withColumn("rank", F.row_number().over(oldest)).where("rank = 1").select(*points.columns)
