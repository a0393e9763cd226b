"""Mini-batch descent for least squares with every step taken inside Spark tasks.

Rows are put in a random order once and cut into chunks of a few batches.
Every epoch shuffles each chunk anew and takes its batches one after the
other, chunk by chunk, so a batch never leaves its task and no row is copied.

A step of ridge descent maps the weights affinely.  A task therefore needs no
weights to take its steps: it multiplies their maps.  The maps of consecutive
chunks are multiplied in turn until a few runs are left, and the driver only
follows the weights from run to run.  Losses come from a second pass in which
every chunk starts from its own weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.random import uniform
from quarry.functions.schedule import decayed_rate
from quarry.operators.ordering import number_within
from quarry.session import ship_code

CHUNK_BATCHES = 8
_RUNS = 64  # maps that the driver gets


class Schedule(NamedTuple):
    """Rate of a step: ``first``, multiplied by ``decay`` after every ``every`` steps, never below ``least``."""

    first: float = 0.01
    decay: float = 0.99
    every: int = 10
    least: float = 0.0001

    def rate(self, step: int) -> float:
        return decayed_rate(step, *self)


class Deal(NamedTuple):
    """Rows in random order, with the chunk and the place of each."""

    rows: DataFrame
    count: int
    chunks: int
    batch_size: int
    seed: int

    @property
    def batches(self) -> int:
        """Batches of every epoch."""
        return -(-self.count // self.batch_size)

    def plan(self) -> dict:
        """What tasks need to know."""
        return {"batches": self.batches, "chunks": self.chunks, "batch_size": self.batch_size, "seed": self.seed}


def deal_rows(rows: DataFrame, key: str, batch_size: int, seed: int) -> Deal:
    """Put rows in a random order that depends only on ``seed`` and their ``key``."""
    keyed = rows.withColumn("_all", F.lit(0)).withColumn("_draw", uniform(seed, F.col(key)))
    ordered = number_within(keyed, ["_all"], ["_draw", key], "place").drop("_all", "_draw").withColumn("place", F.col("place") - 1).checkpoint()
    count, size = ordered.count(), CHUNK_BATCHES * batch_size
    chunks = max(1, count // size)  # the last chunk also takes what is left over
    return Deal(ordered.withColumn("chunk", F.least(F.floor(F.col("place") / size), F.lit(chunks - 1))), count, chunks, batch_size, seed)


def chunk_batches(count: int, chunk: int, epoch: int, seed: int, batch_size: int) -> list[np.ndarray]:
    """Places of a chunk's rows in each of its batches of an epoch."""
    return np.split(np.random.default_rng([seed, epoch, chunk]).permutation(count), range(batch_size, count, batch_size))


def batch_sizes(deal: Deal, epochs: int) -> DataFrame:
    """Rows of every batch of every epoch: epoch, batch_id, n_rows."""
    ship_code(deal.rows.sparkSession)
    plan = deal.plan()

    def sizes(key, table):
        chunk = key[0].as_py()
        found = [(epoch, chunk * CHUNK_BATCHES + i, len(batch)) for epoch in range(epochs)
                 for i, batch in enumerate(chunk_batches(table.num_rows, chunk, epoch, plan["seed"], plan["batch_size"]))]
        return pa.table(dict(zip(("epoch", "batch_id", "n_rows"), map(np.array, zip(*found)))))

    sized = deal.rows.select("chunk", "place").groupBy("chunk").applyInArrow(sizes, "epoch long, batch_id long, n_rows long")
    return sized.select(F.col("epoch").cast("int"), F.col("batch_id").cast("int"), "n_rows")


def _steps(chunk: int, table: pa.Table, epoch: int, columns: Sequence[str], penalty: float, schedule: Schedule, plan: dict
           ) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    """Each step of a chunk in an epoch: number, rate, its map of (weights, bias, 1), and the batch's mean square form."""
    rows = np.column_stack([table.column(c).to_numpy() for c in columns[:-1]] + [np.ones(table.num_rows), -table.column(columns[-1]).to_numpy()]).astype(float)
    shrink = np.diag([penalty] * (len(columns) - 1) + [0.0, 0.0])
    for i, batch in enumerate(chunk_batches(len(rows), chunk, epoch, plan["seed"], plan["batch_size"])):
        step = epoch * plan["batches"] + chunk * CHUNK_BATCHES + i + 1
        mean = rows[batch].T @ rows[batch] / len(batch)
        change = 2 * (mean + shrink)
        change[-1] = 0
        yield step, schedule.rate(step), np.eye(len(mean)) - schedule.rate(step) * change, mean


def _ordered(table: pa.Table, by: str) -> pa.Table:
    return table.sort_by(by).combine_chunks()


def _square(data: bytes) -> np.ndarray:
    flat = np.frombuffer(data)
    return flat.reshape(round(len(flat) ** 0.5), -1)


def descend_in_batches(deal: Deal, features: Sequence[str], target: str, weights: np.ndarray, bias: float, penalty: float,
                       epochs: int, schedule: Schedule = Schedule()) -> tuple[np.ndarray, float, DataFrame]:
    """Ridge descent over all batches of all epochs: final weights, final bias and the loss before every step.

    The gradient is that of the batch's mean squared error plus ``penalty``
    times the squared weights; the bias is free.  The losses are the columns
    step, epoch, batch_id, lr and loss.  Rows must have neither null nor
    non-finite features or targets.
    """
    spark = deal.rows.sparkSession
    ship_code(spark)
    columns, plan = [*features, target], deal.plan()
    rows = deal.rows.select("chunk", "place", *[F.col(c).cast("double").alias(c) for c in columns])
    per_run = -(-epochs * deal.chunks // _RUNS)

    def maps(key, table):
        chunk, table, out = key[0].as_py(), _ordered(table, "place"), []
        for epoch in range(epochs):
            whole = np.eye(len(columns) + 1)
            for _, _, step, _ in _steps(chunk, table, epoch, columns, penalty, schedule, plan):
                whole = step @ whole
            out.append(whole.tobytes())
        return pa.table({"turn": np.arange(epochs) * plan["chunks"] + chunk, "map": pa.array(out, pa.binary())})

    def run(key, table):
        whole = np.eye(len(columns) + 1)
        for step in _ordered(table, "turn").column("map").to_pylist():
            whole = _square(step) @ whole
        return pa.table({"run": [key[0].as_py()], "map": pa.array([whole.tobytes()], pa.binary())})

    turns = rows.groupBy("chunk").applyInArrow(maps, "turn long, map binary").withColumn("run", F.floor(F.col("turn") / per_run)).checkpoint()
    runs = turns.groupBy("run").applyInArrow(run, "run long, map binary").collect()
    state, starts = np.array([*weights, bias, 1.0]), {}
    for row in sorted(runs):
        starts[row["run"]] = state
        state = _square(row["map"]) @ state

    def begin(key, table):
        """Weights with which every chunk begins each epoch."""
        table, now, out = _ordered(table, "turn"), starts[key[0].as_py()], []
        for step in table.column("map").to_pylist():
            out.append(now.tobytes())
            now = _square(step) @ now
        return pa.table({"chunk": table.column("turn").to_numpy() % plan["chunks"], "epoch": table.column("turn").to_numpy() // plan["chunks"],
                         "start": pa.array(out, pa.binary())})

    def losses(key, table, begun):
        table, out = _ordered(table, "place"), []
        for epoch, start in zip(begun.column("epoch").to_pylist(), begun.column("start").to_pylist()):
            now = np.frombuffer(start)
            for number, rate, step, mean in _steps(key[0].as_py(), table, epoch, columns, penalty, schedule, plan):
                out.append((number, epoch, (number - 1) % plan["batches"], rate, float(now @ mean @ now)))
                now = step @ now
        return pa.table(dict(zip(("step", "epoch", "batch_id", "lr", "loss"), map(np.array, zip(*out)))))

    begun = turns.groupBy("run").applyInArrow(begin, "chunk long, epoch long, start binary")
    log = rows.groupBy("chunk").cogroup(begun.groupBy("chunk")).applyInArrow(losses, "step long, epoch long, batch_id long, lr double, loss double")
    return state[:-2], float(state[-2]), log
