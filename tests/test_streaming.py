"""Streaming jobs equal their batch counterparts across micro-batches and restarts."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import decisions
from quarry.plans import car, pole
from quarry.streaming.logs import stream_q_learning


def _chunked_copy(src_dir: str, table: str, dest: str, parts: int, only: int | None = None) -> None:
    """Lay the table out as ``parts`` files in arrival order (the rows are unchanged).

    A live log delivers rows by their arrival time, so the files are cut from
    the rows sorted by logged_at (then seq) and given increasing times.
    """
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    keys = [("logged_at", "ascending")] + ([("seq", "ascending")] if "seq" in data.column_names else [])
    data = data.sort_by(keys)
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    for i in range(parts if only is None else only):
        part = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(part):
            pq.write_table(data.slice(i * step, step), part)
            os.utime(part, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def _key_set(df, cols):
    return _rows(df.select(*cols))


def _rows(df) -> set:
    def freeze(v):
        return tuple(freeze(x) for x in v) if isinstance(v, list) else v
    return {tuple(freeze(v) for v in r) for r in df.collect()}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def test_ingest_car_across_batches_and_restart(spark, odd_dir):
    whole = tempfile.mkdtemp(prefix="stream-src-")
    _chunked_copy(odd_dir, "car_transitions", whole, 4)
    out_a = tempfile.mkdtemp(prefix="stream-out-")
    a = car.ingest_car_transitions(spark, whole, out_dir=out_a, max_files_per_trigger=1)
    batch = car.distinct_steps(spark, odd_dir)
    assert a.count() == batch.count() == a.select("episode_id", "t").distinct().count()
    assert _rows(a) == _rows(batch.select(*a.columns))

    partial = tempfile.mkdtemp(prefix="stream-src-")
    out_b = tempfile.mkdtemp(prefix="stream-out-")
    _chunked_copy(odd_dir, "car_transitions", partial, 4, only=2)
    car.ingest_car_transitions(spark, partial, out_dir=out_b, max_files_per_trigger=1)
    _chunked_copy(odd_dir, "car_transitions", partial, 4)
    b = car.ingest_car_transitions(spark, partial, out_dir=out_b, max_files_per_trigger=1)
    assert b.count() == a.count() and _rows(b) == _rows(a)
    quarantine = spark.read.parquet(f"{out_b}/quarantine")
    raw = spark.read.parquet(os.path.join(odd_dir, "car_transitions.parquet"))
    assert quarantine.count() == raw.where(~car.valid_step()).count()


def test_ingest_pole(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    _chunked_copy(odd_dir, "pole_steps", src, 3)
    got = pole.ingest_pole_steps(spark, src, out_dir=tempfile.mkdtemp(prefix="stream-out-"),
                                 max_files_per_trigger=1)
    batch = pole.distinct_steps(spark, odd_dir)
    assert got.count() == batch.count() and _rows(got) == _rows(batch.select(*got.columns))


def test_stream_model_equals_batch(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    _chunked_copy(odd_dir, "car_transitions", src, 2)
    out = tempfile.mkdtemp(prefix="stream-out-")
    _chunked_copy(odd_dir, "car_transitions", src, 2)
    got = car.car_stream_transition_model(spark, src, out_dir=out, max_files_per_trigger=1,
                                          replan_every=1)
    expected = car.car_transition_model(spark, odd_dir)
    cols = ["run_id", "state", "action", "next_state", "n"]
    assert _key_set(got, cols) == _key_set(expected, cols)
    diff = got.join(expected.withColumnRenamed("prob", "p2").withColumnRenamed("reward", "r2"), cols)
    assert diff.where((F.abs(F.col("prob") - F.col("p2")) > 1e-12)
                      | (F.abs(F.col("reward") - F.col("r2")) > 1e-9)).count() == 0
    assert os.listdir(os.path.join(out, "policy"))


def test_stream_q_learning_equals_arrival_replay(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _chunked_copy(odd_dir, "car_transitions", src, 4, only=2)
    car.car_stream_q_learning(spark, src, out_dir=out, max_files_per_trigger=1)
    _chunked_copy(odd_dir, "car_transitions", src, 4)
    got = car.car_stream_q_learning(spark, src, out_dir=out, max_files_per_trigger=1)
    steps = car.transitions(spark, odd_dir).join(
        car.distinct_steps(spark, odd_dir).select("episode_id", "t", "logged_at"), ["episode_id", "t"])
    expected = decisions.q_learning(steps, ["run_id"], ["logged_at", "seq", "episode_id", "t"], T.ArrayType(T.IntegerType()),
                                    gamma=car.GAMMA)
    a = {(r.run_id, tuple(r.state), r.action): (r.q, r.updates) for r in got.collect()}
    b = {(r.run_id, tuple(r.state), r.action): (r.q, r.updates) for r in expected.collect()}
    assert a.keys() == b.keys()
    for k, (q, n) in b.items():
        assert a[k][1] == n and a[k][0] == pytest.approx(q, rel=1e-12, abs=1e-12)


def test_stream_q_learning_does_not_depend_on_file_layout(spark, odd_dir):
    """Files that overlap in arrival time, read one by one and all at once, give the same tables."""
    data = pq.read_table(os.path.join(odd_dir, "car_transitions.parquet"))
    src = tempfile.mkdtemp(prefix="stream-src-")
    folder = os.path.join(src, "car_transitions.parquet")
    os.makedirs(folder)
    for i in range(3):
        pq.write_table(data.take(list(range(i, data.num_rows, 3))), os.path.join(folder, f"part-{i}.parquet"))
    one, every = ({(r.run_id, tuple(r.state), r.action): (r.q, r.updates) for r in car.car_stream_q_learning(
        spark, src, out_dir=tempfile.mkdtemp(prefix="stream-out-"), max_files_per_trigger=n).collect()} for n in (1, 1000))
    assert one == every and one


STEP = "run_id long, logged_at timestamp, seq long, episode_id long, t int, state string, action int, reward double, next_state string, terminal boolean"


def test_late_steps_are_replayed_from_a_restore_point(spark):
    """Steps older than the restore point are not read again, and the tables equal one replay in order."""
    chance = random.Random(3)
    start = datetime(2024, 1, 1)
    steps = [(run, start + timedelta(seconds=i), i, i // 10, i % 10, chance.choice("abc"), chance.randrange(3),
              None if i == 7 else chance.random(), chance.choice("abc"), chance.random() < 0.1) for run in (1, 2) for i in range(120)]
    late = [s for s in steps if s[0] == 1 and s[2] == 95]
    source, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")

    def deliver(rows):
        spark.createDataFrame(rows, STEP).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(STEP).parquet(source)
        tables = stream_q_learning(spark, stream, T.StringType(), out, gamma=0.9, chunk_rows=20)
        return {(r.run_id, r.state, r.action): (r.q, r.updates) for r in tables.collect()}

    deliver([s for s in steps if s[2] < 60])
    deliver([s for s in steps if 60 <= s[2] < 110 and s not in late])
    points = spark.read.parquet(f"{out}/snapshots/1").groupBy("run_id").count().collect()
    assert len(points) == 2 and all(2 <= r["count"] <= 7 for r in points)
    spark.createDataFrame([], STEP).write.mode("overwrite").parquet(f"{out}/steps/0")
    got = deliver([s for s in steps if s[2] >= 110] + late)
    whole = decisions.q_learning(spark.createDataFrame(steps, STEP), ["run_id"], ["logged_at"], T.StringType(), gamma=0.9)
    assert got == {(r.run_id, r.state, r.action): (r.q, r.updates) for r in whole.collect()}


def test_step_before_all_others_replays_its_run(spark):
    start = datetime(2024, 1, 1)
    steps = [(1, start + timedelta(seconds=i), i, 0, i, "ab"[i % 2], 0, float(i), "ba"[i % 2], False) for i in range(9)]
    source, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    for rows in (steps[1:], steps[:1]):
        spark.createDataFrame(rows, STEP).write.mode("append").parquet(source)
        got = stream_q_learning(spark, spark.readStream.schema(STEP).parquet(source), T.StringType(), out)
    whole = decisions.q_learning(spark.createDataFrame(steps, STEP), ["run_id"], ["seq"], T.StringType())
    assert _rows(got) == _rows(whole)
