"""Several running values of long histories from one sort.

Rows are sorted once by group and order, over all partitions together.  Each
task then walks its rows batch by batch and keeps a small state: how many rows
of the current group came before, their sums, their latest values and the last
few rows.  A group that began in an earlier partition needs the state at the
border, so a first walk reports one state for each partition, the driver joins
them in order, and a second walk starts from them.  No row moves again, and a
group of any size is spread over partitions like all others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root, ship_code


@dataclass(frozen=True)
class Wanted:
    """Values to add to each row, as new column to source column.

    ``later_sums``: sum of a whole-number column from the group's second row
    to this one.  ``latest``: last value that is not null, up to this row.
    ``following``: the next row's value, null on the last.  ``means``: mean
    over this row and the ``window - 1`` before it, nulls left out.
    """

    later_sums: Mapping[str, str] = field(default_factory=dict)
    latest: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)
    means: Mapping[str, str] = field(default_factory=dict)
    window: int = 1


@dataclass
class _State:
    """What the rows of one group leave to those after them."""

    group: object
    whole: bool  # whether the group began before or with the first row that this state covers
    count: int
    sums: dict[str, int]
    first: dict[str, int]
    latest: dict[str, object]
    tail: dict[str, np.ndarray]  # last values with their validity, one row each

    def after(self, earlier: _State | None, window: int) -> _State:
        """This state with what came before it."""
        if earlier is None or not self.whole or earlier.group != self.group:
            return self
        return _State(self.group, earlier.whole, earlier.count + self.count, {c: earlier.sums[c] + v for c, v in self.sums.items()}, earlier.first,
                      {c: earlier.latest[c] if v is None else v for c, v in self.latest.items()},
                      {c: np.concatenate([earlier.tail[c], v])[-(window - 1):] if window > 1 else v for c, v in self.tail.items()})


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """Values, 0 where null, beside their validity."""
    valid = column.is_valid().to_numpy()
    return np.column_stack([column.fill_null(0).to_numpy().astype(float), valid])


def _state_of(batch: pa.Table, group: str, wanted: Wanted) -> _State:
    """State left by the last group of a batch on its own."""
    keys = batch.column(group).to_numpy()
    start = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
    mine = batch.slice(start)
    sums = {c: mine.column(c).fill_null(0).to_numpy() for c in wanted.later_sums.values()}
    latest = {c: mine.column(c).drop_null() for c in wanted.latest.values()}
    return _State(keys[-1], start == 0, mine.num_rows, {c: int(v.sum()) for c, v in sums.items()}, {c: int(v[0]) for c, v in sums.items()},
                  {c: v[-1].as_py() if len(v) else None for c, v in latest.items()},
                  {c: _numbers(mine.column(c))[-(wanted.window - 1):] if wanted.window > 1 else np.zeros((0, 2)) for c in wanted.means.values()})


def _walk(batch: pa.Table, head: pa.Table | None, before: _State | None, group: str, number: str, wanted: Wanted) -> pa.Table:
    """Rows of one batch with their new columns; ``head`` is the row after it."""
    keys, at = batch.column(group).to_numpy(), np.arange(batch.num_rows)
    begins = np.append(True, keys[1:] != keys[:-1])
    joined = before is not None and before.group == keys[0]
    start = np.maximum.accumulate(np.where(begins, at, 0))
    old = (start == 0) & joined  # rows of the group that began earlier
    place = at - start + 1 + np.where(old, before.count if joined else 0, 0)
    out = batch.append_column(number, pa.array(place))
    for name, column in wanted.later_sums.items():
        values = batch.column(column).fill_null(0).to_numpy().astype(np.int64)
        total = np.cumsum(values)
        here = total - total[start]
        out = out.append_column(name, pa.array(here + np.where(old, values[0] + before.sums[column] - before.first[column] if joined else 0, 0)))
    for name, column in wanted.latest.items():
        last = np.maximum.accumulate(np.where(batch.column(column).is_valid().to_numpy(), at, -1))
        earlier = pa.chunked_array([pa.array([before.latest[column] if joined else None], batch.column(column).type)])
        values = pa.chunked_array([*batch.column(column).chunks, *earlier.chunks]).combine_chunks()
        out = out.append_column(name, values.take(pa.array(np.where(last >= start, last, len(at)), mask=(last < start) & ~old)))
    follow = pa.concat_tables([batch, head]) if head is not None else batch
    ends = np.append(begins[1:], head is None or head.column(group)[0].as_py() != keys[-1])
    for name, column in wanted.following.items():
        out = out.append_column(name, follow.column(column).combine_chunks().take(pa.array(np.where(ends, 0, at + 1), mask=ends)))
    for name, column in wanted.means.items():
        width, mine = wanted.window - 1, _numbers(batch.column(column))
        tail = before.tail[column] if joined else mine[:0]
        rows, total = np.concatenate([np.zeros((width - len(tail), 2)), tail, mine]), mine.copy()
        for back in range(1, wanted.window):
            total += np.where((place > back)[:, None], rows[width - back:width - back + len(at)], 0)
        out = out.append_column(name, pa.array(total[:, 0] / np.maximum(total[:, 1], 1), mask=total[:, 1] == 0))
    return out


def _tables(batches) -> Iterator[pa.Table]:
    return (pa.Table.from_batches([batch]) for batch in batches if batch.num_rows)


def scan(df: DataFrame, group: str, order: Sequence[str], wanted: Wanted, number: str = "k") -> DataFrame:
    """``df`` with each row's ``number`` in its group, from 1, and the values ``wanted``.

    Rows of a group follow each other by ``order``, which should tell them
    apart.  The group must be a whole number and not null.  The driver holds
    one state for each partition, with ``window - 1`` rows of the averaged
    columns.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_code(spark)
    ordered = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()

    def border(batches):
        state, head, part = None, None, None
        for table in _tables(batches):
            head = table.slice(0, 1) if head is None else head
            part, state = table.column("_part")[0].as_py(), _state_of(table, group, wanted).after(state, wanted.window)
        if state:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "state": [pickle.dumps((state, head))]})

    states, before, known = {}, {}, None
    rows = sorted(ordered.mapInArrow(border, "part int, state binary").collect())
    for row in rows:
        states[row["part"]] = pickle.loads(row["state"])
        before[row["part"]] = known
        known = states[row["part"]][0].after(known, wanted.window)
    following = {row["part"]: states[after["part"]][1] for row, after in zip(rows, rows[1:])}
    shared = spark.sparkContext.broadcast((before, following))

    def walk(batches):
        waiting, state, part = None, None, None
        for table in _tables(batches):
            if waiting is None:
                part = table.column("_part")[0].as_py()
                state = shared.value[0][part]
            else:
                yield from _walk(waiting, table.slice(0, 1), state, group, number, wanted).drop_columns("_part").to_batches()
                state = _state_of(waiting, group, wanted).after(state, wanted.window)
            waiting = table
        if waiting is not None:
            yield from _walk(waiting, shared.value[1].get(part), state, group, number, wanted).drop_columns("_part").to_batches()

    added = [T.StructField(number, T.LongType()), *[T.StructField(c, T.LongType()) for c in wanted.later_sums],
             *[T.StructField(new, df.schema[old].dataType) for new, old in (*wanted.latest.items(), *wanted.following.items())],
             *[T.StructField(c, T.DoubleType()) for c in wanted.means]]
    return ordered.mapInArrow(walk, T.StructType([*df.schema.fields, *added]))
