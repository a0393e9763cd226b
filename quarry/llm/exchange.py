"""Find values that occur more than once over all groups of rows, and tell each group its own.

Hashes of windows or sketches number as many as the words of a corpus.  As
table rows they would cost far more than their eight bytes, so each group of
documents sends its distinct values as one packed array per bucket.  A value
reaches a bucket once per group however often the group holds it, so a very
common value is no heavier than others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GROUP_BYTES = 4 << 20  # text in one group, and an eighth of what a bucket receives
PACKETS = "bucket int, grp long, data binary"
_ANCHOR, _AGAIN = 1, 2  # the two low bits of a packed value


def on_group(work: Callable, **settings) -> Callable:
    """``work(key, table, **settings)`` as a function for applyInArrow on groups."""
    def run(key, table):
        return work(key, table, **settings)
    return run


def on_cogroup(work: Callable, **settings) -> Callable:
    """``work(key, left, right, **settings)`` as a function for applyInArrow on cogroups."""
    def run(key, left, right):
        return work(key, left, right, **settings)
    return run


def group_numbers(texts: DataFrame, text_col: str) -> tuple[int, int]:
    """Numbers of groups and of buckets with which a task holds a bounded part of the texts, or of their hashes."""
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    least = texts.sparkSession.sparkContext.defaultParallelism
    return max(2 * least, -(-size // _GROUP_BYTES)), max(least, -(-size // (8 * _GROUP_BYTES)))


def _distinct(packed: np.ndarray) -> np.ndarray:
    """Sorted distinct values; marks of equal values are joined, and one met twice is marked."""
    packed = np.sort(packed)
    first = np.flatnonzero(np.append(True, packed[1:] >> 2 != packed[:-1] >> 2)) if len(packed) else np.zeros(0, int)
    if not len(first):
        return packed
    marks = np.bitwise_or.reduceat(packed & 3, first)
    marks[np.diff(np.append(first, len(packed))) > 1] |= _AGAIN
    return packed[first] & ~packed.dtype.type(3) | marks


def _pack(values: np.ndarray, dtype: str) -> np.ndarray:
    return values.astype(dtype) << np.dtype(dtype).type(2)


def packets(group: int, values: np.ndarray, route: np.ndarray, anchors: np.ndarray | None,
            buckets: int, dtype: str = "<u8") -> pa.Table:
    """A group's values as one row per bucket.

    ``route`` (a hash independent of ``values``) chooses the bucket.  Only
    values that are an anchor somewhere can be found; None makes all anchors.
    """
    packed = _pack(values, dtype) | (np.dtype(dtype).type(_ANCHOR) if anchors is None else anchors.astype(dtype))
    bucket = (route % np.uint64(buckets)).astype(np.uint16 if buckets <= 65536 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    packed, bucket = packed[order], bucket[order]
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, int)
    data = [_distinct(part).tobytes() for part in np.split(packed, first[1:])] if len(first) else []
    return pa.table({"bucket": pa.array(bucket[first].astype(np.int32)), "grp": pa.array([group] * len(first), pa.int64()),
                     "data": pa.array(data, pa.binary())})


def _match(key, table: pa.Table, dtype: str) -> pa.Table:
    """Of a bucket's packets, the anchors of each group that occur again in any group."""
    sent = [np.frombuffer(d, dtype=dtype) for d in table.column("data").to_pylist()]
    every = np.sort(np.concatenate(sent))
    first = np.flatnonzero(np.append(True, every[1:] >> 2 != every[:-1] >> 2))
    marks = np.bitwise_or.reduceat(every & 3, first)
    many = (np.diff(np.append(first, len(every))) > 1) | (marks & _AGAIN > 0)
    found = every[first[many & (marks & _ANCHOR > 0)]] >> 2
    out = []
    for mine in sent:
        mine = mine[mine & _ANCHOR > 0] >> 2
        out.append(mine[contains(found, mine)].tobytes())
    keep = [i for i, d in enumerate(out) if d]
    return pa.table({"bucket": table.column("bucket").take(keep), "grp": table.column("grp").take(keep),
                     "data": pa.array([out[i] for i in keep], pa.binary())})


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def repeated(sent: DataFrame, dtype: str = "<u8") -> DataFrame:
    """Packets of the values that occur at least twice, each back to the groups that hold it as an anchor."""
    return sent.groupBy("bucket").applyInArrow(on_group(_match, dtype=dtype), PACKETS)


def _joint(values: np.ndarray, bucket: np.ndarray | int) -> np.ndarray:
    return values.astype(np.uint64) ^ (np.asarray(bucket).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Repeats:
    """The values of one group that came back to it."""

    def __init__(self, found: pa.Table, buckets: int, dtype: str = "<u8"):
        parts = [_joint(np.frombuffer(d, dtype=dtype), b)
                 for b, d in zip(found.column("bucket").to_pylist(), found.column("data").to_pylist())]
        self.known = np.sort(np.concatenate([np.zeros(0, np.uint64), *parts]))
        self.buckets, self.dtype = np.uint64(buckets), dtype

    def mark(self, values: np.ndarray, route: np.ndarray) -> np.ndarray:
        """Whether each of the group's values is among them."""
        return contains(self.known, _joint(_pack(values, self.dtype) >> 2, route % self.buckets))
