"""Pack tokenised documents into as few fixed-size training sequences as possible.

The plan is made on the number of pieces of each length, a table no longer
than the sequence size whatever the corpus.  First, gaps are filled exactly:
for the longest piece left, an index of the lengths and of their pair and
triple sums tells whether one, two or three other pieces fill the rest of its
sequence to the last token, and the combination is used as often as the
numbers of pieces allow.  Pieces that nothing completes are then placed by
best fit.  Each piece finds its place in the plan by its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import WordEncoder, text_groups
from quarry.llm.storage import keep
from quarry.session import ship_code

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long")


class LengthIndex:
    """Numbers of pieces by length, with an index of the sums of two lengths."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size = size
        self.left = np.zeros(size + 1, dtype=np.int64)
        self.pairs = np.zeros(size + 1, dtype=np.int64)  # ways to make a sum of two lengths that are left
        for length, n in counts.items():
            self.change(length, n)

    def change(self, length: int, by: int) -> None:
        old, new = self.left[length], self.left[length] + by
        if (old > 0) != (new > 0):
            others = np.flatnonzero(self.left[:self.size - length + 1])
            self.pairs[others[others != length] + length] += 1 if new > 0 else -1
        if (old > 1) != (new > 1) and 2 * length <= self.size:
            self.pairs[2 * length] += 1 if new > 1 else -1
        self.left[length] = new

    def pair(self, total: int) -> tuple[int, ...] | None:
        """Two lengths left that sum to ``total``, as unequal as possible."""
        if total < 2 or not self.pairs[total]:
            return None
        small = np.arange(1, total // 2 + 1)
        fits = (self.left[small] > 0) & (self.left[total - small] > (small * 2 == total))
        return (int(total - small[fits.argmax()]), int(small[fits.argmax()])) if fits.any() else None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths left that sum to ``gap``."""
        if gap < 1:
            return () if gap == 0 else None
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = np.arange(gap - 2, 0, -1)
        for length in first[(self.left[first] > 0) & (self.pairs[gap - first] > 0)].tolist():
            self.left[length] -= 1
            rest = self.pair(gap - length)  # the index of pairs does not know of the piece just taken
            self.left[length] += 1
            if rest:
                return (length, *rest)
        return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of all sequences as (lengths, number of sequences filled this way)."""
    index, plan, rest = LengthIndex(counts, size), [], {}
    for length in range(size, 0, -1):
        while n := int(index.left[length]):
            index.change(length, -1)
            others = index.exact(size - length)
            index.change(length, 1)
            if others is None:
                rest[length] = n
                index.change(length, -n)
                break
            uses = Counter((length, *others))
            times = min(int(index.left[k]) // c for k, c in uses.items())
            plan.append(((length, *others), times))
            for k, c in uses.items():
                index.change(k, -c * times)
    return plan + _best_fit(rest, size)


def _best_fit(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Place pieces, longest first, each into the fullest sequence that has room."""
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                each = min(size // length, n)
                held, number, used = (length,) * each, n // each, n // each * each
            else:
                before, there = open_by_gap[gap].pop()
                number = used = min(n, there)
                if there > number:
                    open_by_gap[gap].append((before, there - number))
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
                held = (*before, length)
            open_by_gap.setdefault(size - sum(held), []).append((held, number))
            n -= used
    return [group for groups in open_by_gap.values() for group in groups]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """The plan as ranges of ranks: pieces of a length from a rank on go to these sequences."""
    used, rows, sequence = Counter(), [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 48) + table[:, 1], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def _cut(batches, tokenizer_file: str, size: int, end_id: int):
    """Pieces of each document, numbered by length within the task."""
    from pyspark import TaskContext

    task, seen = TaskContext.get().partitionId(), Counter()
    encode, end = WordEncoder(tokenizer_file).encode, np.array([end_id], dtype="<u4").tobytes()
    names = [part.split()[0] for part in PIECES.split(", ")]
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        for lo, hi in text_groups(batch.column(2).to_pylist()):
            rows = []
            for key, ids in zip(keys[lo:hi], encode(texts[lo:hi].to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    length = len(part) // 4
                    rows.append((key, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_pydict({
                name: pa.array(column, pa.int32() if name in ("piece", "task") else pa.int64())
                for name, column in zip(names, zip(*rows))})


def _assign(batches, places: dict[str, np.ndarray]):
    for batch in batches:
        length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        at = np.searchsorted(places["key"], (length << 48) + rank, side="right") - 1
        sequence = places["sequence"][at] + rank - places["rank"][at]
        columns = [batch.column(i) for i in range(5)] + [pa.array(sequence), pa.array(places["offset"][at])]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every token of every document a place in sequences of at most ``size`` tokens.

    A document is its ids and ``end_id``.  Only longer documents are cut, into
    pieces of ``size`` tokens and a shorter last one.  Returns per piece:
    doc_id, piece, start (in the document), length, ids_crc32, sequence_id and
    offset (in the sequence).  A null text is empty and gives a piece of one
    token.  Rows that repeat an id are each packed.  An empty table gives none.
    """
    spark = docs.sparkSession
    ship_code(spark)
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col), F.coalesce(F.length(text_col), F.lit(0)))
    pieces = keep(rows.mapInArrow(partial(_cut, tokenizer_file=tokenizer_file, size=size, end_id=end_id), PIECES), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    skipped = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"))
    # One row per length, so never more than ``size`` rows.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_sequences(counts, size))
    ranked = pieces.join(skipped, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("skipped")).alias("rank"))
    return ranked.mapInArrow(partial(_assign, places=places),
                             "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
