"""Cached NumPy blocks of a DataFrame, for training loops that need one pass per step.

Full-batch gradient descent, back-propagation and EM must see every row at
every step, and each step depends on the previous one.  Re-planning a
DataFrame query per step costs about a third of a second of planning and
code generation alone.  Like MLlib's own solvers, this module converts each
partition once into dense blocks that stay cached on the executors; a step
is then a single ``map`` + ``reduce`` returning a small vector of partial
sums to the driver.  The driver only ever holds model-sized arrays.

Lost executors recompute their blocks from the DataFrame lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, ship_code


PIECE_ROWS = 4096
BLOCK_BYTES = 4 << 20  # a block is cut at this size; with the rows of one more batch it stays under twice that


def _pack(columns: Sequence[str], widths: Sequence[int], max_rows: int):
    def run(batches):
        pending: dict[str, list[np.ndarray]] = {c: [] for c in columns}
        count = 0

        def flush():
            arrays = {}
            for c, wdt in zip(columns, widths):
                parts = pending[c]
                if wdt == 0:
                    data = np.concatenate(parts) if parts else np.zeros(0)
                else:
                    data = np.concatenate(parts) if parts else np.zeros((0, wdt))
                arrays[c] = data.astype(np.float64, copy=False)
            fields = {f"{c}": [arrays[c].tobytes()] for c in columns}
            fields["_rows"] = [int(next(iter(arrays.values())).shape[0])]
            return pa.RecordBatch.from_pydict(fields)

        for batch in (b.slice(k, max_rows) for b in batches for k in range(0, b.num_rows, max_rows)):
            for c, wdt in zip(columns, widths):
                col = batch.column(c)
                if wdt == 0:
                    pending[c].append(col.to_numpy(zero_copy_only=False).astype(np.float64))
                else:
                    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    pending[c].append(flat.reshape(-1, wdt))
            count += batch.num_rows
            if count >= max_rows:
                yield flush()
                pending = {c: [] for c in columns}
                count = 0
        if count:
            yield flush()

    return run


class RowBlocks:
    """Rows of a DataFrame held as cached dense blocks of float64.

    ``columns`` maps a name to a numeric column or to a fixed-width numeric
    array column (give its width in ``widths``; 0 means scalar).
    """

    def __init__(self, df: DataFrame, widths: dict[str, int], max_rows: int = 65536,
                 rows_per_task: int = 200_000):
        ship_code(df.sparkSession)
        names = list(widths)
        max_rows = max(1, min(max_rows, BLOCK_BYTES // (8 * sum(max(1, w) for w in widths.values()))))
        selected = df.select(*[F.col(n) for n in names])
        for n, wdt in widths.items():
            if wdt == 0:
                selected = selected.withColumn(n, F.col(n).cast("double"))
        schema = ", ".join([f"`{n}` binary" for n in names] + ["_rows long"])
        packed = selected.mapInArrow(_pack(names, [widths[n] for n in names], max_rows), schema)
        shape = dict(widths)

        def unpack(row):
            out = {}
            for n in names:
                arr = np.frombuffer(row[n], dtype=np.float64)
                out[n] = arr.reshape(-1, shape[n]) if shape[n] else arr
            return out

        self.names = names
        self.cached = packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
        # A reliable checkpoint in the shared work folder: an executor lost
        # during a long loop re-reads its blocks instead of recomputing the
        # whole upstream query.
        checkpoint_root(df.sparkSession)
        self.cached.checkpoint()
        first = names[0]
        sizes = self.cached.map(lambda blk: int(blk[first].shape[0])).collect()
        self.n_blocks = len(sizes)
        self.n_rows = int(sum(sizes))
        # Few small blocks: group them into fewer tasks, since each step's cost is
        # then dominated by task scheduling rather than arithmetic.
        tasks = max(1, min(self.cached.getNumPartitions(), -(-self.n_rows // rows_per_task)))
        self.rdd = self.cached.coalesce(tasks) if tasks < self.cached.getNumPartitions() \
            else self.cached

    def total(self, fn: Callable[[dict], np.ndarray], size: int) -> np.ndarray:
        """Sum over all rows of what ``fn`` adds up for some of them (``size`` = length of the result).

        Rows are worked on in pieces that stay in the processor's cache,
        unless the result is itself larger than such a piece.
        """
        if self.n_blocks == 0:
            return np.zeros(size)
        first, rows = self.names[0], max(PIECE_ROWS, int(np.prod(size)))

        def add_up(block: dict) -> np.ndarray:
            return sum(fn({n: a[lo:lo + rows] for n, a in block.items()}) for lo in range(0, max(1, len(block[first])), rows))

        return self.rdd.map(add_up).treeReduce(np.add, depth=2)

    def map_blocks(self, fn: Callable[[dict], list]) -> list:
        """Apply ``fn`` to each block and collect the (small) results."""
        return self.rdd.map(fn).collect()

    def release(self) -> None:
        self.cached.unpersist()
