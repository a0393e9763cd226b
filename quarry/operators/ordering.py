"""Order-dependent operators that stay parallel when one group is huge.

A ``Window.partitionBy(group).orderBy(...)`` puts every row of a group in a
single task.  When one learner or user holds a third of a log, that task does
a third of the work alone and may not fit in memory.  The helpers here never
do that:

* ``running_sum`` / ``number_within`` sort all rows globally by range (a hot
  group is split over many partitions), sum within each partition, and add
  the totals of the earlier partitions of the same group.  Only one small
  table (one row per partition and group) is combined across partitions.
* ``trailing_window`` cuts each group into blocks of consecutive rows and
  copies the last ``w - 1`` rows of a block into the next one (a halo), so a
  window of ``w`` rows is evaluated inside bounded partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root, ship_code

_PID = "_ord_pid"
_LOCAL = "_ord_local"


def _local_running_sums(group_cols: Sequence[str], value_col: str, integral: bool):
    """Per-partition running sums over rows already sorted by group."""

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last_key = None
        carry = 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[list(group_cols)]
            values = pdf[value_col].fillna(0)
            values = values.astype("int64" if integral else "float64")
            # Group boundaries: the partition is sorted by the group columns.
            changed = (keys != keys.shift()).any(axis=1).to_numpy()
            changed[0] = True
            seg = np.cumsum(changed)
            sums = values.groupby(seg).cumsum().to_numpy()
            first_key = tuple(keys.iloc[0])
            if last_key is not None and first_key == last_key:
                sums = sums + np.where(seg == 1, carry, 0)
            last_key = tuple(keys.iloc[-1])
            carry = sums[-1]
            out = pdf.copy()
            out[_PID] = np.int32(pid)
            out[_LOCAL] = sums
            yield out

    return run


def running_sum(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = inclusive running sum of ``value_col`` within each group.

    Rows are ordered by ``order_cols`` inside a group; the order must be total
    (add a unique tie-breaker).  Group columns must be scalar.  NULL values
    count as 0.  The sorted rows are checkpointed once so that partition
    numbers stay fixed between the per-partition totals and the final join.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_code(spark)
    group_cols, order_cols = list(group_cols), list(order_cols)
    value_type = df.schema[value_col].dataType
    integral = isinstance(value_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType,
                                       T.BooleanType))
    keys = group_cols + order_cols
    # Without an explicit count, adaptive execution may merge small range
    # partitions; merged partitions are adjacent ranges, so order is kept.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    sum_type = T.LongType() if integral else T.DoubleType()
    schema = T.StructType(ordered.schema.fields + [T.StructField(_PID, T.IntegerType(), False),
                                                   T.StructField(_LOCAL, sum_type, False)])
    local = ordered.mapInPandas(_local_running_sums(group_cols, value_col, integral), schema)
    local = local.checkpoint(eager=True)
    filled = F.coalesce(F.col(value_col).cast(sum_type), F.lit(0).cast(sum_type))
    totals = local.groupBy(_PID, *group_cols).agg(F.sum(filled).alias("_ord_total"))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *group_cols,
                            F.coalesce(F.sum("_ord_total").over(before), F.lit(0).cast(sum_type))
                            .alias("_ord_offset"))
    joined = local.join(offsets, on=[_PID, *group_cols], how="left")
    return joined.withColumn(out_col, (F.col(_LOCAL) + F.col("_ord_offset")).cast(sum_type)) \
                 .drop(_PID, _LOCAL, "_ord_offset")


def number_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                  out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... in ``order_cols`` order within each group."""
    one = "_ord_one"
    counted = running_sum(df.withColumn(one, F.lit(1).cast("long")), group_cols, order_cols,
                          one, out_col, partitions)
    return counted.drop(one)


def trailing_window(df: DataFrame, group_cols: Sequence[str], index_col: str, w: int,
                    aggregates: Callable[[Window], dict[str, Column]],
                    block_rows: int = 4096) -> DataFrame:
    """Evaluate row-frame aggregates over the current row and up to ``w - 1`` before it.

    ``index_col`` must number the rows of each group 1, 2, ... without gaps
    (see ``number_within``).  ``aggregates(window)`` returns the new columns
    as expressions over the given window spec.  Each group is cut into blocks
    of ``block_rows`` rows; the last ``w - 1`` rows of every block are copied
    into the next block as a halo, so every window partition holds at most
    ``block_rows + w - 1`` rows whatever the size of the group.
    """
    if w - 1 > block_rows:
        block_rows = w - 1
    group_cols = list(group_cols)
    k = F.col(index_col)
    block = F.floor((k - 1) / F.lit(block_rows)).cast("long")
    base = df.withColumn("_win_block", block).withColumn("_win_halo", F.lit(False))
    if w > 1:
        halo = (df.where(F.pmod(k - 1, F.lit(block_rows)) >= F.lit(block_rows - (w - 1)))
                  .withColumn("_win_block", block + 1).withColumn("_win_halo", F.lit(True)))
        base = base.unionByName(halo)
    frame = (Window.partitionBy(*group_cols, "_win_block").orderBy(index_col)
             .rowsBetween(-(w - 1), 0))
    cols = aggregates(frame)
    out = base.select("*", *[c.alias(name) for name, c in cols.items()])
    return out.where(~F.col("_win_halo")).drop("_win_block", "_win_halo")


def last_non_null(df: DataFrame, group_cols: Sequence[str], index_col: str, value_col: str,
                  out_col: str, block_rows: int = 4096) -> DataFrame:
    """Add ``out_col`` = the last non-null ``value_col`` at or before each row.

    Works in blocks like ``trailing_window``: inside a block a bounded window
    finds the last value; a block with none takes it from the blocks before,
    found on a table with one row per block.
    """
    group_cols = list(group_cols)
    k = F.col(index_col)
    blocked = df.withColumn("_lnn_block", F.floor((k - 1) / F.lit(block_rows)).cast("long"))
    per_block = (blocked.where(F.col(value_col).isNotNull())
                 .groupBy(*group_cols, "_lnn_block")
                 .agg(F.max_by(value_col, index_col).alias("_lnn_last")))
    earlier = (Window.partitionBy(*group_cols).orderBy("_lnn_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Blocks without any non-null value still need the carry of earlier blocks.
    all_blocks = blocked.select(*group_cols, "_lnn_block").distinct()
    with_values = all_blocks.join(per_block, [*group_cols, "_lnn_block"], "left")
    carries = with_values.select(
        *group_cols, "_lnn_block",
        F.last("_lnn_last", ignorenulls=True).over(earlier).alias("_lnn_carry"))
    inside = (Window.partitionBy(*group_cols, "_lnn_block").orderBy(index_col)
              .rowsBetween(Window.unboundedPreceding, 0))
    out = blocked.withColumn("_lnn_in", F.last(value_col, ignorenulls=True).over(inside))
    out = out.join(carries, [*group_cols, "_lnn_block"], "left")
    return (out.withColumn(out_col, F.coalesce("_lnn_in", "_lnn_carry"))
               .drop("_lnn_block", "_lnn_in", "_lnn_carry"))


def lag_by_index(df: DataFrame, group_cols: Sequence[str], index_col: str,
                 columns: dict[str, str], offset: int = 1) -> DataFrame:
    """Bring columns of the row ``offset`` places later (``offset`` > 0) or earlier.

    Uses an equi-join on (group, index + offset) instead of ``lead``/``lag``
    over an unbounded group partition, so a hot group is spread by index.
    ``columns`` maps source column to output name.
    """
    group_cols = list(group_cols)
    other = df.select(*[F.col(c) for c in group_cols],
                      (F.col(index_col) - F.lit(offset)).alias(index_col),
                      *[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.join(other, [*group_cols, index_col], "left")


__all__ = ["running_sum", "number_within", "trailing_window", "last_non_null", "lag_by_index"]
