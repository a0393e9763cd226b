"""Feature preparation: profiles, scaling, labels, splits, one-hot and binning.

Fitted statistics (minimum, maximum, mean, deviation) are computed by one
aggregate whose single-row result is broadcast to the rows: its size is one
row whatever the input, so the broadcast is always safe.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.arrays import lit_array
from quarry.functions.random import uniform
from quarry.operators.ordering import number_within, running_sum

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "q50", "q75")


def to_long_form(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Unpivot: one row per (column name, value) for the given named expressions."""
    pairs = [F.struct(F.lit(name).alias("column"), expr.cast("double").alias("value"))
             for name, expr in columns.items()]
    return df.select(F.inline(F.array(*pairs)))


def profile(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per column: count, mean, std (sample), min, exact q25, q50 and q75, max.

    Quartiles are interpolated between order statistics; nulls are skipped.
    ``df`` is read once, into the number of rows for each value of a column.
    Everything else follows from these counts, ranked by a running sum that
    spreads a column over many tasks.  ``stored_profile`` is the approximate
    form for tables that grow.
    """
    counts = to_long_form(df, columns).where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_sum(counts, ["column"], ["value"], "c", "upto")
    totals = ranked.groupBy("column").agg(F.max("upto").alias("count"), (F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("mean"))
    v, n = F.col("value"), F.col("count")
    holds = lambda rank: F.max(F.when((F.col("upto") - F.col("c") <= rank) & (rank < F.col("upto")), v))

    def quantile(p: float) -> Column:
        place = F.lit(p) * (n - 1)
        low, high = holds(F.floor(place)), holds(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    # One row of totals for each column of the profile.
    found = ranked.join(F.broadcast(totals), "column").groupBy("column").agg(
        F.max("count").alias("count"), F.max("mean").alias("mean"),
        F.sqrt(F.try_divide(F.sum(F.col("c") * (v - F.col("mean")) ** 2), F.max(n) - 1)).alias("std"),
        F.min(v).alias("min"), *[quantile(p).alias(name) for p, name in zip(QUARTILES, QUARTILE_NAMES)], F.max(v).alias("max"))
    names = df.sparkSession.createDataFrame([(name,) for name in columns], "column string")
    return names.join(found, "column", "left").withColumn("count", F.coalesce("count", F.lit(0)))


def log_target(x: Column) -> Column:
    """Natural logarithm; NULL for NULL, zero or negative input."""
    return F.when(x > 0, F.log(x))


def minmax_scale(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled",
                 stats_from: DataFrame | None = None) -> DataFrame:
    """(x − min)/(max − min) per column; a constant column scales to NULL.

    ``stats_from`` fits min and max on another frame (for example the
    training rows only); by default they come from ``df`` itself.
    """
    source = stats_from if stats_from is not None else df
    stats = source.agg(*[F.min(c).cast("double").alias(f"_min_{c}") for c in columns],
                       *[F.max(c).cast("double").alias(f"_max_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(stats))
    scaled = [F.try_divide(F.col(c).cast("double") - F.col(f"_min_{c}"),
                           F.col(f"_max_{c}") - F.col(f"_min_{c}")).alias(f"{c}{suffix}")
              for c in columns]
    keep = [c for c in df.columns if not (suffix == "" and c in columns)]
    return joined.select(*keep, *scaled)


def standard_scale(df: DataFrame, columns: Sequence[str], suffix: str = "_std",
                   ddof: int = 0, stats_from: DataFrame | None = None) -> DataFrame:
    """(x − mean)/σ per column, σ with divisor n − ddof; σ = 0 gives 0; NULL stays NULL."""
    source = stats_from if stats_from is not None else df
    dev = F.stddev_pop if ddof == 0 else F.stddev_samp
    stats = source.agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns],
                       *[dev(c).alias(f"_sd_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(stats))
    scaled = []
    for c in columns:
        x, mean, sd = F.col(c).cast("double"), F.col(f"_mean_{c}"), F.col(f"_sd_{c}")
        scaled.append(F.when(x.isNull(), F.lit(None).cast("double"))
                      .when(sd == 0, F.lit(0.0))
                      .otherwise((x - mean) / sd).alias(f"{c}{suffix}"))
    keep = [c for c in df.columns if not (suffix == "" and c in columns)]
    return joined.select(*keep, *scaled)


def threshold_label(log_value: Column, threshold: float) -> Column:
    """1 when the value is strictly above the threshold, else 0."""
    return (log_value > F.lit(float(threshold))).cast("int")


def hash_split(seed: int, keys: Sequence[Column], shares: Sequence[tuple[str, float]]) -> Column:
    """Name of the split a row falls in, from a hashed uniform of its key.

    Depends only on the key and the seed, so reruns and any partitioning give
    the same assignment.  ``shares`` is a list of (name, share) summing to 1.
    """
    u = uniform(seed, *keys)
    expr = None
    bound = 0.0
    for name, share in shares[:-1]:
        bound += share
        expr = (F.when(u < F.lit(bound), F.lit(name)) if expr is None
                else expr.when(u < F.lit(bound), F.lit(name)))
    last = F.lit(shares[-1][0])
    return last if expr is None else expr.otherwise(last)


def one_hot(df: DataFrame, label_col: str, out_col: str = "one_hot") -> DataFrame:
    """Add a one-hot array whose width is the number of distinct labels.

    Labels must be exactly 0..k−1; anything else raises ``ValueError``.
    """
    stats = df.agg(F.count_distinct(label_col).alias("k"), F.min(label_col).alias("lo"),
                   F.max(label_col).alias("hi"),
                   F.count(F.when(F.col(label_col).isNull(), 1)).alias("nulls")).first()
    k, lo, hi, nulls = stats["k"], stats["lo"], stats["hi"], stats["nulls"]
    if k == 0 or nulls or lo != 0 or hi != k - 1:
        raise ValueError(f"labels of {label_col} must be exactly 0..k-1; "
                         f"found {k} distinct values from {lo} to {hi} and {nulls} nulls")
    return df.withColumn(out_col, F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                                              lambda i: F.when(i == F.col(label_col), 1).otherwise(0)))


def bin_edges(low: float, high: float, n: int) -> list[float]:
    """``n`` evenly spaced edges from ``low`` to ``high``, both included."""
    return [float(e) for e in np.linspace(low, high, n)]


def discretize(x: Column, edges: Sequence[float]) -> Column:
    """Number of edges less than or equal to ``x`` (0..len(edges))."""
    counted = F.size(F.filter(lit_array(edges), lambda e: e <= x.cast("double"))).cast("int")
    return F.when(x.isNotNull(), counted)


def assemble_features(df: DataFrame, features: Sequence[str], target: str | None = None,
                      with_bias: bool = False, drop: Sequence[str] = ("__index_level_0__",),
                      out_col: str = "features") -> DataFrame:
    """Drop leftover index columns and gather the features into one array<double>.

    With ``with_bias`` a trailing constant 1 is appended (the bias input of
    the logistic model).  The target, when given, is kept as ``label``.
    """
    cols = [F.col(c).cast("double") for c in features]
    if with_bias:
        cols.append(F.lit(1.0))
    keep = [c for c in df.columns if c not in set(drop) | set(features) and c != target]
    out = [*keep, F.array(*cols).alias(out_col)]
    if target is not None:
        out.append(F.col(target).alias("label"))
    return df.select(*out)


def ordered_split(df: DataFrame, order_cols: Sequence[str], shares: Sequence[tuple[str, float]],
                  out_col: str = "split") -> DataFrame:
    """Split in row order (the unshuffled mode): the first share of rows, then the next, ...

    Rows are numbered by a distributed sort of ``order_cols`` (which must be
    a total order), then cut at the cumulative shares of the row count.
    """
    numbered = number_within(df.withColumn("_os_g", F.lit(0)), ["_os_g"], list(order_cols), "_os_k")
    total = numbered.agg(F.max("_os_k").alias("_os_n"))
    with_n = numbered.crossJoin(F.broadcast(total))
    position = (F.col("_os_k") - 1) / F.col("_os_n")
    expr, bound = None, 0.0
    for name, share in shares[:-1]:
        bound += share
        cond = position < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(shares[-1][0])
    label = last if expr is None else expr.otherwise(last)
    return with_n.withColumn(out_col, label).drop("_os_g", "_os_k", "_os_n")


def merge_splits(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of several splits (for example train and validation)."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
