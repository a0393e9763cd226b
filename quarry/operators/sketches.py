"""Column profiles that are stored and grow with their table.

A profile's part holds, for each column, what later parts can be merged with:
the count, mean, sum of squared deviations, smallest and largest value, and a
quantile sketch.  New files are summarised alone; old ones are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.prepare import QUARTILE_NAMES, QUARTILES

SKETCH_SIZE = 1000  # values that a sketch keeps; ranks are then off by less than 0.5 per cent of the count
PART = "column string, count long, mean double, squares double, min double, max double, sketch binary"


def profile_part(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """What a stored profile needs to know of ``df``, as rows of ``PART``, from one aggregate."""
    def summary(name: str, value: Column) -> Column:
        value = value.cast("double")
        return F.struct(F.lit(name).alias("column"), F.count(value).alias("count"), F.avg(value).alias("mean"),
                        (F.var_pop(value) * F.count(value)).alias("squares"), F.min(value).alias("min"), F.max(value).alias("max"),
                        F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))

    return df.agg(F.array(*[summary(name, value) for name, value in columns.items()]).alias("parts")).select(F.inline("parts"))


def stored_profile(parts: DataFrame) -> DataFrame:
    """The profile of all parts together; q25, q50 and q75 are values of the column near the wanted rank."""
    n, every = F.col("count"), Window.partitionBy("column")
    mean = F.try_divide(F.sum(n * F.col("mean")).over(every), F.sum(n).over(every))
    filled = parts.where("count > 0").withColumn("whole", mean).groupBy("column").agg(
        F.sum(n).alias("count"), F.max("whole").alias("mean"),
        F.sqrt(F.try_divide(F.sum(F.col("squares") + n * (F.col("mean") - F.col("whole")) ** 2), F.sum(n) - 1)).alias("std"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch").alias("sketch"))
    at = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUARTILES)))
    quartiles = filled.withColumn("at", at).select("column", "count", "mean", "std", "min", *[F.col("at")[i].alias(q) for i, q in enumerate(QUARTILE_NAMES)], "max")
    return parts.select("column").distinct().join(quartiles, "column", "left").withColumn("count", F.coalesce("count", F.lit(0)))
