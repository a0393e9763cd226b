"""Regression and classification of order-line net charges.

The net charge of a line is extendedprice·(1 − discount)·(1 + tax).  The
jobs learn its logarithm (or whether it is above average) from four scaled
line features, with a reproducible hash split on the line's key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.schedule import step_decay
from quarry.operators import linear, logistic
from quarry.operators.prepare import hash_split, minmax_scale, profile
from quarry.sources.tables import read_table

FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
KEY = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"]
TEST_SHARE = 0.1


def net_charge() -> Column:
    return F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount")) * (F.lit(1.0) + F.col("l_tax"))


def charge_rows(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """Lines with all four features and a positive charge: scaled x, y = ln(charge), split."""
    lines = read_table(spark, data_dir, "lineitem")
    kept = lines.where(F.greatest(*[F.col(c).isNull() for c in FEATURES]) == F.lit(False))
    kept = kept.withColumn("charge", net_charge()).where(F.col("charge") > 0)
    scaled = minmax_scale(kept, FEATURES, suffix="_x")
    return scaled.select(*[f"{c}_x" for c in FEATURES], F.log("charge").alias("y"),
                         hash_split(seed, [F.col(k) for k in KEY],
                                    [("train", 1 - TEST_SHARE), ("test", TEST_SHARE)]).alias("split"))


def lineitem_charge_regression(spark: SparkSession, data_dir: str, steps: int = 200,
                               lr: float = 0.3, seed: int = 123) -> DataFrame:
    """Full-batch descent from zero on the log charge; held-out n, mse, r2, mean, relative error.

    The 200 steps are replayed from one moments aggregate of the training rows.
    """
    rows = charge_rows(spark, data_dir, seed).cache()
    x = [F.col(f"{c}_x") for c in FEATURES]
    mom = linear.moments(rows.where(F.col("split") == "train"), x, F.col("y"))
    log = linear.descend([mom] * steps, np.zeros(len(x)), 0.0, 0.0, [lr] * steps)
    w, b = log[-1]["w"], log[-1]["b"]
    pred = linear.linear_predict(x, w, b)
    out = rows.where(F.col("split") == "test").agg(*linear.regression_metrics(pred, F.col("y"))) \
              .select("n", "mse", "r2", "mean_prediction", "relative_error")
    found = out.collect()
    rows.unpersist()
    return spark.createDataFrame(found, out.schema)


def lineitem_charge_classification(spark: SparkSession, data_dir: str, steps: int = 1000,
                                   seed: int = 123) -> DataFrame:
    """Label charges above the mean, fit logistic regression from zero, test accuracy."""
    rows = charge_rows(spark, data_dir, seed)
    rows = rows.crossJoin(F.broadcast(rows.agg(F.avg("y").alias("_mean_y")))) \
               .withColumn("label", (F.col("y") > F.col("_mean_y")).cast("int"))
    x = [F.col(f"{c}_x") for c in FEATURES]
    rows = rows.select(F.array(*x).alias("x"), F.col("label").cast("double").alias("y"), "split").cache()
    train, x = rows.where(F.col("split") == "train"), [F.col("x")[i] for i in range(len(x))]
    beta = logistic.fit_logistic_by_cells(train, len(x), step_decay(10.0, 0.99, 5, 0.1, steps))
    p = logistic.logistic_probability(x, beta)
    loss = train.agg(*logistic.bce_columns(x, F.col("y"), p, beta, 0.0)).first()["loss"]
    found = rows.where(F.col("split") == "test").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(((p > F.lit(0.5)).cast("double") == F.col("y")).cast("double")).alias("accuracy")).first()
    rows.unpersist()
    return spark.createDataFrame([(found["n_test"], found["accuracy"], loss)], "n_test bigint, accuracy double, final_loss double")


def lineitem_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of the features and the charge."""
    lines = read_table(spark, data_dir, "lineitem")
    cols = {c: F.col(c) for c in FEATURES}
    cols["charge"] = net_charge()
    return profile(lines, cols)


# Expected-result SQL (DuckDB dialect) for the profile job, over the ``lineitem`` table.
FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT {expr} AS v FROM lineitem)"""
    for name, expr in [("l_quantity", "l_quantity"), ("l_extendedprice", "l_extendedprice"),
                       ("l_discount", "l_discount"), ("l_tax", "l_tax"),
                       ("charge", "l_extendedprice * (1 - l_discount) * (1 + l_tax)")])
