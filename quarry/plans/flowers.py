"""Flower-species jobs: standardisation, one-hot targets, splits and two classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import mlp
from quarry.operators.prepare import hash_split, one_hot, standard_scale
from quarry.session import work_path
from quarry.sources import models
from quarry.sources.tables import FLOWER_MEASURES, read_table

MODEL = "flower_mlp"
N_CLASSES = 3
TEST_SHARE = 0.2
SEED = 42


def distinct_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_samples").dropDuplicates(["row_id"])


def complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in FLOWER_MEASURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def flower_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements standardised with mean and population deviation over all distinct rows."""
    flowers = distinct_flowers(spark, data_dir)
    out = standard_scale(flowers, FLOWER_MEASURES, suffix="", ddof=0)
    return out.select("row_id", *FLOWER_MEASURES, "target")


def flower_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot species; fails unless the species are exactly 0..k−1."""
    flowers = distinct_flowers(spark, data_dir).select("row_id", "target")
    return one_hot(flowers, "target").select("row_id", "one_hot")


def split_column(seed: int = SEED, test_share: float = TEST_SHARE):
    return hash_split(seed, [F.col("row_id")], [("train", 1 - test_share), ("test", test_share)])


def flower_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return distinct_flowers(spark, data_dir).select("row_id", split_column(seed).alias("split"))


def _scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete(flower_standard_scale(spark, data_dir))


def flower_mlp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network outputs and the predicted species of every complete standardised flower."""
    w = models.given_model(spark, data_dir, MODEL)
    rows = _scored_rows(spark, data_dir)
    outputs = F.array(*mlp.forward_columns([F.col(c) for c in FLOWER_MEASURES], w))
    scored = rows.select("row_id", outputs.alias("outputs"))
    return scored.select("row_id", "outputs", mlp.rounded_argmax(F.col("outputs")).alias("predicted"))


def flower_mlp_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed back-propagation deltas of every array at the given weights."""
    w = models.given_model(spark, data_dir, MODEL)
    rows = mlp.weighted_rows(_scored_rows(spark, data_dir), [F.col(c) for c in FLOWER_MEASURES],
                             F.col("target"), N_CLASSES)
    net = mlp.Backprop(rows, len(FLOWER_MEASURES), N_CLASSES)
    try:
        _, deltas = net.deltas(w)
    finally:
        net.release()
    return spark.createDataFrame([(n, [float(v) for v in deltas[n].ravel()]) for n in mlp.ARRAY_NAMES],
                                 "name string, delta array<double>")


def flower_mlp_fit(spark: SparkSession, data_dir: str, epochs: int = 1000, lr: float = 0.1,
                   out_dir: str | None = None) -> DataFrame:
    """Full-batch training from the given weights; one loss row per epoch; final weights saved."""
    w0 = models.given_model(spark, data_dir, MODEL)
    rows = mlp.weighted_rows(_scored_rows(spark, data_dir), [F.col(c) for c in FLOWER_MEASURES],
                             F.col("target"), N_CLASSES)
    net = mlp.Backprop(rows, len(FLOWER_MEASURES), N_CLASSES)
    try:
        losses, w = net.fit(w0, epochs, lr)
    finally:
        net.release()
    out_dir = out_dir or work_path(spark, "flower_mlp_fit")
    models.save_model_table(models.model_frame(spark, MODEL, w), f"{out_dir}/model")
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], "epoch int, loss double")


def flower_mlp_job(spark: SparkSession, data_dir: str, epochs: int = 1000, lr: float = 0.1,
                   seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Standardise complete rows, hold out 20%, train from the given weights, test accuracy."""
    w0 = models.given_model(spark, data_dir, MODEL)
    rows = complete(distinct_flowers(spark, data_dir))
    scaled = standard_scale(rows, FLOWER_MEASURES, suffix="", ddof=0) \
        .withColumn("split", split_column(seed))
    x = [F.col(c) for c in FLOWER_MEASURES]
    train = mlp.weighted_rows(scaled.where(F.col("split") == "train"), x, F.col("target"), N_CLASSES)
    net = mlp.Backprop(train, len(x), N_CLASSES)
    try:
        losses, w = net.fit(w0, epochs, lr)
        n_train = int(round(net.blocks.total(lambda b: np.array([b["w"].sum()]), 1)[0]))
    finally:
        net.release()
    out_dir = out_dir or work_path(spark, "flower_mlp_job")
    models.save_model_table(models.model_frame(spark, MODEL, w), f"{out_dir}/model")
    predicted = mlp.rounded_argmax(F.array(*mlp.forward_columns(x, w)))
    test = scaled.where(F.col("split") == "test")
    return test.agg(F.count(F.lit(1)).alias("n_test"),
                    F.avg((predicted == F.col("target")).cast("double")).alias("accuracy")) \
               .select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "accuracy",
                       F.lit(losses[-1]).alias("final_loss"))


def flower_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5, epochs: int = 1000,
                            lr: float = 12.0) -> DataFrame:
    """Cross-validate the flower network: per fold, accuracy on its rows after training on all others.

    Measurements are scaled on training rows only, and updates are averaged
    over them, so that the same rate suits tables of any size.
    """
    w0 = models.given_model(spark, data_dir, MODEL)
    rows = complete(distinct_flowers(spark, data_dir))
    fold = F.pmod("row_id", F.lit(folds))
    weighted = rows.groupBy(*FLOWER_MEASURES, "target", fold.alias("fold")).agg(F.count(F.lit(1)).alias("w"))
    classes = F.array(*[(F.col("target") == k).cast("double") for k in range(N_CLASSES)])
    net = mlp.FoldedBackprop(weighted.select(F.array(*FLOWER_MEASURES).alias("x"), classes.alias("y"), "w", "fold"),
                             len(FLOWER_MEASURES), N_CLASSES, folds)
    try:
        losses, weights = net.fit(w0, epochs, lr)
        tested = net.score(weights)
    finally:
        net.release()
    out = [(f, int(net.n_train[f]), int(n), float(hits / n), float(losses[f]) if net.n_train[f] else None)
           for f, (n, hits) in enumerate(tested) if n]
    return spark.createDataFrame(out, "fold int, n_train long, n_test long, accuracy double, final_loss double")


def flower_deep_mlp(spark: SparkSession, data_dir: str, max_iter: int = 1000, seed: int = SEED
                    ) -> DataFrame:
    """Two hidden layers of 10 and a softmax output, trained with MLlib (sigmoid, L-BFGS)."""
    rows = complete(flower_standard_scale(spark, data_dir)).withColumn("split", split_column(seed))
    data = rows.select(array_to_vector(F.array(*[F.col(c) for c in FLOWER_MEASURES])).alias("features"),
                       F.col("target").cast("double").alias("label"), "split")
    layers = [len(FLOWER_MEASURES), 10, 10, N_CLASSES]
    clf = MultilayerPerceptronClassifier(layers=layers, maxIter=max_iter, seed=seed, blockSize=128)
    model = clf.fit(data.where(F.col("split") == "train"))
    summary = model.summary()
    history = summary.objectiveHistory
    test = model.transform(data.where(F.col("split") == "test"))
    accuracy = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return spark.createDataFrame(
        [(len(layers), int(summary.totalIterations), float(history[-1]), float(accuracy))],
        "n_layers int, n_iter int, final_loss double, accuracy double")


# ------------------------------------------ expected-result SQL (DuckDB dialect)

STANDARD_SCALE_SQL = """
WITH f AS (SELECT DISTINCT * FROM flower_samples)
SELECT row_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in FLOWER_MEASURES) + """,
       target
FROM f"""

ONE_HOT_SQL = """
WITH f AS (SELECT DISTINCT row_id, target FROM flower_samples),
k AS (SELECT count(DISTINCT target) AS k FROM f)
SELECT row_id, list_transform(range(0, k), lambda i: CAST(i = target AS INTEGER)) AS one_hot FROM f, k"""

MLP_SCORES_SQL = "WITH std AS (" + STANDARD_SCALE_SQL + """),
r AS (SELECT * FROM std WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
        AND petal_length IS NOT NULL AND petal_width IS NOT NULL),
m AS (SELECT max(CASE WHEN name = 'W1' THEN "values" END) AS w1, max(CASE WHEN name = 'b1' THEN "values" END) AS b1,
             max(CASE WHEN name = 'W2' THEN "values" END) AS w2, max(CASE WHEN name = 'b2' THEN "values" END) AS b2
      FROM model_params WHERE model = 'flower_mlp'),
h AS (SELECT row_id, w2, b2, list_transform(range(0, 10), lambda j: 1 / (1 + exp(-(b1[j + 1]
          + sepal_length * w1[j + 1] + sepal_width * w1[10 + j + 1]
          + petal_length * w1[20 + j + 1] + petal_width * w1[30 + j + 1])))) AS h
      FROM r, m),
o AS (SELECT row_id, list_transform(range(0, 3), lambda k: 1 / (1 + exp(-(b2[k + 1]
          + list_sum(list_transform(range(0, 10), lambda j: h[j + 1] * w2[3 * j + k + 1])))))) AS outputs
      FROM h)
SELECT row_id, outputs,
       CAST(list_position(list_transform(outputs, lambda v: round_even(v, 0)),
                          list_max(list_transform(outputs, lambda v: round_even(v, 0)))) - 1 AS INTEGER) AS predicted
FROM o"""
