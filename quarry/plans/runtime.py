"""Jobs on GPU kernel timings: preparation, linear and logistic runtime models.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the
``kernel_timings`` and ``model_params`` tables, and returns a DataFrame.
Jobs that save models or logs write them under a fresh folder of the
session's shared work folder (``spark.checkpoint.dir``) unless an output
folder is given.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.schedule import step_decay
from quarry.operators import linear, logistic
from quarry.operators.minibatches import batch_sizes, deal_rows, descend_in_batches
from quarry.operators.prepare import (hash_split, minmax_scale, profile, standard_scale,
                                      threshold_label)
from quarry.operators.sketches import PART, profile_part, stored_profile
from quarry.session import completed_versions, work_path
from quarry.sources import models
from quarry.sources.kernel_timings import (ROW_KEY, distinct_runs, ingest_kernel_timings,
                                           load_clean_timings)
from quarry.sources.tables import KERNEL_PARAMS, read_table
from quarry.streaming.logs import log_stream

SLOW_THRESHOLD = 4.347130011700828
SPLIT_SHARES = [("train", 0.8), ("validation", 0.1), ("test", 0.1)]

__all__ = ["ingest_kernel_timings"]


def _scaled(clean: DataFrame) -> tuple[DataFrame, list]:
    """Clean rows with the fourteen parameters min-max scaled over all of them."""
    scaled = minmax_scale(clean, KERNEL_PARAMS, suffix="_x")
    return scaled, [F.col(f"{c}_x") for c in KERNEL_PARAMS]


# ---------------------------------------------------------------- preparation

def runtime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    raw = read_table(spark, data_dir, "kernel_timings")
    cols = {c: F.col(c) for c in KERNEL_PARAMS + ["Run_time"]}
    return profile(raw, cols)


def runtime_profile_approx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As ``runtime_profile`` with approximate quartiles, from summaries kept in ``out_dir``.

    Called again with the same folder, only files that are new are read.
    """
    out_dir = out_dir or work_path(spark, "runtime_profile")
    columns = {c: F.col(c) for c in KERNEL_PARAMS + ["Run_time"]}

    def add(batch: DataFrame, batch_id: int) -> None:
        profile_part(batch, columns).write.mode("overwrite").parquet(f"{out_dir}/parts/{batch_id}")

    query = (log_stream(spark, data_dir, "kernel_timings").writeStream.foreachBatch(add)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    parts = [f"{out_dir}/parts/{part}" for part in completed_versions(spark, f"{out_dir}/parts")]
    return stored_profile(spark.read.schema(PART).parquet(*parts) if parts else spark.createDataFrame([], PART))


def runtime_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(Run_time) per distinct run; NULL for missing, zero or negative timings."""
    runs = distinct_runs(read_table(spark, data_dir, "kernel_timings"))
    rt = F.col("Run_time")
    return runs.select(F.col(ROW_KEY).alias("row_index"),
                       F.when(rt > 0, F.log(rt)).alias("log_run_time"))


def runtime_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tuning parameter scaled to [0, 1] over all distinct runs."""
    runs = distinct_runs(read_table(spark, data_dir, "kernel_timings")) \
        .select(F.col(ROW_KEY).alias("row_index"), *KERNEL_PARAMS)
    out = minmax_scale(runs, KERNEL_PARAMS, suffix="_scaled")
    return out.select("row_index", *[f"{c}_scaled" for c in KERNEL_PARAMS])


def runtime_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tuning parameter centred and divided by its population deviation."""
    runs = distinct_runs(read_table(spark, data_dir, "kernel_timings")) \
        .select(F.col(ROW_KEY).alias("row_index"), *KERNEL_PARAMS)
    out = standard_scale(runs, KERNEL_PARAMS, suffix="_std", ddof=0)
    return out.select("row_index", *[f"{c}_std" for c in KERNEL_PARAMS])


def runtime_threshold_label(spark: SparkSession, data_dir: str,
                            threshold: float = SLOW_THRESHOLD) -> DataFrame:
    """1 for runs slower than e^threshold, else 0, for runs with a positive timing."""
    runs = distinct_runs(read_table(spark, data_dir, "kernel_timings"))
    rt = F.col("Run_time")
    return (runs.where(rt.isNotNull() & (rt > 0))
                .select(F.col(ROW_KEY).alias("row_index"),
                        threshold_label(F.log(rt), threshold).alias("label")))


def runtime_split(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """train / validation / test (about 80/10/10) from a hash of the row key."""
    runs = distinct_runs(read_table(spark, data_dir, "kernel_timings"))
    return runs.select(F.col(ROW_KEY).alias("row_index"),
                       hash_split(seed, [F.col(ROW_KEY)], SPLIT_SHARES).alias("split"))


def runtime_minibatches(spark: SparkSession, data_dir: str, batch_size: int = 4096,
                        epochs: int = 100, seed: int = 123) -> DataFrame:
    """Rows per (epoch, batch) when valid runs are dealt into shuffled mini-batches."""
    clean = load_clean_timings(spark, data_dir).select("row_index")
    return batch_sizes(deal_rows(clean, "row_index", batch_size, seed), epochs)


# -------------------------------------------------------------- linear model

def _linear_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    scaled, x = _scaled(load_clean_timings(spark, data_dir))
    return scaled, x


def runtime_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted log timing of every valid run under the given linear model."""
    scaled, x = _linear_inputs(spark, data_dir)
    m = models.given_model(spark, data_dir, "runtime_linear")
    w, b = m["W"].ravel(), float(m["b"].ravel()[0])
    return scaled.select("row_index", linear.linear_predict(x, w, b).alias("prediction"))


def runtime_mse_gradient(spark: SparkSession, data_dir: str, lam: float = 10.0) -> DataFrame:
    """Mean squared error and its ridge gradient at the given linear model."""
    scaled, x = _linear_inputs(spark, data_dir)
    m = models.given_model(spark, data_dir, "runtime_linear")
    w, b = m["W"].ravel(), float(m["b"].ravel()[0])
    r = linear.linear_predict(x, w, b) - F.col("log_run_time")
    grads = [F.lit(2.0) * F.avg(xi * r) + F.lit(2.0 * lam * float(wi)) for xi, wi in zip(x, w)]
    return scaled.agg(F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("loss"),
                      F.array(*grads).alias("grad_w"), (F.lit(2.0) * F.avg(r)).alias("grad_b"))


def runtime_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, means, relative error of means and R² of the given linear model."""
    scaled, x = _linear_inputs(spark, data_dir)
    m = models.given_model(spark, data_dir, "runtime_linear")
    pred = linear.linear_predict(x, m["W"].ravel(), float(m["b"].ravel()[0]))
    out = scaled.agg(*linear.regression_metrics(pred, F.col("log_run_time")))
    return out.select("n", "mse", "mean_prediction", "mean_target", "relative_error", "r2")


def runtime_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the given linear model for every value of every tuning parameter.

    ``relative_error`` compares run by run, so errors of opposite sign do not
    cancel as they do in ``runtime_regression_metrics``.  Runs are summed per
    configuration first, which leaves few rows to sort by parameter.
    """
    scaled, x = _linear_inputs(spark, data_dir)
    m = models.given_model(spark, data_dir, "runtime_linear")
    y, prediction = F.col("log_run_time"), F.col("prediction")
    rows = scaled.withColumn("prediction", linear.linear_predict(x, m["W"].ravel(), float(m["b"].ravel()[0])))
    sums = rows.groupBy(*KERNEL_PARAMS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"), F.sum("prediction").alias("p"),
        F.sum((prediction - y) ** 2).alias("squares"), F.sum(F.abs(prediction - y)).alias("errors"))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("parameter"), F.col(c).alias("value")) for c in KERNEL_PARAMS]))
    n = F.sum("n")
    return sums.select(each.alias("g"), "n", "y", "p", "squares", "errors").groupBy("g").agg(
        n.alias("n"), (F.sum("y") / n).alias("mean_target"), (F.sum("p") / n).alias("mean_prediction"),
        (F.sum("squares") / n).alias("mse"), F.try_divide(F.sum("errors") / n, F.sum("y") / n).alias("relative_error"),
    ).select("g.*", "n", "mean_target", "mean_prediction", "mse", "relative_error")


def runtime_linear_fit(spark: SparkSession, data_dir: str, steps: int = 100, lam: float = 10.0,
                       out_dir: str | None = None) -> DataFrame:
    """Full-batch ridge descent from the given weights; one log row per step.

    The loss and gradient of every step come from one moments aggregate, so
    the whole fit costs a single pass over the rows.  The final weights are
    saved as a model table.
    """
    scaled, x = _linear_inputs(spark, data_dir)
    m0 = models.given_model(spark, data_dir, "runtime_linear")
    mom = linear.moments(scaled, x, F.col("log_run_time"))
    rates = step_decay(0.01, 0.99, 10, 0.0001, steps)
    log = linear.descend([mom] * steps, m0["W"].ravel(), float(m0["b"].ravel()[0]), lam, rates)
    final = log[-1]
    out_dir = out_dir or work_path(spark, "runtime_linear_fit")
    models.save_model_table(models.model_frame(spark, "runtime_linear", {
        "W": final["w"].reshape(-1, 1), "b": np.array([final["b"]])}), f"{out_dir}/model")
    rows = [(e["step"], e["lr"], e["loss"], [float(v) for v in e["w"]], float(e["b"])) for e in log]
    return spark.createDataFrame(rows, "step int, lr double, loss double, w array<double>, b double")


def runtime_regression_job(spark: SparkSession, data_dir: str, batch_size: int = 4096,
                           epochs: int = 100, seed: int = 123, lam: float = 10.0,
                           out_dir: str | None = None) -> DataFrame:
    """Log target, min-max features, 80/10/10 split, mini-batch ridge fit, held-out metrics.

    Stages communicate through written tables, as separate runs would: the
    prepared splits (partitioned by split), the fitted model table, the run
    settings and per-step loss log, and finally an evaluation that reads the
    saved model and the saved test split back.
    """
    out_dir = out_dir or work_path(spark, "runtime_regression")
    scaled, _ = _scaled(load_clean_timings(spark, data_dir))
    feats = [f"{c}_x" for c in KERNEL_PARAMS]
    prepared = scaled.select("row_index", *feats, F.col("log_run_time").alias("y"),
                             hash_split(seed, [F.col("row_index")], SPLIT_SHARES).alias("split"))
    prepared.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")

    splits = spark.read.parquet(f"{out_dir}/splits")
    fit_rows = splits.where(F.col("split").isin("train", "validation"))
    deal = deal_rows(fit_rows, "row_index", batch_size, seed)
    # Weights start at 0 and the bias at the mean training target, so the
    # few hundred steps of a small table are spent on the weights.
    b0 = float(fit_rows.agg(F.avg("y")).first()[0])
    w, b, losses = descend_in_batches(deal, feats, "y", np.zeros(len(feats)), b0, lam, epochs)
    models.save_model_table(models.model_frame(spark, "runtime_linear", {
        "W": w.reshape(-1, 1), "b": np.array([b])}), f"{out_dir}/model")
    losses.write.mode("overwrite").parquet(f"{out_dir}/loss")
    spark.createDataFrame(
        [("regression", seed, 0.01, 0.99, 10, batch_size, epochs, epochs * deal.batches, lam, deal.count)],
        "task string, seed int, lr double, lr_decay double, decay_every int, batch_size int, "
        "epochs int, steps int, reg_lambda double, n_rows bigint",
    ).write.mode("overwrite").parquet(f"{out_dir}/settings")
    return evaluate_saved_linear(spark, f"{out_dir}/model", f"{out_dir}/splits")


def evaluate_saved_linear(spark: SparkSession, model_path: str, splits_path: str) -> DataFrame:
    """Held-out metrics of a saved linear model on a saved test split."""
    m = models.arrays_of(models.load_model_table(spark, model_path, "runtime_linear"),
                         "runtime_linear")
    test = spark.read.parquet(splits_path).where(F.col("split") == "test")
    pred = linear.linear_predict([F.col(f"{c}_x") for c in KERNEL_PARAMS], m["W"].ravel(),
                                 float(m["b"].ravel()[0]))
    out = test.agg(*linear.regression_metrics(pred, F.col("y")))
    return out.select("n", "mse", "r2", "mean_prediction", "mean_target", "relative_error")


PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0, 10.0)


def _fit_ridge(rows: DataFrame, penalties: Sequence[float]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, float]]]:
    """Smallest and largest value of every parameter, and for each penalty the best model on parameters scaled by them."""
    ends = rows.agg(*[F.min(c) for c in KERNEL_PARAMS], *[F.max(c) for c in KERNEL_PARAMS]).first()
    low, high = np.array(ends, dtype=float).reshape(2, -1)
    found = linear.moments(rows, _in_range(low, high), F.col("log_run_time"))
    return low, high, [linear.shortest_minimiser(found, penalty) for penalty in penalties]


def _in_range(low: np.ndarray, high: np.ndarray) -> list:
    """Parameters scaled to 0..1 over a given range; one that is constant there becomes 0."""
    return [(F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo)) if hi > lo else F.lit(0.0) for c, lo, hi in zip(KERNEL_PARAMS, low, high)]


def runtime_model_selection(spark: SparkSession, data_dir: str, penalties: Sequence[float] = PENALTIES,
                            out_dir: str | None = None) -> DataFrame:
    """Choose the ridge penalty on validation rows, judge it once on test rows, and save a model of all rows.

    The last digit of the row key makes a row training (0 to 7), validation
    (8) or test (9).  Scaling ranges come from the rows that a model is fitted
    on, so nothing of the rows it is judged by reaches it.  The saved model
    table holds W and b with the ranges ``low`` and ``high``.
    """
    rows = load_clean_timings(spark, data_dir).select("row_index", *KERNEL_PARAMS, "log_run_time").checkpoint()
    digit = F.pmod("row_index", F.lit(10))
    judge = lambda part, low, high, w, b: part.agg(*linear.regression_metrics(
        linear.linear_predict(_in_range(low, high), w, b), F.col("log_run_time"))).first()

    low, high, fits = _fit_ridge(rows.where(digit < 8), penalties)
    validation = linear.moments(rows.where(digit == 8), _in_range(low, high), F.col("log_run_time"))
    errors = [float(validation.loss_and_grad(w, b, 0.0)[0]) for w, b in fits]
    best = min(range(len(penalties)), key=lambda i: (errors[i], penalties[i]))
    low, high, [(w, b)] = _fit_ridge(rows.where(digit < 9), [penalties[best]])
    test = judge(rows.where(digit == 9), low, high, w, b)

    low, high, [(w, b)] = _fit_ridge(rows, [penalties[best]])
    models.save_model_table(models.model_frame(spark, "runtime_linear", {
        "W": w.reshape(-1, 1), "b": np.array([b]), "low": low, "high": high}), f"{out_dir or work_path(spark, 'runtime_model_selection')}/model")
    judged = [(float(p), error, i == best, *([test["mse"], test["r2"], test["relative_error"]] if i == best else [None] * 3))
              for i, (p, error) in enumerate(zip(penalties, errors))]
    return spark.createDataFrame(judged, "penalty double, validation_mse double, chosen boolean, test_mse double, r2 double, relative_error double")


# ------------------------------------------------------------ logistic model

def _logistic_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list, np.ndarray]:
    scaled, x = _scaled(load_clean_timings(spark, data_dir))
    beta = models.given_model(spark, data_dir, "runtime_logistic")["beta"].ravel()
    labelled = scaled.withColumn("label", threshold_label(F.col("log_run_time"), SLOW_THRESHOLD))
    return labelled, x, beta


def runtime_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a slow run and the predicted class under the given model."""
    rows, x, beta = _logistic_inputs(spark, data_dir)
    p = logistic.logistic_probability(x, beta)
    return rows.select("row_index", p.alias("probability"),
                       (p > F.lit(0.5)).cast("int").alias("prediction"))


def runtime_bce_gradient(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Cross-entropy and its gradient (bias last) of the given logistic model."""
    rows, x, beta = _logistic_inputs(spark, data_dir)
    p = logistic.logistic_probability(x, beta)
    return rows.agg(*logistic.bce_columns(x, F.col("label").cast("double"), p, beta, lam))


def runtime_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid runs whose slow-run label the given model predicts."""
    rows, x, beta = _logistic_inputs(spark, data_dir)
    pred = (logistic.logistic_probability(x, beta) > F.lit(0.5)).cast("int")
    correct = F.sum((pred == F.col("label")).cast("long"))
    return rows.agg(F.count(F.lit(1)).alias("n"), correct.alias("correct"),
                    F.try_divide(correct, F.count(F.lit(1))).alias("accuracy"))


def runtime_logistic_fit(spark: SparkSession, data_dir: str, steps: int = 1000,
                         out_dir: str | None = None) -> DataFrame:
    """Full-batch logistic descent from the given coefficients; one log row per step."""
    rows, x, beta0 = _logistic_inputs(spark, data_dir)
    weighted = logistic.weighted_rows(rows, x, F.col("label"))
    rates = step_decay(10.0, 0.99, 5, 0.1, steps)
    log, _ = logistic.fit_logistic(weighted, len(x), beta0, rates, lam=0.0, tol=1e-6)
    out_dir = out_dir or work_path(spark, "runtime_logistic_fit")
    models.save_model_table(models.model_frame(spark, "runtime_logistic",
                                               {"beta": log[-1]["beta"]}), f"{out_dir}/model")
    out = [(e["step"], e["lr"], e["loss"], [float(v) for v in e["beta"]]) for e in log]
    return spark.createDataFrame(out, "step int, lr double, loss double, beta array<double>")


def runtime_classification_job(spark: SparkSession, data_dir: str, steps: int = 1000,
                               seed: int = 123, out_dir: str | None = None) -> DataFrame:
    """Label slow runs, min-max scale, split, fit logistic regression, test accuracy."""
    out_dir = out_dir or work_path(spark, "runtime_classification")
    scaled, x = _scaled(load_clean_timings(spark, data_dir))
    feats = [f"{c}_x" for c in KERNEL_PARAMS]
    prepared = scaled.select(
        "row_index", *feats,
        threshold_label(F.col("log_run_time"), SLOW_THRESHOLD).alias("label"),
        hash_split(seed, [F.col("row_index")], SPLIT_SHARES).alias("split"))
    prepared.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")
    splits = spark.read.parquet(f"{out_dir}/splits")
    x = [F.col(c) for c in feats]
    train = splits.where(F.col("split").isin("train", "validation"))
    weighted = logistic.weighted_rows(train, x, F.col("label"))
    rates = step_decay(10.0, 0.99, 5, 0.1, steps)
    log, loss = logistic.fit_logistic(weighted, len(x), np.zeros(len(x) + 1), rates, lam=0.0, tol=1e-6)
    beta = log[-1]["beta"]
    models.save_model_table(models.model_frame(spark, "runtime_logistic", {"beta": beta}),
                            f"{out_dir}/model")
    spark.createDataFrame([(e["step"], e["lr"], e["loss"]) for e in log],
                          "step int, lr double, loss double") \
        .write.mode("overwrite").parquet(f"{out_dir}/loss")
    test = splits.where(F.col("split") == "test")
    pred = (logistic.logistic_probability(x, beta) > F.lit(0.5)).cast("int")
    return test.agg(F.count(F.lit(1)).alias("n_test"),
                    F.avg((pred == F.col("label")).cast("double")).alias("accuracy")) \
               .withColumn("final_loss", F.lit(loss))


# ------------------------------------------ expected-result SQL (DuckDB dialect)
# Each constant states, over tables registered under their own names, what the
# job of the same purpose returns; the tests compare the Spark jobs with them.

_VALID_RUNS_SQL = """
valid AS (
  SELECT "__index_level_0__" AS row_index, MWG, NWG, KWG, MDIMC, NDIMC, MDIMA, NDIMB, KWI,
         VWM, VWN, STRM, STRN, SA, SB, Run_time AS run_time, ln(Run_time) AS log_run_time
  FROM (SELECT DISTINCT * FROM kernel_timings)
  WHERE Run_time > 0 AND MWG IN (16, 32, 64, 128) AND NWG IN (16, 32, 64, 128)
    AND KWG IN (16, 32) AND MDIMC IN (8, 16, 32) AND NDIMC IN (8, 16, 32)
    AND MDIMA IN (8, 16, 32) AND NDIMB IN (8, 16, 32) AND KWI IN (2, 8)
    AND VWM IN (1, 2, 4, 8) AND VWN IN (1, 2, 4, 8) AND STRM IN (0, 1) AND STRN IN (0, 1)
    AND SA IN (0, 1) AND SB IN (0, 1))"""

_SCALED_SQL = _VALID_RUNS_SQL + """,
s AS (
  SELECT row_index, log_run_time,
    list_value(""" + ", ".join(
    f"({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ())" for c in KERNEL_PARAMS) + """) AS x
  FROM valid)"""

CLEAN_TIMINGS_SQL = "WITH " + _VALID_RUNS_SQL + "\nSELECT * FROM valid"

LOG_TARGET_SQL = """
SELECT DISTINCT "__index_level_0__" AS row_index,
       CASE WHEN Run_time > 0 THEN ln(Run_time) END AS log_run_time
FROM kernel_timings"""

THRESHOLD_LABEL_SQL = """
SELECT DISTINCT "__index_level_0__" AS row_index,
       CAST(ln(Run_time) > 4.347130011700828 AS INTEGER) AS label
FROM kernel_timings WHERE Run_time > 0"""

MINMAX_SCALE_SQL = """
WITH runs AS (SELECT DISTINCT * FROM kernel_timings)
SELECT "__index_level_0__" AS row_index, """ + ", ".join(
    f"CAST({c} - min({c}) OVER () AS DOUBLE) / nullif(max({c}) OVER () - min({c}) OVER (), 0)"
    f" AS {c}_scaled" for c in KERNEL_PARAMS) + "\nFROM runs"

STANDARD_SCALE_SQL = """
WITH runs AS (SELECT DISTINCT * FROM kernel_timings)
SELECT "__index_level_0__" AS row_index, """ + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / "
    f"stddev_pop({c}) OVER () END AS {c}_std" for c in KERNEL_PARAMS) + "\nFROM runs"

LINEAR_SCORES_SQL = "WITH " + _SCALED_SQL + """,
m AS (SELECT (SELECT "values" FROM model_params WHERE model = 'runtime_linear' AND name = 'W') AS w,
             (SELECT "values"[1] FROM model_params WHERE model = 'runtime_linear' AND name = 'b') AS b)
SELECT row_index, list_sum(list_transform(range(1, 15), lambda i: x[i] * w[i])) + b AS prediction
FROM s, m"""

REGRESSION_METRICS_SQL = "WITH " + _SCALED_SQL + """,
m AS (SELECT (SELECT "values" FROM model_params WHERE model = 'runtime_linear' AND name = 'W') AS w,
             (SELECT "values"[1] FROM model_params WHERE model = 'runtime_linear' AND name = 'b') AS b),
p AS (SELECT log_run_time AS y,
             list_sum(list_transform(range(1, 15), lambda i: x[i] * w[i])) + b AS pred FROM s, m)
SELECT count(*) AS n, avg((pred - y) ^ 2) AS mse, avg(pred) AS mean_prediction,
       avg(y) AS mean_target, abs(avg(pred) - avg(y)) / avg(y) AS relative_error,
       1 - avg((pred - y) ^ 2) / var_pop(y) AS r2
FROM p"""

LOGISTIC_SCORES_SQL = "WITH " + _SCALED_SQL + """,
m AS (SELECT "values" AS beta FROM model_params WHERE model = 'runtime_logistic' AND name = 'beta'),
p AS (SELECT row_index, 1 / (1 + exp(-(list_sum(list_transform(range(1, 15), lambda i: x[i] * beta[i]))
                                          + beta[15]))) AS probability FROM s, m)
SELECT row_index, probability, CAST(probability > 0.5 AS INTEGER) AS prediction FROM p"""

ACCURACY_SQL = "WITH " + _SCALED_SQL + """,
m AS (SELECT "values" AS beta FROM model_params WHERE model = 'runtime_logistic' AND name = 'beta'),
p AS (SELECT CAST(log_run_time > 4.347130011700828 AS INTEGER) AS label,
             CAST(1 / (1 + exp(-(list_sum(list_transform(range(1, 15), lambda i: x[i] * beta[i]))
                                  + beta[15]))) > 0.5 AS INTEGER) AS prediction FROM s, m)
SELECT count(*) AS n, sum(CAST(prediction = label AS BIGINT)) AS correct,
       avg(CAST(prediction = label AS DOUBLE)) AS accuracy
FROM p"""

PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25,
       quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       CAST(max({c}) AS DOUBLE) AS max FROM kernel_timings"""
    for c in KERNEL_PARAMS + ["Run_time"])

MSE_GRADIENT_SQL = "WITH " + _SCALED_SQL + """,
m AS (SELECT (SELECT "values" FROM model_params WHERE model = 'runtime_linear' AND name = 'W') AS w,
             (SELECT "values"[1] FROM model_params WHERE model = 'runtime_linear' AND name = 'b') AS b),
r AS (SELECT x, w, list_sum(list_transform(range(1, 15), lambda i: x[i] * w[i])) + b - log_run_time AS r
      FROM s, m)
SELECT count(*) AS n, avg(r * r) AS loss, list_value(""" + ", ".join(
    f"2 * avg(x[{i}] * r) + 20 * any_value(w[{i}])" for i in range(1, 15)) + """) AS grad_w,
       2 * avg(r) AS grad_b
FROM r"""

BCE_GRADIENT_SQL = "WITH " + _SCALED_SQL + """,
m AS (SELECT "values" AS beta FROM model_params WHERE model = 'runtime_logistic' AND name = 'beta'),
p AS (SELECT x, CAST(log_run_time > 4.347130011700828 AS DOUBLE) AS y,
             1 / (1 + exp(-(list_sum(list_transform(range(1, 15), lambda i: x[i] * beta[i])) + beta[15]))) AS p
      FROM s, m),
q AS (SELECT *, least(greatest(p, 1e-15), 1 - 1e-15) AS q FROM p)
SELECT count(*) AS n, -avg(y * ln(q) + (1 - y) * ln(1 - q)) AS loss,
       list_value(""" + ", ".join(f"avg(x[{i}] * (p - y))" for i in range(1, 15)) + """, avg(p - y)) AS grad
FROM q"""

MINIBATCHES_SQL = "WITH " + _VALID_RUNS_SQL + """,
n AS (SELECT count(*) AS n, CAST(ceil(count(*) / 4096) AS BIGINT) AS nb FROM valid),
e AS (SELECT CAST(range AS INTEGER) AS epoch FROM range(0, 100)),
b AS (SELECT CAST(range AS INTEGER) AS batch_id FROM range(0, (SELECT nb FROM n)))
SELECT epoch, batch_id,
       CASE WHEN batch_id < (SELECT nb FROM n) - 1 THEN 4096
            ELSE (SELECT n - 4096 * (nb - 1) FROM n) END AS n_rows
FROM e, b"""


def kernel_config_summary(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per distinct tuning configuration: runs, mean, deviation and median of the log timing.

    A configuration recurs with different timings; this table ranks
    configurations by their typical speed.  One grouped aggregate with
    map-side combine; the median is approximate (``percentile_approx``).
    """
    clean = load_clean_timings(spark, data_dir)
    y = F.col("log_run_time")
    return clean.groupBy(*KERNEL_PARAMS).agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg(y).alias("mean_log_run_time"),
        F.stddev_samp(y).alias("std_log_run_time"),
        F.percentile_approx(y, 0.5, accuracy).alias("median_log_run_time"))


CONFIG_SUMMARY_SQL = "WITH " + _VALID_RUNS_SQL + """
SELECT """ + ", ".join(KERNEL_PARAMS) + """, count(*) AS n_runs, avg(log_run_time) AS mean_log_run_time,
       stddev_samp(log_run_time) AS std_log_run_time, quantile_disc(log_run_time, 0.5) AS median_log_run_time
FROM valid GROUP BY ALL"""


def _linear_fit_sql(steps: int = 100, lam: float = 10.0) -> str:
    d = len(KERNEL_PARAMS)
    sxx = "list_value(" + ", ".join(
        "list_value(" + ", ".join(f"sum(x[{i}] * x[{j}])" for j in range(1, d + 1)) + ")"
        for i in range(1, d + 1)) + ")"
    sx = "list_value(" + ", ".join(f"sum(x[{i}])" for i in range(1, d + 1)) + ")"
    sxy = "list_value(" + ", ".join(f"sum(x[{i}] * log_run_time)" for i in range(1, d + 1)) + ")"
    return "WITH RECURSIVE " + _SCALED_SQL + f""",
mm AS (SELECT CAST(count(*) AS DOUBLE) AS n, {sxx} AS sxx, {sx} AS sx, {sxy} AS sxy,
              sum(log_run_time) AS sy, sum(log_run_time * log_run_time) AS syy FROM s),
m0 AS (SELECT (SELECT "values" FROM model_params WHERE model = 'runtime_linear' AND name = 'W') AS w,
              (SELECT "values"[1] FROM model_params WHERE model = 'runtime_linear' AND name = 'b') AS b),
fit(step, lr, loss, w, b) AS (
  SELECT 0, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), w, b FROM m0
  UNION ALL
  SELECT f.step + 1,
         greatest(0.0001, 0.01 * power(0.99, floor(f.step / 10))),
         (list_dot_product(f.w, list_transform(range(1, {d + 1}), lambda i: list_dot_product(mm.sxx[i], f.w)))
          + 2 * f.b * list_dot_product(f.w, mm.sx) + mm.n * f.b * f.b
          - 2 * list_dot_product(f.w, mm.sxy) - 2 * f.b * mm.sy + mm.syy) / mm.n,
         list_transform(range(1, {d + 1}), lambda i: f.w[i] - greatest(0.0001, 0.01 * power(0.99, floor(f.step / 10)))
           * (2 * (list_dot_product(mm.sxx[i], f.w) + f.b * mm.sx[i] - mm.sxy[i]) / mm.n + {2 * lam} * f.w[i])),
         f.b - greatest(0.0001, 0.01 * power(0.99, floor(f.step / 10)))
           * 2 * (list_dot_product(f.w, mm.sx) + mm.n * f.b - mm.sy) / mm.n
  FROM fit f, mm WHERE f.step < {steps})
SELECT CAST(step AS INTEGER) AS step, lr, loss, w, b FROM fit WHERE step >= 1"""


LINEAR_FIT_SQL = _linear_fit_sql()

ERROR_REPORT_SQL = "WITH p AS (" + LINEAR_SCORES_SQL + "), v AS (" + CLEAN_TIMINGS_SQL + """),
r AS (SELECT v.*, p.prediction FROM v JOIN p ON v.row_index = p.row_index),
u AS (UNPIVOT r ON """ + ", ".join(KERNEL_PARAMS) + """ INTO NAME parameter VALUE value)
SELECT parameter, value, count(*) AS n, avg(log_run_time) AS mean_target, avg(prediction) AS mean_prediction,
       avg((prediction - log_run_time) ** 2) AS mse,
       avg(abs(prediction - log_run_time)) / nullif(avg(log_run_time), 0) AS relative_error
FROM u GROUP BY ALL"""
