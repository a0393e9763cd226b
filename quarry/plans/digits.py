"""Digit-image jobs: decoding, pixel covariance, PCA, k-means, Gaussian mixtures.

Images are decoded once per job, the 784-pixel vectors of the training split
are cached as dense blocks, and every model-fitting pass returns only
model-sized sums.  Coordinates on the six principal components are computed
in Arrow batches with the broadcast component matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.blocks import RowBlocks
from quarry.functions.random import standard_normal
from quarry.operators import mixture
from quarry.operators.encoder import embed_images
from quarry.operators.reduction import (PCAModel, covariance_pairs, map_vectors,
                                        mean_and_covariance, pca_from_covariance, pca_rows, project)
from quarry.session import shuffle_partitions, work_path
from quarry.sources import models
from quarry.sources.arrow_datasets import read_dataset, write_dataset
from quarry.sources.images import SIDE, encoded_images, ingest_digit_images
from quarry.sources.tables import read_table

PIXELS = SIDE * SIDE
DIM = 6
K = 10
EM_ROUNDS = 100
SEED = 42
DOUBLES = T.ArrayType(T.DoubleType())

__all__ = ["ingest_digit_images"]


def digit_dataset_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the decoded images as an Arrow dataset folder for training scripts, and load its splits."""
    path = f"{out_dir or work_path(spark, 'digit_dataset')}/dataset"
    write_dataset(encoded_images(spark, data_dir).repartition(shuffle_partitions(spark)), path, unsigned=["image2D", "image1D"])
    return read_dataset(spark, path).select("image_id", "label", "split", "image2D", "image1D")


def train_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    imgs = encoded_images(spark, data_dir).where(F.col("split") == "train")
    return imgs.select("image_id", "label", F.col("image1D").alias("x"))


def moments_of(train: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, sample covariance) of the ``x`` pixel vectors of a frame."""
    blocks = RowBlocks(train, {"x": PIXELS})
    try:
        return mean_and_covariance(blocks, "x", PIXELS)
    finally:
        blocks.release()


def pixel_moments(spark: SparkSession, data_dir: str) -> tuple[int, np.ndarray, np.ndarray]:
    return moments_of(train_pixels(spark, data_dir))


def fit_pca(spark: SparkSession, data_dir: str, dim: int = DIM) -> PCAModel:
    _, mean, cov = pixel_moments(spark, data_dir)
    return pca_from_covariance(cov, mean, dim)


def digit_pixel_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, mean, cov = pixel_moments(spark, data_dir)
    return covariance_pairs(spark, mean, cov)


def digit_pca_fit(spark: SparkSession, data_dir: str, dim: int = DIM, out_dir: str | None = None) -> DataFrame:
    """Six principal components of the training pixels; saved as a model table."""
    model = fit_pca(spark, data_dir, dim)
    out_dir = out_dir or work_path(spark, "digit_pca")
    models.save_model_table(models.model_frame(spark, "digit_pca", {
        "components": model.components, "mean": model.mean, "eigenvalues": model.eigenvalues}),
        f"{out_dir}/model")
    return pca_rows(spark, model)


def pixels_and_components(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PCAModel]:
    """Every decoded image with its pixels ``x``, and the components of the training ones; decodes once."""
    imgs = encoded_images(spark, data_dir).select("image_id", "label", "split", F.col("image1D").alias("x")).checkpoint()
    _, mean, cov = moments_of(imgs.where(F.col("split") == "train"))
    return imgs, pca_from_covariance(cov, mean, DIM)


def coords_of(spark: SparkSession, data_dir: str, model: PCAModel | None = None) -> DataFrame:
    """Every decoded image with label, split and its six principal coordinates."""
    if model is None:
        imgs, model = pixels_and_components(spark, data_dir)
    else:
        imgs = encoded_images(spark, data_dir).select("image_id", "label", "split", F.col("image1D").alias("x"))
    return project(imgs, "x", model, ["image_id", "label", "split"])


def digit_pca_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return coords_of(spark, data_dir)


def digit_pca_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """coords·C + mean per image (784 values) and its squared error against the pixels."""
    imgs, model = pixels_and_components(spark, data_dir)
    mean, comps = model.mean, model.components

    def rebuild(x: np.ndarray) -> dict:
        recon = ((x - mean) @ comps.T) @ comps + mean
        return {"reconstruction": recon, "squared_error": ((recon - x) ** 2).sum(axis=1)}

    return map_vectors(imgs, "x", PIXELS, ["image_id"],
                       {"reconstruction": DOUBLES, "squared_error": T.DoubleType()}, rebuild)


def train_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return coords_of(spark, data_dir).where(F.col("split") == "train")


def kmeans_centres(coords: DataFrame, blocks: RowBlocks, k: int = K, seed: int = SEED) -> np.ndarray:
    start = mixture.kmeans_start(coords, "coords", k, seed)
    return mixture.kmeans_fixed_point(blocks, "coords", start)


def digit_kmeans(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Ten clusters of the training coordinates at a fixed point of Lloyd's iteration."""
    coords = train_coords(spark, data_dir).cache()
    blocks = RowBlocks(coords, {"coords": DIM})
    try:
        centres = kmeans_centres(coords, blocks, k, seed)
    finally:
        blocks.release()
    out = map_vectors(coords, "coords", DIM, ["image_id"],
                      {"cluster": T.IntegerType(), "centre": DOUBLES}, mixture.label_of(centres))
    return out


def init_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixture.init_from_labels(train_coords(spark, data_dir), "coords", "label", DIM)


def digit_gmm_init(spark: SparkSession, data_dir: str) -> DataFrame:
    return init_table(spark, data_dir)


def _start_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, mixture.Mixture]:
    coords = train_coords(spark, data_dir).cache()
    start = mixture.mixture_of(mixture.init_from_labels(coords, "coords", "label", DIM).collect(), DIM)
    # A label with too few images has a singular covariance: it gets the 1e-6 ridge.
    return coords, mixture.regularised(start)


def digit_gaussian_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln density of each training image's coordinates under each initial component."""
    coords, start = _start_model(spark, data_dir)
    schema = T.StructType([T.StructField("image_id", T.LongType()),
                           T.StructField("component", T.IntegerType()),
                           T.StructField("log_density", T.DoubleType())])

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["coords"].map(np.asarray).to_numpy())
            logp = mixture.log_densities(x, start)
            k = logp.shape[1]
            yield pd.DataFrame({"image_id": np.repeat(pdf["image_id"].to_numpy(), k),
                                "component": np.tile(np.arange(k, dtype=np.int32), len(pdf)),
                                "log_density": logp.ravel()})

    return coords.select("image_id", "coords").mapInPandas(run, schema)


def digit_gmm_e_step(spark: SparkSession, data_dir: str) -> DataFrame:
    coords, start = _start_model(spark, data_dir)
    return map_vectors(coords, "coords", DIM, ["image_id"], {"responsibilities": DOUBLES},
                       lambda x: {"responsibilities": mixture.responsibilities(x, start)[0]})


def digit_gmm_m_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, weighted means and covariances (about the new means, plus 1e-6·I)."""
    coords, start = _start_model(spark, data_dir)
    blocks = RowBlocks(coords, {"coords": DIM})
    try:
        model, _, nk = mixture.em_round(blocks, "coords", start)
    finally:
        blocks.release()
    return _components_frame(spark, model, extra={"n_k": nk}, with_n=True)


def _components_frame(spark, model: mixture.Mixture, extra: dict | None = None,
                      with_n: bool = False, log_likelihood: float | None = None) -> DataFrame:
    rows = []
    for k in range(len(model.weights)):
        row = [k]
        if with_n:
            row.append(float(extra["n_k"][k]))
        row += [float(model.weights[k]), [float(v) for v in model.means[k]],
                [float(v) for v in model.covs[k].ravel()]]
        if log_likelihood is not None:
            row.append(float(log_likelihood))
        rows.append(tuple(row))
    schema = "component int, " + ("n_k double, " if with_n else "") + \
        "weight double, mean array<double>, covariance array<double>" + \
        (", log_likelihood double" if log_likelihood is not None else "")
    return spark.createDataFrame(rows, schema)


def fit_digit_mixture(coords: DataFrame, rounds: int = EM_ROUNDS, seed: int = SEED, dim: int = DIM
                      ) -> tuple[mixture.Mixture, float]:
    """k-means start, per-cluster initial parameters, then exactly ``rounds`` EM rounds."""
    blocks = RowBlocks(coords, {"coords": dim})
    try:
        centres = kmeans_centres(coords, blocks, K, seed)
        labelled = map_vectors(coords, "coords", dim, ["image_id"],
                               {"cluster": T.IntegerType(), "centre": DOUBLES}, mixture.label_of(centres))
        labelled = labelled.join(coords.select("image_id", "coords"), "image_id")
        start_rows = mixture.init_from_labels(labelled, "coords", "cluster", dim).collect()
        start = mixture.mixture_of(start_rows, dim)
        # A one-row cluster has no sample covariance: count it as singular (zero).
        start = mixture.regularised(start)
        return mixture.fit_mixture(blocks, "coords", start, rounds)
    finally:
        blocks.release()


def digit_gmm_fit(spark: SparkSession, data_dir: str, rounds: int = EM_ROUNDS,
                  out_dir: str | None = None) -> DataFrame:
    """Ten-component mixture of the training coordinates; saved as a model table."""
    coords = train_coords(spark, data_dir).cache()
    model, ll = fit_digit_mixture(coords, rounds)
    out_dir = out_dir or work_path(spark, "digit_gmm")
    models.save_model_table(models.model_frame(spark, "digit_gmm", {
        "weights": model.weights, "means": model.means, "covariances": model.covs}), f"{out_dir}/model")
    return _components_frame(spark, model, log_likelihood=ll)


def digit_gmm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most responsible initial component (lowest on ties) for every decoded image."""
    coords = coords_of(spark, data_dir)
    start = mixture.regularised(mixture.mixture_of(mixture.init_from_labels(
        coords.where(F.col("split") == "train"), "coords", "label", DIM).collect(), DIM))

    def predict(x: np.ndarray) -> dict:
        gamma, _ = mixture.responsibilities(x, start)
        best = np.argmax(gamma, axis=1)
        return {"component": best.astype(np.int32), "probability": gamma[np.arange(len(x)), best]}

    return map_vectors(coords, "coords", DIM, ["image_id"],
                       {"component": T.IntegerType(), "probability": T.DoubleType()}, predict)


def davies_bouldin_of(df: DataFrame, col: str, width: int, label_col: str) -> tuple[int, float]:
    labels = [r[0] for r in df.select(label_col).distinct().collect()]
    blocks = RowBlocks(df, {col: width, label_col: 0})
    try:
        return len(labels), mixture.davies_bouldin(blocks, col, label_col, labels)
    finally:
        blocks.release()


def digit_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin score of the raw training pixels with the label as the cluster."""
    n, score = davies_bouldin_of(train_pixels(spark, data_dir), "x", PIXELS, "label")
    return spark.createDataFrame([(n, score)], "n_clusters int, score double")


def digit_gmm_sample(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = SEED,
                     component: int = 0) -> DataFrame:
    """Synthetic images from one initial component, mapped back through the PCA model."""
    model = fit_pca(spark, data_dir)
    coords = coords_of(spark, data_dir, model).where(F.col("split") == "train")
    start = mixture.mixture_of(mixture.init_from_labels(coords, "coords", "label", DIM).collect(), DIM)
    start = mixture.regularised(start)
    mean, cov = start.means[component], start.covs[component]
    chol = np.linalg.cholesky(cov)
    z = [standard_normal(seed, F.col("id"), F.lit(d)) for d in range(DIM)]
    drawn = [F.lit(float(mean[i])) + sum((z[j] * F.lit(float(chol[i, j])) for j in range(i + 1)),
                                         F.lit(0.0)) for i in range(DIM)]
    samples = spark.range(n).select(F.col("id").alias("sample_id"), F.array(*drawn).alias("coords"))
    pmean, comps = model.mean, model.components

    def to_pixels(x: np.ndarray) -> dict:
        px = np.trunc(np.clip(x @ comps + pmean, 0, 255)).astype(np.int16)
        return {"pixels": [[list(row) for row in img.reshape(SIDE, SIDE)] for img in px]}

    return map_vectors(samples, "coords", DIM, ["sample_id", "coords"],
                       {"pixels": T.ArrayType(T.ArrayType(T.ShortType()))}, to_pixels)


def digit_cluster_job(spark: SparkSession, data_dir: str, rounds: int = EM_ROUNDS, seed: int = SEED
                      ) -> DataFrame:
    """Reduce to six dimensions, fit our mixture and MLlib's, assign test images, compare quality.

    One row per model: mean log-likelihood of the test coordinates and the
    Davies-Bouldin score of the test images' raw pixels under its assignment.
    """
    pca = fit_pca(spark, data_dir)
    coords = coords_of(spark, data_dir, pca).cache()
    train = coords.where(F.col("split") == "train")
    test = coords.where(F.col("split") == "test")
    ours, _ = fit_digit_mixture(train, rounds, seed)

    def assign(x: np.ndarray) -> dict:
        gamma, lse = mixture.responsibilities(x, ours)
        return {"cluster": np.argmax(gamma, axis=1).astype(np.int32), "ll": lse}

    # Every score takes several passes: none of them decodes the images or assigns them again.
    pixels = encoded_images(spark, data_dir).where(F.col("split") == "test").select("image_id", F.col("image1D").alias("x"))
    mine = map_vectors(test, "coords", DIM, ["image_id"], {"cluster": T.IntegerType(), "ll": T.DoubleType()},
                       assign).join(pixels, "image_id").checkpoint()
    gm = GaussianMixture(k=K, seed=seed, maxIter=rounds, tol=0.0) \
        .fit(train.select(array_to_vector("coords").alias("features")))
    base = gm.transform(test.select("image_id", array_to_vector("coords").alias("features"))) \
        .select("image_id", F.col("prediction").cast("int").alias("cluster")).join(mine.select("image_id", "x"), "image_id").checkpoint()
    rows = []
    for name, df, ll in (("quarry_em", mine, mine.agg(F.avg("ll")).first()[0]), ("mllib_baseline", base, None)):
        used = df.select("cluster").distinct().count()
        score = davies_bouldin_of(df, "x", PIXELS, "cluster")[1] if used > 1 else None
        rows.append((name, int(df.count()), int(used), ll, score))
    return spark.createDataFrame(rows, "model string, n_test bigint, n_clusters int, "
                                       "test_log_likelihood double, davies_bouldin double")


def digit_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify held-out images by one Gaussian per digit in six dimensions; the confusion table.

    The Gaussians are fitted to the training images of each label and saved
    as a model table.  ``share`` is relative to the test images of the label.
    """
    coords = coords_of(spark, data_dir).checkpoint()
    rows = sorted(mixture.init_from_labels(coords.where("split = 'train'"), "coords", "label", DIM).collect(),
                  key=lambda r: r["component"])
    labels = np.array([r["component"] for r in rows], dtype=np.int32)
    given = mixture.mixture_of(rows, DIM)
    n = np.array([r["n_k"] for r in rows], dtype=float)[:, None, None]
    spread = np.where(n > 1, np.nan_to_num(given.covs) * (n - 1) / n, 0.0)
    fitted = mixture.Mixture(given.weights, given.means, spread + mixture.RIDGE * np.eye(DIM))
    out_dir = out_dir or work_path(spark, "digit_classifier")
    models.save_model_table(models.model_frame(spark, "digit_classifier", {
        "labels": labels, "weights": fitted.weights, "means": fitted.means, "covariances": fitted.covs}), f"{out_dir}/model")

    def classify(x: np.ndarray) -> dict:
        return {"predicted": labels[np.argmax(mixture.log_densities(x, fitted) + np.log(fitted.weights), axis=1)]}

    predicted = map_vectors(coords.where("split = 'test'"), "coords", DIM, ["label"], {"predicted": T.IntegerType()}, classify)
    counts = predicted.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("label")))


def encoder_weights(spark: SparkSession, data_dir: str) -> dict[str, np.ndarray]:
    """Arrays of the ``encoder_params`` table, which has one row per slice of an array.

    The table has the fixed size of the encoder, about 100 MB, so the driver can hold it.
    """
    rows = read_table(spark, data_dir, "encoder_params").dropDuplicates(["name", "unit"]).orderBy("name", "unit").toArrow()
    names, values = np.array(rows.column("name").to_pylist()), rows.column("values")
    arrays = {str(name): np.stack([values[int(i)].values.to_numpy(zero_copy_only=False).astype(np.float32)
                                   for i in np.flatnonzero(names == name)]) for name in np.unique(names)}
    return {name: a.reshape(len(a), -1, 3, 3) if name.startswith("conv") and name.endswith("weight")
            else a if name in ("dense1.weight", "dense2.weight") else a.ravel() for name, a in arrays.items()}


def digit_encoder_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every decoded image with the convolutional encoder of the ``encoder_params`` table."""
    shared = spark.sparkContext.broadcast(encoder_weights(spark, data_dir))
    return embed_images(encoded_images(spark, data_dir), "image1D", ["image_id", "label", "split"],
                        lambda: shared.value, side=SIDE)


def digit_embedding_clusters(spark: SparkSession, data_dir: str, rounds: int = 300, out_dir: str | None = None) -> DataFrame:
    """Ten clusters of the encoder's embeddings, judged on the raw pixels of held-out images.

    The mixture is fitted to the training images and saved as a model table;
    test images are assigned from the saved one.  ``score`` is the
    Davies-Bouldin score of the test images' pixels by component, null with
    fewer than two components in use.
    """
    shared = spark.sparkContext.broadcast(encoder_weights(spark, data_dir))
    rows = embed_images(encoded_images(spark, data_dir), "image1D", ["image_id", "split", "image1D"], lambda: shared.value, side=SIDE) \
        .withColumnRenamed("embedding", "coords").checkpoint()
    fitted, _ = fit_digit_mixture(rows.where("split = 'train'").select("image_id", "coords"), rounds, dim=2)
    path = f"{out_dir or work_path(spark, 'digit_embedding_clusters')}/model"
    models.save_model_table(models.model_frame(spark, "digit_embedding_clusters", {
        "weights": fitted.weights, "means": fitted.means, "covariances": fitted.covs}), path)
    saved = models.arrays_of(models.load_model_table(spark, path, "digit_embedding_clusters"), "digit_embedding_clusters")
    model = mixture.Mixture(saved["weights"], saved["means"], saved["covariances"])

    def assign(x: np.ndarray) -> dict:
        return {"component": np.argmax(mixture.log_densities(x, model) + np.log(np.maximum(model.weights, 1e-300)), axis=1).astype(np.int32)}

    test = map_vectors(rows.where("split = 'test'"), "coords", 2, ["image1D"], {"component": T.IntegerType()}, assign) \
        .select("component", F.col("image1D").alias("x")).checkpoint()
    counts = test.groupBy("component").agg(F.count(F.lit(1)).alias("n_test"))
    score = davies_bouldin_of(test, "x", PIXELS, "component")[1] if counts.count() > 1 else None
    return _components_frame(spark, model).join(counts, "component", "left").select(
        "component", "weight", "mean", "covariance", F.coalesce("n_test", F.lit(0)).alias("n_test"), F.lit(score).cast("double").alias("score"))
