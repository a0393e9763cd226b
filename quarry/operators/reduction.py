"""Moments, principal components and projections of wide vectors.

The mean and the D×D covariance come from partial sums over cached blocks
(two passes: the mean, then centred cross-products, to avoid cancellation);
only D + D² numbers leave each task.  The eigen-decomposition of the D×D
matrix runs on the driver (model-sized).  For vectors too wide for that,
``pca_of_wide`` needs no D×D matrix.  Projections broadcast the small
component matrix and apply it in Arrow batches, since 784-wide matrix
products are too wide for column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.blocks import RowBlocks
from quarry.session import ship_code


def mean_and_covariance(blocks: RowBlocks, col: str, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, sample covariance with divisor n − 1) of the ``col`` vectors."""
    first = blocks.total(lambda b: np.concatenate([[b[col].shape[0]], b[col].sum(axis=0)]), d + 1)
    n = int(first[0])
    mean = first[1:] / n

    def centred(b):
        z = b[col] - mean
        return (z.T @ z).ravel()

    scatter = blocks.total(centred, d * d).reshape(d, d)
    return n, mean, scatter / (n - 1)


@dataclass
class PCAModel:
    mean: np.ndarray          # (D,)
    components: np.ndarray    # (dim, D), rows in descending eigenvalue order
    eigenvalues: np.ndarray   # (dim,)


def pca_from_covariance(cov: np.ndarray, mean: np.ndarray, dim: int) -> PCAModel:
    """Top ``dim`` unit eigenvectors; each signed so its largest-magnitude loading is positive."""
    values, vectors = np.linalg.eigh((cov + cov.T) / 2)
    order = np.argsort(values)[::-1][:dim]
    comps = vectors[:, order].T.copy()
    for i in range(dim):
        j = int(np.argmax(np.abs(comps[i])))
        if comps[i, j] < 0:
            comps[i] = -comps[i]
    return PCAModel(mean=np.asarray(mean, dtype=float), components=comps, eigenvalues=values[order])


def pca_of_wide(blocks: RowBlocks, col: str, d: int, dim: int, extra: int = 20, tol: float = 1e-10, max_passes: int = 100,
                seed: int = 3) -> PCAModel:
    """The ``dim`` leading components of vectors too wide for a D×D matrix.

    Starts from random directions, ``extra`` more than wanted, and turns them
    towards the widest spread with one pass over the rows each time: tasks
    apply the covariance to them without forming it.  Only D×(dim + extra)
    numbers leave a task.  Ends when no eigenvalue moves by more than ``tol``
    of the largest; not getting there in ``max_passes`` is an error.
    """
    total = blocks.total(lambda b: np.append(b[col].sum(axis=0), len(b[col])), d + 1)
    mean, n, k = total[:-1] / total[-1], total[-1], min(d, dim + extra)
    basis, before = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, k)))[0], np.zeros(k)

    def spread(directions: np.ndarray):
        return lambda b: ((b[col] - mean).T @ ((b[col] - mean) @ directions)).ravel()

    for _ in range(max_passes):
        turned = blocks.total(spread(basis), d * k).reshape(d, k) / (n - 1)
        small = pca_from_covariance(basis.T @ turned, np.zeros(k), k)
        if np.abs(small.eigenvalues - before)[:dim].max() <= tol * max(small.eigenvalues[0], 1e-300):
            components = small.components[:dim] @ basis.T
            signs = np.sign(components[np.arange(len(components)), np.abs(components).argmax(axis=1)])
            return PCAModel(mean, components * signs[:, None], small.eigenvalues[:dim])
        basis, before = np.linalg.qr(turned)[0], small.eigenvalues
    raise RuntimeError(f"the components still turn after {max_passes} passes")


PIECE_VALUES = 1 << 19  # components worked on at once, so that a task's memory does not follow the size of its batches


def _vector_fn(fn, in_col: str, width: int, out_cols: dict[str, T.DataType], keep: list[str]):
    rows = max(1, PIECE_VALUES // max(1, width))

    def run(batches):
        for pdf in (batch.iloc[lo:lo + rows] for batch in batches for lo in range(0, len(batch), rows)):
            x = np.stack(pdf[in_col].to_numpy()).astype(float)
            results = fn(x)
            out = pdf[keep].copy()
            for name, values in results.items():
                out[name] = list(values) if np.ndim(values) > 1 else values
            yield out
    return run


def map_vectors(df: DataFrame, in_col: str, width: int, keep: list[str],
                out_cols: dict[str, T.DataType], fn) -> DataFrame:
    """Apply a NumPy function to the (rows × width) matrix of ``in_col`` in Arrow batches."""
    ship_code(df.sparkSession)
    fields = [df.schema[c] for c in keep] + [T.StructField(n, t) for n, t in out_cols.items()]
    source = df.select(*keep, *([] if in_col in keep else [in_col]))
    return source.mapInPandas(_vector_fn(fn, in_col, width, out_cols, keep), T.StructType(fields))


def project(df: DataFrame, in_col: str, model: PCAModel, keep: list[str], out_col: str = "coords") -> DataFrame:
    """(x − mean)·Cᵀ per row."""
    mean, comps = model.mean, model.components
    return map_vectors(df, in_col, len(mean), keep, {out_col: T.ArrayType(T.DoubleType())},
                       lambda x: {out_col: (x - mean) @ comps.T})


def pca_rows(spark, model: PCAModel) -> DataFrame:
    rows = [(i, float(model.eigenvalues[i]), [float(v) for v in model.components[i]],
             [float(v) for v in model.mean]) for i in range(len(model.eigenvalues))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, loadings array<double>, "
                                       "mean array<double>")


def covariance_pairs(spark, mean: np.ndarray, cov: np.ndarray) -> DataFrame:
    """One row per pixel pair i ≤ j: (pixel_i, pixel_j, mean_i, mean_j, covariance)."""
    i, j = np.triu_indices(len(mean))
    pdf = pd.DataFrame({"pixel_i": i.astype(np.int32), "pixel_j": j.astype(np.int32),
                        "mean_i": mean[i], "mean_j": mean[j], "covariance": cov[i, j]})
    return spark.createDataFrame(pdf, "pixel_i int, pixel_j int, mean_i double, mean_j double, "
                                      "covariance double")


def as_doubles(col: str) -> F.Column:
    return F.transform(col, lambda v: v.cast("double"))
