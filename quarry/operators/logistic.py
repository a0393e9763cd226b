"""Logistic regression: scoring, cross-entropy gradient and full-batch descent.

Descent needs one pass over the rows per step.  Rows with identical features
and label are first merged into one weighted row (a grouped count), which
bounds the work per step by the number of distinct feature vectors; the
steps then run over cached blocks (``RowBlocks``).  Continuous features hardly
repeat: ``fit_logistic_by_cells`` merges rows that lie close together instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.arrays import sigmoid
from quarry.functions.blocks import RowBlocks

CLIP = 1e-15


def logistic_probability(x: Sequence[Column], beta: Sequence[float]) -> Column:
    """σ(x·β[:-1] + β[-1]) for literal coefficients, bias last."""
    z = F.lit(float(beta[-1]))
    for xi, bi in zip(x, beta[:-1]):
        z = z + xi * F.lit(float(bi))
    return sigmoid(z)


def bce_columns(x: Sequence[Column], y: Column, p: Column, beta: Sequence[float],
                lam: float) -> list[Column]:
    """n, clipped cross-entropy loss and the gradient (bias last) as one aggregate."""
    q = F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP))
    loss = -F.avg(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    xs = list(x) + [F.lit(1.0)]
    grads = [F.avg(xi * (p - y)) + F.lit(2.0 * lam * float(bi)) for xi, bi in zip(xs, beta)]
    return [F.count(F.lit(1)).alias("n"), loss.alias("loss"), F.array(*grads).alias("grad")]


def weighted_rows(df: DataFrame, x: Sequence[Column], y: Column) -> DataFrame:
    """Merge identical (features, label) rows into (x array, y, weight)."""
    return (df.select(F.array(*[c.cast("double") for c in x]).alias("x"),
                      y.cast("double").alias("y"))
              .groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("w")))


def _bce_block(beta: np.ndarray, lam: float):
    def fn(block):
        x, y, w = block["x"], block["y"], block["w"]
        z = x @ beta[:-1] + beta[-1]
        p = 1.0 / (1.0 + np.exp(-z))
        q = np.clip(p, CLIP, 1 - CLIP)
        loss = -(w * (y * np.log(q) + (1 - y) * np.log(1 - q))).sum()
        r = w * (p - y)
        return np.concatenate([[w.sum(), loss], x.T @ r, [r.sum()]])
    return fn


def fit_logistic(rows: DataFrame, width: int, beta0: Sequence[float], rates: Sequence[float],
                 lam: float = 0.0, tol: float = 1e-6) -> tuple[list[dict], float]:
    """Full-batch descent β −= lr·∇ on weighted rows (x, y, w).

    Stops after the update of a step whose loss is below ``tol``.  Returns
    one entry per step (step, lr, loss before the update, beta after it) and
    the loss after the last update.
    """
    blocks = RowBlocks(rows, {"x": width, "y": 0, "w": 0})
    beta = np.asarray(beta0, dtype=float).copy()
    log = []
    try:
        for step, lr in enumerate(rates, start=1):
            tot = blocks.total(_bce_block(beta, lam), width + 3)
            n = tot[0]
            loss = tot[1] / n
            grad = tot[2:] / n + 2 * lam * beta
            beta = beta - lr * grad
            log.append({"step": step, "lr": lr, "loss": float(loss), "beta": beta.copy()})
            if loss < tol:
                break
        tot = blocks.total(_bce_block(beta, lam), width + 3)
    finally:
        blocks.release()
    return log, float(tot[1] / tot[0])


CELL = 0.2  # how far x·β may vary along one feature inside a cell


def cells_of(rows: DataFrame, width: int, reach: np.ndarray) -> DataFrame:
    """Rows (x array, y) merged by place: weight, mean and covariance of x for each cell and label.

    A cell is so narrow that no coefficient up to ``reach`` changes x·β by more than ``CELL`` within it.
    """
    scale = [float(r / CELL) for r in reach]
    placed = rows.select("y", *[F.col("x")[i].alias(f"x{i}") for i in range(width)],
                         *[F.floor(F.col("x")[i] * F.lit(scale[i])).alias(f"at{i}") for i in range(width)])
    # Sums are taken from a cell's corner: squares of the features themselves would cancel.
    off = [F.col(f"x{i}") - F.col(f"at{i}") / F.lit(scale[i]) for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    merged = placed.groupBy("y", *[f"at{i}" for i in range(width)]).agg(
        F.count(F.lit(1)).cast("double").alias("w"), *[F.sum(off[i]).alias(f"s{i}") for i in range(width)],
        *[F.sum(off[i] * off[j]).alias(f"s{i}_{j}") for i, j in pairs])
    mean = [F.col(f"s{i}") / F.col("w") for i in range(width)]
    cov = {(i, j): F.col(f"s{i}_{j}") / F.col("w") - mean[i] * mean[j] for i, j in pairs}
    return merged.select("y", "w", F.array(*[F.col(f"at{i}") / F.lit(scale[i]) + mean[i] for i in range(width)]).alias("x"),
                         F.array(*[cov[min(i, j), max(i, j)] for i in range(width) for j in range(width)]).alias("cov"))


def _cell_block(beta: np.ndarray):
    """Rows, loss and gradient of cells, to the second order of the distance from a cell's mean."""
    def fn(block):
        x, y, w = block["x"], block["y"], block["w"]
        turned = (block["cov"].reshape(-1, len(beta) - 1) @ beta[:-1]).reshape(x.shape)
        z, spread = x @ beta[:-1] + beta[-1], turned @ beta[:-1]
        p = 1.0 / (1.0 + np.exp(-z))
        slope = p * (1 - p)
        loss = (w * (np.logaddexp(0, z) - y * z + slope * spread / 2)).sum()
        r = w * (p - y + slope * (1 - 2 * p) * spread / 2)
        return np.concatenate([[w.sum(), loss], x.T @ r + turned.T @ (w * slope), [r.sum()]])
    return fn


def fit_logistic_by_cells(rows: DataFrame, width: int, rates: Sequence[float], tol: float = 1e-6) -> np.ndarray:
    """Full-batch descent from zero on rows (x array, y) of any number; returns β, bias last.

    Every row counts in every step, through the cell it lies in.  The rows
    themselves are read only when β has outgrown the cells, which are then
    made anew and narrower; their number follows from β, not from the rows.
    """
    beta, reach, blocks = np.zeros(width + 1), np.zeros(width), None
    try:
        for lr in rates:
            if blocks is None or (np.abs(beta[:-1]) > reach).any():
                if blocks:
                    blocks.release()
                reach = np.maximum(reach, np.maximum(1.0, 1.5 * np.abs(beta[:-1])))
                blocks = RowBlocks(cells_of(rows, width, reach), {"x": width, "y": 0, "w": 0, "cov": width * width})
            tot = blocks.total(_cell_block(beta), width + 3)
            beta = beta - lr * tot[2:] / tot[0]
            if tot[1] / tot[0] < tol:
                break
    finally:
        if blocks:
            blocks.release()
    return beta


def _curved_block(beta: np.ndarray):
    """Rows, loss, gradient and second derivatives of a block at ``beta``."""
    def fn(block):
        x, y, w = np.column_stack([block["x"], np.ones(len(block["y"]))]), block["y"], block["w"]
        z = x @ beta
        p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
        loss = (w * (np.logaddexp(0, z) - y * z)).sum()
        return np.concatenate([[w.sum(), loss], x.T @ (w * (p - y)), ((x * (w * p * (1 - p))[:, None]).T @ x).ravel()])
    return fn


def logistic_optimum(rows: DataFrame, width: int, lam: float = 0.0, tol: float = 1e-10, max_passes: int = 15) -> np.ndarray:
    """Coefficients (bias last) that minimise cross-entropy plus ``lam``·|β|² over weighted rows (x, y, w).

    Newton steps: one pass over the rows gives loss, gradient and second
    derivatives together, and a step that does not lower the loss is halved.
    Columns that say the same share their weight.  Where the classes can be
    told apart without error and ``lam`` is 0 there is no minimum, which is an
    error after ``max_passes``, as is any slower descent.
    """
    blocks = RowBlocks(rows, {"x": width, "y": 0, "w": 0})
    beta, step, best = np.zeros(width + 1), np.zeros(width + 1), np.inf
    try:
        for _ in range(max_passes):
            total = blocks.total(_curved_block(beta + step), 2 + (width + 1) * (width + 2))
            new = beta + step
            loss = total[1] / total[0] + lam * new @ new
            if loss > best + 1e-14 * abs(best):
                step = step / 2
                continue
            beta, best = new, loss
            slope = total[2:width + 3] / total[0] + 2 * lam * beta
            curve = total[width + 3:].reshape(width + 1, -1) / total[0] + 2 * lam * np.eye(width + 1)
            step = -np.linalg.pinv(curve, rcond=1e-12, hermitian=True) @ slope
            if np.abs(slope).max() < tol:
                return beta
    finally:
        blocks.release()
    raise RuntimeError(f"no minimum found in {max_passes} passes; separable classes need a penalty")
