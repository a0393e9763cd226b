"""Linear regression with a ridge penalty, trained by gradient descent.

The squared-error loss and its gradient depend on the rows only through the
moments XᵀX, Xᵀy, yᵀy and n.  One aggregate computes those moments; the driver
then takes every full-batch step exactly on model-sized matrices.  No step
needs another pass over the data.  Mini-batches are in ``minibatches``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_predict(x: Sequence[Column], w: Sequence[float], b: float) -> Column:
    """x·W + b for literal weights."""
    out = F.lit(float(b))
    for xi, wi in zip(x, w):
        out = out + xi * F.lit(float(wi))
    return out


def moment_columns(x: Sequence[Column], y: Column) -> list[Column]:
    """Aggregates n, Σx, Σxxᵀ (upper triangle), Σxy, Σy, Σy² in a fixed order."""
    d = len(x)
    cols = [F.count(F.lit(1)).cast("double").alias("m_n")]
    cols += [F.sum(x[i]).alias(f"m_x{i}") for i in range(d)]
    cols += [F.sum(x[i] * x[j]).alias(f"m_xx{i}_{j}") for i in range(d) for j in range(i, d)]
    cols += [F.sum(x[i] * y).alias(f"m_xy{i}") for i in range(d)]
    cols += [F.sum(y).alias("m_y"), F.sum(y * y).alias("m_yy")]
    return cols


class Moments:
    """Sufficient statistics of a least-squares problem over a set of rows."""

    def __init__(self, n: float, sx: np.ndarray, sxx: np.ndarray, sxy: np.ndarray,
                 sy: float, syy: float):
        self.n, self.sx, self.sxx, self.sxy, self.sy, self.syy = n, sx, sxx, sxy, sy, syy

    @classmethod
    def from_row(cls, row, d: int) -> Moments:
        sxx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                sxx[i, j] = sxx[j, i] = row[f"m_xx{i}_{j}"] or 0.0
        sx = np.array([row[f"m_x{i}"] or 0.0 for i in range(d)])
        sxy = np.array([row[f"m_xy{i}"] or 0.0 for i in range(d)])
        return cls(row["m_n"] or 0.0, sx, sxx, sxy, row["m_y"] or 0.0, row["m_yy"] or 0.0)

    def loss_and_grad(self, w: np.ndarray, b: float, lam: float) -> tuple[float, np.ndarray, float]:
        """Mean squared error (no penalty term) and the penalised gradient.

        With r = Xw + b − y: loss = Σr²/n; ∇w = 2Σxr/n + 2λw; ∇b = 2Σr/n.
        """
        n = self.n
        sum_r2 = (w @ self.sxx @ w + 2 * b * (w @ self.sx) + n * b * b
                  - 2 * (w @ self.sxy) - 2 * b * self.sy + self.syy)
        sum_xr = self.sxx @ w + b * self.sx - self.sxy
        sum_r = w @ self.sx + n * b - self.sy
        return sum_r2 / n, 2 * sum_xr / n + 2 * lam * w, 2 * sum_r / n


def moments(df: DataFrame, x: Sequence[Column], y: Column) -> Moments:
    """Moments of all rows of ``df`` (one aggregate job)."""
    row = df.agg(*moment_columns(x, y)).first()
    return Moments.from_row(row, len(x))


def descend(steps: Iterable[Moments], w0: np.ndarray, b0: float, lam: float,
            rates: Sequence[float]) -> list[dict]:
    """Replay gradient-descent steps; one log entry per step.

    Each entry holds the step number, the rate used, the loss before the
    update and the weights after it.
    """
    w, b = np.asarray(w0, dtype=float).copy(), float(b0)
    log = []
    for step, (m, lr) in enumerate(zip(steps, rates), start=1):
        loss, gw, gb = m.loss_and_grad(w, b, lam)
        w = w - lr * gw
        b = b - lr * gb
        log.append({"step": step, "lr": lr, "loss": float(loss), "w": w.copy(), "b": b})
    return log


def regression_metrics(prediction: Column, target: Column) -> list[Column]:
    """n, mse, mean prediction, mean target, relative error of means and R²."""
    mse = F.avg((prediction - target) * (prediction - target))
    mean_p, mean_y = F.avg(prediction), F.avg(target)
    return [F.count(F.lit(1)).alias("n"), mse.alias("mse"), mean_p.alias("mean_prediction"),
            mean_y.alias("mean_target"),
            F.try_divide(F.abs(mean_p - mean_y), mean_y).alias("relative_error"),
            (F.lit(1.0) - F.try_divide(mse, F.var_pop(target))).alias("r2")]


def ridge_minimiser(m: Moments, lam: float) -> tuple[np.ndarray, float]:
    """Exact minimiser of mean((x·w + b − y)²) + λ·|w|² (bias unpenalised) from the moments."""
    n, d = m.n, len(m.sx)
    a = np.zeros((d + 1, d + 1))
    a[:d, :d] = m.sxx / n + lam * np.eye(d)
    a[:d, d] = a[d, :d] = m.sx / n
    a[d, d] = 1.0
    rhs = np.append(m.sxy / n, m.sy / n)
    sol = np.linalg.solve(a, rhs)
    return sol[:d], float(sol[d])


def shortest_minimiser(m: Moments, lam: float) -> tuple[np.ndarray, float]:
    """As ``ridge_minimiser``; where several weights are best, as with constant columns and no penalty, the shortest."""
    mean, target = m.sx / m.n, m.sy / m.n
    w = np.linalg.pinv(m.sxx / m.n - np.outer(mean, mean) + lam * np.eye(len(mean)), rcond=1e-10, hermitian=True) @ (m.sxy / m.n - mean * target)
    return w, float(target - mean @ w)
