"""One-hidden-layer sigmoid network: scoring, back-propagation and full-batch training.

Scoring is a column expression (4 → 10 → 3 is narrow enough for the JVM).
Training sums per-row deltas, so identical (features, target) rows are first
merged into one weighted row; each epoch is one pass over cached blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.arrays import sigmoid
from quarry.functions.blocks import RowBlocks

ARRAY_NAMES = ("W1", "b1", "W2", "b2")


def forward_columns(x: Sequence[Column], w: dict[str, np.ndarray]) -> list[Column]:
    """Output columns σ(σ(x·W1 + b1)·W2 + b2)."""
    w1, b1, w2, b2 = (w[n] for n in ARRAY_NAMES)
    hidden = []
    for j in range(w1.shape[1]):
        z = F.lit(float(b1[j]))
        for i, xi in enumerate(x):
            z = z + xi * F.lit(float(w1[i, j]))
        hidden.append(sigmoid(z))
    outputs = []
    for k in range(w2.shape[1]):
        z = F.lit(float(b2[k]))
        for j, hj in enumerate(hidden):
            z = z + hj * F.lit(float(w2[j, k]))
        outputs.append(sigmoid(z))
    return outputs


def rounded_argmax(outputs: Column) -> Column:
    """First position of the largest output after rounding half to even (0 when all round to 0)."""
    rounded = F.transform(outputs, lambda o: F.bround(o, 0))
    return (F.array_position(rounded, F.array_max(rounded)) - 1).cast("int")


def _activate(z: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """σ(z + bias) in the place of ``z``, one row for each unit."""
    z += bias[:, None]
    np.exp(np.negative(z, out=z), out=z)
    z += 1.0
    return np.reciprocal(z, out=z)


def _delta_block(w: dict[str, np.ndarray]):
    w1, b1, w2, b2 = (w[n] for n in ARRAY_NAMES)

    def fn(block):
        # One row for each unit, changed in place: short rows and new arrays take most of the time otherwise.
        x, y, c = block["x"], block["y"].T, block["w"]
        h = _activate(w1.T @ x.T, b1)
        o = _activate(w2.T @ h, b2)
        err = y - o
        d_o = err * o * (1 - o) * c
        d_h = (w2 @ d_o) * h * (1 - h)
        loss = (0.5 * err * err * c).sum()
        return np.concatenate([[c.sum(), loss], (d_h @ x).T.ravel(), d_h.sum(axis=1),
                               (h @ d_o.T).ravel(), d_o.sum(axis=1)])

    return fn


def _split(flat: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, start = {}, 0
    for name in ARRAY_NAMES:
        size = w[name].size
        out[name] = flat[start:start + size].reshape(w[name].shape)
        start += size
    return out


def weighted_rows(df: DataFrame, x: Sequence[Column], target: Column, n_classes: int) -> DataFrame:
    """Merge identical (features, target) rows into (x, one-hot y, weight)."""
    merged = (df.select(F.array(*[c.cast("double") for c in x]).alias("x"), target.alias("_t"))
                .groupBy("x", "_t").agg(F.count(F.lit(1)).cast("double").alias("w")))
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)),
                          lambda i: F.when(i == F.col("_t"), 1.0).otherwise(0.0))
    return merged.select("x", one_hot.alias("y"), "w")


class Backprop:
    """Summed deltas and loss of the network over cached weighted rows."""

    def __init__(self, rows: DataFrame, n_inputs: int, n_outputs: int):
        self.blocks = RowBlocks(rows, {"x": n_inputs, "y": n_outputs, "w": 0})
        self.n_outputs = n_outputs

    def deltas(self, w: dict[str, np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        """(mean 0.5·(y − o)² over rows and outputs, summed delta per array)."""
        size = 2 + sum(w[n].size for n in ARRAY_NAMES)
        tot = self.blocks.total(_delta_block(w), size)
        n = tot[0]
        loss = tot[1] / (n * self.n_outputs) if n else float("nan")
        return float(loss), _split(tot[2:], w)

    def fit(self, w0: dict[str, np.ndarray], epochs: int, lr: float) -> tuple[list[float], dict]:
        """Full-batch epochs: every array += lr × its summed delta; losses before each update."""
        w = {n: np.array(w0[n], dtype=float) for n in ARRAY_NAMES}
        losses = []
        for _ in range(epochs):
            loss, d = self.deltas(w)
            losses.append(loss)
            w = {n: w[n] + lr * d[n] for n in ARRAY_NAMES}
        return losses, w

    def release(self) -> None:
        self.blocks.release()


class FoldedBackprop:
    """The network trained once per fold on the rows of all other folds, all folds in the same passes.

    ``rows`` are weighted rows with their ``fold``.  Measurements are
    standardised with the mean and population deviation of each fold's
    training rows; one without deviation becomes 0.
    """

    def __init__(self, rows: DataFrame, n_inputs: int, n_outputs: int, folds: int):
        self.blocks = RowBlocks(rows, {"x": n_inputs, "y": n_outputs, "w": 0, "fold": 0})
        self.n_outputs, self.folds = n_outputs, range(folds)

        def by_fold(value: Callable[[np.ndarray, int], np.ndarray]) -> np.ndarray:
            """Sum of a function of the measurements over each fold's training rows."""
            def fn(b):
                return np.stack([b["w"] * (b["fold"] != f) @ value(b["x"], f) for f in range(folds)])
            return self.blocks.total(fn, (folds, n_inputs))

        count = by_fold(lambda x, f: np.ones_like(x))
        self.n_train, n = count[:, 0], np.maximum(count, 1.0)
        self.mean = mean = by_fold(lambda x, f: x) / n
        spread = np.sqrt(by_fold(lambda x, f: (x - mean[f]) ** 2) / n)
        # Rounding leaves a constant column a tiny deviation.
        self.scale = np.where(spread > 1e-12 * (1 + np.abs(mean)), 1.0 / np.maximum(spread, 1e-300), 0.0)

    def _total(self, weights: list[dict], work: Callable, width: int, in_fold: bool) -> np.ndarray:
        mean, scale = self.mean, self.scale

        def fn(b):
            out = []
            for f, w in enumerate(weights):
                mine = (b["fold"] == f) == in_fold
                out.append(work(w)({"x": (b["x"][mine] - mean[f]) * scale[f], "y": b["y"][mine], "w": b["w"][mine]}))
            return np.stack(out)
        return self.blocks.total(fn, (len(weights), width))

    def fit(self, w0: dict[str, np.ndarray], epochs: int, lr: float) -> tuple[np.ndarray, list[dict]]:
        """Every array += lr × its mean delta per epoch; (losses before the last update, weights) per fold."""
        weights = [{n: np.array(w0[n], dtype=float) for n in ARRAY_NAMES} for _ in self.folds]
        width = 2 + sum(w0[name].size for name in ARRAY_NAMES)
        n, losses = np.maximum(self.n_train, 1.0), np.full(len(self.folds), np.nan)
        for _ in range(epochs):
            total = self._total(weights, _delta_block, width, in_fold=False)
            losses = total[:, 1] / (n * self.n_outputs)
            deltas = [_split(t[2:] / n[f], weights[f]) for f, t in enumerate(total)]
            weights = [{name: w[name] + lr * d[name] for name in ARRAY_NAMES} for w, d in zip(weights, deltas)]
        return losses, weights

    def score(self, weights: list[dict]) -> np.ndarray:
        """(rows, rows predicted correctly) of each fold's own rows."""
        return self._total(weights, _hits_block, 2, in_fold=True)

    def release(self) -> None:
        self.blocks.release()


def _hits_block(w: dict[str, np.ndarray]):
    w1, b1, w2, b2 = (w[n] for n in ARRAY_NAMES)

    def fn(block):
        h = 1.0 / (1.0 + np.exp(-(block["x"] @ w1 + b1)))
        o = 1.0 / (1.0 + np.exp(-(h @ w2 + b2)))
        hit = np.rint(o).argmax(axis=1) == block["y"].argmax(axis=1)
        return np.array([block["w"].sum(), (hit * block["w"]).sum()])

    return fn
