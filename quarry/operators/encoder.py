"""Inference of a convolutional image encoder in Arrow batches.

The encoder is: batch norm with stored statistics, 3×3 convolution (padding
1) with ReLU, a second 3×3 convolution with ReLU, flatten (channel, row,
column), dense with ReLU, dense to the embedding.  Convolutions are computed
as matrix products over image patches (im2col), a few images at a time, so
memory per task stays bounded.  Weights are named:
norm.weight, norm.bias, norm.mean, norm.variance, conv1.weight
[C1, C0, 3, 3], conv1.bias, conv2.weight, conv2.bias, dense1.weight [H, F],
dense1.bias, dense2.weight [D, H], dense2.bias.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quarry.session import ship_code

BN_EPS = 1e-5


def seeded_weights(seed: int, side: int = 28, channels=(1, 32, 128), hidden: int = 256, dim: int = 2
                   ) -> dict[str, np.ndarray]:
    """He-initialised weights drawn from ``seed`` (identical on every executor)."""
    rng = np.random.default_rng(seed)
    c0, c1, c2 = channels
    flat = c2 * side * side

    def he(shape, fan_in):
        return (rng.standard_normal(shape, dtype=np.float32) * np.float32(np.sqrt(2.0 / fan_in)))

    return {
        "norm.weight": np.ones(c0, np.float32), "norm.bias": np.zeros(c0, np.float32),
        "norm.mean": np.full(c0, 33.0, np.float32), "norm.variance": np.full(c0, 6000.0, np.float32),
        "conv1.weight": he((c1, c0, 3, 3), c0 * 9), "conv1.bias": np.zeros(c1, np.float32),
        "conv2.weight": he((c2, c1, 3, 3), c1 * 9), "conv2.bias": np.zeros(c2, np.float32),
        "dense1.weight": he((hidden, flat), flat), "dense1.bias": np.zeros(hidden, np.float32),
        "dense2.weight": he((dim, hidden), hidden), "dense2.bias": np.zeros(dim, np.float32),
    }


def _conv3x3(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Same-size 3×3 convolution of (B, C, H, W) by (K, C, 3, 3) via patches."""
    bsz, c, h, wd = x.shape
    padded = np.pad(x, ((0, 0), (0, 0), (1, 1), (1, 1)))
    patches = np.empty((bsz, h, wd, c, 3, 3), dtype=x.dtype)
    for di in range(3):
        for dj in range(3):
            patches[..., di, dj] = padded[:, :, di:di + h, dj:dj + wd].transpose(0, 2, 3, 1)
    out = patches.reshape(bsz * h * wd, c * 9) @ w.reshape(w.shape[0], -1).T + b
    return out.reshape(bsz, h, wd, -1).transpose(0, 3, 1, 2)


def encode(x: np.ndarray, w: dict[str, np.ndarray], side: int) -> np.ndarray:
    """Embeddings of a (B, side·side) batch of greyscale pixel rows."""
    img = x.reshape(len(x), 1, side, side).astype(np.float32)
    scale = w["norm.weight"] / np.sqrt(w["norm.variance"] + BN_EPS)
    img = (img - w["norm.mean"][None, :, None, None]) * scale[None, :, None, None] \
        + w["norm.bias"][None, :, None, None]
    flat = np.empty((len(x), w["conv2.bias"].size * side * side), np.float32)
    for lo in range(0, len(x), 4):  # patches take nine times the memory of their image
        h1 = np.maximum(_conv3x3(img[lo:lo + 4], w["conv1.weight"], w["conv1.bias"]), 0)
        flat[lo:lo + 4] = np.maximum(_conv3x3(h1, w["conv2.weight"], w["conv2.bias"]), 0).reshape(len(h1), -1)
    hidden = np.maximum(flat @ w["dense1.weight"].T + w["dense1.bias"], 0)
    return (hidden @ w["dense2.weight"].T + w["dense2.bias"]).astype(np.float64)


def embed_images(df: DataFrame, pixels_col: str, keep: list[str],
                 weights: Callable[[], dict[str, np.ndarray]], side: int = 28,
                 images_per_step: int = 32) -> DataFrame:
    """Add ``embedding`` (array<double>) for the flat pixel column of every row.

    ``weights`` is called once per task to obtain the arrays (from a
    broadcast, a model table or a seed), so large dense layers are not
    shipped with every batch.
    """
    ship_code(df.sparkSession)
    fields = [df.schema[c] for c in keep] + [T.StructField("embedding", T.ArrayType(T.DoubleType()))]

    def run(batches):
        w = weights()
        for pdf in (batch.iloc[lo:lo + images_per_step] for batch in batches for lo in range(0, len(batch), images_per_step)):
            out = pdf[keep].copy()
            out["embedding"] = list(encode(np.stack(pdf[pixels_col].to_numpy()), w, side))
            yield out

    return df.select(*keep, *([] if pixels_col in keep else [pixels_col])).mapInPandas(run, T.StructType(fields))


__all__ = ["embed_images", "encode", "seeded_weights"]
