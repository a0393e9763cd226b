"""Digit image ingestion: decode PNG bytes into pixel arrays, quarantine failures.

Decoding runs on Arrow batches; the reshaping into a
channel-first grid and the split-partitioned write are Spark operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_code, work_path
from quarry.sources.png import decode_grey8
from quarry.sources.tables import read_table

SIDE = 28


@F.arrow_udf(T.ArrayType(T.ShortType()))
def png_pixels(data: pa.Array) -> pa.Array:
    """Row-major pixels of a 28×28 8-bit greyscale PNG, NULL when it does not decode."""
    # One array for the whole batch: an object for each pixel takes sixteen times the memory.
    pixels, failed = np.zeros((len(data), SIDE * SIDE), np.int16), np.ones(len(data), bool)
    for i, raw in enumerate(data):
        img = decode_grey8(raw.as_py())
        if img is not None and img.shape == (SIDE, SIDE):
            pixels[i], failed[i] = img.ravel(), False
    starts = np.arange(len(data) + 1, dtype=np.int32) * SIDE * SIDE
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(pixels.ravel()), mask=pa.array(failed))


# Spark would otherwise decode once to filter rows and again for the pixels, each time in Python processes of its own.
png_pixels = png_pixels.asNondeterministic()


def grid(flat: F.Column, side: int) -> F.Column:
    """A flat row-major array reshaped to one channel of ``side`` rows (1×side×side)."""
    rows = F.transform(F.sequence(F.lit(0), F.lit(side - 1)),
                       lambda r: F.slice(flat, r * side + 1, side))
    return F.array(rows)


def decoded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct images with image1D (784 pixels, NULL when undecodable), label and split."""
    ship_code(spark)
    raw = read_table(spark, data_dir, "digit_images")
    # Rows sharing image_id are exact copies: a hash distinct on the needed columns.
    distinct = raw.select("image_id", "label", "split", F.col("image.bytes").alias("bytes")).distinct()
    return distinct.select("image_id", "label", "split", png_pixels(F.col("bytes")).alias("image1D"))


def encoded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable images with image2D (1×28×28) and image1D."""
    ok = decoded_images(spark, data_dir).where(F.col("image1D").isNotNull())
    return ok.select("image_id", "label", "split", grid(F.col("image1D"), SIDE).alias("image2D"),
                     "image1D")


def ingest_digit_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write decodable images partitioned by split and the undecodable ones to a quarantine."""
    out_dir = out_dir or work_path(spark, "digit_images")
    decoded = decoded_images(spark, data_dir).cache()
    try:
        decoded.where(F.col("image1D").isNull()).select(
            "image_id", "label", "split", F.lit("undecodable").alias("reason")) \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        decoded.where(F.col("image1D").isNotNull()).select(
            "image_id", "label", "split", grid(F.col("image1D"), SIDE).alias("image2D"), "image1D") \
            .write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/encoded")
    finally:
        decoded.unpersist()
    back = spark.read.parquet(f"{out_dir}/encoded")
    return back.select("image_id", "label", "split", "image2D", "image1D")
