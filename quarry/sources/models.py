"""Model tables: named parameter arrays saved and loaded as Parquet.

A model is a set of rows (model, name, shape, values) with values stored
row-major.  Tables are small (model-sized), so reading one into the driver
is safe; the rows of the data never are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import SCHEMAS, read_table

MODEL_SCHEMA = SCHEMAS["model_params"]


def model_rows(model: str, arrays: dict[str, np.ndarray]) -> list[tuple]:
    return [(model, name, [int(s) for s in np.shape(a)] or [1],
             [float(v) for v in np.asarray(a, dtype=float).ravel()])
            for name, a in arrays.items()]


def model_frame(spark: SparkSession, model: str, arrays: dict[str, np.ndarray]) -> DataFrame:
    return spark.createDataFrame(model_rows(model, arrays), MODEL_SCHEMA)


def arrays_of(rows: DataFrame, model: str) -> dict[str, np.ndarray]:
    """Collect one model's arrays, reshaped; raises if the model is absent."""
    found = rows.where(F.col("model") == model).select("name", "shape", "values").collect()
    if not found:
        raise KeyError(f"model {model!r} not found")
    return {r["name"]: np.asarray(r["values"], dtype=float).reshape(r["shape"]) for r in found}


def given_model(spark: SparkSession, data_dir: str, model: str) -> dict[str, np.ndarray]:
    """Arrays of a model from the ``model_params`` table of a data folder."""
    return arrays_of(read_table(spark, data_dir, "model_params").dropDuplicates(["model", "name"]),
                     model)


def save_model_table(rows: DataFrame, path: str) -> str:
    """Write model rows to ``path`` (partitioned by model, replacing that folder)."""
    rows.select("model", "name", "shape", "values").write.mode("overwrite") \
        .partitionBy("model").parquet(path)
    return path


def load_model_table(spark: SparkSession, path: str, model: str | None = None) -> DataFrame:
    """Read model rows back; with ``model`` given, an absent model is an error."""
    rows = spark.read.schema(MODEL_SCHEMA).parquet(path)
    rows = rows.select("model", "name", "shape", "values")
    if model is not None:
        rows = rows.where(F.col("model") == model)
        if rows.limit(1).count() == 0:
            raise KeyError(f"model {model!r} not found in {path}")
    return rows
