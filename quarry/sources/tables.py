"""Declared schemas of the lab tables and a reader that never infers types.

Reading with a declared schema keeps a job's types stable when a folder of
files is appended to, and lets Catalyst prune columns and push filters into
the Parquet scan without first touching the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The fourteen kernel tuning parameters, in the order every model uses them.
KERNEL_PARAMS = ["MWG", "NWG", "KWG", "MDIMC", "NDIMC", "MDIMA", "NDIMB",
                 "KWI", "VWM", "VWN", "STRM", "STRN", "SA", "SB"]

# Allowed values of each tuning parameter.
KERNEL_DOMAINS = {
    "MWG": [16, 32, 64, 128], "NWG": [16, 32, 64, 128],
    "KWG": [16, 32],
    "MDIMC": [8, 16, 32], "NDIMC": [8, 16, 32], "MDIMA": [8, 16, 32], "NDIMB": [8, 16, 32],
    "KWI": [2, 8],
    "VWM": [1, 2, 4, 8], "VWN": [1, 2, 4, 8],
    "STRM": [0, 1], "STRN": [0, 1], "SA": [0, 1], "SB": [0, 1],
}

FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

_INT, _LONG, _DBL, _STR, _TS, _BOOL = (T.IntegerType(), T.LongType(), T.DoubleType(),
                                        T.StringType(), T.TimestampType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "kernel_timings": _schema(*[(c, _INT) for c in KERNEL_PARAMS], ("Run_time", _DBL),
                              ("__index_level_0__", _LONG)),
    "flower_samples": _schema(("row_id", _LONG), *[(c, _DBL) for c in FLOWER_MEASURES],
                              ("target", _INT)),
    "digit_images": _schema(
        ("image_id", _LONG),
        ("image", T.StructType([T.StructField("bytes", T.BinaryType(), True),
                                T.StructField("path", _STR, True)])),
        ("label", _INT), ("split", _STR)),
    "car_transitions": _schema(
        ("run_id", _LONG), ("episode_id", _LONG), ("t", _LONG), ("seq", _LONG),
        ("obs", T.ArrayType(T.FloatType())), ("action", _INT), ("reward", _DBL),
        ("next_obs", T.ArrayType(T.FloatType())), ("terminal", _BOOL), ("logged_at", _TS)),
    "pole_steps": _schema(
        ("run_id", _LONG), ("episode_id", _LONG), ("t", _LONG),
        ("obs", T.ArrayType(T.FloatType())), ("action", _INT), ("reward", _DBL),
        ("terminal", _BOOL), ("logged_at", _TS)),
    "train_metrics": _schema(
        ("run_id", _LONG), ("step", _LONG), ("logged_at", _TS), ("loss", _DBL),
        ("reward", _DBL), ("lr", _DBL), ("step_seconds", _DBL)),
    "run_settings": _schema(
        ("run_id", _LONG), ("task", _STR), ("created_at", _TS), ("seed", _INT),
        ("lr", _DBL), ("lr_decay", _DBL), ("decay_every", _INT), ("batch_size", _INT),
        ("epochs", _INT), ("steps", _INT), ("reg_lambda", _DBL), ("discount", _DBL),
        ("exploration", _DBL), ("hidden_units", _INT), ("n_components", _INT),
        ("num_bins", _INT), ("note", _STR)),
    "model_params": _schema(
        ("model", _STR), ("name", _STR), ("shape", T.ArrayType(_INT)),
        ("values", T.ArrayType(_DBL))),
    "encoder_params": _schema(("name", _STR), ("unit", _LONG), ("values", T.ArrayType(T.FloatType()))),
    "lineitem": _schema(
        ("l_orderkey", _LONG), ("l_partkey", _LONG), ("l_suppkey", _LONG),
        ("l_linenumber", _INT), ("l_quantity", _DBL), ("l_extendedprice", _DBL),
        ("l_discount", _DBL), ("l_tax", _DBL), ("l_returnflag", _STR),
        ("l_linestatus", _STR), ("l_shipdate", T.TimestampNTZType())),
    "events": _schema(
        ("event_id", _LONG), ("ts", T.TimestampNTZType()), ("user_id", _LONG),
        ("event_type", _STR), ("value", _DBL), ("props", _STR)),
    "embeddings": _schema(
        ("vec_id", _LONG), ("embedding", T.ArrayType(T.FloatType())), ("label", _INT)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema (never inferred)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
