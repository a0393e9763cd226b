"""Round trip of model parameter tables through durable storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_path
from quarry.sources import models
from quarry.sources.tables import read_table


def model_params_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every model's arrays to model storage and read them back in a new session.

    Reading a model that is not stored raises an error instead of returning
    an empty table.
    """
    out_dir = out_dir or work_path(spark, "model_store")
    rows = read_table(spark, data_dir, "model_params").dropDuplicates(["model", "name"])
    names = [r[0] for r in rows.select("model").distinct().collect()]
    models.save_model_table(rows, f"{out_dir}/models")
    fresh = spark.newSession()
    for name in names:
        models.load_model_table(fresh, f"{out_dir}/models", name)
    return models.load_model_table(fresh, f"{out_dir}/models")


# Expected-result SQL (DuckDB dialect): the stored parameter rows, each once.
ROUNDTRIP_SQL = 'SELECT DISTINCT model, name, shape, "values" FROM model_params'
