"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from quarry.session import work_path


def keep(df: DataFrame, name: str, release: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and return it as read from there.

    Later uses read the file instead of computing it again, and an executor
    lost meanwhile costs nothing.  Spark removes the shuffle files of finished
    steps once the driver has collected its garbage; ``release`` asks for that
    at once, which is worth it where a step has shuffled the whole corpus.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    if release:
        gc.collect()
        df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
