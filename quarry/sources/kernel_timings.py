"""Kernel timing ingestion: validation, quarantine and de-duplication.

A timing row is valid when every tuning parameter lies in its domain and the
timing is a positive number.  Rows sharing the leftover index are exact
copies of one run and count once.  Invalid rows are kept aside with a reason
instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.prepare import log_target
from quarry.session import work_path
from quarry.sources.tables import KERNEL_DOMAINS, KERNEL_PARAMS, read_table

ROW_KEY = "__index_level_0__"


def in_domain() -> Column:
    cond = F.lit(True)
    for name, values in KERNEL_DOMAINS.items():
        cond = cond & F.col(name).isin(values)
    return F.coalesce(cond, F.lit(False))


def rejection_reason() -> Column:
    """Why a row is invalid, or NULL when it is valid."""
    rt = F.col("Run_time")
    return (F.when(rt.isNull(), F.lit("null_run_time"))
             .when(rt <= 0, F.lit("nonpositive_run_time"))
             .when(~in_domain(), F.lit("out_of_domain")))


def distinct_runs(raw: DataFrame) -> DataFrame:
    """One row per leftover index (copies are identical)."""
    return raw.dropDuplicates([ROW_KEY])


def clean_timings(raw: DataFrame) -> DataFrame:
    """Valid distinct runs: row_index, the fourteen parameters, run_time, log_run_time."""
    valid = distinct_runs(raw).where(rejection_reason().isNull())
    return valid.select(F.col(ROW_KEY).alias("row_index"), *KERNEL_PARAMS,
                        F.col("Run_time").alias("run_time"),
                        log_target(F.col("Run_time")).alias("log_run_time"))


def quarantined_timings(raw: DataFrame) -> DataFrame:
    """Invalid distinct runs with their reason."""
    tagged = distinct_runs(raw).withColumn("reason", rejection_reason())
    return tagged.where(F.col("reason").isNotNull())


def load_clean_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_timings(read_table(spark, data_dir, "kernel_timings"))


def ingest_kernel_timings(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Read raw timings with the declared schema, write clean and quarantine tables.

    Returns the clean table as written (read back from ``out_dir``).
    """
    out_dir = out_dir or work_path(spark, "kernel_timings")
    raw = read_table(spark, data_dir, "kernel_timings")
    quarantined_timings(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean_timings(raw).write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")
