"""quarry: machine-learning and decision analytics on Spark DataFrames.

Subpackages:
  sources    declared-schema readers, ingestion with quarantine, model tables
  functions  column-expression helpers (hashed randomness, arrays, schedules)
  operators  reusable transformations, fitters and scorers over DataFrames
  plans      the named end-to-end jobs, each taking (spark, data_dir)
  streaming  incremental, checkpointed versions of the log jobs
"""

__version__ = "0.1.0"
