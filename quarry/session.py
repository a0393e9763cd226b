"""Session helpers: building a session and finding the shared work folder.

Every job that must survive lost executors writes its intermediate tables
and checkpoints under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting names shared storage and must be set by whoever starts
the session.  Only a local-mode session without it gets a fresh private
folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "quarry", master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, no web UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # Streaming state (seen steps, counts, Q tables) lives in RocksDB on
        # local disk instead of executor memory, with changelog checkpoints.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a fresh folder is made
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    registered = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_CONF, None) or (registered.get() if registered.isDefined() else None)
    if root:
        if not registered.isDefined():
            sc.setCheckpointDir(root)
        return str(root)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running quarry jobs"
        )
    root = tempfile.mkdtemp(prefix="quarry-run-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder for one job's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop-compatible file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder on any Hadoop-compatible file system ([] if absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def completed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbered sub-folders of ``path`` that were written completely (have _SUCCESS)."""
    return sorted(int(name) for name in list_names(spark, path)
                  if name.isdigit() and "_SUCCESS" in list_names(spark, f"{path}/{name}"))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def move_file(spark: SparkSession, source: str, target: str) -> bool:
    """Give a file another name in one step; False where that name is taken."""
    fs, hpath = _fs(spark, target)
    if fs.exists(hpath):
        return False
    fs.mkdirs(hpath.getParent())
    return bool(fs.rename(_fs(spark, source)[1], hpath))


def ship_code(spark: SparkSession) -> None:
    """Make the quarry package importable by Python workers (once per context).

    Jobs that run Python inside tasks (Arrow batches, grouped maps, blocks)
    pickle functions by name from this package.  A zip of the package is
    written to the shared work folder and added with ``addPyFile``, as
    ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_quarry_shipped", False):
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{checkpoint_root(spark).rstrip('/')}/code/{uuid.uuid4().hex[:12]}/quarry.zip"
    write_bytes(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    sc._quarry_shipped = True
