"""A stored table with one row per key, kept up to date in place of its readers.

Keys are dealt into buckets.  A merge rewrites only the buckets that the new
rows touch, into a folder of its own, and then names them in a new manifest.
The manifest appears in one step, so readers see the table before a merge or
after it, and a merge that stopped halfway has changed nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import list_names, move_file, write_bytes


class KeyedTable:
    """A table in ``path`` in which, of all rows merged with a key, the one with the latest ``order`` stands.

    ``bucket`` is an expression over the keys whose equal values lie together,
    by default all keys.  Rows that arrive together should share few of its
    values, since every merge rewrites the buckets it touches; choose
    ``buckets`` so that one fits a task.  It must stay the same for a table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], order: str, bucket: str | None = None, buckets: int = 64):
        self.spark, self.path, self.schema, self.keys, self.order = spark, path, schema, keys, order
        self.bucket = F.pmod(F.xxhash64(F.expr(bucket)) if bucket else F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def _manifest(self) -> dict:
        versions = [int(name.removesuffix(".json")) for name in list_names(self.spark, f"{self.path}/manifests") if name.endswith(".json")]
        if not versions:
            return {"version": -1, "batch": -1, "folders": {}}
        text = self.spark.read.text(f"{self.path}/manifests/{max(versions)}.json", wholetext=True).first()[0]
        return {"version": max(versions), **json.loads(text)}

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders]) if folders else self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame, batch: int | None = None) -> None:
        """Merge ``rows``.  With ``batch``, a number that grows, a batch that is already in the table is left out."""
        current = self._manifest()
        if batch is not None and batch <= current["batch"]:
            return
        folders, names = current["folders"], self.schema.names
        touched = [r[0] for r in rows.select(self.bucket.alias("b")).distinct().collect()]  # at most one for each bucket
        if touched:
            every = self._rows([folders[str(b)] for b in touched if str(b) in folders]).unionByName(rows.select(*names))
            others = [F.col(c) for c in names if c not in self.keys]
            latest = every.groupBy(*self.keys).agg(F.max_by(F.struct(*others), self.order).alias("row")).select(*self.keys, "row.*")
            target = f"data/{current['version'] + 1}-{uuid.uuid4().hex[:8]}"
            latest.select(*names).withColumn("bucket", self.bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{target}")
            folders = folders | {str(b): f"{target}/bucket={b}" for b in touched}
        written = json.dumps({"batch": current["batch"] if batch is None else batch, "folders": folders}).encode()
        draft = f"{self.path}/drafts/{uuid.uuid4().hex}.json"
        write_bytes(self.spark, draft, written)
        if not move_file(self.spark, draft, f"{self.path}/manifests/{current['version'] + 1}.json"):
            raise RuntimeError(f"{self.path} was changed by another merge at the same time")

    def read(self) -> DataFrame:
        """The table as of now, one row per key."""
        return self._rows(sorted(self._manifest()["folders"].values()))
