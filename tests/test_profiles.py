"""Exact and stored column profiles against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.prepare import profile
from quarry.operators.sketches import profile_part, stored_profile
from quarry.plans import runtime
from quarry.sources.tables import SCHEMAS

NAMES = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def _expected(values):
    return [len(values), values.mean(), values.std(ddof=1), values.min(), *np.quantile(values, [0.25, 0.5, 0.75]), values.max()]


def test_profiles_of_skewed_tied_and_empty_columns(spark):
    random = np.random.default_rng(9)
    table = {"wide": np.exp(random.normal(size=9000) * 3), "tied": random.integers(0, 3, 9000).astype(float)}
    rows = spark.createDataFrame([(float(a), float(b), None) for a, b in zip(*table.values())], "wide double, tied double, blank double").repartition(5)
    columns = {c: F.col(c) for c in rows.columns}
    exact = {r["column"]: [r[c] for c in NAMES] for r in profile(rows, columns).collect()}
    parts = profile_part(rows.where("wide < 1"), columns).unionByName(profile_part(rows.where("wide >= 1"), columns)).unionByName(profile_part(rows.limit(0), columns))
    stored = {r["column"]: [r[c] for c in NAMES] for r in stored_profile(parts).collect()}
    assert exact["blank"] == stored["blank"] == [0] + [None] * 7
    for name, values in table.items():
        assert exact[name] == pytest.approx(_expected(values))
        assert [stored[name][i] for i in (0, 1, 2, 3, 7)] == pytest.approx([exact[name][i] for i in (0, 1, 2, 3, 7)])
        for p, value in zip((0.25, 0.5, 0.75), stored[name][4:7]):
            assert value in values and (values < value).mean() - 0.01 <= p <= (values <= value).mean() + 0.01


def test_new_files_are_added_without_reading_old_ones(spark, small_dir, tmp_path):
    raw = spark.read.schema(SCHEMAS["kernel_timings"]).parquet(f"{small_dir}/kernel_timings.parquet")
    table = f"{tmp_path}/data/kernel_timings.parquet"
    raw.where("MWG < 64").coalesce(1).write.parquet(table)
    runtime.runtime_profile_approx(spark, f"{tmp_path}/data", out_dir=f"{tmp_path}/out")
    for file in (tmp_path / "data" / "kernel_timings.parquet").glob("*.parquet"):
        file.write_bytes(b"cannot be read again")
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    raw.where("MWG >= 64").coalesce(1).write.mode("append").parquet(table)
    got = runtime.runtime_profile_approx(spark, f"{tmp_path}/data", out_dir=f"{tmp_path}/out").toPandas().set_index("column")
    whole = runtime.runtime_profile(spark, small_dir).toPandas().set_index("column")
    same = ["count", "mean", "std", "min", "max"]
    assert np.allclose(got.loc[whole.index, same], whole[same])
