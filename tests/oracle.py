"""Compare a Spark job with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _naive_utc(v):
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert("UTC").tz_localize(None)
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _naive_utc(a), _naive_utc(b)
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) \
            or (isinstance(b, float) and math.isnan(b)):
        na = a is None or (isinstance(a, float) and math.isnan(a))
        nb = b is None or (isinstance(b, float) and math.isnan(b))
        return na and nb
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        got = got.sort_values(key).reset_index(drop=True)
        expected = expected.sort_values(key).reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), expected[col].tolist())):
            a = None if a is pd.NA else a
            b = None if b is pd.NA else b
            assert _same(a, b, rel, abs_), f"column {col} row {i}: {a!r} != {b!r}"
