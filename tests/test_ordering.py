"""Skew-proof ordering helpers against plain window functions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ordering import last_non_null, lag_by_index, number_within, running_sum, trailing_window


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    # Made-up rows: group 1 is hot (most rows), values have gaps (nulls).
    groups = np.where(rng.random(400) < 0.7, 1, rng.integers(2, 6, 400))
    data = [(int(g), int(i), None if rng.random() < 0.2 else float(rng.normal()))
            for i, g in enumerate(groups)]
    return spark.createDataFrame(data, "g long, t long, v double").repartition(5)


def _by_key(df, cols):
    return {(r["g"], r["t"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_numbering_and_running_sum(rows):
    w = Window.partitionBy("g").orderBy("t")
    expected = rows.select("g", "t", F.row_number().over(w).alias("k"),
                           F.sum(F.coalesce("v", F.lit(0.0))).over(w).alias("s"))
    got_k = number_within(rows, ["g"], ["t"], "k", partitions=7)
    got_s = running_sum(rows, ["g"], ["t"], "v", "s", partitions=3)
    e = _by_key(expected, ["k", "s"])
    k = _by_key(got_k, ["k"])
    s = _by_key(got_s, ["s"])
    assert all(k[key][0] == e[key][0] for key in e)
    assert all(s[key][0] == pytest.approx(e[key][1], abs=1e-9) for key in e)


def test_trailing_window_and_last_value(rows):
    numbered = number_within(rows, ["g"], ["t"], "k", partitions=4)
    got = trailing_window(numbered, ["g"], "k", 5, lambda win: {"m": F.avg("v").over(win)}, block_rows=7)
    got = last_non_null(got, ["g"], "k", "v", "lv", block_rows=6)
    w = Window.partitionBy("g").orderBy("t")
    expected = rows.select("g", "t", F.avg("v").over(w.rowsBetween(-4, 0)).alias("m"),
                           F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
                           .alias("lv"))
    e = _by_key(expected, ["m", "lv"])
    g = _by_key(got, ["m", "lv"])
    assert e.keys() == g.keys()
    for key, (m, lv) in e.items():
        assert (g[key][0] is None and m is None) or g[key][0] == pytest.approx(m, abs=1e-12)
        assert g[key][1] == lv


def test_next_row_join(rows):
    numbered = number_within(rows, ["g"], ["t"], "k")
    paired = lag_by_index(numbered, ["g"], "k", {"t": "next_t"}, offset=1)
    w = Window.partitionBy("g").orderBy("t")
    expected = _by_key(rows.select("g", "t", F.lead("t").over(w).alias("next_t")), ["next_t"])
    assert _by_key(paired, ["next_t"]) == expected
