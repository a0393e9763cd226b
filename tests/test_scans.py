"""Running values from one sort against plain window functions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.scans import Wanted, scan


@pytest.mark.parametrize("hot", [0.3, 0.95])
def test_equals_window_functions_across_partitions_and_batches(spark, hot):
    random = np.random.default_rng(6)
    groups = np.where(random.random(700) < hot, 50, random.integers(0, 100, 700))  # made-up rows, most of them of one group
    rows = [(int(g), i, int(random.integers(2)), None if random.random() < 0.6 else float(random.normal()), None if random.random() < 0.3 else str(i))
            for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "g long, t long, n long, v double, s string").repartition(3)
    w = Window.partitionBy("g").orderBy("t")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("*", F.row_number().over(w).alias("k"), (F.sum("n").over(upto) - F.first("n").over(upto)).alias("later"),
                         F.last("s", ignorenulls=True).over(upto).alias("last"), F.lead("s").over(w).alias("next"), F.lead("v").over(w).alias("next_v"),
                         F.avg("v").over(w.rowsBetween(-8, 0)).alias("mean"))
    wanted = Wanted({"later": "n"}, {"last": "s"}, {"next": "s", "next_v": "v"}, {"mean": "v"}, 9)
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "5", "spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = {(r["g"], r["t"]): r.asDict() for r in scan(df, "g", ["t"], wanted).collect()}
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert len(got) == 700
    for row in expected.collect():
        mine = got[row["g"], row["t"]]
        assert mine.pop("mean") == (row["mean"] if row["mean"] is None else pytest.approx(row["mean"]))
        assert mine == {name: row[name] for name in mine}


def test_nothing_to_scan(spark):
    df = spark.createDataFrame([], "g long, t long, v double")
    assert scan(df, "g", ["t"], Wanted(means={"m": "v"}, window=3)).collect() == []
