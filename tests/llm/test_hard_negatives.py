"""Hard negatives against brute force over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mined

VECTORS = "vec_id long, label int, embedding array<float>, score string, rank string"  # the last two clash with results


def _rows() -> list[tuple]:
    random = np.random.default_rng(8)
    centres = random.normal(size=(6, 12)) / 3
    rows = [(i, int(random.integers(4)), (centres[i % 6] + random.normal(size=12) / 6).tolist(), "", "") for i in range(900)]
    rows += [(i, i % 3, [0.5] * 12, "", "") for i in range(900, 1100)]  # one very common vector
    rows += [(1100, 1, [0.0] * 12, "", ""), (1110, 2, [-0.5] * 12, "", ""), (1120, None, [0.1] * 12, "", ""), (1130, 1, None, "", ""),
             (1140, 1, [float("nan")] * 12, "", ""), (1150, 1, [None] + [0.1] * 11, "", ""), (1160, 1, [0.3] * 3, "", ""), (1170, 9, [0.2] * 12, "", "")]
    return rows + rows[:1]


def _brute_force(rows: list[tuple], every: int) -> list[tuple]:
    good = {r[0]: r for r in rows if r[1] is not None and r[2] and len(r[2]) == 12 and None not in r[2] and np.isfinite(r[2]).all()}
    ids, labels = np.array(sorted(good)), np.array([good[i][1] for i in sorted(good)])
    grid = np.floor(256 * np.array([good[i][2] for i in sorted(good)], dtype=np.float32).astype(float)).astype(int)
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = grid @ grid[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(fits[:5], 1)]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.fixture(scope="module")
def rows():
    return _rows()


def test_equals_brute_force_however_rows_are_dealt(spark, rows, monkeypatch):
    vectors, expected = spark.createDataFrame(rows, VECTORS), _brute_force(rows, 10)
    assert len(expected) > 300
    found = mined.hard_negatives(vectors.repartition(5), F.col("vec_id") % 10 == 0, clusters=8)
    assert sorted(map(tuple, found.collect())) == expected
    for name, value in (("_BLOCK", 256), ("_ANCHORS", 40), ("_WALK", 16), ("_MEMBERS", 4)):
        monkeypatch.setattr(mined, name, value)
    # Blocks of this size are made on the driver's side only; workers keep their own, which hold any block.
    found = mined.hard_negatives(vectors, F.col("vec_id") % 10 == 0, clusters=3, sample_rows=20)
    assert sorted(map(tuple, found.collect())) == expected


def test_members_stop_once_no_candidate_can_be_better():
    """A walk ends at the certified bound: rows behind it are never scored."""
    random = np.random.default_rng(3)
    rows = np.round(random.normal(size=(4096, 8)) * 100)
    length = np.sqrt((rows ** 2).sum(axis=1))
    order = np.argsort(-length)
    member, best = rows[order[:1]] * 5, np.full((1, 1, 3), -np.inf)
    broken = rows[order].copy()
    broken[3 * mined._WALK:] = np.nan  # would spoil every comparison if it was touched
    shared = (np.where(np.arange(4096) < 10, length[order], 1e-3), broken, np.arange(4096.0), np.arange(4096), np.ones(4096))
    mined._walk(member, np.array([-1]), np.array([1]), np.full((1, 1), -np.inf), np.full((1, 1), np.inf), best, shared, same=True)
    assert np.isfinite(best).all()


def test_odd_tables(spark, rows):
    vectors = spark.createDataFrame(rows, VECTORS)
    assert mined.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert mined.hard_negatives(vectors, F.lit(False)).collect() == []
    assert mined.hard_negatives(vectors.where("label = 1"), F.col("vec_id") % 10 == 0).collect() == []
    with pytest.raises(ValueError, match="too long"):
        mined.hard_negatives(spark.createDataFrame([(1, 1, [1e12], "", "")], VECTORS), F.lit(True))
