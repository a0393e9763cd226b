"""Mini-batch descent in tasks against plain descent over the same batches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.schedule import decayed_rate, step_decay
from quarry.operators import minibatches as mini


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(2)
    x = random.random((1990, 3))
    y = x @ [1.0, -2.0, 0.5] + 3 + random.normal(size=1990) / 10
    return spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))], "id long, a double, b double, c double, y double")


def test_every_row_is_in_one_batch_of_each_epoch(spark, rows):
    deal = mini.deal_rows(rows, "id", 100, 7)
    assert (deal.count, deal.chunks, deal.batches) == (1990, 2, 20)
    sizes = {(r["epoch"], r["batch_id"]): r["n_rows"] for r in mini.batch_sizes(deal, 3).collect()}
    assert sizes == {(e, b): 90 if b == 19 else 100 for e in range(3) for b in range(20)}
    first, second = (mini.chunk_batches(1190, 1, epoch, 7, 100) for epoch in (0, 1))
    assert sorted(np.concatenate(first)) == sorted(np.concatenate(second)) == list(range(1190))
    assert set(first[0]) != set(second[0]) and (first[0] == mini.chunk_batches(1190, 1, 0, 7, 100)[0]).all()


def test_equals_descent_step_by_step_however_rows_lie(spark, rows):
    deal = mini.deal_rows(rows, "id", 100, 7)
    dealt = deal.rows.orderBy("place").toPandas()
    x, y, schedule = np.column_stack([dealt[["a", "b", "c"]], np.ones(1990)]), dealt["y"].to_numpy(), mini.Schedule(0.3, 0.9, 10, 0.05)
    state, losses = np.array([1.0, 0.0, 0.0, 2.0]), []
    for epoch in range(5):
        for chunk, places in enumerate((np.arange(800), np.arange(800, 1990))):
            for batch in mini.chunk_batches(len(places), chunk, epoch, 7, 100):
                z, error = x[places[batch]], x[places[batch]] @ state - y[places[batch]]
                losses.append((error ** 2).mean())
                state = state - schedule.rate(len(losses)) * (2 * z.T @ error / len(batch) + 2 * 0.01 * np.append(state[:3], 0))
    for layout in (deal, mini.deal_rows(rows.repartition(7), "id", 100, 7)):
        w, b, log = mini.descend_in_batches(layout, ["a", "b", "c"], "y", np.array([1.0, 0.0, 0.0]), 2.0, 0.01, 5, schedule)
        assert np.allclose([*w, b], state, rtol=0, atol=1e-9)
        log = log.orderBy("step").toPandas()
        assert list(log.step) == list(range(1, 101)) and np.allclose(log.loss, losses, rtol=1e-9)
        assert (log.epoch == (log.step - 1) // 20).all() and (log.batch_id == (log.step - 1) % 20).all()


def test_rate_of_one_step_is_that_of_the_list():
    for settings in ((0.01, 0.99, 10, 0.0001), (1.0, 0.5, 1, 0.1), (0.05, 0.9, 3, 0.2)):
        assert [decayed_rate(k, *settings) for k in range(1, 601)] == pytest.approx(step_decay(*settings, 600))
