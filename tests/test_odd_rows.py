"""The iterative jobs and the embedding jobs on tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import math

import pytest

from quarry.plans import flowers, lineitem, runtime


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def test_iterative_jobs_few_steps(spark, odd_dir):
    log = runtime.runtime_logistic_fit(spark, odd_dir, steps=3).collect()
    assert len(log) == 3 and all(math.isfinite(r["loss"]) for r in log)
    job = runtime.runtime_classification_job(spark, odd_dir, steps=3).first()
    assert job["n_test"] > 0 and 0 <= job["accuracy"] <= 1
    li = lineitem.lineitem_charge_classification(spark, odd_dir, steps=3).first()
    assert li["n_test"] > 0 and math.isfinite(li["final_loss"])
    fit = flowers.flower_mlp_fit(spark, odd_dir, epochs=3).collect()
    assert len(fit) == 3 and all(math.isfinite(r["loss"]) for r in fit)
    mlp = flowers.flower_mlp_job(spark, odd_dir, epochs=3).first()
    assert mlp["n_train"] > 0 and mlp["n_test"] > 0
