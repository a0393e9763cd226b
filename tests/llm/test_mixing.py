"""Source mixing against a plain walk over the same random order.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from quarry.functions.random import uniform
from quarry.llm import mixing

DOCS = "doc_id long, text string, source string, size string, target string"  # the last two clash with results


def test_shares_follow_the_weights_until_a_source_is_full():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], 120, 2) == [60, 20, 40]
    assert mixing.source_targets([10, 100, 100], [3, 1, 2], 120, 2) == pytest.approx([20, 100 / 3, 200 / 3])
    assert mixing.source_targets([10, 0, 5], [1, 1, 1], 90, 2) == [20, 0, 10]
    assert mixing.source_targets([50, 50], [1, 0], 60, 2) == [60, 0]
    assert mixing.source_targets([], [], 0, 2) == []


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    rows = [(i, " ".join("w" * chance.randint(1, 40)), ["big", "big", "big", "small", None][i % 5], "x", "y") for i in range(400)]
    return rows + [(400, None, "big", "x", "y"), (401, "", "small", "x", "y"), (402, None, "blank", "x", "y"), (403, "long " * 30_000, "big", "x", "y"),
                   (404, "no weight", "other", "x", "y"), (405, "a b\x1fc \t\n d", "small", "x", "y")]


def test_mix_cuts_each_source_at_its_target(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "_RANGE_ROWS", 7)  # many ranges, as in a large source
    docs, weights = spark.createDataFrame(rows, DOCS), {"big": 1, "small": 4, None: 3, "blank": 2}
    got = {r["doc_id"]: r.asDict() for r in mixing.mix_sources(docs.repartition(7), weights).collect()}
    again = mixing.mix_sources(docs.coalesce(1), weights).collect()
    assert got == {r["doc_id"]: r.asDict() for r in again} and len(got) == len(rows)

    draw = {r["doc_id"]: r["draw"] for r in docs.select("doc_id", uniform(17, "doc_id").alias("draw")).collect()}
    for source in ("big", "small", None, "blank", "other"):
        mine = sorted((r[0] for r in rows if r[2] == source), key=draw.get)
        total, target = sum(got[d]["size"] for d in mine), got[mine[0]]["target"]
        assert {got[d]["source_size"] for d in mine} == {total}
        left = round(target)
        expected = dict.fromkeys(mine, 0)
        while left and total:
            for doc in mine:
                words = min(left, got[doc]["size"])
                expected[doc] += words
                left -= words
        assert {d: got[d]["taken"] for d in mine} == expected
    assert got[405]["size"] == 2 and got[403]["size"] == 30_000 and got[400]["size"] == 0 and got[404]["taken"] == 0


def test_mix_of_nothing_and_too_many_sources(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    assert mixing.mix_sources(docs.limit(0), {"big": 1}).collect() == []
    with pytest.raises(ValueError, match="more than 2 sources"):
        mixing.mix_sources(docs, {"big": 1}, max_sources=2)


def test_repeated_rows_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", "", "")] * 4, DOCS)
    assert sorted(r["taken"] for r in mixing.mix_sources(docs, {"s": 1}, share=1.25).collect()) == [3, 3, 3, 6]
