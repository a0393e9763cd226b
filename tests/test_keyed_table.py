"""A keyed table against the rows merged into it, also when a merge stops halfway."""

from __future__ import annotations

import random

import pytest

from quarry.session import list_names
from quarry.sources import keyed_table
from quarry.sources.tables import _schema, _LONG, _STR

SCHEMA = _schema(("id", _LONG), ("at", _LONG), ("text", _STR))


def _table(spark, path):
    return keyed_table.KeyedTable(spark, str(path), SCHEMA, ["id"], "at", bucket="id div 10", buckets=16)


def test_latest_rows_stand_and_untouched_buckets_stay(spark, tmp_path, monkeypatch):
    chance, expected, table = random.Random(1), {}, _table(spark, tmp_path)
    for batch in range(4):
        rows = [(chance.randrange(60 * (batch < 2) + 10), chance.randrange(10 ** 9), None if i == 3 else str(i)) for i in range(80)]
        for key, at, text in rows:
            expected[key] = max(expected.get(key, (-1, "")), (at, text), key=lambda row: row[0])
        before = set(table._manifest()["folders"].values())
        table.merge(spark.createDataFrame(rows, SCHEMA), batch)
        stored = table.read().collect()
        assert {r["id"]: (r["at"], r["text"]) for r in stored} == expected and len(stored) == len(expected)
        assert batch < 2 or len(before & set(table._manifest()["folders"].values())) == len(before) - 1

    table.merge(spark.createDataFrame([(1, 10 ** 10, "again")], SCHEMA), 3)  # a batch that is already in
    monkeypatch.setattr(keyed_table, "move_file", lambda *_: pytest.fail("stopped"))
    with pytest.raises(BaseException, match="stopped"):
        table.merge(spark.createDataFrame([(1, 10 ** 10, "half")], SCHEMA), 4)
    monkeypatch.undo()
    assert {r["id"]: (r["at"], r["text"]) for r in _table(spark, tmp_path).read().collect()} == expected
    table.merge(spark.createDataFrame([(1, 10 ** 10, "whole")], SCHEMA), 4)
    assert {r["id"]: r["text"] for r in table.read().collect()}[1] == "whole" and len(list_names(spark, f"{tmp_path}/manifests")) >= 5


def test_empty_table_and_batch(spark, tmp_path):
    table = _table(spark, tmp_path)
    assert table.read().collect() == []
    table.merge(spark.createDataFrame([], SCHEMA), 0)
    assert table.read().collect() == []
