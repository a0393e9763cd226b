"""Every stage of the corpus pipeline on a few made-up documents, secrets included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from quarry.llm.queries import tokenizer_file
from tokenizers import Tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
_WORDS = random.Random(2).sample([a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprst"], 400)
ITEM = "which of these seven rivers flows north through the largest desert of the continent"
KEY = "AKIA" + "Q7RT2LMX9PZK4WVB"  # not a real key


def _prose(seed: int, count: int = 60) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    near = _prose(1, 200).split()
    near[100] = "changed"
    texts = {1: _prose(1, 200), 2: " ".join(near), 3: _prose(3), 4: _prose(4) + " " + ITEM.replace("seven", "sevem") + " " + _prose(5),
             5: f"{_prose(6)}\naws_access_key_id = {KEY}\n{_prose(7)}", 6: "12 34 !!", 7: None, 8: "", 9: _prose(3), 10: _prose(8, 4000)}
    rows = [(i, t, "xx", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_does_its_work_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["language"]) == {1, 2, 3, 4, 5, 9, 10}
    assert set(kept["near duplicates"]) == {1, 3, 4, 5, 10}
    assert set(kept["benchmark leaks"]) == {1, 3, 5, 10}
    assert KEY not in kept["secrets"][5] and kept["secrets"][5].startswith(_prose(6))
    assert {i: t for i, t in kept["secrets"].items() if i != 5} == {i: t for i, t in kept["benchmark leaks"].items() if i != 5}
    assert all(r["n_chars"] == len(r["text"]) for r in docs.collect())

    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    encode = Tokenizer.from_file(tokenizer_file()).encode
    assert {d: sum(r["length"] for r in packed if r["doc_id"] == d) for d in kept["secrets"]} == \
        {d: len(encode(t, add_special_tokens=False).ids) + 1 for d, t in kept["secrets"].items()}
    assert len(corpus_pipeline.run(spark, folder).collect()) == len(packed)
