"""Tell the language of texts with hyperdimensional letter profiles.

Every letter has a random vector of signs.  The vectors of three consecutive
letters, each shifted by its place, are multiplied into the vector of the
letter group; the vectors of all groups of a text add up to the text's vector,
and those of all texts in a language to its prototype.  A text has the
language whose prototype makes the largest cosine with it.

Adding is linear, so a text need not be built in all dimensions: the product
of every letter group with every prototype is worked out once, and a text sums
them.  The vectors of different groups are almost orthogonal, which makes the
length of a text's vector that of its group counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import slices
from quarry.session import ship_code

_SYMBOLS = 64  # 0 for all that is no letter, 1 to 26 for a to z, the rest for other letters
_GROUPS = _SYMBOLS ** 3
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Symbol of each code point, upper and lower case alike."""
    table = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x32400):
        letter = chr(code)
        if letter.isalpha():
            lower = ord(letter.lower()[0])
            table[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower % 37
    return table


def letter_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct groups of three symbols with a letter in them, and their counts."""
    table = _symbol_table()
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    for lo, hi, data, _ in slices(texts):
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype="<u4")
        symbols = table[codes].astype(np.int32)
        ends = np.cumsum(lengths[lo:hi])
        for a, b in zip((ends - lengths[lo:hi]).tolist(), ends.tolist()):
            s = np.concatenate(([0], symbols[a:b], [0]))
            s = s[np.append(True, (s[1:] > 0) | (s[:-1] > 0))]  # runs of other characters count as one
            groups = (s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:]
            yield np.unique(groups, return_counts=True) if s.any() else (groups[:0], groups[:0])


def _count(batches):
    """Letter groups of a task's texts by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, (groups, counts) in zip(batch.column(0).to_pylist(), letter_groups(batch.column(1))):
            if lang not in totals:
                totals[lang] = np.zeros(_GROUPS, dtype=np.int64)
            totals[lang][groups] += counts
    for lang, total in totals.items():
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(there), pa.string()), "grp": pa.array(there, pa.int64()), "n": total[there]})


def learn_profiles(labelled: DataFrame, dimensions: int = 2048, seed: int = 7) -> tuple[list[str], np.ndarray]:
    """Languages and the product of each letter group with each language's unit prototype.

    ``labelled`` has (lang, text); all its rows with both count.  The driver
    receives at most 64**3 counts per language.  Prototypes are taken from
    their mean, so that what all languages share tells nothing.
    """
    ship_code(labelled.sparkSession)
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    counts = rows.mapInArrow(_count, "lang string, grp long, n long").groupBy("lang", "grp").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.zeros((len(names), _GROUPS), dtype=np.float32)
    if not names:
        return names, table
    groups = np.unique(counts["grp"].to_numpy(dtype=np.int64))
    share = np.zeros((len(names), len(groups)), dtype=np.float32)
    share[np.searchsorted(names, counts["lang"]), np.searchsorted(groups, counts["grp"])] = counts["n"]
    share /= share.sum(axis=1, keepdims=True)
    if len(names) > 1:
        share -= share.mean(axis=0)
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], dtype=np.int8), (_SYMBOLS, dimensions))
    second, first = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)

    def vectors(part: np.ndarray) -> np.ndarray:
        return (first[part // _SYMBOLS ** 2] * second[part // _SYMBOLS % _SYMBOLS] * letters[part % _SYMBOLS]).astype(np.float32)

    steps = [slice(k, k + 4096) for k in range(0, len(groups), 4096)]
    prototypes = sum(share[:, s] @ vectors(groups[s]) for s in steps)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    for s in steps:
        table[:, groups[s]] = prototypes @ vectors(groups[s]).T / np.sqrt(dimensions)
    return names, table


def _predict(batches, names: list[str], table: np.ndarray):
    for batch in batches:
        langs, scores = [], []
        for groups, counts in letter_groups(batch.column(batch.num_columns - 1)):
            if not len(groups) or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            cosine = table[:, groups] @ counts.astype(np.float32) / np.sqrt(float(counts @ counts))
            best = int(cosine.argmax())
            langs.append(names[best])
            scores.append(float(min(1.0, max(0.0, cosine[best]))))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                         names=["doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, profiles: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text, as doc_id, lang_pred and score (the cosine, 0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.  Of equal cosines the first language in
    alphabetical order wins.
    """
    ship_code(docs.sparkSession)
    names, table = profiles
    shared = docs.sparkSession.sparkContext.broadcast(table)  # four bytes for each of 64**3 groups and language
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(lambda batches: _predict(batches, names, shared.value), "doc_id long, lang_pred string, score double")


def language_of(text: Column, profiles: tuple[list[str], np.ndarray]) -> Column:
    """The language of a text as a column, for filters that should not move the rows."""
    names, table = profiles
    shared = SparkSession.active().sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def predict(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([pa.nulls(len(texts), pa.int64()), texts], ["id", "text"])
        return next(_predict([batch], names, shared.value)).column(1)

    return predict(text)
