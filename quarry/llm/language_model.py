"""Score texts with a maximum-entropy word model learned from the corpus itself.

A word's probability has three factors: that of its class (from its ending)
given the words before, that of its part of the class (from its hash) given
the class and the words before, and its share of the occurrences of that
part.  Words never seen share what their class leaves for them by their
spelling, letter by letter.

The first two factors are softmaxes over hashed features of the context: the
word before (n-gram), the one before that (skip), both together, and their
classes.  What follows a feature in the corpus gives its weights; how much
features of each kind and frequency count is learned by distributed steps
along the gradient.

Counts are exact but for features that share a slot, and cover the whole
corpus: groups of documents send their distinct words and the features' counts
to buckets, which add them up and return each word's total.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.exchange import on_cogroup, on_group
from quarry.llm.storage import keep
from quarry.llm.text import Words, find_words, mix, slices
from quarry.session import ship_code, shuffle_partitions

CLASSES = 32  # the last one holds only the end of a text
PARTS = 32  # of each class
SLOTS = 1 << 17  # hashed features of the context, the bound of what a worker keeps of them
_LEVELS = 12  # features are as frequent as others of their level
_CLASS, _PART = slice(0, 4), slice(4, 7)  # features of either softmax; the second of each is the word before
_END = CLASSES - 1
_END_WORD = np.uint64(0x5DEECE66D << 8 | _END)
_TALLY = "bucket int, grp long, words binary, counts binary, cells binary, more binary"
_STATISTICS, _CELLS, _LETTERS = -1, -2, -3
_SPACE = 32  # begins and ends every spelling


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
    """All tokens of a slice of texts, each text closed by an end, and the text each belongs to.

    A token is the hash of its word with the class in its lowest five bits; the next five tell the part.
    """
    words = find_words(data, offsets, lower=True)
    last = words.data[words.ends - 1].astype(np.uint64)
    previous = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    kind = mix(last * np.uint64(256) + previous) % np.uint64(_END)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    tokens = np.full(len(text) + len(offsets) - 1, _END_WORD)
    tokens[np.arange(len(text)) + text] = words.hashes & ~np.uint64(31) | kind
    return tokens, np.repeat(np.arange(len(offsets) - 1), np.diff(words.first) + 1), words


def _letter_pairs(words: Words) -> np.ndarray:
    """For each byte of a slice, the byte before it in its word and itself as one number."""
    before = np.append(_SPACE, words.data[:-1]).astype(np.int64)[:len(words.data)]
    before[words.starts] = _SPACE
    return before * 256 + words.data


def _count_letters(words: Words, train: np.ndarray) -> np.ndarray:
    """How often each byte follows each other in the words marked by ``train``."""
    change = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.add.at(change, words.starts[train], 1)
    np.add.at(change, words.ends[train], -1)
    last = words.data[words.ends[train] - 1].astype(np.int64) * 256 + _SPACE
    return np.bincount(np.append(_letter_pairs(words)[np.cumsum(change[:-1]) > 0], last), minlength=65536)


def _spelling_logs(words: Words, letters: np.ndarray) -> np.ndarray:
    """Log10 probability of each word's spelling; those of all possible spellings add up to one."""
    total = np.append(0, np.cumsum(letters[_letter_pairs(words)]))
    return total[words.ends] - total[words.starts] + letters[words.data[words.ends - 1].astype(np.int64) * 256 + _SPACE]


def _features(tokens: np.ndarray) -> np.ndarray:
    """Slots of each token's features, one row for each kind; a text begins after two ends."""
    one = np.append(_END_WORD, tokens[:-1])
    two = np.where(one == _END_WORD, _END_WORD, np.append([_END_WORD, _END_WORD], tokens[:-2])[:len(tokens)])
    both, low = mix(two) + one, np.uint64(31)
    kinds = [(two & low) * np.uint64(CLASSES) + (one & low), one, two, both]
    kinds += [x + mix((tokens & low) + np.uint64(1)) for x in (two, one, both)]
    return np.stack([mix(x + np.uint64(0x9E3779B97F4A7C15 * (i + 1) % 2 ** 64)) % np.uint64(SLOTS) for i, x in enumerate(kinds)]).astype(np.int64)


def _outcomes(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and part of each token."""
    return (tokens & np.uint64(31)).astype(np.int64), (tokens >> np.uint64(5) & np.uint64(31)).astype(np.int64)


def _read(docs: pa.Table):
    for lo, hi, data, offsets in slices(docs.column("text").combine_chunks()):
        yield (lo, hi, *_tokens(data, offsets))


def _vocabulary(docs: pa.Table, buckets: int, cells: np.ndarray | None = None, letters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A group's distinct words by bucket, their training counts and the first word of each bucket.

    Counts what follows each feature into ``cells`` and the letters into
    ``letters``, if given.
    """
    learn = ~docs.column("held_out").to_numpy()
    seen, other = [], []
    for lo, _, tokens, text, spelled in _read(docs):
        train = learn[lo + text]
        seen.append(tokens[train])
        other.append(np.unique(tokens[~train]))
        if cells is not None:
            letters += _count_letters(spelled, train[tokens != _END_WORD])
            slots, (kind, part) = _features(tokens)[:, train], _outcomes(tokens[train])
            np.add.at(cells, (slots[_CLASS] * CLASSES + kind).ravel(), 1)
            np.add.at(cells, (slots[_PART] * PARTS + part).ravel(), 1)
    words, counts = np.unique(np.concatenate(seen), return_counts=True)
    more = np.setdiff1d(np.concatenate(other), words)
    words, counts = np.append(words, more), np.append(counts, np.zeros(len(more), np.int64))
    bucket = (mix(words) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((words, bucket))
    return words[order], counts[order], np.searchsorted(bucket[order], np.arange(buckets + 1))


def _tally(key, docs: pa.Table, buckets: int) -> pa.Table:
    cells, letters = np.zeros(SLOTS * CLASSES, dtype=np.int64), np.zeros(65536, dtype=np.int64)
    words, counts, first = _vocabulary(docs, buckets, cells, letters)
    group, rows = key[0].as_py(), []
    for b in range(buckets):
        mine = slice(first[b], first[b + 1])
        rows.append((b, group, words[mine].tobytes(), counts[mine].tobytes(), *_pack_cells(cells[b * _width(buckets):(b + 1) * _width(buckets)])))
    rows += [(buckets + i, group, None, part.tobytes(), None, None) for i, part in enumerate(np.split(letters, CLASSES))]
    return _table(rows)


def _width(buckets: int) -> int:
    """Cells of the feature table that a bucket adds up."""
    return -(-SLOTS * CLASSES // buckets)


def _pack_cells(cells: np.ndarray) -> tuple[bytes, bytes]:
    """Counts in one byte each, and what exceeds it as pairs of place and rest."""
    large = np.flatnonzero(cells > 255)
    return np.minimum(cells, 255).astype(np.uint8).tobytes(), np.stack([large, cells[large] - 255]).tobytes()


def _add_cells(total: np.ndarray, cells: bytes, more: bytes) -> None:
    total[:len(cells)] += np.frombuffer(cells, np.uint8)
    place, rest = np.frombuffer(more, np.int64).reshape(2, -1)
    total[place] += rest


def _table(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else ((),) * 6
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    return pa.table({name.split()[0]: pa.array(values, kind) for name, values, kind in zip(_TALLY.split(", "), columns, kinds)})


def _total(key, sent: pa.Table, buckets: int) -> pa.Table:
    """Totals of a bucket's words for each group in its own order, what the classes need to know of them, and its features' totals."""
    bucket = key[0].as_py()
    counts = [np.frombuffer(c, np.int64) for c in sent.column("counts").to_pylist()]
    if bucket >= buckets:
        return _table([(bucket - buckets, _LETTERS, None, sum(counts).tobytes(), None, None)])
    cells = np.zeros(_width(buckets), dtype=np.int64)
    for packed in zip(sent.column("cells").to_pylist(), sent.column("more").to_pylist()):
        _add_cells(cells, *packed)
    words = [np.frombuffer(w, np.uint64) for w in sent.column("words").to_pylist()]
    every = np.concatenate(words)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, int)
    every, total = every[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.zeros(0, int)
    leaf = (every & np.uint64(1023)).astype(np.int64)
    facts = np.array([np.bincount(leaf, weights=w, minlength=CLASSES * PARTS) for w in (total, total > 0, total == 1, total == 2)])
    rows = [(bucket, _STATISTICS, None, facts.tobytes(), None, None),
            (bucket, _CELLS, None, None, *_pack_cells(cells))]
    for group, mine in zip(sent.column("grp").to_pylist(), words):
        if len(mine):
            found = total[np.searchsorted(every, mine)]
            rows.append((bucket, group, None, found.astype("<u4" if found.max() < 2 ** 32 else "<u8").tobytes(), None, None))
    return _table(rows)


def _weights(cells: np.ndarray) -> np.ndarray:
    """Log of how much more often than by chance each outcome follows a feature; 0 for a feature never met."""
    return np.log((cells * CLASSES + 1) / (cells.sum(axis=-1, keepdims=True) + 1)).astype(np.float32)


def _level(number: np.ndarray) -> np.ndarray:
    """0 for features never met, else one more for each doubling of their number."""
    return np.minimum(np.ceil(np.log2(number + 1.0)), _LEVELS - 1).astype(np.int64)


class ContextModel(NamedTuple):
    """Weights and levels of all features, log shares of classes and of their parts, and what each kind and level counts."""

    weights: np.ndarray
    levels: np.ndarray
    classes: np.ndarray
    parts: np.ndarray
    strength: tuple[np.ndarray, np.ndarray]

    def logs(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each token's class and of its part of the class."""
        slots, (kind, part) = _features(tokens), _outcomes(tokens)
        classes = [self._softmax(slots[_CLASS, at], self.classes[None], kind[at], self.strength[0]) for at in _runs(len(tokens))]
        parts = [self._softmax(slots[_PART, at], self.parts[kind[at]], part[at], self.strength[1]) for at in _runs(len(tokens))]
        return np.concatenate(classes), np.concatenate(parts)

    def _softmax(self, rows: np.ndarray, base: np.ndarray, outcome: np.ndarray, strength: np.ndarray) -> np.ndarray:
        level = self.levels[rows]
        scores = base * strength[0, level[1]][:, None]
        for slot, factor in zip(rows, strength[np.arange(1, len(rows) + 1)[:, None], level]):
            scores += self.weights[slot] * factor[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        return scores[np.arange(len(outcome)), outcome] - np.log(np.exp(scores).sum(axis=1))


def _runs(number: int) -> list[slice]:
    """Tokens worked on at once, so that a very long text takes no more memory than others."""
    return [slice(lo, lo + 4096) for lo in range(0, number, 4096)]


def _curve(rows: np.ndarray, base: np.ndarray, outcome: np.ndarray, weights: np.ndarray, number: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Gradient of the log likelihood by ``strength``, and its curvature in the other columns.

    Each token is left out of the counts that predict it.
    """
    token, size, met = np.arange(len(outcome)), strength.size, number[rows]
    values = np.concatenate([np.broadcast_to(base, (1, len(outcome), base.shape[1])), weights[rows]])
    count = np.exp(values[1:, token, outcome] + np.log(met + 1.0)) - CLASSES
    values[1:, token, outcome] = np.log(np.maximum(count, 1.0) / (met + 1.0))
    level = _level(met - 1)
    place = np.concatenate([level[1:2], level + np.arange(1, len(rows) + 1)[:, None] * _LEVELS])
    scores = sum(v * s[:, None] for v, s in zip(values, strength.ravel().astype(np.float32)[place]))
    chance = np.exp(scores - scores.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    mean = np.einsum("kto,to->kt", values, chance)
    slope = np.bincount(place.ravel(), (values[:, token, outcome] - mean).ravel(), minlength=size)
    curve = np.zeros((size, size))
    for i in range(len(values)):
        spread = values[i] * chance
        for j in range(i + 1):
            both = np.einsum("to,to->t", spread, values[j]) - mean[i] * mean[j]
            part = np.bincount(place[i] * size + place[j], both, minlength=size * size).reshape(size, size)
            curve += part if i == j else part + part.T
    return np.column_stack([slope, curve])


def _step(now: np.ndarray, start: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Strengths after one step.  Few tokens move them little from ``start``, and none leaves the range of 0 to 2."""
    pull = 20.0
    best = np.linalg.solve(known[:, 1:] + pull * np.eye(now.size), known[:, 0] + pull * start.ravel())
    change = best - now.ravel()
    return np.clip(now + (change / max(1.0, 2 * np.abs(change).max())).reshape(now.shape), 0, 2)


def _curves(batches, known, classes: np.ndarray, parts: np.ndarray, strength: tuple):
    """The summed curves of both softmaxes over all texts of a task."""
    (weights, number), total = known.value, [np.zeros((s.size, s.size + 1)) for s in strength]
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0), 1 << 16):
            tokens = _tokens(data, offsets)[0]
            slots, (kind, part) = _features(tokens), _outcomes(tokens)
            for at in _runs(len(tokens)):
                total[0] += _curve(slots[_CLASS, at], classes[None], kind[at], weights, number, strength[0])
                total[1] += _curve(slots[_PART, at], parts[kind[at]], part[at], weights, number, strength[1])
    yield pa.RecordBatch.from_pydict({"classes": [total[0].tobytes()], "parts": [total[1].tobytes()]})


def fit_contexts(texts: DataFrame, cells: np.ndarray, number: np.ndarray, steps: int = 8) -> ContextModel:
    """Learn from all ``texts`` (columns text and chance, a number that deals them) how much each kind and level of feature counts.

    ``cells`` counts what followed each feature and ``number`` the words of
    each part (row) of each class (column).  Every text takes part in one step,
    each step has twice the texts of the one before, and each goes to the
    optimum of all curves found so far.  So the early steps, which start far
    from it, weigh little, and the last one rests on every text.
    """
    context = texts.sparkSession.sparkContext
    classes = np.log((number.sum(axis=0) + 1) / (number.sum() + CLASSES)).astype(np.float32)
    parts = np.log((number + 1) / (number.sum(axis=0) + PARTS)).T.astype(np.float32)
    start = strength = tuple(np.repeat([[1.0]] + [[0.2]] * n, _LEVELS, axis=1) for n in (4, 3))
    weights, met = _weights(cells), cells.sum(axis=1)
    known = context.broadcast((weights, met))
    found = [np.zeros((s.size, s.size + 1)) for s in start]
    for step in range(steps if number.any() else 0):
        turn = F.pmod("chance", F.lit(2 ** steps - 1)).between(2 ** step - 1, 2 ** (step + 1) - 2)
        curves = texts.where(turn).select("text").mapInArrow(
            lambda batches, now=strength: _curves(batches, known, classes, parts, now), "classes binary, parts binary")
        both = curves.rdd.map(lambda r: [np.frombuffer(x).reshape(s.size, -1) for x, s in zip(r, start)]).treeReduce(
            lambda a, b: [x + y for x, y in zip(a, b)])
        for total, new, now in zip(found, both, strength):
            total += np.column_stack([new[:, 0] + new[:, 1:] @ now.ravel(), new[:, 1:]])
        strength = tuple(_step(now, first, total) for now, first, total in zip(strength, start, found))
    known.unpersist()
    return ContextModel(weights, _level(met), classes, parts, tuple(x.astype(np.float32) for x in strength))


def _score(key, docs: pa.Table, totals: pa.Table, buckets: int, facts: np.ndarray, model, letters: np.ndarray) -> pa.Table:
    words, _, first = _vocabulary(docs, buckets)
    count = np.zeros(len(words), dtype=np.int64)
    for bucket, data in zip(totals.column("bucket").to_pylist(), totals.column("counts").to_pylist()):
        size = first[bucket + 1] - first[bucket]
        count[first[bucket]:first[bucket + 1]] = np.frombuffer(data, "<u4" if len(data) == 4 * size else "<u8")
    number, distinct, once, twice = facts.reshape(4, PARTS, CLASSES).sum(axis=1)
    off = np.clip(once / np.maximum(once + 2 * twice, 1), 0.05, 0.95)
    off[_END] = 0
    unseen = np.where(number > 0, off * distinct / np.maximum(number, 1), 1.0)
    kind, leaf = (words & np.uint64(31)).astype(np.int64), (words & np.uint64(1023)).astype(np.int64)
    inside = np.where(count > 0, (1 - unseen[kind]) * count / np.maximum(facts[0], 1)[leaf], unseen[kind])
    train, size = number.sum(), distinct.sum()
    base, inside = np.log10((count + 1) / (train + size + 1)), np.log10(np.maximum(inside, 1e-300))
    order = np.argsort(words)
    words, base, inside, known = words[order], base[order], inside[order], (count > 0)[order]
    out = []
    for lo, hi, tokens, text, spelled in _read(docs):
        at = np.searchsorted(words, tokens)
        spelling = np.zeros(len(tokens))
        spelling[tokens != _END_WORD] = _spelling_logs(spelled, letters)
        classes, parts = model.value.logs(tokens)
        score = inside[at] + classes / np.log(10) + np.where(known[at], parts / np.log(10), spelling)
        out.append([np.bincount(text, weights=w, minlength=hi - lo) for w in (np.ones(len(text)), known[at], base[at], score)])
    n, k, b, s = np.hstack(out)
    return pa.table({"doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), "n_tokens": n.astype(np.int64),
                     "n_known": k.astype(np.int64), "train_tokens": np.full(len(n), int(train)), "base_score": b, "score": s})


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from those not ``held_out``.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    met in training), train_tokens, base_score (single words with one added
    count) and score (the model).  A null text is empty and has only its end.
    Rows that repeat an id are all learned from and scored.  An empty table
    gives no rows; with nothing to learn from, every word is unseen.

    All training texts are counted, and how much each kind of feature counts
    is fitted on all of them.
    """
    spark = docs.sparkSession
    ship_code(spark)
    buckets = max(1, shuffle_partitions(spark))
    rows = docs.select(F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(buckets)).alias("grp"), F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text")).groupBy("grp")
    sent = rows.applyInArrow(on_group(_tally, buckets=buckets), _TALLY)
    totals = keep(sent.groupBy("bucket").applyInArrow(on_group(_total, buckets=buckets), _TALLY), "word-totals", release=True)
    # 4 x 1,024 numbers per bucket.
    facts = totals.where(F.col("grp") == _STATISTICS).select("counts").rdd.map(lambda r: np.frombuffer(r["counts"]).reshape(4, -1)) \
        .treeAggregate(np.zeros((4, CLASSES * PARTS)), np.add, np.add)
    # At most SLOTS x 32 counts.
    cells = np.zeros(_width(buckets) * buckets, dtype=np.int64)
    for r in totals.where(F.col("grp") == _CELLS).select("bucket", "cells", "more").collect():
        _add_cells(cells[r["bucket"] * _width(buckets):], r["cells"], r["more"])
    learned = docs.where(~F.coalesce(held_out, F.lit(False))).select(F.col(text_col).alias("text"), F.xxhash64(F.lit("fit"), F.col(id_col)).alias("chance"))
    model = spark.sparkContext.broadcast(fit_contexts(learned, cells[:SLOTS * CLASSES].reshape(SLOTS, CLASSES), facts[0].reshape(PARTS, CLASSES)))
    # One row of 256 x 256 numbers; one added count keeps every spelling possible.
    parts = totals.where(F.col("grp") == _LETTERS).orderBy("bucket").select("counts").collect()
    pairs = (np.frombuffer(b"".join(r["counts"] for r in parts), np.int64) if parts else np.zeros(65536)).reshape(256, 256) + 1
    letters = np.log10(pairs / pairs.sum(axis=1, keepdims=True)).ravel()
    return rows.cogroup(totals.where("grp >= 0").groupBy("grp")).applyInArrow(
        on_cogroup(_score, buckets=buckets, facts=facts, model=model, letters=letters),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
