"""Find documents whose sets of word shingles are nearly equal, and group them.

Each set is folded into a parity sketch: every shingle is XORed into one word
of bits, so two sketches differ in at most as many words as the sets differ in
shingles.  Within a band of set sizes, the wanted similarity allows at most d
differing shingles; sketches of more than d words must therefore agree in one
word at least.  Documents that share such a word are candidates, and the sets
themselves decide.

Sets that are equal are represented by one document.  Candidates are first
compared with the document that shares most words among the smallest of each
word.  A link between two groups that this leaves needs many words that both
documents share, so only documents with that many words which still occur in
different groups are compared too.  A group of thousands of copies costs about
one comparison each, a passage that many documents quote costs none, and no
link that would join two groups is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.exchange import PACKETS, Repeats, group_numbers, on_cogroup, on_group, packets, repeated
from quarry.llm.storage import keep
from quarry.llm.text import find_words, mix, slices, window_hashes
from quarry.session import ship_code

SKETCHED = "doc_id long, n_shingles long, print binary, words array<long>, even int, odd int, shingles binary"
_BLOCK = 512  # documents in a block that is compared with another
_COLUMNS = 4096  # shingles compared at once
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """One after the other, sorted distinct hashes of each text's ``width``-word shingles, A to Z folded.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    for _, _, data, offsets in slices(texts):
        words = find_words(data, offsets, lower=True)
        windows = window_hashes(words.hashes, width)
        for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if hi - lo >= width:
                mine = np.sort(windows[lo:hi - width + 1])  # several times as fast as np.unique
                yield mine[np.append(True, mine[1:] != mine[:-1])]
            else:
                yield window_hashes(words.hashes[lo:hi], hi - lo, salt=hi - lo) if hi > lo else windows[:0]


def sketch_size(low: int, high: int, percent: int) -> tuple[int, int]:
    """(words, spare) of the sketches of sets with ``low`` to ``high`` shingles.

    Sets that are similar enough differ in at most ``words - 1 - spare``
    words, so ``spare + 1`` words agree.  ``spare`` is well above the number
    of words that stay empty in nearly all sets.
    """
    least = (100 - percent) * 2 * high // (100 + percent) + 1
    empty = least * math.exp(-low / least) if least > 1 else 0
    spare = math.ceil(empty + 4 * math.sqrt(empty) + 2) + least // 8 if empty else 0
    return least + spare, spare


def band_words(hashes: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """Words of a set's parity sketches, and how many of them a similar set has too, for each of its bands.

    Each word is hashed with its band and position; its lowest bit is that of
    the band, which tells the words of a set's two bands apart.

    An empty word says nothing, so it is left out unless the set has more of
    them than the sketch has spare ones.
    """
    n, found = len(hashes), []
    if not n:
        return found
    ratio = max(1.25, 100 / percent)
    band = int(math.log(n) / math.log(ratio))
    band += math.ceil(ratio ** (band + 1)) <= n
    band -= math.ceil(ratio ** band) > n
    for b in (band, band + 1):
        low, high = math.ceil(ratio ** b), math.ceil(ratio ** (b + 1)) - 1
        if high < low or b > band and 100 * n < percent * low:
            continue
        words, spare = sketch_size(low, high, percent)
        # Sorted hashes lie in order of their words.
        place = ((hashes >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        sketch, place = np.bitwise_xor.reduceat(hashes, first), place[first]
        least = spare + 1 - (words - len(first))
        if least < 1:
            whole = np.zeros(words, dtype=np.uint64)
            whole[place.astype(np.int64)] = sketch
            sketch, place = whole, np.arange(words, dtype=np.uint64)
        h = mix(mix(sketch) + _SPREAD * (place * np.uint64(256) + np.uint64(b + 1)))
        found.append((h & ~np.uint64(1) | np.uint64(b & 1), max(1, least)))
    return found


def _probe(key, docs: pa.Table, width: int, percent: int, buckets: int) -> pa.Table:
    """A group's sketch words."""
    sets = shingle_sets(docs.column("text").combine_chunks(), width)
    h = np.concatenate([np.zeros(0, np.uint64), *(words for s in sets for words, _ in band_words(s, percent))])
    return packets(key[0].as_py(), _short(h), mix(h), None, buckets, "<u4")


def _short(words: np.ndarray) -> np.ndarray:
    """30 bits of sketch words.  Within a bucket few unlike words share them, and those only cost a comparison."""
    return words >> np.uint64(2) & np.uint64(0x3FFFFFFF)


def _shared(key, docs: pa.Table, found: pa.Table, width: int, percent: int, buckets: int) -> pa.Table:
    """Per document its set's size and fingerprint, the sketch words that occur again and, if any, the set."""
    repeats, columns = Repeats(found, buckets, "<u4"), {name.split()[0]: [] for name in SKETCHED.split(", ")[1:]}
    for hashes in shingle_sets(docs.column("text").combine_chunks(), width) if docs.num_rows else ():
        chosen, needed = [np.zeros(0, np.int64)], [0, 0]
        for words, least in band_words(hashes, percent):
            mine = words[repeats.mark(_short(words), mix(words))].view(np.int64)
            if len(mine) >= least:  # with fewer, no set can be similar
                chosen.append(mine)
                needed[mine[0] & 1] = least
        mark = np.array([hashes.sum(), mix(hashes).sum()]).tobytes() if len(hashes) else None
        row = (len(hashes), mark, np.concatenate(chosen), *needed, _pack_set(hashes) if len(chosen) > 1 else None)
        for column, value in zip(columns.values(), row):
            column.append(value)
    types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.int32(), pa.binary())
    return pa.table({"doc_id": docs.column("doc_id"), **{name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), types)}})


def _pack_set(hashes: np.ndarray) -> bytes:
    """The upper five bytes of each hash, enough to tell the shingles of two texts apart."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpack_set(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 5, 8), dtype=np.uint8)
    whole[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return whole.view("<u8").ravel()


def _compare(key, docs: pa.Table, percent: int) -> pa.Table:
    """Links among a bounded number of documents, as one edge from each document to the first it is linked with."""
    ids, component = docs.column("doc_id").to_numpy(), docs.column("component").to_numpy()
    sets = [_unpack_set(s) for s in docs.column("shingles").to_pylist()]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    renamed = np.full(len(times), -1)
    renamed[shared] = np.arange(len(shared))
    column = renamed[column]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for lo in range(0, len(shared), _COLUMNS):
        part = slice(*np.searchsorted(column, [lo, lo + _COLUMNS]))
        held = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        held[owner[part], column[part] - lo] = 1
        both += held @ held.T
    linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    linked |= component[:, None] == component[None, :]
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    return pa.table({"a": pa.array(ids[label]), "b": pa.array(ids)}).filter(pa.array(label != np.arange(len(sets))))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) inside the groups of ``members`` (compared, doc_id, component), which must be of bounded size."""
    return keep(members.join(sets, "doc_id").groupBy("compared").applyInArrow(on_group(_compare, percent=percent), "a long, b long"), "links", release=True)


def _links_by_anchor(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents with the document ``a`` that shares most sketch words with them, and with each other.

    ``shared`` has (a, doc_id), once for each word.  The documents of one
    ``a`` are dealt into parts of bounded size, and ``a`` joins every part.
    """
    best = shared.groupBy("doc_id", "a").agg(F.count("*").alias("n")).groupBy("doc_id").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a"))
    best = keep(best, "anchors", release=True)
    parts = best.groupBy("a").agg(F.ceil(F.count("*") / _BLOCK).alias("parts"))
    dealt = best.join(parts, "a").select("a", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "doc_id")
    anchors = parts.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("a").alias("doc_id"))
    return _links(dealt.unionByName(anchors).select(F.xxhash64("a", "part").alias("compared"), "doc_id", F.col("doc_id").alias("component")), sets, percent)


def _undecided(placed: DataFrame) -> DataFrame:
    """Rows of ``placed`` (word, doc_id, needed, component) by which to find all links that are left between groups.

    Such a link rests on ``needed`` words of one band that also occur in
    another group.  Documents with fewer drop out.  Of the others, all but
    ``needed - 1`` words are enough to meet in one at least, so the most
    frequent ones, which many unlike documents share, are left out.
    """
    mixed = placed.groupBy("word").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("often")).where("x != y")
    mine = Window.partitionBy("doc_id", F.col("word") % 2 == 0)
    ranked = placed.join(mixed.select("word", "often"), "word").select(
        *placed.columns, F.count("*").over(mine).alias("n"), F.row_number().over(mine.orderBy("often", "word")).alias("rank"))
    return ranked.where("rank <= n - needed + 1").select(*placed.columns)


def _links_in_blocks(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different groups, for documents (a, doc_id, component) that share sketch words.

    ``a`` is the smallest document that shares the word.  Documents that words
    connect are dealt into blocks of bounded size, and pairs of blocks are
    compared inside tasks, so that no table of document pairs arises.  Blocks
    of one large group are not compared with each other.
    """
    cluster = connected_components(left.select("a", F.col("doc_id").alias("b")))
    own = left.select("doc_id", "component").distinct().join(cluster.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    count = own.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    small = count.where(F.col("n") <= _BLOCK).groupBy("cluster").agg(F.ceil(F.sum("n") / _BLOCK).alias("blocks"))
    large = F.when(F.col("n") > _BLOCK, F.col("component"))
    part = F.pmod(F.xxhash64("doc_id"), F.when(F.col("n") > _BLOCK, F.ceil(F.col("n") / _BLOCK)).otherwise(F.col("blocks")))
    dealt = keep(own.join(count, ["cluster", "component"]).join(small, "cluster", "left").select(
        "doc_id", "component", F.struct("cluster", F.coalesce(large, F.lit(-1)).alias("large"), part.alias("part")).alias("block")), "dealt")
    blocks = dealt.select("block").distinct()
    other = blocks.select(F.col("block").alias("other"))
    pairs = blocks.join(other, F.col("block.cluster") == F.col("other.cluster")).where(
        (F.col("block") <= F.col("other")) & ((F.col("block.large") == -1) | (F.col("block.large") != F.col("other.large"))))
    sides = pairs.select(F.struct("block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return _links(sides.join(dealt, "block").select(F.xxhash64("pair").alias("compared"), "doc_id", "component"), sets, percent)


def similar_groups(docs: DataFrame, width: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that links of at least ``percent`` per cent similarity join.

    Similarity is the size of the intersection over that of the union of the
    sets of ``width``-word shingles.  Returns doc_id, n_shingles (size of the
    set) and component_id, the smallest doc_id reachable by links.  A text
    that is null or has no word has an empty set and is alone.  Ids should be
    unique: rows that repeat one count as one document in links, and rows
    without an id are left out.  An empty table gives none.
    """
    spark = docs.sparkSession
    ship_code(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    parts, buckets = group_numbers(rows, "text")
    groups = rows.withColumn("grp", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).groupBy("grp")
    settings = {"width": width, "percent": percent, "buckets": buckets}
    found = repeated(groups.applyInArrow(on_group(_probe, **settings), PACKETS), "<u4")
    sketched = keep(groups.cogroup(found.groupBy("grp")).applyInArrow(
        on_cogroup(_shared, **settings), SKETCHED), "sketched", release=True)

    classes = sketched.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("first"))
    word = keep(sketched.drop("shingles").join(classes, "print").where("doc_id = first")
                .select(F.explode("words").alias("word"), "doc_id", F.col("n_shingles").alias("n"), "even", "odd")
                .select("word", "doc_id", "n", F.when(F.col("word") % 2 == 0, F.col("even")).otherwise(F.col("odd")).alias("needed")), "sketch-words")
    smallest = word.groupBy("word").agg(F.min(F.struct("doc_id", "n")).alias("s"), F.max("doc_id").alias("last")) \
                   .where("s.doc_id != last").select("word", F.col("s.doc_id").alias("a"), F.col("s.n").alias("m"))
    fits = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    sets = sketched.where("shingles is not null").select("doc_id", "shingles")
    links = _links_by_anchor(word.join(smallest, "word").where(fits & (F.col("a") != F.col("doc_id"))).select("a", "doc_id"), sets, percent)
    group = connected_components(links)

    placed = word.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
                 .select("word", "doc_id", "needed", F.coalesce("component", "doc_id").alias("component"))
    rare = keep(_undecided(placed), "undecided", release=True)
    mixed = rare.groupBy("word").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("doc_id").alias("a")).where("x != y")
    left = keep(rare.join(mixed.select("word", "a"), "word").select("a", "doc_id", "component").distinct(), "unsettled")
    if not left.isEmpty():
        more = _links_in_blocks(left, sets, percent)
        group = connected_components(links.unionByName(more))
    return sketched.select("doc_id", "n_shingles", "print").join(classes, "print", "left") \
        .join(group.withColumnRenamed("node", "first"), "first", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
