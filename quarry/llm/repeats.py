"""Remove passages that occur more than once in a corpus.

Every document is cut into reference blocks that do not overlap, short enough
that any window of the wanted length holds one whole.  All rolling windows of
block length probe the index of blocks.  Where a block is found again, the hit
is extended: the windows around it are compared as wholes, and runs of windows
that recur form the maximal exact repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.exchange import PACKETS, Repeats, group_numbers, on_cogroup, on_group, packets, repeated
from quarry.llm.text import Words, find_words, slices, window_hashes
from quarry.session import ship_code

_ROUTE_SALT = 0x5851F42D4C957F2D


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows inside one document, and their places in it."""
    count = np.diff(words.first)
    windows = np.maximum(count - width + 1, 0)
    doc = np.repeat(np.arange(len(count)), windows)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
    return words.first[doc] + place, place


def _probe(key, table: pa.Table, block: int, buckets: int) -> pa.Table:
    """Hashes of all rolling windows of block length; every ``block``-th is a reference block."""
    values, anchors = [], []
    for _, _, data, offsets in slices(table.column("text").combine_chunks()):
        words = find_words(data, offsets, lower=False)
        at, place = _windows(words, block)
        values.append(window_hashes(words.hashes, block)[at] if len(at) else np.zeros(0, np.uint64))
        anchors.append(place % block == 0)
    h = np.concatenate(values)
    return packets(key[0].as_py(), h & np.uint64(0x3FFFFFFF), h >> np.uint64(32), np.concatenate(anchors), buckets, "<u4")


def _around_hits(words: Words, repeats: Repeats, width: int, block: int) -> np.ndarray:
    """First words of the windows that hold a reference block which occurs again."""
    at, place = _windows(words, block)
    blocks = at[place % block == 0]
    if not len(blocks):
        return blocks
    h = window_hashes(words.hashes, block)[blocks]
    hit = np.zeros(len(words.hashes) + 1, dtype=bool)
    hit[blocks] = repeats.mark(h & np.uint64(0x3FFFFFFF), h >> np.uint64(32))
    at, place = _windows(words, width)
    return at[hit[at + (-place) % block]]


def _extend(key, docs: pa.Table, found: pa.Table, width: int, block: int, buckets: int) -> pa.Table:
    """Hashes of the whole windows around all hits."""
    values, route = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    repeats = Repeats(found, buckets, "<u4")
    for _, _, data, offsets in slices(docs.column("text").combine_chunks()) if found.num_rows else ():
        words = find_words(data, offsets, lower=False)
        at = _around_hits(words, repeats, width, block)
        if len(at):
            values.append(window_hashes(words.hashes, width)[at] >> np.uint64(2))
            route.append(window_hashes(words.hashes, width, _ROUTE_SALT)[at])
    return packets(docs.column("grp")[0].as_py() if docs.num_rows else 0, np.concatenate(values), np.concatenate(route),
                   None, buckets)


def _remove(key, docs: pa.Table, found: pa.Table, width: int, buckets: int) -> pa.Table:
    """Each document without the words of repeated windows."""
    total, removed, kept, repeats = [], [], [], Repeats(found, buckets)
    for _, _, data, offsets in slices(docs.column("text").combine_chunks()) if docs.num_rows else ():
        words = find_words(data, offsets, lower=False)
        drop = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        at, _ = _windows(words, width)
        if found.num_rows and len(at):
            again = at[repeats.mark(window_hashes(words.hashes, width)[at] >> np.uint64(2),
                                    window_hashes(words.hashes, width, _ROUTE_SALT)[at])]
            drop[again] += 1
            drop[again + width] -= 1
        stay = np.cumsum(drop)[:-1] == 0
        for i in range(len(offsets) - 1):
            mine = stay[words.first[i]:words.first[i + 1]]
            parts = data[offsets[i]:offsets[i + 1]].tobytes().split()
            total.append(len(mine))
            removed.append(int(len(mine) - mine.sum()))
            kept.append(b" ".join(compress(parts, mine.tolist()) if removed[-1] else parts))
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(total, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word covered by ``width`` consecutive words that also start anywhere else.

    Windows lie in one document each and are judged on the input; the same
    document counts as elsewhere.  Returns doc_id, n_words, n_removed and the
    kept text, its words joined by one space.  A null text has no words and
    gives an empty one.  Rows that repeat an id stay separate rows, whose
    texts count as repeats of each other.  An empty table gives none.
    """
    spark = docs.sparkSession
    ship_code(spark)
    groups, buckets = group_numbers(docs, text_col)
    block, group = (width + 1) // 2, F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(groups))
    rows = docs.select(group.alias("grp"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    by_group = rows.groupBy("grp")
    hits = repeated(by_group.applyInArrow(on_group(_probe, block=block, buckets=buckets), PACKETS), "<u4")
    windows = by_group.cogroup(hits.groupBy("grp")).applyInArrow(
        on_cogroup(_extend, width=width, block=block, buckets=buckets), PACKETS)
    return by_group.cogroup(repeated(windows).groupBy("grp")).applyInArrow(
        on_cogroup(_remove, width=width, buckets=buckets), "doc_id long, n_words long, n_removed long, text string")
