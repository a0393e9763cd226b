"""Find benchmark items that leaked into a corpus, whole and with small changes.

An item may differ from its copy by a budget of character edits.  Cut into one
piece more than that, at least one piece must be unchanged; pieces are found
exactly, and the text around each hit is verified by Myers' bit-parallel edit
distance.  Letter case and the kind of white space do not matter.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoding import text_groups
from quarry.session import ship_code

_KEY = 8  # most bytes of a piece that are looked up first
_BITS = 22


def normal(text: str | None) -> str:
    return " ".join(text.lower().split()) if text else ""


def edit_distance_within(pattern: str, text: str, most: int) -> int | None:
    """Fewest edits that turn ``pattern`` into some part of ``text``; None if above ``most``."""
    m = len(pattern)
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, now, best = full, 0, m, m
    for c in text:
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        now += bool(rise & top) - bool(fall & top)
        best = min(best, now)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
    return best if best <= most else None


class PieceIndex:
    """Pieces of the items, by the number that their first eight bytes make, or all bytes of a shorter piece."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.texts, self.budget = {}, {}
        pieces = defaultdict(lambda: defaultdict(list))
        for number, (item, text) in enumerate(items):
            text = normal(text)
            if len(text.encode()) < _KEY:
                continue
            edits = min(len(text) * percent // 100, len(text) - 1)
            self.texts[number], self.budget[number] = (item, text), edits
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                piece = text[a:b].encode()
                width = min(len(piece), _KEY)
                pieces[width][int.from_bytes(piece[:width], "little")].append((piece, number, len(text[:a].encode())))
        self.pieces = {width: dict(found) for width, found in pieces.items()}
        self.seen = {width: np.zeros(1 << _BITS, dtype=bool) for width in pieces}
        for width, found in pieces.items():
            self.seen[width][self._slot(np.array(list(found), dtype=np.uint64))] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)

    def hits(self, body: bytes):
        """(position, item number, place of the piece in the item) of every unchanged piece."""
        data = np.frombuffer(body + bytes(_KEY), dtype=np.uint8)  # a short piece may be the end of the text
        for shift in range(_KEY):
            whole = data[shift:shift + (len(data) - shift) // _KEY * _KEY].view("<u8")
            for width, pieces in self.pieces.items():
                keys = whole if width == _KEY else whole & np.uint64((1 << 8 * width) - 1)
                maybe = np.flatnonzero(self.seen[width][self._slot(keys)])
                for k, key in zip(maybe.tolist(), keys[maybe].tolist()):
                    for piece, number, place in pieces.get(key, ()):
                        at = k * _KEY + shift
                        if body.startswith(piece, at):
                            yield at, number, place


def _search(batches, index: PieceIndex):
    for batch in batches:
        found = []
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for lo, hi in text_groups(batch.column(2).to_pylist()):
            bodies = [normal(t).encode("utf-8", "replace") for t in texts[lo:hi].to_pylist()]
            starts = np.cumsum([0] + [len(b) + 1 for b in bodies])
            best: dict[tuple[int, int], int] = {}
            for at, number, place in index.hits(b"\n".join(bodies)):
                row = int(np.searchsorted(starts, at, side="right")) - 1
                if best.get((row, number)) == 0:
                    continue
                (_, text), most = index.texts[number], index.budget[number]
                begin = at - int(starts[row]) - place
                near = bodies[row][max(0, begin - 4 * most):max(0, begin) + len(text.encode()) + 4 * most].decode("utf-8", "ignore")
                edits = 0 if text in near else edit_distance_within(text, near, most) if most else None
                if edits is not None:
                    best[row, number] = min(edits, best.get((row, number), edits))
            found += [(ids[lo + row], index.texts[number][0], edits) for (row, number), edits in best.items()]
        if found:
            docs, items, edits = zip(*found)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(docs, pa.int64()), "item_id": pa.array(items, pa.int64()),
                                              "edits": pa.array(edits, pa.int32())})


def leaked_items(docs: DataFrame, items: DataFrame, percent: int = 5, block_chars: int = 4_000_000,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every (doc_id, item_id, edits) where the whole item stands in the document.

    ``items`` has (item_id, text).  At most ``percent`` edits per hundred
    characters are allowed.  Items of up to ``block_chars`` characters together
    are sent to the tasks at once; more items take more passes over the
    documents.  Items that are null or shorter than eight bytes match nothing,
    and neither do null texts.  Repeated items and documents are each
    reported; empty tables give no rows.
    """
    spark = docs.sparkSession
    ship_code(spark)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_chars + 1
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col), F.coalesce(F.length(text_col), F.lit(0))).where(F.col(text_col).isNotNull())
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        index = spark.sparkContext.broadcast(PieceIndex([tuple(r) for r in part], percent))
        hits = rows.mapInArrow(lambda batches, index=index: _search(batches, index.value), "doc_id long, item_id long, edits int")
        found = hits if found is None else found.unionByName(hits)
    return found
