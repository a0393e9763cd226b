"""Hard negatives: rows of another label that an anchor scores nearly as high as its own kind.

Scores are inner products of vectors rounded down to a grid, so they are exact
integers and ties are real ties.  Anchors are clustered by direction.  The
angle between a candidate and a cluster's centre, less the cluster's widest
angle, bounds the candidate's score for every member.  Candidates are sorted
by that bound once for each cluster, and each member walks the shared list
until the next bound shows that nothing better can follow.

Candidates and anchors are dealt into blocks of bounded size and every block
of the ones meets every block of the others, each pair as a task of its own.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.exchange import on_cogroup
from quarry.llm.storage import keep
from quarry.session import ship_code

_BLOCK = 1 << 15  # candidates in a block; a power of two, so that score and place fit one number exactly
_ANCHORS = 4096  # anchors in a block
_WALK = 1024  # candidates looked at between two looks at the bound
_MEMBERS = 256  # members that walk together
_HITS = "anchor_id long, bar long, vec_id long, score long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _to_grid(batches, scale: int):
    for batch in batches:
        flat = batch.column("vec").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        grid = np.floor(flat * scale).astype(np.int32).reshape(batch.num_rows, -1)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([v.tobytes() for v in grid], pa.binary())],
                                         ["vec_id", "label", "vec"])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), -1).astype(np.float64)


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows ** 2).sum(axis=1))


def _directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(_lengths(rows), 1e-300)[:, None]


def cluster_centres(rows: np.ndarray, clusters: int, seed: int = 5) -> np.ndarray:
    """Unit vectors in the main directions of ``rows``."""
    rows = np.unique(_directions(rows), axis=0)
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:clusters]]
    for _ in range(10):
        near = (rows @ centres.T).argmax(axis=1)
        centres = _directions(np.array([rows[near == k].sum(axis=0) if (near == k).any() else c for k, c in enumerate(centres)]))
    return centres


def _walk(members: np.ndarray, ids: np.ndarray, labels: np.ndarray, above: np.ndarray, upto: np.ndarray, best: np.ndarray,
          shared: tuple[np.ndarray, ...], same: bool) -> None:
    """Fill ``best`` with each member's highest places within each of its ranges (above, upto].

    A place is score * _BLOCK - rank, so that of equal scores the smaller id is higher.
    """
    bound, rows, rank, row_ids, row_labels = shared
    reach = _lengths(members) * (1 + 1e-9)
    for at in range(0, len(bound), _WALK):
        going = np.flatnonzero(reach * bound[at] * _BLOCK + 1 >= best[:, :, 0].min(axis=1))
        if not len(going):
            return
        part = slice(at, at + _WALK)
        place = members[going] @ (rows[part].T * _BLOCK) - rank[part]
        place[((labels[going, None] == row_labels[part]) != same) | (ids[going, None] == row_ids[part])] = -np.inf
        for bar in range(above.shape[1]):
            fits = np.where(place <= upto[going, bar, None], place, -np.inf)
            new = np.flatnonzero(fits.max(axis=1) > best[going, bar, 0])
            both = np.concatenate([best[going[new], bar], fits[new]], axis=1)
            best[going[new], bar] = np.sort(np.partition(both, -best.shape[2], axis=1)[:, -best.shape[2]:], axis=1)


def _search(key, asked: pa.Table, rows: pa.Table, centres, count: int, least: int, same: bool) -> pa.Table:
    """For each anchor and bar, the best rows of this block that score at most the bar and at least ``least`` per cent of it."""
    found = [[np.zeros(0, np.int64)] for _ in range(4)]
    if asked.num_rows and rows.num_rows:
        rows = rows.sort_by("vec_id")
        row_ids, row_labels, vectors = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vec"))
        ids, labels, anchors = asked.column("anchor_id").to_numpy(), asked.column("label").to_numpy(), _matrix(asked.column("vec"))
        bars = asked.column("bars").to_pylist()
        width = max(1, *map(len, bars))
        above, upto = np.full((len(ids), width), np.inf), np.full((len(ids), width), -np.inf)
        for row, mine in enumerate(bars):
            for bar, score in enumerate(mine):
                above[row, bar] = -np.inf if same else (-(-least * score // 100) - 1) * _BLOCK
                upto[row, bar] = np.inf if same else score * _BLOCK
        best = np.repeat(above[:, :, None], count, axis=2)
        near = (_directions(anchors) @ centres.value.T).argmax(axis=1)
        lengths, rank = _lengths(vectors), np.arange(len(row_ids), dtype=np.float64)
        for cluster in np.unique(near).tolist():
            members = np.flatnonzero(near == cluster)
            angle = lambda v: np.arccos(np.clip(_directions(v) @ centres.value[cluster], -1, 1))
            widest = angle(anchors[members]).max() + 1e-6  # more than rounding can take away
            bound = lengths * np.cos(np.maximum(0, angle(vectors) - widest))
            order = np.argsort(-bound)
            shared = tuple(column[order] for column in (bound, vectors, rank, row_ids, row_labels))
            for at in range(0, len(members), _MEMBERS):
                some = members[at:at + _MEMBERS]
                mine = best[some]
                _walk(anchors[some], ids[some], labels[some], above[some], upto[some], mine, shared, same)
                best[some] = mine
        row, bar, rank = np.nonzero(best > above[:, :, None])
        place = best[row, bar, rank]
        score = np.ceil(place / _BLOCK)
        found = [[ids[row]], [np.array([bars[r][b] for r, b in zip(row, bar)], np.int64)],
                 [row_ids[(score * _BLOCK - place).astype(np.int64)]], [score.astype(np.int64)]]
    return pa.table({name.split()[0]: np.concatenate(column) for name, column in zip(_HITS.split(", "), found)})


def _best(hits: DataFrame, count: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _meet(asked: DataFrame, rows: DataFrame, blocks: tuple[int, int], search) -> DataFrame:
    """Search every block of candidates for every block of anchors."""
    anchor_blocks, row_blocks = blocks
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("a", deal("anchor_id", anchor_blocks)).withColumn("b", each(row_blocks))
    right = rows.withColumn("b", deal("vec_id", row_blocks)).withColumn("a", each(anchor_blocks))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(search, _HITS)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256,
                   clusters: int = 64, sample_rows: int = 10_000, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Hard negatives of every anchor, for each of its positives.

    An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the negatives are the ``negatives`` best rows of other
    labels that score at most as much as the positive and at least ``least``
    per cent of it.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; ties go to the smaller id.

    The score is the inner product of the vectors' components times ``scale``,
    rounded down.  Rows with a null id, label or vector, with a null or
    non-finite component or with another number of components than most take
    no part.  Of rows that repeat an id the one with the smallest label, then
    vector, counts.  Vectors too long for exact scores are an error.  An
    anchor without positives, or with negative scores only, has no row.
    The centres are fitted on at most ``sample_rows`` anchors; they change the
    work, never the result.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    value = F.col("vec")
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(value) > 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vec"), F.coalesce(is_anchor, F.lit(False)).alias("asks")) \
                  .where(good & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    squares = F.aggregate(value, F.lit(0.0), lambda total, x: total + (x.cast("double") * scale) ** 2)
    length, longest = rows.agg(F.mode(F.size("vec")), F.max(squares)).first()
    if length is None:
        return spark.createDataFrame([], _RESULT)
    if (longest ** 0.5 + length ** 0.5) ** 2 * _BLOCK >= 2 ** 53:
        raise ValueError("vectors are too long for exact scores; choose a smaller scale")

    grid = rows.where(F.size("vec") == length)
    asks = grid.where("asks").select("vec_id").distinct()
    grid = grid.select("vec_id", "label", "vec").mapInArrow(partial(_to_grid, scale=scale), "vec_id long, label long, vec binary")
    grid = keep(grid.groupBy("vec_id").agg(F.min(F.struct("label", "vec")).alias("row")).select("vec_id", "row.*"), "grid-vectors")
    # Equal rows score alike, so a result can only name the first few of them.
    copies = F.row_number().over(Window.partitionBy("label", "vec").orderBy("vec_id"))
    candidates = keep(grid.withColumn("copy", copies).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy"), "candidates")
    anchors = keep(grid.join(asks, "vec_id", "left_semi").withColumnRenamed("vec_id", "anchor_id"), "anchors")
    sample = anchors.orderBy(F.xxhash64("anchor_id")).limit(sample_rows).select("vec").collect()
    if not sample:
        return spark.createDataFrame([], _RESULT)
    centres = spark.sparkContext.broadcast(cluster_centres(np.array([np.frombuffer(r["vec"], np.int32) for r in sample], np.float64), clusters))
    # Hashing deals blocks slightly unevenly, so they are planned a tenth smaller than their limit.
    blocks = tuple(-(-table.count() * 10 // (9 * size)) for table, size in ((anchors, _ANCHORS), (candidates, _BLOCK)))

    search = on_cogroup(_search, centres=centres, count=positives, least=least, same=True)
    near = _meet(anchors.withColumn("bars", F.array(F.lit(0).cast("long"))), candidates, blocks, search)
    near = keep(_best(near, positives, "anchor_id").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("bar")), "positives")
    bars = near.where("bar >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_set("bar")).alias("bars"))
    search = on_cogroup(_search, centres=centres, count=negatives, least=least, same=False)
    hard = _best(_meet(anchors.join(bars, "anchor_id"), candidates, blocks, search), negatives, "anchor_id", "bar")
    return near.join(hard, ["anchor_id", "bar"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("bar").alias("positive_score"), F.col("score").alias("negative_score"))
