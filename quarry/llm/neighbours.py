"""Nearest neighbours of vectors with a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then filed under the
leaf that it reaches.  A query visits leaves best first: a priority queue
holds the tree's branches by the distance of their centres.  How many leaves
it visits is calibrated: exact neighbours of some queries are found by brute
force, and the number is widened until the wanted share of them is met.

Vectors that occur many times are filed only as often as a result can name
them, and equal queries are searched once.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.exchange import on_cogroup
from quarry.llm.storage import keep
from quarry.session import ship_code

_FILED = "vec_id long, vec binary, leaf int"
_SHELF = 16  # neighbouring leaves that are searched together
_ROWS = 8192  # vectors of a shelf in one task
_HITS = "query long, vec_id long, score double"


class ClusterTree:
    """A tree whose nodes are split by k-means until they hold few sample rows."""

    def __init__(self, sample: np.ndarray, branches: int = 8, leaf_rows: int = 64, seed: int = 11):
        self.centres, self.children, self.leaf, self.leaves = [sample.mean(axis=0)], [[]], [-1], 0
        self._split(0, sample, branches, leaf_rows, np.random.default_rng(seed))

    def _split(self, node: int, rows: np.ndarray, branches: int, leaf_rows: int, random) -> None:
        distinct = np.unique(rows, axis=0) if len(rows) > leaf_rows else rows[:1]
        if len(distinct) <= branches:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return
        centres = distinct[random.choice(len(distinct), branches, replace=False)]
        for _ in range(10):
            near = _squares(rows, centres).argmin(axis=1)
            centres = np.array([rows[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(branches)])
        near = _squares(rows, centres).argmin(axis=1)
        for k in np.unique(near).tolist() if len(np.unique(near)) > 1 else ():
            child = len(self.centres)
            self.centres.append(centres[k])
            self.children.append([])
            self.leaf.append(-1)
            self.children[node].append(child)
            self._split(child, rows[near == k], branches, leaf_rows, random)
        if not self.children[node]:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1

    def file(self, rows: np.ndarray) -> np.ndarray:
        """Leaf that each row reaches by the nearest centre at every node."""
        out, waiting = np.zeros(len(rows), dtype=np.int32), [(0, np.arange(len(rows)))]
        while waiting:
            node, mine = waiting.pop()
            if self.leaf[node] >= 0:
                out[mine] = self.leaf[node]
                continue
            near = _squares(rows[mine], np.array([self.centres[c] for c in self.children[node]])).argmin(axis=1)
            waiting += [(c, mine[near == k]) for k, c in enumerate(self.children[node]) if (near == k).any()]
        return out

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best branch first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            elif self.children[node]:
                far = _squares(query[None], np.array([self.centres[c] for c in self.children[node]]))[0]
                for item in zip(far.tolist(), self.children[node]):
                    heapq.heappush(queue, item)
        return found


def _squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances but for each row's own length, which changes no order among centres."""
    return (centres ** 2).sum(axis=1) - 2 * rows @ centres.T + (rows ** 2).sum(axis=1)[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _file(batches, tree):
    for batch in batches:
        if batch.num_rows:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in flat], pa.binary()),
                                              pa.array(tree.value.file(flat))], ["vec_id", "vec", "leaf"])


def _best(ids: np.ndarray, rows: np.ndarray, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``count`` nearest rows, ties to the smaller id, and all distances."""
    far = np.sqrt(((rows - query) ** 2).sum(axis=1))
    if len(far) > 4 * count:
        some = np.flatnonzero(far <= np.partition(far, count)[count])
        return some[np.lexsort((ids[some], far[some]))[:count]], far
    return np.lexsort((ids, far))[:count], far


def _exact(batches, queries: np.ndarray, count: int):
    """Nearest rows of each batch for the calibration queries, with their leaves."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, rows, leaf = batch.column(0).to_numpy(), _matrix(batch.column(1)), batch.column(2).to_numpy()
        for number, query in enumerate(queries):
            best, far = _best(ids, rows, query, count)
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(best), pa.int64()), pa.array(ids[best]), pa.array(far[best]),
                                              pa.array(leaf[best])], ["query", "vec_id", "score", "leaf"])


def _top(hits: DataFrame, key: str, count: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy("score", "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _calibrate(filed: DataFrame, queries: np.ndarray, tree, count: int, recall: float) -> int:
    """Leaves to visit so that the wanted share of exact neighbours lies in them."""
    near = _top(filed.mapInArrow(lambda b: _exact(b, queries, count), _HITS + ", leaf int"), "query", count).collect()
    place = [{leaf: i + 1 for i, leaf in enumerate(tree.visit(q, tree.leaves))} for q in queries]
    needed = sorted(place[r["query"]][r["leaf"]] for r in near)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def _ask(batches, tree, visits: int, shares: dict[int, int]):
    """One row for each query and part of a shelf that it visits."""
    for batch in batches:
        rows = []
        for number, vec in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            leaves = np.sort(np.array(tree.value.visit(np.array(vec, dtype=np.float64), visits), dtype=np.int32))
            for shelf in np.unique(leaves // _SHELF).tolist():
                mine = leaves[leaves // _SHELF == shelf].tobytes()
                rows += [(shelf, part, number, np.array(vec, dtype=np.float64).tobytes(), mine) for part in range(shares.get(shelf, 0))]
        if rows:
            shelf, part, number, vec, leaves = zip(*rows)
            yield pa.RecordBatch.from_pydict({"shelf": pa.array(shelf, pa.int32()), "part": pa.array(part, pa.int32()), "query": pa.array(number, pa.int64()),
                                              "vec": pa.array(vec, pa.binary()), "leaves": pa.array(leaves, pa.binary())})


def _search(key, asked: pa.Table, filed: pa.Table, count: int) -> pa.Table:
    found = ([], [], [])
    if asked.num_rows and filed.num_rows:
        ids, rows, leaf = filed.column("vec_id").to_numpy(), _matrix(filed.column("vec").combine_chunks()), filed.column("leaf").to_numpy()
        for number, vec, leaves in zip(*(asked.column(c).to_pylist() for c in ("query", "vec", "leaves"))):
            mine = np.flatnonzero(np.isin(leaf, np.frombuffer(leaves, np.int32)))
            best, far = _best(ids[mine], rows[mine], np.frombuffer(vec), count)
            for column, values in zip(found, ([number] * len(best), ids[mine][best].tolist(), far[best].tolist())):
                column += values
    return pa.table({"query": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})


def nearest(vectors: DataFrame, is_query: Column, count: int = 10, recall: float = 0.97, sample_rows: int = 20_000,
            calibration_queries: int = 100, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other vectors of every query, as query_id, rank, vec_id and score.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  The tree is fitted on at most ``sample_rows`` vectors and
    calibrated on at most ``calibration_queries`` queries; all vectors are
    filed and all queries answered.  Vectors that are null, zero, of another
    length than most or that hold a null or non-finite component take no part.
    With fewer candidates than ``count`` all are returned, with none no row.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    value = F.col("vec")
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vec"), is_query.alias("asks")).where(good & F.col("vec_id").isNotNull())
    length = rows.agg(F.mode(F.size("vec"))).first()[0]
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vec") == length)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("vec").collect()
    fitted = ClusterTree(np.array([r["vec"] for r in sample], dtype=np.float64))
    tree = spark.sparkContext.broadcast(fitted)  # no more leaves than sample rows

    copies = F.row_number().over(Window.partitionBy("vec").orderBy("vec_id"))
    filed = keep(rows.withColumn("copy", copies).where(F.col("copy") <= count + 1).select("vec_id", "vec")
                 .mapInArrow(lambda b: _file(b, tree), _FILED), "filed-vectors")
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vec")
    distinct = keep(asked.groupBy("vec").agg(F.min("query_id").alias("query")), "queries")
    some = distinct.orderBy(F.xxhash64("query")).limit(calibration_queries).select("vec").collect()
    visits = _calibrate(filed, np.array([r["vec"] for r in some], dtype=np.float64), fitted, count + 1, recall)

    shelf = F.floor(F.col("leaf") / _SHELF).cast("int")
    shares = {r["shelf"]: -(-r["n"] // _ROWS) for r in filed.groupBy(shelf.alias("shelf")).agg(F.count("*").alias("n")).collect()}
    share = F.create_map(*[F.lit(x) for item in shares.items() for x in item])
    dealt = filed.withColumn("shelf", shelf).withColumn("part", F.pmod(F.xxhash64("vec_id"), share[F.col("shelf")]).cast("int"))
    asks = distinct.select("query", "vec").repartition(spark.sparkContext.defaultParallelism) \
        .mapInArrow(lambda b: _ask(b, tree, visits, shares), "shelf int, part int, query long, vec binary, leaves binary")
    hits = asks.groupBy("shelf", "part").cogroup(dealt.groupBy("shelf", "part")).applyInArrow(on_cogroup(_search, count=count + 1), _HITS)
    best = _top(hits, "query", count + 1).groupBy("query").agg(F.collect_list(F.struct("vec_id", "score")).alias("near"))
    each = asked.join(distinct, "vec").join(best, "query").select("query_id", F.inline("near")).where("vec_id != query_id")
    return _top(each.withColumnRenamed("query_id", "query"), "query", count).select(F.col("query").alias("query_id"), F.col("rank").cast("int"), "vec_id", "score")
