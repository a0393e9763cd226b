"""The trie of all conversation beginnings, for computing shared prompts once.

Every distinct sequence of first turns is a node.  A conversation becomes its
path: a print of each turn, one after the other, so that the order of paths is
the order of the trie.  Paths are sorted into shards at splitters taken from a
sample.  A node whose conversations lie in several shards is always the
beginning of a splitter; those few nodes, the skeleton, are sent to all tasks.
Each shard finishes every other node by itself and gives its part of the
skeleton nodes, which are then added up.

Conversations with the same turns are told apart by their ids, so a group of
copies of any size is spread over shards like everything else.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.exchange import on_group
from quarry.llm.storage import keep
from quarry.session import ship_code

_STEP = 20  # bytes of a path for one turn: its print and the length of its text
_SHARD_BYTES = 8 << 20
_SAMPLES = 32  # sampled paths for each shard
_NODES = ("skeleton int, parent int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends binary")
_TOP = ("skeleton int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
_NAMES = [field.split()[0] for field in _NODES.split(", ")]


def _step(role: Column, text: Column) -> Column:
    """Hexadecimal print of a turn: 16 bytes for role and text, 4 for the length of the text."""
    return F.concat(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def _paths(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """One row per conversation: conv_id and the steps of its turns in order."""
    steps = turns.select("conv_id", F.struct("turn", "role", _step(F.col("role"), F.col("text")).alias("step")).alias("at"))
    every = steps if members is None else steps.unionByName(members.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("at")), lambda at: at["step"])
    return every.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def _splitters(sample: list[tuple[bytes, int]], shards: int) -> list[tuple[bytes, int]]:
    """Up to ``shards - 1`` places between sampled paths, each cut to the turns that tell its neighbours apart."""
    sample, found = sorted(sample), []
    for at in range(len(sample) // shards or 1, len(sample), len(sample) // shards or 1):
        (before, _), (path, conv_id) = sample[at - 1], sample[at]
        same = _common(before, path)
        found.append((path, conv_id) if before == path else (path[:(same + 1) * _STEP], -(1 << 63)))
    return sorted(set(found))


def _common(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths share."""
    low, high = 0, min(len(a), len(b)) // _STEP
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * _STEP] == b[:middle * _STEP] else (low, middle - 1)
    return low


def _skeleton(splitters: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """Numbers of all nodes above the splitters by parent and step; the root is 0, parents come before children."""
    nodes: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        node = 0
        for at in range(0, len(path), _STEP):
            node = nodes.setdefault((node, path[at:at + _STEP]), len(nodes) + 1)
    return nodes


def _deal(batches, splitters):
    for batch in batches:
        shard = [bisect_right(splitters.value, item) for item in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("path"), pa.array(shard, pa.int32())], ["conv_id", "path", "shard"])


class _Node:
    """A node whose conversations are being read, in the order of the trie."""

    __slots__ = ("skeleton", "step", "ends", "convs", "first", "children", "leaves", "saved", "waiting")

    def __init__(self, skeleton: int, step: bytes):
        self.skeleton, self.step, self.ends, self.first = skeleton, step, [], None
        self.convs = self.children = self.leaves = self.saved = 0
        self.waiting = []  # rows of finished children, which need this node's first conversation


def _grow(key, table: pa.Table, skeleton) -> pa.Table:
    """Nodes of one shard; those of the skeleton with this shard's part only."""
    known, rows, path = skeleton.value, [], b""
    stack = [_Node(0, b"")]

    def close():
        node, depth = stack.pop(), len(stack)
        if node.ends:
            node.convs += len(node.ends)
            node.first = min(node.ends[0], node.first if node.first is not None else node.ends[0])
        whole = node.skeleton < 0
        if whole:
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * int.from_bytes(node.step[16:])
        ends = ",".join(map(str, node.ends)).encode()
        for row in node.waiting:
            row[4] = node.first if whole else None
        rows.extend(node.waiting)
        row = [None if whole else node.skeleton, None, node.first, depth, None, node.convs, node.children, node.leaves, node.saved,
               hashlib.sha256(ends).digest() if whole else ends]
        if not stack:
            rows.append(row)
            return
        above = stack[-1]
        above.convs += node.convs
        above.first = node.first if above.first is None else min(above.first, node.first)
        if whole:
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
        row[1] = above.skeleton if above.skeleton >= 0 else None
        above.waiting.append(row)

    for new, conv_id in sorted(zip(table.column("path").to_pylist(), table.column("conv_id").to_pylist())):
        while len(stack) - 1 > _common(path, new):
            close()
        for at in range(_STEP * (len(stack) - 1), len(new), _STEP):
            step, above = new[at:at + _STEP], stack[-1].skeleton
            stack.append(_Node(known.get((above, step), -1) if above >= 0 else -1, step))
        stack[-1].ends.append(conv_id)
        path = new
    while stack:
        close()
    return pa.table({name: pa.array(column, pa.binary() if name == "ends" else pa.int32() if name in ("skeleton", "parent") else pa.int64())
                     for name, column in zip(_NAMES, zip(*rows))})


def _digests(batches):
    """SHA-256 of each skeleton node's ids, read in order and never held together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for number, ends in zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist()):
            if number != node:
                done += [(node, digest.digest())] if digest else []
                node, digest, empty = number, hashlib.sha256(), True
            if ends:
                digest.update(ends if empty else b"," + ends)
                empty = False
        if done:
            yield _digest_batch(done)
    if digest:
        yield _digest_batch([(node, digest.digest())])


def _digest_batch(rows) -> pa.RecordBatch:
    numbers, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(digests, pa.binary())], ["skeleton", "digest"])


def _add_up(parts: DataFrame, skeleton: dict[tuple[int, bytes], int]) -> list[tuple]:
    """Whole values of the skeleton nodes, as the columns of ``_TOP``."""
    sums = parts.groupBy("skeleton").agg(F.min("conv_id").alias("first"), F.max("depth").alias("depth"),
                                         *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    found = {r["skeleton"]: r.asDict() for r in sums.collect()}  # at most one row for each node that was sent to the tasks
    above = {node: (parent, int.from_bytes(step[16:])) for (parent, step), node in skeleton.items()}
    for node in sorted(found, reverse=True):
        mine, (parent, size) = found[node], above.get(node, (None, 0))
        mine["n_leaves"] = mine["n_leaves"] or 1
        mine["saved_tokens"] += (mine["n_convs"] - 1) * size
        mine["parent"] = parent
        if parent is not None:
            found[parent]["n_children"] += 1
            found[parent]["n_leaves"] += mine["n_leaves"]
            found[parent]["saved_tokens"] += mine["saved_tokens"]
    return [(node, r["first"], r["depth"], None if r["parent"] is None else found[r["parent"]]["first"],
             r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]) for node, r in found.items()]


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversation beginnings, from the root without turns (depth 0) on.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns are
    ordered by ``turn``, null first, then by role and by a print of the text;
    a null role or text is empty and repeated rows are turns of their own.
    ``members`` may name conversations (conv_id) that have no turns.  Other
    columns are ignored, rows without conv_id left out.  No conversation at
    all gives no node.

    Returns per node conv_id (its smallest conversation), depth,
    parent_conv_id (the parent's conv_id, null for the root), n_convs (those
    that begin with it), n_children, n_leaves (nodes without children in its
    subtree, itself included), saved_tokens (bytes of text that its subtree
    need not process again: for each node its last text for every conversation
    but one) and ends_sha256 (of the ascending ids, joined by commas, of the
    conversations that end there).

    A path takes 20 bytes for each turn of its conversation.
    """
    spark = turns.sparkSession
    ship_code(spark)
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    paths = keep(_paths(turns, members).where("conv_id is not null"), "conversation-paths")
    size = paths.agg(F.sum(F.length("path") + 16)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-size // _SHARD_BYTES))
    sample = paths.orderBy(F.xxhash64("conv_id")).limit(_SAMPLES * shards).collect()
    splitters = _splitters([(bytes(r["path"]), r["conv_id"]) for r in sample], shards)
    skeleton = _skeleton(splitters)
    sent, edges = spark.sparkContext.broadcast(skeleton), spark.sparkContext.broadcast(splitters)  # at most one path for each shard

    dealt = paths.mapInArrow(lambda b: _deal(b, edges), "conv_id long, path binary, shard int")
    nodes = keep(dealt.groupBy("shard").applyInArrow(_on_shard(sent), "shard int, " + _NODES), "trie-nodes")
    parts = nodes.where("skeleton is not null")
    whole = spark.createDataFrame(_add_up(parts, skeleton), _TOP)
    digests = parts.select("skeleton", "shard", "ends").repartition("skeleton").sortWithinPartitions("skeleton", "shard") \
                   .mapInArrow(_digests, "skeleton int, digest binary")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    top = whole.join(digests, "skeleton").select(*columns, F.lower(F.hex("digest")).alias("ends_sha256"))
    under = F.broadcast(whole.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("above")))
    rest = nodes.where("skeleton is null").join(under, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top.unionByName(rest.select(*columns, F.lower(F.hex("ends")).alias("ends_sha256")))


def _on_shard(skeleton):
    def run(key, table):
        nodes = _grow(key, table, skeleton)
        return nodes.add_column(0, "shard", pa.array([key[0].as_py()] * nodes.num_rows, pa.int32()))
    return run
