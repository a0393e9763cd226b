"""The trie of conversation beginnings against one built node by node.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from quarry.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"  # the last column clashes with a result


def _turns() -> list[tuple]:
    chance = random.Random(4)
    rows = []
    for conv in range(300):
        for turn in range(chance.randint(1, 7)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", "Äb"[:chance.randint(1, 2)] * (1 + turn), ""))
    rows += [(conv, turn, "user", f"the same {turn}", "") for conv in range(300, 500) for turn in range(3)]  # a large group of copies
    rows += [(600, turn, "user", "long", "") for turn in range(3000)] + [(601, turn, "user", "long", "") for turn in range(2500)]
    rows += [(700, 5, None, None, ""), (700, None, "user", "first", ""), (701, 1, "", "", ""), (702, 0, "user", "twice", ""), (702, 0, "user", "twice", ""),
             (-3, 0, "a", "b:c", ""), (-4, 0, "a:b", "c", ""), (None, 0, "user", "nobody", ""), (703, 1, "user", "x" * 500_000, "")]
    chance.shuffle(rows)
    return rows


def _node_by_node(rows: list[tuple], more: list[int]) -> list[tuple]:
    talks = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        talks[conv].append((role or "", text or ""))
    number, last, parent, held, ends = {}, [""], [None], [[]], [[]]
    for conv, turns in talks.items():
        node = 0
        held[0].append(conv)
        for turn in turns:
            if (node, turn) not in number:
                number[node, turn] = len(last)
                last.append(turn[1]), parent.append(node), held.append([]), ends.append([])
            node = number[node, turn]
            held[node].append(conv)
        ends[node].append(conv)
    children, leaves, saved, depth = [0] * len(last), [0] * len(last), [0] * len(last), [0] * len(last)
    for node in range(1, len(last)):
        depth[node] = depth[parent[node]] + 1
    for node in reversed(range(len(last))):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(held[node]) - 1) * len(last[node].encode())
        if node:
            children[parent[node]] += 1
            leaves[parent[node]] += leaves[node]
            saved[parent[node]] += saved[node]
    return sorted((min(held[n]), depth[n], min(held[parent[n]]) if n else -10, len(held[n]), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n in range(len(last)))


def _collected(nodes) -> list[tuple]:
    return sorted((r[0], r[1], -10 if r[2] is None else r[2], *r[3:]) for r in nodes.collect())


@pytest.mark.parametrize("shard_bytes", [8 << 20, 3000])
def test_equals_a_trie_built_node_by_node(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(trie, "_SHARD_BYTES", shard_bytes)
    rows = _turns()
    members = spark.createDataFrame([(c,) for c in (5, 800, 801)], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(6), members)
    assert _collected(found) == _node_by_node(rows, [5, 800, 801])


def test_splitters_are_as_short_as_their_neighbours_allow():
    a, b, c = (bytes([n]) * trie._STEP for n in (1, 2, 3))
    sample = [(a, 1), (a + b, 2), (a + c + c + c, 3), (b + a + a, 4), (b + a + a, 5), (c, 6)]
    lowest = -(1 << 63)
    assert trie._splitters(sample, 6) == [(a + b, lowest), (a + c, lowest), (b, lowest), (b + a + a, 5), (c, lowest)]


def test_no_conversation_and_only_turnless_ones(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(nothing).collect() == []
    found = trie.prefix_trie(nothing, spark.createDataFrame([(9,), (10,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())]
