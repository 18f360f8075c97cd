"""The tree of shared conversation beginnings against a brute-force version, on small made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from salesmart.llm import prefix_trie
from salesmart.llm.radix_tree import RadixTree, shared_length

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(turns: list[tuple], others: list[int]) -> set[tuple]:
    conversations = {c: [] for c in others}
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(rows)] for c, rows in conversations.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in own if len(paths[c]) == len(node))))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children.get(node, 0),
                 sum(n not in children for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    # Made-up turns: copies, null and empty texts, unnumbered turns, repeated rows, one conversation that is far longer.
    draw = random.Random(3)
    rows = [(c, t, draw.choice(["user", "assistant"]), "é" * draw.randrange(3), "clash")
            for c in range(60) for t in range(draw.randrange(5))]
    rows += [(c, t, "user", f"turn {t}", "clash") for c in (100, 101, 102) for t in range(3 if c == 100 else 40)]
    rows += [(200, None, None, None, None), (200, 1, "user", "", None), (200, 1, "user", "", None), (None, 1, "user", "lost", None)]
    return rows


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_nodes_equal_brute_force_however_the_keys_are_cut(spark, turns, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    others = [300, 301, 5]
    got = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(c,) for c in others], "conv_id long"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(turns, others)


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_tree_holds_keys_that_begin_others_and_grows_its_layouts():
    keys = {bytes([a, 0, b]) for a in range(256) for b in range(0, a, 40)} | {b"", b"\x05", b"\x05\x00", b"long" * 50}
    tree = RadixTree()
    for key in sorted(keys, key=lambda k: hashlib.md5(k).digest()):
        tree.insert(key, key)
    assert {node.value: end for node, _, end in tree.walk() if node.value is not None} == {k: len(k) for k in keys}
    assert shared_length(b"abcd", b"abxd") == 2 and shared_length(b"", b"a") == 0 and shared_length(b"ab", b"abc") == 2
