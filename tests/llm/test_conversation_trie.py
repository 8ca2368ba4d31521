"""Conversation prefixes against brute force, on made-up chat turns."""

import collections
import hashlib

import numpy as np
import pytest

from changerisk.llm.conversation_trie import DoubleArray, prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, n_convs string"


def all_nodes(conversations):
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * own + sum(saved[c] for c in below)
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(",".join(str(c) for c in sorted(m) if conversations[c] == n).encode()).hexdigest())
                   for n, m in members.items()), key=str)


@pytest.mark.parametrize("seed,kinds,most", [(1, 2, 6), (2, 9, 4)])
def test_nodes_equal_brute_force_across_ranges(spark, seed, kinds, most):
    rng = np.random.default_rng(seed)
    conversations = {}
    for conv in range(300):
        n = int(rng.integers(0, most))
        turns = [("user", "é" * int(k)) for k in rng.integers(0, kinds, n)]
        conversations[conv] = tuple(([("system", "hot beginning"), ("user", "again")] if conv % 3 else []) + turns)
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    order = rng.permutation(len(rows))
    turns = spark.createDataFrame([rows[i] for i in order], SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r) for r in prefix_nodes(turns, everyone).collect()), key=str) == all_nodes(conversations)


def test_odd_rows(spark):
    long = tuple(("user", str(i % 7)) for i in range(500))
    rows = [(1, None, None, None, "x"), (1, 0, "user", "", None), (2, 0, "", "", "x"), (2, 0, "", "", "x"),
            (None, 0, "user", "no conversation", "x"), (3, 5, "user", "a", "x"), (4, 9, "user", "a", "x")]
    rows += [(5, i, *turn, "x") for i, turn in enumerate(long)]
    turns = spark.createDataFrame(rows, SCHEMA)
    want = {1: (("", ""), ("user", "")), 2: (("", ""), ("", "")), 3: (("user", "a"),), 4: (("user", "a"),), 5: long}
    assert sorted((tuple(r) for r in prefix_nodes(turns).collect()), key=str) == all_nodes(want)
    assert prefix_nodes(turns.limit(0)).count() == 0
    only_names = prefix_nodes(turns.limit(0), turns.select("conv_id").distinct()).collect()
    assert [tuple(r)[:7] for r in only_names] == [(1, 0, None, 5, 0, 1, 0)]


def test_double_array_finds_each_child_and_no_other():
    rng = np.random.default_rng(5)
    trie, level, children = DoubleArray(), np.zeros(1, np.int64), {}
    for _ in range(6):
        pairs = sorted({(int(n), int(t)) for n in level for t in rng.integers(0, 60, rng.integers(0, 7))} or {(int(level[0]), 3)})
        slots = trie.add(*np.array(pairs).T)
        children |= dict(zip(pairs, slots.tolist()))
        level = slots[:200]
    assert len(set(children.values())) == len(children)
    nodes = np.array([0, *children.values()])
    for turn in range(60):
        assert trie.step(nodes, np.full(len(nodes), turn)).tolist() == [children.get((int(n), turn), -1) for n in nodes]
