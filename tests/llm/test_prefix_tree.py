"""Prefix tree of conversations against a tree built in memory. All turns are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from cohortlens.llm import prefix_tree

TURNS = "conv_id bigint, turn int, role string, text string, node string, depth int"


def in_memory(conversations):
    """Expected rows for {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def report(spark, conversations):
    rows = [(c, i, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = prefix_tree.tree_report(spark.createDataFrame(rows, TURNS), everyone)
    return sorted(map(tuple, got.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_matches_one_in_memory(spark, seed, monkeypatch):
    monkeypatch.setattr(prefix_tree, "IDS_PER_PART", 7)  # so that one node's ids come in several parts
    rng = random.Random(seed)
    some = {c: [(rng.choice(["user", ""]), "a b " * rng.randrange(3)) for _ in range(rng.randrange(5))] for c in range(60)}
    long = [("user", "so %d" % (i % 3)) for i in range(40)]
    some |= {100 + i: long[:rng.randrange(20, 41)] for i in range(12)} | {200: long, 201: long + long}
    assert report(spark, some) == in_memory(some)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x", 1), (1, 2, "user", "late", "x", 1), (1, 2, "user", "late", "x", 1),
            (None, 1, "user", "lost", "x", 1), (2, 0, "", "", "x", 1)]
    turns = spark.createDataFrame(rows, TURNS)
    expected = in_memory({1: [("", ""), ("user", "late"), ("user", "late")], 2: [("", "")]})
    assert sorted(map(tuple, prefix_tree.tree_report(turns).collect()), key=str) == expected
    assert prefix_tree.tree_report(turns.where("false")).count() == 0
