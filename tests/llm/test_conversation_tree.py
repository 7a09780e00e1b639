"""The tree of shared turns against one built from all prefixes. The turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from roadfit.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def _conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    draw, texts = random.Random(2), ["a", "b", "", None, "long text, été 😀", "c"]
    found = {i * 7 - 20: [(draw.choice(["user", None, "assistant"]), draw.choice(texts)) for _ in range(draw.randint(0, 5))] for i in range(300)}
    same = [("user", "hello")] * 3
    return found | {5000 + i: same for i in range(40)} | {6000: same * 30, 6001: same * 30 + [("user", "x")], 9000: same[:1]}


def _expected(conversations: dict) -> set[tuple]:
    members, ends = collections.defaultdict(set), collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv_id)
        ends[turns].append(conv_id)
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    for node in members:
        children[node[:-1]] += bool(node)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items()}


@pytest.mark.parametrize("shard_turns", [200_000, 90])
def test_tree_of_shared_turns(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_tree, "SHARD_TURNS", shard_turns)
    conversations = _conversations()
    rows = [(c, t or None, role, text, 1, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", 1, "x")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in conversation_tree.tree_report(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(conversations)
    with_turns = {tuple(r) for r in conversation_tree.tree_report(turns).collect()}
    assert with_turns == _expected({c: t for c, t in conversations.items() if t})
    assert conversation_tree.tree_report(turns.limit(0)).collect() == []


def test_double_array_finds_its_nodes_alone():
    draw = random.Random(4)
    parents, turns, known = [], [], {(0, -1): 0}
    for node in range(1, 3000):
        edge = (draw.randrange(max(1, node // draw.choice([1, 1, 50]))), draw.randrange(40))
        while edge in known:
            edge = (draw.randrange(node), draw.randrange(40))
        known[edge] = node
        parents.append(edge[0])
        turns.append(edge[1])
    trie = conversation_tree.DoubleArray(np.array(parents), np.array(turns))
    places = [0]
    for parent, turn in zip(parents, turns, strict=True):
        places.append(int(trie.step(np.array([places[parent]]), np.array([turn]))[0]))
    assert min(places) == 0 and len(set(places)) == 3000
    edges = {(places[p], t) for p, t in zip(parents, turns, strict=True)}
    for place in draw.sample(places, 300):
        for turn in range(45):
            assert (trie.step(np.array([place]), np.array([turn]))[0] >= 0) == ((place, turn) in edges)
