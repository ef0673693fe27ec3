"""The prefix tree of conversations against a plain tree."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from shelfline.llm import prefix_trie


def plain_nodes(conversations):
    """The nodes of {or (conv_id, [(role, text), ...])} by walking every beginning."""
    members = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, depth == len(turns)))
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def subtree(node):
        below = [subtree(child) for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    rows = []
    for node, held in members.items():
        ends = ",".join(map(str, sorted(conv for conv, last in held if last)))
        parent = min(conv for conv, _ in members[node[:-1]]) if node else None
        rows.append((min(held)[0], len(node), parent, len(held), len(children.get(node, [])), *subtree(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def nodes_of(spark, conversations):
    # Turns made up for the test.
    rows = [(conv, at, role, text, "clash") for conv, turns in conversations for at, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string")
    return sorted(map(tuple, prefix_trie.prefix_nodes(prefix_trie.turn_sequences(turns)).collect()), key=str)


def test_nodes_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_ROWS", 7)
    chance = random.Random(5)
    conversations = []
    for conv in range(240):
        if conversations and chance.random() < 0.7:
            turns = chance.choice(conversations)[1]
            turns = turns[: chance.randrange(1, len(turns) + 1)] + [("user", chance.choice("añ漢🙂") * chance.randrange(3)) for _ in range(chance.randrange(3))]
        else:
            turns = [(chance.choice(["user", "assistant", ""]), f"text {chance.randrange(4)}") for _ in range(chance.randrange(1, 6))]
        conversations.append((conv * 3, turns))
    conversations += [(5000 + k, [("user", "hello"), ("assistant", "hi")]) for k in range(40)]
    conversations += [(9000, [("user", str(k)) for k in range(300)]), (9001, [("user", str(k)) for k in range(299)])]
    assert nodes_of(spark, conversations) == plain_nodes(conversations)


def test_blocks_that_need_no_other_give_the_same(spark):
    conversations = [(1, [("a", "x"), ("b", "y")]), (2, [("a", "x")]), (3, [("a", "x"), ("b", "z"), ("a", "")])]
    assert nodes_of(spark, conversations) == plain_nodes(conversations)


def test_nulls_turnless_and_repeated_conversations(spark):
    turns = spark.createDataFrame(
        [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (None, 1, "user", "lost")], "conv_id bigint, turn int, role string, text string"
    )
    sequences = prefix_trie.turn_sequences(turns)
    assert [t.bytes for t in sequences.first().turns] == [0, 1, 1]
    turnless = spark.createDataFrame([(7, None), (8, [])], "conv_id bigint, turns array<struct<digest:string,bytes:int>>")
    found = sorted(map(tuple, prefix_trie.prefix_nodes(sequences.union(turnless)).collect()), key=lambda row: row[1])
    assert found == sorted(plain_nodes([(1, [("", ""), ("user", "b"), ("user", "b")]), (7, []), (8, [])]), key=lambda row: row[1])
    assert [row[:4] for row in map(tuple, prefix_trie.prefix_nodes(turnless).collect())] == [(7, 0, None, 2)]
    assert prefix_trie.prefix_nodes(turnless.limit(0)).count() == 0


def test_minima_find_the_ends_of_every_stretch():
    values = np.random.default_rng(1).integers(0, 6, 50)
    minima = prefix_trie.Minima(values)
    for bound in range(7):
        place = np.arange(50)
        below = np.flatnonzero(values < bound)
        ends = minima.ends(place, np.full(50, bound))
        starts = minima.starts(place, np.full(50, bound))
        assert ends.tolist() == [min(below[below > p], default=50) for p in place]
        assert starts.tolist() == [max(below[below <= p], default=0) for p in place]
        assert minima.least(place, ends).tolist() == [values[a:b].min() for a, b in zip(place, ends, strict=True)]
