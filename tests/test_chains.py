"""Chains, loops and labels handed along them, against plain walks."""

from __future__ import annotations

import random

from shelfline.operators.chains import follow_chains, spread_along

SCHEMA = "source string, run_id string, node string, next string"


def plain_walk(following, node):
    seen = [node]
    while (node := following[node]) is not None and node not in seen:
        seen.append(node)
    return len(seen), seen[-1], node is not None


def made_up_graph():
    chance = random.Random(4)
    names = [f"n{k:03}" for k in range(260)]
    following = {name: chance.choice([*names, None, None]) for name in names[:100]}
    following |= dict(zip(names[100:200], names[101:201], strict=True))  # a long chain, ending in a loop of its own
    following |= dict(zip(names[200:], [*names[201:], names[230]], strict=True))
    following |= {"self": "self", "alone": None}
    return following


def test_ends_equal_a_plain_walk(spark):
    following = made_up_graph()
    rows = [("s", run, node, after) for run in ("r1", "r2") for node, after in following.items() if run == "r1" or node in ("alone", "self")]
    found = follow_chains(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.run_id, r.node): (r.length, r["last"], r.looped) for r in found} == {(run, node): plain_walk(following, node) for _, run, node, _ in rows}
    assert len(found) == len(rows)


def test_chains_without_loops_and_an_empty_table(spark):
    rows = [("s", "r", str(k), str(k + 1) if k < 70 else None) for k in range(71)]
    found = {r.node: (r.length, r["last"], r.looped) for r in follow_chains(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {str(k): (71 - k, "70", False) for k in range(71)}
    assert follow_chains(spark.createDataFrame([], SCHEMA)).count() == 0


def test_labels_reach_all_later_nodes(spark):
    following = made_up_graph()
    starts = [("n000", "a"), ("n003", "b"), ("n100", "a"), ("n150", "c"), ("self", "c"), ("n150", "c"), ("unknown", "d")]
    expected = set(starts)
    for node, label in starts[:-1]:
        while (node := following[node]) is not None and (node, label) not in expected:
            expected.add((node, label))
    # A start met on the way may have been in the set before its own walk.
    for node, label in sorted(expected):
        while (node := following.get(node)) is not None and (node, label) not in expected:
            expected.add((node, label))
    nodes = spark.createDataFrame([("s", "r", *pair) for pair in following.items()], SCHEMA)
    labels = spark.createDataFrame([("s", "r", *pair) for pair in starts], "source string, run_id string, node string, label string")
    found = spread_along(labels, nodes).collect()
    assert len(found) == len(expected) and {(r.node, r.label) for r in found} == expected
