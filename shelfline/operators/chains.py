"""Chains of pages that each name one next page, followed in few rounds however long they are.

Every page knows how far it has looked ahead.  In each round it takes over what the page it looks at
knows, which doubles the distance: a chain of 4,000 pages takes about twelve rounds, not 4,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import fresh_dir
from shelfline.sinks.tables import stage

RUN = ["source", "run_id"]


def _cut(df: DataFrame) -> DataFrame:
    """Continue from a written table.

    Unlike a checkpoint it carries over no constraints of the plan, which would double in every round.
    """
    return stage(df, fresh_dir(df.sparkSession, "chains"))


def _ahead(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, node, at, steps, done): the end of each chain and the steps to it; not done if it leads into a loop."""
    state = _cut(
        nodes.select(
            *keys,
            "node",
            F.coalesce("next", "node").alias("at"),
            F.col("next").isNotNull().cast("bigint").alias("steps"),
            F.col("next").isNull().alias("done"),
        )
    )
    # As long as a chain with an end is open, each round closes some.
    still_open, before = state.filter("not done").count(), None
    while still_open and still_open != before:
        before = still_open
        known = state.select(*keys, F.col("node").alias("at"), F.col("at").alias("_at"), F.col("steps").alias("_steps"), F.col("done").alias("_done"))
        moved = state.filter("not done").join(known, [*keys, "at"]).select(
            *keys, "node", F.col("_at").alias("at"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_done").alias("done")
        )
        state = _cut(state.filter("done").unionByName(moved))
        still_open = state.filter("not done").count()
    return state


def _loops(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, node, loop): the nodes that lie on a loop, named by its smallest node.  All ``nodes`` lead into one."""
    jumps = _cut(nodes.select(*keys, "node", F.col("next").alias("at")))
    size, before = jumps.select(*keys, "at").distinct().count(), None
    # Far enough ahead, every node looks at one on a loop, and all of those are looked at.
    while size != before:
        before = size
        further = jumps.select(*keys, F.col("node").alias("at"), F.col("at").alias("_at"))
        jumps = _cut(jumps.join(further, [*keys, "at"]).select(*keys, "node", F.col("_at").alias("at")))
        size = jumps.select(*keys, "at").distinct().count()
    on_loop = jumps.select(*keys, F.col("at").alias("node")).distinct()
    least = _cut(nodes.join(on_loop, [*keys, "node"]).select(*keys, "node", F.col("next").alias("at"), F.col("node").alias("loop")))
    changed = not least.isEmpty()
    while changed:
        further = least.select(*keys, F.col("node").alias("at"), F.col("at").alias("_at"), F.col("loop").alias("_loop"))
        moved = _cut(
            least.join(further, [*keys, "at"]).select(
                *keys, "node", F.col("_at").alias("at"), F.least("loop", "_loop").alias("loop"), (F.col("_loop") < F.col("loop")).alias("_lower")
            )
        )
        changed = not moved.filter("_lower").isEmpty()
        least = moved.drop("_lower")
    return least.select(*keys, "node", "loop")


def follow_chains(nodes: DataFrame, keys: list[str] = RUN) -> DataFrame:
    """Where the chain from every node ends: keys, ``node``, ``length``, ``last``, ``looped``.

    ``nodes``: keys + ``node`` (unique) and ``next``, another of the nodes or null at an end.  ``length``
    counts the distinct nodes from this one on, itself included, and ``last`` is the last of them.  A
    chain that comes back to one of its own nodes ends before it, with ``looped`` true.
    """
    state = _ahead(nodes, keys)
    ended = state.filter("done").select(*keys, "node", (F.col("steps") + 1).alias("length"), F.col("at").alias("last"), F.lit(False).alias("looped"))
    lost = state.filter("not done").select(*keys, "node")
    if lost.isEmpty():
        return ended
    circling = _cut(nodes.join(lost, [*keys, "node"]).select(*keys, "node", "next"))
    loops = _cut(_loops(circling, keys))
    sizes = loops.groupBy(*keys, "loop").agg(F.count("*").alias("size"))
    before = circling.join(loops, [*keys, "node"]).select(*keys, F.col("next").alias("at"), F.col("node").alias("last"), "loop")
    entries = _cut(before.join(sizes, [*keys, "loop"]).drop("loop"))
    # Up to its loop a chain is like any other.
    cut = circling.join(loops, [*keys, "node"], "left").select(*keys, "node", F.when(F.col("loop").isNull(), F.col("next")).alias("next"))
    looped = _ahead(cut, keys).join(entries, [*keys, "at"]).select(
        *keys, "node", (F.col("steps") + F.col("size")).alias("length"), "last", F.lit(True).alias("looped")
    )
    return ended.unionByName(looped)


def spread_along(labels: DataFrame, nodes: DataFrame, keys: list[str] = RUN) -> DataFrame:
    """Hand every label on to all later nodes of its chain: distinct keys, ``node``, ``label``.

    ``labels``: keys + ``node``, ``label``; a node may have many.  ``nodes`` as in :func:`follow_chains`.
    Loops add nothing.  Rounds grow with the logarithm of the longest chain.
    """
    found = _cut(labels.select(*keys, "node", "label").distinct())
    jumps = _cut(nodes.filter(F.col("next").isNotNull()).select(*keys, "node", "next"))
    size, before = found.count(), None
    while size != before:
        before = size
        moved = found.join(jumps, [*keys, "node"]).select(*keys, F.col("next").alias("node"), "label")
        found = _cut(found.unionByName(moved).distinct())
        further = jumps.select(*keys, F.col("node").alias("next"), F.col("next").alias("_next"))
        jumps = _cut(jumps.join(further, [*keys, "next"]).select(*keys, "node", F.col("_next").alias("next")))
        size = found.count()
    return found
