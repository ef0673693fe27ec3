"""Walks over link and category graphs, run by run, as iterated joins.

Both walks loop on the driver while the data stays distributed: each round is one join of a
small frontier against a pre-partitioned edge table, and the growing result is checkpointed to
the shared checkpoint folder so the plan never grows with the number of rounds.  Graphs may
have cycles; a node is visited once.  There is no depth cap: the loop ends when a round adds
nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import clean_text
from shelfline.session import checkpoint_root

RUN = ["source", "run_id"]

# Levels of a walk are kept as separate checkpoints and merged into one after this many rounds,
# so each round writes only its new nodes and the plan of the visited set stays short.
COMPACT_EVERY = 8


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def breadth_first(starts: DataFrame, edges: DataFrame, keys: list[str] = RUN) -> DataFrame:
    """Fewest-edge depth of every node reachable from the starts, within each ``keys`` group.

    ``starts``: keys + ``node``.  ``edges``: keys + ``src``, ``dst``.  Returns keys + ``node``,
    ``depth`` (starts at 0).
    """
    parts = max(edges.sparkSession.sparkContext.defaultParallelism, 1)
    e = (
        edges.select(*keys, "src", "dst")
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
        .repartition(parts, *keys, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        levels = [_cut(starts.select(*keys, "node").distinct().withColumn("depth", F.lit(0)))]
        frontier = levels[0]
        depth = 0
        while True:
            depth += 1
            visited = reduce(DataFrame.unionByName, levels)
            step = (
                frontier.select(*keys, F.col("node").alias("src"))
                .join(e, [*keys, "src"])
                .select(*keys, F.col("dst").alias("node"))
                .distinct()
                .join(visited.select(*keys, "node"), [*keys, "node"], "left_anti")
                .withColumn("depth", F.lit(depth))
            )
            step = _cut(step)
            if step.isEmpty():
                break
            levels.append(step)
            if len(levels) > COMPACT_EVERY:
                levels = [_cut(reduce(DataFrame.unionByName, levels))]
            frontier = step
        return reduce(DataFrame.unionByName, levels)
    finally:
        e.unpersist()


def inherit_labels(nodes: DataFrame, keys: list[str] = RUN) -> DataFrame:
    """Resolve each node's label by following ``parent`` pointers until a labelled node.

    ``nodes``: keys + ``node``, ``parent`` (null at a root), ``label`` (null when inherited).
    A node whose chain ends without a label, or runs into a cycle, gets ''.  Pointer jumping
    doubles the distance covered each round, so a chain of length L needs about log2(L) rounds.
    """
    state = nodes.select(*keys, "node", "parent", "label")
    known = state.select(*keys, F.col("node").alias("parent"), F.lit(True).alias("_has"))
    # Only rows that wait for a parent's label are joined: the others have no parent to share a key by.
    waiting = F.col("label").isNull() & F.col("parent").isNotNull()
    solved = state.filter(~waiting).select(
        *keys, "node", F.lit(None).cast("string").alias("parent"), F.coalesce("label", F.lit("")).alias("label")
    )
    # A parent that is not itself a node ends the chain without a label.
    linked = state.filter(waiting).join(known, [*keys, "parent"], "left").select(
        *keys,
        "node",
        F.when(F.col("_has"), F.col("parent")).alias("parent"),
        F.when(F.col("_has").isNull(), F.lit("")).alias("label"),
    )
    state = _cut(solved.unionByName(linked))
    open_count = state.filter(F.col("label").isNull()).count()
    while open_count > 0:
        up = state.select(
            *keys,
            F.col("node").alias("parent"),
            F.col("parent").alias("_pp"),
            F.col("label").alias("_pl"),
        )
        moved = state.filter(F.col("label").isNull()).join(up, [*keys, "parent"], "left").select(
            *keys, "node", F.when(F.col("_pl").isNull(), F.col("_pp")).alias("parent"), F.col("_pl").alias("label")
        )
        state = _cut(state.filter(F.col("label").isNotNull()).unionByName(moved))
        now_open = state.filter(F.col("label").isNull()).count()
        if now_open == open_count:
            break
        open_count = now_open
    return state.select(*keys, "node", F.coalesce(F.col("label"), F.lit("")).alias("label"))


def page_categories(
    allowed: DataFrame, relabel: DataFrame | None = None, paged: DataFrame | None = None
) -> DataFrame:
    """Role, category and ``from_key`` (page of the link) of every linked URL key of a run, by its first link.

    The first link (smallest id) to a key decides.  A category or subcategory link carries its
    own cleaned anchor; any other link inherits the category of the page it was found on.

    ``relabel`` (``link_id``, ``label``) replaces the own label of the links it names, e.g. category
    names mapped through a site's mapping table.  ``paged`` (keys, ``node``, ``parent``, ``rank``)
    adds product pages found on browser-paged listings: a page no link names inherits the
    category of the listing (``parent``) of its first appearance (smallest ``rank``), with role
    ``product``, no link id and no ``from_key``.
    """
    first = allowed.groupBy(*RUN, "url_key").agg(
        F.min(F.struct("link_id", "role", "anchor", "from_key")).alias("_l")
    )
    own = F.col("_l.role").isin("category", "subcategory")
    nodes = first.select(
        *RUN,
        F.col("url_key").alias("node"),
        F.col("_l.link_id").alias("link_id"),
        F.col("_l.role").alias("role"),
        F.col("_l.from_key").alias("from_key"),
        F.when(~own, F.col("_l.from_key")).alias("parent"),
        F.when(own, clean_text(F.col("_l.anchor"))).alias("label"),
    )
    if relabel is not None:
        nodes = nodes.join(
            relabel.select("link_id", F.col("label").alias("_relabel")), "link_id", "left"
        ).select(
            *RUN,
            "node",
            "link_id",
            "role",
            "from_key",
            "parent",
            F.when(F.col("label").isNotNull(), F.coalesce(F.col("_relabel"), F.col("label"))).alias("label"),
        )
    if paged is not None:
        extra = (
            paged.groupBy(*RUN, "node")
            .agg(F.min(F.struct("rank", "parent")).alias("_p"))
            .join(nodes.select(*RUN, "node"), [*RUN, "node"], "left_anti")
            .select(
                *RUN,
                "node",
                F.lit(None).cast("bigint").alias("link_id"),
                F.lit("product").alias("role"),
                F.lit(None).cast("string").alias("from_key"),
                F.col("_p.parent").alias("parent"),
                F.lit(None).cast("string").alias("label"),
            )
        )
        nodes = nodes.unionByName(extra)
    nodes = _cut(nodes)
    labels = inherit_labels(nodes)
    return nodes.select(*RUN, "node", "link_id", "role", "from_key").join(labels, [*RUN, "node"])


def spread_from_roots(roots: DataFrame, edges: DataFrame, keys: list[str] = RUN) -> DataFrame:
    """Fewest-step depth of every node reachable from any root, and the best root that reaches it.

    ``roots``: keys + ``node``, ``rank`` (an orderable struct; smaller is better), ``label``.
    ``edges``: keys + ``src``, ``dst``.  Returns keys + ``node``, ``depth``, ``label`` where the
    label is that of the smallest-ranked root reaching the node, whatever its distance.  Both
    values only decrease, so the loop re-visits a node only when one improves and stops when a
    round improves nothing.
    """
    parts = max(edges.sparkSession.sparkContext.defaultParallelism, 1)
    e = (
        edges.select(*keys, "src", "dst")
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
        .repartition(parts, *keys, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        state = _cut(
            roots.groupBy(*keys, "node").agg(
                F.lit(0).alias("depth"), F.min(F.struct("rank", "label")).alias("best")
            )
        )
        frontier = state
        while True:
            cand = (
                frontier.select(*keys, F.col("node").alias("src"), "depth", "best")
                .join(e, [*keys, "src"])
                .groupBy(*keys, F.col("dst").alias("node"))
                .agg(F.min(F.col("depth") + 1).alias("c_depth"), F.min("best").alias("c_best"))
            )
            merged = state.join(cand, [*keys, "node"], "full_outer").select(
                *keys,
                "node",
                F.least("depth", "c_depth").alias("depth"),
                F.least("best", "c_best").alias("best"),
                (
                    F.col("depth").isNull()
                    | (F.col("c_depth") < F.col("depth"))
                    | (F.col("c_best") < F.col("best"))
                ).alias("_changed"),
            )
            merged = _cut(merged)
            frontier = merged.filter(F.coalesce(F.col("_changed"), F.lit(False))).drop("_changed")
            state = merged.drop("_changed")
            if frontier.isEmpty():
                break
        return state.select(*keys, "node", "depth", F.col("best.label").alias("label"))
    finally:
        e.unpersist()
