"""Compare the members of many groups with each other, whatever the size of a group.

Candidate search puts items that may be alike under a common hub.  Groups are compared in tasks of
bounded size: small ones share a task, and a large one is cut into blocks, with one task for each pair
of blocks.  A task returns, for each item with links, their number and one link of a spanning forest,
so what leaves it never grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import staged
from shelfline.operators.joins import broadcast_if_small

# A block's most members, and the weight (values held) of a task.
BLOCK_MEMBERS = 2048
BLOCK_WEIGHT = 2_000_000
# Shared signatures up to this many (32 bytes each) are sent to all tasks, more are joined by a shuffle.
HUBS_MOST = 1_000_000

LINKS = "id bigint, n_links bigint, near bigint"
# From a table of one hub's members and whether pairs are (all, across sides) to its boolean links.
Compare = Callable[[pa.Table], np.ndarray]


def shared_signatures(signatures: DataFrame) -> DataFrame:
    """(hub, id) from (signature, id): items that share a signature get the smallest of them as hub.

    Signatures of one item alone, and of its exact copies (which have its id), lead nowhere and are
    dropped by an aggregate that starts in each task.  That aggregate also names both items of a
    signature that occurs twice; only those that occur more often are looked up again.
    """
    hubs = staged(
        signatures.groupBy("signature")
        .agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.count("*").alias("n"))
        .where("hub < last"),
        "group-hubs",
    )
    pairs = hubs.where("n = 2").select("hub", F.explode(F.array("hub", "last")).alias("id"))
    busy = hubs.where("n > 2").select("signature", "hub")
    others = signatures.join(broadcast_if_small(busy, HUBS_MOST), "signature").select("hub", "id")
    return staged(pairs.union(others).distinct(), "group-members")


def in_tasks(members: DataFrame) -> DataFrame:
    """Deal (hub, id, weight) to tasks: adds task and side.

    Within a task, members of a hub are compared across sides, or all with each other if side is null.
    """
    sizes = staged(
        members.groupBy("hub").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).select(
            "hub",
            "weight",
            F.greatest(F.ceil(F.col("weight") / BLOCK_WEIGHT), F.ceil(F.col("n") / BLOCK_MEMBERS)).cast("int").alias("blocks"),
        ),
        "group-sizes",
    )
    light = sizes.where("blocks <= 1").agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    shared = max(1, int(light[0]) // BLOCK_WEIGHT, int(light[1]) // 20_000)
    own = F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))).cast("int")
    other = F.explode(F.when(F.col("blocks") <= 1, F.array(F.lit(None).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = members.join(sizes.select("hub", "blocks"), "hub").withColumn("own", own).withColumn("other", other)
    return dealt.select(
        "hub",
        "id",
        F.when(F.col("blocks") <= 1, F.pmod(F.xxhash64("hub"), F.lit(shared)))
        .otherwise(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")))
        .alias("task"),
        F.when((F.col("blocks") > 1) & (F.col("own") != F.col("other")), F.col("own") < F.col("other")).alias("side"),
    )


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix a row nearer to its component's first one; roots give themselves."""
    near = np.arange(len(linked))
    open_rows = np.ones(len(linked), bool)
    for start in range(len(linked)):
        if not open_rows[start]:
            continue
        open_rows[start] = False
        frontier = [start]
        while frontier:
            row = frontier.pop()
            found = np.flatnonzero(linked[row] & open_rows)
            near[found] = row
            open_rows[found] = False
            frontier.extend(found.tolist())
    return near


def _link_matrices(table: pa.Table, compare: Compare) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Each hub's members in one task's ``table``, with the links among them that this task looks for."""
    # One copy of an item is enough, should it have come twice.
    table = table.combine_chunks().sort_by([("hub", "ascending"), ("id", "ascending")])
    hubs = table.column("hub").to_numpy()
    cuts = [0, *(np.flatnonzero(hubs[1:] != hubs[:-1]) + 1).tolist(), len(hubs)]
    for low, high in zip(cuts, cuts[1:], strict=False):
        if high - low < 2:
            continue
        group = table.slice(low, high - low)
        ids = group.column("id").to_numpy()
        linked = compare(group) & (ids[:, None] != ids[None, :])
        if group.column("side").null_count < len(group):
            side = group.column("side").to_numpy(zero_copy_only=False).astype(bool)
            linked &= side[:, None] != side[None, :]
        yield group, linked


def linked_items(dealt: DataFrame, compare: Compare, weights: str | None = None) -> DataFrame:
    """(id, n_links, near) for the items with links among ``dealt`` (task, side, hub, id, and values).

    ``compare`` gets one hub's members as an Arrow table and returns their boolean link matrix; pairs
    that another task compares are masked here.  ``weights`` names a column by which links count.
    """

    def run(table: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        for group, linked in _link_matrices(table, compare):
            ids = group.column("id").to_numpy()
            rows = np.flatnonzero(linked.any(axis=1))
            if len(rows):
                counts = linked @ group.column(weights).to_numpy() if weights else linked.sum(axis=1)
                found.append(np.stack([ids[rows], counts[rows], ids[spanning_links(linked)[rows]]]))
        out = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.table({"id": out[0].astype(np.int64), "n_links": out[1].astype(np.int64), "near": out[2].astype(np.int64)})

    return dealt.groupBy("task").applyInArrow(run, LINKS)


def likely_members(dealt: DataFrame, compare: Compare) -> DataFrame:
    """(hub, id, weight) for the members of ``dealt`` that ``compare`` can't rule out with every other one.

    As `linked_items`, for a first look at small summaries before whole items travel.
    """

    def run(table: pa.Table) -> pa.Table:
        kept = [group.select(["hub", "id", "weight"]).filter(linked.any(axis=1)) for group, linked in _link_matrices(table, compare)]
        return pa.concat_tables(kept) if kept else table.select(["hub", "id", "weight"]).slice(0, 0)

    return dealt.groupBy("task").applyInArrow(run, "hub bigint, id bigint, weight bigint").distinct()


def jaccard_links(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Links between sets with 100 * intersection >= percent * union.

    ``values`` holds the distinct items of one set after the other, ``sizes`` how many each has.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    item = np.cumsum(new) - 1
    shared = np.bincount(item)[item] > 1
    item, rows = item[shared], rows[shared]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    if len(item):
        item = np.unique(item, return_inverse=True)[1]
        for low in range(0, int(item[-1]) + 1, 4096):
            part = slice(*np.searchsorted(item, [low, low + 4096]))
            held = np.zeros((len(sizes), min(4096, int(item[-1]) + 1 - low)), np.float32)
            held[rows[part], item[part] - low] = 1
            common += held @ held.T
    both = common.astype(np.int64)
    return (100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)) & (both > 0)

