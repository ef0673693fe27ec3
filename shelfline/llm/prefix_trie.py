"""The prefix tree of conversations: which share their first turns, and what sharing them would save.

Conversations are sorted by their turns, so that those with a common beginning stand side by side.
Beside each stands how many turns it has in common with the one before.  A beginning of d turns then
belongs to the stretch around it in which no such number is below d.  Blocks of the sorted list are
searched apart: a table of minima over runs of 1, 2, 4, ... places lets every beginning find the two
ends of its stretch by binary search, independently of all others.  Sums over a stretch are differences
of running totals.  Stretches that reach over the edge of a block come in pieces, which are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import staged
from shelfline.operators.joins import broadcast_if_small

# Hexadecimal digits that stand for one turn.
DIGITS = 32
# Conversations searched together, and turns held by them at most (but for one longer conversation).
BLOCK_ROWS, BLOCK_TURNS = 1 << 16, 1 << 18
NODES = (
    "node string, parent string, whole string, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from (conv_id, turn, role, text): each conversation's turns in order of ``turn``, null first.

    A turn is kept as a digest of its role and text, null being empty, and the bytes of its text.  Equal
    numbers follow each other by role, then by digest; repeated rows are repeated turns.  Rows without
    conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", role.alias("role"), F.substring(F.sha2(content, 256), 1, DIGITS).alias("digest"), F.octet_length(text).alias("bytes"))
    ordered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.digest.alias("digest"), t.bytes.alias("bytes"))).alias("turns"))


def joined_digests(members: DataFrame) -> DataFrame:
    """(whole, ends_sha256) from (whole, conv_id): the SHA-256 of each group's ids in ascending order, comma-joined.

    Ids are joined in tasks that hold ranges of them, so that a busy group's last task reads few rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, ids = batch.column("whole").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [k for k in range(len(ids)) if k == 0 or whole[k] != whole[k - 1]] + [len(ids)]
            rows = [(whole[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({name: [row[at] for row in rows] for at, name in enumerate(("whole", "first", "ids"))})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for whole, ids in zip(batch.column("whole").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if whole == current:
                    state.update(b",")
                else:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = whole, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"whole": [row[0] for row in done], "ends_sha256": [row[1] for row in done]}, ENDS)
        if current is not None:
            yield pa.RecordBatch.from_pydict({"whole": [current], "ends_sha256": [state.hexdigest()]}, ENDS)

    ranges = members.repartitionByRange("whole", "conv_id").sortWithinPartitions("whole", "conv_id")
    texts = ranges.mapInArrow(join, "whole string, first bigint, ids string")
    return texts.repartition("whole").sortWithinPartitions("whole", "first").mapInArrow(digest, "whole string, ends_sha256 string")


ENDS = pa.schema([("whole", pa.string()), ("ends_sha256", pa.string())])


def common_turns(one: str, other: str) -> int:
    """How many turns two sequences have in common at their start."""
    low, high = 0, min(len(one), len(other)) // DIGITS
    while low < high:
        middle = (low + high + 1) // 2
        if one[: middle * DIGITS] == other[: middle * DIGITS]:
            low = middle
        else:
            high = middle - 1
    return low


def _beside_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number a task's sorted sequences in blocks and compare each with the one before (none for the first)."""
    before, block, rows, turns = None, 0, 0, 0
    for batch in batches:
        common, extends, blocks = [], [], []
        for key in batch.column("key").to_pylist():
            common.append(None if before is None else common_turns(before, key))
            extends.append(None if before is None else common[-1] * DIGITS == len(before))
            if rows >= BLOCK_ROWS or turns >= BLOCK_TURNS:
                block, rows, turns = block + 1, 0, 0
            rows, turns, before = rows + 1, turns + len(key) // DIGITS, key
            blocks.append(block)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(common, pa.int64()), pa.array(extends, pa.bool_()), pa.array(blocks, pa.int64())],
            [*batch.schema.names, "common", "extends", "block"],
        )


def _across_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the first sequence of each range with the last one of the range before."""
    before = None
    for batch in batches:
        common, extends = [], []
        for first, last in zip(batch.column("first").to_pylist(), batch.column("last").to_pylist(), strict=True):
            common.append(-1 if before is None else common_turns(before, first))
            extends.append(before is not None and common[-1] * DIGITS == len(before))
            before = last
        yield pa.RecordBatch.from_arrays(
            [batch.column("part"), pa.array(common, pa.int64()), pa.array(extends, pa.bool_())], ["part", "edge_common", "edge_extends"]
        )


class Minima:
    """Smallest values of a sequence over any stretch, by a table of minima over runs of 1, 2, 4, ... places."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 * (1 << (len(self.levels) - 1)) <= len(values):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value in each stretch [start, end), which holds at least one place."""
        out = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp((end - start).astype(float))[1] - 1
        for k, table in enumerate(self.levels):
            own = np.flatnonzero(level == k)
            out[own] = np.minimum(table[start[own]], table[end[own] - (1 << k)])
        return out

    def ends(self, place: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place after each ``place`` whose value is below ``bound``, else the number of places."""
        place = place + 1
        for k, table in reversed(list(enumerate(self.levels))):
            fits = np.flatnonzero(place < len(table))
            fits = fits[table[place[fits]] >= bound[fits]]
            place[fits] += 1 << k
        return place

    def starts(self, place: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place up to each ``place`` whose value is below ``bound``, else 0."""
        place = place.copy()
        for k, table in reversed(list(enumerate(self.levels))):
            run = place - (1 << k) + 1  # the run that ends with the place
            fits = np.flatnonzero(run > 0)
            fits = fits[table[run[fits]] >= bound[fits]]
            place[fits] -= 1 << k
        return place


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def beginning_names(key: str) -> list[str]:
    """A digest of each beginning of a sequence, from that of no turns on."""
    state = hashlib.sha256()
    out = [state.hexdigest()]
    for at in range(0, len(key), DIGITS):
        state.update(key[at : at + DIGITS].encode())
        out.append(state.hexdigest())
    return out


def block_nodes(block: pa.Table) -> pa.Table:
    """The nodes whose stretch touches a block of sorted sequences; a node named in ``node`` may go on elsewhere."""
    block = block.combine_chunks().sort_by("key")
    keys, whole = block.column("key").to_pylist(), block.column("whole").to_pylist()
    common, n, conv = (block.column(name).to_numpy() for name in ("common", "n", "conv_id"))
    extends = block.column("extends").to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = block.column("bytes").combine_chunks()
    length = np.array([len(key) // DIGITS for key in keys], np.int64)
    total = _running(sizes.flatten().to_numpy())
    base = np.concatenate([[0], np.cumsum(length)])[:-1]
    held = total[base + length] - total[base]

    def up_to(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Bytes of the first ``depth`` turns of each row."""
        return total[base[row] + np.maximum(depth, 0)] - total[base[row]]

    rows = np.arange(len(keys))
    top = common + 1
    top[0] = 0  # of the first row all beginnings, also those that began in an earlier block
    count = length - top + 1
    row = np.repeat(rows, count)
    depth = np.arange(len(row)) - np.repeat(_running(count)[:-1], count) + top[row]

    minima, ids = Minima(common), Minima(conv)
    start, end = minima.starts(row, depth), minima.ends(row, depth)
    above = np.maximum(depth - 1, 0)
    parent_start, parent_end = minima.starts(row, above), minima.ends(row, above)

    begins = common[start] < depth  # else its stretch comes from an earlier block
    convs = _running(n)
    n_convs = convs[end] - convs[start]
    # Each row that has exactly depth turns in common with the one before begins a further child.
    order = np.sort((common + 1) * (len(keys) + 1) + rows)
    first_of = (depth + 1) * (len(keys) + 1)
    n_children = np.searchsorted(order, first_of + end) - np.searchsorted(order, first_of + start)
    n_children += begins & (length[start] > depth)
    longer = _running(extends)
    n_leaves = end - start - (longer[end] - longer[start]) + (begins & (extends[start] > 0))
    # What members hold from this turn on, less what distinct nodes hold.
    weighted, own = _running(n * held), _running(held - up_to(rows, common))
    skipped = up_to(start, depth - 1)
    saved = weighted[end] - weighted[start] - n_convs * skipped - (own[end] - own[start])
    saved -= np.where(begins, up_to(start, common[start]) - skipped, 0)

    # What reaches over an edge of the block is a beginning of its first sequence or of its last.
    names = (beginning_names(keys[0]), beginning_names(keys[-1]))

    def named(depths: np.ndarray, from_here: np.ndarray, wanted: np.ndarray) -> pa.Array:
        picked = zip(depths.tolist(), from_here.tolist(), wanted.tolist(), strict=True)
        return pa.array([names[last][d] if open_end else None for d, last, open_end in picked], pa.string())

    unsettled = ~begins | (end == len(keys))
    parent_unsettled = (depth > 0) & ((common[parent_start] >= above) | (parent_end == len(keys)))
    root = depth == 0
    return pa.table(
        {
            "node": named(depth, begins, unsettled),
            "parent": named(above, common[parent_start] < above, parent_unsettled),
            "whole": pa.array([whole[r] if last else None for r, last in zip(row.tolist(), (begins & (length[row] == depth)).tolist(), strict=True)], pa.string()),
            "conv_id": ids.least(start, end),
            "depth": depth,
            "parent_conv_id": pa.array(ids.least(parent_start, parent_end), mask=root | parent_unsettled),
            "n_convs": n_convs,
            "n_children": n_children.astype(np.int64),
            "n_leaves": n_leaves.astype(np.int64),
            "saved_tokens": saved,
        }
    )


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``sequences`` (conv_id, turns: see `turn_sequences`), the root of no turns included.

    Returns conv_id (the smallest member, a member being a conversation that starts so), depth (turns),
    parent_conv_id (null for the root), n_convs (members), n_children, n_leaves (nodes without children
    in the subtree, itself included), saved_tokens (over the subtree, for each node the bytes of its last
    text times the members but one) and ends_sha256 (of the ids of members that end here, in ascending
    order and comma-joined).  Null turns are no turns, a sequence given twice is two members, and no
    sequences give no nodes.  Other columns are ignored.  A conversation's digests lie in one row.
    """
    turns = F.filter(F.coalesce("turns", F.array().cast("array<struct<digest:string,bytes:int>>")), lambda t: t.isNotNull())
    key = F.array_join(turns.digest, "")
    rows = staged(
        sequences.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), key.alias("key"), turns.bytes.alias("bytes"), F.sha2(key, 256).alias("whole")),
        "trie-sequences",
    )
    distinct = rows.groupBy("key", "whole").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("bytes").alias("bytes"))
    ranges = distinct.repartitionByRange("key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id())
    added = {name: F.lit(None).cast(kind) for name, kind in (("common", "bigint"), ("extends", "boolean"), ("block", "bigint"))}
    beside = staged(ranges.mapInArrow(_beside_last, ranges.withColumns(added).schema), "trie-sorted")
    ends = beside.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    edges = ends.repartition(1).sortWithinPartitions("part").mapInArrow(_across_edges, "part int, edge_common bigint, edge_extends boolean")
    # One row per range, of a few bytes.
    blocks = beside.join(F.broadcast(edges), "part").withColumns(
        {"common": F.coalesce("common", "edge_common"), "extends": F.coalesce("extends", "edge_extends")}
    )
    pieces = staged(blocks.drop("edge_common", "edge_extends").groupBy("part", "block").applyInArrow(block_nodes, NODES), "trie-pieces")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = staged(
        pieces.where("node is not null").groupBy("node").agg(
            F.max("parent").alias("parent"), F.max("whole").alias("whole"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
            F.min("parent_conv_id").alias("parent_conv_id"), *sums,
        ),
        "trie-merged",
    )
    nodes = pieces.where("node is null").unionByName(merged)
    parents = broadcast_if_small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("found")))
    below = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("found")).drop("found")
    nodes = nodes.where("parent is null").unionByName(below)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    last = nodes.where("whole is not null").join(joined_digests(rows.select("whole", "conv_id")), "whole")
    passed = nodes.where("whole is null").withColumn("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return last.select(*columns, "ends_sha256").union(passed.select(*columns, "ends_sha256"))
