"""Near-duplicate documents: an exact Jaccard join of word n-grams with token-combination prefixes.

Two sets can only be similar if they share enough of their first items in one common order.  Items
found in many documents come last in that order.  A document is indexed by single items as long as
rare ones fill its prefix.  If they don't, the prefix is extended into the frequent items, which are
dealt to classes, and pairs of the same class are indexed: a pair is far rarer than each of its items.
Each class can hide one shared item, so the prefix is longer by the number of classes met.  Every
similar pair then shares a signature.  Small counts of each set's items, which bound how many two sets
can share, rule out most candidates; all others are verified with their whole sets.

Which items count as frequent changes how much work there is, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.groups import in_tasks, jaccard_links, likely_members, linked_items, shared_signatures
from shelfline.llm.tables import keyed, staged
from shelfline.llm.text_arrays import is_space, lower_ascii, mix, span_hashes, spans, text_slices, utf8_column
from shelfline.operators.joins import broadcast_if_small

WORDS = 5
PERCENT = 80
# Repeated items count as frequent, up to this many of them (8 bytes each), the most frequent ones first.
FREQUENT_MOST = 1 << 22
# Items counted together inside a task.
COUNTED = 4_000_000
# A class of frequent items holds about this many items of a set.
CLASS_ITEMS = 8
# Keys up to this many rows (16 bytes each) are sent to all tasks, more are joined by a shuffle.
KEYS_MOST = 1_000_000
_PLACE = np.array([pow(0x9FB21C651E98DF25, k + 1, 2**64) for k in range(64)], np.uint64)


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``words`` words as sorted 64-bit hashes.

    Words are cut at ASCII white space, A-Z in lower case.  A text with fewer words is one run; one
    without words has an empty set.
    """
    for low, high, data, offsets in text_slices(*utf8_column(column)):
        data = lower_ascii(data)
        starts, ends, rows = spans(~is_space(data), offsets)
        hashes = span_hashes(data, starts, ends)
        first = np.searchsorted(rows, np.arange(high - low + 1))
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        for begin, end in zip(first, first[1:], strict=False):
            if end - begin >= words:
                yield np.unique(runs[begin : end - words + 1])
            elif end > begin:
                yield mix((hashes[begin:end] * _PLACE[: end - begin]).sum(keepdims=True, dtype=np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def set_id(items: np.ndarray) -> int | None:
    """A number that equal sets share; None for the empty set."""
    if not len(items):
        return None
    return int(mix(items.sum(keepdims=True, dtype=np.uint64) + np.uint64(len(items))).view(np.int64)[0])


class ItemSet:
    """A fixed set of items: sorted, with a bit table over their leading bits that rules out most others."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = np.sort(items)
        bits = (8 * len(items) + 8).bit_length()
        self.shift = np.uint64(64 - bits)
        marks = np.zeros(1 << bits, bool)
        marks[items >> self.shift] = True
        self.marks = np.packbits(marks, bitorder="little")

    def holds(self, items: np.ndarray) -> np.ndarray:
        """Which of ``items`` are in the set."""
        mark = items >> self.shift
        held = (self.marks[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        likely = items[held]
        place = np.searchsorted(self.items, likely)
        held[held] = self.items[np.minimum(place, len(self.items) - 1)] == likely
        return held


def signatures(items: np.ndarray, frequent: ItemSet, percent: int = PERCENT) -> np.ndarray:
    """Signatures of a sorted set such that any other set with this similarity shares one."""
    size = len(items)
    if size * 100 // percent == size:  # only an equal set is that similar
        return np.zeros(0, np.uint64)
    needed = size - -(-percent * size // 100) + 1
    common = frequent.holds(items)
    rare, often = items[~common], items[common]
    if len(rare) >= needed:
        return rare[:needed]
    found = [rare]
    # A similar set may be larger by so much that it is in the next size band; both bands are indexed.
    for band in {size.bit_length(), (size * 100 // percent).bit_length()}:
        classes = max(1, (1 << band) // (2 * CLASS_ITEMS))
        owner = ((often >> np.uint64(20)) % np.uint64(classes)).astype(np.int64)
        new = np.zeros(len(often), bool)
        new[np.unique(owner, return_index=True)[1]] = True
        covered = np.flatnonzero(np.cumsum(~new) >= needed - len(rare))
        length = covered[0] + 1 if len(covered) else len(often)
        order = np.argsort(owner[:length], kind="stable")
        owner, chosen = owner[order], often[order]
        for step in range(1, length):
            same = owner[step:] == owner[:-step]
            if not same.any():
                break
            found.append(mix(chosen[:-step][same] * _PLACE[0] + chosen[step:][same] * _PLACE[1] + np.uint64(band)))
    return np.unique(np.concatenate(found))


def bucket_counts(items: np.ndarray) -> np.ndarray:
    """How many items of a sorted set fall into each of its buckets: a byte for 4 to 8 items.

    The sum of the smaller counts of two sets is never below the number of items they share.
    """
    bits = max(3, len(items).bit_length() - 3)
    counts = np.bincount((items >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    if counts.max() > 255:  # too many for a byte: let any other set seem to be shared whole
        counts[:] = 255
    return counts.astype(np.uint8)


def possible_links(counts: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of sets that may have 100 * intersection >= percent * union, going by `bucket_counts`.

    ``percent`` is over 50, so that linked sets have equally many buckets or one twice as many.
    """
    linked = np.zeros((len(counts), len(counts)), bool)

    def mark(rows: np.ndarray, row_counts: np.ndarray, others: np.ndarray, other_counts: np.ndarray) -> None:
        for row, own in zip(rows, row_counts, strict=True):
            shared = np.minimum(own, other_counts).sum(axis=1, dtype=np.int64)
            possible = 100 * shared >= percent * (sizes[row] + sizes[others] - shared)
            linked[row, others] |= possible
            linked[others, row] |= possible

    buckets = np.array([len(one) for one in counts])
    levels = {int(n): np.flatnonzero(buckets == n) for n in np.unique(buckets)}
    stacked = {n: np.stack([counts[row] for row in rows]) for n, rows in levels.items()}
    for n, rows in levels.items():
        mark(rows, stacked[n], rows, stacked[n])
        if n // 2 in levels:
            halved = stacked[n].reshape(len(rows), n // 2, 2).sum(axis=2, dtype=np.uint16)
            mark(rows, halved, levels[n // 2], stacked[n // 2])
    return linked


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items that occur in several sets of a stretch of documents, with their number."""
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        items, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_pydict({"item": items[counts > 1].view(np.int64), "n": counts[counts > 1]})

    size = 0
    for batch in batches:
        for items in shingle_sets(batch.column("text")):
            held.append(items)
            size += len(items)
            if size >= COUNTED:
                yield flush()
                size = 0
    if held:
        yield flush()


def frequent_items(documents: DataFrame) -> ItemSet:
    """The most frequent items of all documents; at most FREQUENT_MOST, so their size is bounded."""
    counts = documents.select("text").mapInArrow(_repeated, "item bigint, n bigint").groupBy("item").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "item").limit(FREQUENT_MOST).select("item")
    return ItemSet(top.toArrow().column("item").to_numpy().view(np.uint64))


def _of_like_size(members: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``members`` (hub, id) without the pairs whose sizes alone rule out a link."""
    sized = members.join(sizes, "id")
    alike = sized.groupBy("hub").agg(F.count("*").alias("n"), F.min("weight").alias("least"), F.max("weight").alias("most"))
    unlike = (F.col("n") == 2) & (100 * F.col("least") < percent * F.col("most"))
    return staged(sized.join(alike.where(~unlike).select("hub"), "hub"), "ngram-members")


def near_duplicate_documents(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Link documents whose sets of word 5-grams have 100 * intersection >= ``percent`` * union.

    Returns one row per row of ``documents`` (doc_id, text): key (see `keyed`), doc_id, n_shingles,
    component_id (smallest doc_id reachable by links, its own included), root (a number that only the
    texts of one component share, whatever their doc_ids; null without words).  Null and empty texts
    link with nothing.  Equal sets, and so repeated rows, are linked and compared with others only once.
    Sets are told apart by 64-bit hashes.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent_items(documents))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, counts, found = [], [], [], []
            for items in shingle_sets(batch.column("text")):
                ids.append(set_id(items))
                sizes.append(len(items))
                counts.append(bucket_counts(items).tobytes())
                found.append(signatures(items, shared.value, percent).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    batch.column("doc_id"),
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(counts, pa.binary()),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                ["key", "doc_id", "id", "n_shingles", "counts", "signatures"],
            )

    rows = keyed(documents.select(F.col("doc_id").cast("bigint"), "text")).select("key", "row.*")
    sets = staged(
        rows.mapInArrow(index, "key bigint, doc_id bigint, id bigint, n_shingles bigint, counts binary, signatures array<bigint>"),
        "ngram-sets",
    )
    members = _of_like_size(
        shared_signatures(sets.select("id", F.explode("signatures").alias("signature"))),
        sets.groupBy("id").agg(F.min("n_shingles").alias("weight")),
        percent,
    )

    def possible(group: pa.Table) -> np.ndarray:
        counts = [np.frombuffer(one, np.uint8) for one in group.column("counts").to_pylist()]
        return possible_links(counts, group.column("weight").to_numpy(), percent)

    counted = sets.join(broadcast_if_small(members.select("id").distinct(), KEYS_MOST), "id").select(
        "id", F.col("n_shingles").alias("weight"), "counts"
    )
    members = staged(
        likely_members(in_tasks(members).join(counted.dropDuplicates(["id"]), "id"), possible), "ngram-likely"
    )
    chosen = staged(
        sets.join(broadcast_if_small(members.select("id").distinct(), KEYS_MOST), "id").groupBy("id").agg(F.min("key").alias("key")),
        "ngram-chosen",
    )

    def compare(group: pa.Table) -> np.ndarray:
        sets_of_group = list(shingle_sets(group.column("text").combine_chunks()))
        return jaccard_links(np.concatenate(sets_of_group), np.array([len(items) for items in sets_of_group]), percent)

    # Texts travel to the comparison, as their sets take several times the space.
    compared = rows.join(broadcast_if_small(chosen, KEYS_MOST), "key").select("key", "id", "text").dropDuplicates(["key"])
    dealt = in_tasks(members).join(compared.drop("key"), "id")
    links = linked_items(dealt, compare)
    roots = connected_components(links.select(F.col("id").alias("node"), "near"))
    first = staged(
        sets.groupBy("id").agg(F.min("doc_id").alias("doc_id")).join(roots, F.col("id") == F.col("node"), "left")
        .select("id", "doc_id", F.coalesce("root", "id").alias("root")),
        "ngram-first",
    )
    # Written before the join, so that Spark can split the sets of a large component.
    names = staged(first.groupBy("root").agg(F.min("doc_id").alias("component_id")), "ngram-names")
    named = staged(first.join(names, "root").select("id", "root", "component_id"), "ngram-components")
    return sets.join(named, "id", "left").select(
        "key",
        "doc_id",
        "n_shingles",
        F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "root",
    )


def one_per_component(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near duplicates: of each group the one with the smallest doc_id.

    Of a group's rows with that same doc_id one stays, and one without a doc_id only if none has any.
    Unlike texts all stay, even if they share a doc_id or have none.  Documents without words are no
    duplicates of each other.
    """
    found = near_duplicate_documents(documents)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = found.where("n_shingles > 0").groupBy("root").agg(first.key.alias("key")).select("key")
    rows = keyed(documents)
    alike = rows.join(kept, "key", "left_semi").dropDuplicates(["key"])
    empty = rows.join(found.where("n_shingles = 0").select("key").distinct(), "key", "left_semi")
    return alike.unionByName(empty).select("row.*")
