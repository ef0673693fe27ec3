"""Byte-level BPE: texts to token ids and back, by folding ranked merges over the bytes of words.

A text is cut into words by a pattern, and each word starts as the ids of its bytes.  The fold looks up
every pair of neighbours in a literal map of ranks and merges the pair of lowest rank, the leftmost of
equals, until no pair has one.  The most common words are merged once for all documents; a document
brings its other words along, each once.  How many words count as common changes the work, never the ids.

Ids are ranks, as in the files of `tiktoken`: a line for each token, its bytes in base 64 and its rank.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How vocabularies of this kind cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# At most so many words are merged ahead and sent to all tasks, about 150 bytes each.
COMMON_WORDS = 3 << 18
# A longer word is merged with a heap, as the fold's time grows with the square of its length.
LONG_WORD = 256
# The literal map's buckets; more than there are ids, so that no bucket holds two pairs with one left id.
BUCKETS = 1 << 16
# Rows are handed on in batches of about this many tokens.
BATCH_TOKENS = 1 << 18


class Vocabulary:
    """Token ids by their bytes; every single byte is a token."""

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_ids = [self.ranks[bytes([byte])] for byte in range(256)]
        if len(self.ranks) > BUCKETS:
            raise ValueError(f"{rank_file} has more than {BUCKETS} tokens")

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """The id that a pair of neighbouring ids merges to."""
        found = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left, right] = rank
        return found

    def start(self, word: bytes) -> list[int]:
        """Ids from which the fold goes on: those of the bytes, or the final ones of a long word."""
        ids = [self.bytes_ids[byte] for byte in word]
        return ids if len(ids) <= LONG_WORD else merged_by_heap(ids, self.merges)

    def merged(self, ids: Column) -> Column:
        """Fold the ranked merges over an array of ids from `start`; one longer than LONG_WORD has none left."""
        table: list[dict[int, int]] = [{} for _ in range(BUCKETS)]
        for (left, right), rank in self.merges.items():
            table[(31 * left + right) % BUCKETS][left] = rank
        ranks = F.from_json(F.lit(json.dumps(table)), "array<map<string,int>>").cast("array<map<int,int>>")

        def merge_lowest(state: Column, _: Column) -> Column:
            def merge(found: Column) -> Column:
                def at(place: Column) -> Column:
                    kept = (F.slice(state.ids, 1, place - 1), F.slice(found, place, 1), F.slice(state.ids, place + 2, F.size(state.ids)))
                    return _state(F.when(place.isNull(), state.ids).otherwise(F.flatten(F.array(*kept))), place.isNull())

                return _with(F.array_position(found, F.array_min(found)).cast("int"), at)

            pairs = F.zip_with(state.ids, F.slice(state.ids, 2, F.size(state.ids)), lambda a, b: F.get(ranks, (31 * a + b) % BUCKETS)[a])
            return F.when(state.done, state).otherwise(_with(pairs, merge))

        return F.when(F.size(ids) > LONG_WORD, ids).otherwise(
            F.aggregate(ids, _state(ids, F.lit(False)), merge_lowest, lambda state: state.ids)
        )


def _state(ids: Column, done: Column) -> Column:
    return F.struct(ids.alias("ids"), done.alias("done"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged_by_heap(ids: list[int], merges: dict[tuple[int, int], int]) -> list[int]:
    """What the fold gives, in a time that hardly grows faster than the word."""
    ids, after, before = list(ids), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    heap = [(merges[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in merges]
    heapq.heapify(heap)
    while heap:
        rank, at, pair = heapq.heappop(heap)
        right = after[at]
        if right == len(ids) or (ids[at], ids[right]) != pair:
            continue  # one of the two has been merged with another
        ids[at], ids[right], after[at] = rank, -1, after[right]
        if after[at] < len(ids):
            before[after[at]] = at
        for left in (before[at], at):
            if left >= 0 and after[left] < len(ids) and (new := (ids[left], ids[after[left]])) in merges:
                heapq.heappush(heap, (merges[new], left, new))
    return [found for found in ids if found >= 0]


class Places(dict):
    """Places of words; a word without one has -1."""

    def __missing__(self, word: str) -> int:
        return -1


class Lists(NamedTuple):
    """Many lists of ids in one array."""

    starts: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    def joined(self, chosen: np.ndarray) -> np.ndarray:
        """The chosen lists one after the other."""
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[chosen] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def lists_of(column: pa.ListArray) -> Lists:
    offsets = column.offsets.to_numpy().astype(np.int64)
    return Lists(offsets[:-1] - offsets[0], np.diff(offsets), column.flatten().to_numpy())


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about BATCH_TOKENS ids, or one row."""
    for batch in batches:
        offsets, low = batch.column("ids").offsets.to_numpy(), 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BATCH_TOKENS, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def common_words(documents: DataFrame, vocabulary: Vocabulary, most: int = COMMON_WORDS) -> tuple[pa.Array, Lists]:
    """The most common words of the documents' texts and, in the same order, their ids."""

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            ids = pa.array([vocabulary.start(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([words, ids], ["word", "ids"])

    words = F.explode(F.regexp_extract_all("text", F.lit("(?U)" + WORDS), F.lit(0))).alias("word")
    counts = documents.select(words).groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    # Dealt out again, as the most common ones have come together in one task.
    found = counts.select("word").repartition("word").mapInArrow(start, "word string, ids array<int>").select("word", vocabulary.merged(F.col("ids")).alias("ids")).toArrow()
    found = found.combine_chunks()
    words, ids = (pa.concat_arrays([pa.array([], kind), *found.column(name).chunks]) for name, kind in (("word", pa.string()), ("ids", pa.list_(pa.int32()))))
    return words, lists_of(ids)


def encode_texts(documents: DataFrame, rank_file: str, common: int = COMMON_WORDS) -> DataFrame:
    """``documents`` (text and any other columns but ids) with the token ids of each text in ``ids``, in place of text.

    There are no special tokens: what looks like one is text.  A null or empty text has no ids.  Repeated
    rows stay, and an empty table stays empty.
    """
    vocabulary = Vocabulary(rank_file)
    # Sent as arrays: a task makes its own dictionary of them in less memory than it takes to read one.
    shared = documents.sparkSession.sparkContext.broadcast((*common_words(documents, vocabulary, common), Vocabulary(rank_file)))
    kept = documents.drop("text")
    names = kept.columns
    array = F.array().cast("array<int>")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of common words; -1, -2, ... stand for the document's other words, whose first ids are in ``rest``."""
        common_ones, lists, own_vocabulary = shared.value
        known = Places(zip(common_ones.to_pylist(), range(len(common_ones)), strict=True))
        cut = regex.compile(WORDS)
        for batch in batches:
            texts, low, ids, rest, tokens = batch.column("text"), 0, [], [], 0
            for row, text in enumerate(texts):
                words = cut.findall(text.as_py() or "")
                places = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                others = np.flatnonzero(places < 0)
                own: dict[str, int] = {}
                marks = [-1 - own.setdefault(words[at], len(own)) for at in others.tolist()]
                if len(others):
                    sizes = np.ones(len(words), np.int64)
                    ahead = places >= 0
                    sizes[ahead] = lists.sizes[places[ahead]]
                    found = np.empty(sizes.sum(), np.int32)
                    holes = (np.cumsum(sizes) - sizes)[others]
                    filled = np.ones(len(found), bool)
                    filled[holes] = False
                    found[holes], found[filled] = marks, lists.joined(places[ahead])
                else:
                    found = lists.joined(places)
                ids.append(found)
                rest.append([own_vocabulary.start(word.encode()) for word in own])
                tokens += len(found)
                if tokens >= BATCH_TOKENS or row == len(texts) - 1:
                    part = batch.slice(low, len(ids))
                    columns = [pa.array(ids, pa.list_(pa.int32())), pa.array(rest, pa.list_(pa.list_(pa.int32())))]
                    yield pa.RecordBatch.from_arrays([*map(part.column, names), *columns], [*names, "ids", "rest"])
                    low, ids, rest, tokens = row + 1, [], [], 0

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            out = []
            for ids, rest in zip(batch.column("ids"), batch.column("rest"), strict=True):
                found = ids.values.to_numpy()
                if len(rest.values):
                    others = lists_of(rest.values)
                    holes = found < 0
                    places = np.where(holes, len(found) - 1 - found, np.arange(len(found)))
                    starts = np.concatenate([np.arange(len(found)), len(found) + others.starts])
                    sizes = np.concatenate([np.ones(len(found), np.int64), others.sizes])
                    found = Lists(starts, sizes, np.concatenate([found, others.ids])).joined(places)
                out.append(found)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(out, pa.list_(pa.int32()))], [*names, "ids"])

    looked_up = documents.select("text", *names).mapInArrow(look_up, kept.withColumns({"ids": array, "rest": F.array(array)}).schema)
    merged = looked_up.withColumn("rest", F.transform("rest", vocabulary.merged))
    return merged.mapInArrow(fill, kept.withColumn("ids", array).schema)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (ids and any other columns but decoded) with the bytes of all its ids, one after the other, in ``decoded``.

    Null ids give null.  An id that the file doesn't have is an error.
    """
    ranks = Vocabulary(rank_file).ranks
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pieces = encoded.sparkSession.sparkContext.broadcast(tokens)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pieces.value.__getitem__
        for batch in in_parts(batches):
            texts = [b"".join(map(piece, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(join, encoded.withColumn("decoded", F.lit(None).cast("binary")).schema)
