"""Pack tokenized documents into fixed-length sequences by bulk-synchronous best fit.

Token counts are whole numbers up to the sequence length, so documents and gaps sorted by size are
fully described by how many there are of each size.  Every step takes all documents of the longest
remaining size at once and sweeps upward to the successor of that size among the gaps, the smallest
gap that holds them.  Which of the equally long documents gets which of the equally large gaps is
settled by rank.  The gaps are updated and the next size follows; documents without a gap open new
sequences.  The result is that of best fit decreasing over the whole corpus.

The counts (one per size) and the resulting runs of placements are bounded by the sequence length.
Documents themselves stay where they are: they are ranked within their size by a distributed count
and look up their own place.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.llm.tables import staged

# Each size is ranked in this many separate shares, so that a size common to most documents is split.
SHARES = 256
# How byte-level BPE vocabularies of this kind cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, object] = {}


def byte_level_encoder(tokenizer_file: str):
    """A tiktoken encoder for a byte-level BPE vocabulary in the JSON format of `tokenizers`.

    ``encode(text, allowed_special="all")`` gives the same ids several times faster; an added token of
    the vocabulary, such as an end mark, has its single id where it stands in a text.
    """
    if tokenizer_file not in _encoders:
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            saved = json.load(file)
        special = {token["content"]: token["id"] for token in saved.get("added_tokens", [])}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}
        ranks = {
            bytes(map(byte_of.__getitem__, token)): rank
            for token, rank in saved["model"]["vocab"].items()
            if token not in special
        }
        _encoders[tokenizer_file] = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[tokenizer_file]


def token_ids(text: str, tokenizer_file: str) -> list[int]:
    """The ids of `tokenizers` without special tokens added at the ends.

    The faster encoder gives up on runs of about a million blanks; such a text goes to `tokenizers` itself.
    """
    try:
        return byte_level_encoder(tokenizer_file).encode(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and cut those longer than ``length``.

    Each document's ids end with ``end_id``.  All pieces of a cut document are full but for the first,
    which holds the remainder.  Returns doc_id, piece, start, length, ids_crc32.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*token_ids(text.as_py() or "", tokenizer_file), end_id], "<u4")
                first = len(ids) % length or length
                for piece, start in enumerate([0, *range(first, len(ids), length)]):
                    own = ids[start : start + (length if piece else first)]
                    for name, value in zip(out, (doc_id, piece, start, len(own), zlib.crc32(own.tobytes())), strict=True):
                        out[name].append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types, strict=True)], list(out))

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def best_fit_runs(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[size]`` documents of each size into sequences of ``capacity`` tokens.

    Returns runs (size, rank, each, sequence, offset): documents of this size from this rank on go,
    ``each`` to a sequence, into consecutive sequences from ``sequence`` on, starting at ``offset``.
    """
    runs, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for size in sorted(counts, reverse=True):
        rank, left, gap = 0, counts[size], size
        while left:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if not gaps[gap]:
                new = -(-left // (capacity // size))
                gaps[gap].append((opened, new))
                opened += new
            sequence, n = gaps[gap].pop()
            each = min(gap // size, left)
            used = min(n, left // each)
            runs.append((size, rank, each, sequence, capacity - gap))
            gaps[gap - each * size].append((sequence, used))
            if used < n:
                gaps[gap].append((sequence + used, n - used))
            rank, left = rank + used * each, left - used * each
    return runs


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every row of ``pieces`` (any columns; length from 1 to ``capacity``) a place in a sequence.

    Adds sequence_id and offset.  A sequence is filled without gaps from 0 and never beyond
    ``capacity``.  Equal rows are placed separately; an empty table stays empty.
    """
    dealt = staged(
        pieces.withColumn("share", F.pmod(F.xxhash64(*[F.col(name) for name in pieces.columns]), F.lit(SHARES))),
        "packing-pieces",
    )
    shares = dealt.groupBy("length", "share").agg(F.count("*").alias("n")).collect()
    sizes: dict[int, int] = defaultdict(int)
    before = np.zeros((capacity + 1, SHARES), np.int64)
    for length, share, n in sorted(shares):
        before[length, share] = sizes[length]
        sizes[length] += n
    runs = np.array(best_fit_runs(sizes, capacity), np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    plan = dealt.sparkSession.sparkContext.broadcast((before, runs))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, found = plan.value
        keys = (found[:, 0] << 48) + found[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = starts[length, batch.column("share").to_numpy()] + batch.column("rank").to_numpy() - 1
            run = found[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            turn = rank - run[:, 1]
            kept = [name for name in batch.schema.names if name not in ("share", "rank")]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(run[:, 3] + turn // run[:, 2]), pa.array(run[:, 4] + turn % run[:, 2] * length)],
                [*kept, "sequence_id", "offset"],
            )

    order = Window.partitionBy("length", "share").orderBy(*pieces.columns)
    placed = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return dealt.withColumn("rank", F.row_number().over(order).cast("bigint")).mapInArrow(
        place, T.StructType(pieces.schema.fields + placed)
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """Tokenize, cut and pack ``documents`` (doc_id, text): doc_id, piece, start, length, ids_crc32,
    sequence_id, offset, one row per piece.  A null text is empty and holds only the end token."""
    return pack(token_pieces(documents, tokenizer_file, capacity), capacity)
