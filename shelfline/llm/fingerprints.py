"""Document fingerprints by a homomorphic multiset hash of paragraphs.

Every paragraph hashes to a wide vector; a document's fingerprint is the sum of its paragraphs'
vectors.  The order of paragraphs therefore does not matter, and a paragraph is inserted into or
deleted from a stored fingerprint by adding or subtracting its vector (`combine`).

A vector has two parts: DIGEST lanes modulo 2^64, filled from a hash of the whole paragraph, tell
whether two documents hold the same paragraphs; SKETCH lanes modulo 2^32 count the paragraph's
eight-byte windows with random signs, so the angle between two sums tells how much text they share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text_arrays import SLICE_BYTES, byte_windows, line_spans, mix, span_hashes, text_slices

DIGEST = 4
SKETCH = 128
WINDOW = 8
_LANES = np.array([pow(0xD1342543DE82EF95, lane + 1, 2**64) for lane in range(DIGEST)], np.uint64)


def fingerprints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Digest lanes (uint64) and sketch lanes (uint32) of each UTF-8 text."""
    digests = np.zeros((len(texts), DIGEST), np.uint64)
    sketches = np.zeros((len(texts), SKETCH), np.uint32)
    joined = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])
    for low, high, data, offsets in text_slices(joined, bounds):
        starts, ends, rows = line_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        first = np.searchsorted(rows, np.arange(high - low))
        for lane, key in enumerate(_LANES):
            digests[low:high, lane] = np.add.reduceat(mix(hashes * key + key), first)
        whole = np.maximum(ends - starts - WINDOW + 1, 0)
        long = whole > 0
        # Window starts of the long paragraphs, counted up from each paragraph's first byte.
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, starts[long], 1)
        np.add.at(edge, starts[long] + whole[long], -1)
        at = np.flatnonzero(np.cumsum(edge[:-1]))
        owner = np.searchsorted(offsets, at, "right") - 1
        windows = byte_windows(data)[at] * np.uint64(0x9E3779B97F4A7C15)
        short = ~long & (ends > starts)
        windows = np.concatenate([windows ^ (windows >> np.uint64(29)), hashes[short]]) * _LANES[0]
        owner = np.concatenate([owner, rows[short]])
        lanes = owner * SKETCH + (windows >> np.uint64(57)).astype(np.int64)
        signs = 1.0 - 2.0 * ((windows >> np.uint64(56)) & np.uint64(1)).astype(np.float64)
        sums = np.bincount(lanes, signs, minlength=(high - low) * SKETCH)
        sketches[low:high] = sums.astype(np.int64).astype(np.uint32).reshape(-1, SKETCH)
    return digests, sketches


def encode(digest: np.ndarray, sketch: np.ndarray) -> str:
    return base64.b64encode(digest.astype("<u8").tobytes() + sketch.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[: DIGEST * 8], "<u8"), np.frombuffer(raw[DIGEST * 8 :], "<u4")


def combine(fingerprint: str, other: str, sign: int = 1) -> str:
    """The fingerprint with the paragraphs of ``other`` inserted (sign 1) or deleted (sign -1)."""
    (digest, sketch), (more, counts) = decode(fingerprint), decode(other)
    return encode(digest + more, sketch + counts) if sign > 0 else encode(digest - more, sketch - counts)


def likeness(digests: np.ndarray, sketches: np.ndarray, others: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Row by row how much text two fingerprints share: 1 for equal ones, about 0 for unrelated ones."""
    a, b = sketches.view(np.int32).astype(np.float64), counts.view(np.int32).astype(np.float64)
    norm = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.divide((a * b).sum(axis=1), norm, out=np.zeros(len(a)), where=norm > 0)
    return np.where((digests == others).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0))


def in_order_with_next(documents: DataFrame) -> DataFrame:
    """(part, ahead, doc_id, text): documents in ranges of ascending doc_id, one range per partition.

    Each partition is sorted and ends with a copy, marked ``ahead``, of the document that follows
    its last one; the last range is followed by the first document of all.  Only that one document
    per range is moved besides the shuffle itself.  Null ids come first, equal ids by text.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    bounds = documents.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = np.unique(np.array(bounds, dtype=np.float64))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(cuts, ids.astype("float64"), "right")
        return pd.Series(np.where(ids.isna(), 0, found).astype("int32"))

    rows = documents.select(part_of("doc_id").alias("part"), F.lit(False).alias("ahead"), "doc_id", "text")
    first = F.when(F.max(F.col("doc_id").isNull()), None).otherwise(F.min("doc_id"))
    heads = {row["part"]: row["first"] for row in rows.groupBy("part").agg(first.alias("first")).collect()}
    used = sorted(heads)
    links = [(part, heads[after]) for part, after in zip(used, used[1:] + used[:1], strict=True)]
    following = spark.createDataFrame(links, "part int, doc_id bigint")
    copies = (
        documents.select("doc_id", "text")
        .join(F.broadcast(following.withColumnRenamed("doc_id", "next_id")), F.col("doc_id").eqNullSafe(F.col("next_id")))
        .groupBy("part", "doc_id")
        .agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
        .select("part", F.lit(True).alias("ahead"), "doc_id", "text")
    )
    return (
        rows.unionByName(copies)
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", "ahead", "doc_id", F.coalesce("text", F.lit("")))
    )


def _edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many leading characters of the next document."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids: list[int | None] = []
    texts: list[str] = []
    size = 0

    def flush() -> pa.RecordBatch:
        """Rows for all held documents but the last, which waits for the one after it."""
        nonlocal size
        edited = [_edited(text, following).encode() for text, following in zip(texts, texts[1:], strict=False)]
        digests, sketches = fingerprints([text.encode() for text in texts])
        changed, counts = fingerprints(edited)
        rows = len(edited)
        out = pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array(ids[:rows], pa.int64()),
                "n_chars": pa.array([len(text) for text in texts[:rows]], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
                "fingerprint": pa.array(map(encode, digests[:rows], sketches[:rows]), pa.string()),
                "edited_fingerprint": pa.array(map(encode, changed, counts), pa.string()),
                "near_edited": likeness(digests[:rows], sketches[:rows], changed, counts),
                "near_next": likeness(digests[:rows], sketches[:rows], digests[1:], sketches[1:]),
            }
        )
        del ids[:rows], texts[:rows]
        size = 0
        return out

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > SLICE_BYTES and len(texts) > 1:
                yield flush()
    if len(texts) > 1:
        yield flush()


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and, to show what an edit changes, its edited text.

    The edited text swaps the last quarter of the characters for the beginning of the next document
    (ascending doc_id, the first after the last).  Returns one row per input row: doc_id, n_chars,
    edited_sha256, both fingerprints, and the likeness of the document to its edited text and to the
    next document.  A null text is empty, and an empty table gives an empty result; a lone document
    is its own next one.  Other input columns are ignored.
    """
    return (
        in_order_with_next(documents.select("doc_id", "text"))
        .select("doc_id", "text")
        .mapInArrow(
            _compare,
            "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double",
        )
    )
