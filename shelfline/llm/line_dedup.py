"""Remove repeated and nearly repeated lines, keeping one line of each group of alike ones.

Equal lines are found by a hash of the whole line, however short.  A line's character windows are hashed
once; the smallest hash in each of BINS ranges makes its MinHash signature, and lines that agree in one
band of it are compared by their whole sets of windows.  Alike lines are joined to groups by union over the whole corpus, and the first line of a group, by doc_id
and place, stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.groups import in_tasks, jaccard_links, linked_items, shared_signatures
from shelfline.llm.tables import keyed, staged
from shelfline.llm.text_arrays import byte_windows, is_space, line_spans, lower_ascii, mix, span_hashes, text_slices, utf8_column
from shelfline.operators.joins import broadcast_if_small

PERCENT = 80
# Lines with fewer bytes than a window can only be equal, not alike.
WINDOW = 8
# Eight bands of four: lines with a similarity of 0.8 share one in 98.5 of 100 cases, with 0.9 in all but a few of 10,000.
BANDS, IN_BAND = 8, 4
BINS = BANDS * IN_BAND
KEYS_MOST = 1_000_000
_NONE = np.uint64(2**64 - 1)


def trimmed_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that aren't blank, without outer white space: (start, end, row, line number in the row)."""
    starts, ends, rows = line_spans(data, offsets)
    numbers = np.arange(len(rows)) - np.searchsorted(rows, rows)
    solid = np.flatnonzero(~is_space(data))
    if not len(solid):
        return (np.zeros(0, np.int64),) * 4
    first = np.searchsorted(solid, starts)
    last = np.searchsorted(solid, ends) - 1
    full = last >= first
    begin, end = solid[np.minimum(first, len(solid) - 1)], solid[np.maximum(last, 0)] + 1
    return begin[full], end[full], rows[full], numbers[full]


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of all lines, none shorter than a window, and the line of each."""
    counts = ends - starts - WINDOW + 1
    owner = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)
    hashes = byte_windows(data)[at] * np.uint64(0x9E3779B97F4A7C15)
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9), owner


def band_signatures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of BANDS hashes per line, from the smallest window hash in each bin."""
    hashes, owner = _windows(data, starts, ends)
    least = np.full(len(starts) * BINS, _NONE)
    np.minimum.at(least, owner * BINS + (hashes >> np.uint64(59)).astype(np.int64), hashes)
    least = least.reshape(-1, BINS)
    while (empty := least == _NONE).any():  # an empty bin takes the value of the next filled one
        least = np.where(empty, np.roll(least, -1, axis=1), least)
    keys = np.array([pow(0x9FB21C651E98DF25, k + 1, 2**64) for k in range(IN_BAND)], np.uint64)
    banded = (least.reshape(-1, BANDS, IN_BAND) * keys).sum(axis=2, dtype=np.uint64)
    return mix(banded + np.arange(BANDS, dtype=np.uint64))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, docs = batch.column("key").to_numpy(), batch.column("doc_id")
        for low, _, data, offsets in text_slices(*utf8_column(batch.column("text"))):
            data = lower_ascii(data)
            starts, ends, rows, numbers = trimmed_lines(data, offsets)
            if not len(starts):
                continue
            wide = ends - starts >= WINDOW
            bands = band_signatures(data, starts[wide], ends[wide]).view(np.int64)
            cuts = np.concatenate([[0], np.cumsum(wide * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[low + rows]),
                    docs.take(pa.array(low + rows)),
                    pa.array(numbers.astype(np.int32)),
                    pa.array(span_hashes(data, starts, ends).view(np.int64)),
                    pa.ListArray.from_arrays(cuts, bands.reshape(-1)),
                ],
                ["key", "doc_id", "line", "id", "signatures"],
            )


def _chosen_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the lines in ``wanted``, as they are compared."""
    for batch in batches:
        wanted = batch.column("wanted").to_pylist()
        for low, high, data, offsets in text_slices(*utf8_column(batch.column("text"))):
            data = lower_ascii(data)
            starts, ends, rows, numbers = trimmed_lines(data, offsets)
            own = [set(wanted[row]) for row in range(low, high)]
            picked = np.array([number in own[row] for row, number in zip(rows.tolist(), numbers.tolist(), strict=True)], bool)
            starts, ends = starts[picked], ends[picked]
            lines = [data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(data, starts, ends).view(np.int64)), pa.array(ends - starts), pa.array(lines, pa.binary())],
                ["id", "weight", "line"],
            )


def _line_links(group: pa.Table, percent: int) -> np.ndarray:
    lines = group.column("line").to_pylist()
    ends = np.cumsum([len(line) for line in lines])
    hashes, owner = _windows(np.frombuffer(b"".join(lines), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    cuts = np.searchsorted(owner, np.arange(len(lines) + 1))
    sets = [np.unique(hashes[low:high]) for low, high in zip(cuts, cuts[1:], strict=False)]
    return jaccard_links(np.concatenate(sets), np.array([len(own) for own in sets]), percent)


def repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(key, dropped): for each document of ``documents`` (doc_id, text) the numbers of its lines to drop."""
    rows = keyed(documents.select(F.col("doc_id").cast("bigint"), "text")).select("key", "row.*")
    lines = staged(rows.mapInArrow(_lines, "key bigint, doc_id bigint, line int, id bigint, signatures array<bigint>"), "lines")
    members = shared_signatures(lines.select("id", F.explode("signatures").alias("signature")))
    place = F.struct("doc_id", "key", "line")
    chosen = staged(
        lines.join(broadcast_if_small(members.select("id").distinct(), KEYS_MOST), "id")
        .groupBy("id").agg(F.min(F.struct("key", "line")).alias("place"))
        .groupBy("place.key").agg(F.collect_list("place.line").alias("wanted")),
        "lines-chosen",
    )
    compared = staged(
        rows.join(broadcast_if_small(chosen, KEYS_MOST), "key").select("key", "text", "wanted").dropDuplicates(["key"])
        .mapInArrow(_chosen_lines, "id bigint, weight bigint, line binary"),
        "lines-chosen-texts",
    )
    dealt = in_tasks(members.join(compared.select("id", "weight"), "id")).join(compared, "id")
    links = linked_items(dealt, lambda group: _line_links(group, percent))
    roots = connected_components(links.select(F.col("id").alias("node"), "near"))
    places = lines.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    alike = places.join(roots, F.col("id") == F.col("node"), "left").where("n > 1 OR root IS NOT NULL").select(
        "id", "first", F.coalesce("root", "id").alias("root")
    )
    alike = staged(alike, "lines-alike")
    # Written before the join, so that Spark can split the lines of a large group.
    kept = staged(alike.groupBy("root").agg(F.min("first").alias("kept")), "lines-kept")
    return (
        lines.join(alike.join(kept, "root").select("id", "kept"), "id")
        .where(~place.eqNullSafe(F.col("kept")))
        .groupBy("key").agg(F.collect_set("line").alias("dropped"))
    )


def deduplicate_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` (doc_id, text and any other columns) without their repeated lines.

    A line goes if a line before it, by doc_id and place, is equal or alike: at least ``percent`` of
    all their windows of eight bytes are common to both, letters in lower case, or a chain of such
    lines leads there.  Lines under eight bytes go only if they are equal.  Adds lines_dropped; every row
    stays, even with all of its lines gone.  Blank lines always stay, as does a null text.  Repeated
    rows (doc_id and text) are treated as one and keep the same lines.
    """
    added = keyed(documents).join(repeated_lines(documents, percent), "key", "left")
    lines = F.filter(F.split("row.text", "\n"), lambda line, number: ~F.array_contains("dropped", number))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    return added.select(
        *(text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns if name != "lines_dropped"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("lines_dropped"),
    )
