"""Whole columns of text as NumPy byte buffers: words, spans and 64-bit hashes without per-word Python."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in runs of about this many bytes, so memory does not depend on batch size.
SLICE_BYTES = 1 << 21

_RNG = np.random.default_rng(20240229)
BYTE_KEYS = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(
    data: np.ndarray, offsets: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut rows into runs of about ``limit`` bytes: (first row, end row, bytes, offsets)."""
    rows, low = len(offsets) - 1, 0
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        high = min(high, rows)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def lower_ascii(data: np.ndarray) -> np.ndarray:
    upper = (data >= 65) & (data <= 90)
    return data | (upper.view(np.uint8) << 5)


def is_space(data: np.ndarray) -> np.ndarray:
    """Blank, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that do not cross rows: (start, end, row)."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, none
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(inside)]
    before[heads] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[heads[heads > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every line of every row, empty ones too: (start, end, row); an empty row has one empty line."""
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, "right") - 1
    rows = np.arange(len(offsets) - 1)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    start_rows = np.concatenate([rows, owner])
    order = np.lexsort((starts, start_rows))
    end_order = np.lexsort((ends, np.concatenate([owner, rows])))
    return starts[order], ends[end_order], start_rows[order]


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        grown = np.full(max(size, SLICE_BYTES + 2), base, np.uint64)
        grown[0] = 1
        _powers[kind] = np.cumprod(grown, dtype=np.uint64)
    return _powers[kind]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one running polynomial sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_KEYS[data] * _power("base", _BASE, len(data) + 1)[: len(data)], out=sums[1:])
    value = (sums[ends] - sums[starts]) * _power("inverse", _INVERSE, len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def byte_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one integer; positions near the end see zeros."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray((len(data),), "<u8", padded, strides=(1,)).copy()
