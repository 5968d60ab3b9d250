"""Whole columns of text as byte arrays, so word work inside a task is numpy work.

Words are maximal runs of bytes other than space and the controls tab to carriage return; they
never cross from one text into the next. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a single longer text is handled alone.
PIECE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def pieces(batch: pa.RecordBatch, column: str = "text", max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``max_bytes`` (one row at least)."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 positions between them."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the text that holds it."""
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, none
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return begin, end, np.searchsorted(offsets, begin, side="right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_series(base: int, length: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < length:
        series = np.full(max(length, PIECE_BYTES // 2), base, dtype=np.uint64)
        series[0] = 1
        known = np.multiply.accumulate(series)
        if length <= PIECE_BYTES:
            _powers[base] = known
    return known[:length]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span (spans in order of their start)."""
    out = np.empty(len(begin), dtype=np.uint64)
    at = 0
    while at < len(begin):
        low = begin[at]
        stop = max(int(np.searchsorted(end, low + PIECE_BYTES // 2, side="right")), at + 1)
        high = end[stop - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[low:high]] * _power_series(_BASE, high - low), out=sums[1:])
        b, e = begin[at:stop] - low, end[at:stop] - low
        out[at:stop] = (sums[e] - sums[b]) * _power_series(_BASE_INVERSE, high - low)[b]
        at = stop
    return mix(out ^ (end - begin).astype(np.uint64))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the index of its text."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    begin, end, owner = word_spans(data, offsets)
    return span_hashes(data, begin, end), owner


def shingle_hashes(words: np.ndarray, owner: np.ndarray, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text as sorted hashes, and the index of their text.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    counts = np.bincount(owner, minlength=n_texts)
    factor = np.uint64(0xD6E8FEB86659FD93)
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = np.concatenate(([0], np.cumsum(counts)))
    found, owners = [], []
    if len(words) >= size:
        rolling = words[: len(words) - size + 1].copy()
        for k in range(1, size):
            rolling = rolling * factor + words[k : len(words) - size + 1 + k]
        whole = owner[: len(rolling)] == owner[size - 1 :]
        found.append(mix(rolling[whole]))
        owners.append(owner[: len(rolling)][whole])
    if len(short):
        values = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            values[has] = values[has] * factor + words[first[short[has]] + k]
        found.append(mix(values ^ counts[short].astype(np.uint64)))
        owners.append(short)
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[keep], owners[keep]
