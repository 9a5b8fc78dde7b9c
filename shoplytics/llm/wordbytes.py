"""Words of many texts at once, read from the bytes of an Arrow string column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so words are
found and hashed with array operations, without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes (one text at least).
SLICE_BYTES = 1 << 21

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


class Words(NamedTuple):
    """Words in text order: byte spans, text numbers, 64-bit hashes; data holds the bytes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    per_text: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits of 64-bit integers spread evenly (a one-to-one mapping)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * _U(_STEP))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 to n."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_STEP, _STEP_INVERSE)):
            table = np.full(max(n + 1, SLICE_BYTES), base, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


def span_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hash` takes the hash of any byte span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_tables(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes have equal hashes wherever they stand."""
    inverse = _power_tables(len(sums))[1]
    return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its texts; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts; lower: A to Z count as a to z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(start, offsets)
    per_text = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), per_text)
    return Words(data, start, end, text, span_hash(span_sums(data), start, end), per_text)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of one slice hold about SLICE_BYTES, in most_rows rows at most.

    The column may also hold lists of 32-bit numbers.
    """
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            sizes = 4 * pc.fill_null(pc.list_value_length(values), 0).to_numpy().astype(np.int64)
        else:
            sizes = np.diff(text_bytes(values)[1])
        at = 0
        ends = np.cumsum(sizes)
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, min(at + most_rows, int(np.searchsorted(ends, done + SLICE_BYTES, side="right"))))
            yield batch.slice(at, stop - at)
            at = stop
