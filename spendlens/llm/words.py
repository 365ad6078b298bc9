"""Words and word sequences of whole Arrow text columns, without a Python loop per word.

A word is a run of bytes other than ASCII white space.  Hashes are 64-bit
polynomials over the bytes (or over word hashes), so any span costs two lookups
in a running sum.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_powers: dict[int, np.ndarray] = {}
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)  # glibc only


class Words(NamedTuple):
    """Words of a column; those of text ``i`` are numbered ``first[i]`` to ``first[i + 1]``, its bytes ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows in order, in parts of about ``max_bytes`` of text; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to
    # Workers are kept between tasks; what they hoard adds up.
    pa.default_memory_pool().release_unused()
    _trim(0)


def fold_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z in lower case."""
    return _FOLD[data]


def split_words(column: pa.Array, fold: bool = False) -> Words:
    """Words of each text (null: none); ``fold`` lower-cases A to Z."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if fold:
        data = fold_case(data)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    edge = bounds[:-1][filled]
    starts[edge] = inside[edge]
    edge = bounds[1:][filled] - 1
    ends[edge] = inside[edge]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds), bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        table = np.full(max(n, 2 * _BLOCK), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; both bounds ascend."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = int(start[at])
        to = max(at + 1, int(np.searchsorted(start, low + _BLOCK)))
        high = int(end[to - 1])
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * _power(_BASE, high - low)[: high - low], out=total[1:])
        s = start[at:to] - low
        out[at:to] = (total[end[at:to] - low] - total[s]) * _power(pow(_BASE, -1, 1 << 64), high - low + 1)[s]
        at = to
    return mix(out)


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.start, words.end)


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's runs begin.

    A text of fewer words has one run, the whole text; one without words has none.
    """
    n = np.diff(words.first)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(n)), runs)
    start = np.arange(first[-1]) - first[text] + words.first[text]
    return span_hashes(hashes, start, np.minimum(start + size, words.first[text + 1])), first
