"""Arrow text columns as flat byte arrays, with vectorised word hashing.

The operators that compare passages across documents work on whole batches of
text at once: one array of bytes, the offsets of its documents, and hashes
computed with cumulative sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once in a task; a longer document is handled alone.
CHUNK_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def chunks(batch: pa.RecordBatch, text: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of `batch` holding at most `max_bytes` of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        stop = min(stop, start + 60_000)
        yield batch.slice(start, stop - start)
        start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets of each text; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_PLACES = mix(np.arange(1001, 1065, dtype=np.uint64) * _BASE)
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base ** (0 .. n-1) modulo 2 ** 64."""
    table = _powers.get(name)
    if table is None or len(table) < n:
        steps = np.full(max(n, CHUNK_BYTES + (1 << 16)), base, np.uint64)
        steps[0] = 1
        table = _powers[name] = np.multiply.accumulate(steps)
    return table[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` reads the hash of any span of `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table("up", _BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal bytes give equal hashes wherever they stand."""
    down = _power_table("down", _BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run without white space, within one document."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document index, hash) of every run of `size` words, A-Z lower-cased.

    A document with fewer words gives its whole sequence once; one without
    words gives nothing.
    """
    data, offsets = flat_bytes(column)
    starts, ends = words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = span_hashes(prefix_sums(_LOWER[data]), starts, ends)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    counts = np.diff(np.r_[first, len(doc)])
    begin = np.repeat(first, counts)
    left = begin + np.repeat(counts, counts) - np.arange(len(doc))
    use = np.flatnonzero((left >= size) | ((np.arange(len(doc)) == begin) & (left < size)))
    total = np.zeros(len(use), np.uint64)
    for k in range(size):
        there = left[use] > k
        at = np.minimum(use + k, len(doc) - 1)
        total += np.where(there, mix(hashes[at] + _PLACES[k % len(_PLACES)]), np.uint64(0))
    return doc[use], mix(total)


def symbol_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of a sequence of 64-bit symbols, such as word hashes."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _power_table("up", _BASE, len(symbols)), out=sums[1:])
    return span_hashes(sums, starts, ends)
