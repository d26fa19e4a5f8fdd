"""Exact removal of long repeated byte strings with suffix arrays.

Every byte covered by a string of `length` bytes that also starts anywhere
else in the corpus is removed.  Sorting all suffixes of a large corpus would
move many times its size, so three steps narrow the work:

1.  Anchors.  From every string of `length` bytes one shorter gram is picked
    by its hash (the smallest in the window), so equal strings pick the same
    gram.  Documents sharing no anchor repeat nothing.  Where a longer string
    at an anchor repeats, everything inside it is settled too.
2.  Suffix arrays.  Each shard of the remaining texts is sorted by repeated
    doubling, after Larsson and Sadakane: only groups of suffixes that are still
    equal are refined.  Neighbours with a common prefix of `length` bytes
    are repeats within the shard.
3.  Merging.  Of the strings still open, one of each kind per shard is
    compared with the sorted strings of the other shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.sentence_spans import kept_bytes
from lakerefine.llm.shared_keys import LATER, keys_by_document, shared_keys
from lakerefine.llm.staging import staged
from lakerefine.llm.text_arrays import chunks, flat_bytes, mix, prefix_sums, span_hashes

_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) over every window of `size` values."""
    done = 1
    while 2 * done <= size:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (size - done)], values[size - done :])


class Anchors:
    """The picked gram of every string of `length` bytes in some texts."""

    def __init__(self, column: pa.Array, length: int):
        self.data, self.offsets = flat_bytes(column)
        self.length, self.gram = length, length // 2
        self.sums = prefix_sums(self.data)
        n, gram = len(self.data), self.gram
        self.doc = np.repeat(np.arange(len(column)), np.diff(self.offsets))
        self.end = self.offsets[1:][self.doc] if n else np.zeros(0, np.int64)
        at = np.arange(n)
        self.fits = at + length <= self.end
        if n < length:
            self.smallest, self.picked = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            self.gram_hashes = np.zeros(0, np.uint64)
            return
        at = at[: n - gram + 1]
        hashes = span_hashes(self.sums, at, at + gram)
        hashes[at + gram > self.end[: len(at)]] = _NEVER
        window = length - gram + 1
        self.smallest = sliding(hashes, window, np.minimum)
        padded = np.r_[np.zeros(window - 1, np.uint64), np.where(self.fits[: len(self.smallest)], self.smallest, 0), np.zeros(window - 1, np.uint64)]
        self.picked = np.flatnonzero((hashes == sliding(padded, window, np.maximum)) & (hashes != _NEVER))
        self.gram_hashes = hashes

    def long_strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Anchors followed by enough text for a long string, and its hash."""
        size = self.length + self.gram
        at = self.picked[self.picked + size <= self.end[self.picked]] if len(self.picked) else self.picked
        return at, span_hashes(self.sums, at, at + size)

    def starts_inside(self, at: np.ndarray) -> np.ndarray:
        """Marks where strings start that lie inside the long strings at `at`."""
        n = len(self.data) + 1
        change = np.bincount(at, minlength=n) - np.bincount(at + self.gram + 1, minlength=n)
        return np.cumsum(change[:-1]) > 0


def suffix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """For every suffix of `data` the rank of its first `length` bytes; equal
    ranks mean a common prefix of at least that many bytes."""
    n = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    head = np.zeros(n, np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | padded[k : k + n]
    order = np.argsort(head)
    head = head[order]
    new = np.r_[True, head[1:] != head[:-1]]
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank[n] = -1
    open_ones = order[~new | ~np.r_[new[1:], True]]
    depth = 8
    while depth < length and len(open_ones):
        step = min(depth, length - depth)
        pair = rank[open_ones] * (n + 2) + rank[np.minimum(open_ones + step, n)] + 1
        at = np.argsort(pair)
        pair, open_ones = pair[at], open_ones[at]
        new = np.r_[True, pair[1:] != pair[:-1]]
        group = pair // (n + 2)
        group_start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        inside = np.flatnonzero(new)[np.cumsum(new) - 1] - group_start[np.searchsorted(group_start, np.arange(len(pair)), side="right") - 1]
        rank[open_ones] = group + inside
        open_ones = open_ones[~new | ~np.r_[new[1:], True]]
        depth += step
    return rank[:n]


def _pack_runs(flags: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """For every text the marked places as (first, end) pairs of 32-bit numbers."""
    out = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        edges = np.flatnonzero(np.diff(np.r_[False, flags[a:b], False].astype(np.int8)))
        out.append(edges.astype("<u4").tobytes())
    return out


def _unpack_runs(runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
    change = np.zeros(offsets[-1] + 1, np.int64)
    for value, start in zip(runs.to_pylist(), offsets[:-1], strict=True):
        if value:
            edges = np.frombuffer(value, "<u4").astype(np.int64) + start
            np.add.at(change, edges[0::2], 1)
            np.add.at(change, edges[1::2], -1)
    return np.cumsum(change[:-1]) > 0


def _known(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys given with each text, and the texts they belong to."""
    parts = [np.frombuffer(k or b"", "<u8") for k in keys.to_pylist()]
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(k) for k in parts])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Binary search of `values` in the sorted array `known`."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document.

    `kept` holds the bytes that no repeated string of `length` bytes covers;
    n_spans is the number of separate removed runs.  Strings never cross
    documents and are judged on the input.  Null texts count as empty.  Rows
    with a null id are left out; rows repeating an id are separate texts,
    and a string they share is repeated.
    """
    given = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")

    def anchor_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = Anchors(batch.column("text"), length)
        at, long_hashes = found.long_strings()
        both = np.r_[found.picked, at]
        return found.doc[both], np.r_[found.gram_hashes[found.picked], long_hashes]

    anchors = shared_keys(given, anchor_keys, keys_by_document, "id long, keys binary", False, exact=True)

    def in_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole, "text", 2 << 20):
                settled, unsettled = shard_repeats(batch.column("text"), batch.column("keys"), length)
                yield batch.drop_columns(["keys"]).append_column("repeated", settled).append_column("open", unsettled)

    suspects = staged(
        given.join(anchors, "id", "left").mapInArrow(in_shard, "id long, text string, repeated binary, open binary"), "suffix-shards"
    )

    def open_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(batch.column("text"))
        at = np.flatnonzero(_unpack_runs(batch.column("open"), offsets))
        return np.searchsorted(offsets, at, side="right") - 1, span_hashes(prefix_sums(data), at, at + length)

    some = suspects.where("length(open) > 0").select("id", "text", "open")
    merged = shared_keys(some, open_keys, keys_by_document, "id long, keys binary", False, exact=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole, "text"):
                column = batch.column("text")
                data, offsets = flat_bytes(column)
                starts = _unpack_runs(batch.column("repeated"), offsets)
                at = np.flatnonzero(_unpack_runs(batch.column("open"), offsets))
                if len(at):
                    starts[at[_among(span_hashes(prefix_sums(data), at, at + length) & ~LATER, np.unique(_known(batch.column("keys"))[0] & ~LATER))]] = True
                reach = np.r_[0, np.cumsum(starts)]
                here = np.arange(len(data))
                begin = np.repeat(offsets[:-1], np.diff(offsets))
                gone = reach[here + 1] > reach[np.maximum(here + 1 - length, begin)]
                doc = np.repeat(np.arange(len(column)), np.diff(offsets))
                opens = gone & ~np.r_[False, gone[:-1] & (doc[1:] == doc[:-1])][: len(data)]
                kept = kept_bytes(column.fill_null(""), data, offsets, ~gone, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(np.diff(offsets)),
                        pa.array(np.bincount(doc[gone], minlength=len(column))),
                        pa.array(np.bincount(doc[opens], minlength=len(column))),
                        kept,
                    ],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    settled = suspects.where("length(open) = 0").withColumn("keys", F.lit(None).cast("binary"))
    joined = suspects.where("length(open) > 0").join(merged, "id", "left").unionByName(settled)
    return joined.mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)


def shard_repeats(column: pa.Array, keys: pa.Array, length: int) -> tuple[pa.Array, pa.Array]:
    """Where strings start that are known to repeat, and where strings start
    that other shards may hold, one of each kind."""
    touched = keys.is_valid().to_numpy(zero_copy_only=False)
    nothing = pa.array([b""] * len(column), pa.binary())
    if not touched.any():
        return nothing, nothing
    rows = np.flatnonzero(touched)
    found = Anchors(column.take(pa.array(rows)), length)
    known, owner = _known(keys.take(pa.array(rows)))
    later = (known & LATER) > 0
    at, long_hashes = found.long_strings()
    doc = mix(found.doc[at].astype(np.uint64))
    own = np.unique((known & ~LATER) ^ mix(owner.astype(np.uint64)))
    elsewhere = np.unique((known & ~LATER)[later] ^ mix(owner[later].astype(np.uint64)))
    repeated = found.starts_inside(at[_among((long_hashes & ~LATER) ^ doc, own)])
    told = found.starts_inside(at[_among((long_hashes & ~LATER) ^ doc, elsewhere)])
    # A string inside a longer repeated one is announced by the first document holding that one.
    possible = np.zeros(len(found.data), bool)
    possible[: len(found.smallest)] = _among(found.smallest & ~LATER, np.unique(known & ~LATER))
    possible &= found.fits & ~told
    if possible.any():
        rank = suffix_classes(found.data, length)
        starts = np.flatnonzero(found.fits)
        order = np.lexsort((~possible[starts], rank[starts]))
        starts = starts[order]
        same = rank[starts[1:]] == rank[starts[:-1]]
        repeated[starts[np.r_[same, False] | np.r_[False, same]]] = True
        possible[starts[np.r_[False, same]]] = False
    runs = [_pack_runs(x, found.offsets) for x in (repeated, possible)]
    out = []
    for own in runs:
        values = np.full(len(column), b"", object)
        values[rows] = own
        out.append(pa.array(values.tolist(), pa.binary()))
    return out[0], out[1]
