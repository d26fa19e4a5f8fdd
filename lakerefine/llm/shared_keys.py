"""Which hashed features (shingles, anchors, windows) occur more than once?

Every document brings many 64-bit keys, most of them unique in the corpus.
Sending each as a row of its own would cost several times the size of the
text, so keys travel in packed blocks: a task sorts the keys of some
megabytes of text and sends each bucket of the key space one block of 32-bit
remainders with small document references.  A bucket's task sorts its keys,
keeps those that occur at least twice and sends them back, packed again, to
the task that puts each document together.  Both shuffles spread by hash, a
key costs six to ten bytes however common it is, and no list is ever broadcast.

The number of buckets follows `spark.sql.shuffle.partitions`, so more
partitions mean smaller buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakerefine.llm.text_arrays import chunks, mix
from lakerefine.tasks import ship_package

PACKED = "bucket int, source int, base long, width int, refs binary, keys binary, ranks binary"
_PACKED = pa.schema(
    [
        ("bucket", pa.int32()),
        ("source", pa.int32()),
        ("base", pa.int64()),
        ("width", pa.int32()),
        ("refs", pa.binary()),
        ("keys", pa.binary()),
        ("ranks", pa.binary()),
    ]
)
SIZES, KNOWN = -1, -2
LATER = np.uint64(1)


def _pack_ids(ids: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Ids as differences to the smallest, in the fewest bytes that hold them."""
    base = int(ids.min())
    gaps = (ids - base).astype(np.uint64)
    top = int(gaps.max())
    width = next(w for w in (1, 2, 4, 8) if top < 1 << (8 * w))
    return base, width, gaps.astype(f"<u{width}")


def _unpack_ids(base: int, width: int, refs: bytes) -> np.ndarray:
    return np.frombuffer(refs, f"<u{width}").astype(np.int64) + base


def _blocks(group: np.ndarray, n: int) -> Iterator[tuple[int, int, int]]:
    """(value, start, end) of the runs in a sorted array of small integers."""
    edges = np.searchsorted(group, np.arange(n + 1))
    for g in np.flatnonzero(np.diff(edges)):
        yield int(g), int(edges[g]), int(edges[g + 1])


def _occurrences(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of keys sorted with their ids: which are the first of their kind, the
    places of those that occur at least twice, and the keys marked `LATER`
    where the id is not the smallest."""
    first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    start = np.flatnonzero(first)
    counts = np.diff(np.r_[start, len(keys)])
    later = ids != np.repeat(ids[start], counts)
    return first, np.flatnonzero(np.repeat(counts, counts) > 1), (keys | later.astype(np.uint64)).astype("<u8")


def _parts(ids: np.ndarray, n: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(n)).astype(np.int64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PACKED.types, strict=True)], schema=_PACKED
    )


def shared_keys(
    docs: DataFrame,
    keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    finish: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    once_per_document: bool,
    exact: bool = False,
) -> DataFrame:
    """Per document, the keys that occur elsewhere too.

    `docs` has the columns id (long, not null), text and any that `keys_of` reads.  `keys_of` gives the
    row index and the 64-bit key of every feature of a batch.  With
    `once_per_document` a key counts once per document; else a repeat inside
    one document makes it shared as well.

    `finish(ids, sizes, owners, keys)` turns one part of the documents into
    rows of `schema`: ids and their number of features, then the shared keys
    with the ids they belong to, sorted by owner and key.  Keys are numbers
    whose order is by the number of occurrences, rarest first, the same in
    every document.

    With `exact` the keys come back as `keys_of` gave them, in place of that
    order, but for their last bit: it is 1 where a document with a smaller id
    holds the key too.  A key found more than once in a task's own text is
    then settled there and travels once, so a passage that a large part of
    the corpus holds costs one entry per task and some megabytes of text.
    """
    ship_package()
    session = docs.sparkSession
    partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, max(6, (partitions - 1).bit_length()))
    n_buckets = 1 << bits
    kind = "<u8" if exact else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole, "text"):
                ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
                row, key = keys_of(batch)
                sizes = np.bincount(row, minlength=len(ids))
                base, width, refs = _pack_ids(ids)
                rows = []
                if exact:
                    key = key & ~LATER
                    order = np.lexsort((ids[row], key))
                    row, key = row[order], key[order]
                    if once_per_document:
                        new = np.r_[True, (key[1:] != key[:-1]) | (ids[row[1:]] != ids[row[:-1]])][: len(key)]
                        row, key = row[new], key[new]
                    first, again, back = _occurrences(key, ids[row])
                    part = _parts(ids[row[again]], partitions)
                    order = np.argsort(part, kind="stable")
                    for p, a, b in _blocks(part[order], partitions):
                        at = again[order[a:b]]
                        rows.append((-1 - p, KNOWN, base, width, refs[row[at]].tobytes(), back[at].tobytes(), None))
                    row, key = row[first], key[first]
                    bucket, sent = (key >> np.uint64(64 - bits)).astype(np.int64), key.astype("<u8")
                else:
                    packed = (key & ~np.uint64(0xFFFF)) | row.astype(np.uint64)
                    packed = np.unique(packed) if once_per_document else np.sort(packed)
                    row = (packed & np.uint64(0xFFFF)).astype(np.int64)
                    sizes = np.bincount(row, minlength=len(ids))
                    bucket = (packed >> np.uint64(64 - bits)).astype(np.int64)
                    sent = ((packed >> np.uint64(32 - bits)) & np.uint64(0xFFFFFFFF)).astype("<u4")
                rows += [
                    (g, 0, base, width, refs[row[a:b]].tobytes(), sent[a:b].tobytes(), None)
                    for g, a, b in _blocks(bucket, n_buckets)
                ]
                part = _parts(ids, partitions)
                order = np.argsort(part, kind="stable")
                for p, a, b in _blocks(part[order], partitions):
                    at = order[a:b]
                    rows.append((-1 - p, SIZES, base, width, refs[at].tobytes(), sizes[at].astype("<u4").tobytes(), None))
                yield _batch(rows)

    def occurring_twice(key: tuple, table: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        if bucket < 0:
            return table.set_column(0, "bucket", pa.array([-1 - bucket] * table.num_rows, pa.int32()))
        blocks = table.to_pydict()
        ids = np.concatenate([_unpack_ids(*x) for x in zip(blocks["base"], blocks["width"], blocks["refs"], strict=True)])
        keys = np.concatenate([np.frombuffer(k, kind) for k in blocks["keys"]])
        order = np.lexsort((ids, keys)) if exact else np.argsort(keys, kind="stable")
        ids, keys = ids[order], keys[order]
        if exact:
            _, use, back = _occurrences(keys, ids)
            ids, keys, ranks = ids[use], back[use], np.zeros(len(use), np.uint8)
        else:
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            counts = np.diff(np.r_[first, len(keys)])
            every = np.repeat(counts, counts)
            use = every > 1
            ids, keys = ids[use], keys[use]
            ranks = np.minimum(255, np.round(8 * np.log2(every[use]))).astype(np.uint8)
        if not len(ids):
            return _PACKED.empty_table()
        part = _parts(ids, partitions)
        order = np.argsort(part, kind="stable")
        rows = []
        for p, a, b in _blocks(part[order], partitions):
            at = order[a:b]
            base, width, refs = _pack_ids(ids[at])
            rows.append((p, bucket, base, width, refs.tobytes(), keys[at].tobytes(), ranks[at].tobytes()))
        return pa.Table.from_batches([_batch(rows)])

    def per_document(table: pa.Table) -> pa.Table:
        ids, sizes, owners, keys = [], [], [], []
        for r in table.to_pylist():
            of = _unpack_ids(r["base"], r["width"], r["refs"])
            if r["source"] == SIZES:
                ids.append(of)
                sizes.append(np.frombuffer(r["keys"], "<u4").astype(np.int64))
                continue
            value = np.frombuffer(r["keys"], kind).astype(np.uint64)
            if exact:
                owners.append(of)
                keys.append(value)
            else:
                rank = np.frombuffer(r["ranks"], np.uint8).astype(np.uint64)
                owners.append(of)
                keys.append((rank << np.uint64(32 + bits)) | (np.uint64(r["source"]) << np.uint64(32)) | value)
        none = np.zeros(0, np.int64)
        owner, key = np.concatenate([none, *owners]), np.concatenate([none.astype(np.uint64), *keys])
        order = np.lexsort((key, owner))
        return pa.Table.from_batches(
            [finish(np.concatenate([none, *ids]), np.concatenate([none, *sizes]), owner[order], key[order])]
        )

    packed = docs.mapInArrow(pack, PACKED)
    shared = packed.groupBy("bucket").applyInArrow(occurring_twice, PACKED)
    return shared.groupBy("bucket").applyInArrow(per_document, schema)


def keys_by_document(ids: np.ndarray, sizes: np.ndarray, owners: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """A `finish` for exact keys: (id, keys) of the documents that have any,
    the distinct keys as little-endian 64-bit numbers in ascending order."""
    new = np.r_[True, (owners[1:] != owners[:-1]) | (keys[1:] != keys[:-1])][: len(keys)]
    owners, keys = owners[new], keys[new]
    first = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]][: len(owners)])
    found = [k.astype("<u8").tobytes() for k in np.split(keys, first[1:])] if len(first) else []
    return pa.RecordBatch.from_arrays([pa.array(owners[first]), pa.array(found, pa.binary())], names=["id", "keys"])
