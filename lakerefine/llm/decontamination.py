"""Finding passages of a benchmark in documents, verbatim or slightly edited.

An item that may have k edits is cut into k + 1 pieces, of which every match
holds at least one unchanged.  Where a document holds a piece, the text around
it is a candidate.  An edit changes few of the short grams of an item, so a
candidate with too few of them goes; the others are verified by their exact
edit distance.  No step loses a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.text_arrays import chunks, flat_bytes, prefix_sums, span_hashes
from lakerefine.tasks import ship_package

#: Bytes of the shortest item, of the longest piece and of a short gram.
LEAST, PIECE, GRAM = 12, 12, 5
#: Benchmark text sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 32
_FOLD[0x09:0x0E] = 0x20
MATCHES = "id long, item long, start long, stop long, edits long"


class Benchmark:
    """Items prepared for search: their pieces and their short grams."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.names = [i for i, _ in items]
        self.texts = [_FOLD[np.frombuffer(t.encode(), np.uint8)] for _, t in items]
        self.sizes = np.array([len(t) for t in self.texts])
        self.most = self.sizes * percent // 100
        data = np.concatenate(self.texts)
        sums, begin = prefix_sums(data), np.r_[0, np.cumsum(self.sizes)]
        step = np.maximum(self.sizes // (self.most + 1), 1)
        item = np.repeat(np.arange(len(items)), self.most + 1)
        offset = (np.arange(len(item)) - np.repeat(np.cumsum(self.most + 1) - self.most - 1, self.most + 1)) * step[item]
        length = np.minimum(step, PIECE)[item]
        self.pieces = {}
        for n in np.unique(length).tolist():
            use = np.flatnonzero(length == n)
            at = begin[item[use]] + offset[use]
            hashes = span_hashes(sums, at, at + n)
            order = np.argsort(hashes, kind="stable")
            self.pieces[n] = hashes[order], item[use][order], offset[use][order], _marks(hashes)
        at = np.arange(len(data) - GRAM + 1)
        item = np.searchsorted(begin, at, side="right") - 1
        self.grams = _marks(_of_item(span_hashes(sums, at, at + GRAM), item))

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(document, item, start, stop) of the places that can hold an item."""
        sums, found = prefix_sums(data), []
        for n, (hashes, items, places, marks) in self.pieces.items():
            at = np.arange(max(0, len(data) - n + 1))
            keys = span_hashes(sums, at, at + n)
            at = np.flatnonzero(_marked(marks, keys))
            low = np.searchsorted(hashes, keys[at])
            count = np.searchsorted(hashes, keys[at], side="right") - low
            hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at, item = np.repeat(at, count), items[hit]
            doc = np.searchsorted(offsets, at, side="right") - 1
            # Pieces of one match lie at most as far apart as it has edits.
            found.append(np.stack([doc, item, (at - places[hit]) // (self.most[item] + 1)]))
        doc, item, cell = np.unique(np.concatenate(found, axis=1), axis=1)
        most = self.most[item]
        start = np.maximum(cell * (most + 1) - most, offsets[doc])
        stop = np.minimum(cell * (most + 1) + self.sizes[item] + 2 * most, offsets[doc + 1])
        at = np.arange(max(0, len(data) - GRAM + 1))
        grams = span_hashes(sums, at, at + GRAM)
        for a in range(0, len(doc), 10_000):
            part = slice(a, a + 10_000)
            enough = self._enough_grams(grams, item[part], start[part], stop[part])
            yield from zip(*(x[part][enough].tolist() for x in (doc, item, start, stop)), strict=True)

    def _enough_grams(self, grams: np.ndarray, item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Whether a place has the grams that the edits allowed leave of an item."""
        count = np.maximum(stop - start - GRAM + 1, 0)
        ends = np.cumsum(count)
        at = np.repeat(start - ends + count, count) + np.arange(count.sum())
        held = np.r_[0, np.cumsum(_marked(self.grams, _of_item(grams[at], np.repeat(item, count))))]
        return held[ends] - held[ends - count] >= self.sizes[item] - GRAM + 1 - GRAM * self.most[item]


def _of_item(grams: np.ndarray, item: np.ndarray) -> np.ndarray:
    return (grams ^ item.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


def _marks(hashes: np.ndarray) -> np.ndarray:
    """A table that tells most numbers that are not in `hashes` from those that are."""
    bits = max(16, int(math.log2(len(hashes) + 1)) + 6)
    marks = np.zeros(1 << bits, bool)
    marks[hashes >> np.uint64(64 - bits)] = True
    return marks


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return marks[hashes >> np.uint64(65 - len(marks).bit_length())]


def best_match(pattern: bytes, text: bytes, most: int) -> tuple[int, int] | None:
    """(edits, end) of the substring of `text` nearest to `pattern` with at most
    `most` edits; bit-parallel dynamic programming over whole columns."""
    where: dict[int, int] = {}
    for i, byte in enumerate(pattern):
        where[byte] = where.get(byte, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits, best = full, 0, len(pattern), None
    for end, byte in enumerate(text, 1):
        equal = where.get(byte, 0)
        flat = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | ~(flat | up) & full, up & flat
        edits += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(flat | right_up) & full, right_up & flat
        if edits <= most and (best is None or edits < best[0]):
            best = edits, end
    return best


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id", item_text: str = "text", percent: int = 10
) -> DataFrame:
    """(doc_id, item_id, start, stop, edits): where documents hold a benchmark item.

    A match differs from the item by at most `percent` edits per hundred
    bytes, after lower-casing A-Z and taking any white space for a blank; start
    and stop are byte positions in the text, and of several matches in a
    document the nearest is returned.  Items under 12 bytes and null texts
    match nothing.  Rows with a null id are left out, rows repeating an id
    count as one document, and other columns are ignored.
    """
    ship_package()
    given = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    usable = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).alias("text")).where(
        F.col("item").isNotNull() & (F.octet_length("text") >= LEAST)
    )
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // BLOCK_BYTES + 1
    found = [
        _pass(given, usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == block), percent) for block in range(passes)
    ]
    best = reduce(DataFrame.unionByName, found).groupBy("id", "item").agg(F.min(F.struct("edits", "start", "stop")).alias("m"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "m.start", "m.stop", "m.edits")


def _pass(docs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """Matches of one block of items, whose size is bounded, in all documents."""
    rows = [(r["item"], r["text"]) for r in items.distinct().collect()]
    shipped = docs.sparkSession.sparkContext.broadcast(rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(shipped.value, percent) if shipped.value else None
        for whole in batches:
            for batch in chunks(whole, "text", 2 << 20) if benchmark else ():
                out = list(matches(benchmark, batch))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["id", "item", "start", "stop", "edits"])

    return docs.mapInArrow(search, MATCHES)


def matches(benchmark: Benchmark, batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int]]:
    """Verified matches in a batch of documents."""
    raw, offsets = flat_bytes(batch.column("text"))
    data, ids, done = _FOLD[raw], batch.column("id"), set()
    for doc, item, low, stop in benchmark.candidates(data, offsets):
        if (doc, item) in done:
            continue
        pattern, region, most = benchmark.texts[item].tobytes(), data[low:stop].tobytes(), int(benchmark.most[item])
        found = best_match(pattern, region, most)
        if found:
            edits, end = found
            back = best_match(pattern[::-1], region[:end][::-1], edits)
            begin = low + end - (back[1] if back else len(pattern)) - int(offsets[doc])
            if not edits:
                done.add((doc, item))
            yield ids[doc].as_py(), benchmark.names[item], begin, low + end - int(offsets[doc]), edits
