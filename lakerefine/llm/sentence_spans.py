"""Removing passages that repeat across documents, by runs of sentences.

Every sentence starts a run of consecutive sentences that goes on until it
has two sentences and some minimum of words; only a sentence of twice that length
is a run by itself.  Every sentence ends such a run too, so the last ones of a
passage are covered however short they are.  In scripts without blanks the
minimum is measured in characters.  Runs are hashed and compared
over the whole corpus; the first document holding a run keeps it, and
elsewhere the sentences it covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.llm.shared_keys import LATER, keys_by_document, shared_keys
from lakerefine.llm.text_arrays import chunks, flat_bytes, mix, prefix_sums, span_hashes, symbol_spans, words

_STOPS = np.zeros(256, bool)
_STOPS[[0x21, 0x2E, 0x3F]] = True


#: Sentence ends of other scripts, which need no blank after them.
_MARKS = np.array([int.from_bytes(mark.encode()) for mark in "。！？｡।॥؟۔։።།။។"])


def _other_scripts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places after sentence ends of other scripts, and for every byte the
    quarters of a word that a character starting there stands for: two in
    Chinese and Japanese, one in Thai, Lao, Tibetan, Burmese and Khmer."""
    quarters = np.zeros(len(data), np.int64)
    at = np.flatnonzero(data >= 0xD6)
    a, b, c = (np.r_[data, 0, 0][at + k].astype(np.int64) for k in range(3))
    two, three = np.isin(a << 8 | b, _MARKS), np.isin(a << 16 | b << 8 | c, _MARKS)
    quarters[at[((a == 0xE3) & (b > 0x80)) | ((a >= 0xE4) & (a <= 0xE9)) | ((a == 0xF0) & (b >= 0xA0))]] = 2
    quarters[at[((a == 0xE0) & (b >= 0xB8)) | ((a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F)))]] = 1
    return np.sort(np.r_[at[two] + 2, at[three] + 3]), quarters


def sentence_runs(column: pa.Array, least_words: int) -> tuple[np.ndarray, ...]:
    """Sentences and the runs they start or end.

    Returns the first byte of each sentence, its document, and for every run
    its first sentence, its last sentence and its hash.  A sentence ends
    after a word with a final '.', '!' or '?', after a sentence end of another
    script or at a line end.
    """
    data, offsets = flat_bytes(column)
    starts, ends = words(data, offsets)
    none = np.zeros(0, np.int64)
    if not len(starts):
        return none, none, none, none, none.astype(np.uint64)
    marks, quarters = _other_scripts(data)
    word = np.searchsorted(starts, marks, side="right") - 1
    within = marks[marks < ends[word]]
    starts, ends = np.sort(np.r_[starts, within]), np.sort(np.r_[ends, within])
    hashes = span_hashes(prefix_sums(data), starts, ends)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    lines = np.r_[0, np.cumsum(data == 0x0A)]
    final = _STOPS[data[ends[:-1] - 1]] | np.isin(ends[:-1], marks)
    last = np.r_[(doc[1:] != doc[:-1]) | final | (lines[starts[1:]] != lines[ends[:-1]]), True]
    stop = np.flatnonzero(last) + 1
    begin = np.r_[0, stop[:-1]]
    sums = np.r_[0, np.cumsum(quarters)]
    length = np.r_[0, np.cumsum(np.maximum(4, sums[ends] - sums[starts]))]
    before, after, least = length[begin], length[stop], 4 * least_words
    here = np.arange(len(begin))
    more = after - before < 2 * least
    to = np.maximum(np.searchsorted(after, before + least), here + more)
    since = np.minimum(np.searchsorted(before, after - least, side="right") - 1, here - more)
    first, run_end = np.r_[here, since], np.r_[to, here]
    whole = (first >= 0) & (run_end < len(begin))
    first, run_end = np.divmod(np.unique(first[whole] * len(begin) + run_end[whole]), len(begin))
    inside = doc[begin[first]] == doc[begin[run_end]]
    first, run_end = first[inside], run_end[inside]
    return starts[begin], doc[begin], first, run_end, symbol_spans(mix(hashes), begin[first], stop[run_end])


def remove_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text", least_words: int = 20, column: str = "removed_sentences") -> DataFrame:
    """`docs` without the sentences covered by a run that an earlier document,
    or an earlier place of the same document, holds too.

    "Earlier" is the smaller id.  `column` counts the sentences removed from
    each document; a text can end up empty.  Null texts stay null.  Rows with
    a null id are compared with nothing.  Rows repeating an id count as one
    document.  All other columns are kept.
    """
    given = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")

    def keys_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, doc, first, _, hashes = sentence_runs(batch.column("text"), least_words)
        return doc[first], hashes

    repeated = shared_keys(given, keys_of, keys_by_document, "id long, keys binary", True, exact=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole, text):
                texts, counts = without_runs(batch.column(text), batch.column("_keys"), least_words)
                batch = batch.drop_columns(["_keys"]).set_column(batch.schema.get_field_index(text), text, texts)
                yield batch.append_column(column, pa.array(counts, pa.int64()))

    rest = docs.drop(column)
    found = repeated.select(F.col("id").alias("_id"), F.col("keys").alias("_keys"))
    joined = rest.join(found, F.col(id_column).cast("long") == F.col("_id"), "left").drop("_id")
    return joined.mapInArrow(cut, T.StructType([*rest.schema.fields, T.StructField(column, T.LongType())]))


def without_runs(column: pa.Array, keys: pa.Array, least_words: int) -> tuple[pa.Array, np.ndarray]:
    """The texts without the sentences of runs in `keys` or repeated inside
    a text, and the number of sentences removed from each."""
    data, offsets = flat_bytes(column)
    start, doc, first, last, hashes = sentence_runs(column, least_words)
    counts = np.zeros(len(column), np.int64)
    if not len(first):
        return column, counts
    owner = doc[first]
    order = np.lexsort((first, hashes, owner))
    drop = np.zeros(len(first), bool)
    drop[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    edges = np.searchsorted(owner, np.arange(len(column) + 1))
    for i, known in enumerate(keys.to_pylist()):
        if known:
            a, b = edges[i], edges[i + 1]
            drop[a:b] |= np.isin(hashes[a:b] | LATER, np.frombuffer(known, "<u8"))
    change = np.bincount(first[drop], minlength=len(start) + 1) - np.bincount(last[drop] + 1, minlength=len(start) + 1)
    gone = np.cumsum(change[: len(start)]) > 0
    end = np.where(np.r_[doc[1:] != doc[:-1], True], offsets[doc + 1], np.r_[start[1:], len(data)])
    change = np.bincount(start[gone], minlength=len(data) + 1) - np.bincount(end[gone], minlength=len(data) + 1)
    kept = np.cumsum(change[: len(data)]) == 0
    return kept_bytes(column, data, offsets, kept), np.bincount(doc[gone], minlength=len(column))


def kept_bytes(column: pa.Array, data: np.ndarray, offsets: np.ndarray, kept: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """The texts of `column` with only the bytes marked in `kept`; null stays null."""
    places = np.r_[0, np.cumsum(kept)][offsets].astype(np.int32)
    valid = None if not column.null_count else column.is_valid()
    bits = None if valid is None else valid.buffers()[1]
    buffers = [bits, pa.py_buffer(places.tobytes()), pa.py_buffer(data[kept].tobytes())]
    if valid is not None and valid.offset:
        buffers[0] = pa.array(valid.to_pylist()).buffers()[1]
    return pa.Array.from_buffers(kind or pa.string(), len(column), buffers)
