"""SentencePiece encoding and decoding with merge-type vocabularies.

A text becomes a row of symbols, at first its characters.  Every adjacent
pair that is a piece of the vocabulary stands on an agenda, best score first
and, at equal scores, further left first; the pair on top is merged and its
new neighbours join the agenda, until it is empty.

Where no piece reaches from one word into the next, no merge does either, so
words are encoded once each and looked up afterwards.  Whatever was encoded anew for an Arrow batch is also
given to the sentencepiece library in one call; a difference raises.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from lakerefine.llm.pretokens import Remembered
from lakerefine.llm.text_arrays import chunks
from lakerefine.tasks import ship_package

#: The character that stands for a space inside pieces.
SPACE = "▁"
#: What the library writes for the unknown piece.
UNKNOWN = " ⁇ "
#: Characters from which on a part of a text keeps its agenda in a heap.
LONG = 64
#: The place of pairs that are no piece.
NEVER = float("inf")


class PieceModel:
    """A vocabulary file and everything encoding and decoding derive from it.

    As a broadcast value it lives on in a Python worker, so tasks that run
    there one after another share the words encoded so far.
    """

    def __init__(self, path: str):
        self.model = Path(path).read_bytes()

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def pieces(self) -> dict[str, int]:
        """The id of every piece that a text can hold."""
        p = self.library
        own = (i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i)))
        return {p.id_to_piece(i): i for i in own}

    @cached_property
    def order(self) -> dict[str, float]:
        """The place of every piece in the order of merges: best score first."""
        return {piece: -self.library.get_score(i) for piece, i in self.pieces.items()}

    @cached_property
    def split(self):
        """A function that cuts a text before its words, if no piece reaches
        from one word into the next."""
        joins_words = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        return re.compile(".+" if joins_words else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL).findall

    @cached_property
    def ids(self) -> Remembered:
        """Ids by part of a text, as little-endian unsigned 32-bit integers."""
        self.fresh: list[tuple[str, list[int]]] = []

        def encoded(part: str) -> bytes:
            ids = []
            for symbol in self.merged(part):
                known = self.pieces.get(symbol)
                ids += self.fallback(symbol) if known is None else (known,)
            self.fresh.append((part, ids))
            return struct.pack(f"<{len(ids)}I", *ids)

        return Remembered(encoded, most=400_000)

    def merged(self, part: str) -> list[str]:
        """The symbols left when no adjacent pair is a piece any more."""
        if len(part) > LONG:
            return self.merged_long(part)
        place, symbols = self.order.get, list(part)
        agenda = [place(pair, NEVER) for pair in map(add, part, part[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            at = agenda.index(best)
            symbols[at] = pair = symbols[at] + symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = place(pair + symbols[at + 1], NEVER)
            if at:
                agenda[at - 1] = place(symbols[at - 1] + pair, NEVER)
        return symbols

    def merged_long(self, part: str) -> list[str]:
        """The same with a heap as agenda: its time grows with the length, not
        with the square of it, but a list is faster for words."""
        order, symbols, last = self.order, list(part), len(part)
        before, after = list(range(-1, last)), list(range(1, last + 2))
        pairs = enumerate(map(add, part, part[1:]))
        agenda = [(order[pair], left, left + 1, pair) for left, pair in pairs if pair in order]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            # A pair is out of date when one of its symbols was merged since.
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            before[following] = left
            if following < last and (grown := pair + symbols[following]) in order:
                heappush(agenda, (order[grown], left, following, grown))
            previous = before[left]
            if previous >= 0 and (grown := symbols[previous] + pair) in order:
                heappush(agenda, (order[grown], previous, left, grown))
        return [s for s in symbols if s]

    def fallback(self, symbol: str) -> list[int]:
        """A character outside the vocabulary: its bytes, or the unknown piece."""
        ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in symbol.encode()]
        return ids if all(map(self.library.is_byte, ids)) else [self.library.unk_id()]

    def check(self) -> None:
        """Compare what was encoded since the last call with the library."""
        # Every part starts with a space, which the library puts there itself.
        fresh = [(part, ids) for part, ids in self.fresh if part != SPACE]
        expected = self.library.encode([part[1:] for part, _ in fresh], num_threads=1)
        for (part, ids), other in zip(fresh, expected, strict=True):
            if ids != other:
                raise ValueError(f"{part!r} gives {ids}, but {other} in the sentencepiece library")
        self.fresh.clear()

    @cached_property
    def contents(self) -> list[bytes]:
        """The bytes that each id stands for in a decoded text."""
        p = self.library

        def content(i: int) -> bytes:
            if p.is_byte(i):
                return bytes([int(p.id_to_piece(i)[3:5], 16)])
            if p.is_unknown(i):
                return UNKNOWN.encode()
            return b"" if p.is_control(i) else p.id_to_piece(i).replace(SPACE, " ").encode()

        return [content(i) for i in range(p.get_piece_size())]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space put before it on encoding."""
        data = b"".join(map(self.contents.__getitem__, ids))
        if data.startswith(b" "):
            first = next(i for i in ids if self.contents[i])
            if self.library.id_to_piece(first).startswith(SPACE):
                data = data[1:]
        return data.decode("utf-8", "replace each byte")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def encode(
    docs: DataFrame, model_file: str, text: str = "text", column: str = "ids", begin: bool = True, end: bool = True
) -> DataFrame:
    """`docs` with the ids of each text in `column`, as little-endian unsigned
    32-bit integers in one binary value.

    `begin` and `end` put the model's begin and end ids around them.  A null
    text counts as empty, and an empty one has no other ids.  Special pieces
    written in a text are ordinary text.  All rows and columns are kept; a
    column already named `column` is replaced.  The model must be of merge type.
    """
    ship_package()
    shipped = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        ids, split = model.ids, model.split
        first = np.array([model.library.bos_id()] * begin, "<u4").tobytes()
        last = np.array([model.library.eos_id()] * end, "<u4").tobytes()

        def encoded(value: str | None) -> bytes:
            parts = split(SPACE + value.replace(" ", SPACE)) if value else []
            return b"".join([first, *map(ids.__getitem__, parts), last])

        for batch in batches:
            for part in chunks(batch, text):
                values = pa.array([encoded(v.as_py()) for v in part.column(text)], pa.binary())
                model.check()
                yield part.append_column(column, values)

    rest = docs.drop(column)
    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField(column, T.BinaryType())]))


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """`encoded` with the text of the ids in `column`.

    Begin, end and other control ids stand for nothing, null ids for an empty
    text.  Bytes that are no UTF-8 become one replacement character each.
    """
    ship_package()
    shipped = encoded.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs.register_error("replace each byte", _each_byte)
        model = shipped.value
        for batch in batches:
            for part in chunks(batch, ids):
                texts = [model.decode(np.frombuffer(v.as_py() or b"", "<u4").tolist()) for v in part.column(ids)]
                yield part.append_column(column, pa.array(texts, pa.string()))

    rest = encoded.drop(column)
    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField(column, T.StringType())]))
