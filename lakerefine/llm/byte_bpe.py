"""Byte-level BPE encoding and decoding with finite-state machines.

**Encoding.**  BPE merges are defined on a whole piece of text, but its
result can be read off from the left: a sequence of tokens is the BPE result
exactly when every neighbouring pair is one that the merges would leave
alone.  The encoder is a transducer over bytes.  Its state holds the readings
that are still open: how far each has come inside a possible token, and the
tokens it would emit.  As soon as all readings agree on a token it is emitted,
so the lookahead is bounded by the longest token.  States and transitions are
built the first time a text needs them and then looked up.

**Decoding.**  Token bytes are joined, and a small state machine tracks how
many bytes of a UTF-8 character are still missing, so a stream of ids can be
turned into text block by block.
"""

from __future__ import annotations

import base64
import gc
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakerefine.llm.pretokens import Remembered, splitter
from lakerefine.llm.text_arrays import chunks
from lakerefine.tasks import ship_package


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one base64 token and its rank a line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Transducer:
    """Encodes pieces of bytes; transitions are determinised on first use."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = 100_000):
        self.ranks, self.most_states = ranks, most_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves = self._halves()
        self.child: dict[int, int] = {}
        self.rank_at, self.longer = [-1], [True]
        for rank in self.halves:
            self._add(rank)
        self.fit: dict[int, bool] = {}
        self._clear()

    def _add(self, rank: int) -> None:
        """Put a token into the tree of tokens by their bytes."""
        node = 0
        for byte in self.tokens[rank]:
            self.longer[node] = True
            key = node << 8 | byte
            if key not in self.child:
                self.child[key] = len(self.rank_at)
                self.rank_at.append(-1)
                self.longer.append(False)
            node = self.child[key]
        self.rank_at[node] = rank

    def _clear(self) -> None:
        self.number: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: list[dict[int, tuple[int, tuple[int, ...]]]] = []
        self._state((-1, (0, ())))

    def _halves(self) -> dict[int, tuple[int, int] | None]:
        """For every token the two tokens whose merge makes it; None for single
        bytes.  A token that merging its own bytes does not yield is absent."""
        halves: dict[int, tuple[int, int] | None] = {}
        for token, rank in sorted(self.ranks.items(), key=lambda x: x[1]):
            if len(token) == 1:
                halves[rank] = None
                continue
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                merged = [self.ranks.get(a + b, rank) for a, b in zip(parts, parts[1:], strict=False)]
                best = min(merged)
                if best >= rank:
                    break
                at = merged.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == 2:
                halves[rank] = (self.ranks[parts[0]], self.ranks[parts[1]])
        return halves

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together leaves the two as they are.

        Merges happen in the order of their rank.  Going back in time, the
        later of the two tokens at the seam is taken apart; had the two parts
        facing each other then been due to merge earlier, they would have.
        """
        known = self.fit.get(left << 32 | right)
        if known is not None:
            return known
        a, b, tokens, halves = left, right, self.tokens, self.halves
        due_left = due_right = len(tokens) + 1
        good = True
        while True:
            joined = self.ranks.get(tokens[a] + tokens[b])
            # At equal rank the merge further left comes first.
            if joined is not None and (joined < due_left and joined <= due_right):
                good = False
                break
            parts_a, parts_b = halves[a], halves[b]
            if parts_a is None and parts_b is None:
                break
            if parts_b is None or (parts_a is not None and a > b):
                due_left, a = min(due_left, a), parts_a[1]
            else:
                due_right, b = min(due_right, b), parts_b[0]
        if len(self.fit) > 500_000:
            self.fit.clear()
        self.fit[left << 32 | right] = good
        return good

    def _state(self, state: tuple) -> int:
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.number[state]

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens that are certain by then."""
        before, *readings = self.states[state]
        after, done = [], None
        for node, pending in readings:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            if self.longer[node]:
                after.append((node, pending))
            if done is None and (rank := self.rank_at[node]) >= 0:
                last = pending[-1] if pending else before
                if last < 0 or self.fits(last, rank):
                    done = (0, (*pending, rank))
        after.append(done)
        out: tuple[int, ...] = ()
        if after[0][1]:
            common = after[0][1]
            for _, pending in after:
                while common != pending[: len(common)]:
                    common = common[:-1]
            if common:
                out, n = common, len(common)
                after = [(node, pending[n:]) for node, pending in after]
                before = out[-1]
        found = self._state((before, *after)), out
        self.steps[state][byte] = found
        return found

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > self.most_states:
            self._clear()
        state, ids, steps = 0, [], self.steps
        for byte in piece:
            step = steps[state].get(byte)
            state, out = step if step is not None else self._step(state, byte)
            if out:
                ids += out
        ids += self.states[state][-1][1]
        return ids


class StreamDecoder:
    """Turns blocks of token bytes into text; a character cut off at the end
    of a block waits for the next one."""

    def __init__(self) -> None:
        self.waiting = b""

    def feed(self, pieces: Iterable[bytes], last: bool = False) -> str:
        data = self.waiting + b"".join(pieces)
        cut = len(data) if last else len(data) - self._open(data[-3:])
        self.waiting = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    @staticmethod
    def _open(tail: bytes) -> int:
        """How many of the last bytes belong to an unfinished character."""
        missing = started = 0
        for byte in tail:
            if byte >= 0xC0:
                missing, started = (1 if byte < 0xE0 else 2 if byte < 0xF0 else 3), 1
            elif byte >= 0x80 and missing:
                missing, started = missing - 1, started + 1
            else:
                missing = 0
            if not missing:
                started = 0
        return started


class Vocabulary:
    """A vocabulary and the ids of the pieces encoded with it so far.

    As a broadcast value it lives on in a Python worker, so the tasks that the
    worker runs one after another send each word through the transducer once.
    """

    def __init__(self, path: str):
        self.ranks = read_ranks(path)

    @cached_property
    def ids(self) -> Remembered:
        transducer = Transducer(self.ranks)
        return Remembered(lambda piece: np.array(transducer.encode(piece.encode()), "<u4").tobytes(), most=500_000)

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}


@lru_cache(maxsize=8)
def _shipped(context: SparkContext, path: str, changed: int) -> Broadcast:
    """One broadcast for encoding and decoding, as workers take turns at both."""
    return context.broadcast(Vocabulary(path))


def _vocabulary(df: DataFrame, path: str) -> Broadcast:
    ship_package()
    return _shipped(df.sparkSession.sparkContext, path, Path(path).stat().st_mtime_ns)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", column: str = "ids") -> DataFrame:
    """`docs` with the token ids of each text in `column`.

    Ids are stored as little-endian unsigned 32-bit integers in one binary
    value, the form in which token files are written.  Special tokens in a
    text are ordinary text.  Null and empty texts give an empty value.  All
    rows and columns are kept; a column already named `column` is replaced.
    """
    shipped = _vocabulary(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # millions of small tuples without cycles: collecting them would take half the time
        known, split = shipped.value.ids, splitter()
        for batch in batches:
            for part in chunks(batch, text):
                ids = [b"".join(map(known.__getitem__, split(v.as_py() or ""))) for v in part.column(text)]
                yield part.append_column(column, pa.array(ids, pa.binary()))
        gc.enable()

    return _with_column(docs, column, T.BinaryType(), run)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """`encoded` with the text of the token ids in `column`; null ids give an
    empty text.  Bytes that are no UTF-8 become replacement characters."""
    shipped = _vocabulary(encoded, vocabulary)
    block = 1 << 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shipped.value.tokens

        def text_of(value: bytes) -> str:
            stream, numbers = StreamDecoder(), np.frombuffer(value, "<u4").tolist()
            parts = [stream.feed(map(tokens.__getitem__, numbers[i : i + block])) for i in range(0, len(numbers), block)]
            return "".join([*parts, stream.feed((), last=True)])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [text_of(v.as_py() or b"") for v in part.column(ids)]
                yield part.append_column(column, pa.array(texts, pa.string()))

    return _with_column(encoded, column, T.StringType(), run)


def _with_column(df: DataFrame, column: str, kind: T.DataType, run) -> DataFrame:
    rest = df.drop(column)
    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField(column, kind)]))
