"""The prefix trie of conversations: which openings they share, and how much.

Every distinct sequence of first turns is a node.  A running hash over the
turns names a conversation's node at every depth, so texts never leave the
scan.  Tasks put the conversations they get into z-fast tries: a trie keeps
only the nodes where conversations part or end, each in a hash table under
its handle, the prefix whose length is the number divisible by the highest
power of two in the stretch that the node covers.  A binary search over such
lengths finds where a new conversation leaves the trie in a few lookups.  The
tries add up the values of conversations with a common opening; their edges
are then expanded to one row per depth, and Spark adds the rows of all tries.

Sums over a node's subtree need no walk down the trie: every node belongs to
the smallest of its conversations, and what a conversation owns is a value
that all nodes on its path add up like any other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.llm.staging import staged
from lakerefine.tasks import ship_package

#: The name of the node that every conversation starts from.
ROOT = bytes(16)
#: Turns of a conversation that form one row; a longer one goes on in further rows.
STRETCH = 1024
#: Turns that a trie holds before its sums are passed on and it starts anew.
TRIE_TURNS = 1_000_000


def _name(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def turn_names(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, name, bytes) of every turn and, at depth 0, of every
    conversation; `bytes` is the length of the conversation up to there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role, F.lit(1)).alias("b"),
        F.octet_length(text).cast("long").alias("own"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    names = numbered.select(
        "conv_id",
        "depth",
        _name(
            F.bit_xor(F.xxhash64("depth", "a")).over(so_far),
            F.bit_xor(F.xxhash64("depth", "b")).over(so_far),
        ).alias("name"),
        F.sum("own").over(so_far).alias("bytes"),
    )
    starts = conversations.select("conv_id").where("conv_id is not null").distinct()
    return names.unionByName(starts.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("name"), F.lit(0).cast("long").alias("bytes")))


def paths(names: DataFrame) -> DataFrame:
    """One row per conversation and stretch of turns: conv_id, `start` (the
    depth of its first name) and `path`, the names and lengths in order.  The
    last name of a stretch is also the first one of the next."""
    stretch = (F.col("depth") / STRETCH).cast("long")
    seam = (F.col("depth") % STRETCH == 0) & (F.col("depth") > 0)
    parts = names.withColumn("part", F.explode(F.when(seam, F.array(stretch - 1, stretch)).otherwise(F.array(stretch))))
    found = parts.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("depth", "name", "bytes"))).alias("path"))
    return found.select("conv_id", (F.col("part") * STRETCH).alias("start"), F.col("path.name").alias("path"), F.col("path.bytes").alias("bytes"))


def handle(top: int, depth: int) -> int:
    """Where a node that covers the places after `top` up to `depth` has its
    handle: of these places, counted from one, that divisible by the highest
    power of two."""
    low, high = top + 1, depth + 1
    return (high & (-1 << (low ^ high).bit_length() - 1)) - 1


class Node:
    """A node where paths part or end: the names from `top` (not included) to
    `depth` on the path of the conversation that made it."""

    __slots__ = ("above", "bytes", "depth", "least", "path", "sums", "top")

    def __init__(self, path: list, lengths: np.ndarray, top: int, depth: int, above: Node | None, width: int):
        self.path, self.bytes, self.top, self.depth, self.above = path, lengths, top, depth, above
        self.least, self.sums = None, [0] * width


class ZFastTrie:
    """Adds up the values of paths over all their prefixes.  The paths are
    stretches of conversations that begin at depth `start`."""

    def __init__(self, start: int, width: int):
        self.start, self.width = start, width
        self.handles: dict[bytes, Node] = {}
        self.children: dict[bytes, Node] = {}
        self.turns = 0

    def _enter(self, node: Node) -> None:
        self.handles[node.path[handle(node.top, node.depth)]] = node
        self.children[node.path[node.top + 1]] = node

    def exit_node(self, path: list) -> Node | None:
        """The deepest node whose handle is on the path."""
        low, high, found = -1, len(path) - 1, None
        while low < high:
            at = handle(low, high)
            node = self.handles.get(path[at])
            if node is None:
                high = at - 1
            else:
                found, low = node, node.depth
        return found

    def insert(self, path: list, lengths: np.ndarray, conversation: int, values: list[int]) -> None:
        """Add `values` to every prefix of the path."""
        end, found = len(path) - 1, self.exit_node(path)
        if found is None or (found.depth < end and found.path[found.depth] == path[found.depth]):
            # The path goes on below this node: perhaps into a child, before its handle.
            top = -1 if found is None else found.depth
            found = self.children.get(path[top + 1]) or self._leaf(path, lengths, top, found)
        if found.path is not path:
            # Names hold everything before them, so equal ones come first.
            last = min(found.depth, end)
            shared = bisect_left(range(found.top + 1, last + 1), True, key=lambda at: found.path[at] != path[at]) + found.top
            if shared < found.depth:
                found = self._split(found, shared)
            if shared < end:
                found = self._leaf(path, lengths, shared, found)
        found.least = conversation if found.least is None else min(found.least, conversation)
        found.sums = [a + b for a, b in zip(found.sums, values, strict=True)]

    def _leaf(self, path: list, lengths: np.ndarray, top: int, above: Node | None) -> Node:
        node = Node(path, lengths, top, len(path) - 1, above, self.width)
        self.turns += len(path)
        self._enter(node)
        return node

    def _split(self, node: Node, depth: int) -> Node:
        """A new node at `depth` between `node` and the one above it."""
        upper = Node(node.path, node.bytes, node.top, depth, node.above, self.width)
        del self.handles[node.path[handle(node.top, node.depth)]]
        node.top, node.above = depth, upper
        self._enter(upper)
        self._enter(node)
        return upper

    def expanded(self) -> Iterator[tuple]:
        """(depth, name, name above, bytes above, own bytes, smallest
        conversation, sums) of every prefix."""
        for node in sorted(self.handles.values(), key=lambda n: -n.depth):
            above = node.above
            if above is not None:
                above.least = node.least if above.least is None else min(above.least, node.least)
                above.sums = [a + b for a, b in zip(above.sums, node.sums, strict=True)]
            # The first name of a later stretch was the last one of the stretch before.
            for at in range(max(node.top + 1, 1 if self.start else 0), node.depth + 1):
                before = int(node.bytes[at - 1]) if at else 0
                parent = node.path[at - 1] if at else None
                yield (self.start + at, node.path[at], parent, before, int(node.bytes[at]) - before, node.least, *node.sums)


def prefix_sums(rows: DataFrame, values: list[str]) -> DataFrame:
    """Every distinct prefix of the paths in `rows` with the smallest
    conversation that has it and the sums of `values` over all that do."""
    ship_package()
    node = "depth long, name binary, parent binary, before long, own long, conv_id long"
    width = len(values)
    schema = ", ".join([node, *(f"`{v}` long" for v in values)])
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), *[pa.int64()] * width]
    names = [part.split()[0].strip("`") for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> Iterator[pa.RecordBatch]:
            block = []
            for row in chain.from_iterable(trie.expanded() for trie in tries.values()):
                block.append(row)
                if len(block) == 20_000:
                    yield frame(block)
                    block = []
            if block:
                yield frame(block)
            tries.clear()

        def frame(block: list[tuple]) -> pa.RecordBatch:
            columns = zip(*block, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        tries: dict[int, ZFastTrie] = {}
        for batch in batches:
            ids, starts = batch.column("conv_id").to_pylist(), batch.column("start").to_pylist()
            added = list(zip(*(batch.column(v).to_pylist() for v in values), strict=True))
            for i, start in enumerate(starts):
                path, lengths = batch.column("path")[i].as_py(), batch.column("bytes")[i].values.to_numpy()
                trie = tries.get(start) or tries.setdefault(start, ZFastTrie(start, width))
                trie.insert(path, lengths, ids[i], added[i])
            if sum(trie.turns for trie in tries.values()) > TRIE_TURNS:
                yield from passed_on()
        yield from passed_on()

    parts = rows.select("conv_id", "start", "path", "bytes", *values).mapInArrow(run, schema)
    return parts.groupBy("name").agg(
        *(F.first(c).alias(c) for c in ("depth", "parent", "before", "own")),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(v).alias(v) for v in values),
    )


def end_lists(ends: DataFrame) -> DataFrame:
    """Per node name the SHA-256 of the ids of the conversations that end
    there, ascending and joined by commas.

    Ids are sorted in ranges over all tasks and joined piece by piece, so the
    task that reads a very common conversation's pieces gets few rows.
    """
    ship_package()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, ids = batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [0, *(i for i in range(1, len(ids)) if names[i] != names[i - 1]), len(ids)] if ids else [0]
            out = [(names[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_pylist([dict(zip(("name", "first", "ids"), row, strict=True)) for row in out], schema=pieces)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = digest = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["name"] == name:
                    digest.update(b",")
                else:
                    if name is not None:
                        out.append((name, digest.hexdigest()))
                    name, digest = row["name"], hashlib.sha256()
                digest.update(row["ids"].encode())
            yield hashes(out)
        if name is not None:
            yield hashes([(name, digest.hexdigest())])

    def hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"name": pa.array([r[0] for r in rows], pa.binary()), "ends_sha256": pa.array([r[1] for r in rows], pa.string())})

    pieces = pa.schema([("name", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    ordered = ends.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    parts = ordered.mapInArrow(joined, "name binary, first long, ids string")
    return parts.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digested, "name binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: one row per distinct sequence of first
    turns, the empty one included.

    `turns` has conv_id, turn, role and text; turns of a conversation are
    ordered by `turn`, null first, and equal ones by a hash of their content.
    A null role or text counts as empty, a null conv_id as no conversation.
    `conversations` (conv_id) may name conversations without turns.  Without
    any conversation there is no node.  Further columns are ignored.

    Returns conv_id (the smallest of the node's conversations), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_bytes (text that
    need not be read again when each shared turn is read once), both over the
    node's subtree, and ends_sha256, a digest of the ids that end at the node.
    """
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id"))
    rows = staged(paths(turn_names(turns, everyone)), "conversation-paths")
    ends = rows.groupBy("conv_id").agg(
        F.max_by(F.element_at("path", -1), "start").alias("name"), F.max_by(F.element_at("bytes", -1), "start").alias("length")
    )
    ends = staged(ends, "conversation-ends")
    first = staged(prefix_sums(rows.withColumn("n_convs", F.lit(1)), ["n_convs"]), "trie-nodes")
    children = first.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    leaves = first.join(children, "name", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # A conversation owns its nodes from some depth on down to its end.
    owned = first.groupBy("conv_id").agg(F.min("before").alias("owned_from"))
    owners = ends.join(owned, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id",
        "length",
        F.coalesce(F.col("length") - F.col("owned_from"), F.lit(0)).alias("owned"),
        F.coalesce("leaf", F.lit(0)).alias("n_leaves"),
    )
    sums = ["length", "owned", "n_leaves"]
    second = prefix_sums(rows.join(owners, "conv_id"), sums).select("name", *sums)
    nodes = staged(first.join(second, "name").join(owned, "conv_id"), "trie-sums")
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    read = F.col("length") - F.col("n_convs") * F.col("before")
    distinct = F.col("owned") - (F.col("before") - F.col("owned_from"))
    return (
        nodes.join(parents, "parent", "left")
        .join(children, "name", "left")
        .join(end_lists(ends), "name", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            (read - distinct).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )

