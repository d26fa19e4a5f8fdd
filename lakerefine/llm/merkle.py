"""A Merkle manifest of a dataset: one root hash per group and one for all,
and for every row the proof that it belongs to them.

Rows of a group are leaves in the order of their key.  Every run of three
neighbouring nodes is hashed into one above, the last run as it is, until one
node is left; the groups' roots form one more tree in the same way.

A block of consecutive nodes keeps each of its levels as one string of hex
digests.  SQL functions cut the string into runs of fixed width and hash
them, which gives the next level; what stands left and right of a node in its
run is that level's part of its proof.  The tops of the blocks are the nodes
of the next pass, so a tree of any size takes a few passes, each smaller than
the last by the size of a block, and no task ever holds a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.llm.staging import staged

#: Nodes hashed into one above, hex digits of a digest, levels in a block.
RUN, DIGEST, LEVELS = 3, 64, 6
BLOCK = RUN**LEVELS


def leaf_digest(columns: Sequence[str]) -> Column:
    """SHA-256 over the values of a row: `-` for null, else the value's length
    in UTF-8 bytes, a colon and the value as text."""

    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def _numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """`rows` with their `place` in their tree, from 0, and its number of nodes `n`.

    Rows are sorted in ranges over all tasks; a range's rows are counted from
    the number of the tree's rows in the ranges before, so a tree with most
    rows is spread like any other.
    """
    ranges = rows.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id())
    ranges = staged(ranges, "merkle-ranges")
    before = Window.partitionBy(tree).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy(tree, "range").agg(F.count("*").alias("rows")).select(
        F.col(tree).alias("_tree"),
        F.col("range").alias("_range"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before"),
        F.sum("rows").over(Window.partitionBy(tree)).alias("n"),
    )
    inside = F.row_number().over(Window.partitionBy(tree, "range").orderBy(*order))
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("range") == F.col("_range"))
    placed = ranges.withColumn("_inside", inside).join(counts, same)
    return placed.withColumn("place", F.col("_before") + F.col("_inside") - 1).drop("_tree", "_range", "_before", "_inside", "range")


def _cut(level: Column, start: Column, length: Column) -> Column:
    """`length` digests of a level from the digest number `start`; the string
    is held as bytes, so this does not walk along it."""
    return F.substring(level, (start * DIGEST + 1).cast("int"), (length * DIGEST).cast("int"))


def _levels(bottom: Column, count: Column) -> Column:
    """The level strings of a block from the bottom up, `count` above the first."""

    def above(levels: Column, _: Column) -> Column:
        level = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), (F.length(level) / DIGEST - 1).cast("int"), F.lit(RUN))
        hashed = F.transform(runs, lambda at: F.sha2(_cut(level, at, F.lit(RUN)), 256))
        return F.concat(levels, F.array(F.array_join(hashed, "").cast("binary")))

    steps = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(bottom), above)


def _siblings(levels: Column, place: Column) -> Column:
    """Per level what stands left and right of the node over `place` in its run."""

    def beside(level: Column, number: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(RUN), number)).cast("int")
        inside = node % RUN
        return F.struct(
            _cut(level, node - inside, inside).cast("string").alias("left"),
            _cut(level, node + 1, RUN - 1 - inside).cast("string").alias("right"),
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _climb(nodes: DataFrame, tree: str, keep: Sequence[str]) -> DataFrame:
    """`nodes` (tree, place, n, digest) with the `root` of their tree and their
    `proof`, an array of (left, right) from the bottom up."""
    member = F.struct("place", "digest", *keep)
    blocks = nodes.groupBy(tree, F.floor(F.col("place") / BLOCK).alias("_block")).agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(member)).alias("members")
    )
    bottom = F.array_join(F.col("members.digest"), "").cast("binary")
    # Levels are added while the whole tree has several nodes.
    height = F.aggregate(
        F.sequence(F.lit(0), F.lit(LEVELS - 1)), F.lit(0), lambda sum_, level: sum_ + F.when(F.col("n") > F.pow(F.lit(RUN), level), 1).otherwise(0)
    )
    blocks = staged(blocks.withColumn("levels", _levels(bottom, height)), "merkle-blocks")
    rows = blocks.select(tree, "_block", "levels", F.element_at("levels", -1).cast("string").alias("top"), F.explode("members").alias("m"))
    rows = rows.select(
        tree, "_block", "top", "m.digest", *(f"m.{c}" for c in keep), _siblings(F.col("levels"), F.col("m.place") % BLOCK).alias("proof")
    )
    if not blocks.where(F.col("n") > BLOCK).limit(1).count():
        return rows.withColumnRenamed("top", "root").drop("_block")
    tops = blocks.select(
        F.col(tree),
        F.col("_block").alias("place"),
        F.ceil(F.col("n") / BLOCK).alias("n"),
        F.element_at("levels", -1).cast("string").alias("digest"),
        F.col("_block").alias("member"),
    )
    upper = _climb(tops, tree, ["member"]).select(
        F.col(tree).alias("_tree"), F.col("member").alias("_member"), "root", F.col("proof").alias("_proof")
    )
    joined = rows.join(upper, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_block") == F.col("_member")))
    return joined.withColumn("proof", F.concat("proof", "_proof")).drop("_block", "top", "_tree", "_member", "_proof")


def manifest(rows: DataFrame, key: str, group: str, columns: Sequence[str]) -> DataFrame:
    """The manifest of `rows`: per row its `key`, `copy`, `leaf` (the digest of
    `columns`), `subroot` (the root of its group), `root` and `proof`, an array
    of the digests left and right of its node, level by level up to the root.

    Leaves of a group ascend by key, null first.  Rows with equal keys ascend
    by leaf and `copy` numbers them from 1, over all groups.  A null group is a
    group.  Other columns are ignored; without rows the manifest is empty.
    """
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("tree"), leaf_digest(columns).alias("digest"))
    below = _climb(_numbered(leaves, "tree", ["key", "digest"]), "tree", ["key"])
    groups = below.groupBy("tree").agg(F.first("root").alias("digest")).withColumn("all", F.lit(0))
    above = _climb(_numbered(groups, "all", ["tree"]), "all", ["tree"]).select(
        F.col("tree").alias("_tree"), F.col("root").alias("_root"), F.col("proof").alias("_proof")
    )
    found = below.join(above, F.col("tree").eqNullSafe(F.col("_tree"))).select(
        "key", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("proof", "_proof").alias("proof")
    )
    return _copies(found).withColumnRenamed("key", key)


def _copies(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("leaf")))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the nodes beside its path lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def verified(entries: DataFrame, rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The manifest's entries with the `folded_root` that the delivered `rows`
    give and whether it is the manifest's root.

    Delivered rows are found by key and, among equal keys, by the order of
    their leaves.  A missing row has a null folded root and is not verified.
    """
    delivered = _copies(rows.select(F.col(key).alias("key"), leaf_digest(columns).alias("leaf")))
    delivered = delivered.select(F.col("key").alias("_key"), F.col("copy").alias("_copy"), F.col("leaf").alias("_leaf"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("copy") == F.col("_copy"))
    folded = entries.join(delivered, same, "left").withColumn("folded_root", folded_root(F.col("_leaf"), F.col("proof")))
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_key", "_copy", "_leaf")
