"""Near-duplicate documents: a self-join on the Jaccard similarity of their
word n-grams, by the grouped prefix join.

Two sets can only reach the threshold when they share a shingle among the
rarest few of each, their prefixes.  Documents with the same prefix and size
are collapsed into one group, groups that share a prefix shingle are paired
and filtered by size, and only then are the pairs expanded to their members
and verified exactly.

Shingles come ordered by how many documents hold them.  Those found in one
document only can match nothing, so they are never joined: a document whose
unique shingles exceed what the threshold leaves free drops out before any
pair is formed.

Groups of near copies would give a quadratic number of pairs.  They are
linked in two steps instead: first every group is compared with the most
central partner it shares a prefix shingle with, which connects most copies; then only pairs
that are still in different components are compared.  The members of a group
can be in several, so components are told apart by member.  Every pair at or
above the threshold therefore ends in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.components import components
from lakerefine.llm.shared_keys import shared_keys
from lakerefine.llm.staging import staged
from lakerefine.llm.text_arrays import word_shingles

SETS = "id long, size long, shared long, tokens binary, prefix array<long>, set_key string, group_key string"


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Words are runs without white space, A-Z lower-cased; a document's set is
    its distinct runs of `n` words, or its whole sequence if it has fewer.
    Documents link when 100 * |intersection| >= percent * |union|;
    component_id is the smallest id reachable by links.  A document without
    words (null and empty texts too) has size 0 and links with nothing.  Rows
    with a null id are left out; rows repeating an id count as one document
    with the union of their shingles.  Other columns are ignored.
    """
    sets = staged(shingle_sets(docs, id_column, text, n, percent), "shingle-sets")
    alike = sets.where("tokens is not null")
    copies = staged(alike.groupBy("set_key").agg(F.min("id").alias("variant")), "variants")
    variants = alike.join(copies.select(F.col("variant").alias("id")), "id", "left_semi")
    groups = staged(
        variants.groupBy("group_key").agg(F.min("id").alias("group"), F.count("*").alias("members")), "groups"
    )
    members = variants.select("id", "group_key").join(groups, "group_key").where("members > 1").select("group", "id")
    postings = staged(
        variants.join(groups.select(F.col("group").alias("id")), "id", "left_semi").select(
            F.col("id").alias("group"), "size", "shared", F.posexplode("prefix").alias("place", "token")
        ).select("group", "size", "shared", (F.col("shared") - F.col("place")).alias("left"), "token"),
        "postings",
    )
    central = staged(
        postings.groupBy("token")
        .agg(F.min(F.struct(F.expr("size - shared").alias("unique"), "group", "size", "left")).alias("c"), F.count("*").alias("k"))
        .where("k > 1")
        .select("token", "c.unique", F.col("c.group").alias("group2"), F.col("c.size").alias("size2"), F.col("c.left").alias("left2")),
        "central",
    )
    stars = postings.join(central, "token").where((F.col("group") != F.col("group2")) & _can_reach(percent))
    pairs = stars.groupBy("group").agg(F.min(F.struct("unique", "group2")).alias("c")).select("group", "c.group2")
    inside = members.where("id != group").select(F.col("group").alias("a"), F.col("id").alias("b"))
    links = staged(_verified(_expanded(pairs, members).unionByName(inside), alike, percent), "links")
    joined = staged(components(links), "joined")

    inner = staged(_labelled(members, joined, "id"), "members")
    spread = inner.groupBy("group").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    labelled = _labelled(postings, joined, "group").join(spread, "group", "left")
    labelled = labelled.withColumns({"lo": F.coalesce("lo", "component"), "hi": F.coalesce("hi", "component")}).drop("component")
    open_tokens = labelled.groupBy("token").agg(F.min("lo").alias("least"), F.max("hi").alias("most")).where("least != most")
    across = staged(labelled.join(open_tokens.select("token"), "token", "left_semi"), "across")
    other = across.select("token", *(F.col(c).alias(f"{c}2") for c in ("group", "size", "left", "lo", "hi")))
    pairs = (
        across.join(other, "token")
        .where(F.expr("group < group2 and least(lo, lo2) != greatest(hi, hi2)") & _can_reach(percent))
        .select("group", "group2", "lo", "lo2")
        .distinct()
    )
    left = inner.select("group", F.col("id").alias("a"), "component")
    right = inner.select(F.col("group").alias("group2"), F.col("id").alias("b"), F.col("component").alias("component2"))
    more = (
        pairs.join(left, "group", "left")
        .join(right, "group2", "left")
        .where("coalesce(component, lo) != coalesce(component2, lo2)")
        .select(F.coalesce("a", "group").alias("a"), F.coalesce("b", "group2").alias("b"))
    )
    inner = inner.join(inner.select("group", F.col("id").alias("b"), F.col("component").alias("component2")), "group")
    inner = inner.where("component < component2").select(F.col("id").alias("a"), "b")
    late = _verified(more.unionByName(inner), alike, percent)

    same = alike.select("id", "set_key").join(copies, "set_key").select(F.col("id").alias("a"), F.col("variant").alias("b"))
    label = components(links.unionByName(late).unionByName(same))
    return (
        sets.select("id", "size")
        .join(label, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )


def shingle_sets(docs: DataFrame, id_column: str, text: str, n: int, percent: int) -> DataFrame:
    """One row per document: its size and, if it can link at all, its shared
    shingles, rarest first, its prefix, and keys equal for equal sets and for
    equal prefixes."""

    def finish(ids: np.ndarray, sizes: np.ndarray, owners: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        ids, at = np.unique(ids, return_inverse=True)
        size = np.zeros(len(ids), np.int64)
        np.maximum.at(size, at, sizes)
        new = np.r_[True, (owners[1:] != owners[:-1]) | (keys[1:] != keys[:-1])][: len(keys)]
        owners, keys = owners[new], keys[new]
        edges = np.searchsorted(owners, np.r_[ids, np.iinfo(np.int64).max])
        out: dict[str, list] = {c: [] for c in ("shared", "tokens", "prefix", "set_key", "group_key")}
        for i, (doc, total) in enumerate(zip(ids.tolist(), size.tolist(), strict=True)):
            own = keys[edges[i] : edges[i + 1]]
            free = total - len(own)
            spare = total - -(-percent * total // 100)
            out["shared"].append(len(own))
            if not total or free > spare:
                for c in ("tokens", "prefix", "set_key", "group_key"):
                    out[c].append(None)
                continue
            prefix = own[: spare + 1 - free]
            out["tokens"].append(own.tobytes())
            out["prefix"].append(prefix.astype(np.int64))
            out["set_key"].append(str(doc) if free > 0 else md5(own.tobytes()).hexdigest())
            out["group_key"].append(str(doc) if free > 0 else f"{total} {md5(prefix.tobytes()).hexdigest()}")
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids),
                pa.array(size),
                pa.array(out["shared"], pa.int64()),
                pa.array(out["tokens"], pa.binary()),
                pa.array(out["prefix"], pa.list_(pa.int64())),
                pa.array(out["set_key"], pa.string()),
                pa.array(out["group_key"], pa.string()),
            ],
            names=["id", "size", "shared", "tokens", "prefix", "set_key", "group_key"],
        )

    given = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    return shared_keys(given, lambda batch: word_shingles(batch.column("text"), n), finish, SETS, True)


def _can_reach(percent: int) -> Column:
    """Whether two groups can reach the threshold if this is the first shingle
    they share: only the shared shingles from here on can be in both."""
    return F.expr(f"(100 + {percent}) * least(left, left2) >= {percent} * (size + size2)")


def _labelled(df: DataFrame, joined: DataFrame, column: str) -> DataFrame:
    found = joined.withColumnRenamed("id", column)
    return df.join(found, column, "left").withColumn("component", F.coalesce("component", column))


def _expanded(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Group pairs as pairs of their members; a group without further members
    is its own."""
    left = members.select("group", F.col("id").alias("a"))
    right = members.select(F.col("group").alias("group2"), F.col("id").alias("b"))
    return pairs.join(left, "group", "left").join(right, "group2", "left").select(
        F.coalesce("a", "group").alias("a"), F.coalesce("b", "group2").alias("b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets reach the threshold, compared exactly."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            columns = (batch.column(c).to_pylist() for c in ("size", "tokens", "size2", "tokens2"))
            for n1, t1, n2, t2 in zip(*columns, strict=True):
                both = len(np.intersect1d(np.frombuffer(t1, "<u8"), np.frombuffer(t2, "<u8"), assume_unique=True))
                keep.append(100 * both >= percent * (n1 + n2 - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = sets.select(F.col("id").alias("a"), "size", "tokens")
    b = sets.select(F.col("id").alias("b"), F.col("size").alias("size2"), F.col("tokens").alias("tokens2"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(reach, "a long, b long")
