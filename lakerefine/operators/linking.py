"""Probable duplicate venues: ids linked by a shared phone or website.

Links form a bipartite graph between ids and contact tokens.  Its connected
components are found by min-label propagation with pointer jumping: each
round, every token takes the smallest label among its ids, every id takes
the smallest label among its tokens, and then the label of its label.  A
round is three joins and two aggregations; the labels are checkpointed after
each round so the lineage stays short, and rounds stop when no label
changes.  Jumping lets a small label cross a long chain of ids in a number
of rounds that grows with the logarithm of the chain's length rather than
with the length itself.  A token shared by a huge number of ids is a single
aggregation key, which Spark combines map-side.  The labels are written before
they are joined back: against a plain scan, adaptive execution can split the
rows of such a token over many tasks, against an aggregate it cannot.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.session import new_scratch_path, scratch_root
from lakerefine.sources.tables import stage


def contact_tokens(rows: DataFrame, columns: Sequence[str] = ("phone", "website_url"), id_col: str = "id") -> DataFrame:
    """Distinct (id, token) links; null and empty values never link."""
    parts = []
    for c in columns:
        parts.append(
            rows.where(F.col(id_col).isNotNull() & F.col(c).isNotNull() & (F.col(c) != ""))
            .select(F.col(id_col).alias("id"), F.concat(F.lit(f"{c}:"), F.col(c)).alias("token"))
        )
    links = parts[0]
    for p in parts[1:]:
        links = links.unionByName(p)
    return links.distinct()


def connected_components(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(id, component) for every id of the links; the component is the
    smallest id reachable through shared tokens.  Rounds go on until no label
    changes; with `max_rounds`, needing more is an error."""
    spark = links.sparkSession
    scratch_root(spark)
    links = links.checkpoint()
    labels = links.select("id").distinct().select("id", F.col("id").alias("label")).checkpoint()
    for _ in itertools.count() if max_rounds is None else range(max_rounds):
        token_label = stage(
            links.join(labels, "id").groupBy("token").agg(F.min("label").alias("label")), new_scratch_path(spark, "token-labels")
        )
        spread = links.join(token_label, "token").groupBy("id").agg(F.min("label").alias("label"))
        # A label is an id of the same component, so its own label is a valid
        # label too; taking it halves the distance a small label still has to
        # travel along a chain.
        hop = spread.select(F.col("id").alias("label"), F.col("label").alias("_hop"))
        new = (
            spread.join(hop, "label", "left")
            .select("id", F.least("label", F.coalesce("_hop", "label")).alias("label"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old"))
        if changed.limit(1).count() == 0:
            return new
        labels = new
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """One row per id whose component has two or more ids: id, group_id
    (the component's smallest id) and group_size."""
    comps = connected_components(contact_tokens(rows))
    sizes = stage(
        comps.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")), new_scratch_path(rows.sparkSession, "group-sizes")
    )
    return (
        comps.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("id", F.col("label").alias("group_id"), "group_size")
    )
