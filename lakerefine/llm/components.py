"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """(id, component): for every id in `edges` (a, b) the smallest id it is
    connected with.

    A distributed union-find by contraction: every node joins its smallest
    neighbour, edges are rewritten to the joined nodes, and those within one
    node go.  Stars, the usual shape of a group of copies, take one round and
    long chains a logarithmic number.  Each round reads written tables only.
    """
    rest = staged(_between(edges, "a", "b"), "edges")
    labels = None
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = staged(
            both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("parent")),
            "parents",
        )
        to_a = parents.select(F.col("id").alias("a"), F.col("parent").alias("x"))
        to_b = parents.select(F.col("id").alias("b"), F.col("parent").alias("y"))
        rest = staged(_between(rest.join(to_a, "a").join(to_b, "b"), "x", "y"), "edges")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            onward = parents.withColumnRenamed("id", "component")
            labels = labels.join(onward, "component", "left").select(
                "id", F.coalesce("parent", "component").alias("component")
            )
    if labels is None:
        return rest.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels


def _between(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges between different nodes, the smaller first."""
    return edges.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
