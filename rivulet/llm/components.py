"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.working import join_groups, write_table


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.select(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _lowest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each node, or the node itself where that is smaller."""
    low = edges.groupBy("node").agg(F.min("root").alias("low"))
    return low.select("node", F.least("node", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (columns ``a`` and ``b``, long ids).

    ``component`` is the smallest id reachable.  Alternating star contraction: each pass hangs the
    neighbours of a node under its smallest neighbour, first the larger ones, then the smaller
    ones, until every component is one star.  Passes use minima and joins that Spark can split, so a node with very many
    links is never gathered in one task.  Links with a null end and self-links are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges = write_table(edges, "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = (join_groups(both, _lowest(both), "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        joined = join_groups(larger, _lowest(larger), "node")
        smaller = joined.select(F.explode(F.array(
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
            F.struct(F.col("node"), F.col("low").alias("root")))).alias("e")).select("e.*")
        edges = write_table(smaller.where("node <> root").distinct(), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    stars = edges.select("node", F.col("root").alias("component"))
    return stars.union(edges.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())
