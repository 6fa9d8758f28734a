"""Connected components of a graph that is larger than any one machine.

Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014)
until every node points at the smallest node of its component. Each step is one
grouped minimum and one join on the node, so a node with very many neighbours
is split like any other skewed join key. Every pass is written to the session's
shared checkpoint folder, which keeps the plan short and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to its smallest one."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionByName(turned) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = near.join(lowest, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select("a", F.col("m").alias("b")))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` to ``node``, ``component``: the smallest node it reaches.

    Nodes may be of any type that sorts. Repeated edges, loops and edges with a
    null end are harmless; an empty input gives an empty result.
    """
    edges = edges.where("a != b").select("a", "b").distinct().checkpoint()
    seen = None
    while True:
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            break
        seen = state
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
