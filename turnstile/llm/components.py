"""Connected components of a large graph by repeated joins, with no group of neighbours held in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import settle


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (node, other) with the smallest of itself and its neighbours."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def connected(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph: (node, component), the component named by its smallest node.

    ``edges`` has two columns of one ordered type; self-loops and nulls are
    ignored, so nodes without an edge to another node are not in the result.

    Alternating star steps: each node first hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Both steps are a minimum per
    node and a join, and the number of steps grows with the logarithm of the
    longest path.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links, before = settle(links.distinct(), "links"), None
    while True:
        both = links.union(links.select("other", "node"))
        large = both.join(_point_to_least(both), "node").where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")
        )
        large = settle(large.distinct(), "links")
        small = large.join(_point_to_least(large), "node").select(
            F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")
        )
        links = settle(small.where("node != other").distinct(), "links")
        now = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(node, other) as decimal(38, 0)))")).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.select("node", F.col("other").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
