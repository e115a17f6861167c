"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.tables import saved


def _stars(edges: DataFrame, kept: str) -> DataFrame:
    """Connect the neighbours of every node to the smallest of them and the node (a > b in all results)."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.filter(kept).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked if kept != "true" else linked.union(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of `edges` (a, b: long).

    Alternates large-star and small-star steps, each of which moves edges
    towards the smallest node of a neighbourhood, until nothing changes. Edges
    of a node to itself keep it in the result; null ends are dropped.
    """
    edges = saved(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna().distinct(), "edges")
    alone = edges.filter("a = b").select("a")
    stars = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        large = _stars(both, "b > a").filter("a != b").distinct()
        stars = saved(_stars(large, "true").filter("a != b").distinct(), "stars")
        # Sums of hashes as decimals: equal for equal sets of edges.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(stars.select("b", "b")).union(alone.select("a", "a")).groupBy("node").agg(F.min("component").alias("component"))
