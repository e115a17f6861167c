"""Groups of products that are bought together, by modularity.

Two codes are linked by the number of baskets that hold both. Baskets are read
once, to count the links; there are at most as many as pairs of codes, however
many baskets there are. Codes move to the group that gains most, in
rounds; then groups move as wholes, until the grouping no longer gets better.
At last single codes may leave the group that they were merged into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.enrich import is_sale
from retailflow.plans.accounts import account_lines
from retailflow.session import saved

#: A round that improves modularity by less ends a level, and a level that does ends the search.
LEAST_GAIN = 1e-4
MOST_ROUNDS = 30


def _modularity(near: DataFrame, groups: DataFrame, totals: DataFrame, links: float) -> float:
    """Of `groups` (node, group) with `near` (node, group, weight) and `totals` (group, degree); `links` is the weight of all links."""
    inside = near.join(groups.select("node", "group"), ["node", "group"]).agg(F.sum("weight") / 2).first()[0]
    return inside / links - totals.agg(F.sum((F.col("degree") / (2 * links)) ** 2)).first()[0]


def _move(linked: DataFrame, nodes: DataFrame, links: float, quality: float, start: DataFrame | None = None) -> tuple[DataFrame, float]:
    """node and group of the best grouping found from `start` (node, group), or else from each node alone, and its modularity.

    `linked` has node, other and weight: each link in both directions, and for each node itself with
    `own`, twice the weight of the links within it. `nodes` has node, degree and own.
    Only half of the nodes may move in a round, as neighbours that move at once could swap places forever.
    """
    groups = (nodes.join(start, "node") if start else nodes.withColumn("group", F.col("node"))).select("node", "group", "degree", "own")
    best, idle = groups, 0
    for turn in range(MOST_ROUNDS):
        near = saved(linked.join(groups.select(F.col("node").alias("other"), "group"), "other")
                     .groupBy("node", "group").agg(F.sum("weight").alias("weight")), "product-links")
        totals = groups.groupBy("group").agg(F.sum("degree").alias("degree"))
        if turn:
            now = _modularity(near, groups, totals, links)
            idle = 0 if now > quality + LEAST_GAIN else idle + 1
            if now > quality:
                best, quality = groups, now
            if idle == 3:
                break
        stays = F.col("near.group") == F.col("groups.group")
        weight = F.col("weight") - F.when(stays, F.col("own")).otherwise(0)
        others = F.col("totals.degree") - F.when(stays, F.col("groups.degree")).otherwise(0)
        gain = F.round(weight - F.col("groups.degree") * others / (2 * links), 6)
        choice = (near.alias("near").join(groups.alias("groups"), F.col("near.node") == F.col("groups.node"))
                  .join(totals.alias("totals"), F.col("near.group") == F.col("totals.group"))
                  .groupBy("groups.node", F.col("groups.group").alias("old"), "groups.degree", "own")
                  .agg(F.max(F.struct(gain.alias("gain"), stays.alias("stays"), F.col("near.group").alias("group"))).alias("best")))
        moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        groups = saved(choice.select("node", F.when(moves, F.col("best.group")).otherwise(F.col("old")).alias("group"), "degree", "own"), "product-groups")
    return best.select("node", "group"), quality


def _links(baskets: DataFrame) -> DataFrame:
    """node, other and weight (baskets with both) of each two linked codes in both directions, and each linked code itself with 0."""
    items = baskets.select(F.col("InvoiceNo").alias("basket"), F.col("StockCode").alias("node")).distinct()
    pairs = saved(items.join(items.withColumnRenamed("node", "other"), "basket").filter("node < other")
                  .groupBy("node", "other").agg(F.count(F.lit(1)).alias("weight")), "product-pairs")
    both = pairs.union(pairs.select("other", "node", "weight"))
    return saved(both.union(both.select("node", "node", F.lit(0).cast("bigint")).distinct()), "product-links")


def _nodes(linked: DataFrame) -> DataFrame:
    own = F.when(F.col("node") == F.col("other"), F.col("weight")).otherwise(0)
    return saved(linked.groupBy("node").agg(F.sum("weight").alias("degree"), F.sum(own).alias("own")), "product-nodes")


def product_groups(baskets: DataFrame) -> DataFrame:
    """StockCode, community and codes for every code that shares a basket with another.

    `baskets` has InvoiceNo and StockCode; repeated rows change nothing. A
    community is named by its first code in binary order.
    """
    linked = _links(baskets)
    nodes = _nodes(linked)
    links = (nodes.agg(F.sum("degree")).first()[0] or 0) / 2
    codes = linked, nodes
    found, quality = nodes.select(F.col("node").alias("StockCode"), F.col("node").alias("group")), -1.0
    while links:
        groups, better = _move(linked, nodes, links, quality)
        if better <= quality + LEAST_GAIN:
            break
        quality = better
        found = saved(found.join(groups.withColumnRenamed("group", "next"), found["group"] == groups["node"]).select("StockCode", F.col("next").alias("group")), "product-groups")
        others = groups.select(F.col("node").alias("other"), F.col("group").alias("other_group"))
        linked = saved(linked.join(groups, "node").join(others, "other").groupBy(F.col("group").alias("node"), F.col("other_group").alias("other"))
                       .agg(F.sum("weight").alias("weight")), "product-links")
        nodes = _nodes(linked)
    if links:
        found, _ = _move(*codes, links, quality, found.withColumnRenamed("StockCode", "node"))
        found = found.withColumnRenamed("node", "StockCode")
    names = found.groupBy("group").agg(F.min("StockCode").alias("community"), F.count(F.lit(1)).alias("codes"))
    return found.join(names, "group").select("StockCode", "community", "codes")


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products that trade accounts buy together."""
    return product_groups(account_lines(spark, data_dir).filter(is_sale()).select("InvoiceNo", "StockCode"))
