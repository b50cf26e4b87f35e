"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node on an edge (a, b); the component is its smallest node.

    Every node is linked to the smallest node around it, first for its larger
    neighbours and then for its smaller ones, until the links are stars. Each
    round aggregates before it joins and writes its links to the shared folder.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    while True:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large_star = stored(larger.distinct(), "large-stars")
        smallest = large_star.groupBy("node").agg(F.min("root").alias("least"))
        joined = large_star.join(smallest, "node")
        small_star = joined.select("node", F.col("least").alias("root")).union(
            joined.select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        new = stored(small_star.where("node <> root").distinct(), "links")
        if _sum(new) == _sum(links):
            return new.select("node", F.col("root").alias("component")).union(
                new.select("root", "root").distinct()
            )
        links = new


def _sum(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
