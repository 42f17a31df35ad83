"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named after its smallest node.

    Every node points to the smallest node that it or a neighbour points to, then to
    where that one points, until nothing changes. Only minima of neighbours are
    shuffled, so a node with very many links is no burden.
    """
    both = stored(spark, links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    nodes = stored(spark, both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component")
    ), "components")
    while True:
        near = (
            both.join(nodes, both["b"] == nodes["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        nearer = nodes.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        targets = nodes.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = nearer.join(targets, "next", "left").select(
            "node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") < F.col("component")).alias("moved")
        )
        moved = stored(spark, moved, "components")
        nodes = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return nodes
