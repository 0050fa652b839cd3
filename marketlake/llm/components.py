"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) per node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    In each round every node takes the smallest name among its own, its neighbours' and the one that its
    name itself goes by, so chains shrink by half at least. Rounds stop when no name changes. The
    minimum over neighbours is pre-aggregated, so a node with very many links meets no single task.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    names = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = (
            both.join(names, both["b"] == names["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = names.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        root = names.select(F.col("node").alias("component"), F.col("component").alias("root"))
        moved = materialize(
            lower.join(root, "component", "left").select("node", "old", F.least("component", "root").alias("component"))
        )
        names = moved.select("node", "component")
        if moved.filter("component < old").isEmpty():
            return names
