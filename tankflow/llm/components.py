"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.llm.stages import settle


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of edges (a, b).

    Each round gives a node the least label among its neighbours and then that
    label's own label, so long chains take a logarithmic number of rounds.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = settle(both, "links")
    labels = settle(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels"
    )
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        joined = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        up = labels.select(F.col("node").alias("next"), F.col("component").alias("up"))
        moved = joined.join(up, "next").select("node", "old", F.least("next", "up").alias("component"))
        moved = settle(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels
