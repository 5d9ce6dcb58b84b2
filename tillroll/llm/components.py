"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of the component of every node that has an edge: columns node, component.

    ``edges`` has columns a and b. Every node takes the smallest label among its
    neighbours and then the label of that label, until nothing changes, so chains
    shorten by more than half each time.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct())
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("other")), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("other").alias("other"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "other").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("next"))
        stepped = written(
            lower.join(jump, "lower", "left").select(
                "node", F.col("component").alias("before"), F.least("lower", F.coalesce("next", "lower")).alias("component")
            )
        )
        labels = stepped.select("node", "component")
        if stepped.filter("before != component").isEmpty():
            return labels
