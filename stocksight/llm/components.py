"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node id) for every node of the links (a, b).

    Each step gives a node the smallest label among itself and its neighbours,
    then the label of that label, so that long chains shorten quickly. Steps
    end when no label changes.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels"
    )
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy(F.col("a").alias("at"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, labels["node"] == near["at"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("low")
        )
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("lowest"))
        step = stored(
            lower.join(jump, "low").select("node", F.least("low", "lowest").alias("component"), "old"), "labels"
        )
        labels = step.select("node", "component")
        if step.where(F.col("component") != F.col("old")).isEmpty():
            return labels
