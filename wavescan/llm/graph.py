"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavescan.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component): for every node of `links` (a, b), the smallest node it is connected with.

    Each step gives a node the smallest label among its neighbours' and then the label of that
    label, so long chains shorten by more than half. Labels only move towards the smallest
    node; the steps end when none moves. A hub's many links are pre-aggregated before each
    shuffle. Loops and repeated links change nothing; without links the result is empty.
    """
    links = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = links.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        moved = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        beyond = labels.select(F.col("node").alias("to"), F.col("component").alias("next"))
        labels = stored(moved.join(beyond, "to").select("node", F.least("to", "next").alias("component"), (F.least("to", "next") < F.col("old")).alias("moved")), "labels")
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
