"""Connected components of a link table by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node reachable.

    Each round gives a node the smallest label around it, then the label of that
    label, so that long chains shorten by half.  Labels are checkpointed every
    round; only the number of changed labels reaches the driver.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")).checkpoint()
    while True:
        around = (
            both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("near")).agg(F.min("root").alias("low"))
        )
        lower = (
            labels.join(around, F.col("node") == F.col("near"))
            .select("node", F.col("root").alias("old"), F.least("root", "low").alias("root"))
            .checkpoint()
        )
        jump = lower.select(F.col("node").alias("at"), F.col("root").alias("next"))
        labels = (
            lower.join(jump, F.col("root") == F.col("at"))
            .select("node", "old", F.least("root", "next").alias("root"))
            .checkpoint()
        )
        if labels.where("root < old").isEmpty():
            return labels.select("node", "root")
