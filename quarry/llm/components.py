"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a, b) can reach, as (node, component).

    Every round takes the smallest label among a node's neighbours and then
    the label of that label, so long chains shorten by half or more.  The
    loop ends when no label changes.  No edges give no rows.
    """
    both = keep(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                  .select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        seen = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        new = keep(seen.join(jump, "via").select("node", "old", F.least("via", "next").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("old != component").isEmpty():
            return labels
