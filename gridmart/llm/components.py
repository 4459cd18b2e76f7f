"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of links, root being the smallest node that
    can be reached. Repeated links and links of a node to itself are harmless.

    Each round a node takes the smallest label among its neighbours and then
    the label of that label, so labels travel twice as far each round. Rounds
    are written as tables, so a lost executor costs one round at most.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = both.union(both.select(F.col("other"), F.col("node"))).distinct()
    edges = stored(both, "component-links")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "component-labels")
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("root").alias("near"))
        )
        hooked = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        far = labels.select(F.col("node").alias("next"), F.col("root").alias("far"))
        step = stored(
            hooked.join(far, "next").select("node", F.least("next", "far").alias("root"), (F.least("next", "far") < F.col("root")).alias("moved")),
            "component-labels",
        )
        labels = step.select("node", "root")
        if step.where("moved").isEmpty():
            return labels
