"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of a link but the roots.

    ``links`` has the number columns ``a`` and ``b``.  Alternating star steps
    (Kiveris et al., 2014) point every node at ever smaller neighbours until all
    point at their root.  Each step finds the smallest neighbour by partial
    aggregation and joins it back, so a node with very many links isn't
    collected anywhere, and stores its result, so a lost executor costs one step.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct().checkpoint()
    before = None
    while True:
        count = edges.agg(F.count(F.lit(1)), F.sum(F.col("root").cast("decimal(38,0)"))).first()
        if count == before or not count[0]:
            return edges
        before = count
        # Larger neighbours point at the smallest node around.
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        edges = (both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        # A node and its smaller neighbours point at the smallest of them.
        edges = edges.checkpoint()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        edges = (edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node > root")
                 .unionByName(least.select("node", F.col("least").alias("root"))).distinct().checkpoint())
