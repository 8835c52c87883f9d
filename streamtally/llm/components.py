"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import stored


def connected_components(pairs: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of a pair; a component is named by its smallest node.

    Each round a node takes the smallest name among its own and its neighbours',
    then the name that this node has itself, which halves long chains. Only sums of
    neighbours' names are shuffled, so a node with very many neighbours is combined
    before it reaches one task. Rounds end when no name changes.
    """
    links = stored(pairs.select(F.col(left).alias("node"), F.col(right).alias("peer"))
                   .union(pairs.select(right, left)).where("node is not null and peer is not null").distinct())
    names = stored(links.groupBy("node").agg(F.min("peer").alias("peer"))
                   .select("node", F.least("node", "peer").alias("component"), F.lit(True).alias("moved")))
    while names.where("moved").limit(1).count():
        plain = names.select("node", "component")
        heard = links.join(plain.withColumnRenamed("node", "peer"), "peer").groupBy("node").agg(
            F.min("component").alias("heard"))
        near = plain.join(heard, "node").select("node", F.least("component", "heard").alias("near"), "component")
        far = plain.select(F.col("node").alias("near"), F.col("component").alias("far"))
        names = stored(near.join(far, "near", "left").select(
            "node", F.least("near", "far").alias("component"),
            (F.least("near", "far") < F.col("component")).alias("moved")))
    return names.select("node", "component")
