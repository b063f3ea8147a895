"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.session import reuse


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node and component, which
    is the smallest node reachable.

    ``links`` has columns a and b; either direction is enough, and repeats do
    no harm.  Each round takes the smallest label among a node's neighbours and
    then that label's own label, so long chains shrink quickly.  Links and
    labels stay distributed; only the number of changes comes to the driver.
    """
    links = reuse(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct())
    labels = reuse(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        nearest = links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("nearest"))
        hooked = reuse(labels.join(nearest, labels["node"] == nearest["a"]).select(
            "node", F.least("label", "nearest").alias("label"), F.col("label").alias("before")))
        further = hooked.select(F.col("node").alias("at"), F.col("label").alias("beyond"))
        jumped = reuse(hooked.join(further, hooked["label"] == further["at"]).select(
            "node", F.least("label", "beyond").alias("label"), "before"))
        labels = jumped.select("node", "label")
        if jumped.filter("label != before").isEmpty():
            return labels.withColumnRenamed("label", "component")
