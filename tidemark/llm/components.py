"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has the columns ``a`` and ``b``; the result has ``id`` and
    ``component``. Each round takes the least label among an id's neighbours
    and then the label of that label, so chains shorten by half or more.
    Links never leave the executors. No links give an empty result.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), "labels")
    while True:
        seen = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(seen, labels.id == seen.a).select("id", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        found = staged(
            nearer.join(jump, nearer.next == jump.via, "left").select("id", F.least("next", "beyond").alias("component"), F.col("component").alias("before")),
            "labels",
        )
        labels = found.select("id", "component")
        if found.filter("component < before").isEmpty():
            return labels
