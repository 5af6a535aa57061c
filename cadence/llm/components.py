"""Connected components of a graph given by its links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for the nodes of ``links``.

    ``links`` has the columns ``a`` and ``b``.  Each round every node takes the smallest label
    among its neighbours and then the label of that label, so long chains halve with every
    round.  The labels are written after every round.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                    .select("node", F.least("node", "label").alias("label")), "labels")
    while True:
        heard = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "label")
        old = labels.select("node", "label", F.col("label").alias("before"))
        least = (old.unionByName(heard, allowMissingColumns=True).groupBy("node")
                 .agg(F.min("label").alias("label"), F.max("before").alias("before")))
        known = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = stored(least.join(known, "label")
                        .select("node", F.least("label", "further").alias("label"), "before"), "labels")
        if labels.where("label <> before").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
