"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import pin


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``links`` (a, b).

    Every round takes the smallest component among the neighbours and then that component's own one,
    so paths shorten quickly. Components only ever fall, so an unchanged sum ends the search.
    """
    both = pin(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    found = pin(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                .select("node", F.least("node", "least").alias("component")), "components")
    total = None
    while True:
        near = (both.join(found, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        nearer = (found.join(near, F.col("node") == F.col("a"))
                  .select("node", F.least("component", "near").alias("component")))
        onward = found.select(F.col("node").alias("via"), F.col("component").alias("further"))
        found = pin(nearer.join(onward, F.col("component") == F.col("via"))
                    .select("node", F.least("component", "further").alias("component")), "components")
        before, total = total, found.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return found
