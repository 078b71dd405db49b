"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `component` for every node that has a link; the component is its smallest node.

    `links` holds columns `a` and `b` (bigint); direction and repeats do not matter.  Every
    pass gives each node the smallest label among its neighbours and then the label of that
    label, so a chain of n nodes takes about log n passes.  Each pass is written to shared
    storage, and no join is broadcast: only whether labels changed comes to the driver."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = staged(both.distinct(), "component-links")
    first = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_least"))
    labels = staged(first.select("node", F.least("node", "_least").alias("component")), "component-labels")
    while True:
        offers = (
            both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("_offer"))
        )
        hop = labels.join(offers.hint("merge"), "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_offer").alias("_via")
        )
        ahead = labels.select(F.col("node").alias("_via"), F.col("component").alias("_ahead"))
        passed = staged(
            hop.join(ahead.hint("merge"), "_via").select("node", "_old", F.least("_via", "_ahead").alias("component")),
            "component-labels",
        )
        labels = passed.select("node", "component")
        if passed.filter("_old <> component").isEmpty():
            return labels
