"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.session import stage


#: Up to this many link ends are connected in one task, as shuffles would take longer than the work.
SMALL = 100_000


def connect(links: DataFrame, a: str, b: str) -> DataFrame:
    """Name each linked node's component by its smallest member: node, component.

    Every round gives a node the smallest name among its neighbours and then that name's own
    name, so names travel ever further; it ends when none changes. Each round's names are a
    written table, so a lost executor costs one round's work at most.
    """
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    ends = stage(ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other"))), "links")
    if ends.count() <= SMALL:
        ends = ends.coalesce(1)
    names = stage(ends.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        heard = ends.join(names.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("heard"))
        nearer = names.join(heard, "node").select("node", F.col("component").alias("before"), F.least("component", "heard").alias("near"))
        further = names.select(F.col("node").alias("near"), F.col("component").alias("far"))
        renamed = nearer.join(further, "near", "left").select("node", "before", F.least("near", "far").alias("component"))
        renamed = stage(renamed, "components")
        names = renamed.select("node", "component")
        if renamed.where("component != before").isEmpty():
            return names
