"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``edges``; ``root`` is the smallest node reachable.

    Each pass gives a node the smallest root among its neighbours, then follows that root's own
    root, so long chains shorten geometrically.  Minima are combined before the shuffle and joins
    on a node with many edges are plain equi-joins that adaptive execution can split.  Each pass is
    checkpointed, so a lost executor costs at most one pass.  No edges give no rows.
    """
    links = edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
    links = cut_lineage(links.union(links.select("other", "node")).where("node != other").distinct())
    roots = cut_lineage(links.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root")))
    while True:
        near = (
            links.join(roots.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("root").alias("near"))
        )
        nearest = roots.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("via"))
        over = roots.select(F.col("node").alias("via"), F.col("root").alias("jump"))
        after = cut_lineage(nearest.join(over, "via").select("node", "before", F.least("via", "jump").alias("root")))
        changed = after.where("root != before").limit(1).count()
        roots = after.select("node", "root")
        if not changed:
            return roots
