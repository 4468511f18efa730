"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every linked node.

    ``links`` has bigint columns a and b.  Rounds alternate between hanging
    each node's larger and its smaller neighbours on the smallest of them,
    until every node hangs on its component's smallest; their number grows
    with the logarithm of the longest path.  Each round is written to the
    shared scratch folder.  Nodes without links are not returned.
    """
    edges = stored(_clean(links.select("a", "b")), "links")
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
                    .distinct())
        seen = mark
        # Every node hangs its larger neighbours on its smallest neighbour or itself ...
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        edges = stored(_clean(hung), "links")
        # ... then its smaller neighbours and itself on the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("to"))
        hung = edges.join(least, "a")
        edges = stored(_clean(hung.select(F.col("b").alias("a"), F.col("to").alias("b"))
                              .unionByName(least.select("a", F.col("to").alias("b")))), "links")


def _clean(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (links.where("a is not null and b is not null and a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
