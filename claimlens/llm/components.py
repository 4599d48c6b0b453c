"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each node ``u`` at the smallest node next to it.

    ``larger_only`` moves the neighbours above ``u``; else those below it and ``u`` itself.
    """
    if larger_only:
        near = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = near.groupBy("u").agg(F.min(F.least("u", "v")).alias("_least"))
    moved = near.join(least, "u")
    if larger_only:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("_least").alias("v")).distinct()
    return moved.select(F.col("v").alias("u"), F.col("_least").alias("v")).union(least.select("u", F.col("_least").alias("v"))).where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the links ``u``, ``v``.

    Alternates the two star steps until the links stop changing, which takes
    about as many rounds as the logarithm of the longest path.  Each round is a
    written table.  Nodes without links are not in the result.
    """
    now = stored(links.where("u != v").select("u", "v").distinct(), "links")
    seen = None
    while True:
        # Equal sets of links have equal counts and hash sums.
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        now = stored(_to_smallest(_to_smallest(now, True), False), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
