"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.llm.workspace import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component): for every node of the links (a, b), the smallest node reachable from it.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Each round is two aggregations and joins; the number of rounds
    grows with the logarithm of the longest path. Every round is written to the shared folder.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = stored(links.where("a <> b").select(high, low).distinct(), "components-0")
    state, step = None, 0
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 31))).first()) != state:
        state, step = now, step + 1
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        upward = both.where("other > node").join(smallest, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = upward.groupBy("high").agg(F.min("low").alias("least"))
        downward = upward.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), "least")
        edges = stored(downward.unionByName(lowest).select("high", F.col("least").alias("low")).distinct(),
                       f"components-{step}")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
