"""Connected components of a graph that is never in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest member that each node of ``edges`` (a, b: long) can reach, as (node, root).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each round is
    written to shared storage; the number of rounds grows with the logarithm of
    the longest path.
    """
    pairs = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    seen = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        pulled = larger.join(lowest, "a")
        pairs = saved(pulled.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low")).distinct(), "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
