"""Connected components of an edge table, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.llm.scratch import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    """Pairs (u, v) with the smallest v of each u beside them.

    The minima are written first. Both sides of the join are then shuffled for
    it alone, which lets adaptive execution split the rows of a hot node.
    """
    low = stored(pairs.groupBy("u").agg(F.min("v").alias("low")), "lowest")
    return pairs.join(low, "u")


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component is its smallest node.

    Alternates two steps until nothing changes: every node passes its lowest
    neighbour to its higher neighbours, then to its lower ones. Each round
    leaves at most as many edges as before and flattens the graph towards
    stars around the lowest nodes. Null ends and loops are ignored.
    """
    links = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(f"{a} IS NOT NULL AND {b} IS NOT NULL AND {a} <> {b}").distinct(), "edges")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v")).distinct()
        seen = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = stored(_lowest(both).where("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
                    .distinct(), "up")
        down = _lowest(up)
        links = stored(down.select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                   F.col("low").alias("v")).distinct(), "down")
