"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.workspace import materialise


def smallest_members(links: DataFrame) -> DataFrame:
    """``member`` and ``root``, the smallest member of its component, for links (``low``, ``high``).

    Alternates large-star and small-star steps: each points a node's neighbours
    at the smallest one around it, until every component is one star. The
    number of rounds grows with the logarithm of a component's size. Minima are
    combined before the shuffle, so a node with many links is no hot spot.
    """
    stars = materialise(links.select(F.col("high").alias("node"), F.col("low").alias("to")).where("node != to").distinct())
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        if not now[0]:
            break
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("_to"))
        least = least.select("node", F.least("node", "_to").alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        stars = materialise(small.unionByName(least.select("node", F.col("least").alias("to"))).distinct())
    roots = stars.select(F.col("to").alias("member"), F.col("to").alias("root")).distinct()
    return stars.select(F.col("node").alias("member"), F.col("to").alias("root")).unionByName(roots)
