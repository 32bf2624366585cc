"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.llm.tables import kept

# Links are gathered in tasks of about so many, so that a short table of links isn't spread over many nearly empty files.
LINKS_PER_TASK = 20_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for each node of ``links`` (a, b).

    Two steps alternate until nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. This takes a number of rounds that grows with the logarithm
    of the component size. Neighbours are never gathered: minima are combined before the shuffle, and
    each round's links go to the checkpoint folder. Links to oneself or to a null are left out.
    """
    count = lambda rows: rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    state = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, count(state)
    while now != before:
        state = state.coalesce(1 + now[0] // LINKS_PER_TASK)
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        state = kept(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        before, now = now, count(state)
    nodes = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
