"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandseries.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has the columns ``a`` and ``b`` (long, not null, in any order).
    Returns ``node`` and ``component``; nodes without a link to another node are
    absent, and an empty table gives an empty result.

    Alternates the large-star and small-star steps: every node points its larger
    neighbours, then its smaller ones, at the smallest node it knows, until
    nothing moves. The links stay distributed, and their number never grows. Each step
    is saved, so it runs once, and no table is sent to all executors by way of the driver.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        edges = saved(_small_star(saved(_large_star(edges), "large-star")), "small-star")
        before, state = state, _state(edges)
        if state == before or not state[0]:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the links, to see whether a step moved any."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.join(lowest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    # The link to the smallest neighbour stays; every other neighbour is linked to that one instead.
    return (edges.join(lowest.hint("merge"), "a")
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
            .distinct())
