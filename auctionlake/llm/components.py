"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.llm.common import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it.

    A node with many smaller neighbours gets the same link from each of them;
    repeats go before the next shuffle, so that no task receives them all.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a"), F.least("a", "low").alias("low"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("low").alias("a"), "b").filter("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("low"))
    near = (edges.join(least, "b").filter("a <> low")
            .select(F.col("low").alias("a"), F.col("a").alias("b")))
    return near.unionAll(least.select(F.col("low").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node with a link; component is the smallest id in reach.

    edges has bigint columns a and b; direction, repeats, nulls and self-links
    do not matter. The steps repeat until the links no longer change, which
    takes a number of rounds that grows with the logarithm of a component's
    size. No component is ever gathered in one place.
    """
    edges = edges.filter("a <> b").select(F.least("a", "b").alias("a"),
                                          F.greatest("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = staged(edges, "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).unionAll(
                edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
        before = state
        edges = _small_star(_large_star(edges))
