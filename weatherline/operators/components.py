"""Connected components of links between 64-bit ids, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherline.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node that it knows, until all nodes hang on their root. The
    number of links never grows, and the rounds grow with the logarithm of the
    longest chain. Links stay in tables; only their count and checksum are read.
    Ids compress so well that a table of many links looks small enough to
    broadcast, which would gather it in the driver: the joins are all by sorting.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        # Tables of their own, so that Spark can split the links of a hub in the joins.
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
        large = both.join(least.hint("merge"), "a").where("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(large.distinct(), "links")
        least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        small = links.join(least.hint("merge"), "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.union(least).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
