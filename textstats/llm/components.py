"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes. The first links every larger
neighbour of a node to the smallest node around it, the second does the same
for the smaller neighbours, so each component ends as a star around its
smallest node. The number of rounds grows with the logarithm of the longest
chain, no node's neighbours are ever gathered into one row, and each round is
written to the shared checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.session import materialize


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _nearest(links: DataFrame) -> DataFrame:
    """For each node, the smallest of its neighbours."""
    return links.groupBy("node").agg(F.min("root").alias("nearest"))


def components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``node`` and ``root`` for every node that has a link: the smallest node reachable from it.

    Links have no direction; repeats, nulls and links of a node to itself don't matter.
    """
    larger, smaller = F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    links = materialize(links.where(F.col(left) != F.col(right)).select(larger, smaller).distinct())
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("root", "node"))
        around = both.join(_nearest(both), "node").where("root > node")
        large = around.select(F.col("root").alias("node"), F.least("node", "nearest").alias("root")).distinct()
        around = large.join(_nearest(large), "node")
        small = around.select("node", F.col("nearest").alias("root")).union(
            around.select(F.col("root").alias("node"), F.col("nearest").alias("root"))).where("node != root")
        links = materialize(small.distinct())
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.union(links.select("root", "root").distinct())
