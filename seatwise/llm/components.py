"""Connected components of an edge table, by alternating star contractions.

Each round links every node to the smallest node it has seen, first through
its larger neighbours and then through its smaller ones (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014). The edge table
never leaves the cluster, and the rounds grow with the logarithm of the size
of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.tables import written


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"),
                                                           F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node;
    ``component`` is the smallest node reachable. Edges with a null end, loops
    and repeated edges change nothing."""
    links = written(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct(), "links")
    seen = _fingerprint(links)
    while seen[0]:
        links = written(_small_star(_large_star(links)), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    low = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(low)
