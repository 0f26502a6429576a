"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from restock.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    Alternates two steps until nothing changes: every node links its larger neighbours
    to its smallest neighbour, then every node links all its smaller neighbours to the
    smallest of them.  Both keep the components and flatten the graph into stars, in a
    number of rounds that grows with the logarithm of the longest path.  A node's
    neighbours are only ever aggregated and joined, never collected.

    Null ends and links from a node to itself are ignored; repeated links do no harm.
    """
    edges, before = _written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    while True:
        edges, now = _written(_link_smaller(_link_larger(edges)))
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _written(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The edges as a stored table, with their number and a checksum taken while writing."""
    seen = Observation()
    table = stored(edges.observe(seen, F.count("*").alias("edges"),
                                 F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("checksum")))
    return table, seen.get
