"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import checkpointed, join_per_key


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the least node among them, the node included."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    joined = join_per_key(edges, least, "u")
    return joined.select("u", "v", F.least("least", "u").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """Columns ``id``, ``component`` (least id reachable) of every node that has a link.

    ``edges`` has two id columns; direction, repeats and links of a node with
    itself don't matter. The method alternates two steps: each node links its
    larger neighbours to its least neighbour, then its smaller ones. Trees of
    links flatten to stars in about log(size) rounds, and the number of links
    never grows. Each round is checkpointed in the shared folder.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = checkpointed(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                         .where("u > v").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_least_neighbour(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        small = _least_neighbour(large)
        links = checkpointed(
            small.select("u", F.col("least").alias("v"))
            .unionByName(small.select(F.col("v").alias("u"), F.col("least").alias("v")))
            .where("u > v").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
