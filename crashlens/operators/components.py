"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id) of every node of the links
    ``a``, ``b``.

    Each round merges every node into the neighbour with the smallest hash, so
    about half of the nodes go and even long chains take few rounds.  Nothing
    is collected; each round is a stored table.
    """
    links = staged(links.filter("a <> b").distinct(), "components")
    nodes = None
    while links.take(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("id"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(rank("b")), F.min(rank("a"))).alias("least"))
        parents = staged(least.select("node", F.col("least.id").alias("parent")), "components")
        if nodes is None:
            nodes = parents.select(F.col("node").alias("id"), "parent")
        else:
            moved = nodes.join(parents, nodes.parent == parents.node, "left")
            nodes = staged(moved.select("id", F.coalesce(parents.parent, nodes.parent).alias("parent")), "components")
        ends = [parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_parent")) for c in "ab"]
        merged = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b"))
        links = staged(merged.filter("a <> b").distinct(), "components")
    if nodes is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = staged(nodes.groupBy("parent").agg(F.min("id").alias("component")), "components")
    return nodes.join(smallest, "parent").select("id", "component")
