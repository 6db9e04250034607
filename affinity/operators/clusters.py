"""Connected groups of rows that are linked in pairs.

Alternates two steps until nothing changes: link every larger neighbour of a node to the
smallest node around it, then link every smaller neighbour to the smallest one.  Chains
shrink geometrically and no neighbourhood is ever collected.  Every round is checkpointed
in the shared folder, so lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: root is the smallest node reachable.

    Loops and repeated links are harmless, and links with a NULL end are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = state
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        edges = around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
