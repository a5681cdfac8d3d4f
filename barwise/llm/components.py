"""Connected components of a link table, without collecting links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.tables import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each node's neighbours with the smallest id among them and itself."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a")


def component_labels(links: DataFrame) -> DataFrame:
    """Smallest node id reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self
    links don't matter. Returns (node, component) for every node that a link
    joins to another one. Rounds of two steps hang neighbours under their
    smallest known neighbour until only stars are left; each round is written
    to the shared folder.
    """
    clean = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, seen = stored(clean.distinct(), "links"), None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        # Each node passes its smallest neighbour to its larger neighbours.
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Each node and its smaller neighbours hang under the smallest of them.
        small = _with_smallest(large)
        hung = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(hung.select("e.*").where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
