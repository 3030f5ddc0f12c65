"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.session import enable_checkpoints


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (a, b) with the smallest node it can reach.

    Alternates two rewritings of the link table: each node's larger neighbours,
    then its smaller ones, are linked to the smallest node seen.  The table
    shrinks to one star per component in a number of steps that grows with the
    logarithm of the graph's size.  Each step is cut from its lineage with a
    reliable checkpoint.  Returns (node, component); the smallest node of each
    component is included.  An empty table gives an empty result.
    """
    enable_checkpoints(links.sparkSession)
    edges, before = links.select("a", "b").where("a <> b").distinct().checkpoint(), None
    while True:
        edges = _to_smallest(edges, both_ways=True)
        edges = _to_smallest(edges, both_ways=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to the smallest node among a node and its neighbours:
    those above the node (`both_ways`), or those below it and the node itself."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if both_ways:
        near = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        out = near.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        out = (down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
               .union(least.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return out.where("a <> b").distinct()
