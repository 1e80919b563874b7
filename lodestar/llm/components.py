"""Connected components of an edge table, by joins that shrink every component to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, from edges ``a`` and ``b``.

    Nodes are whole numbers; only nodes that an edge joins to another one are
    returned. Rounds alternate two steps: each node hands its larger neighbours to
    the smallest one, then its smaller ones. Their number grows with the logarithm
    of the nodes. Each round is stored, so a lost executor costs one round at most.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges, before = small.select("e.*").where("a != b").distinct().checkpoint(), state
