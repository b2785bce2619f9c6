"""Connected components by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and itself.

    The large star moves the neighbours above a node, the small star those
    below it and the node itself.  Minima are combined before the shuffle.
    """
    if large:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = edges.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (``node``, ``root``) of every node that isn't its component's smallest.

    ``edges`` has two columns of numbers.  Nulls and loops are ignored, and
    repeated edges count once.  Each round is written to the checkpoint
    folder, so a lost executor does not set the search back.
    """
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
             .distinct().checkpoint())
    seen = None
    while True:
        edges = _star(_star(edges, large=True), large=False).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return edges.toDF("node", "root")
        seen = now
