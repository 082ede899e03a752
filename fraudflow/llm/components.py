"""Connected components of an edge table with long node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow.session import ensure_checkpoint_dir


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Every neighbour (or every larger one) of a node points to the node's smallest neighbour.

    ``edges`` has (u, v).  The smallest neighbour comes from an aggregation
    and a join, which Spark can split when one node has very many edges.
    """
    lowest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    joined = edges.join(lowest, "u")
    if larger_only:
        joined = joined.where(F.col("v") > F.col("u"))
        return joined.select(F.col("v").alias("u"), F.col("low").alias("v"))
    own = lowest.select("u", F.col("low").alias("v"))
    return joined.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(own)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node on an edge.

    Takes edges (a, b) of longs; loops and repeated edges are harmless, and
    an edge with a null end is ignored.  Alternates two star steps: first
    larger neighbours, then smaller ones, are pointed at a node's smallest
    neighbour.  The edges become stars around each component's smallest node
    in a number of rounds that grows with the logarithm of the node count.
    Each round is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    down = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _point_to_smallest(both, larger_only=True).where(F.col("u") != F.col("v")).distinct()
        down = (
            _point_to_smallest(large, larger_only=False)
            .where(F.col("u") != F.col("v"))
            .distinct()
            .checkpoint()
        )
        # The edge set as a count and two order-free sums of hashes.
        now = down.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
            F.sum(F.hash("v", "u").cast("long")),
        ).first()
        if now == mark:
            break
        mark = now
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
