"""Connected components of large graphs by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.session import materialize


def toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step on edges ``a`` > ``b``: neighbours are linked to the smallest node next to a common node.

    With ``larger_only``, each node hands its smallest neighbour (or itself)
    to its larger neighbours; otherwise to itself and its smaller ones.
    """
    if larger_only:
        near = edges.select(F.col("b").alias("u"), F.col("a").alias("v")).union(edges.select("a", "b"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    smallest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = near.join(smallest, "u")
    if larger_only:
        moved = linked.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an edge.

    ``edges`` has two columns of one sortable type; direction, repeats and
    loops don't matter. Rounds of two star steps shorten all paths at once
    until every node hangs on the smallest of its component. Each round's edges
    are checkpointed in the shared folder, so a lost executor costs one round.
    """
    a, b = (edges[c] for c in edges.columns)
    edges = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = materialize(toward_smallest(toward_smallest(edges, larger_only=True), larger_only=False))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
