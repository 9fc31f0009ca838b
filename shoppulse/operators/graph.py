"""Graph jobs on DataFrames: connected components and PageRank.

Both iterate joins and aggregations until a fixed point. Each round's result is
checkpointed to the shared work folder (``spark.checkpoint.dir``), which cuts
the lineage so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.session import run_dir, work_root, written


def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite graph given as (left, right) edges.

    Returns (labels, sides): one row per left node ``l`` with ``label`` = the
    smallest left node of its component (string order), and the edges with
    their label. Each round propagates labels left -> right -> left by
    min-aggregations (partial on the map side, so a device shared by a large
    pool of accounts is combined before its shuffle) and then lets every node
    jump to its label's label, until no label changes. The jump shortens long
    chains geometrically, so the rounds grow far slower than the diameter.
    """
    e = _cut(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct())
    labels = _cut(e.select("l").distinct().withColumn("label", F.col("l")))
    while True:
        right_labels = (e.join(labels, "l").groupBy("r").agg(F.min("label").alias("rlabel")))
        proposed = (e.join(right_labels, "r").groupBy("l").agg(F.min("rlabel").alias("cand")))
        stepped = (labels.join(proposed, "l", "left")
                   .select("l", "label", F.least("label", F.coalesce("cand", "label")).alias("new")))
        # Labels are left nodes of the same component, so a node may also take
        # its label's label: chains shorten geometrically instead of one hop a round.
        hop = stepped.select(F.col("l").alias("via"), F.col("new").alias("via_label"))
        jumped = (stepped.join(hop, stepped["new"] == hop["via"], "left")
                  .select("l", "label", F.least("new", F.coalesce("via_label", "new")).alias("new")))
        updated = _cut(jumped.select("l", F.col("new").alias("label"),
                                     (F.col("new") < F.col("label")).alias("changed")))
        changed = updated.where("changed").limit(1).count()
        labels = updated.drop("changed")
        if changed == 0:
            break
    sides = e.join(labels, "l")
    return labels, sides


def account_device_components(events: DataFrame) -> DataFrame:
    """Per account: its component (smallest account id), accounts and devices in it."""
    edges = (events.where((F.col("evid") == F.lit("coupon")) & F.col("uid").isNotNull())
             .select("uid", "mid"))
    labels, sides = bipartite_components(edges, "uid", "mid")
    accounts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("accounts"))
    devices = sides.select("label", "r").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
    return (labels.join(accounts, "label").join(devices, "label")
            .select(F.col("l").alias("uid"), F.col("label").alias("component"), "accounts", "devices"))


def pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
             tol: float = 1e-10, rounds_per_cut: int = 10) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.

    Spreading the mass of pages without out-edges evenly only scales all
    ranks, so each round passes rank along edges alone (one join and one
    aggregate), and the result is scaled to sum 1 at the end. Every
    ``rounds_per_cut`` rounds the lineage is cut. As each round shrinks the
    error by at least ``damping``, what the ranks moved since the last cut
    bounds what is still missing; below ``tol`` of all rank the rounds end.
    """
    e = edges.select(F.col(src).alias("q"), F.col(dst).alias("p"), F.col(weight).cast("double").alias("w"))
    out = e.groupBy("q").agg(F.sum("w").alias("out"))
    # Written as a table, so that Spark knows its size and may broadcast it to every round.
    trans = written(e.join(out, "q").select("q", "p", (F.lit(damping) * F.col("w") / F.col("out")).alias("share")),
                    run_dir(edges.sparkSession, "page_flow"))
    base = _cut(trans.select(F.col("q").alias("page")).union(trans.select("p")).distinct().withColumn("rank", F.lit(1 - damping)))
    ranks, shrink = base.withColumn("rank", F.lit(1.0)), damping ** rounds_per_cut
    missing, total = 1.0, 1.0
    while missing > tol * total:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(rounds_per_cut):
            passed = ranks.join(trans, ranks["page"] == trans["q"]).select("p", F.col("rank") * F.col("share"))
            ranks = base.union(passed).groupBy("page").agg(F.sum("rank").alias("rank"))
        ranks = _cut(ranks)
        moved, total = ranks.join(before, "page").agg(
            F.coalesce(F.sum(F.abs(F.col("rank") - F.col("before"))), F.lit(0.0)), F.coalesce(F.sum("rank"), F.lit(0.0))).first()
        missing = moved * shrink / (1 - shrink)
    return ranks.select("page", (F.col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("rank"))
