"""Order-dependent flags computed in parallel: the running maximum before a row.

"Late" means: a row's time is more than a bound below the largest time of any
row with a smaller id. This is a prefix maximum in id order. It is computed as
a two-level scan: rows are cut into contiguous id blocks of bounded size, each
block computes its own running maximum, and the per-block maxima (one row per
million rows) are combined into an exclusive prefix that is joined back, block
by block as the rows already lie. No task ever holds more than one block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1_000_000


def prior_max(rows: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max",
              rows_per_block: int = ROWS_PER_BLOCK, carried: dict[int, int] | None = None,
              lane: Column | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique. Where rows arrive in several lanes, such as
    the partitions of a topic, each is ordered for itself; there may be some
    thousand. ``carried`` holds, per lane, a maximum from earlier input (for
    example earlier micro-batches) that precedes every row here. Without
    ``lane`` all rows are in lane 0.
    """
    laned = rows.withColumn("_lane", F.lit(0).cast("long") if lane is None else F.coalesce(lane, F.lit(0)).cast("long"))
    stats = laned.groupBy("_lane").agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                                       F.count(F.lit(1)).alias("n")).collect()
    if not stats:
        return rows.withColumn(out_col, F.lit(None).cast("long"))
    per_lane = []
    for s in stats:
        width = math.ceil((s["hi"] - s["lo"] + 1) / math.ceil(s["n"] / rows_per_block))
        before = F.lit((carried or {}).get(s["_lane"])).cast("long")
        per_lane += [F.lit(s["_lane"]), F.struct(F.lit(s["lo"]).alias("lo"), F.lit(width).alias("width"), before.alias("carried"))]
    known = F.create_map(*per_lane)[F.col("_lane")]
    blocked = laned.withColumn("_blk", F.floor((F.col(order_col) - known["lo"]) / known["width"]).cast("long"))
    within = Window.partitionBy("_lane", "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value_col).over(within))
    per_block = blocked.groupBy("_lane", "_blk").agg(F.max(value_col).alias("_bmax"))
    # One row per block, so the exclusive prefix over the blocks of a lane is a tiny window.
    before = Window.partitionBy("_lane").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_lane", "_blk", F.max("_bmax").over(before).alias("_prefix"))
    return (local.join(prefix, ["_lane", "_blk"], "left")
            .withColumn(out_col, F.greatest("_local", "_prefix", known["carried"]))
            .drop("_lane", "_blk", "_local", "_prefix"))


def flag_late(rows: DataFrame, order_col: str, time_col: str, bound_ms: int,
              carried: dict[int, int] | None = None, lane: Column | None = None, out_col: str = "late") -> DataFrame:
    """Add boolean ``out_col``: time is more than ``bound_ms`` below the prior maximum of its lane."""
    with_prior = prior_max(rows, order_col, time_col, "_prior", carried=carried, lane=lane)
    return (with_prior.withColumn(out_col, F.coalesce(F.col(time_col) < F.col("_prior") - F.lit(bound_ms), F.lit(False)))
            .drop("_prior"))
