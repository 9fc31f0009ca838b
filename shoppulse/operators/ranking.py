"""Top-N per group, planned as a window group limit (rank filter pushed into the sort)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(rows: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """Keep ranks 1..n per group (``rank`` int, ties broken by the full ``order``).

    Feed it aggregated rows (one per item and group); Spark plans the filter as
    a WindowGroupLimit before the shuffle, so each task keeps at most n rows
    per group.
    """
    if not group:
        # A global top-n: each task keeps its n best, then n rows are ranked.
        best = rows.orderBy(*order).limit(n)
        return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
