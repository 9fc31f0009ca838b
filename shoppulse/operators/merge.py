"""Where to cut a change log into slices that are merged one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.session import materialize


def lower_median(values: DataFrame, col: str, intervals: int = 4096) -> int | None:
    """Exact lower median of the distinct values of the whole-number column ``col``.

    The range that holds it is cut into intervals, their values are counted,
    and the interval with the median becomes the next range.
    """
    distinct = materialize(values.select(F.col(col).alias("v")).where("v is not null").distinct())
    lo, hi, n = distinct.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not n:
        return None
    ahead = (n + 1) // 2
    while lo < hi:
        width = (hi - lo) // intervals + 1
        place = F.expr(f"(v - {lo}) div {width}").alias("place")
        for at, count in sorted(map(tuple, distinct.where(F.col("v").between(lo, hi)).groupBy(place).count().collect())):
            if ahead <= count:
                break
            ahead -= count
        lo, hi = lo + at * width, min(hi, lo + (at + 1) * width - 1)
    return lo
