"""Buyers scored by how recently, how often and for how much they ordered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import materialize

FIFTHS = 5


def fifth(rows: DataFrame, value: str) -> Column:
    """Score 1 to 5 of ``value`` by the share of rows with a smaller one; equal values share a score.

    The distinct values are sorted and counted in ranges, one for each task, so
    none sorts them all. What comes back are the four values where a score begins.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(value)
    counts = materialize(counts.withColumn("part", F.spark_partition_id()))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("size")).select("part", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy(value)) - F.col("n")
    smaller = counts.withColumn("within", within).join(parts, "part").withColumn("smaller", F.col("before") + F.col("within"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    begins = smaller.agg(*[F.min(F.when(F.col("smaller") * FIFTHS >= k * total, F.col(value))) for k in range(1, FIFTHS)]).first()
    return reduce(lambda score, begin: score + F.when(F.col(value) >= F.lit(begin), 1).otherwise(0), [b for b in begins if b is not None], F.lit(1))


def value_segments(orders: DataFrame) -> DataFrame:
    """One row per buyer with the last order date, orders, spend, and a score from 1 to 5 (best) for each."""
    buyers = materialize(orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("create_date").alias("last_date"), F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(38,2)").alias("spend")))
    scores = {"recency": "last_date", "frequency": "orders", "monetary": "spend"}
    return buyers.select("*", *[fifth(buyers, value).cast("int").alias(name) for name, value in scores.items()])
