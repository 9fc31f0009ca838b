"""Deals a set of query vectors against all vectors, in blocks: each task compares one block of queries with one group of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fewer rows than this are not worth a task of their own.
LEAST_ROWS = 2_000


def groups_for(rows: DataFrame, most_rows: int) -> int:
    """Number of groups of at most about ``most_rows`` rows each that keeps all cores busy."""
    count = rows.count()
    return 1 + max(count // most_rows, min(rows.sparkSession.sparkContext.defaultParallelism, count // LEAST_ROWS))


def in_tiles(rows: DataFrame, queries: DataFrame, groups: int, blocks: int, queries_first: bool) -> DataFrame:
    """Each group of ``rows`` with each block of ``queries`` in one partition, told apart by the new column ``asks``.

    ``rows`` must be checkpointed, as they are dealt by their place in it, so
    that copies of a row spread evenly. Columns that only one side has are null
    on the other. The partition has the queries first or last, as asked, and
    vectors of one ``size`` together.
    """
    def part(df: DataFrame, own: Column, others: int, step: int, asks: bool) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return (df.withColumn("own", own.cast("int")).withColumn("other", other)
                .withColumn("tile", F.col("own") * (blocks if step == 1 else 1) + F.col("other") * step)
                .withColumn("asks", F.lit(asks)).drop("own", "other"))

    dealt = part(rows, F.monotonically_increasing_id() % groups, blocks, 1, False)
    asked = part(queries, F.pmod(F.xxhash64("id"), F.lit(blocks)), groups, blocks, True)
    order = F.desc("asks") if queries_first else F.asc("asks")
    return (dealt.unionByName(asked, allowMissingColumns=True).withColumn("size", F.size("v"))
            .repartitionById(groups * blocks, "tile").sortWithinPartitions("size", order).drop("tile"))
