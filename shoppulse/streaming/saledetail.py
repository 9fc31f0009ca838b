"""Sale-detail stream: order lines, their orders and the buyers' profiles joined from the change log.

Lines, orders and profiles arrive in any order. The versions of each kind are
kept as a narrow table that only grows, and a batch renews only the index rows
that it can change: those of its lines, of lines whose order it brought, and of
lines whose buyer it changed. The affected keys are found with semi-joins, so
that a batch shuffles the rows it touches and not the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.functions.timecols import full_years
from shoppulse.operators import changelog
from shoppulse.sources.parted import BATCH, PartedTable, append_batch, appended, best_rows
from shoppulse.sources.serving import POSITION
from shoppulse.streaming.runner import persisted, run_foreach_batch

TABLES = ["order_detail", "order_info", "user_info"]
_POSITION = [T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType())]
LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("id", "order_id", "sku_id", "sku_name")]
    + [T.StructField("sku_price", T.DecimalType(18, 2)), T.StructField("sku_num", T.LongType()), *_POSITION])
ORDER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "user_id", "province_id", "create_date")] + _POSITION)
BUYER_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("user_level", T.IntegerType()),
     T.StructField("birthday", T.StringType()), T.StructField("gender", T.StringType()), *_POSITION,
     T.StructField("deleted", T.BooleanType())])
INDEX_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("order_detail_id", "order_id", "user_id", "sku_id", "user_gender")]
    + [T.StructField("user_age", T.IntegerType()), T.StructField("user_level", T.IntegerType()),
       T.StructField("sku_price", T.DecimalType(18, 2)), T.StructField("sku_name", T.StringType()),
       T.StructField("sku_num", T.LongType()), T.StructField("province_id", T.StringType()), T.StructField("dt", T.StringType())])


def sale_rows(lines: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Index rows of ``lines``; one whose order is unknown has none."""
    order = orders.select(F.col("id").alias("order_id"), "user_id", "province_id", F.col("create_date").alias("dt"))
    buyer = buyers.select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"), "user_level", "birthday")
    return (lines.withColumnRenamed("id", "order_detail_id").join(order, "order_id").join(buyer, "user_id", "left")
            .withColumn("user_age", full_years("birthday", "dt")).select(*INDEX_SCHEMA.names))


class SaleDetailJob:
    """Keeps the index of sale details, one row per order line whose order is known, partitioned by sale date."""

    def __init__(self, root: str, database: str = "shop"):
        self.lines, self.orders, self.buyers = f"{root}/lines", f"{root}/orders", f"{root}/buyers"
        self.index = PartedTable(f"{root}/index", INDEX_SCHEMA, ("dt",), ("order_detail_id",))
        self.checkpoint = f"{root}/_checkpoint"
        self.database = database

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_batch(changelog.inserted_lines(batch, self.database), self.lines, batch_id)
        accepted = changelog.order_candidates(batch, self.database).where(F.col("reason").isNull())
        append_batch(accepted.select("id", "user_id", "province_id", F.substring("create_time", 1, 10).alias("create_date"), *POSITION),
                     self.orders, batch_id)
        append_batch(changelog.user_changes(batch, self.database), self.buyers, batch_id)
        lines = persisted(self._affected_lines(spark, batch_id))

        orders = self._current(spark, self.orders, ORDER_SCHEMA, lines.select(F.col("order_id").alias("id")))
        buyers = self._current(spark, self.buyers, BUYER_SCHEMA, orders.select(F.col("user_id").alias("id")))
        new = persisted(sale_rows(lines, orders, buyers.where(~F.col("deleted"))))
        ids = lines.select(F.col("id").alias("order_detail_id"))
        try:
            places = self.index.places(new, self.index.rows(spark).join(ids, "order_detail_id", "left_semi"))
            self.index.put(spark, str(batch_id), ids, new, places)
        finally:
            new.unpersist()
            lines.unpersist()

    def _affected_lines(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Current version of every line whose index row the batch can change."""
        fresh = lambda table, schema: appended(spark, table, schema).where(F.col(BATCH) == batch_id).select("id")
        of_buyers = appended(spark, self.orders, ORDER_SCHEMA).join(
            fresh(self.buyers, BUYER_SCHEMA).withColumnRenamed("id", "user_id"), "user_id", "left_semi")
        changed = fresh(self.orders, ORDER_SCHEMA).union(of_buyers.select("id")).withColumnRenamed("id", "order_id")
        ids = [fresh(self.lines, LINE_SCHEMA), appended(spark, self.lines, LINE_SCHEMA).join(changed, "order_id", "left_semi").select("id")]
        return self._current(spark, self.lines, LINE_SCHEMA, reduce(DataFrame.union, ids))

    @staticmethod
    def _current(spark: SparkSession, table: str, schema: T.StructType, ids: DataFrame) -> DataFrame:
        return best_rows(appended(spark, table, schema).drop(BATCH).join(ids, "id", "left_semi"), ["id"], POSITION)

    def run(self, stream: DataFrame, available_now: bool = True):
        entries = changelog.select_entries(stream, self.database, TABLES)
        return run_foreach_batch(entries, self.handle, self.checkpoint, "sale_detail", available_now)

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return self.index.rows(spark)
