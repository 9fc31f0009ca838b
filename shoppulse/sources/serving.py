"""Serving tables: kept between runs, brought up to date by the jobs, read by the dashboard.

Each table holds one row per key, partitioned by the date that the dashboard
asks for, so that a report reads only the dates it shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators import activity, changelog, logs
from shoppulse.operators.changelog import ORDER_TABLE_COLUMNS
from shoppulse.operators.logs import STARTUP_COLUMNS
from shoppulse.session import materialize
from shoppulse.sources.parted import PartedTable

_S = T.StringType()
DAU_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c in ("req_id", "ts") else _S) for c in STARTUP_COLUMNS])
POSITION = ["seq", "pos"]
ORDER_SCHEMA = T.StructType([*[T.StructField(c, T.DecimalType(18, 2) if c == "total_amount" else _S) for c in ORDER_TABLE_COLUMNS],
                             T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType())])
FIRST_SEEN_SCHEMA = T.StructType([T.StructField("mid", _S), T.StructField("first_date", _S)])


def order_table(path: str) -> PartedTable:
    """Orders with their place in the change log; of the rows of one id, the last place counts."""
    return PartedTable(path, ORDER_SCHEMA, ("create_date",), ("id",))


class ServingTables:
    """The dashboard's tables under one folder: active devices, first dates of devices, orders."""

    def __init__(self, root: str):
        self.dau = PartedTable(f"{root}/dau", DAU_SCHEMA, ("log_date",), ("log_date", "mid"))
        self.first_seen = PartedTable(f"{root}/first_seen", FIRST_SEEN_SCHEMA, ("first_date",), ("mid",))
        self.orders = order_table(f"{root}/orders")

    def update(self, spark: SparkSession, requests: DataFrame | None = None, entries: DataFrame | None = None) -> ServingTables:
        """Bring the tables up to date with further app logs and change-log entries, in any order.

        An update that was stopped is repeated with the same input.
        """
        if requests is not None:
            active = materialize(activity.first_startup_per_day(logs.startups(requests)))
            self.dau.upsert(spark, active, ["ts", "req_id"], smallest=True)
            self.first_seen.upsert(spark, activity.device_first_dates(active), ["first_date"], smallest=True)
        if entries is not None:
            self.orders.upsert(spark, changelog.order_table(entries, keep_position=True), POSITION)
        return self

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Active devices, first dates and orders."""
        return self.dau.rows(spark), self.first_seen.rows(spark), self.orders.rows(spark).select(*ORDER_TABLE_COLUMNS)


def read_jdbc_table(spark: SparkSession, url: str, table: str, date_col: str, date: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A serving table kept in a database, read for one date.

    The date predicate is pushed into the database query by Spark's JDBC
    source, so only that date's rows leave the database.
    """
    return spark.read.jdbc(url, table, properties=properties or {}).where(F.col(date_col) == F.lit(date))
