"""Fixed schemas of the raw tables and readers that never infer types.

Every reader takes the folder holding the tables as an argument; a table
``name`` lives at ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PAIR = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
_IMAGE = T.ArrayType(_PAIR)

SCHEMAS: dict[str, T.StructType] = {
    # One row per log the collector received; req_id repeats only for exact redeliveries.
    "app_requests": T.StructType([
        T.StructField("req_id", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("received_ms", T.LongType()),
        T.StructField("log_string", T.StringType()),
    ]),
    # One row per change-log entry of the order database; seq repeats only for redeliveries.
    "binlog_entries": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("execute_ms", T.LongType()),
        T.StructField("database", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("rows", T.ArrayType(T.StructType([
            T.StructField("before", _IMAGE),
            T.StructField("after", _IMAGE),
        ]))),
    ]),
    "sale_detail": T.StructType([
        T.StructField("order_detail_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("user_gender", T.StringType()),
        T.StructField("user_age", T.IntegerType()),
        T.StructField("user_level", T.IntegerType()),
        T.StructField("sku_price", T.DecimalType(18, 2)),
        T.StructField("sku_name", T.StringType()),
        T.StructField("sku_tm_id", T.StringType()),
        T.StructField("sku_num", T.LongType()),
        T.StructField("province_id", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]),
    "provinces": T.StructType([
        T.StructField("province_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("iso_code", T.StringType()),
    ]),
    "alert_reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("mid", T.StringType()),
        T.StructField("reviewed_ms", T.LongType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("note", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema (no inference, no merging)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def app_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw app-log deliveries."""
    return read_table(spark, data_dir, "app_requests")


def binlog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw change-log entries."""
    return read_table(spark, data_dir, "binlog_entries")


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_detail")


def provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provinces")


def alert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_reviews")
