"""Stream sources: the raw tables as file streams, or a Kafka topic.

A file stream reads new Parquet files of a table as they land, with the
table's fixed schema (no inference). A table is either one file
``<folder>/<name>.parquet`` or a folder of part files ``<folder>/<name>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.session import path_exists
from shoppulse.sources.tables import SCHEMAS

#: Low bits of a Kafka delivery id that hold the offset; the partition is above them.
OFFSET_BITS = 40


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` with its fixed schema, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = f"{data_dir.rstrip('/')}/{name}"
    single = f"{folder}.parquet"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(single)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    if path_exists(spark, single):
        return reader.parquet(single)
    return reader.parquet(folder)


def kafka_app_requests(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """App-log deliveries from a Kafka topic in the app_requests shape.

    The delivery id is derived from (partition, offset), the receive time is
    the broker timestamp and the body is the message value. Needs the Kafka
    connector on the classpath.

    Offsets order the deliveries of a partition only, so jobs that ignore late
    events need ``partition_bits=OFFSET_BITS`` to judge each partition for itself.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << OFFSET_BITS) + F.col("offset")).alias("req_id"),
        F.lit(None).cast("string").alias("collector"),
        F.unix_millis(F.col("timestamp")).alias("received_ms"),
        F.col("value").cast("string").alias("log_string"))


def publish_folder(messages: DataFrame, folder: str, batch: int = 0) -> None:
    """Append the ``value`` texts to a topic kept as files, in the order of their (seq, pos)."""
    (messages.repartitionByRange("seq", "pos").sortWithinPartitions("seq", "pos").select("value")
     .write.mode("overwrite").parquet(f"{folder}/batch_id={batch}"))


def folder_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream such a topic's messages: ``value`` and its place, (seq, pos) being file and row.

    A batch has fewer than a million files.
    """
    reader = spark.readStream.schema("value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    part = lambda pattern: F.regexp_extract("_metadata.file_path", pattern, 1).cast("long")
    return reader.parquet(f"{folder}/batch_id=*").select(
        (part("batch_id=([0-9]+)") * 1_000_000 + part("/part-([0-9]+)")).alias("seq"),
        F.col("_metadata.row_index").cast("int").alias("pos"), "value")


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Stream a Kafka topic's messages in the same shape.

    Messages with the same key share a partition, so their offsets order them.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("offset").alias("seq"), F.col("partition").alias("pos"), F.col("value").cast("string").alias("value"))


def kafka_publish(rows: DataFrame, servers: str) -> None:
    """Publish (topic, value) rows to Kafka, one message per row, with ``key`` where the rows have one."""
    (rows.select("topic", "value", *[c for c in rows.columns if c == "key"]).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())
