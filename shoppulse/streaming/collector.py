"""Collector job: stamp, route, archive and quarantine raw app-log deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators.logs import STARTUP, stamp_and_route
from shoppulse.sources.parted import BATCH, append_batch, appended
from shoppulse.sources.streams import kafka_publish
from shoppulse.streaming.ledger import record
from shoppulse.streaming.runner import persisted, run_foreach_batch

TOPIC_SCHEMA = T.StructType([T.StructField("req_id", T.LongType()), T.StructField("value", T.StringType()),
                             T.StructField("dt", T.StringType()), T.StructField("topic", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("req_id", T.LongType()), T.StructField("received_ms", T.LongType()),
                                  T.StructField("collector", T.StringType()), T.StructField("log_string", T.StringType()),
                                  T.StructField("dt", T.StringType())])


class CollectorJob:
    """Per micro-batch: publish stamped logs by topic, archive them by day, quarantine bad bodies.

    Outputs under ``root``, all partitioned by day: ``topics`` (then by topic),
    ``archive`` (text lines) and ``quarantine``. A delivery that an earlier
    batch had is left out everywhere; to find it, a batch reads the ids of its
    own days only. With ``kafka_servers`` the stamped logs are also sent to
    Kafka topics. The ledger counts a log without a device as rejected, although
    it is published, as no later job can type it.
    """

    def __init__(self, root: str, kafka_servers: str | None = None):
        self.topics, self.archive, self.quarantine = f"{root}/topics", f"{root}/archive", f"{root}/quarantine"
        self.ledger = f"{root}/ledger"
        self.checkpoint = f"{root}/_checkpoint"
        self.kafka_servers = kafka_servers

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # Copies of a delivery go first, so that each body is parsed once and is all that the shuffle carries.
        rest = F.struct(*[c for c in batch.columns if c != "req_id"])
        deliveries = batch.groupBy("req_id").agg(F.first(rest).alias("r"), F.count(F.lit(1)).alias("copies")).select("req_id", "r.*", "copies")
        rows = persisted(stamp_and_route(deliveries).withColumn("log_string", F.when(~F.col("valid"), F.col("log_string"))))
        new = rows.where("valid")
        try:
            copies = {r["dt"]: r["copies"] for r in rows.groupBy("dt").agg(F.sum("copies").alias("copies")).collect()}
            if batch_id > 0:
                new = persisted(self._unseen(new, self.topics, TOPIC_SCHEMA, list(copies), batch_id))
            bad = self._unseen(rows.where("not valid"), self.quarantine, QUARANTINE_SCHEMA, list(copies), batch_id)
            append_batch(new.select("value", "dt"), self.archive, batch_id, ["dt"], form="text")
            known = F.col("has_mid")
            counts = new.select(known).union(bad.select(F.lit(False))).agg(F.count_if(~known).alias("rejected"), F.count_if(known).alias("kept"))
            record(self.ledger, "collector", batch_id, counts.withColumn("received", F.lit(sum(copies.values()))))
            if self.kafka_servers:
                kafka_publish(new, self.kafka_servers)
            append_batch(bad.select(*QUARANTINE_SCHEMA.names), self.quarantine, batch_id, ["dt"])
            # The topics come last: when a table is written, Spark drops what it has cached from reading it.
            append_batch(new.select(*TOPIC_SCHEMA.names), self.topics, batch_id, ["dt", "topic"])
        finally:
            new.unpersist()
            rows.unpersist()

    @staticmethod
    def _unseen(rows: DataFrame, path: str, schema: T.StructType, days: list[str], batch_id: int) -> DataFrame:
        if batch_id == 0:
            return rows
        earlier = appended(rows.sparkSession, path, schema).where(F.col("dt").isin(days) & (F.col(BATCH) < batch_id))
        return rows.join(earlier.select("req_id"), "req_id", "left_anti")

    def run(self, stream: DataFrame, available_now: bool = True):
        return run_foreach_batch(stream, self.handle, self.checkpoint, "collector", available_now)

    def published(self, spark: SparkSession) -> DataFrame:
        """The topics: one row per delivery (req_id, topic, dt, value)."""
        return appended(spark, self.topics, TOPIC_SCHEMA).select("req_id", "topic", "dt", "value")

    def startup_topic(self, spark: SparkSession) -> DataFrame:
        """The startup topic as a stream of app logs, each delivery once, with their partition ``dt``."""
        full = T.StructType([*TOPIC_SCHEMA.fields, T.StructField(BATCH, T.LongType())])
        return spark.readStream.schema(full).parquet(self.topics).where(F.col("topic") == STARTUP).select(
            "req_id", F.lit(None).cast("string").alias("collector"), F.get_json_object("value", "$.ts").cast("long").alias("received_ms"),
            F.col("value").alias("log_string"), "dt")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return appended(spark, self.quarantine, QUARANTINE_SCHEMA).drop("dt", BATCH)
