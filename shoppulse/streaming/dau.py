"""Daily-active-device streams: the DAU table and the first-seen hourly table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.functions.timecols import DAY_MS, HOUR_MS, utc_date
from shoppulse.operators import activity, logs
from shoppulse.sources.parted import BATCH, PartedTable, append_batch, appended
from shoppulse.sources.serving import DAU_SCHEMA
from shoppulse.streaming.ledger import batches, record
from shoppulse.streaming.runner import persisted, run_foreach_batch

REJECT_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c in ("req_id", "received_ms") else T.StringType())
                              for c in logs.REJECT_COLUMNS])
#: How long after its end a day keeps its state.
KEEP_MS = 26 * HOUR_MS
HOURLY_SCHEMA = T.StructType([T.StructField("log_date", T.StringType()), T.StructField("log_hour", T.StringType()),
                              T.StructField("dau", T.LongType())])


def startups_and_rejects(requests: DataFrame) -> DataFrame:
    """Each startup with its ``mid``, each rejected delivery with its id as ``reject``; ``row`` has their other columns."""
    typed = logs.typed_logs(requests, dedup=False, keep_body=True)
    rejected = F.col("reason").isNotNull()
    body = F.when(rejected, F.col("log_string")).alias("log_string")
    rest = dict.fromkeys(c for c in [*logs.STARTUP_COLUMNS, *logs.REJECT_COLUMNS] if c not in ("log_date", "mid", "log_string"))
    return typed.where(rejected | (F.col("topic") == logs.STARTUP)).select(
        "req_id", "received_ms", "log_date", F.when(~rejected, F.col("mid")).alias("mid"), F.when(rejected, F.col("req_id")).alias("reject"),
        F.struct(*rest, body).alias("row"))


class DauJob:
    """Startups -> one row per (log_date, mid) across micro-batches -> DAU table.

    For a day in progress, Spark's state store knows the devices that have
    started, so a batch gets only the new ones and reads no device ids of the
    table. The state of a day is of no use once the day is 26 hours past; the
    watermark then drops it, with the first startup of a further day. A startup
    that arrives even later, or from a collector whose clock is a day ahead,
    is looked up in the table, so it still counts, however late it is. Replays
    of old days work in the same way.

    The table is partitioned by date and hour, and a batch rewrites the hours
    that get new devices. Rejected deliveries go to the quarantine table.
    ``clock`` is the time of a micro-batch. The table and the checkpoint belong
    together: with a new checkpoint, start a new folder.
    """

    name = "dau"

    def __init__(self, root: str, clock: Column | None = None):
        schema = T.StructType([*DAU_SCHEMA.fields, T.StructField("looked_up", T.BooleanType()), T.StructField(BATCH, T.LongType())])
        self.table = PartedTable(f"{root}/dau", schema, ("log_date", "log_hour"), ("log_date", "mid"))
        self.quarantine, self.ledger = f"{root}/quarantine", f"{root}/ledger"
        self.checkpoint = f"{root}/_checkpoint"
        self.clock = F.current_timestamp() if clock is None else clock

    def arrivals(self, requests: DataFrame) -> DataFrame:
        """What a micro-batch brings: new devices of a day, the number of startups, and rejects.

        Where ``requests`` have their UTC day as partition ``dt``, each day's files are read once,
        either for the state or for the lookup.
        """
        now = F.unix_millis(self.clock)
        midnight = lambda ms: F.floor(ms / DAY_MS) * DAY_MS
        # Whole days, so that each day is either in the state or not.
        first, last = midnight(now - KEEP_MS), midnight(now + HOUR_MS)
        if "dt" in requests.columns:
            in_state = F.col("dt").between(utc_date(first), utc_date(last))
        else:
            in_state = (F.col("received_ms") >= first) & (F.col("received_ms") < last + DAY_MS)
        current = startups_and_rejects(requests.where(in_state))
        # Beside its own group, a startup is in one that counts those of the micro-batch.
        counted = F.explode(F.when(F.col("mid").isNotNull(), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
        current = current.withColumn("now", now).withColumn("counted", counted)
        own = ~F.col("counted")
        groups = [F.timestamp_millis(midnight(F.col("received_ms")) + DAY_MS + KEEP_MS).alias("expires"), "log_date",
                  F.when(own, F.col("mid")).alias("mid"), F.when(own, F.col("reject")).alias("reject"), F.when(~own, F.col("now")).alias("batch_time")]
        current = (current.select(*groups, F.when(own, F.col("row")).alias("row"), "req_id", "now")
                   # Three days can be in use at once, so the last of them expires 48 hours after the first.
                   .withWatermark("expires", "49 hours").groupBy("expires", "log_date", "mid", "reject", "batch_time")
                   .agg(F.min_by("row", "req_id").alias("row"), F.count(F.lit(1)).alias("rows"), (F.min("now") == F.max("now")).alias("new"))
                   .select("log_date", "mid", "reject", "row", F.when(F.col("batch_time").isNotNull(), F.col("rows")).alias("startups"),
                           "new", F.lit(False).alias("looked_up")))
        past = startups_and_rejects(requests.where(~in_state))
        return current.where("new").drop("new").unionByName(
            past.select("log_date", "mid", "reject", "row", F.when(F.col("mid").isNotNull(), F.lit(1).cast("long")).alias("startups"), F.lit(True).alias("looked_up")))

    def handle(self, arrived: DataFrame, batch_id: int) -> None:
        arrived = persisted(arrived)
        try:
            append_batch(arrived.where("reject is not null").select("row.*").select(*logs.REJECT_COLUMNS), self.quarantine, batch_id)
            self.add_devices(arrived, batch_id)
        finally:
            arrived.unpersist()

    def add_devices(self, arrived: DataFrame, batch_id: int) -> list[str]:
        """Put the new devices of a persisted batch in the table and return its dates."""
        spark = arrived.sparkSession
        counts = arrived.groupBy("log_date", "looked_up").agg(F.count("mid").alias("devices"), F.sum("startups").alias("startups")).collect()
        days = sorted({r["log_date"] for r in counts if r["devices"]})
        looked_up = [r["log_date"] for r in counts if r["devices"] and r["looked_up"]]
        cached = []

        def content() -> tuple[list[str], DataFrame]:
            firsts = (arrived.where("mid is not null").groupBy("log_date", "mid", "looked_up").agg(F.min_by("row", "row.req_id").alias("r"))
                      .select("log_date", "mid", "r.*", "looked_up", F.lit(batch_id).cast("long").alias(BATCH)).select(*self.table.schema.names))
            # The state knows all devices of its days but those that were looked up when they came.
            known = self.table.rows(spark).where(F.col("log_date").isin(days)).where(F.col("looked_up") | F.col("log_date").isin(looked_up))
            new = persisted(activity.seen_devices_anti_join(firsts, known))
            cached.append(new)
            places = self.table.places(new)
            return places, self.table.rows(spark, places).unionByName(new)

        try:
            self.table.replace(spark, str(batch_id), content)
        finally:
            for rows in cached:
                rows.unpersist()
        # Counted in the table, so that a repeated batch finds the same number.
        kept = self.table.rows(spark).where(F.col("log_date").isin(days) & (F.col(BATCH) == batch_id)).agg(F.count(F.lit(1)).alias("kept"))
        received = sum(r["startups"] or 0 for r in counts)
        record(self.ledger, self.name, batch_id, kept.select(F.lit(received).alias("received"), F.lit(0).alias("rejected"), "kept"))
        return days

    def run(self, stream: DataFrame, available_now: bool = True):
        return run_foreach_batch(self.arrivals(stream), self.handle, self.checkpoint, self.name, available_now, output_mode="update")

    def table_rows(self, spark: SparkSession) -> DataFrame:
        """The DAU table: exactly one row per (log_date, mid), the first to arrive."""
        return self.table.rows(spark).select("mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts", "log_date", "log_hour")

    def batch_counts(self, spark: SparkSession) -> DataFrame:
        """Startups of every batch before and after dropping known devices, from all runs of the job."""
        return batches(spark, self.ledger).select(BATCH, F.col("received").alias("startups"), "kept")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return appended(spark, self.quarantine, REJECT_SCHEMA).drop(BATCH).dropDuplicates(["req_id"])


class DauHourlyJob(DauJob):
    """Devices first seen per (log_date, log_hour), kept current per micro-batch.

    The hour of a device is that of its first-arriving startup (smallest
    req_id), as in the DAU table; the counts of a batch's dates are renewed
    from it.
    """

    name = "dau_hourly"

    def __init__(self, root: str):
        super().__init__(root)
        self.hourly = PartedTable(f"{root}/hourly", HOURLY_SCHEMA, ("log_date",), ("log_date", "log_hour"))

    def handle(self, arrived: DataFrame, batch_id: int) -> None:
        arrived = persisted(arrived)
        try:
            dates = self.add_devices(arrived, batch_id)
        finally:
            arrived.unpersist()
        devices = self.table.rows(arrived.sparkSession).where(F.col("log_date").isin(dates))
        self.hourly.replace(arrived.sparkSession, str(batch_id), lambda: (dates, activity.dau_hourly(devices)))

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return self.hourly.rows(spark)
