"""Event-time streams over app events: late events go, then Spark's watermark closes the windows.

An event is late, and ignored, when its time is more than ``late_ms`` below
the largest time of any event that arrived before it (smaller req_id). Spark's
watermark only moves between micro-batches, so a first query applies this rule
row by row and passes the others on, to a topic of on-time events. A second
query forms the windows, in append mode: its watermark stands ``late_ms`` below
the largest time so far, and no on-time event can be older.

With each micro-batch a clock row enters the topic: the largest time so far.
With ``partition_bits`` the req_id holds a topic partition above that many
bits. Each partition is then judged for itself, as they can be read at
different speeds, and the clock shows the slowest one. The first events of a
new partition are measured against the clock.

The topic is a growing table, with one folder for each micro-batch, which
appears at once. Storage rules may remove folders that both queries have read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.functions.timecols import utc_date
from shoppulse.operators import alerts, logs
from shoppulse.operators.ordering import flag_late
from shoppulse.session import list_dirs
from shoppulse.sources.parted import BATCH, PartedTable, append_batch, appended
from shoppulse.streaming.runner import persisted, run_foreach_batch

LATE_MS = 30_000
DAY_MS = 86_400_000
LANES = "array<struct<lane:bigint,max_ts:bigint>>"
#: Events, and clock rows, which have only ``ts`` and ``lanes``: the largest time of each partition.
TOPIC_SCHEMA = T.StructType([T.StructField("req_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in ("mid", "uid", "evid", "itemid")],
                             T.StructField("ts", T.LongType()), T.StructField("clock", T.BooleanType()),
                             T.StructField("lanes", T.ArrayType(T.StructType([T.StructField("lane", T.LongType()), T.StructField("max_ts", T.LongType())])))])


class EventTimeJob:
    """Base job: on-time events, and a query over their windows that subclasses define."""

    name = "event_time"

    def __init__(self, root: str, late_ms: int = LATE_MS, partition_bits: int | None = None):
        self.late_ms, self.partition_bits = late_ms, partition_bits
        self.topic = f"{root}/on_time"
        self.checkpoint = f"{root}/_checkpoint"

    def windows(self, events: DataFrame) -> DataFrame:
        """Results of closed windows of ``events``, which has the watermarked time ``at``; rows without a ``mid`` are no events."""
        raise NotImplementedError

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        """Add the results of a micro-batch to the job's table."""
        raise NotImplementedError

    def _last_batch(self, spark: SparkSession, before: float = float("inf")) -> int | None:
        return max((b for b in (int(name.split("=")[1]) for name in list_dirs(spark, self.topic) if "=" in name) if b < before), default=None)

    def _lanes(self, spark: SparkSession, batch_id: float) -> dict[int, int]:
        """Largest time of each partition before ``batch_id``."""
        last = self._last_batch(spark, batch_id)
        if last is None:
            return {}
        clock = appended(spark, self.topic, TOPIC_SCHEMA).where((F.col(BATCH) == last) & F.col("clock")).first()
        return {lane["lane"]: lane["max_ts"] for lane in clock["lanes"]}

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Pass on the events that are not late, and the clock."""
        spark = batch.sparkSession
        lanes = self._lanes(spark, batch_id)
        lane = F.lit(0) if self.partition_bits is None else F.shiftright("req_id", self.partition_bits)
        events = persisted(logs.parse_event_logs(batch, ["mid", "uid", "evid", "itemid", "ts"]))
        try:
            newest = dict(events.groupBy(lane.cast("long")).agg(F.max("ts")).collect())
            if lanes:
                lanes = dict.fromkeys(newest, min(lanes.values())) | lanes
            on_time = flag_late(events, "req_id", "ts", self.late_ms, carried=lanes, lane=lane).where("not late").drop("late")
            lanes = lanes | {k: max(ts, lanes.get(k, ts)) for k, ts in newest.items()}
            if lanes:
                append_batch(self._with_clock(on_time, min(lanes.values()), lanes), self.topic, batch_id)
        finally:
            events.unpersist()

    @staticmethod
    def _with_clock(events: DataFrame, ts: int, lanes: dict[int, int]) -> DataFrame:
        clock = events.sparkSession.createDataFrame([(ts, True, list(lanes.items()))], f"ts long, clock boolean, lanes {LANES}")
        return events.withColumn("clock", F.lit(False)).unionByName(clock, allowMissingColumns=True).select(*TOPIC_SCHEMA.names)

    def run(self, stream: DataFrame, available_now: bool = True):
        """Run both queries; returns them if they go on."""
        arrivals = run_foreach_batch(stream, self.handle, f"{self.checkpoint}/arrivals", self.name, available_now)
        return arrivals, self.run_windows(stream.sparkSession, available_now)

    def run_windows(self, spark: SparkSession, available_now: bool = True):
        """The second query: windows of the on-time events."""
        if self._last_batch(spark) is None and available_now:
            return None
        topic = lambda: (spark.readStream.schema(T.StructType([*TOPIC_SCHEMA.fields, T.StructField(BATCH, T.LongType())])).parquet(self.topic)
                         .withColumn("at", F.timestamp_millis("ts")))
        # Of several watermarks the lowest counts, so the clock decides, and never runs ahead of the events.
        events = topic().where("not clock").withWatermark("at", "0 seconds")
        clock = topic().where("clock").withWatermark("at", f"{self.late_ms} milliseconds")
        return run_foreach_batch(self.windows(events.unionByName(clock)), self.keep, f"{self.checkpoint}/windows", f"{self.name}_windows", available_now)

    def flush(self, spark: SparkSession) -> None:
        """End of a finite input: close all windows. Whatever arrives later is late."""
        last = self._last_batch(spark)
        if last is None:
            return
        end = max(self._lanes(spark, float("inf")).values()) + DAY_MS
        mark = spark.createDataFrame([{"ts": end}], T.StructType([f for f in TOPIC_SCHEMA if f.name not in ("clock", "lanes")]))
        append_batch(self._with_clock(mark, end, {0: end}), self.topic, last + 1)
        self.run_windows(spark)


class AlertJob(EventTimeJob):
    """Coupon-abuse alerts: the last qualifying window of each device-minute, upserted by alert_id.

    Events are first combined in pieces of 5 s. The five-minute windows that end
    in one minute lie within six minutes, so each piece is copied to six such
    stretches, not to sixty windows, and a stretch gives the minute's alert.
    """

    name = "alerts"
    schema = T.StructType([T.StructField("alert_id", T.StringType()), T.StructField("mid", T.StringType()),
                           *[T.StructField(c, T.ArrayType(T.StringType())) for c in ("uids", "item_ids", "events")],
                           T.StructField("ts", T.LongType()), T.StructField("alert_date", T.StringType())])

    def __init__(self, root: str, late_ms: int = LATE_MS, partition_bits: int | None = None):
        super().__init__(root, late_ms, partition_bits)
        self.table = PartedTable(f"{root}/alerts", self.schema, ("alert_date",), ("alert_id",))

    def windows(self, events: DataFrame) -> DataFrame:
        pieces = events.groupBy(F.window("at", f"{alerts.SLIDE_MS} milliseconds").alias("piece"), "mid").agg(*alerts.piece_columns())
        stretch = F.window(F.window_time("piece"), f"{alerts.WINDOW_MS + 60_000} milliseconds", "60000 milliseconds")
        piece = F.struct(F.unix_millis("piece.start").alias("start"), "cu", "ci", "clicks", "evs")
        around = pieces.groupBy(stretch.alias("stretch"), "mid").agg(F.collect_list(piece).alias("pieces"))
        return alerts.last_window(around, F.unix_millis("stretch.end") - 60_000)

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        found = persisted(alerts.to_alert_rows(rows.where("mid is not null")).withColumn("alert_date", utc_date("ts")))
        self.table.put(rows.sparkSession, str(batch_id), found, found)
        found.unpersist()

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return self.table.rows(spark).drop("alert_date")


class EventCountJob(EventTimeJob):
    """Per-minute event counts by action, emitted once each minute is closed.

    Devices and accounts are first made distinct by an aggregation of their own,
    so no task holds all those of a busy minute.
    """

    name = "event_counts"
    schema = T.StructType([T.StructField("minute_start", T.LongType()), T.StructField("evid", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in ("events", "devices", "accounts")]])

    def __init__(self, root: str, late_ms: int = LATE_MS, partition_bits: int | None = None):
        super().__init__(root, late_ms, partition_bits)
        self.counts = f"{root}/counts"

    def windows(self, events: DataFrame) -> DataFrame:
        member = lambda kind, of: F.struct(F.lit(kind).alias("kind"), F.col(of).alias("member"))
        members = events.select("at", "evid", F.col("mid").isNotNull().alias("real"), F.inline(F.array(member("device", "mid"), member("account", "uid"))))
        distinct = members.groupBy(F.window("at", "1 minute").alias("minute"), "evid", "kind", "member").agg(F.count_if("real").alias("n"))
        device, known = F.col("kind") == "device", F.col("member").isNotNull()
        return (distinct.groupBy(F.window(F.window_time("minute"), "1 minute").alias("minute"), "evid")
                .agg(F.sum(F.when(device, F.col("n"))).alias("events"), F.count_if(device & known).alias("devices"),
                     F.count_if(~device & known).alias("accounts"))
                .select(F.unix_millis("minute.start").alias("minute_start"), "evid", "events", "devices", "accounts"))

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        append_batch(rows.where("events > 0"), self.counts, batch_id)

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return appended(spark, self.counts, self.schema).drop(BATCH)
