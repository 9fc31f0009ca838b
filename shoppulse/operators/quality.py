"""Intake quality and schema-drift reports over raw app-log deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions import jsoncols as J
from shoppulse.functions.timecols import HOUR_MS, utc_date
from shoppulse.operators.logs import typed_logs
from shoppulse.operators.ordering import flag_late, prior_max
from shoppulse.session import materialize

LATE_BOUND_MS = 30_000
SKEW_BOUND_MS = HOUR_MS


def ingest_quality_daily(requests: DataFrame, late_ms: int = LATE_BOUND_MS,
                         skew_ms: int = SKEW_BOUND_MS) -> DataFrame:
    """Per UTC date of receipt: rows, deliveries, redeliveries, retries, rejects, late, skewed.

    Each body is parsed once; copies of a delivery are counted in the same
    aggregate that removes them. Retries are counted with aggregates only: per
    (body digest, date) the deliveries and their smallest id, per body digest
    the smallest id overall; every delivery but the first of a body is a
    retry, so even a body repeated by a large share of all deliveries is
    combined on the map side instead of landing in one task. Lateness is the
    parallel prefix maximum in id order over the narrow delivery rows,
    materialised once.
    """
    typed = typed_logs(requests, dedup=False, keep_body=True, client_ts=True)
    skewed = (F.col("reason").isNull() & F.col("client_ts").isNotNull()
              & (F.abs(F.col("client_ts") - F.col("received_ms")) > F.lit(skew_ms)))
    deliveries = materialize(
        typed.select("req_id", "received_ms", "log_date", "reason",
                     F.sha2(F.col("log_string"), 256).alias("body"),
                     F.coalesce(skewed, F.lit(False)).alias("skewed"))
        .groupBy("req_id", "received_ms", "log_date", "reason", "body", "skewed")
        .agg(F.count(F.lit(1)).alias("copies")))
    per_body_date = deliveries.groupBy("body", "log_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("req_id").alias("first_here"))
    first_overall = F.min("first_here").over(Window.partitionBy("body"))
    retries = (per_body_date.withColumn("first", first_overall)
               .groupBy("log_date")
               .agg(F.sum(F.col("n") - F.when(F.col("first_here") == F.col("first"), 1).otherwise(0))
                    .cast("long").alias("retries")))
    flagged = flag_late(deliveries.drop("body"), "req_id", "received_ms", late_ms)
    per_day = flagged.groupBy("log_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if("late").alias("late"),
        F.count_if("skewed").alias("clock_skewed"))
    return (per_day.join(retries, "log_date", "left")
            .select("log_date", F.col("rows").cast("long").alias("rows"), "deliveries",
                    (F.col("rows") - F.col("deliveries")).cast("long").alias("redelivered"),
                    F.coalesce("retries", F.lit(0)).cast("long").alias("retries"),
                    "rejected", "late", "clock_skewed"))


def late_events_daily(events: DataFrame, jobs: list[str], late_ms: int = LATE_BOUND_MS) -> DataFrame:
    """Per UTC date of the events and job: how many it ignores as late, and how late they arrived.

    The lag of an event is the largest time of all events before it (smaller
    ``req_id``) minus its own. All ``jobs`` ignore the same events.
    """
    lag = F.col("before") - F.col("ts")
    late = F.when(lag > F.lit(late_ms), lag)
    per_day = prior_max(materialize(events), "req_id", "ts", "before").groupBy("log_date").agg(
        F.count(F.lit(1)).alias("events"), F.count(late).alias("late_events"), F.avg(late).alias("avg_lag_ms"),
        F.max(late).alias("max_lag_ms"))
    return per_day.select("log_date", F.explode(F.array(*[F.lit(j) for j in jobs])).alias("job"),
                          "events", "late_events", "avg_lag_ms", "max_lag_ms")


def ids_and_shapes(requests: DataFrame) -> DataFrame:
    """Deliveries and shapes of the valid logs, each once and in rows of their own.

    Logs of one shape have the same member names and kinds of values, their
    ``kinds``. A delivery (``is_shape`` 0) has a digest of its shape only, so
    that removing copies holds short rows; shapes (``is_shape`` 1) are few.
    """
    v = F.col("_v")
    typ = J.member_text(v, "type")
    topic = F.when(F.coalesce(typ == F.lit("startup"), F.lit(False)), F.lit("startup")).otherwise(F.lit("event"))
    kinds = F.transform(F.map_entries(J.members(v)),
                        lambda m: F.struct(m["key"].alias("field"), J.kind(m["value"]).alias("kind")))
    logs = (requests.withColumn("_v", J.parse("log_string"))
            .where(J.is_object("log_string", v))
            .select("req_id", utc_date("received_ms").alias("log_date"), topic.alias("topic"), kinds.alias("kinds"))
            .withColumn("shape", F.unhex(F.md5(F.to_json("kinds")))))
    delivery, shape = ["shape", "log_date", "topic", "req_id"], ["shape", "kinds"]
    return logs.groupingSets([delivery, shape], *delivery, "kinds").agg(F.grouping("req_id").alias("is_shape"))


def log_field_inventory(requests: DataFrame) -> DataFrame:
    """Per (UTC date, topic, member name): logs having it, JSON nulls, value kinds."""
    counts = ids_and_shapes(requests).groupBy("shape", "log_date", "topic", "kinds", "is_shape").agg(F.count(F.lit(1)).alias("logs"))
    # A shape has one row with its kinds, and one for each date and topic.
    fields = (counts.withColumn("kinds", F.max("kinds").over(Window.partitionBy("shape")))
              .where("is_shape = 0")
              .select("log_date", "topic", "logs", F.inline("kinds")))
    return (fields.groupBy("log_date", "topic", "field")
            .agg(F.sum("logs").alias("rows"),
                 F.sum(F.when(F.col("kind") == "null", F.col("logs")).otherwise(F.lit(0))).alias("null_rows"),
                 F.array_sort(F.collect_set("kind")).alias("types")))
