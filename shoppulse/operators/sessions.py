"""Device sessions: runs of logs separated by more than 30 minutes of silence.

A device's timeline is cut into one-minute buckets. Sessions are found inside
each (device, minute) with a lag window, and stitched across buckets from one
summary row per non-empty bucket (a window per device over those summaries),
so even a device that sends a large share of all logs is processed in
minute-sized pieces rather than in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.timecols import utc_date
from shoppulse.session import materialize

GAP_MS = 1_800_000
BUCKET_MS = 60_000


def device_sessions(logs: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per session: mid, start, end, logs, startups, coupons, accounts.

    ``logs`` has mid, uid, evid (null for startups), topic, ts, req_id.
    """
    b = logs.withColumn("bucket", F.floor(F.col("ts") / F.lit(bucket_ms)).cast("long"))
    order = Window.partitionBy("mid", "bucket").orderBy("ts", "req_id")
    local = (b.withColumn("prev_ts", F.lag("ts").over(order))
             .withColumn("starts", F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > F.lit(gap_ms)))
             .withColumn("local_start", F.max(F.when(F.col("starts"), F.col("ts"))).over(
                 order.rowsBetween(Window.unboundedPreceding, 0))))
    # The local sessions feed both the bucket summaries and the final grouping.
    local = materialize(local.drop("prev_ts"))
    # One summary row per (mid, bucket): first/last time, its last local session's start, and
    # whether its first log continues the previous non-empty bucket's last session.
    summary = local.groupBy("mid", "bucket").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                                 F.max("local_start").alias("last_local_start"),
                                                 F.count_if("starts").alias("n_starts"))
    per_mid = Window.partitionBy("mid").orderBy("bucket")
    summary = (summary.withColumn("prev_last", F.lag("last_ts").over(per_mid))
               .withColumn("continues", F.coalesce(F.col("first_ts") - F.col("prev_last") <= F.lit(gap_ms), F.lit(False)))
               .withColumn("anchor", F.when(~F.col("continues") | (F.col("n_starts") > 1), F.col("last_local_start")))
               .withColumn("carried", F.last("anchor", ignorenulls=True).over(
                   per_mid.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("carried_before", F.lag("carried").over(per_mid))
               .select("mid", "bucket", "continues", "first_ts", "carried_before"))
    # A local session that begins at its bucket's first log and continues the previous bucket
    # belongs to the session that was open at the end of that bucket.
    joined = local.join(summary, ["mid", "bucket"])
    true_start = F.when(F.col("continues") & (F.col("local_start") == F.col("first_ts")),
                        F.col("carried_before")).otherwise(F.col("local_start"))
    keyed = joined.withColumn("session_start", true_start)
    return keyed.groupBy("mid", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("topic") == F.lit("startup")).alias("startups"),
        F.count_if(F.coalesce(F.col("evid") == F.lit("coupon"), F.lit(False))).alias("coupons"),
        F.count_distinct("uid").alias("accounts"))


def _bucket(n: Column) -> Column:
    """The largest power of two that is not above a whole number; 0 for 0."""
    return F.when(n > 0, F.pow(F.lit(2), F.length(F.bin(n)) - 1).cast("long")).otherwise(F.lit(0).cast("long"))


def length_distribution(sessions: DataFrame) -> DataFrame:
    """Number of sessions per start date, duration bucket (seconds) and bucket of logs."""
    seconds = F.floor((F.col("session_end") - F.col("session_start")) / F.lit(1000)).cast("long")
    return (sessions.groupBy(utc_date("session_start").alias("session_date"), _bucket(seconds).alias("duration_from"),
                             _bucket(F.col("logs")).alias("logs_from"))
            .agg(F.count(F.lit(1)).alias("sessions")))
