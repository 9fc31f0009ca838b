"""App engagement jobs: event mix, page flow, sessions, conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import changelog, graph, logs, sessions
from shoppulse.plans.logs import with_logs
from shoppulse.plans.orders import with_orders
from shoppulse.sources import tables

EVENT_MIX_HOURLY_SQL = with_logs("""x AS (SELECT 1)
SELECT log_date, log_hour, evid, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT mid) AS BIGINT) AS devices,
       CAST(count(DISTINCT uid) AS BIGINT) AS accounts FROM e GROUP BY 1, 2, 3""")
PAGE_TRANSITION_COUNTS_SQL = with_logs("""x AS (SELECT 1)
SELECT pgid, npgid, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT mid) AS BIGINT) AS devices
FROM e WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY 1, 2""")
_SESSIONS_CTE = """
v AS (SELECT req_id, mid, uid, CASE WHEN topic = 'event' THEN evid END AS evid, topic, ts FROM t WHERE reason IS NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS st
      FROM v WINDOW w AS (PARTITION BY mid ORDER BY ts, req_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY mid ORDER BY ts, req_id ROWS UNBOUNDED PRECEDING) AS sid FROM g),
ds AS (SELECT mid, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS logs,
         CAST(count(*) FILTER (WHERE topic = 'startup') AS BIGINT) AS startups,
         CAST(count(*) FILTER (WHERE evid = 'coupon') AS BIGINT) AS coupons,
         CAST(count(DISTINCT uid) AS BIGINT) AS accounts
       FROM n GROUP BY mid, sid)
"""
DEVICE_SESSIONS_SQL = with_logs(_SESSIONS_CTE + "SELECT * FROM ds")
SESSION_LENGTH_DISTRIBUTION_SQL = with_logs(_SESSIONS_CTE + """
SELECT strftime(epoch_ms(session_start), '%Y-%m-%d') AS session_date,
       CASE WHEN session_end - session_start < 1000 THEN 0
            ELSE CAST(2 ** floor(log2((session_end - session_start) // 1000)) AS BIGINT) END AS duration_from,
       CAST(2 ** floor(log2(logs)) AS BIGINT) AS logs_from, CAST(count(*) AS BIGINT) AS sessions
FROM ds GROUP BY 1, 2, 3""")
DAU_ORDER_CONVERSION_DAILY_SQL = with_orders(with_logs("""
ac AS (SELECT DISTINCT log_date, uid FROM t WHERE reason IS NULL AND uid IS NOT NULL),
bu AS (SELECT DISTINCT create_date AS log_date, user_id AS uid FROM ob WHERE user_id IS NOT NULL)
SELECT ac.log_date, CAST(count(*) AS BIGINT) AS active_accounts, CAST(count(bu.uid) AS BIGINT) AS buyers,
       count(bu.uid) / count(*) AS rate
FROM ac LEFT JOIN bu USING (log_date, uid) GROUP BY 1""")[len("WITH "):])


def _events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return logs.parse_event_logs(tables.app_requests(spark, data_dir), columns)


def event_mix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """App events per UTC date, hour and action, with devices and accounts."""
    ev = _events(spark, data_dir, ["log_date", "log_hour", "evid", "mid", "uid"])
    return ev.groupBy("log_date", "log_hour", "evid").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("mid").alias("devices"),
        F.count_distinct("uid").alias("accounts"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir, ["pgid", "npgid", "mid"])
    return (ev.where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
            .groupBy("pgid", "npgid").agg(F.count(F.lit(1)).alias("transitions"),
                                          F.count_distinct("mid").alias("devices")))


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users move from each page to each next page."""
    return page_transitions(spark, data_dir)


def page_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of app pages in the page-to-next-page flow."""
    return graph.pagerank(page_transitions(spark, data_dir), "pgid", "npgid", "transitions")


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """App sessions per device, split by more than thirty minutes of silence."""
    return sessions.device_sessions(logs.session_logs(tables.app_requests(spark, data_dir)))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date of their start, sessions by duration in seconds and by number of logs, in doubling buckets."""
    return sessions.length_distribution(device_sessions(spark, data_dir))


def dau_order_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date, the share of active app accounts that ordered that date."""
    typed = logs.typed_logs(tables.app_requests(spark, data_dir), dedup=False, columns=["log_date", "uid"]).where(
        F.col("reason").isNull() & F.col("uid").isNotNull())
    active = typed.select("log_date", "uid").distinct()
    buyers = (changelog.order_table(tables.binlog_entries(spark, data_dir))
              .where(F.col("user_id").isNotNull())
              .select(F.col("create_date").alias("log_date"), F.col("user_id").alias("uid"))
              .distinct().withColumn("buyer", F.lit(True)))
    return (active.join(buyers, ["log_date", "uid"], "left").groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("active_accounts"), F.count_if(F.col("buyer").isNotNull()).alias("buyers"))
            .withColumn("rate", (F.col("buyers") / F.col("active_accounts")).cast("double")))
