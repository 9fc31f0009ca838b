"""Jobs over the raw app-log deliveries: typing, rejects, intake quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import logs, quality
from shoppulse.session import run_dir, written
from shoppulse.sources import tables

# Typed deliveries in DuckDB: one row per req_id with its verdict and members.
TYPED_LOGS_CTE = """
d AS (SELECT DISTINCT req_id, collector, received_ms, log_string FROM app_requests),
j AS (
  SELECT *, coalesce(try(json_valid(log_string)), false)
            AND try(json_type(log_string)) = 'OBJECT' AS is_obj
  FROM d),
t AS (
  SELECT req_id, received_ms, collector, log_string,
    CASE WHEN NOT is_obj THEN 'malformed'
         WHEN coalesce(json_type(log_string, '$.mid') = 'VARCHAR'
                       AND json_extract_string(log_string, '$.mid') <> '', false) = false THEN 'no_mid'
    END AS reason,
    CASE WHEN is_obj AND json_type(log_string, '$.type') = 'VARCHAR'
              AND json_extract_string(log_string, '$.type') = 'startup' THEN 'startup' ELSE 'event' END AS topic,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.mid') END AS mid,
    CASE WHEN is_obj THEN nullif(json_extract_string(log_string, '$.uid'), '') END AS uid,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.appid') END AS appid,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.area') END AS area,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.os') END AS os,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.ch') END AS ch,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.type') END AS type,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.vs') END AS vs,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.evid') END AS evid,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.pgid') END AS pgid,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.npgid') END AS npgid,
    CASE WHEN is_obj THEN json_extract_string(log_string, '$.itemid') END AS itemid,
    received_ms AS ts,
    strftime(epoch_ms(received_ms), '%Y-%m-%d') AS log_date,
    strftime(epoch_ms(received_ms), '%H') AS log_hour
  FROM j),
s AS (SELECT req_id, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour
      FROM t WHERE reason IS NULL AND topic = 'startup'),
e AS (SELECT req_id, mid, uid, appid, area, os, ch, type, evid, pgid, npgid, itemid, ts, log_date, log_hour
      FROM t WHERE reason IS NULL AND topic = 'event')
"""


def with_logs(body: str) -> str:
    """A DuckDB statement over the typed-log views ``t``, ``s`` (startups), ``e`` (events)."""
    return "WITH " + TYPED_LOGS_CTE.strip() + ",\n" + body.strip()


PARSE_STARTUP_LOGS_SQL = with_logs("x AS (SELECT 1) SELECT * FROM s")
PARSE_EVENT_LOGS_SQL = with_logs("x AS (SELECT 1) SELECT * FROM e")
LOG_REJECTS_SQL = with_logs(
    "x AS (SELECT 1) SELECT req_id, received_ms, collector, reason, log_string FROM t WHERE reason IS NOT NULL")

INGEST_QUALITY_DAILY_SQL = with_logs("""
dd AS (
  SELECT d.*, strftime(epoch_ms(received_ms), '%Y-%m-%d') AS ld,
    max(received_ms) OVER (ORDER BY req_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
    min(req_id) OVER (PARTITION BY log_string) AS first_same
  FROM d),
skew AS (
  SELECT t.req_id FROM t
  WHERE t.reason IS NULL AND json_type(t.log_string, '$.ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND abs(CAST(json_extract(t.log_string, '$.ts') AS DOUBLE) - t.received_ms) > 3600000),
raw AS (SELECT strftime(epoch_ms(received_ms), '%Y-%m-%d') AS ld, count(*) AS n FROM app_requests GROUP BY 1)
SELECT dd.ld AS log_date, CAST(max(raw.n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS deliveries,
  CAST(max(raw.n) - count(*) AS BIGINT) AS redelivered,
  CAST(count(*) FILTER (WHERE dd.req_id > dd.first_same) AS BIGINT) AS retries,
  CAST(count(*) FILTER (WHERE t.reason IS NOT NULL) AS BIGINT) AS rejected,
  CAST(count(*) FILTER (WHERE dd.received_ms < dd.prev_max - 30000) AS BIGINT) AS late,
  CAST(count(skew.req_id) AS BIGINT) AS clock_skewed
FROM dd JOIN t USING (req_id) JOIN raw USING (ld) LEFT JOIN skew USING (req_id)
GROUP BY dd.ld
""")


LATE_EVENT_REPORT_SQL = with_logs("""
pe AS (SELECT log_date, max(ts) OVER (ORDER BY req_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS lag FROM e)
SELECT log_date, job, count(*) AS events, count(*) FILTER (WHERE lag > 30000) AS late_events,
       avg(lag) FILTER (WHERE lag > 30000) AS avg_lag_ms, max(lag) FILTER (WHERE lag > 30000) AS max_lag_ms
FROM pe, (VALUES ('alert_stream'), ('event_counts_stream')) j(job) GROUP BY 1, 2""")


def _parsed(spark: SparkSession, data_dir: str, topic: str, columns: list[str], table: str | None) -> DataFrame:
    """Writes the logs of a topic and the rejected ones to two partitions of ``table`` in one pass, and returns the former."""
    rows = logs.topic_and_rejects(tables.app_requests(spark, data_dir), topic, columns).withColumn("rejected", F.col("reason").isNotNull())
    path = table or run_dir(spark, "parsed_logs")
    rows.write.mode("overwrite").partitionBy("rejected").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).where("not rejected").select(*columns)


def parse_startup_logs(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Startup logs typed into columns, one row per delivery; invalid logs go to the partition ``rejected=true`` of ``table``."""
    return _parsed(spark, data_dir, logs.STARTUP, logs.STARTUP_COLUMNS, table)


def parse_event_logs(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every other valid log typed into columns, one row per delivery; invalid logs go to the partition ``rejected=true`` of ``table``."""
    return _parsed(spark, data_dir, logs.EVENT, logs.EVENT_COLUMNS, table)


def log_rejects(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Quarantine table of deliveries that cannot be typed, with their reason."""
    return written(logs.log_rejects(tables.app_requests(spark, data_dir)), table or run_dir(spark, "log_rejects"))


def ingest_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake counts: deliveries, redeliveries, retries, rejects, late, skewed clocks."""
    return quality.ingest_quality_daily(tables.app_requests(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date and event-time stream, the events it ignores as late and how late they arrived."""
    events = logs.parse_event_logs(tables.app_requests(spark, data_dir), ["ts", "log_date"])
    return quality.late_events_daily(events, ["alert_stream", "event_counts_stream"])


def log_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each top-level JSON member appears, per UTC day and topic."""
    return quality.log_field_inventory(tables.app_requests(spark, data_dir))
