"""Streaming jobs run over a data folder until its input is drained.

Each call runs the job in a fresh folder under the shared work folder: the
table is read as a file stream, every micro-batch is processed, and the
job's serving table is returned as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.plans.alerts import alert_windows_cte
from shoppulse.plans.logs import with_logs
from shoppulse.plans.orders import (CHANGES_CTE, ORDER_AMOUNT_HOURLY_SQL, ORDER_BACKFILL_SQL,
                                   ORDER_STATE_CURRENT_SQL, USER_INFO_CURRENT_SQL, binlog_order_relay, with_orders)
from shoppulse.session import run_dir
from shoppulse.sources.streams import folder_topic, publish_folder, table_stream
from shoppulse.streaming.collector import CollectorJob
from shoppulse.streaming.dau import DauHourlyJob, DauJob
from shoppulse.streaming.eventtime import AlertJob, EventCountJob
from shoppulse.streaming.ledger import totals
from shoppulse.streaming.orders import OrderJob, OrderStateJob, OrderTopicJob
from shoppulse.streaming.saledetail import SaleDetailJob


def collector_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stamp, route, archive and quarantine every app-log delivery."""
    job = CollectorJob(run_dir(spark, "collector"))
    job.run(table_stream(spark, data_dir, "app_requests", max_files_per_trigger))
    return job.published(spark)


def dau_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """DAU table kept by the streaming job: one row per device and UTC day."""
    job = DauJob(run_dir(spark, "dau"))
    job.run(table_stream(spark, data_dir, "app_requests", max_files_per_trigger))
    return job.table_rows(spark)


def dau_hourly_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Devices first seen per UTC date and hour, kept current as startups arrive."""
    job = DauHourlyJob(run_dir(spark, "dau_hourly"))
    job.run(table_stream(spark, data_dir, "app_requests", max_files_per_trigger))
    return job.table_rows(spark)


def order_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Masked order table kept by the streaming order job."""
    job = OrderJob(run_dir(spark, "orders"))
    job.run(table_stream(spark, data_dir, "binlog_entries", max_files_per_trigger))
    return job.table_rows(spark)


def stream_batch_ledger(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """What the collector, active-device and order jobs received, rejected, dropped as repeated and kept, from their ledgers."""
    root = run_dir(spark, "ledger")
    collector, dau, orders = CollectorJob(f"{root}/collector"), DauJob(f"{root}/dau"), OrderJob(f"{root}/orders")
    collector.run(table_stream(spark, data_dir, "app_requests", max_files_per_trigger))
    dau.run(collector.startup_topic(spark))
    orders.run(table_stream(spark, data_dir, "binlog_entries", max_files_per_trigger))
    return totals(spark, collector.ledger, dau.ledger, orders.ledger)


def order_topic_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order table built from the relay's messages: publish them to the order topic, then read the topic as a stream."""
    root = run_dir(spark, "order_topic")
    publish_folder(binlog_order_relay(spark, data_dir), f"{root}/topic")
    job = OrderTopicJob(f"{root}/job")
    job.run(folder_topic(spark, f"{root}/topic", max_files_per_trigger))
    return job.table_rows(spark)


def order_revenue_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly order revenue serving table, refreshed per micro-batch."""
    job = OrderJob(run_dir(spark, "order_revenue"), revenue=True)
    job.run(table_stream(spark, data_dir, "binlog_entries", max_files_per_trigger))
    return job.revenue_rows(spark)


def order_state_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state per order from inserts, updates and deletes."""
    job = OrderStateJob(run_dir(spark, "order_state"))
    job.run(table_stream(spark, data_dir, "binlog_entries", max_files_per_trigger))
    return job.table_rows(spark)


def sale_detail_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Index of order lines with their order and buyer, as the sale search reads it."""
    job = SaleDetailJob(run_dir(spark, "sale_detail"))
    job.run(table_stream(spark, data_dir, "binlog_entries", max_files_per_trigger))
    return job.table_rows(spark)


def alert_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Coupon-abuse alerts over sliding windows with a 30 s lateness bound."""
    job = AlertJob(run_dir(spark, "alerts"))
    job.run(table_stream(spark, data_dir, "app_requests", max_files_per_trigger))
    job.flush(spark)
    return job.table_rows(spark)


def event_counts_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute event counts by action, emitted once each minute is final."""
    job = EventCountJob(run_dir(spark, "event_counts"))
    job.run(table_stream(spark, data_dir, "app_requests", max_files_per_trigger))
    job.flush(spark)
    return job.table_rows(spark)


# Events that are not late: time at least 30 s below the running maximum of earlier req_ids.
_ON_TIME_CTE = """
pe AS (SELECT e.*, max(ts) OVER (ORDER BY req_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM e),
ot AS (SELECT * EXCLUDE (pm) FROM pe WHERE pm IS NULL OR ts >= pm - 30000)
"""

ALERT_STREAM_SQL = with_logs(_ON_TIME_CTE.strip() + ",\n" + alert_windows_cte("ot").strip() + """
SELECT * FROM al""")
EVENT_COUNTS_STREAM_SQL = with_logs(_ON_TIME_CTE.strip() + """
SELECT ts // 60000 * 60000 AS minute_start, evid, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT mid) AS BIGINT) AS devices, CAST(count(DISTINCT uid) AS BIGINT) AS accounts
FROM ot GROUP BY 1, 2""")
STREAM_BATCH_LEDGER_SQL = with_orders(with_logs("""
x AS (SELECT 'collector' AS job, (SELECT count(*) FROM app_requests) AS received,
             (SELECT count(*) FROM t WHERE reason IS NOT NULL) AS rejected, (SELECT count(*) FROM t WHERE reason IS NULL) AS kept
      UNION ALL SELECT 'dau', (SELECT count(*) FROM s), 0, (SELECT count(*) FROM (SELECT DISTINCT log_date, mid FROM s))
      UNION ALL SELECT 'orders', (SELECT count(*) FROM rj), (SELECT count(*) FROM rj WHERE reason IS NOT NULL), (SELECT count(*) FROM ob))
SELECT job, received, rejected, received - rejected - kept AS repeated, kept FROM x""")[len("WITH "):])
DAU_HOURLY_STREAM_SQL = with_logs("""
f AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY req_id) = 1)
SELECT log_date, log_hour, CAST(count(*) AS BIGINT) AS dau FROM f GROUP BY 1, 2""")
ORDER_STREAM_SQL = ORDER_TOPIC_STREAM_SQL = ORDER_BACKFILL_SQL
ORDER_REVENUE_STREAM_SQL = ORDER_AMOUNT_HOURLY_SQL
ORDER_STATE_STREAM_SQL = ORDER_STATE_CURRENT_SQL
SALE_DETAIL_STREAM_SQL = with_orders("us AS (" + USER_INFO_CURRENT_SQL + """),
ln AS (
  SELECT el.seq, el.pos, max(value) FILTER (WHERE name = 'id') AS id, max(value) FILTER (WHERE name = 'order_id') AS order_id,
    max(value) FILTER (WHERE name = 'sku_id') AS sku_id, max(value) FILTER (WHERE name = 'sku_name') AS sku_name,
    max(value) FILTER (WHERE name = 'order_price') AS price, max(value) FILTER (WHERE name = 'sku_num') AS num
  FROM el JOIN kv ON kv.seq = el.seq AND kv.pos = el.pos AND kv.side = 'after'
  WHERE el.database = 'shop' AND el.table_name = 'order_detail' AND el.event_type = 'INSERT' GROUP BY 1, 2),
ll AS (SELECT * FROM ln WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1),
bd AS (SELECT *, CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(birthday AS DATE) END AS born FROM us),
j AS (SELECT ll.*, ob.user_id, ob.province_id, ob.create_date, TRY_CAST(ob.create_date AS DATE) AS d, bd.born, bd.gender, bd.user_level
      FROM ll JOIN ob ON ob.id = ll.order_id LEFT JOIN bd ON bd.id = ob.user_id)
SELECT id AS order_detail_id, order_id, user_id, sku_id, gender AS user_gender,
  CAST(year(d) - year(born) - CASE WHEN (month(d), day(d)) < (month(born), day(born)) THEN 1 ELSE 0 END AS INTEGER) AS user_age,
  user_level,
  CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(price AS DECIMAL(18,2)) END AS sku_price, sku_name,
  CASE WHEN regexp_full_match(num, '[+-]?[0-9]+') THEN TRY_CAST(num AS BIGINT) END AS sku_num, province_id, create_date AS dt
FROM j""")


# Inserted shop.order_info elements and their after-image pairs (last pair of a name wins).
_RELAY_SOURCE = """
SELECT el.seq, el.pos FROM el
WHERE el.database = 'shop' AND el.table_name = 'order_info' AND el.event_type = 'INSERT'"""
RELAY_PAIRS_SQL = "WITH " + CHANGES_CTE.strip() + """
SELECT kv.seq, kv.pos, kv.name, kv.value FROM kv JOIN el USING (seq, pos)
WHERE kv.side = 'after' AND el.database = 'shop' AND el.table_name = 'order_info' AND el.event_type = 'INSERT'"""


def with_orders_rows_sql() -> str:
    """DuckDB statement of the (seq, pos) of every inserted shop order row."""
    return "WITH " + CHANGES_CTE.strip() + _RELAY_SOURCE
