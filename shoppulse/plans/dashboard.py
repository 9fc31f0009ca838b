"""Dashboard jobs: answers from serving tables that are kept between runs.

Each report takes the folder of kept tables as ``kept``. Without it, the tables
are first built from the raw tables, which is what a backfill does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timecols import date_ms, previous_date
from shoppulse.operators import changelog, reports
from shoppulse.plans.activity import DAU_ROWS_CTE
from shoppulse.plans.logs import with_logs
from shoppulse.plans.orders import with_orders
from shoppulse.session import run_dir
from shoppulse.sources import tables
from shoppulse.sources.serving import ServingTables


def build_serving_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> ServingTables:
    """Bring the serving tables under ``root`` (a new folder by default) up to date with the raw tables."""
    return ServingTables(root or run_dir(spark, "serving")).update(
        spark, tables.app_requests(spark, data_dir), tables.binlog_entries(spark, data_dir))


def _chart_tables(spark: SparkSession, data_dir: str, date: str, kept: str | None) -> ServingTables:
    """Kept tables, or new ones with the active devices of ``date`` and the day before only."""
    if kept:
        return ServingTables(kept)
    received = F.col("received_ms")
    requests = tables.app_requests(spark, data_dir).where(
        (received >= date_ms(previous_date(date))) & (received < date_ms(date) + 86_400_000))
    return ServingTables(run_dir(spark, "serving")).update(spark, requests, tables.binlog_entries(spark, data_dir))


def realtime_total(spark: SparkSession, data_dir: str, date: str, kept: str | None = None) -> DataFrame:
    """Headline for one date: active devices, new devices and order revenue."""
    served = ServingTables(kept) if kept else build_serving_tables(spark, data_dir)
    return reports.realtime_total(*served.read(spark), date)


def realtime_total_json(spark: SparkSession, data_dir: str, date: str, kept: str | None = None) -> DataFrame:
    """Headline rows encoded as one JSON array."""
    return reports.realtime_total_json(realtime_total(spark, data_dir, date, kept))


def realtime_hour(spark: SparkSession, data_dir: str, date: str, kept: str | None = None) -> DataFrame:
    """Hourly chart: each metric per hour for a date and the day before, 24 hours filled."""
    dau, _, orders = _chart_tables(spark, data_dir, date, kept).read(spark)
    return reports.realtime_hour(dau, orders, date)


def realtime_hour_json(spark: SparkSession, data_dir: str, date: str, kept: str | None = None) -> DataFrame:
    """Hourly chart response: sparse hour-to-value maps for a date and the day before."""
    dau, _, orders = _chart_tables(spark, data_dir, date, kept).read(spark)
    return reports.realtime_hour_json(dau, orders, date)


def dashboard_headline_daily(spark: SparkSession, data_dir: str, kept: str | None = None) -> DataFrame:
    """Headlines of every date, after bringing the kept tables up to date with the logs and entries in ``data_dir``."""
    return reports.headline_daily(*build_serving_tables(spark, data_dir, kept).read(spark))


def hourly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next day's hourly revenue, forecast from the whole history of hourly revenue."""
    return reports.hourly_revenue_forecast(changelog.order_table(tables.binlog_entries(spark, data_dir)))


REALTIME_TOTAL_SQL = with_orders(with_logs(DAU_ROWS_CTE + """,
f AS (SELECT mid, min(log_date) AS first_date FROM s GROUP BY 1)
SELECT * FROM (VALUES
  (1, 'dau', '新增日活', CAST((SELECT count(*) FROM r WHERE log_date = '2024-03-05') AS DECIMAL(38,2))),
  (2, 'new_mid', '新增设备', CAST((SELECT count(*) FROM f WHERE first_date = '2024-03-05') AS DECIMAL(38,2))),
  (3, 'order_amount', '新增交易额',
   CAST((SELECT coalesce(sum(total_amount), 0) FROM ob WHERE create_date = '2024-03-05') AS DECIMAL(38,2)))
) v(pos, id, name, value)""")[len("WITH "):])
REALTIME_HOUR_SQL = with_orders(with_logs(DAU_ROWS_CTE + """,
hrs AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) x(h)),
m AS (SELECT 'dau' AS metric, log_date AS day, log_hour AS hour, CAST(count(*) AS DECIMAL(38,2)) AS v FROM r GROUP BY 2, 3
      UNION ALL
      SELECT 'order_amount', create_date, create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2))
      FROM ob GROUP BY 2, 3)
SELECT mm.metric, hrs.hour,
  CAST(coalesce(max(m.v) FILTER (WHERE m.day = '2024-03-05'), 0) AS DECIMAL(38,2)) AS today,
  CAST(coalesce(max(m.v) FILTER (WHERE m.day = '2024-03-04'), 0) AS DECIMAL(38,2)) AS yesterday
FROM (SELECT unnest(['dau', 'order_amount']) AS metric) mm CROSS JOIN hrs
LEFT JOIN m ON m.metric = mm.metric AND m.hour = hrs.hour GROUP BY 1, 2""")[len("WITH "):])
DASHBOARD_HEADLINE_DAILY_SQL = with_orders(with_logs(DAU_ROWS_CTE + """,
f AS (SELECT mid, min(log_date) AS first_date FROM s GROUP BY 1),
ac AS (SELECT log_date AS report_date, count(*) AS dau FROM r GROUP BY 1),
nw AS (SELECT first_date AS report_date, count(*) AS new_devices FROM f GROUP BY 1),
pl AS (SELECT create_date AS report_date, count(*) AS orders, sum(total_amount) AS amount FROM ob GROUP BY 1)
SELECT report_date, CAST(coalesce(dau, 0) AS BIGINT) AS dau, CAST(coalesce(new_devices, 0) AS BIGINT) AS new_devices,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount
FROM ac FULL JOIN nw USING (report_date) FULL JOIN pl USING (report_date)""")[len("WITH "):])
