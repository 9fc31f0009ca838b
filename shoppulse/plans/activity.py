"""Daily-active-device jobs over the app-log deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import activity, logs, returning
from shoppulse.plans.logs import with_logs
from shoppulse.session import materialize, run_dir, written
from shoppulse.sources import tables
from shoppulse.sources.activedays import ActiveDays


def _startups(spark: SparkSession, data_dir: str, dedup: bool = False) -> DataFrame:
    typed = logs.typed_logs(tables.app_requests(spark, data_dir), dedup=dedup)
    return logs.startups_of(typed)


def dau_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DAU table's rows: each device's earliest startup per UTC day."""
    return activity.first_startup_per_day(_startups(spark, data_dir))


DAU_ROWS_CTE = """
r AS (SELECT * EXCLUDE (rn) FROM (
  SELECT s.*, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, req_id) AS rn FROM s) WHERE rn = 1)
"""

DAU_BACKFILL_SQL = with_logs(DAU_ROWS_CTE + "SELECT * FROM r")
DAU_DAILY_SQL = with_logs("x AS (SELECT 1) SELECT log_date, CAST(count(DISTINCT mid) AS BIGINT) AS dau FROM s GROUP BY 1")
DAU_HOURLY_SQL = with_logs(DAU_ROWS_CTE + "SELECT log_date, log_hour, CAST(count(*) AS BIGINT) AS dau FROM r GROUP BY 1, 2")
NEW_DEVICES_DAILY_SQL = with_logs("""
f AS (SELECT mid, min(log_date) AS first_date FROM s GROUP BY 1)
SELECT dd.log_date, CAST(count(f.mid) AS BIGINT) AS new_devices
FROM (SELECT DISTINCT log_date FROM s) dd LEFT JOIN f ON f.first_date = dd.log_date GROUP BY 1""")
STARTUP_DEDUP_COUNTS_SQL = with_logs("""
x AS (SELECT 1)
SELECT log_date, CAST(count(*) AS BIGINT) AS startups, CAST(count(DISTINCT mid) AS BIGINT) AS kept,
       CAST(count(*) - count(DISTINCT mid) AS BIGINT) AS dropped FROM s GROUP BY 1""")
DAU_BY_SEGMENT_SQL = with_logs(DAU_ROWS_CTE + """
SELECT log_date, CAST(3 - grouping(os) - grouping(ch) - grouping(vs) AS INTEGER) AS level, os, ch, vs,
       CAST(count(*) AS BIGINT) AS dau
FROM r GROUP BY GROUPING SETS ((log_date, os, ch, vs), (log_date, os, ch), (log_date, os), (log_date))""")
DAU_BY_PROVINCE_SQL = with_logs(DAU_ROWS_CTE + """,
m AS (SELECT r.log_date, p.province_id, p.name FROM r LEFT JOIN provinces p ON p.area_code = r.area)
SELECT dd.log_date, p.province_id, p.name, CAST(count(m.log_date) AS BIGINT) AS dau
FROM (SELECT DISTINCT log_date FROM r) dd CROSS JOIN provinces p
LEFT JOIN m ON m.log_date = dd.log_date AND m.province_id = p.province_id
GROUP BY 1, 2, 3
UNION ALL
SELECT log_date, NULL, NULL, CAST(count(*) AS BIGINT) FROM m WHERE province_id IS NULL GROUP BY 1""")
VERSION_ADOPTION_DAILY_SQL = with_logs(DAU_ROWS_CTE + """
SELECT log_date, vs, CAST(count(*) AS BIGINT) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS share
FROM r GROUP BY 1, 2""")
DEVICE_RETENTION_COHORTS_SQL = with_logs("""
a AS (SELECT DISTINCT mid, CAST(log_date AS DATE) AS d FROM s),
c AS (SELECT mid, min(d) AS cohort FROM a GROUP BY 1),
sz AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1),
sp AS (SELECT cohort, n, k FROM sz, range(14) r(k) WHERE cohort + CAST(k AS INTEGER) <= (SELECT max(d) FROM a)),
rt AS (SELECT c.cohort, CAST(a.d - c.cohort AS BIGINT) AS k, count(*) AS n FROM a JOIN c USING (mid) GROUP BY 1, 2)
SELECT strftime(sp.cohort, '%Y-%m-%d') AS cohort_date, CAST(sp.k AS INTEGER) AS day_offset,
       CAST(sp.n AS BIGINT) AS cohort_size, CAST(coalesce(rt.n, 0) AS BIGINT) AS retained,
       coalesce(rt.n, 0) / sp.n AS rate
FROM sp LEFT JOIN rt ON rt.cohort = sp.cohort AND rt.k = sp.k""")
CHANNEL_NEW_DEVICES_SQL = with_logs("""
f AS (SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY mid ORDER BY ts, req_id) rn FROM s) WHERE rn = 1)
SELECT log_date, ch, CAST(count(*) AS BIGINT) AS new_devices FROM f GROUP BY 1, 2""")
DAU_DAY_OVER_DAY_SQL = with_logs("""
dd AS (SELECT CAST(log_date AS DATE) AS d, count(DISTINCT mid) AS dau FROM s GROUP BY 1)
SELECT strftime(a.d, '%Y-%m-%d') AS log_date, CAST(a.dau AS BIGINT) AS dau,
       CAST(coalesce(b.dau, 0) AS BIGINT) AS prev_dau, CAST(a.dau - coalesce(b.dau, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(b.dau, 0) > 0 THEN a.dau / b.dau END AS ratio
FROM dd a LEFT JOIN dd b ON b.d = a.d - INTERVAL 1 DAY""")


WEEKLY_ACTIVE_DEVICES_SQL = with_logs("""
dd AS (SELECT DISTINCT mid, CAST(log_date AS DATE) AS d FROM s),
ds AS (SELECT DISTINCT CAST(log_date AS DATE) AS d FROM s)
SELECT strftime(ds.d, '%Y-%m-%d') AS log_date, CAST(count(DISTINCT dd.mid) AS BIGINT) AS active_devices
FROM ds JOIN dd ON dd.d BETWEEN ds.d - INTERVAL 6 DAY AND ds.d GROUP BY 1""")

ACTIVE_DEVICES_BY_RANGE_SQL = with_logs("""
dd AS (SELECT DISTINCT mid, log_date FROM s),
ds AS (SELECT DISTINCT log_date FROM s)
SELECT a.log_date AS from_date, b.log_date AS to_date, CAST(count(DISTINCT dd.mid) AS BIGINT) AS devices
FROM ds a JOIN ds b ON a.log_date <= b.log_date JOIN dd ON dd.log_date BETWEEN a.log_date AND b.log_date GROUP BY 1, 2""")


def active_devices_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active devices between any two dates, from a kept bitmap for each date."""
    return ActiveDays(run_dir(spark, "active_days")).add(spark, tables.app_requests(spark, data_dir), 0).all_ranges(spark)


def dau_backfill(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Batch rebuild of the DAU table: earliest startup per device and UTC day.

    Writes the table partitioned by log_date (replacing only the dates it
    covers) at ``table`` (a new folder under the work root by default) and
    returns it.
    """
    return written(dau_rows(spark, data_dir), table or run_dir(spark, "dau_table"), ["log_date"], ["mid"])


def dau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices per UTC date."""
    return activity.dau_daily(_startups(spark, data_dir))


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices counted in the UTC hour they were first seen each day."""
    return activity.dau_hourly(dau_rows(spark, data_dir))


def new_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose first startup in the whole history falls on each date."""
    return activity.new_devices_daily(_startups(spark, data_dir))


def startup_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, startup deliveries before and after keeping one per device."""
    return activity.startup_dedup_counts(_startups(spark, data_dir))


def dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU by os, channel and version, with subtotal levels."""
    return activity.dau_by_segment(dau_rows(spark, data_dir))


def dau_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU per date and province of the log's area, every province shown."""
    return activity.dau_by_province(dau_rows(spark, data_dir), tables.provinces(spark, data_dir))


def version_adoption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's active devices on each app version."""
    return activity.version_adoption_daily(dau_rows(spark, data_dir))


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-N retention of each cohort of new devices, N = 0..13."""
    return activity.device_retention_cohorts(_startups(spark, data_dir))


def channel_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices per date by the channel of their first startup."""
    return activity.channel_new_devices(_startups(spark, data_dir))


def dau_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's DAU against the calendar day before."""
    return activity.dau_day_over_day(activity.dau_daily(_startups(spark, data_dir)))


def dau_approx_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate DAU per date from mergeable HLL sketches."""
    return activity.dau_approx_daily(activity.daily_device_sketches(_startups(spark, data_dir)))


def weekly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices with a startup in the 7 days ending on each UTC date."""
    return activity.rolling_active_devices(_startups(spark, data_dir), 7)


def device_return_score(spark: SparkSession, data_dir: str, date: str, quality: Observation | None = None) -> DataFrame:
    """Chance of every device known before ``date`` to start the app again in the week from then on.

    The ROC area against what the devices then did is reported as the metric
    ``roc_area`` (null unless some came back and some did not).
    """
    requests = tables.app_requests(spark, data_dir)
    scores = materialize(returning.device_return_score(requests, date))
    area = F.lit(returning.return_roc_area(scores, requests, date)).cast("double")
    return scores.observe(quality or "return_score", F.max(area).alias("roc_area"))
