"""Coupon-abuse jobs: alert windows, alerts and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import alerts, changelog, graph, logs, scoring
from shoppulse.plans.logs import with_logs
from shoppulse.plans.orders import with_orders
from shoppulse.session import materialize, run_dir, written
from shoppulse.sources import tables

def alert_windows_cte(source: str = "e") -> str:
    """DuckDB views ``aw`` (qualifying windows) and ``al`` (alerts) over event view ``source``."""
    return _ALERT_WINDOWS_CTE.replace("FROM e, range(60)", f"FROM {source} e, range(60)")


_ALERT_WINDOWS_CTE = """
w AS (SELECT e.mid, (e.ts // 5000 + 1 + r.k) * 5000 AS window_end, e.uid, e.itemid, e.evid, e.ts, e.req_id
      FROM e, range(60) r(k)),
g AS (SELECT mid, window_end,
        list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
        list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS item_ids,
        coalesce(list(evid ORDER BY ts, req_id) FILTER (WHERE evid IS NOT NULL), []) AS events,
        count(*) FILTER (WHERE evid = 'clickItem') AS clicks
      FROM w GROUP BY 1, 2),
aw AS (SELECT mid, window_end, CAST(len(uids) AS BIGINT) AS accounts, uids, coalesce(item_ids, []) AS item_ids, events
       FROM g WHERE len(uids) >= 3 AND clicks = 0),
al AS (SELECT mid || '_' || CAST(window_end // 60000 AS VARCHAR) AS alert_id, mid, uids, item_ids, events,
              window_end AS ts
       FROM aw QUALIFY row_number() OVER (PARTITION BY mid, window_end // 60000 ORDER BY window_end DESC) = 1)
"""


def with_alerts(body: str) -> str:
    return with_logs(alert_windows_cte().strip() + ",\n" + body.strip())


ALERT_WINDOWS_SQL = with_alerts("x AS (SELECT 1) SELECT * FROM aw")
ALERT_BACKFILL_SQL = with_alerts("x AS (SELECT 1) SELECT * FROM al")
ALERT_DAILY_SUMMARY_SQL = with_alerts("""
ad AS (SELECT *, strftime(epoch_ms(ts - 1), '%Y-%m-%d') AS d FROM al),
pm AS (SELECT d, mid, count(*) AS n FROM ad GROUP BY 1, 2),
tp AS (SELECT * FROM pm QUALIFY row_number() OVER (PARTITION BY d ORDER BY n DESC, mid) = 1),
ac AS (SELECT d, count(DISTINCT u) AS n FROM (SELECT d, unnest(uids) AS u FROM ad) GROUP BY 1)
SELECT ad.d AS alert_date, CAST(count(*) AS BIGINT) AS alerts, CAST(count(DISTINCT ad.mid) AS BIGINT) AS devices,
       CAST(coalesce(max(ac.n), 0) AS BIGINT) AS accounts, max(tp.mid) AS top_mid, CAST(max(tp.n) AS BIGINT) AS top_alerts
FROM ad JOIN tp USING (d) LEFT JOIN ac USING (d) GROUP BY ad.d""")
ALERT_DEVICE_RANKING_SQL = with_alerts("""
pm AS (SELECT mid, count(*) AS alerts, min(ts) AS first_ts, max(ts) AS last_ts FROM al GROUP BY 1),
ac AS (SELECT mid, count(DISTINCT u) AS n FROM (SELECT mid, unnest(uids) AS u FROM al) GROUP BY 1),
rk AS (SELECT *, row_number() OVER (ORDER BY alerts DESC, mid) AS rank FROM pm)
SELECT CAST(rank AS INTEGER) AS rank, rk.mid, CAST(alerts AS BIGINT) AS alerts, first_ts, last_ts,
       CAST(coalesce(ac.n, 0) AS BIGINT) AS accounts
FROM rk LEFT JOIN ac USING (mid) WHERE rank <= 20""")
COUPON_ABUSE_ACCOUNTS_SQL = with_alerts("""
x AS (SELECT alert_id, mid, ts, unnest(uids) AS uid FROM al)
SELECT uid, CAST(count(*) AS BIGINT) AS alerts, CAST(count(DISTINCT mid) AS BIGINT) AS devices,
       min(ts) AS first_ts, max(ts) AS last_ts FROM x GROUP BY 1""")
ALERT_REVIEW_OUTCOMES_SQL = with_alerts("""
lv AS (SELECT mid, verdict FROM alert_reviews
       QUALIFY row_number() OVER (PARTITION BY mid ORDER BY reviewed_ms DESC, review_id DESC) = 1),
am AS (SELECT DISTINCT mid FROM al)
SELECT verdict, CAST(count(*) AS BIGINT) AS devices, CAST(count(am.mid) AS BIGINT) AS alerted,
       CAST(count(*) - count(am.mid) AS BIGINT) AS not_alerted
FROM lv LEFT JOIN am USING (mid) GROUP BY 1""")
ALERT_REPEAT_DEVICES_SQL = with_alerts("""
dy AS (SELECT mid, strftime(epoch_ms(ts - 1), '%Y-%m-%d') AS alert_date, list_distinct(flatten(list(uids))) AS uids
       FROM al GROUP BY 1, 2),
pv AS (SELECT *, lag(alert_date) OVER w AS prev_date, lag(uids) OVER w AS prev_uids
       FROM dy WINDOW w AS (PARTITION BY mid ORDER BY alert_date))
SELECT mid, alert_date, prev_date, CAST(CAST(alert_date AS DATE) - CAST(prev_date AS DATE) AS INTEGER) AS gap_days,
       list_sort(list_intersect(uids, prev_uids)) AS shared_uids
FROM pv WHERE prev_date IS NOT NULL""")
ALERTED_ACCOUNT_ORDERS_DAILY_SQL = with_orders(with_alerts("""
fa AS (SELECT uid, min(ts) AS first_ts FROM (SELECT unnest(uids) AS uid, ts FROM al) GROUP BY 1),
di AS (SELECT seq, pos, TRY_CAST(value AS DECIMAL(18,2)) AS discount FROM kv
       WHERE side = 'after' AND name = 'coupon_reduce_amount' AND regexp_full_match(value, '[+-]?[0-9]+([.][0-9]{1,2})?')),
ao AS (SELECT create_date, coalesce(total_amount, 0) AS amount, coalesce(discount, 0) AS discount,
              coalesce(first_ts <= epoch_ms(TRY_CAST(create_time AS TIMESTAMP)), false) AS alerted
       FROM ob LEFT JOIN di USING (seq, pos) LEFT JOIN fa ON fa.uid = ob.user_id)
SELECT create_date, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, CAST(sum(discount) AS DECIMAL(38,2)) AS discount,
       count(*) FILTER (WHERE alerted) AS alerted_orders,
       CAST(coalesce(sum(amount) FILTER (WHERE alerted), 0) AS DECIMAL(38,2)) AS alerted_amount,
       CAST(coalesce(sum(discount) FILTER (WHERE alerted), 0) AS DECIMAL(38,2)) AS alerted_discount
FROM ao GROUP BY 1""")[len("WITH "):])
SHARED_DEVICE_ACCOUNTS_DAILY_SQL = with_logs("""
x AS (SELECT log_date, mid,
        count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS accounts,
        count(*) FILTER (WHERE evid = 'coupon') AS coupons,
        count(*) FILTER (WHERE evid = 'clickItem') AS clicks, count(*) AS events
      FROM e GROUP BY 1, 2)
SELECT log_date, mid, CAST(accounts AS BIGINT) AS accounts, CAST(coupons AS BIGINT) AS coupons,
       CAST(clicks AS BIGINT) AS clicks, CAST(events AS BIGINT) AS events FROM x WHERE accounts >= 3""")
COUPON_ITEMS_TOP_DAILY_SQL = with_logs("""
x AS (SELECT log_date, itemid, count(*) AS coupons, count(DISTINCT uid) AS accounts
      FROM e WHERE evid = 'coupon' AND itemid IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY coupons DESC, itemid) AS rank FROM x)
SELECT log_date, CAST(rank AS INTEGER) AS rank, itemid, CAST(coupons AS BIGINT) AS coupons,
       CAST(accounts AS BIGINT) AS accounts FROM r WHERE rank <= 10""")


#: What the alert rules read of an event.
WINDOW_COLUMNS = ["mid", "uid", "itemid", "evid", "ts"]


def _events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return logs.parse_event_logs(tables.app_requests(spark, data_dir), columns)


def alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table: one alert per device and minute over the whole history."""
    return alerts.alerts(_events(spark, data_dir, WINDOW_COLUMNS))


def brief_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table without action lists. Events that were delivered twice don't matter to the rest of it, so they stay."""
    return alerts.alerts(logs.events(tables.app_requests(spark, data_dir), WINDOW_COLUMNS), actions=False)


def alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same computed once, for reports that read it several times."""
    return materialize(brief_alerts(spark, data_dir))


def alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five-minute window in which a device shows coupon abuse."""
    return alerts.alert_windows(_events(spark, data_dir, WINDOW_COLUMNS))


def alert_backfill(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Batch alerts over the whole history, at most one per device and minute.

    Writes the alert table keyed by alert_id (a rebuild replaces the earlier
    version) and returns it.
    """
    return written(alert_rows(spark, data_dir), table or run_dir(spark, "alert_table"))


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: alerts, alerted devices, accounts and the device alerted most."""
    return alerts.alert_daily_summary(alert_table(spark, data_dir))


def alert_device_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty devices with the most alert minutes."""
    return alerts.alert_device_ranking(alert_table(spark, data_dir))


def coupon_abuse_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that appear in alerts, with their alerts and devices."""
    return alerts.coupon_abuse_accounts(brief_alerts(spark, data_dir))


def alert_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed devices by latest verdict, alerted or not."""
    return alerts.alert_review_outcomes(alert_table(spark, data_dir), tables.alert_reviews(spark, data_dir))


def alert_repeat_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices alerted on several days, with the gap between alert days and the accounts seen on both."""
    return alerts.repeat_devices(brief_alerts(spark, data_dir))


def alerted_account_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What coupon abuse costs: orders, revenue and discounts of accounts that an alert had already named."""
    placed = changelog.order_table(tables.binlog_entries(spark, data_dir), more=["coupon_reduce_amount"])
    return changelog.alerted_orders_daily(placed, alerts.coupon_abuse_accounts(brief_alerts(spark, data_dir)))


def shared_device_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, devices on which three or more accounts took coupons."""
    return alerts.shared_device_accounts_daily(_events(spark, data_dir, ["log_date", "mid", "uid", "evid"]))


def coupon_items_top_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items most taken as coupons each UTC day."""
    return alerts.coupon_items_top_daily(_events(spark, data_dir, ["log_date", "itemid", "uid", "evid"]))


def heavy_hitter_coupon_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items taking more than one percent of all coupon events."""
    return alerts.heavy_hitter_items(_events(spark, data_dir, ["itemid", "evid"]))


def account_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts linked through shared devices (connected components)."""
    return graph.account_device_components(logs.events(tables.app_requests(spark, data_dir), ["mid", "uid", "evid"]))


def abuse_device_classifier(spark: SparkSession, data_dir: str, quality: Observation | None = None) -> DataFrame:
    """Scores every active device for coupon abuse, learned from reviewers' verdicts.

    The ROC area over reviewed devices, each scored by a model that did not see
    its verdict, is reported as the metric ``roc_area`` (null without both verdicts).
    """
    reviews = tables.alert_reviews(spark, data_dir)
    scores = materialize(scoring.abuse_device_classifier(tables.app_requests(spark, data_dir), reviews))
    area = F.lit(scoring.held_out_auc(scores, reviews)).cast("double")
    return scores.observe(quality or "abuse_score", F.max(area).alias("roc_area"))
