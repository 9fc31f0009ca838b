"""Order jobs over the database change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import buyers, changelog, ranking
from shoppulse.operators.merge import lower_median
from shoppulse.session import run_dir, written
from shoppulse.sources import tables
from shoppulse.sources.serving import POSITION, order_table

# Change-log elements in DuckDB: one row per (seq, pos) with images as name->value (last pair wins).
CHANGES_CTE = """
ent AS (SELECT * FROM binlog_entries QUALIFY row_number() OVER (PARTITION BY seq) = 1),
el AS (SELECT ent.seq, ent.execute_ms, ent.database, ent.table_name, ent.entry_type, ent.event_type,
              CAST(x.i AS INTEGER) AS pos, ent.rows[x.i + 1] AS r
       FROM ent, LATERAL (SELECT unnest(range(len(ent.rows))) AS i) x
       WHERE ent.entry_type = 'ROWDATA'),
pr AS (SELECT el.seq, el.pos, 'after' AS side, y.i, el.r.after[y.i + 1].name AS name, el.r.after[y.i + 1].value AS value
       FROM el, LATERAL (SELECT unnest(range(len(el.r.after))) AS i) y
       UNION ALL
       SELECT el.seq, el.pos, 'before', y.i, el.r.before[y.i + 1].name, el.r.before[y.i + 1].value
       FROM el, LATERAL (SELECT unnest(range(len(el.r.before))) AS i) y),
kv AS (SELECT * FROM pr WHERE name IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY seq, pos, side, name ORDER BY i DESC) = 1)
"""

_ORDER_PIVOT = ",\n".join(
    f"    max(value) FILTER (WHERE name = '{c}') AS {c}" for c in changelog.ORDER_COLUMNS)

ORDERS_CTE = CHANGES_CTE + f""",
oc AS (
  SELECT el.seq, el.pos,
{_ORDER_PIVOT}
  FROM el LEFT JOIN kv ON kv.seq = el.seq AND kv.pos = el.pos AND kv.side = 'after'
  WHERE el.database = 'shop' AND el.table_name = 'order_info' AND el.event_type = 'INSERT'
  GROUP BY el.seq, el.pos),
rj AS (
  SELECT seq, pos, id AS order_id,
    CASE WHEN id IS NULL OR id = '' THEN 'no_id'
         WHEN create_time IS NULL OR NOT regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN 'bad_create_time'
         WHEN total_amount IS NOT NULL AND (NOT regexp_full_match(total_amount, '[+-]?[0-9]+([.][0-9]{{1,2}})?')
              OR TRY_CAST(total_amount AS DECIMAL(18,2)) IS NULL) THEN 'bad_amount'
    END AS reason
  FROM oc),
ob AS (
  SELECT oc.* EXCLUDE (consignee_tel, total_amount),
    CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS consignee_tel,
    CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
    substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour
  FROM oc JOIN rj USING (seq, pos) WHERE rj.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1)
"""


def with_orders(body: str) -> str:
    """A DuckDB statement over ``el`` (elements), ``kv`` (image pairs), ``rj`` (verdicts), ``ob`` (orders)."""
    return "WITH " + ORDERS_CTE.strip() + ",\n" + body.strip()


_OB_COLS = ", ".join(changelog.ORDER_TABLE_COLUMNS)
ORDER_BACKFILL_SQL = with_orders(f"x AS (SELECT 1) SELECT {_OB_COLS} FROM ob")
ORDER_REJECTS_SQL = with_orders("x AS (SELECT 1) SELECT seq, pos, order_id, reason FROM rj WHERE reason IS NOT NULL")
ORDER_AMOUNT_DAILY_SQL = with_orders("""x AS (SELECT 1)
SELECT create_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount
FROM ob GROUP BY 1""")
ORDER_AMOUNT_HOURLY_SQL = with_orders("""x AS (SELECT 1)
SELECT create_date, create_hour, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount
FROM ob GROUP BY 1, 2""")
ORDER_REVENUE_BY_PROVINCE_SQL = with_orders("""x AS (SELECT 1)
SELECT ob.create_date, ob.province_id, max(p.name) AS name, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(ob.total_amount) AS DECIMAL(38,2)) AS amount
FROM ob LEFT JOIN provinces p ON p.province_id = ob.province_id GROUP BY 1, 2""")
TOP_BUYERS_DAILY_SQL = with_orders("""
sp AS (SELECT create_date, user_id, count(*) AS orders, coalesce(sum(total_amount), 0) AS spend
       FROM ob WHERE user_id IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY create_date ORDER BY spend DESC, user_id) AS rank FROM sp)
SELECT create_date, CAST(rank AS INTEGER) AS rank, user_id, CAST(orders AS BIGINT) AS orders,
       CAST(spend AS DECIMAL(38,2)) AS spend FROM rk WHERE rank <= 10""")

_STATE_PIVOT = ",\n".join(
    f"    max(kv.value) FILTER (WHERE kv.side = 'after' AND kv.name = '{c}') AS {c}"
    for c in ["order_status", "user_id", "province_id", "create_time", "operate_time", "tracking_no",
              "total_amount", "consignee_tel"])

BUYER_VALUE_SEGMENTS_SQL = with_orders("""
by_user AS (SELECT user_id, max(create_date) AS last_date, count(*) AS orders, sum(coalesce(total_amount, 0)) AS spend
            FROM ob WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, last_date, orders, CAST(spend AS DECIMAL(38,2)) AS spend,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
  CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM by_user""")

ORDER_STATE_CURRENT_SQL = "WITH " + CHANGES_CTE.strip() + f""",
ch AS (
  SELECT el.seq, el.pos, el.event_type,
    CASE WHEN el.event_type = 'DELETE'
         THEN max(kv.value) FILTER (WHERE kv.side = 'before' AND kv.name = 'id')
         ELSE max(kv.value) FILTER (WHERE kv.side = 'after' AND kv.name = 'id') END AS id,
{_STATE_PIVOT}
  FROM el LEFT JOIN kv ON kv.seq = el.seq AND kv.pos = el.pos
  WHERE el.database = 'shop' AND el.table_name = 'order_info'
  GROUP BY el.seq, el.pos, el.event_type),
lst AS (SELECT * FROM ch WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1)
SELECT id, order_status, user_id, province_id, create_time, operate_time, tracking_no,
       TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS consignee_tel,
       seq AS last_seq
FROM lst WHERE event_type IS DISTINCT FROM 'DELETE'"""

ORDER_STATUS_FUNNEL_SQL = with_orders("""
ch AS (
  SELECT el.seq, el.pos, el.event_type,
    CASE WHEN el.event_type = 'DELETE'
         THEN max(kv.value) FILTER (WHERE kv.side = 'before' AND kv.name = 'id')
         ELSE max(kv.value) FILTER (WHERE kv.side = 'after' AND kv.name = 'id') END AS id,
    max(kv.value) FILTER (WHERE kv.side = 'after' AND kv.name = 'order_status') AS st
  FROM el LEFT JOIN kv ON kv.seq = el.seq AND kv.pos = el.pos
  WHERE el.database = 'shop' AND el.table_name = 'order_info'
  GROUP BY el.seq, el.pos, el.event_type),
fl AS (SELECT id,
    bool_or(event_type IN ('INSERT', 'UPDATE') AND st = '1002') AS paid,
    bool_or(event_type IN ('INSERT', 'UPDATE') AND st = '1003') AS cancelled,
    bool_or(event_type IN ('INSERT', 'UPDATE') AND st = '1004') AS shipped,
    bool_or(event_type IN ('INSERT', 'UPDATE') AND st = '1005') AS completed,
    bool_or(event_type = 'DELETE') AS deleted
  FROM ch WHERE id IS NOT NULL GROUP BY 1)
SELECT ob.create_date, CAST(count(*) AS BIGINT) AS created,
  CAST(count(*) FILTER (WHERE fl.paid) AS BIGINT) AS paid,
  CAST(count(*) FILTER (WHERE fl.cancelled) AS BIGINT) AS cancelled,
  CAST(count(*) FILTER (WHERE fl.shipped) AS BIGINT) AS shipped,
  CAST(count(*) FILTER (WHERE fl.completed) AS BIGINT) AS completed,
  CAST(count(*) FILTER (WHERE fl.deleted) AS BIGINT) AS deleted
FROM ob LEFT JOIN fl USING (id) GROUP BY 1""")

USER_INFO_CURRENT_SQL = "WITH " + CHANGES_CTE.strip() + """,
ch AS (
  SELECT el.seq, el.pos, el.event_type,
    CASE WHEN el.event_type = 'DELETE'
         THEN max(kv.value) FILTER (WHERE kv.side = 'before' AND kv.name = 'id')
         ELSE max(kv.value) FILTER (WHERE kv.side = 'after' AND kv.name = 'id') END AS id,
    max(kv.value) FILTER (WHERE kv.side = 'after' AND kv.name = 'login_name') AS login_name,
    max(kv.value) FILTER (WHERE kv.side = 'after' AND kv.name = 'user_level') AS user_level,
    max(kv.value) FILTER (WHERE kv.side = 'after' AND kv.name = 'birthday') AS birthday,
    max(kv.value) FILTER (WHERE kv.side = 'after' AND kv.name = 'gender') AS gender
  FROM el LEFT JOIN kv ON kv.seq = el.seq AND kv.pos = el.pos
  WHERE el.database = 'shop' AND el.table_name = 'user_info'
  GROUP BY el.seq, el.pos, el.event_type),
lst AS (SELECT * FROM ch WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1)
SELECT id, login_name,
  CASE WHEN regexp_full_match(user_level, '[+-]?[0-9]+') THEN TRY_CAST(user_level AS INTEGER) END AS user_level,
  birthday, gender
FROM lst WHERE event_type IS DISTINCT FROM 'DELETE'"""

ORDER_DETAIL_UNITS_BY_SKU_SQL = "WITH " + CHANGES_CTE.strip() + """,
ln AS (
  SELECT el.seq, el.pos,
    max(kv.value) FILTER (WHERE kv.name = 'id') AS id,
    max(kv.value) FILTER (WHERE kv.name = 'sku_id') AS sku_id,
    max(kv.value) FILTER (WHERE kv.name = 'sku_num') AS sku_num,
    max(kv.value) FILTER (WHERE kv.name = 'order_price') AS order_price,
    max(kv.value) FILTER (WHERE kv.name = 'create_time') AS create_time
  FROM el JOIN kv ON kv.seq = el.seq AND kv.pos = el.pos AND kv.side = 'after'
  WHERE el.database = 'shop' AND el.table_name = 'order_detail' AND el.event_type = 'INSERT'
  GROUP BY el.seq, el.pos),
lst AS (SELECT * FROM ln WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1)
SELECT substr(create_time, 1, 10) AS create_date, sku_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CAST(sku_num AS BIGINT)) AS BIGINT) AS units,
       CAST(sum(CAST(order_price AS DECIMAL(24,6)) * CAST(sku_num AS BIGINT)) AS DECIMAL(38,2)) AS amount
FROM lst
WHERE regexp_full_match(sku_num, '[+-]?[0-9]+') AND regexp_full_match(order_price, '[+-]?[0-9]+([.][0-9]+)?')
  AND length(create_time) >= 10
GROUP BY 1, 2"""

BINLOG_TABLE_FLATTEN_SQL = "WITH " + CHANGES_CTE.strip() + """
SELECT el.seq, el.pos, el.execute_ms, el.table_name, el.event_type,
  CASE WHEN el.r.before IS NOT NULL THEN
    coalesce((SELECT map(list(name ORDER BY i), list(value ORDER BY i)) FROM kv
              WHERE kv.seq = el.seq AND kv.pos = el.pos AND kv.side = 'before'), MAP {}) END AS before,
  CASE WHEN el.r.after IS NOT NULL THEN
    coalesce((SELECT map(list(name ORDER BY i), list(value ORDER BY i)) FROM kv
              WHERE kv.seq = el.seq AND kv.pos = el.pos AND kv.side = 'after'), MAP {}) END AS after
FROM el
WHERE el.database = 'shop' AND el.table_name IN ('order_info', 'order_detail', 'user_info')
  AND el.event_type IN ('INSERT', 'UPDATE', 'DELETE')"""

BINLOG_COLUMN_INVENTORY_SQL = "WITH " + CHANGES_CTE.strip() + """
SELECT el.database, el.table_name, kv.name AS column, min(el.execute_ms) AS first_ms, max(el.execute_ms) AS last_ms,
       CAST(count(*) AS BIGINT) AS images, CAST(count(*) FILTER (WHERE kv.value IS NULL) AS BIGINT) AS null_values
FROM el JOIN kv ON kv.seq = el.seq AND kv.pos = el.pos GROUP BY 1, 2, 3"""

# Every change of the order table with the id, status and amount it carries.
_ORDER_CHANGES_CTE = """,
ch AS (SELECT el.seq, el.pos, el.execute_ms, el.event_type,
         max(value) FILTER (WHERE name = 'id' AND (side = 'before') = coalesce(el.event_type = 'DELETE', false)) AS id,
         max(value) FILTER (WHERE name = 'order_status' AND side = 'after') AS order_status,
         max(value) FILTER (WHERE name = 'total_amount' AND side = 'after') AS total_amount
       FROM el JOIN kv USING (seq, pos)
       WHERE el.database = 'shop' AND el.table_name = 'order_info' GROUP BY 1, 2, 3, 4)
"""
ORDER_HISTORY_SQL = "WITH " + CHANGES_CTE.strip() + _ORDER_CHANGES_CTE + """
SELECT * EXCLUDE (event_type) FROM (
  SELECT id, seq, pos, order_status, TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount, execute_ms AS valid_from_ms,
         event_type, lead(execute_ms) OVER (PARTITION BY id ORDER BY seq, pos) AS valid_to_ms
  FROM ch WHERE id IS NOT NULL) WHERE event_type IS DISTINCT FROM 'DELETE'"""
ORDER_CANCELLATION_DAILY_SQL = "WITH " + ORDERS_CTE.strip() + _ORDER_CHANGES_CTE + """,
lo AS (SELECT ob.*, EXISTS (SELECT 1 FROM ch WHERE ch.id = ob.id AND ch.seq > ob.seq
                 AND (event_type = 'DELETE' OR event_type = 'UPDATE' AND ch.order_status = '1003')) AS lost FROM ob)
SELECT create_date, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS amount,
       count(*) FILTER (WHERE lost) AS lost_orders, CAST(coalesce(sum(total_amount) FILTER (WHERE lost), 0) AS DECIMAL(38,2)) AS lost_amount
FROM lo GROUP BY 1"""

DEFAULT_DATABASE = "shop"
FLATTEN_TABLES = ("order_info", "order_detail", "user_info")
FLATTEN_OPERATIONS = ("INSERT", "UPDATE", "DELETE")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.binlog_entries(spark, data_dir)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked order table rebuilt from the whole change log."""
    return changelog.order_table(_entries(spark, data_dir))


def binlog_order_relay(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Relay job: inserted shop orders published as flat JSON messages, one per changed row.

    Runs the streaming relay over the change log until it is drained and
    returns the published messages.
    """
    from shoppulse.sources.streams import table_stream
    from shoppulse.streaming.orders import RelayJob

    job = RelayJob(run_dir(spark, "relay"))
    job.run(table_stream(spark, data_dir, "binlog_entries", max_files_per_trigger))
    return job.published(spark)


def binlog_table_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed rows of the shop tables with before and after images as maps."""
    return changelog.flatten(_entries(spark, data_dir), DEFAULT_DATABASE, FLATTEN_TABLES, FLATTEN_OPERATIONS)


def binlog_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column seen per database and table, with first and last appearance."""
    return changelog.column_inventory(_entries(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Quarantine table of inserted orders that cannot be stored: position, id and reason only."""
    return written(changelog.order_rejects(_entries(spark, data_dir)), table or run_dir(spark, "order_rejects"))


def order_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Batch rebuild of the masked order table, with its rejects quarantined.

    Writes ``orders`` partitioned by create_date and ``quarantine`` under
    ``root`` and returns the order table.
    """
    root = root or run_dir(spark, "order_backfill")
    # Entries hold full phone numbers, so they are read twice rather than checkpointed.
    entries = changelog.select_entries(_entries(spark, data_dir), DEFAULT_DATABASE, ["order_info"], ["INSERT"])
    written(changelog.order_rejects(entries), f"{root}/quarantine")
    return written(changelog.order_table(entries), f"{root}/orders", ["create_date"], ["id"])


def order_amount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and exact revenue per creation date, whatever the status."""
    return (orders(spark, data_dir).groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("amount")))


def order_amount_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and exact revenue per creation date and hour."""
    return (orders(spark, data_dir).groupBy("create_date", "create_hour")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("amount")))


def order_revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue per creation date and province, with province names."""
    per = (orders(spark, data_dir).groupBy("create_date", "province_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("amount")))
    prov = tables.provinces(spark, data_dir).select("province_id", "name")
    return per.join(prov, "province_id", "left").select("create_date", "province_id", "name", "orders", "amount")


def order_state_current(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current-state table: one row per order after every insert, update and delete."""
    return written(changelog.order_state(_entries(spark, data_dir)), table or run_dir(spark, "order_state"))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation date: orders ever paid, cancelled, shipped, completed or deleted."""
    # Entries hold full phone numbers, so they are read twice rather than checkpointed.
    entries = changelog.select_entries(_entries(spark, data_dir), DEFAULT_DATABASE, ["order_info"])
    return changelog.order_status_funnel(changelog.order_table(entries), entries)


def order_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """History table: every state an order went through, with the time it held."""
    return written(changelog.order_history(_entries(spark, data_dir)), table or run_dir(spark, "order_history"))


def order_cancellation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation date, gross orders and revenue next to those later cancelled or deleted."""
    return changelog.cancellation_daily(_entries(spark, data_dir))


def order_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 order amount per creation date."""
    paid = orders(spark, data_dir).where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], 10000)
    return (paid.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("create_date", "orders", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                               for i, n in enumerate(["p50", "p90", "p99"])]))


def buyer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored by how recently, how often and for how much they ordered, to choose audiences for campaigns."""
    return buyers.value_segments(changelog.order_table(tables.binlog_entries(spark, data_dir)))


def top_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts spending most on each creation date."""
    spend = (orders(spark, data_dir).where(F.col("user_id").isNotNull())
             .groupBy("create_date", "user_id")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("spend")))
    top = ranking.top_n(spend, ["create_date"], [F.col("spend").desc(), F.col("user_id").asc()], 10)
    return top.select("create_date", "rank", "user_id", "orders", "spend")


def order_detail_units_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product and day from inserted order lines."""
    return changelog.detail_units_by_sku(_entries(spark, data_dir))


def user_info_current(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current buyer-profile table from user inserts, updates and deletes."""
    return written(changelog.user_state(_entries(spark, data_dir)), table or run_dir(spark, "user_info"))


def order_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order table from the first half of the change log, then upsert the rest twice.

    The split point is the lower median of the distinct seq values. The
    result must equal a rebuild from the whole change log.
    """
    entries = changelog.select_entries(_entries(spark, data_dir), DEFAULT_DATABASE, ["order_info"], ["INSERT"])
    middle = lower_median(_entries(spark, data_dir), "seq")
    table = order_table(run_dir(spark, "order_table_merge"))
    for part in ("seq <= {}", "seq > {}", "seq > {}") if middle is not None else ():
        table.upsert(spark, changelog.order_table(entries.where(part.format(middle)), keep_position=True), POSITION)
    return table.rows(spark).select(*changelog.ORDER_TABLE_COLUMNS)


ORDER_TABLE_MERGE_SQL = ORDER_BACKFILL_SQL


PROVINCE_REVENUE_MAP_SQL = with_orders("""x AS (SELECT 1)
SELECT p.province_id, p.name, CAST(count(ob.id) AS BIGINT) AS orders,
       CAST(coalesce(sum(ob.total_amount), 0) AS DECIMAL(38,2)) AS amount
FROM provinces p LEFT JOIN ob ON ob.province_id = p.province_id GROUP BY 1, 2""")


def province_revenue_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per listed province over the whole order table, 0 where none.

    The order table is aggregated per province first (one row per province
    id); only then is it matched to the fixed province list, so orders with
    an unknown or missing province are left out.
    """
    per = (orders(spark, data_dir).groupBy("province_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")))
    prov = tables.provinces(spark, data_dir).select("province_id", "name")
    return (prov.join(per, "province_id", "left")
            .select("province_id", "name", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount")))
