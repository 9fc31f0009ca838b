"""Sale-detail dashboard jobs: search, paging, breakdowns, rankings, map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import changelog, sales
from shoppulse.plans.orders import CHANGES_CTE
from shoppulse.session import materialize, run_dir
from shoppulse.sources import tables
from shoppulse.sources.saleindex import SaleIndex

# DuckDB statement of a search for 'widget' on 2024-03-05: every token of 'widget' is a token of the title.
_SEARCH = """
sr AS (SELECT * FROM sale_detail
       WHERE dt = '2024-03-05'
         AND list_contains(string_split_regex(lower(sku_name), '\\s+'), 'widget'))
"""
SALE_DETAIL_SEARCH_SQL = "WITH " + _SEARCH.strip() + " SELECT * FROM sr"
SALE_DETAIL_LEVEL_SEARCH_SQL = "WITH " + _SEARCH.strip() + " SELECT * FROM sr WHERE user_level = 3"
SALE_DETAIL_PAGE_SQL = "WITH " + _SEARCH.strip() + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY order_detail_id) AS BIGINT) AS row_no, * FROM sr)
WHERE row_no BETWEEN 1 AND 20"""
SALE_AGE_SHARE_SQL = "WITH " + _SEARCH.strip() + """,
b AS (SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under_20'
                  WHEN user_age <= 30 THEN '20_30' ELSE 'over_30' END AS band FROM sr),
bands AS (SELECT unnest(['under_20', '20_30', 'over_30', 'unknown']) AS band)
SELECT bands.band, CAST(count(b.band) AS BIGINT) AS rows,
       CASE WHEN (SELECT count(*) FROM sr) > 0 THEN count(b.band) / (SELECT count(*) FROM sr) END AS share
FROM bands LEFT JOIN b USING (band) GROUP BY 1"""
SALE_GENDER_SHARE_SQL = "WITH " + _SEARCH.strip() + """
SELECT coalesce(user_gender, 'unknown') AS gender, CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT count(*) FROM sr) AS share FROM sr GROUP BY 1"""
SALE_LEVEL_SHARE_SQL = "WITH " + _SEARCH.strip() + """
SELECT user_level, CAST(count(*) AS BIGINT) AS rows, CAST(sum(sku_num) AS BIGINT) AS units,
       count(*) / (SELECT count(*) FROM sr) AS share FROM sr GROUP BY 1"""
SALES_BY_PROVINCE_SQL = """
SELECT p.province_id, p.name, CAST(coalesce(sum(s.sku_num), 0) AS BIGINT) AS units,
       CAST(count(s.sku_num) AS BIGINT) AS lines
FROM provinces p LEFT JOIN sale_detail s ON s.province_id = p.province_id GROUP BY 1, 2"""
SKU_SALES_RANKING_DAILY_SQL = """
WITH g AS (SELECT dt, sku_id, sum(sku_num) AS units, sum(sku_price * sku_num) AS amount, min(sku_name) AS sku_name
           FROM sale_detail GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY units DESC, amount DESC, sku_id) AS rank FROM g)
SELECT dt, CAST(rank AS INTEGER) AS rank, sku_id, sku_name, CAST(units AS BIGINT) AS units,
       CAST(amount AS DECIMAL(38,2)) AS amount FROM r WHERE rank <= 10"""
BRAND_SALES_SHARE_SQL = """
WITH g AS (SELECT dt, sku_tm_id, count(*) AS lines, sum(sku_num) AS units, sum(sku_price * sku_num) AS amount
           FROM sale_detail GROUP BY 1, 2)
SELECT dt, sku_tm_id, CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units,
       CAST(amount AS DECIMAL(38,2)) AS amount,
       CASE WHEN sum(amount) OVER (PARTITION BY dt) <> 0 THEN CAST(amount AS DOUBLE) / sum(amount) OVER (PARTITION BY dt) END AS share
FROM g"""


SALE_TITLE_INDEX_SQL = r"""
SELECT DISTINCT dt, token, order_detail_id
FROM (SELECT dt, order_detail_id, unnest(string_split_regex(lower(sku_name), '\s+')) AS token FROM sale_detail) WHERE token <> ''"""


SALE_LINE_OUTCOMES_SQL = "WITH " + CHANGES_CTE.strip() + """,
ch AS (
  SELECT el.seq, el.pos, el.event_type,
    max(kv.value) FILTER (WHERE kv.name = 'id' AND kv.side = CASE WHEN el.event_type = 'DELETE' THEN 'before' ELSE 'after' END) AS id,
    max(kv.value) FILTER (WHERE kv.name = 'order_status' AND kv.side = 'after') AS st
  FROM el LEFT JOIN kv ON kv.seq = el.seq AND kv.pos = el.pos
  WHERE el.database = 'shop' AND el.table_name = 'order_info' GROUP BY 1, 2, 3),
lst AS (SELECT * FROM ch WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1)
SELECT s.order_detail_id, s.order_id, s.dt,
  CASE WHEN lst.id IS NULL THEN 'unknown' WHEN event_type = 'DELETE' THEN 'deleted' WHEN st = '1003' THEN 'cancelled'
       WHEN st IN ('1004', '1005') THEN 'shipped' ELSE 'open' END AS outcome
FROM sale_detail s LEFT JOIN lst ON lst.id = s.order_id"""


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sale_detail(spark, data_dir)


def _found(spark: SparkSession, data_dir: str, date: str, keyword: str) -> DataFrame:
    return sales.search(_details(spark, data_dir), date, keyword)


def _with_total(rows: DataFrame, total: Observation | None) -> DataFrame:
    return rows.observe(total or "search", F.count(F.lit(1)).alias("total"))


def sale_detail_search(spark: SparkSession, data_dir: str, date: str, keyword: str,
                       total: Observation | None = None) -> DataFrame:
    """Order lines of a date whose product title contains every keyword.

    Their number is reported as the metric ``total`` once the result is computed.
    """
    return _with_total(_found(spark, data_dir, date, keyword), total)


def sale_detail_level_search(spark: SparkSession, data_dir: str, date: str, keyword: str, level: int,
                             total: Observation | None = None) -> DataFrame:
    """The same for buyers of one level only."""
    return _with_total(sales.with_level(_found(spark, data_dir, date, keyword), level), total)


def sale_detail_page(spark: SparkSession, data_dir: str, date: str, keyword: str,
                     page_no: int = 1, size: int = 20) -> DataFrame:
    """One page of the search result in order_detail_id order."""
    return sales.page(_found(spark, data_dir, date, keyword), page_no, size)


def sale_title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index from title words to order lines, written and read back."""
    return SaleIndex(run_dir(spark, "sale_index")).add(spark, _details(spark, data_dir)).postings(spark)


def sale_age_share(spark: SparkSession, data_dir: str, date: str, keyword: str) -> DataFrame:
    """Search result split into buyer age bands."""
    return sales.age_share(_found(spark, data_dir, date, keyword))


def sale_gender_share(spark: SparkSession, data_dir: str, date: str, keyword: str) -> DataFrame:
    """Search result split by stored gender code."""
    return sales.gender_share(_found(spark, data_dir, date, keyword))


def sale_level_share(spark: SparkSession, data_dir: str, date: str, keyword: str) -> DataFrame:
    """Search result split by buyer level."""
    return sales.level_share(_found(spark, data_dir, date, keyword))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per province for the sales map."""
    return sales.sales_by_province(_details(spark, data_dir), tables.provinces(spark, data_dir))


def sale_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line with what became of its order, so that maps and rankings can leave out what never shipped."""
    return sales.line_outcomes(_details(spark, data_dir), changelog.order_outcomes(tables.binlog_entries(spark, data_dir)))


def sku_sales_ranking_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by units each sale date."""
    return sales.sku_ranking_daily(_details(spark, data_dir))


def brand_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's units and revenue per sale date, with its share."""
    return sales.brand_share(_details(spark, data_dir))


def sale_detail_response(spark: SparkSession, data_dir: str, date: str, keyword: str, page_no: int = 1, size: int = 20) -> DataFrame:
    """The dashboard's single response: total, one page and two breakdowns as one JSON document."""
    found = materialize(_found(spark, data_dir, date, keyword))
    total = found.agg(F.count(F.lit(1))).scalar()
    rows = sales.page(found, page_no, size).agg(
        F.sort_array(F.collect_list(F.struct(*["row_no"] + sales.SALE_COLUMNS))).alias("detail")).scalar()
    ages = sales.age_share(found).agg(
        F.collect_list(F.struct(F.col("band").alias("name"), "rows", "share")).alias("o")).scalar()
    genders = sales.gender_share(found).agg(
        F.sort_array(F.collect_list(F.struct(F.col("gender").alias("name"), "rows", "share"))).alias("o")).scalar()
    doc = F.struct(total.alias("total"), rows.alias("detail"),
                   F.array(F.struct(F.lit("age").alias("title"), ages.alias("options")),
                           F.struct(F.lit("gender").alias("title"), genders.alias("options"))).alias("stat"))
    return spark.range(1).select(total.alias("total"), F.to_json(doc).alias("response"))
