"""Sale-detail search and breakdowns for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.text import tokens
from shoppulse.functions.timecols import check_date

SALE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age", "user_level",
                "sku_price", "sku_name", "sku_tm_id", "sku_num", "province_id", "dt"]
AGE_BANDS = ["under_20", "20_30", "over_30", "unknown"]


def search(details: DataFrame, date: str, keyword: str) -> DataFrame:
    """Lines of ``date`` whose title contains every keyword token (all lines when none).

    The date filter reaches the Parquet scan; the token test is a built-in
    array expression evaluated only on that date's rows.
    """
    check_date(date)
    wanted = tokens(F.lit(keyword))
    found = (F.size(wanted) == 0) | (F.size(F.array_except(wanted, tokens("sku_name"))) == 0)
    return details.where((F.col("dt") == F.lit(date)) & found).select(*SALE_COLUMNS)


def with_level(rows: DataFrame, level: int) -> DataFrame:
    """Lines whose buyer has ``level``, a whole number from 1 to 10."""
    if level not in range(1, 11):
        raise ValueError(f"level must be a whole number from 1 to 10, got {level!r}")
    return rows.where(F.col("user_level") == F.lit(int(level)))


def page(rows: DataFrame, page_no: int, size: int) -> DataFrame:
    """Rows numbered from 1 by order_detail_id; page ``page_no`` of ``size`` rows.

    The ids are counted in ranges, one for each task, which tells the ranges
    that hold the page. Only those are read as whole rows and sorted, so a page
    far down costs as much as the first one.
    """
    if page_no < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    skip = (page_no - 1) * size
    ranges = (rows.select("order_detail_id").repartitionByRange("order_detail_id").groupBy(F.spark_partition_id())
              .agg(F.min("order_detail_id").alias("first"), F.max("order_detail_id").alias("last"), F.count(F.lit(1)).alias("rows"))
              .orderBy("first").collect())
    before, held = 0, []
    for r in ranges:
        if before + r["rows"] > skip and before < skip + size:
            held.append((before, r["first"], r["last"]))
        before += r["rows"]
    if not held:
        return rows.limit(0).select(F.lit(0).cast("long").alias("row_no"), *SALE_COLUMNS)
    start = held[0][0]
    near = rows.where(F.col("order_detail_id").between(held[0][1], held[-1][2])).orderBy("order_detail_id").offset(skip - start).limit(size)
    return near.select((F.row_number().over(Window.orderBy("order_detail_id")) + F.lit(skip)).cast("long").alias("row_no"), *SALE_COLUMNS)


def age_share(rows: DataFrame) -> DataFrame:
    """Four age bands, always present, with row counts and shares."""
    age = F.col("user_age")
    band = (F.when(age.isNull(), "unknown").when(age < 20, "under_20").when(age <= 30, "20_30")
            .otherwise("over_30"))
    counts = rows.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    spine = rows.sparkSession.createDataFrame([(b,) for b in AGE_BANDS], "band string")
    out = spine.join(counts, "band", "left").select("band", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return out.select("band", "rows", F.when(total > 0, F.col("rows") / total).cast("double").alias("share"))


def gender_share(rows: DataFrame) -> DataFrame:
    """Rows per stored gender code (null shown as 'unknown') with shares."""
    counts = rows.groupBy(F.coalesce("user_gender", F.lit("unknown")).alias("gender")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("gender", "rows", (F.col("rows") / total).cast("double").alias("share"))


def level_share(rows: DataFrame) -> DataFrame:
    """Rows and units per buyer level (null its own group) with shares."""
    counts = rows.groupBy("user_level").agg(F.count(F.lit(1)).alias("rows"), F.sum("sku_num").alias("units"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("user_level", "rows", "units", (F.col("rows") / total).cast("double").alias("share"))


def line_outcomes(details: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each line with the outcome of its order; 'unknown' where the change log has none."""
    known = outcomes.withColumnRenamed("id", "order_id")
    return details.join(known, "order_id", "left").select("order_detail_id", "order_id", "dt", F.coalesce("outcome", F.lit("unknown")).alias("outcome"))


def sales_by_province(details: DataFrame, provinces: DataFrame) -> DataFrame:
    """Units and lines per listed province; 0 for provinces without sales."""
    per = details.groupBy("province_id").agg(F.sum("sku_num").alias("units"), F.count(F.lit(1)).alias("lines"))
    return (provinces.select("province_id", "name").join(per, "province_id", "left")
            .select("province_id", "name", F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))


def sku_ranking_daily(details: DataFrame, n: int = 10) -> DataFrame:
    """The n best-selling products by units each sale date."""
    from shoppulse.operators.ranking import top_n

    per = details.groupBy("dt", "sku_id").agg(
        F.sum("sku_num").alias("units"),
        F.sum(F.col("sku_price") * F.col("sku_num")).cast("decimal(38,2)").alias("amount"),
        F.min("sku_name").alias("sku_name"))
    top = top_n(per, ["dt"], [F.col("units").desc(), F.col("amount").desc(), F.col("sku_id").asc()], n)
    return top.select("dt", "rank", "sku_id", "sku_name", "units", "amount")


def brand_share(details: DataFrame) -> DataFrame:
    """Each brand's units, revenue and share of the day's revenue."""
    per = details.groupBy("dt", "sku_tm_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sku_num").alias("units"),
        F.sum(F.col("sku_price") * F.col("sku_num")).cast("decimal(38,2)").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("dt"))
    share = F.col("amount").cast("double") / total.cast("double")
    return per.select("dt", "sku_tm_id", "lines", "units", "amount",
                      F.when(total != 0, share).alias("share"))
