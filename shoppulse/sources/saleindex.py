"""Search index of sale lines: for each date and title word the list of its lines.

The index is partitioned by date, and its files are sorted by word, so a search
reads only the entries of its date and words. An entry holds the whole line,
which costs a copy of the line for each word of its title, but saves a search
the join with the lines of the day. A further list for each date, under the
empty word, has all its lines, also those without a title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.functions.text import tokens
from shoppulse.functions.timecols import check_date
from shoppulse.operators.sales import SALE_COLUMNS
from shoppulse.sources.parted import PartedTable
from shoppulse.sources.tables import SCHEMAS

TOKEN = T.StructField("token", T.StringType())


def entries(details: DataFrame) -> DataFrame:
    """One row per line and distinct word of its title, and one per line under the empty word."""
    words = F.concat(F.array(F.lit("")), F.coalesce(tokens("sku_name"), F.array().cast("array<string>")))
    return details.select(F.explode(words).alias("token"), *SALE_COLUMNS)


class SaleIndex:
    """The index under ``path``."""

    def __init__(self, path: str):
        self.table = PartedTable(path, T.StructType([TOKEN, *[SCHEMAS["sale_detail"][c] for c in SALE_COLUMNS]]), ("dt",),
                                 ("dt", "token", "order_detail_id"), sort=("token", "order_detail_id"))

    def add(self, spark: SparkSession, details: DataFrame) -> SaleIndex:
        """Add further lines. Only their dates are rewritten; lines that the index already has change nothing."""
        self.table.upsert(spark, entries(details), ["order_id"])
        return self

    def postings(self, spark: SparkSession) -> DataFrame:
        """Every word with the lines whose title has it."""
        return self.table.rows(spark).where("token <> ''").select("dt", "token", "order_detail_id")

    def search(self, spark: SparkSession, date: str, keyword: str) -> DataFrame:
        """Lines of ``date`` whose title has every word of ``keyword``; all lines if that has none."""
        check_date(date)
        words = spark.range(1).select(tokens(F.lit(keyword))).first()[0] or [""]
        lists = [self.table.rows(spark).where((F.col("dt") == date) & (F.col("token") == word)) for word in words]
        found = lists[0]
        for further in lists[1:]:
            found = found.join(further.select("order_detail_id"), "order_detail_id", "left_semi")
        return found.select(*SALE_COLUMNS)
