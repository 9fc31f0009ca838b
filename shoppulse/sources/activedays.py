"""Kept summaries of active devices, a bitmap for each date, that answer any range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators import devicebits, logs
from shoppulse.session import materialize
from shoppulse.sources.parted import BATCH, append_batch, appended

NUMBER_SCHEMA = T.StructType([T.StructField("mid", T.StringType()), T.StructField("share", T.IntegerType()), T.StructField("number", T.LongType())])
BITMAP_SCHEMA = T.StructType([T.StructField("log_date", T.StringType()), T.StructField("share", T.IntegerType()),
                              T.StructField("piece", T.LongType()), T.StructField("bits", T.BinaryType())])


class ActiveDays:
    """Device numbers and daily bitmaps under one folder.

    Logs come in slices, such as those of an hour or a day, with ascending
    numbers. A slice adds the numbers of new devices and bitmaps for its dates,
    also earlier ones, and reads no earlier logs. A slice that was stopped, or
    the last one, can be added again under its number.
    """

    def __init__(self, root: str):
        self.numbers, self.bits = f"{root}/numbers", f"{root}/bitmaps"

    def add(self, spark: SparkSession, requests: DataFrame, slice_no: int) -> ActiveDays:
        days = materialize(logs.startups(requests).select("log_date", "mid").distinct())
        earlier = appended(spark, self.numbers, NUMBER_SCHEMA).where(F.col(BATCH) < slice_no)
        append_batch(devicebits.number_devices(days, earlier), self.numbers, slice_no)
        numbered = appended(spark, self.numbers, NUMBER_SCHEMA).where(F.col(BATCH) <= slice_no)
        append_batch(devicebits.daily_bitmaps(days, numbered), self.bits, slice_no, ["log_date"])
        return self

    def bitmaps(self, spark: SparkSession) -> DataFrame:
        return appended(spark, self.bits, BITMAP_SCHEMA).drop(BATCH)

    def devices(self, spark: SparkSession, from_date: str, to_date: str) -> int:
        """Distinct devices with a startup from ``from_date`` to ``to_date``, both included; reads the bitmaps of these dates."""
        return devicebits.devices_between(self.bitmaps(spark), from_date, to_date).first()["devices"]

    def all_ranges(self, spark: SparkSession) -> DataFrame:
        """The same for every two dates that have startups."""
        return devicebits.devices_by_range(self.bitmaps(spark), devicebits.all_ranges)
