"""Kept bitmaps of active devices: logs in slices, repeated slices, ids that are alike, many devices."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoppulse.operators import devicebits
from shoppulse.sources.activedays import ActiveDays
from shoppulse.sources.tables import app_requests
from tests.compare import diff


def test_slices_equal_one_build(spark, odd_dir, tmp_path):
    requests = app_requests(spark, odd_dir)
    whole = ActiveDays(str(tmp_path / "whole")).add(spark, requests, 0)
    kept = ActiveDays(str(tmp_path / "kept"))
    # The slices share dates and devices; one comes twice under its number, another as a new one.
    for number, part in enumerate([0, 1, 1, 2]):
        kept.add(spark, requests.where(F.crc32(F.col("req_id").cast("string")) % 3 == part), number)
    kept.add(spark, requests.where(F.crc32(F.col("req_id").cast("string")) % 3 == 2), 3)
    ranges = whole.all_ranges(spark).collect()
    assert ranges and not diff(kept.all_ranges(spark).collect(), ranges)
    for r in (min(ranges), max(ranges, key=lambda r: r["devices"])):
        assert kept.devices(spark, r["from_date"], r["to_date"]) == r["devices"]
    assert kept.devices(spark, "1999-01-01", "1999-12-31") == 0


def test_no_logs(spark, odd_dir, tmp_path):
    kept = ActiveDays(str(tmp_path)).add(spark, app_requests(spark, odd_dir).limit(0), 0)
    assert kept.all_ranges(spark).collect() == [] and kept.devices(spark, "2024-01-01", "2024-12-31") == 0


def test_devices_beyond_one_bitmap(spark):
    # 3 million made-up devices, so that a share has more than 32,768; ids differ in case and white space only.
    days = spark.range(3_000_000).select(F.when(F.col("id") % 3 == 0, "2024-03-01").otherwise("2024-03-04").alias("log_date"),
                                         F.concat(F.when(F.col("id") % 2 == 0, "d").otherwise("D"), F.floor(F.col("id") / 2), F.lit(" ")).alias("mid"))
    days = days.union(days.where("log_date = '2024-03-01'").limit(1000).withColumn("log_date", F.lit("2024-03-04")))
    found = devicebits.devices_by_range(devicebits.daily_bitmaps(days, devicebits.number_devices(days)), devicebits.all_ranges)
    assert sorted(map(tuple, found.collect())) == [("2024-03-01", "2024-03-01", 1_000_000), ("2024-03-01", "2024-03-04", 3_000_000),
                                                   ("2024-03-04", "2024-03-04", 2_001_000)]
