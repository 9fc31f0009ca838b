"""Daily active devices: dedup per day, counts, new devices, retention, segments.

All per-device work is an aggregation (partial on the map side, then merged),
never a window over a whole device, so a device that sends a large share of
all logs does not pin one task.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.operators import devicebits
from shoppulse.operators.logs import STARTUP_COLUMNS
from shoppulse.session import materialize

DAU_KEY = ["log_date", "mid"]


def first_startup_per_day(startups: DataFrame) -> DataFrame:
    """Each device's earliest startup per UTC day: smallest ``ts``, then ``req_id``.

    ``min`` over a struct led by (ts, req_id) picks one whole real row; the
    aggregate is partial per task, so redelivered copies never change it.
    """
    rest = [c for c in STARTUP_COLUMNS if c not in ("ts", "req_id", "log_date", "mid")]
    first = F.min(F.struct("ts", "req_id", *rest)).alias("first")
    return (startups.groupBy(*DAU_KEY).agg(first)
            .select(*[F.col("first.req_id").alias("req_id"), F.col("mid")]
                    + [F.col(f"first.{c}").alias(c) for c in rest]
                    + [F.col("first.ts").alias("ts"), F.col("log_date")])
            .select(*STARTUP_COLUMNS))


def seen_devices_anti_join(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop startups of devices already in the DAU table for their day."""
    return startups.join(seen.select(*DAU_KEY), DAU_KEY, "left_anti")


def dau_daily(startups: DataFrame) -> DataFrame:
    """Distinct devices per date; redeliveries and retries cannot change it."""
    return startups.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def dau_hourly(dau_rows: DataFrame) -> DataFrame:
    """Devices by the hour they were first seen; hours add up to the day."""
    return dau_rows.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def startup_dedup_counts(startups: DataFrame) -> DataFrame:
    """Startup deliveries per date before and after keeping one per device."""
    return (startups.groupBy("log_date")
            .agg(F.count_distinct("req_id").alias("startups"), F.count_distinct("mid").alias("kept"))
            .withColumn("dropped", F.col("startups") - F.col("kept")))


def device_first_dates(startups: DataFrame) -> DataFrame:
    """Each device's first startup date over the whole input."""
    return startups.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def new_devices_daily(startups: DataFrame) -> DataFrame:
    """New devices per date; dates with startups but no new device show 0.

    One pass: distinct device-days, each marked new when it is the device's
    first day (a window over at most one row per device and day).
    """
    days = startups.select("log_date", "mid").distinct()
    first = F.min("log_date").over(Window.partitionBy("mid"))
    return (days.withColumn("new", F.col("log_date") == first).groupBy("log_date")
            .agg(F.count_if("new").alias("new_devices")))


def channel_new_devices(startups: DataFrame) -> DataFrame:
    """New devices per date and channel of their very first startup."""
    first = (startups.groupBy("mid")
             .agg(F.min(F.struct("ts", "req_id", "log_date", "ch")).alias("f")))
    return (first.groupBy(F.col("f.log_date").alias("log_date"), F.col("f.ch").alias("ch"))
            .agg(F.count(F.lit(1)).alias("new_devices")))


def dau_by_segment(dau_rows: DataFrame) -> DataFrame:
    """DAU rolled up over (os, ch, vs) within each date, with the level of each row.

    level 3 = (date, os, ch, vs), 2 = (date, os, ch), 1 = (date, os), 0 = (date).
    """
    gid = F.grouping_id("log_date", "os", "ch", "vs")
    out = (dau_rows.rollup("log_date", "os", "ch", "vs")
           .agg(F.count(F.lit(1)).alias("dau"), gid.alias("gid"))
           .where(F.col("gid") < 8))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return out.select("log_date", level.cast("int").alias("level"), "os", "ch", "vs", "dau")


def dau_by_province(dau_rows: DataFrame, provinces: DataFrame) -> DataFrame:
    """DAU per date for every province (0 when none) plus an unmatched row.

    Counts are aggregated per (date, area), matched to the fixed province list
    and folded into one map per date; the province spine is a scalar-subquery
    array of the fixed list, so the log data is read once and nothing is
    cross-joined.
    """
    per_area = dau_rows.groupBy("log_date", "area").agg(F.count(F.lit(1)).alias("n"))
    prov = provinces.select("province_id", "name", "area_code")
    matched = per_area.join(prov, per_area["area"] == prov["area_code"], "left")
    per_date = matched.groupBy("log_date").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("province_id").isNotNull(),
                                                 F.struct("province_id", "n")))).alias("counts"),
        F.sum(F.when(F.col("province_id").isNull(), F.col("n"))).alias("unmatched"))
    spine = prov.agg(F.collect_list(F.struct("province_id", "name")).alias("a")).scalar()
    none = F.array(F.struct(F.lit(None).cast("string").alias("province_id"), F.lit(None).cast("string").alias("name")))
    rows = per_date.select("log_date", "counts", "unmatched", F.explode(F.concat(spine, none)).alias("p"))
    dau = F.when(F.col("p.province_id").isNull(), F.col("unmatched")).otherwise(
        F.coalesce(F.col("counts")[F.col("p.province_id")], F.lit(0)))
    return (rows.select("log_date", F.col("p.province_id").alias("province_id"), F.col("p.name").alias("name"),
                        dau.cast("long").alias("dau"))
            .where(F.col("province_id").isNotNull() | F.col("dau").isNotNull()))


def version_adoption_daily(dau_rows: DataFrame) -> DataFrame:
    """Share of each day's active devices on each app version."""
    per = dau_rows.groupBy("log_date", "vs").agg(F.count(F.lit(1)).alias("devices"))
    total = F.sum("devices").over(Window.partitionBy("log_date"))
    return per.select("log_date", "vs", "devices", (F.col("devices") / total).cast("double").alias("share"))


def device_retention_cohorts(startups: DataFrame, max_offset: int = 13) -> DataFrame:
    """Of the devices first seen on a date, how many start again N days later.

    Device-days (one row per device and day) are computed once; each is
    tagged with its device's cohort (a window over at most one row per day),
    counted per (cohort, offset), and the 0..max_offset spine is generated
    per cohort from the aggregate.
    """
    days = startups.select("mid", "log_date").distinct()
    cohort = F.min("log_date").over(Window.partitionBy("mid"))
    tagged = days.select(cohort.alias("cohort_date"),
                         F.datediff(F.col("log_date").cast("date"), cohort.cast("date")).alias("day_offset"),
                         F.col("log_date"))
    counts = tagged.groupBy("cohort_date", "day_offset").agg(F.count(F.lit(1)).alias("retained"),
                                                             F.max("log_date").alias("d"))
    per_cohort = counts.groupBy("cohort_date").agg(
        F.map_from_entries(F.collect_list(F.struct("day_offset", "retained"))).alias("by_offset"),
        F.max("d").alias("cohort_last"))
    last = F.max("cohort_last").over(Window.partitionBy())
    offsets = F.filter(F.sequence(F.lit(0), F.lit(max_offset)),
                       lambda k: F.date_add(F.col("cohort_date").cast("date"), k) <= F.col("last").cast("date"))
    size = F.col("by_offset")[F.lit(0)]
    return (per_cohort.withColumn("last", last)
            .select("cohort_date", "by_offset", F.explode(offsets).alias("day_offset"))
            .select("cohort_date", F.col("day_offset").cast("int").alias("day_offset"),
                    size.cast("long").alias("cohort_size"),
                    F.coalesce(F.col("by_offset")[F.col("day_offset")], F.lit(0)).cast("long").alias("retained"))
            .withColumn("rate", (F.col("retained") / F.col("cohort_size")).cast("double")))


def dau_day_over_day(daily: DataFrame) -> DataFrame:
    """Each day's DAU against the calendar day before (0 when it had none).

    ``daily`` has one row per date, so the previous row (a window over all
    dates) is the previous calendar day exactly when the dates are adjacent.
    """
    by_date = Window.orderBy("log_date")
    prev_date = F.lag("log_date").over(by_date)
    adjacent = F.coalesce(F.datediff(F.col("log_date").cast("date"), prev_date.cast("date")) == 1, F.lit(False))
    out = daily.select("log_date", "dau", F.when(adjacent, F.lag("dau").over(by_date)).otherwise(F.lit(0))
                       .cast("long").alias("prev_dau"))
    return out.select("log_date", "dau", "prev_dau", (F.col("dau") - F.col("prev_dau")).alias("change"),
                      F.when(F.col("prev_dau") > 0, F.col("dau") / F.col("prev_dau")).cast("double").alias("ratio"))


def rolling_active_devices(startups: DataFrame, days: int = 7) -> DataFrame:
    """Distinct devices with a startup in the ``days`` days ending on each date.

    Each device-day sets one bit of its date's bitmap, and the bitmaps of the
    days before a date are united. Only dates that have startups are reported.
    """
    active = materialize(startups.select("log_date", "mid").distinct())
    bitmaps = materialize(devicebits.daily_bitmaps(active, devicebits.number_devices(active)))

    def first_of(dates: list[str], end: int) -> list[int]:
        earliest = (date.fromisoformat(dates[end]) - timedelta(days=days - 1)).isoformat()
        return [bisect_left(dates, earliest)]

    return devicebits.devices_by_range(bitmaps, first_of).select(F.col("to_date").alias("log_date"), F.col("devices").alias("active_devices"))


def daily_device_sketches(startups: DataFrame, lg_k: int = 16) -> DataFrame:
    """Mergeable HLL sketch of the devices of each date (binary column ``sketch``)."""
    return startups.groupBy("log_date").agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))


def merge_device_sketches(*parts: DataFrame) -> DataFrame:
    """Union per-date sketches computed over separate slices of the input."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("log_date").agg(F.hll_union_agg("sketch", True).alias("sketch"))


def dau_approx_daily(sketches: DataFrame) -> DataFrame:
    return sketches.select("log_date", F.hll_sketch_estimate("sketch").cast("long").alias("dau_est"))
