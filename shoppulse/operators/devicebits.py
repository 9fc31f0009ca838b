"""Exact counts of distinct devices over any range of dates, from one bitmap of devices for each date.

Devices are numbered once, and each date sets the bits of its devices. The
devices of a range are those with a bit on any of its dates, so neither logs
nor device ids are read again. Numbers run from 1 within each of ``SHARES``
shares of the devices, so that no task numbers all of them; a share's bits are
cut into pieces of 32,768.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Must stay the same as long as numbers are kept.
SHARES = 64
PIECE = ["share", "piece"]


def number_devices(mids: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """``mid``, ``share`` and ``number`` of the devices that ``numbered`` does not have yet."""
    new = mids.select("mid").distinct()
    if numbered is not None:
        new = new.join(numbered.select("mid"), "mid", "left_anti")
    new = new.withColumn("share", F.pmod(F.xxhash64("mid"), F.lit(SHARES)).cast("int"))
    number = F.row_number().over(Window.partitionBy("share").orderBy("mid")).cast("long")
    if numbered is None:
        return new.withColumn("number", number)
    used = numbered.groupBy("share").agg(F.max("number").alias("used"))
    return new.join(used, "share", "left").select("mid", "share", (number + F.coalesce("used", F.lit(0))).alias("number"))


def daily_bitmaps(days: DataFrame, numbered: DataFrame) -> DataFrame:
    """One bitmap for each date and piece of the devices; ``days`` has ``log_date`` and ``mid``."""
    return (days.join(numbered, "mid").groupBy("log_date", "share", F.bitmap_bucket_number("number").alias("piece"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))


def devices_between(bitmaps: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Number of distinct devices from ``from_date`` to ``to_date``, both included."""
    pieces = bitmaps.where(F.col("log_date").between(from_date, to_date)).groupBy(*PIECE).agg(F.bitmap_or_agg("bits").alias("bits"))
    return pieces.agg(F.coalesce(F.sum(F.bitmap_count("bits")), F.lit(0)).alias("devices"))


def range_counter(dates: list[str], first_of: Callable[[int], Iterable[int]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts the devices of a piece in the ranges that end on each date and begin on ``first_of`` it (places in ``dates``)."""
    place = {date: i for i, date in enumerate(dates)}

    def count(piece: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros((len(dates), 512), np.uint64)
        for date, some in zip(piece["log_date"], piece["bits"], strict=True):
            bits[place[date]] |= np.frombuffer(some, np.uint64)
        out = []
        for end in range(len(dates)):
            firsts = np.array(list(first_of(end)))
            # Unions of the last date with ever more earlier ones.
            unions = np.bitwise_or.accumulate(bits[firsts.min(): end + 1][::-1], axis=0)
            out.append(pd.DataFrame({"first": firsts, "last": end, "devices": np.bitwise_count(unions).sum(axis=1, dtype=np.int64)[end - firsts]}))
        return pd.concat(out)

    return count


def devices_by_range(bitmaps: DataFrame, first_of: Callable[[list[str], int], Iterable[int]]) -> DataFrame:
    """Distinct devices of many ranges of dates at once, as ``from_date``, ``to_date`` and ``devices``.

    Each range ends on a date that has devices; ``first_of(dates, end)`` gives
    the places in ``dates`` where ranges ending at place ``end`` begin. A task
    holds the bitmaps of one piece, 4 KB for each date.
    """
    dates = sorted(r[0] for r in bitmaps.select("log_date").distinct().collect())
    if not dates:
        return bitmaps.select(F.col("log_date").alias("from_date"), F.col("log_date").alias("to_date"), F.lit(0).cast("long").alias("devices"))
    counted = bitmaps.groupBy(*PIECE).applyInPandas(range_counter(dates, lambda end: first_of(dates, end)), "first int, last int, devices long")
    name = lambda at: F.element_at(F.lit(dates), F.col(at) + 1)
    return counted.groupBy("first", "last").agg(F.sum("devices").alias("devices")).select(name("first").alias("from_date"), name("last").alias("to_date"), "devices")


def all_ranges(dates: list[str], end: int) -> Iterable[int]:
    """Ranges between any two of the dates."""
    return range(end + 1)
