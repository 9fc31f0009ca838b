"""The blocked prefix maximum equals a sequential scan."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoppulse.operators.ordering import flag_late, prior_max


def test_prior_max_matches_sequential_scan(spark):
    rnd = random.Random(7)
    ids = rnd.sample(range(10_000), 500)
    rows = [(i, rnd.randint(0, 1_000_000)) for i in ids]
    df = spark.createDataFrame(rows, "id long, t long")
    got = {r["id"]: r["prior_max"] for r in prior_max(df, "id", "t", rows_per_block=37).collect()}
    best = None
    for i, t in sorted(rows):
        assert got[i] == best
        best = t if best is None else max(best, t)


def test_flag_late_with_carried_maximum(spark):
    df = spark.createDataFrame([(1, 100_000), (2, 60_000), (3, 75_000), (4, 130_000)], "id long, t long")
    got = {r["id"]: r["late"] for r in flag_late(df, "id", "t", 30_000, carried={0: 90_000}).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False}


def test_lanes_are_ordered_for_themselves(spark):
    # Made-up arrivals of two partitions: the second one lags an hour behind.
    rows = [(lane << 40 | i, 1_000 * i - 3_600_000 * lane - (50_000 if i % 7 == 6 else 0)) for lane in (0, 1) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, t long")
    flagged = flag_late(df, "id", "t", 30_000, carried={1: -3_600_000}, lane=F.shiftright("id", 40))
    assert {r["id"] for r in flagged.where("late").collect()} == {i for i, _ in rows if i % (1 << 40) % 7 == 6}
