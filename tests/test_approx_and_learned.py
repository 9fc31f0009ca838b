"""Error bounds of the approximate jobs and the held-out quality of the device score."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoppulse.operators import activity, logs
from shoppulse.plans import activity as activity_jobs
from shoppulse.plans import alerts as alert_jobs
from shoppulse.plans import orders as order_jobs
from shoppulse.sources import tables


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 100 else 0.02 * exact)


def test_dau_estimate_bound_and_merge(spark, mid_dir):
    exact = {r["log_date"]: r["dau"] for r in activity_jobs.dau_daily(spark, mid_dir).collect()}
    est = {r["log_date"]: r["dau_est"] for r in activity_jobs.dau_approx_daily(spark, mid_dir).collect()}
    assert set(est) == set(exact) and all(_within(est[d], exact[d]) for d in exact)
    st = logs.startups(tables.app_requests(spark, mid_dir))
    cut = st.agg(F.percentile_approx("ts", 0.5)).first()[0]
    halves = [activity.daily_device_sketches(st.where(F.col("ts") < cut)),
              activity.daily_device_sketches(st.where(F.col("ts") >= cut))]
    merged = {r["log_date"]: r["dau_est"] for r in activity.dau_approx_daily(activity.merge_device_sketches(*halves)).collect()}
    assert all(_within(merged[d], exact[d]) for d in exact)


def test_quantiles_are_amounts_of_the_right_rank(spark, mid_dir):
    amounts: dict = {}
    for r in order_jobs.order_backfill(spark, mid_dir).where(F.col("total_amount").isNotNull()).collect():
        amounts.setdefault(r["create_date"], []).append(r["total_amount"])
    for r in order_jobs.order_amount_quantiles_approx(spark, mid_dir).collect():
        xs = amounts[r["create_date"]]
        assert r["orders"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            assert sum(x < v for x in xs) / len(xs) <= q + 0.01
            assert sum(x <= v for x in xs) / len(xs) >= q - 0.01


def test_heavy_hitters_bounds(spark, mid_dir):
    ev = logs.parse_event_logs(tables.app_requests(spark, mid_dir))
    counts = {r["itemid"]: r["n"] for r in ev.where((F.col("evid") == "coupon") & F.col("itemid").isNotNull())
              .groupBy("itemid").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r["itemid"]: r["est"] for r in alert_jobs.heavy_hitter_coupon_items_approx(spark, mid_dir).collect()}
    assert all(i in got for i, c in counts.items() if c > 0.01 * n)
    assert all(counts[i] > 0.009 * n and abs(e - counts[i]) <= 0.001 * n for i, e in got.items())


def test_device_score_held_out_auc(spark, large_dir):
    quality = Observation()
    rows = alert_jobs.abuse_device_classifier(spark, large_dir, quality).collect()
    assert len(rows) == len({r["mid"] for r in rows})
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert quality.get["roc_area"] >= 0.8


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_return_score_ranks_devices_that_come_back(spark, data_root, size):
    quality = Observation()
    rows = activity_jobs.device_return_score(spark, f"{data_root}/{size}", "2024-03-08", quality).collect()
    known = logs.typed_logs(tables.app_requests(spark, f"{data_root}/{size}"), columns=["mid", "log_date"]).where(
        "reason IS NULL AND log_date < '2024-03-08'").select("mid").distinct()
    assert sorted(r["mid"] for r in rows) == sorted(r["mid"] for r in known.collect())
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert quality.get["roc_area"] >= 0.7


def test_return_score_without_history(spark, small_dir):
    assert activity_jobs.device_return_score(spark, small_dir, "2024-03-01").count() == 0
    first_day = activity_jobs.device_return_score(spark, small_dir, "2024-03-02")
    assert {r["score"] for r in first_day.collect()} == {0.5}
