"""Jobs without an SQL statement, checked against plain-Python computations."""

from __future__ import annotations

import datetime
import json
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from shoppulse.plans import dashboard, logs, orders, streams


def _deliveries(data_dir):
    con = duckdb.connect()
    return con.sql(f"SELECT DISTINCT req_id, received_ms, log_string FROM '{data_dir}/app_requests.parquet'").fetchall()


def _obj(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _kind(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def _day(ms):
    return datetime.datetime.fromtimestamp(ms / 1000, datetime.timezone.utc).strftime("%Y-%m-%d")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_log_field_inventory(spark, folder):
    small_dir = folder
    want = defaultdict(lambda: [0, 0, set()])
    for _, received, text in _deliveries(small_dir):
        obj = _obj(text)
        if obj is None:
            continue
        topic = "startup" if obj.get("type") == "startup" else "event"
        for name, value in obj.items():
            cell = want[(_day(received), topic, name)]
            cell[0] += 1
            cell[1] += value is None
            cell[2].add(_kind(value))
    got = {(r["log_date"], r["topic"], r["field"]): (r["rows"], r["null_rows"], list(r["types"]))
           for r in logs.log_field_inventory(spark, small_dir).collect()}
    assert got == {k: (v[0], v[1], sorted(v[2])) for k, v in want.items()}


def test_collector_stamps_routes_and_dates(spark, folder):
    small_dir = folder
    want = {}
    for req_id, received, text in _deliveries(small_dir):
        obj = _obj(text)
        if obj is None:
            continue
        topic = "startup" if obj.get("type") == "startup" else "event"
        obj["ts"] = received
        want[req_id] = (topic, _day(received), obj)
    got = {r["req_id"]: (r["topic"], r["dt"], json.loads(r["value"]))
           for r in streams.collector_stream(spark, small_dir).collect()}
    assert got == want


def _forecast(table, half_life=7):
    """Weighted mean of each hour over all days of ``table``, by hour."""
    per = defaultdict(float)
    for r in table:
        per[(datetime.date.fromisoformat(r["create_date"]), r["create_hour"])] += float(r["total_amount"] or 0)
    first, last = min(d for d, _ in per), max(d for d, _ in per)
    weights = {last - datetime.timedelta(days=k): 0.5 ** (k / half_life) for k in range((last - first).days + 1)}
    hours = [f"{h:02d}" for h in range(24)]
    return last, per, {h: sum(w * per.get((d, h), 0) for d, w in weights.items()) / sum(weights.values()) for h in hours}


def test_hourly_revenue_forecast_weighs_the_whole_history(spark, small_dir):
    last, per, expected = _forecast(orders.order_backfill(spark, small_dir).collect())
    rows = {r["hour"]: r for r in dashboard.hourly_revenue_forecast(spark, small_dir).collect()}
    assert set(rows) == set(expected)
    for hour, value in expected.items():
        assert rows[hour]["forecast_date"] == (last + datetime.timedelta(days=1)).isoformat()
        assert abs(float(rows[hour]["forecast"]) - value) < 0.01
        assert rows[hour]["days_with_orders"] == sum(h == hour for _, h in per)


def test_forecast_of_a_held_back_day_beats_the_day_before(spark, data_root):
    from pyspark.sql import functions as F

    from shoppulse.operators.reports import hourly_revenue_forecast

    table = orders.order_backfill(spark, f"{data_root}/sf0.01").cache()
    days = sorted(r[0] for r in table.select("create_date").distinct().collect())
    error = {"forecast": 0.0, "day before": 0.0}
    for before, day in zip(days[5:-1], days[6:]):
        actual, naive = (dict(table.where(F.col("create_date") == d).groupBy("create_hour").agg(F.sum("total_amount").cast("double")).collect())
                         for d in (day, before))
        found = hourly_revenue_forecast(table.where(F.col("create_date") < day)).collect()
        for r in found:
            error["forecast"] += abs(float(r["forecast"]) - actual.get(r["hour"], 0))
            error["day before"] += abs(naive.get(r["hour"], 0) - actual.get(r["hour"], 0))
    assert error["forecast"] < error["day before"]
