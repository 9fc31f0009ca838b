"""Column functions and log typing on small made-up rows, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoppulse.functions.text import mask_phone, tokens
from shoppulse.functions.timecols import previous_date, utc_date, utc_hour
from shoppulse.operators import changelog, logs, quality


def test_mask_phone(spark):
    df = spark.createDataFrame([("13800000001",), ("12",), (None,), ("",), ("+86 138 0000",)], "t string")
    got = [r[0] for r in df.select(mask_phone("t")).collect()]
    assert got == ["1380*******", "12*******", None, "*******", "+86 *******"]


def test_utc_date_and_hour(spark):
    df = spark.createDataFrame([(1565695981005,), (0,), (86_399_999,)], "ms long")
    got = df.select(utc_date("ms"), utc_hour("ms")).collect()
    assert [tuple(r) for r in got] == [("2019-08-13", "11"), ("1970-01-01", "00"), ("1970-01-01", "23")]


def test_previous_date_follows_calendar():
    assert previous_date("2024-03-01") == "2024-02-29"
    assert previous_date("2023-03-01") == "2023-02-28"


def test_tokens_fold_case_and_spaces(spark):
    df = spark.createDataFrame([("  Widget  PRO\tmax ",), ("ｗｉｄｇｅｔ",)], "s string")
    got = [sorted(r[0]) for r in df.select(tokens("s")).collect()]
    assert got == [["max", "pro", "widget"], ["ｗｉｄｇｅｔ"]]


def test_log_typing_verdicts(spark):
    # Made-up bodies covering each verdict and member kind.
    bodies = [
        (1, '{"mid":"m1","type":"startup","uid":7,"ts":"x"}'),
        (2, '{"mid":"m1","type":"Startup","evid":"coupon","itemid":"07"}'),
        (3, '{"mid":"m1","evid":"coupon","pgid":3}'),
        (4, '[{"mid":"m1"}]'),
        (5, '{"mid":5,"type":"startup"}'),
        (6, '{"mid":"","type":"startup"}'),
        (7, '{"mid":"m2","type":"startup","uid":""}'),
        (8, '{"mid":"m2","type":"st'),
        (9, '{"mid":null}'),
    ]
    df = spark.createDataFrame([(i, "c", 1_000 * i, b) for i, b in bodies],
                               "req_id long, collector string, received_ms long, log_string string")
    typed = {r["req_id"]: r for r in logs.typed_logs(df).collect()}
    assert typed[1]["reason"] is None and typed[1]["topic"] == "startup" and typed[1]["uid"] == "7"
    assert typed[1]["ts"] == 1000
    assert typed[2]["topic"] == "event" and typed[2]["itemid"] == "07"
    assert typed[3]["topic"] == "event" and typed[3]["pgid"] == "3" and typed[3]["type"] is None
    assert typed[4]["reason"] == "malformed"
    assert typed[5]["reason"] == "no_mid"
    assert typed[6]["reason"] == "no_mid"
    assert typed[7]["reason"] is None and typed[7]["uid"] is None
    assert typed[8]["reason"] == "malformed"
    assert typed[9]["reason"] == "no_mid"
    rejects = {r["req_id"] for r in logs.log_rejects(df).collect()}
    startups = {r["req_id"] for r in logs.parse_startup_logs(df).collect()}
    events = {r["req_id"] for r in logs.parse_event_logs(df).collect()}
    assert rejects | startups | events == {i for i, _ in bodies}
    assert not (rejects & startups) and not (rejects & events) and not (startups & events)


def test_stamp_and_route_replaces_ts(spark):
    import json

    df = spark.createDataFrame([(1, "c", 42, '{"mid":"a","type":"startup ","ts":1,"ext":{"k":[1,"x"]}}')],
                               "req_id long, collector string, received_ms long, log_string string")
    row = logs.stamp_and_route(df).collect()[0]
    assert row["topic"] == "event" and row["valid"]
    assert json.loads(row["value"]) == {"mid": "a", "type": "startup ", "ts": 42, "ext": {"k": [1, "x"]}}


def test_stamp_and_route_parses_each_body_once(spark):
    df = spark.range(3).selectExpr("id AS req_id", "'c' AS collector", "id AS received_ms", "concat('{\"mid\":\"', id, '\"}') AS log_string")
    plan = logs.stamp_and_route(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1


def test_field_inventory_holds_no_shape_for_each_delivery(spark):
    # Made-up bodies: two of one shape, a copy, an id that returns with another body, one without members, and no receive time.
    day = 86_400_000
    rows = [(1, 5, '{"a":1,"b":null}'), (1, 5, '{"a":1,"b":null}'), (2, 6, '{"b":null,"a":2.5}'), (2, 6, '{"a":"x"}'), (2, 7, '{"a":"y"}'),
            (3, day, '{"type":"startup","a":{"k":[]}}'), (4, 5, "{}"), (5, 5, "[1]"), (6, None, '{"a":[],"A":true}'), (7, 5, None)]
    df = spark.createDataFrame([(i, "c", ms, body) for i, ms, body in rows], "req_id long, collector string, received_ms long, log_string string")
    found = quality.ids_and_shapes(df).collect()
    assert sorted((r["req_id"], r["kinds"] is None) for r in found if not r["is_shape"]) == [(i, True) for i in (1, 2, 2, 3, 4, 6)]
    assert sum(r["is_shape"] for r in found) == 5
    fields = {(r["log_date"], r["topic"], r["field"]): (r["rows"], r["null_rows"], r["types"]) for r in quality.log_field_inventory(df).collect()}
    first, second = "1970-01-01", "1970-01-02"
    assert fields == {(first, "event", "a"): (3, 0, ["number", "string"]), (first, "event", "b"): (2, 2, ["null"]),
                      (second, "startup", "a"): (1, 0, ["object"]), (second, "startup", "type"): (1, 0, ["string"]),
                      (None, "event", "a"): (1, 0, ["array"]), (None, "event", "A"): (1, 0, ["boolean"])}


def test_image_map_last_pair_wins(spark):
    df = spark.createDataFrame([([("a", "1"), ("b", None), ("a", "2")],), (None,)],
                               "img array<struct<name:string,value:string>>")
    got = [r[0] for r in df.select(changelog.image_map("img")).collect()]
    assert got[0] == {"a": "2", "b": None} and got[1] is None


def test_order_reject_reasons(spark):
    # Made-up change-log entries, some deliberately malformed, for the test.
    def after(**kv):
        return [(k, v) for k, v in kv.items()]
    good_time = "2024-01-02 07:15:00"
    rows = [
        (1, [after(id="1", create_time=good_time, total_amount="12.50", consignee_tel="13800000001")]),
        (2, [after(id="", create_time=good_time), after(id=None, create_time=good_time)]),
        (3, [after(id="3", create_time="2024-01-02"), after(id="4", create_time="2024-01-02T07:15:00")]),
        (4, [after(id="5", create_time=good_time, total_amount="12.345"), after(id="6", create_time=good_time)]),
    ]
    data = [(seq, "f", 0, "shop", "order_info", "ROWDATA", "INSERT", [(None, a) for a in imgs])
            for seq, imgs in rows]
    schema = ("seq long, log_file string, execute_ms long, database string, table_name string, entry_type string, "
              "event_type string, rows array<struct<before:array<struct<name:string,value:string>>,"
              "after:array<struct<name:string,value:string>>>>")
    entries = spark.createDataFrame(data, schema)
    rej = {(r["seq"], r["pos"]): r["reason"] for r in changelog.order_rejects(entries).collect()}
    assert rej == {(2, 0): "no_id", (2, 1): "no_id", (3, 0): "bad_create_time", (3, 1): "bad_create_time",
                   (4, 0): "bad_amount"}
    table = {r["id"]: r for r in changelog.order_table(entries).collect()}
    assert set(table) == {"1", "6"}
    assert table["1"]["consignee_tel"] == "1380*******" and str(table["1"]["total_amount"]) == "12.50"
    assert table["1"]["create_date"] == "2024-01-02" and table["1"]["create_hour"] == "07"
    assert table["6"]["total_amount"] is None


def test_lower_median_is_exact(spark):
    import random

    from shoppulse.operators.merge import lower_median

    rnd = random.Random(11)
    for n in (1, 2, 7, 1000, 1001):
        values = rnd.sample(range(10**9), n)
        df = spark.createDataFrame([(v,) for v in values + values[: n // 3]], "seq long")
        assert lower_median(df, "seq", intervals=20) == sorted(values)[(n + 1) // 2 - 1]


def test_dau_rows_ignore_redeliveries(spark, small_dir):
    from shoppulse.operators import activity
    from shoppulse.sources import tables

    requests = tables.app_requests(spark, small_dir)
    once = logs.startups_of(logs.typed_logs(requests))
    again = logs.startups_of(logs.typed_logs(requests.unionByName(requests.limit(300))))
    a = sorted(tuple(r) for r in activity.first_startup_per_day(once).collect())
    b = sorted(tuple(r) for r in activity.first_startup_per_day(again).collect())
    assert a == b
    hours = activity.dau_hourly(activity.first_startup_per_day(once)).groupBy("log_date").sum("dau").collect()
    daily = {r["log_date"]: r["dau"] for r in activity.dau_daily(once).collect()}
    assert {r[0]: r[1] for r in hours} == daily
