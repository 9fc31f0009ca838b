"""Odd bodies, times, amounts and dates, and phones in written files; all inputs are made up."""

from __future__ import annotations

import os

import pytest

from shoppulse.functions.text import AMOUNT_PATTERN, CREATE_TIME_PATTERN, matches
from shoppulse.functions.timecols import check_date
from shoppulse.operators import logs
from shoppulse.plans import orders
from shoppulse.sources.tables import SCHEMAS
from tests.test_stream_faults import order


@pytest.mark.parametrize("body, reason", [
    ('{"mid": "a"}', None), (' \n{"mid": "a", "x": [1, {"y": "}"}]}\t', None), ('{"mid": "a"} trailing', "malformed"),
    ('{"mid": "a"}{"mid": "b"}', "malformed"), ('{"mid": "a"},{"mid": "b"}', "malformed"), ('{"mid": "a"},0]', "malformed"),
    ('{"mid": "a"}]', "malformed"), ('{"mid": "a"', "malformed"), ("[]", "malformed"), ("", "malformed"), (None, "malformed"),
    ('{"mid": ""}', "no_mid"), ("{}", "no_mid"),
])
def test_only_a_single_json_object_is_a_log(spark, body, reason):
    row = spark.createDataFrame([(1, "col-a", 0, body)], "req_id long, collector string, received_ms long, log_string string")
    assert [r["reason"] for r in logs.typed_logs(row).collect()] == [reason]


def test_a_final_newline_is_no_part_of_a_time_or_an_amount(spark):
    row = spark.createDataFrame([("2024-03-01 08:00:00", "5.00")], "t string, a string")
    checks = row.selectExpr("t", "a", "concat(t, '\\n') AS tn", "concat(a, '\\n') AS an").select(
        matches("t", CREATE_TIME_PATTERN), matches("a", AMOUNT_PATTERN), matches("tn", CREATE_TIME_PATTERN), matches("an", AMOUNT_PATTERN))
    assert tuple(checks.first()) == (True, True, False, False)


@pytest.mark.parametrize("date", ["2024-W10-2", "20240310", "2024-02-30", "2024-3-1", " 2024-03-1", None])
def test_malformed_dates_are_errors(date):
    with pytest.raises(ValueError):
        check_date(date)


def test_no_written_file_holds_a_full_phone_number(spark, tmp_path):
    entries = [order(1, "x", "2024-03-01 08:00:00"), order(2, "y", "bad time")]
    spark.createDataFrame(entries, SCHEMAS["binlog_entries"]).write.parquet(f"{tmp_path}/in/binlog_entries.parquet")
    shared = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = {os.path.join(d, n) for d, _, names in os.walk(shared) for n in names}
    assert orders.order_backfill(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 1
    orders.order_status_funnel(spark, f"{tmp_path}/in").collect()
    written = {os.path.join(d, n) for top in (shared, f"{tmp_path}/out") for d, _, names in os.walk(top) for n in names} - before
    assert written and not [f for f in written if b"13912345678" in open(f, "rb").read()]
