"""Serving tables that further slices bring up to date; the rows are made up."""

from __future__ import annotations

from functools import partialmethod

import pytest
from pyspark.sql import functions as F

from shoppulse.operators import reports
from shoppulse.plans import activity, dashboard, orders
from shoppulse.sources import tables
from shoppulse.sources.parted import PartedTable
from shoppulse.sources.serving import ServingTables
from shoppulse.sources.tables import SCHEMAS
from tests.compare import diff
from tests.test_stream_faults import Stopped, log, logs, order, stop_while_replacing, stop_while_staging


def headline(spark, served):
    return sorted(map(tuple, reports.headline_daily(*served.read(spark)).collect()))


def test_slices_in_any_order_equal_one_run(spark, tmp_path, small_dir):
    requests, entries = tables.app_requests(spark, small_dir), tables.binlog_entries(spark, small_dir)
    once = dashboard.build_serving_tables(spark, small_dir, str(tmp_path / "once"))
    sliced = ServingTables(str(tmp_path / "sliced"))
    cut, place = requests.agg(F.expr("median(req_id)")).first()[0], entries.agg(F.expr("median(seq)")).first()[0]
    for late in (True, False, True):
        sliced.update(spark, requests.where((F.col("req_id") > cut) == F.lit(late)), entries.where((F.col("seq") > place) == F.lit(late)))
    assert headline(spark, sliced) == headline(spark, once) != []
    dau, _, placed = sliced.read(spark)
    assert not diff(dau.collect(), activity.dau_backfill(spark, small_dir).collect())
    assert not diff(placed.collect(), orders.order_backfill(spark, small_dir).collect())


def test_rows_move_to_another_date(spark, tmp_path):
    served = ServingTables(str(tmp_path))
    entries = lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["binlog_entries"])
    served.update(spark, logs(spark, [log(1, "a", 5), log(2, "b", 5)]), entries(order(1, "x", "2024-03-01 08:00:00")))
    served.update(spark, logs(spark, [log(3, "a", 0)]), entries(order(2, "x", "2024-03-02 08:00:00", "7.00")))
    found = {r[0]: r[1:4] for r in headline(spark, served)}
    assert found == {"2024-03-18": (1, 1, 0), "2024-03-23": (2, 1, 0), "2024-03-02": (0, 0, 1)}


def test_a_stopped_update_is_repeated(spark, tmp_path, monkeypatch):
    served, once, write = ServingTables(str(tmp_path / "stopped")), ServingTables(str(tmp_path / "once")), PartedTable._write
    slices = [logs(spark, [log(i, f"m{i}", 5 - i), log(10 + i, "a", 5 - i)]) for i in range(3)]
    for part in slices:
        once.update(spark, part)
    for part in slices:
        for stop in (stop_while_staging, stop_while_replacing):
            monkeypatch.setattr(PartedTable, "_write", partialmethod(lambda *args, stop=stop: stop(write, *args)))
            with pytest.raises(Stopped):
                served.update(spark, part)
        monkeypatch.undo()
        served.update(spark, part)
    assert headline(spark, served) == headline(spark, once)
    assert sum(r[2] for r in headline(spark, once)) == 4


def test_a_report_reads_only_its_dates(spark, tmp_path, small_dir):
    kept = str(tmp_path)
    dashboard.build_serving_tables(spark, small_dir, kept)
    hour = sorted(map(str, dashboard.realtime_hour(spark, small_dir, "2024-03-05").collect()))
    total = sorted(map(str, dashboard.realtime_total(spark, small_dir, "2024-03-05").collect()))
    # Files of other dates can't be read any more.
    for file in tmp_path.rglob("*_date=*/*.parquet"):
        if not file.parent.name.endswith(("2024-03-05", "2024-03-04")):
            file.write_bytes(b"unreadable")
            (file.parent / f".{file.name}.crc").unlink()
    assert sorted(map(str, dashboard.realtime_hour(spark, "/no/raw/tables", "2024-03-05", kept).collect())) == hour
    assert sorted(map(str, dashboard.realtime_total(spark, "/no/raw/tables", "2024-03-05", kept).collect())) == total
