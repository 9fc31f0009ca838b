"""Stopped and repeated batches, late rows, redeliveries and moved orders; all rows are made up."""

from __future__ import annotations

import json
import os
from functools import partial, partialmethod

import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shoppulse.sources.parted import PartedTable
from shoppulse.sources.streams import table_stream
from shoppulse.sources.tables import SCHEMAS
from shoppulse.streaming import collector, ledger
from shoppulse.streaming.collector import CollectorJob
from shoppulse.streaming.dau import DauHourlyJob, DauJob
from shoppulse.streaming.eventtime import EventCountJob
from shoppulse.streaming.orders import OrderJob, OrderStateJob, RelayJob
from shoppulse.streaming.saledetail import SaleDetailJob

RevenueJob = partial(OrderJob, revenue=True)
DAY = 86_400_000
START = 19_800 * DAY  # a midnight


def log(req_id, mid, day, **more):
    body = json.dumps({"mid": mid, "type": "startup", "uid": f"u{req_id}", "vs": str(req_id), **more})
    return req_id, "col-a", START + day * DAY + req_id, body


def logs(spark, rows):
    return spark.createDataFrame([dict(zip(("req_id", "collector", "received_ms", "log_string"), r)) for r in rows],
                                 SCHEMAS["app_requests"])


def order(seq, order_id, created, amount="5.00"):
    image = {"id": order_id, "create_time": created, "total_amount": amount, "consignee_tel": "13912345678", "order_status": "1001"}
    row = {"before": None, "after": [{"name": k, "value": v} for k, v in image.items()]}
    return {"seq": seq, "log_file": "f", "execute_ms": START, "database": "shop", "table_name": "order_info",
            "entry_type": "ROWDATA", "event_type": "INSERT", "rows": [row]}


def app_batches(spark):
    return [logs(spark, [log(10 * b + i, f"m{i + b}", b % 2) for i in range(4)] + [(10 * b + 9, "col-a", START, "{bad")])
            for b in range(3)]


def order_batches(spark):
    return [spark.createDataFrame([order(10 * b + i, f"o{i + b}", f"2024-03-0{b + 1} 0{i}:00:00") for i in range(3)],
                                  SCHEMAS["binlog_entries"]) for b in range(3)]


def drive(spark, folder, table, job, batches, first=0):
    """Let each batch land as a file and run the job on it."""
    for number, batch in enumerate(batches, first):
        path = f"{folder}/{table}/part-{number}.parquet"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        batch.toPandas().to_parquet(path, schema=to_arrow_schema(batch.schema))
        job.run(table_stream(spark, str(folder), table))


class Stopped(Exception):
    pass


def stop_while_staging(write, self, rows, path, mode):
    """A crash leaves part of an update's files without the marker of a complete folder."""
    write(self, rows, path, mode)
    os.remove(f"{path}/_SUCCESS")
    raise Stopped


def stop_while_replacing(write, self, rows, path, mode):
    """A crash leaves some partitions replaced and others not."""
    if mode == "static":
        return write(self, rows, path, mode)
    place = self.places(rows)[0]
    write(self, rows.where(self.place() == place), path, mode)
    raise Stopped


def stop_after_replacing(write, self, rows, path, mode):
    write(self, rows, path, mode)
    if mode == "dynamic":
        raise Stopped


APP, ORDERS = (app_batches, "app_requests"), (order_batches, "binlog_entries")


@pytest.mark.parametrize("job_cls, source, results, stop", [
    (DauJob, APP, ["table_rows", "quarantined", "batch_counts"], stop_while_staging),
    (DauJob, APP, ["table_rows", "quarantined", "batch_counts"], stop_while_replacing),
    (DauHourlyJob, APP, ["table_rows"], stop_after_replacing),
    (RevenueJob, ORDERS, ["table_rows", "revenue_rows"], stop_while_staging),
    (RevenueJob, ORDERS, ["table_rows", "revenue_rows"], stop_after_replacing),
    (OrderStateJob, ORDERS, ["table_rows"], stop_while_replacing),
])
def test_a_stopped_batch_is_repeated_without_loss(spark, tmp_path, monkeypatch, job_cls, source, results, stop):
    (make, table), write = source, PartedTable._write
    batches = make(spark)
    plain = job_cls(str(tmp_path / "plain"))
    drive(spark, tmp_path / "in", table, plain, batches)
    expected = {r: sorted(map(str, getattr(plain, r)(spark).collect())) for r in results}
    assert all(expected.values())
    drive(spark, tmp_path / "again", table, job_cls(str(tmp_path / "job")), batches[:1])
    monkeypatch.setattr(PartedTable, "_write", partialmethod(lambda *args: stop(write, *args)))
    with pytest.raises(Exception, match="Stopped"):
        drive(spark, tmp_path / "again", table, job_cls(str(tmp_path / "job")), batches[1:2], 1)
    monkeypatch.undo()
    job = job_cls(str(tmp_path / "job"))
    drive(spark, tmp_path / "again", table, job, batches[2:], 2)
    assert {r: sorted(map(str, getattr(job, r)(spark).collect())) for r in results} == expected


@pytest.mark.parametrize("job_cls, batches, results", [(CollectorJob, app_batches, ["published", "quarantined"]), (RelayJob, order_batches, ["published"])])
def test_growing_tables_take_a_repeated_batch_once(spark, tmp_path, job_cls, batches, results):
    job, batches = job_cls(str(tmp_path)), batches(spark)
    rows = lambda: {r: sorted(map(str, getattr(job, r)(spark).collect())) for r in results}
    for number, batch in enumerate(batches):
        job.handle(batch, number)
    once = rows()
    job.handle(batches[2], 2)
    job.handle(batches[1], 3)  # delivered again later
    assert rows() == once and all(once.values())


def test_the_ledger_counts_each_order_row_once(spark, tmp_path, monkeypatch):
    job = lambda: OrderJob(str(tmp_path / "job"))
    entries = lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["binlog_entries"])
    a, b, again, bad = order(1, "a", "2024-03-01 08:00:00"), order(2, "b", "2024-03-01 09:00:00"), order(3, "a", "2024-03-02 08:00:00"), order(4, "c", "?")
    drive(spark, tmp_path / "in", "binlog_entries", job(), [entries(a, b, bad)])
    with monkeypatch.context() as patch:
        write = PartedTable._write
        patch.setattr(PartedTable, "_write", partialmethod(lambda *args: stop_after_replacing(write, *args)))
        with pytest.raises(Exception, match="Stopped"):
            drive(spark, tmp_path / "in", "binlog_entries", job(), [entries(a, again, bad)], 1)
    drive(spark, tmp_path / "in", "binlog_entries", job(), [entries(b)], 2)  # repeats the stopped batch first
    assert sorted(map(tuple, ledger.batches(spark, job().ledger).drop("job").collect())) == [(0, 3, 1, 0, 2), (1, 1, 0, 1, 0)]


def test_startups_and_rejects_days_late_are_kept(spark, tmp_path):
    job = DauJob(str(tmp_path))
    batches = [[log(1, "a", 5), log(2, "b", 5)], [log(11, "a", 5), log(12, "c", 0), (13, "col-a", START, "[]")],
               [log(21, "c", 0), log(22, "a", 0), log(23, "a", 0)]]
    drive(spark, tmp_path / "in", "app_requests", job, [logs(spark, rows) for rows in batches])
    found = {(r["mid"], r["log_date"]): (r["uid"], r["vs"]) for r in job.table_rows(spark).collect()}
    first, sixth = "2024-03-18", "2024-03-23"
    # Each row's values come from one startup: the first to arrive.
    assert found == {("a", sixth): ("u1", "1"), ("b", sixth): ("u2", "2"), ("c", first): ("u12", "12"), ("a", first): ("u22", "22")}
    assert [r["req_id"] for r in job.quarantined(spark).collect()] == [13]
    assert sorted(map(tuple, job.batch_counts(spark).collect())) == [(0, 2, 2), (1, 2, 1), (2, 3, 1)]


def test_a_day_keeps_its_state_until_26_hours_after_its_end(spark, tmp_path):
    hour = 3_600_000
    at = lambda req_id, mid, hours: (req_id, "col-a", START + hours * hour + req_id, json.dumps({"mid": mid, "type": "startup"}))
    # Hours since the first midnight: the clock of each run, its startups, and how many devices are new.
    runs = [(10, [at(1, "a", 9), at(2, "b", 9), at(3, "a", 10), at(4, "x", 80)], 3), (11, [at(5, "a", 10), at(6, "c", 11)], 1), (30, [at(7, "a", 29)], 1),
            (49, [at(8, "a", 48), at(9, "a", 12), at(10, "d", 12)], 2), (82, [at(11, "a", 81), at(12, "x", 81), at(13, "b", 13), at(14, "e", 13)], 2),
            (83, [at(15, "e", 14), at(16, "x", 82)], 0)]
    state = []
    for number, (clock, rows, _) in enumerate(runs):
        job = DauJob(str(tmp_path / "job"), clock=F.timestamp_millis(F.lit(START + clock * hour)))
        path = tmp_path / "in" / "app_requests" / f"part-{number}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        logs(spark, rows).toPandas().to_parquet(path, schema=to_arrow_schema(SCHEMAS["app_requests"]))
        query = job.run(table_stream(spark, str(tmp_path / "in"), "app_requests"))
        state.append(query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"])
    # Devices of the days in use, and a count for each batch and day. The fifth run begins a day, which drops the first one's 7.
    assert state == [3, 5, 7, 11, 7, 8]
    found = sorted((r["log_date"], r["mid"]) for r in job.table_rows(spark).collect())
    assert found == [("2024-03-18", m) for m in "abcde"] + [("2024-03-19", "a"), ("2024-03-20", "a"), ("2024-03-21", "a"), ("2024-03-21", "x")]
    counts = job.batch_counts(spark).orderBy("batch_id").collect()
    assert [(r["startups"], r["kept"]) for r in counts] == [(len(rows), new) for _, rows, new in runs]


def test_an_id_that_returns_with_another_body_is_judged_anew(spark, tmp_path):
    job = CollectorJob(str(tmp_path))
    good, bad = log(1, "a", 0), (1, "col-a", START, "{bad")
    nobody = (2, "col-a", START, '{"type":"startup"}')
    for number, rows in enumerate([[good, good, nobody], [bad, bad], [bad, nobody, log(3, "c", 0)]]):
        job.handle(logs(spark, rows), number)
    assert sorted(r["req_id"] for r in job.published(spark).collect()) == [1, 2, 3]
    assert [(r["req_id"], r["log_string"]) for r in job.quarantined(spark).collect()] == [(1, "{bad")]
    counts = ledger.batches(spark, job.ledger).drop("job").collect()
    assert sorted(map(tuple, counts)) == [(0, 3, 1, 1, 1), (1, 2, 1, 1, 0), (2, 3, 0, 2, 1)]


def test_good_bodies_may_come_after_a_batch_of_bad_ones(spark, tmp_path):
    job = CollectorJob(str(tmp_path))
    for number, rows in enumerate([[(1, "col-a", START, "{bad")], [log(2, "a", 0)], [log(2, "a", 0), log(3, "b", 0), (4, "col-a", START, "[]")]]):
        job.handle(logs(spark, rows), number)
    assert sorted(json.loads(r["value"])["uid"] for r in spark.read.text(job.archive).collect()) == ["u2", "u3"]
    assert sorted(r["req_id"] for r in job.published(spark).collect()) == [2, 3]
    assert sorted(r["req_id"] for r in job.quarantined(spark).collect()) == [1, 4]


def test_each_day_of_the_startup_topic_is_read_once(spark, tmp_path):
    collected = CollectorJob(str(tmp_path / "collector"))
    collected.handle(logs(spark, [log(i, mid, day) for i, (mid, day) in enumerate([("a", 0), ("a", 2), ("a", 3), ("b", 3), ("b", 3), ("a", 5), ("a", 6)])]), 0)
    job = DauJob(str(tmp_path / "dau"), clock=F.timestamp_millis(F.lit(START + 5 * DAY + 3_600_000)))
    query = job.run(collected.startup_topic(spark))
    assert sum(p["numInputRows"] for p in query.recentProgress) == 7
    found = sorted((r["log_date"], r["mid"], r["uid"], r["looked_up"]) for r in job.table.rows(spark).collect())
    assert found == [("2024-03-18", "a", "u0", True), ("2024-03-20", "a", "u1", True), ("2024-03-21", "a", "u2", False),
                     ("2024-03-21", "b", "u3", False), ("2024-03-23", "a", "u5", False), ("2024-03-24", "a", "u6", True)]
    assert [tuple(r)[1:] for r in job.batch_counts(spark).collect()] == [(7, 6)]


def test_each_delivery_is_archived_and_sent_once(spark, tmp_path, monkeypatch):
    sent = []
    monkeypatch.setattr(collector, "kafka_publish", lambda rows, servers: sent.append(sorted(map(tuple, rows.select("topic", "req_id").collect()))))
    job = CollectorJob(str(tmp_path), kafka_servers="made-up:9092")
    job.handle(logs(spark, [log(1, "a", 0), log(2, "b", 0)]), 0)
    job.handle(logs(spark, [log(2, "b", 0), log(3, "c", 1)]), 1)
    assert sent == [[("startup", 1), ("startup", 2)], [("startup", 3)]]
    job.handle(logs(spark, [log(2, "b", 0), log(3, "c", 1)]), 1)
    assert sorted(json.loads(r["value"])["uid"] for r in spark.read.text(job.archive).collect()) == ["u1", "u2", "u3"]


def test_revenue_follows_an_order_to_its_new_date(spark, tmp_path):
    job = RevenueJob(str(tmp_path / "job"))
    entries = lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["binlog_entries"])
    drive(spark, tmp_path / "in", "binlog_entries", job, [
        entries(order(1, "x", "2024-03-01 08:00:00"), order(2, "y", "2024-03-01 09:00:00")),
        entries(order(3, "x", "2024-03-02 10:00:00"))])
    found = {(r["create_date"], r["create_hour"]): (r["orders"], str(r["amount"])) for r in job.revenue_rows(spark).collect()}
    assert found == {("2024-03-01", "09"): (1, "5.00"), ("2024-03-02", "10"): (1, "5.00")}
    # An older version that arrives late changes nothing.
    drive(spark, tmp_path / "in", "binlog_entries", RevenueJob(str(tmp_path / "job")), [entries(order(0, "x", "2024-03-01 08:00:00"))], 2)
    assert {(r["create_date"], r["id"]) for r in job.table_rows(spark).collect()} == {("2024-03-01", "y"), ("2024-03-02", "x")}


def change(seq, table, event="INSERT", **image):
    named = [{"name": k, "value": v} for k, v in image.items()]
    row = {"before": named, "after": None} if event == "DELETE" else {"before": None, "after": named}
    return {"seq": seq, "log_file": "f", "execute_ms": START, "database": "shop", "table_name": table,
            "entry_type": "ROWDATA", "event_type": event, "rows": [row]}


def test_sale_details_follow_late_orders_and_profiles(spark, tmp_path):
    line = lambda seq, order_id: change(seq, "order_detail", id="l1", order_id=order_id, sku_name="Lamp", order_price="2.505", sku_num="3")
    placed = lambda seq, order_id: change(seq, "order_info", id=order_id, user_id="u", create_time="2024-03-01 10:00:00", total_amount="5")
    buyer = lambda seq, **more: change(seq, "user_info", id="u", gender="F", user_level="2", birthday="2000-03-02", **more)
    steps = [([line(1, "o1")], None), ([placed(2, "o1")], ("o1", None, None)), ([buyer(3)], ("o1", "F", 23)),
             ([line(4, "o2")], None), ([line(0, "o1")], None), ([placed(5, "o2")], ("o2", "F", 23)),
             ([buyer(6, event="DELETE")], ("o2", None, None))]
    job = SaleDetailJob(str(tmp_path / "job"))
    for number, (entries, wanted) in enumerate(steps):
        for _ in range(2 if number % 3 == 0 else 1):  # the second time as a repeated batch
            job.handle(spark.createDataFrame(entries, SCHEMAS["binlog_entries"]), number)
        found = [(r["order_id"], r["user_gender"], r["user_age"]) for r in job.table_rows(spark).collect()]
        assert found == ([wanted] if wanted else []), number
    assert [(r["sku_price"], r["sku_num"], r["dt"]) for r in job.table_rows(spark).collect()] == [(None, 3, "2024-03-01")]


def test_a_partition_that_lags_behind_is_not_late(spark, tmp_path):
    minute = 60_000
    event = lambda partition, offset, at: (partition << 40 | offset, "col-a", START + at * minute, json.dumps({"mid": "m", "evid": "addCart"}))
    # The second partition is read an hour behind the first; its event at minute 1 comes too late within itself.
    # A third one begins when minutes up to 9 are final already, so that its first event no longer counts.
    batches = [[event(0, 0, 60), event(1, 0, 0)], [event(0, 1, 61), event(1, 1, 5), event(1, 2, 1), event(1, 3, 10)],
               [event(2, 0, 3), event(2, 1, 62), event(1, 4, 62)]]
    job = EventCountJob(str(tmp_path / "job"), partition_bits=40)
    for number, rows in enumerate(batches):
        job.handle(logs(spark, rows), number)
        job.run_windows(spark)
    job.flush(spark)
    found = {(r["minute_start"] - START) // minute: r["events"] for r in job.table_rows(spark).collect()}
    assert found == {0: 1, 5: 1, 10: 1, 60: 1, 61: 1, 62: 2}
