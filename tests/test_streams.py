"""Streams over several micro-batches, a restart, and a replayed batch equal the batch definition."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from shoppulse.plans import streams as stream_jobs
from shoppulse.sources.streams import table_stream
from shoppulse.streaming.collector import CollectorJob
from shoppulse.streaming.dau import DauHourlyJob, DauJob
from shoppulse.streaming.eventtime import AlertJob, EventCountJob
from shoppulse.streaming.orders import OrderJob, OrderStateJob
from shoppulse.streaming.saledetail import SaleDetailJob
from tests.compare import diff, duck_rows

PARTS = 4


def _split(src_dir: str, dest: str, table: str, key: str, parts: int = PARTS) -> None:
    """Write ``table`` as ``parts`` files in ``key`` order, oldest first (as they would land)."""
    os.makedirs(f"{dest}/{table}", exist_ok=True)
    con = duckdb.connect()
    lo, hi = con.sql(f"SELECT min({key}), max({key}) FROM '{src_dir}/{table}.parquet'").fetchall()[0]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        path = f"{dest}/{table}/part-{i:05d}.parquet"
        con.sql(f"COPY (SELECT * FROM '{src_dir}/{table}.parquet' WHERE {key} >= {lo + i * step} "
                f"AND {key} < {lo + (i + 1) * step} ORDER BY {key}) TO '{path}' (FORMAT PARQUET)")
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture(scope="module")
def landed(odd_dir, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("landed"))
    _split(odd_dir, dest, "app_requests", "req_id")
    _split(odd_dir, dest, "binlog_entries", "seq")
    return dest


def _run(spark, job, folder, table, finite=True):
    job.run(table_stream(spark, folder, table, max_files_per_trigger=1))
    if finite and hasattr(job, "flush"):
        job.flush(spark)


@pytest.mark.parametrize("job_cls,table,sql", [
    (AlertJob, "app_requests", stream_jobs.ALERT_STREAM_SQL),
    (EventCountJob, "app_requests", stream_jobs.EVENT_COUNTS_STREAM_SQL),
    (DauHourlyJob, "app_requests", stream_jobs.DAU_HOURLY_STREAM_SQL),
    (OrderStateJob, "binlog_entries", stream_jobs.ORDER_STATE_STREAM_SQL),
    (SaleDetailJob, "binlog_entries", stream_jobs.SALE_DETAIL_STREAM_SQL),
], ids=["alerts", "event_counts", "dau_hourly", "order_state", "sale_detail"])
def test_micro_batches_equal_definition(spark, landed, duck_odd, tmp_path, job_cls, table, sql):
    job = job_cls(str(tmp_path / "job"))
    _run(spark, job, landed, table)
    got = job.table_rows(spark).collect()
    want = duck_rows(duck_odd, sql)
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("job_cls,table,sql", [
    (AlertJob, "app_requests", stream_jobs.ALERT_STREAM_SQL),
    (EventCountJob, "app_requests", stream_jobs.EVENT_COUNTS_STREAM_SQL),
    (DauHourlyJob, "app_requests", stream_jobs.DAU_HOURLY_STREAM_SQL),
    (OrderStateJob, "binlog_entries", stream_jobs.ORDER_STATE_STREAM_SQL),
    (SaleDetailJob, "binlog_entries", stream_jobs.SALE_DETAIL_STREAM_SQL),
], ids=["alerts", "event_counts", "dau_hourly", "order_state", "sale_detail"])
def test_a_restart_after_each_file_loses_nothing(spark, landed, duck_odd, tmp_path, job_cls, table, sql):
    arrived = tmp_path / "arrived" / table
    arrived.mkdir(parents=True)
    for name in sorted(os.listdir(f"{landed}/{table}")):
        shutil.copy2(f"{landed}/{table}/{name}", arrived / name)
        job_cls(str(tmp_path / "job")).run(table_stream(spark, str(tmp_path / "arrived"), table))
    job = job_cls(str(tmp_path / "job"))
    if hasattr(job, "flush"):
        early = job.table_rows(spark).count()
        job.flush(spark)
        # Most windows are closed by the watermark, not by the end of the input.
        assert 0.5 * job.table_rows(spark).count() < early <= job.table_rows(spark).count()
    want = duck_rows(duck_odd, sql)
    got = job.table_rows(spark).collect()
    assert not diff(got, want), diff(got, want)


def test_order_job_tables_and_revenue(spark, landed, duck_odd, tmp_path):
    job = OrderJob(str(tmp_path / "orders"), revenue=True)
    _run(spark, job, landed, "binlog_entries")
    assert not diff(job.table_rows(spark).collect(), duck_rows(duck_odd, stream_jobs.ORDER_STREAM_SQL))
    assert not diff(job.revenue_rows(spark).collect(), duck_rows(duck_odd, stream_jobs.ORDER_REVENUE_STREAM_SQL))
    for row in job.quarantined(spark).collect():
        assert set(row.asDict()) == {"seq", "pos", "order_id", "reason"}


def test_dau_table_one_row_per_device_day(spark, landed, duck_odd, tmp_path):
    job = DauJob(str(tmp_path / "dau"))
    job.run(table_stream(spark, landed, "app_requests", max_files_per_trigger=1))
    rows = job.table_rows(spark).collect()
    counts = DauJob(str(tmp_path / "dau")).batch_counts(spark).collect()
    assert len(counts) == PARTS and all(r["kept"] <= r["startups"] for r in counts) and sum(r["kept"] for r in counts) == len(rows)
    keys = [(r["log_date"], r["mid"]) for r in rows]
    assert len(keys) == len(set(keys))
    want = duck_rows(duck_odd, stream_jobs.with_logs("x AS (SELECT 1) SELECT DISTINCT log_date, mid FROM s"))
    assert set(keys) == {tuple(r) for r in want}
    starts = {(r[0], r[1]): r for r in duck_rows(
        duck_odd, stream_jobs.with_logs("x AS (SELECT 1) SELECT log_date, mid, ts, log_hour, uid FROM s"))}
    assert all((r["log_date"], r["mid"]) in starts for r in rows)
    assert len(job.quarantined(spark).collect()) == len(duck_rows(
        duck_odd, stream_jobs.with_logs("x AS (SELECT 1) SELECT req_id FROM t WHERE reason IS NOT NULL")))


def test_ledger_totals_do_not_depend_on_batches(spark, landed, duck_odd):
    got = stream_jobs.stream_batch_ledger(spark, landed, max_files_per_trigger=1).collect()
    assert not diff(got, duck_rows(duck_odd, stream_jobs.STREAM_BATCH_LEDGER_SQL))
    assert sum(r["repeated"] for r in got) > 0


def test_replayed_batch_changes_nothing(spark, odd_dir, tmp_path):
    from shoppulse.sources import tables

    requests = tables.app_requests(spark, odd_dir)
    cut = requests.selectExpr("percentile_approx(req_id, 0.5)").first()[0]
    first = requests.where(f"req_id < {cut}")
    second = requests.where(f"req_id >= {cut}")
    job = DauHourlyJob(str(tmp_path / "replay"))
    job.handle(job.arrivals(first), 0)
    job.handle(job.arrivals(second), 1)
    once = sorted(tuple(r) for r in job.table_rows(spark).collect())
    job.handle(job.arrivals(second), 1)
    assert sorted(tuple(r) for r in job.table_rows(spark).collect()) == once
    counts = CollectorJob(str(tmp_path / "collector"))
    counts.handle(first, 0)
    counts.handle(first, 0)
    assert counts.published(spark).count() == first.where("log_string IS NOT NULL").select("req_id").distinct().count() \
        - counts.quarantined(spark).count()


def test_relay_publishes_each_inserted_row_once(spark, landed, duck_odd, tmp_path):
    import json

    from shoppulse.streaming.orders import RelayJob

    job = RelayJob(str(tmp_path / "relay"))
    _run(spark, job, landed, "binlog_entries")
    got = {(r["seq"], r["pos"]): json.loads(r["value"]) for r in job.published(spark).collect()}
    want = duck_rows(duck_odd, stream_jobs.with_orders_rows_sql())
    assert set(got) == {(r[0], r[1]) for r in want}
    for seq, pos, name, value in duck_rows(duck_odd, stream_jobs.RELAY_PAIRS_SQL):
        assert got[(seq, pos)][name] == value
