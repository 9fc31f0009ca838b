"""Dashboard reports and sale search: laws and argument checks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoppulse.operators import changelog, reports, sales
from shoppulse.operators.merge import lower_median
from shoppulse.plans import dashboard
from shoppulse.plans import sales as sale_jobs
from shoppulse.sources import tables
from shoppulse.sources.serving import POSITION, order_table


SEARCH = {"date": "2024-03-05", "keyword": "widget"}


def total_of(search, *args, **kw):
    """The number of matches that a search reports."""
    total = Observation()
    rows = search(*args, **kw, total=total).collect()
    assert total.get["total"] == len(rows)
    return len(rows)


@pytest.fixture(scope="module")
def serving(spark, small_dir):
    return dashboard.build_serving_tables(spark, small_dir).read(spark)


def test_realtime_total_empty_date_is_zero(spark, serving):
    rows = reports.realtime_total(*serving, "2030-01-01").collect()
    assert [(r["pos"], r["id"]) for r in rows] == [(1, "dau"), (2, "new_mid"), (3, "order_amount")]
    assert all(r["value"] == 0 for r in rows)


def test_bad_arguments_raise(spark, serving):
    dau, _, orders = serving
    with pytest.raises(ValueError):
        reports.realtime_total(*serving, "2024-3-5")
    with pytest.raises(ValueError):
        reports.realtime_hour(dau, orders, "2024-03-05", metrics=("gmv",))


def test_realtime_hour_fills_all_hours_and_adds_up(spark, small_dir, serving):
    dau, _, orders = serving
    rows = reports.realtime_hour(dau, orders, "2024-03-01").collect()
    assert len(rows) == 48 and {r["hour"] for r in rows} == {f"{h:02d}" for h in range(24)}
    day = {r["log_date"]: r["dau"] for r in dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau")).collect()}
    assert sum(r["today"] for r in rows if r["metric"] == "dau") == day["2024-03-01"]
    assert all(r["yesterday"] == 0 for r in rows)


def test_hour_json_is_sparse_and_total_json_ordered(spark, small_dir, serving):
    dau, first_seen, orders = serving
    docs = {r["metric"]: json.loads(r["json"]) for r in reports.realtime_hour_json(dau, orders, "2024-03-05").collect()}
    assert set(docs) == {"dau", "order_amount"}
    assert all(set(d) == {"today", "yesterday"} for d in docs.values())
    total = reports.realtime_total(dau, first_seen, orders, "2024-03-05")
    arr = json.loads(reports.realtime_total_json(total).collect()[0]["json"])
    assert [a["id"] for a in arr] == ["dau", "new_mid", "order_amount"]
    assert sum(docs["dau"]["today"].values()) == arr[0]["value"]


def test_search_laws(spark, small_dir):
    details = tables.sale_detail(spark, small_dir)
    base = {r["order_detail_id"] for r in sales.search(details, "2024-03-05", "widget").collect()}
    assert base == {r["order_detail_id"] for r in sales.search(details, "2024-03-05", "  WIDGET ").collect()}
    narrower = {r["order_detail_id"] for r in sales.search(details, "2024-03-05", "WIDGET  pro").collect()}
    assert narrower <= base
    everything = sales.search(details, "2024-03-05", "").count()
    assert everything == details.where(F.col("dt") == "2024-03-05").count()


def test_paging(spark, small_dir):
    p1 = sale_jobs.sale_detail_page(spark, small_dir, **SEARCH, page_no=1, size=20).collect()
    p3 = sale_jobs.sale_detail_page(spark, small_dir, **SEARCH, page_no=3, size=20).collect()
    total = total_of(sale_jobs.sale_detail_search, spark, small_dir, **SEARCH)
    assert [r["row_no"] for r in p1] == list(range(1, min(20, total) + 1))
    assert len(p3) == max(0, min(20, total - 40))
    with pytest.raises(ValueError):
        sale_jobs.sale_detail_page(spark, small_dir, **SEARCH, page_no=0)


def test_age_bands_always_four(spark, small_dir):
    rows = sale_jobs.sale_age_share(spark, small_dir, "2024-03-05", "no-such-token-anywhere").collect()
    assert sorted(r["band"] for r in rows) == sorted(sales.AGE_BANDS)
    assert all(r["rows"] == 0 and r["share"] is None for r in rows)


def test_response_document(spark, small_dir):
    row = sale_jobs.sale_detail_response(spark, small_dir, **SEARCH).collect()[0]
    doc = json.loads(row["response"])
    assert doc["total"] == row["total"] == total_of(sale_jobs.sale_detail_search, spark, small_dir, **SEARCH)
    assert len(doc["detail"]) == min(20, row["total"]) and len(doc["stat"]) == 2


def test_merging_a_slice_again_changes_nothing(spark, small_dir, tmp_path):
    entries = changelog.select_entries(tables.binlog_entries(spark, small_dir), "shop", ["order_info"], ["INSERT"])
    middle = lower_median(entries, "seq")
    table, found = order_table(str(tmp_path / "orders")), []
    for part in (f"seq > {middle}", f"seq <= {middle}", f"seq <= {middle}"):
        table.upsert(spark, changelog.order_table(entries.where(part), keep_position=True), POSITION)
        found.append(sorted(map(str, table.rows(spark).select(*changelog.ORDER_TABLE_COLUMNS).collect())))
    assert found[1] == found[2] == sorted(map(str, changelog.order_table(entries).collect())) != found[0]


def test_level_counts_add_up(spark, small_dir):
    found = sale_jobs.sale_detail_search(spark, small_dir, **SEARCH).collect()
    by_level = [total_of(sale_jobs.sale_detail_level_search, spark, small_dir, **SEARCH, level=n) for n in range(1, 11)]
    assert sum(by_level) == sum(r["user_level"] in range(1, 11) for r in found) > 0
    with pytest.raises(ValueError):
        sale_jobs.sale_detail_level_search(spark, small_dir, **SEARCH, level=11)
