"""The search index gives the rows of a plain search, reads only what it needs, and takes further lines."""

from __future__ import annotations

import pytest

from shoppulse.operators import sales
from shoppulse.sources.saleindex import SaleIndex
from shoppulse.sources.tables import SCHEMAS, sale_detail
from tests.compare import diff

DATE = "2024-03-05"


@pytest.fixture(scope="module")
def index(spark, small_dir, tmp_path_factory):
    details = sale_detail(spark, small_dir)
    made = SaleIndex(str(tmp_path_factory.mktemp("index")))
    # In two parts that share dates, the second twice.
    for part in (0, 1, 1):
        made.add(spark, details.where(f"crc32(order_detail_id) % 2 = {part}"))
    return made


@pytest.mark.parametrize("keyword", ["widget", "WIDGET  pro", "pro widget nothing-like-it", "", " "])
def test_search_equals_the_plain_search(spark, small_dir, index, keyword):
    want = sales.search(sale_detail(spark, small_dir), DATE, keyword).collect()
    assert not diff(index.search(spark, DATE, keyword).collect(), want)
    assert want or "nothing" in keyword


def test_a_search_reads_its_date_and_word_only(spark, index):
    plan = index.search(spark, DATE, "widget")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "EqualTo(token,widget)" in plan


def test_parts_equal_one_build(spark, small_dir, index, tmp_path):
    whole = SaleIndex(str(tmp_path / "whole")).add(spark, sale_detail(spark, small_dir))
    assert not diff(index.postings(spark).collect(), whole.postings(spark).collect())


def test_odd_titles(spark, tmp_path):
    # Made-up lines: white space only, no title, a repeated word, a full-width letter, a long title.
    titles = [" 　 ", None, "Lamp lamp  LAMP", "Ｗidget", " ".join(f"w{i}" for i in range(5000))]
    rows = [{"order_detail_id": str(i), "order_id": "o", "dt": DATE, "sku_name": t} for i, t in enumerate(titles)]
    made = SaleIndex(str(tmp_path / "odd")).add(spark, spark.createDataFrame(rows, SCHEMAS["sale_detail"]))
    found = lambda keyword: sorted(r["order_detail_id"] for r in made.search(spark, DATE, keyword).collect())
    assert (found("lamp"), found("widget"), found("ｗIDGET"), found("w4999 w0"), found("")) == (["2"], [], ["3"], ["4"], list("01234"))
    assert made.postings(spark).count() == 1 + 1 + 5000


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_pages_follow_each_other(spark, small_dir, size):
    rows = sales.search(sale_detail(spark, small_dir), DATE, "widget")
    ids = sorted(r["order_detail_id"] for r in rows.select("order_detail_id").collect())
    for number in {1, 2, len(ids) // size, len(ids) // size + 1, len(ids) // size + 2} - {0}:
        got = sales.page(rows, number, size).collect()
        want = list(enumerate(ids, 1))[(number - 1) * size: number * size]
        assert sorted((r["row_no"], r["order_detail_id"]) for r in got) == want
