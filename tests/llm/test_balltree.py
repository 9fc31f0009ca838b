"""Largest inner products against a full comparison."""

from __future__ import annotations

import math
import random

import pytest

from shoppulse.llm import balltree


def expected(rows, asks, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q in sorted({i for i, _ in whole if asks(i)}):
        own = min(v for i, v in whole if i == q)
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, v in whole if i != q and len(v) == len(own))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return out


@pytest.mark.parametrize("shard_rows, leaf_rows", [(10_000, 100), (70, 5)])
def test_best_partners(spark, monkeypatch, shard_rows, leaf_rows):
    monkeypatch.setattr(balltree, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(balltree, "LEAF_ROWS", leaf_rows)
    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(400)]
    rows += [(i, [0.5] * 8) for i in range(400, 600)]  # one vector many times: ties go to smaller ids
    rows += [(600, None), (601, [None] + [1.0] * 7), (602, [float("nan")] * 8), (603, [float("inf")] * 8), (604, [0.0] * 8),
             *rows[1:4], *rows[1:4], *rows[5:6], (10, [0.2] * 8),  # repeated rows, and another vector under a known id
             (605, [1.0, 2.0]), (610, [2.0, 1.0]), (615, [3.0]), (620, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = balltree.largest_products(df, df.where("vec_id % 5 = 0"))
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == expected(rows, lambda i: i % 5 == 0, 5)
    assert balltree.largest_products(df.where("vec_id < 0"), df.where("vec_id < 0")).count() == 0
