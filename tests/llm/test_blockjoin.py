"""Nearest vectors against a full comparison."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from shoppulse.llm import blockjoin, tiles


def expected(rows, asks, k):
    sound = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = []
    for q in sorted({i for i, _ in sound if asks(i)}):
        own = min(v for i, v in sound if i == q)
        near = sorted((math.dist(own, v), i) for i, v in sound if i != q and len(v) == len(own))
        out += [(q, rank, i, pytest.approx(d, rel=1e-12, abs=1e-12)) for rank, (d, i) in enumerate(near[:k], 1)]
    return out


@pytest.mark.parametrize("few", [False, True])
def test_nearest(spark, monkeypatch, few):
    if few:  # several blocks of queries and groups of vectors
        monkeypatch.setattr(blockjoin, "QUERY_ROWS", 40)
        monkeypatch.setattr(blockjoin, "GROUP_ROWS", 150)
        monkeypatch.setattr(tiles, "LEAST_ROWS", 100)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(i, [x + rng.gauss(0, 1e-3) for x in rows[i % 20][1]]) for i in range(300, 400)]
    rows += [(i, [0.25] * 8) for i in range(400, 600)]  # one vector many times: ties go to smaller ids
    rows += rows[10:13] * 3 + [(20, [0.1] * 8), (None, [1.0] * 8)]  # repeated rows, another vector under a known id, no id
    rows += [(600, None), (605, [None] + [1.0] * 7), (610, [float("nan")] * 8), (615, [float("inf")] * 8), (620, [0.0] * 8),
             (625, [1.0, 2.0]), (630, [2.0, 1.0]), (635, [3.0]), (640, []), (645, [1e150] * 8), (650, [1e-310] * 8)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string").repartition(3)
    found = blockjoin.nearest_vectors(df, df.where("vec_id % 5 = 0"))
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == expected(rows, lambda i: i % 5 == 0, 10)
    none = df.where("vec_id < 0")
    assert blockjoin.nearest_vectors(none, none).count() == 0
    assert blockjoin.nearest_vectors(df, none).count() == 0


def test_small_tiles(monkeypatch):
    """The same from many product tiles, with more vectors added later, and few of the pairs computed in full."""
    monkeypatch.setattr(blockjoin, "TILE", (7, 30))
    monkeypatch.setattr(blockjoin, "PAIRS", 20)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 1, (500, 16))
    nearest = blockjoin.Nearest(np.arange(50), vectors[:50], 4)
    computed = []
    push = blockjoin.np.nonzero
    monkeypatch.setattr(blockjoin.np, "nonzero", lambda x: computed.append(x.sum()) or push(x))
    nearest.add(np.arange(300), vectors[:300])
    nearest.add(np.arange(300, 500), vectors[300:])
    far = np.linalg.norm(vectors[:50, None] - vectors, axis=2)
    np.fill_diagonal(far[:, :50], np.inf)
    found = nearest.found().sort_values(["query_id", "score"])
    assert found["vec_id"].tolist() == np.argsort(far, axis=1)[:, :4].ravel().tolist()
    assert sum(computed) < far.size / 5
