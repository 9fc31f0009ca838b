"""Hard negatives against a full comparison."""

from __future__ import annotations

import math
import random

import pytest

from shoppulse.llm import negatives, tiles


def expected(rows, asks):
    sound = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q in sorted({i for i, _, _ in sound if asks(i)}):
        label, own = min((label, v) for i, v, label in sound if i == q)
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, other) for i, v, other in sound if i != q and len(v) == len(own))
        for at, (p, positive, _) in enumerate([s for s in scored if s[2] == label][:5], 1):
            fits = [(s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(q, positive, rank, i, -p, -s, at) for rank, (s, i) in enumerate(fits[:10], 1)]
    return out


@pytest.mark.parametrize("few", [False, True])
def test_windows(spark, monkeypatch, few):
    if few:
        monkeypatch.setattr(negatives, "GROUP_ROWS", 150)
        monkeypatch.setattr(negatives, "LOOK_ROWS", 10)
        monkeypatch.setattr(tiles, "LEAST_ROWS", 100)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in centres[i % 4]], rng.choice([i % 4, i % 4, 9])) for i in range(500)]
    rows += [(i, [0.3] * 7, i % 3) for i in range(500, 700)]  # one vector many times: ties go to smaller ids
    rows += rows[10:13] * 3 + [(20, [0.1] * 7, 1), (None, [1.0] * 7, 1), (700, [1.0] * 7, None)]  # repeated ids, no id, no label
    rows += [(705, None, 1), (710, [None] * 7, 1), (715, [float("nan")] * 7, 1), (720, [0.0] * 7, 2), (725, [1.0], 1), (730, [2.0], 1),
             (735, [1.5], 2), (740, [], 1), (745, [-1e4] * 7, 1), (750, [1e5] * 7, -3)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, rank int").repartition(3)
    found = negatives.hard_negatives(df, df.where("vec_id % 5 = 0"))
    assert [tuple(r) for r in found.orderBy("anchor_id", "positive_rank", "rank").collect()] == expected(rows, lambda i: i % 5 == 0)
    none = df.where("vec_id < 0")
    assert negatives.hard_negatives(none, none).count() == 0


def test_search_stops_early():
    """Cells that cannot hold a better row are never looked at."""
    import numpy as np

    rng = np.random.default_rng(1)
    centres = rng.integers(-100, 100, (20, 8)) * 10
    index = negatives.MultiIndex(np.arange(20_000), np.zeros(20_000), np.repeat(centres, 1000, axis=0) + rng.integers(-9, 9, (20_000, 8)))
    looked = []
    index.best(centres[3], 5, lambda rows, scores: looked.append(len(rows)) or [rows >= 0], [-np.inf])
    assert sum(looked) < 5_000
