"""The mixed order keeps every row and stays within a block of the target weights."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from shoppulse.llm import mixing
from shoppulse.llm.mixing import BLOCK_DOCS, in_mixed_order, mix_sources, schedule


def test_no_source_is_ever_a_block_away_from_its_given_weight():
    rng = random.Random(1)
    for weights in [[0.9, 0.1], [1, 1, 1], *([rng.random() ** 3 + 1e-6 for _ in range(rng.randrange(1, 40))] for _ in range(20))]:
        length, total = 50_000, sum(weights)
        slots = schedule(weights, [int(length * w / total) + 2 for w in weights])
        for w, at in zip(weights, slots, strict=True):
            at = at[at < length]
            number = np.arange(len(at))
            # The share is furthest off just before and just after a block.
            assert np.all(at * w / total - number < 1) and np.all(number + 1 - (at + 1) * w / total < 1)
            assert length * w / total - len(at) < 1


def test_schedule_gives_every_block_one_slot_and_shares_those_of_a_source_that_ran_out():
    blocks = [1, 700, 2500, 3, 40]
    slots = schedule([0.1, 0.4, 0.2, 0.2, 0.1], blocks)
    assert [len(s) for s in slots] == blocks and sorted(np.concatenate(slots)) == list(range(sum(blocks)))
    # From slot 600 on, only the second and third source are left, with weights 2 to 1.
    assert abs(np.sum((slots[1] >= 600) & (slots[1] < 900)) - 200) <= 2


def test_mixed_table(spark):
    sizes = {"big": 6000, "small": 900, None: 300, "tiny": 1}
    rows = [(i, s, 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, bucket int").repartition(7)
    weights = {"big": 0.5, "small": 0.3, None: 0.2}
    mixed = mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns, "position"]
    order = [r["source"] for r in mixed.orderBy("position").collect()]
    assert Counter(order) == Counter(sizes) and mixed.select("position").distinct().count() == len(rows)
    early = Counter(order[:1000])
    assert abs(early["big"] - 500) <= 2 * BLOCK_DOCS and abs(early["small"] - 300) <= 2 * BLOCK_DOCS
    assert in_mixed_order(docs).columns == docs.columns and in_mixed_order(docs).count() == len(rows)


def test_each_of_many_sources_has_its_own_weight(spark):
    docs = spark.range(100 * 64).selectExpr("id as doc_id", "concat('s', id % 100) as source")
    # The first ten sources get half of the places, and run out after 1280 documents.
    weights = {f"s{i}": 9.0 if i < 10 else 1.0 for i in range(100)}
    early = Counter(r["source"] for r in mix_sources(docs, weights).where(f"position < {60 * BLOCK_DOCS}").collect())
    assert all(abs(early[s] - 60 * BLOCK_DOCS * w / 180) < BLOCK_DOCS for s, w in weights.items())
    # Without weights, equal sources take turns.
    first_round = Counter(r["source"] for r in mix_sources(docs).where(f"position < {100 * BLOCK_DOCS}").collect())
    assert set(first_round.values()) == {BLOCK_DOCS} and len(first_round) == 100


def test_shares_hold_across_windows(spark, monkeypatch):
    """At no place of a schedule of many windows is a source a block away from its share, until one runs out."""
    monkeypatch.setattr(mixing, "WINDOW_BLOCKS", 40)
    monkeypatch.setattr(mixing, "DOCS_PER_BUCKET", 300)
    monkeypatch.setattr(mixing, "BUCKETS_PER_PART", 3)
    weights = {"a": 0.61, "b": 0.28, "c": 0.1, "d": 0.01}
    docs = spark.range(24_000).selectExpr("id as doc_id", "case when id % 2 = 0 then 'a' when id % 4 = 1 then 'b' when id % 8 = 3 then 'c' else 'd' end as source")
    rows = mix_sources(docs, weights).orderBy("position").collect()
    assert len({r["doc_id"] for r in rows}) == len({r["position"] for r in rows}) == len(rows) == 24_000
    assert len({r["position"] >> mixing.WINDOW_BITS for r in rows}) > 20
    count = Counter()
    for place, row in enumerate(rows[:19_000], 1):  # "a" has 12,000 documents, which last for 19,672 places
        count[row["source"]] += 1
        if place % BLOCK_DOCS == 0:
            assert all(abs(count[s] - place * w) < BLOCK_DOCS for s, w in weights.items()), (place, count)


def test_odd_tables(docs, no_docs):
    assert mix_sources(docs).count() == docs.count() and mix_sources(no_docs).count() == 0
    assert in_mixed_order(docs.union(docs)).count() == 2 * docs.count()
    assert mix_sources(docs, {"absent": 1.0}).count() == docs.count()
