"""Held-out accuracy of the text classifiers on made-up labelled texts."""

from __future__ import annotations

import random
import zlib

import pytest

from shoppulse.llm.columns import training_fold
from shoppulse.llm.quality import fit_quality, keep_good, quality_score
from shoppulse.llm.toxicity import fit_toxicity, toxicity_score

PLAIN = "river stone bridge window paper garden summer morning letter kitchen market yellow".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones have runs of signs, toxic ones a few invented insults."""
    rng = random.Random(11)
    docs, labels = [], []
    for i in range(900):
        bad, toxic = rng.random() < 0.3, rng.random() < 0.3
        words = [w + rng.choice(["", "", ","]) + ("%%%" if bad and rng.random() < 0.6 else "") for w in rng.choices(PLAIN, k=rng.randrange(8, 60))]
        if toxic:
            words.insert(rng.randrange(len(words)), "you " + rng.choice(["Grumblefink", "blatherskit"]))
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 50_000, None)]
    labels += [(1000, None, 1), (5000, 0, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, quality_score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("fit, score, label", [(fit_quality, quality_score, "quality"), (fit_toxicity, toxicity_score, "toxic")])
def test_held_out_accuracy(labelled, fit, score, label):
    docs, labels = labelled
    rows = (docs.withColumn("score", score(docs["text"], fit(docs, labels)))
            .join(labels, "doc_id").where(~training_fold(labels["doc_id"])).where(f"{label} is not null").collect())
    assert len(rows) > 100 and all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in rows)
    assert sum((r["score"] >= 0.5) == r[label] for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("fit, score", [(fit_quality, quality_score), (fit_toxicity, toxicity_score)])
def test_odd_texts_and_tables(labelled, fit, score):
    docs, labels = labelled
    model = fit(docs, labels)
    scores = [r[0] for r in docs.select(score(docs["text"], model)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    none = fit(docs, labels.where("doc_id < 0"))
    assert {r[0] for r in docs.select(score(docs["text"], none)).collect()} == {0.5}
    assert docs.where("doc_id < 0").select(score(docs["text"], model)).count() == 0


def test_filter_drops_bad_texts_only(labelled):
    docs, labels = labelled
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    share = {q: n for q, n in kept.join(labels, "doc_id").groupBy("quality").count().collect()}
    total = {q: n for q, n in docs.join(labels, "doc_id").groupBy("quality").count().collect()}
    assert share[1] >= 0.98 * total[1] and share.get(0, 0) <= 0.1 * total[0]
