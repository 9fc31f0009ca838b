"""Small made-up texts for the corpus operators, odd ones included."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and copy river stone Licence ÜBER été 数据 fast-paced node, node. x1 42 idea".split()


def made_up_texts(seed: int = 7, count: int = 160) -> list[str | None]:
    """Random texts with copies, edited copies, shared passages, white space and odd values."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=45))
    line = " ".join(rng.choices(WORDS, k=16))
    texts: list[str | None] = [None, "", " \n\t", "a", "Σίσυφος ΣΑΣ", "en " * 120, "ab" * 300, passage, passage]
    while len(texts) < count:
        kind = rng.random()
        new = rng.choices(WORDS, k=rng.choice([1, 3, 5, 30, 90, 200]))
        if kind < 0.15:
            texts.append(rng.choice(texts))
        elif kind < 0.3:
            words = (rng.choice(texts) or "x").split(" ")
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
        elif kind < 0.5:
            texts.append(" ".join(new) + "\n" + passage[rng.randrange(60):] + " " + " ".join(new[::-1]))
        elif kind < 0.6:
            texts.append(" ".join(new[:4]) + " " + line + "  " + line + " " + " ".join(new[:2]))
        else:
            texts.append(rng.choice([" ", "  ", "\n"]).join(new))
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with shuffled ids and columns whose names the operators also use."""
    ids = random.Random(3).sample(range(1000), len(texts))
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, n, "x", None) for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, body int, key string, spans int").repartition(5)


@pytest.fixture(scope="session")
def by_id(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
