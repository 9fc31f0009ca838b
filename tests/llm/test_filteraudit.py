"""The filter audit against running the filters one after the other, in every order."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from shoppulse.llm.filteraudit import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(name, text, doc_id, first):
    words = WORD.findall(text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}[name]


def expected(rows, labels):
    first = defaultdict(lambda: float("inf"))
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first[text or ""], i)
    failed = [(part or "", i, {f for f in "ABCDE" if fails(f, text or "", i, first)}) for i, text, part in rows]
    out, removed_by = {}, defaultdict(int)
    for part in {p for p, _, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [r for r in failed if r[0] == part], []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[2]]
                left = [r for r in left if name not in r[2]]
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for _, i, _ in removed) for k in (0, 1))
                alone = sum(p == part and f == {name} for p, _, f in failed)
                out[part, order, step] = [len(left), len(removed), sum(name in r[2] for r in gone), alone, good, toxic]
                removed_by[part, name] += len(removed)
                gone += removed
    return {(*key, *counts, removed_by[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_every_order(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["É x", " ", "数据"]
    texts = [None, "", " \n", "ABC", "# a"] * 2
    for _ in range(150):
        text = " ".join(rng.choices(words[: rng.choice([40, 403])], k=rng.choice([3, 199, 200, 260])))
        texts += [rng.choice([text, text.upper(), text + "\t|", text + "\x0b" + "X" * 30, rng.choice(texts) or ""])]
    texts += ["long " * 200_000, "long " * 200_000]
    rows = [(i, t, rng.choice(["a", "b", None])) for i, t in enumerate(texts)]
    rows += rows[20:30] + [(20, texts[31], "a"), (None, texts[20], "b"), (None, None, "c")]  # repeated rows and ids, and none
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 160, 2)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, failed int, part string").repartition(4)
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit(docs, known)
    assert {tuple(r) for r in found.collect()} == expected(rows, labels)
    assert filter_audit(docs.where("doc_id < 0"), known).count() == 0
