"""Named licences against a plain search, and notices found by the automaton."""

from __future__ import annotations

import random
import re

import pytest

from shoppulse.llm.licenses import NOTICES, PHRASES, NoticeScanner, WordAutomaton, licence_scan, licence_texts, licence_words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_search(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found})))


def test_named_licences_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["mit", "MIT", "license", "License.", "apache", "general", "public", "the", "é", "GNU", "x-y", "of"]
    texts = [None, "", "...", "Mit License" * 3] + [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for r in df.select("text", licence_scan(df["text"]).alias("f")).select("text", "f.*").collect():
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain_search(r["text"] or "")
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert df.where("n < 0").select(licence_scan(df["text"])).count() == 0


@pytest.mark.parametrize("label, notice", NOTICES)
def test_notices_are_found_with_a_changed_word(label, notice):
    words = notice.split()
    words[len(words) // 2] = "Acme"
    found = NoticeScanner().scan("Some words first. " + " ".join(words) + " and more of the same kind")
    assert label in found["labels"].split(",") and found["score"] >= 0.6
    assert any(s["label"] == label and s["start"] == 3 for s in found["spans"])


@pytest.mark.parametrize("label, text", licence_texts())
def test_any_part_of_a_licence_is_found_and_the_whole_is_covered(label, text):
    words, scanner = text.split(), NoticeScanner()
    whole = scanner.scan(text)
    assert whole["score"] == 1 and any(s["label"] == label and s["cover"] == 1 for s in whole["spans"])
    for at in range(0, len(words) - 60, max(60, len(words) // 5)):
        part = " ".join(words[at:at + 60])
        spans = scanner.scan("Some words first. " + part)["spans"]
        assert any(s["label"] == label and s["start"] <= 3 and s["end"] >= 3 + len(licence_words(part)) for s in spans)


@pytest.mark.parametrize("label, opening", [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted")])
def test_an_opening_sentence_has_the_label_but_not_the_score_of_the_licence(label, opening):
    found = NoticeScanner().scan(opening)
    assert found["labels"] == label and 0 < found["score"] < 0.5


def test_matching_statistics_equal_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        sequences = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 9))] for _ in range(3)]
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(20)]
        runs = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
        expected = [max((n for n in range(at + 2) if tuple(text[at + 1 - n:at + 1]) in runs), default=0) for at in range(20)]
        found = {at: length for at, length, _ in WordAutomaton(sequences).statistics(text)}
        assert [found.get(at, 0) for at in range(20)] == expected
