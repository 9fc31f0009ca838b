"""Licence notices in texts: word matches against known notices, found with a generalised suffix automaton."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoppulse.llm.columns import text_or_empty

#: Words that name a licence wherever they stand next to each other, with the licence's label.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

#: Notices that refer to widely used licences, with their labels. Whole licences are in the folder ``licence_texts``.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
               "the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc", "This work is licensed under a Creative Commons Attribution"),
]

#: Shorter matches with a notice are chance.
LEAST_MATCH = 3
#: Words that may stand between two matches of one notice.
MOST_GAP = 6
#: Share of a notice's words that a text must cover to carry its label.
LEAST_COVER = 0.6
#: Shorter matches with a whole licence are chance.
LEAST_RUN = 8
#: Words of a licence that a part of a text must quote, with gaps of up to ``MOST_GAP``, to carry its label.
LEAST_PART = 16
#: Score of a text that only names a licence.
NAMED_SCORE = 0.5

#: Other ASCII characters than letters and digits part words; A-Z are lower-cased.
WORD_BYTES = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 127 or chr(b).isalnum() else 32
                   for b in range(256))


def licence_words(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


class Match(NamedTuple):
    """``length`` words from word ``start`` of a text, which stand in the sequences of ``places`` up to those ends."""

    start: int
    length: int
    places: dict[int, int]


class WordAutomaton:
    """Suffix automaton of several word sequences: it accepts every run of words of any of them."""

    def __init__(self, sequences: list[list[bytes]]) -> None:
        self.follow: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        for number, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words):
                state = self.extend(state, word)
                self.places[state].setdefault(number, end)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for number, end in self.places[state].items():
                self.places[self.link[state]].setdefault(number, end)
        self.vocabulary = set(self.follow[0])

    def new_state(self, length: int, link: int, follow: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.follow.append(follow)
        self.places.append({})
        return len(self.link) - 1

    def extend(self, last: int, word: bytes) -> int:
        """The state of the current sequence after one more word."""
        if word in self.follow[last]:
            return self.split(last, word)
        state = self.new_state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self.split(last, word)
        return state

    def split(self, last: int, word: bytes) -> int:
        """The state for the longest run at ``last`` plus ``word``, made from the state that also holds longer runs."""
        target = self.follow[last][word]
        if self.length[target] == self.length[last] + 1:
            return target
        copy = self.new_state(self.length[last] + 1, self.link[target], dict(self.follow[target]))
        self.link[target] = copy
        while last >= 0 and self.follow[last].get(word) == target:
            self.follow[last][word] = copy
            last = self.link[last]
        return copy

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place, matched length, state) for each word with a match: the longest known run that ends there."""
        state = length = 0
        before = -1
        for at in [i for i, word in enumerate(words) if word in self.vocabulary]:
            if at != before + 1:
                state = length = 0
            before, word = at, words[at]
            while word not in self.follow[state]:
                state = self.link[state]
                length = self.length[state]
            state, length = self.follow[state][word], length + 1
            yield at, length, state


@cache
def licence_texts() -> list[tuple[str, str]]:
    """Label and text of each whole licence; files are named by label and licence."""
    found = sorted((f for f in files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [(f.name.split("_")[0], f.read_text(encoding="utf-8")) for f in found]


class LicenceScanner:
    """Finds quoted parts of whole licences, wherever they stand in the licence."""

    #: Words of the grams that are looked up first. Every run of ``LEAST_RUN`` words holds one that starts at a multiple of ``STEP``.
    GRAM, STEP = 6, 3

    def __init__(self, texts: list[tuple[str, str]]) -> None:
        sequences = [licence_words(text) for _, text in texts]
        self.licences = [(label, len(words)) for (label, _), words in zip(texts, sequences, strict=True)]
        self.automaton = WordAutomaton(sequences)
        self.grams = {gram for words in sequences for gram in zip(*(words[i:] for i in range(self.GRAM)), strict=False)}

    def scan(self, words: list[bytes]) -> list[dict]:
        """Spans that quote a licence; one that lies in a longer quote from another licence is left out."""
        if self.grams.isdisjoint(zip(*(words[i::self.STEP] for i in range(self.GRAM)), strict=False)):
            return []
        parts: dict[int, list[list[int]]] = {}
        last = (-2, 0, 0)
        for at, length, state in [*self.automaton.statistics(words), (len(words) + 1, 0, 0)]:
            if (at != last[0] + 1 or length != last[1] + 1) and last[1] >= LEAST_RUN:
                start, end = last[0] - last[1] + 1, last[0] + 1
                for number in self.automaton.places[last[2]]:
                    spans = parts.setdefault(number, [])
                    if spans and start - spans[-1][1] <= MOST_GAP:
                        spans[-1][2] += end - max(start, spans[-1][1])
                        spans[-1][1] = end
                    else:
                        spans.append([start, end, end - start])
            last = at, length, state
        found = sorted(((covered, start, end, number) for number, spans in parts.items() for start, end, covered in spans
                        if covered >= LEAST_PART), key=lambda f: (-f[0], f[1], self.licences[f[3]][1]))
        kept: list[tuple[int, int, int, int]] = []
        for covered, start, end, number in found:
            label = self.licences[number][0]
            # Licences that share the whole quote all count, but only one of each label.
            if not any(s <= start and end <= e and (c > covered or self.licences[n][0] == label) for c, s, e, n in kept):
                kept.append((covered, start, end, number))
        return [{"label": self.licences[n][0], "start": s, "end": e, "cover": min(1.0, c / self.licences[n][1])} for c, s, e, n in kept]


@cache
def licence_scanner() -> LicenceScanner:
    """Made once in each process, as the licences have many thousand words."""
    return LicenceScanner(licence_texts())


class NoticeScanner:
    """Finds named licences and covered notices in texts."""

    def __init__(self, notices: list[tuple[str, str]] = NOTICES, phrases: list[tuple[str, str]] = PHRASES) -> None:
        self.notices = [(label, len(licence_words(text))) for label, text in notices]
        self.phrases = [(label, len(licence_words(text))) for text, label in phrases]
        self.automaton = WordAutomaton([licence_words(t) for _, t in notices] + [licence_words(t) for t, _ in phrases])
        # A phrase ends wherever the matched run ends with it: at its own state and at all that link to it.
        self.ending: list[list[tuple[str, int]]] = [[] for _ in self.automaton.link]
        for (label, size), (text, _) in zip(self.phrases, phrases, strict=True):
            state = 0
            for word in licence_words(text):
                state = self.automaton.follow[state][word]
            self.ending[state].append((label, size))
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            self.ending[state] += self.ending[self.automaton.link[state]]

    def scan(self, text: str) -> dict:
        words = licence_words(text)
        named: list[tuple[int, str]] = []
        matches: list[Match] = []
        last: tuple[int, int, int] | None = None
        for at, length, state in self.automaton.statistics(words):
            named += [(at - size + 1, label) for label, size in self.ending[state] if length >= size]
            if last and (at != last[0] + 1 or length != last[1] + 1):
                self.keep(last, matches)
            last = at, length, state
        if last:
            self.keep(last, matches)
        spans = sorted(self.chain(matches) + licence_scanner().scan(words), key=lambda s: (s["start"], s["end"], s["label"]))
        starts = [at for at, _ in named]
        base = {label for _, label in named}
        return {
            "n_words": len(words), "n_base": len(named), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {s["label"] for s in spans})),
            "score": max([NAMED_SCORE * bool(named), *(s["cover"] for s in spans)]), "spans": spans,
        }

    def keep(self, found: tuple[int, int, int], matches: list[Match]) -> None:
        at, length, state = found
        if length >= LEAST_MATCH:
            places = {n: end for n, end in self.automaton.places[state].items() if n < len(self.notices)}
            matches.append(Match(at - length + 1, length, places))

    def chain(self, matches: list[Match]) -> list[dict]:
        """Spans of the text whose matches follow each other in one notice and cover enough of it."""
        spans, open_chains = [], {}

        def close(number: int) -> None:
            start, end, _, covered = open_chains.pop(number)
            label, size = self.notices[number]
            if covered >= LEAST_COVER * size:
                spans.append({"label": label, "start": start, "end": end, "cover": min(1.0, covered / size)})

        for m in matches:
            end = m.start + m.length
            for number, place in m.places.items():
                if number in open_chains:
                    start, so_far, reached, covered = open_chains[number]
                    more = min(end - so_far, place - reached)
                    if m.start - so_far <= MOST_GAP and more > 0:
                        open_chains[number] = start, end, place, covered + min(more, m.length)
                        continue
                    if m.start < so_far:
                        continue
                    close(number)
                open_chains[number] = m.start, end, place, m.length
        for number in list(open_chains):
            close(number)
        return spans


SCAN_TYPE = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double, spans array<struct<label: string, start: long, end: long, cover: double>>")


def licence_scan(text: Column) -> Column:
    """A struct of what a text says about licences.

    ``n_base`` places name a licence outright (``PHRASES``), from word
    ``first_word`` to word ``last_word`` (starts; null without any), with
    ``base_labels``. ``spans`` are the parts of the text that cover known
    notices, or quote any part of a whole licence; ``labels`` adds their labels.
    ``score`` is the largest share of a notice or licence that is covered, and
    at least one half where a licence is named.
    Null and empty texts have no words, no labels and score 0.
    """

    @F.pandas_udf(SCAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = NoticeScanner()
        names = [part.split()[0] for part in SCAN_TYPE.split(", ")[:7]] + ["spans"]
        for texts in batches:
            found = pd.DataFrame([scanner.scan(t) for t in texts], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text_or_empty(text))
