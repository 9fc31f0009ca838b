"""Finds windows of fixed length that occur more than once in a corpus, without listing all windows.

A text is a row of units (bytes or words). Each window of ``width`` units has
an anchor: its short gram with the smallest hash. Equal windows have equal
anchors, so windows only need comparing where anchors agree. Neighbouring
windows mostly share their anchor; such a run is one row:

1. Runs are dealt out by their anchor's hash and sorted. An anchor that
   occurs once is done. Runs with equal text are one class, of which only the
   first keeps its windows. Where an anchor has several classes, their first
   runs stay undecided: some of their windows may be equal.
2. Undecided runs are cut into pieces of a few windows, filed under the text
   that all windows of a piece share, and compared window by window by a
   ``Resolver``.

Step 1 leaves few runs to step 2: those at the borders of repeated passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.columns import column, text_or_empty
from shoppulse.session import materialize

ONE, TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Window starts handled at once; runs of windows are cut there, which costs a comparison but no result.
PART = 1 << 18
POSITION = np.uint64((1 << 24) - 1)
#: Characters of text whose units are held at once (a longer text is held whole).
TEXT_AT_ONCE = 1 << 22
#: Undecided pieces compared at once.
PIECES_AT_ONCE = 20_000
#: As a range's last start: all windows of the text.
EVERY_START = 1 << 40


def joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Identifier of a text made of two parts with these identifiers."""
    h = first * ONE
    h += then
    h ^= h >> np.uint64(29)
    h *= TWO
    h ^= h >> np.uint64(32)
    return h


def gram_ids(units: np.ndarray, size: int) -> np.ndarray:
    """Identifier of the ``size`` units from each place on, built from those of shorter grams at later places."""
    ids, length = units, 1
    while length < size:
        more = min(length, size - length)
        ids = joined(ids[: len(ids) - more], ids[more:])
        length += more
    return ids


def ids_at(units: np.ndarray, places: np.ndarray, offsets: range) -> np.ndarray:
    """Identifier of the units at these offsets from each place."""
    ids = np.zeros(len(places), np.uint64)
    for offset in offsets:
        ids = joined(ids, units[places + offset])
    return ids


@dataclass(frozen=True)
class Texts:
    """Several texts in a row: their bytes, and the identifiers of their units.

    ``sizes`` has the number of units of each text; ``begins`` and ``ends``
    say which bytes each unit has.
    """

    raw: bytes
    ids: np.ndarray
    sizes: np.ndarray
    begins: np.ndarray | range
    ends: np.ndarray | range

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


@dataclass(frozen=True)
class Windows:
    """What is compared: windows of ``width`` units, anchored by grams of ``gram`` units, in pieces of ``piece`` windows.

    With ``across`` only windows of documents with smaller ids count as
    earlier, else also those that start earlier in the same document.
    A run of windows is one number, its ``place``: the first window's start,
    and in 7 bits each how many follow and how far the anchor is.
    """

    width: int
    gram: int
    piece: int
    across: bool

    @property
    def core(self) -> int:
        """Units that all windows of a piece share."""
        return self.width - self.piece + 1

    def runs(self, texts: Texts) -> dict[str, np.ndarray]:
        """Runs of windows with one anchor: ``key`` (the anchor's gram), ``body`` (the run's text), text number, ``place``."""
        owner = np.repeat(np.arange(len(texts.sizes)), texts.sizes)
        # From here on a window would reach into the next text.
        stop = np.repeat(texts.starts + texts.sizes - self.width, texts.sizes)
        parts = [self.part_runs(texts.ids, owner, stop, at) for at in range(0, max(1, len(owner) - self.width + 1), PART)]
        found = {c: np.concatenate([p[c] for p in parts]) for c in ("key", "body", "text", "place")}
        found["place"] -= texts.starts[found["text"]] << 14 if len(texts.sizes) else 0
        return found

    def part_runs(self, ids: np.ndarray, owner: np.ndarray, stop: np.ndarray, offset: int) -> dict[str, np.ndarray]:
        ids = ids[offset: offset + PART + self.width - 1]
        count = len(ids) - self.width + 1
        if count <= 0:
            return {"key": np.empty(0, np.int64), "body": np.empty(0, np.int64), "text": np.empty(0, np.int64), "place": np.empty(0, np.int64)}
        keys = gram_ids(ids, self.gram)
        least, length = (keys & ~POSITION) | np.arange(len(keys), dtype=np.uint64), 1
        reach = self.width - self.gram + 1
        while length < reach:
            more = min(length, reach - length)
            least = np.minimum(least[: len(least) - more], least[more:])
            length += more
        at = (least & POSITION).astype(np.int64)
        owner, real = owner[offset: offset + count], np.arange(offset, offset + count) <= stop[offset: offset + count]
        first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1]) | (real[1:] != real[:-1])])
        last = np.r_[first[1:], count] - 1
        first, last = first[real[first]], last[real[first]]
        anchor = at[first]
        # Grams from the first window's start on and up to the last one's end cover the run's text, as the rest of
        # width / gram is at most half a gram.
        cover = range(0, self.width - self.gram + 1, self.gram)
        shape = (last - first) << 7 | (anchor - first)
        body = joined(joined(ids_at(keys, first, cover), ids_at(keys, last + (self.width - self.gram) % self.gram, cover)),
                      shape.astype(np.uint64))
        return {"key": keys[anchor].view(np.int64), "body": (body >> np.uint64(16)).astype(np.int64), "text": owner[first],
                "place": (first + offset) << 14 | shape}

    def pieces(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of runs: number of the run, first and last window, and ``end``, where the piece's core starts."""
        first = place >> 14
        last, anchor = first + (place >> 7 & 127), first + (place & 127)
        out = []
        for step in range(-(-(self.width - self.gram + 1) // self.piece)):
            end = anchor - step * self.piece
            a, b = np.maximum(first, end - self.piece + 1), np.minimum(last, end)
            use = np.flatnonzero(a <= b)
            out.append((use, a[use], b[use], end[use]))
        return tuple(np.concatenate(column) for column in zip(*out, strict=True))


#: Gets the units of texts, as bytes or words.
Units = Callable[[list[str]], Texts]
#: Gets what is needed to compare the windows of pieces: from first and last window, core, and the text's start and
#: stop, all as places in the units of the texts.
Content = Callable[[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[bytes]]
#: Gets pieces sorted by core, document and place; gives a mask (piece, window from the piece's ``first``) of those
#: that are repeated, and a mask of pieces that hold the first occurrence of some window.
Resolver = Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]


def spans_of(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
    """Ranges of window starts, joined where they follow each other."""
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (first[1:] > last[:-1] + 1)]) if len(doc) else np.empty(0, int)
    ends = np.maximum.reduceat(last, new) if len(doc) else last
    return {"doc": doc[new], "first": first[new], "last": ends}


def portions(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Parts of a batch with about ``TEXT_AT_ONCE`` characters each."""
    size = np.cumsum(batch["text"].str.len().to_numpy()) // TEXT_AT_ONCE
    cuts = np.flatnonzero(np.diff(size)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        yield batch.iloc[a:b]


def repeated_windows(docs: DataFrame, windows: Windows, units: Units, content: Content, resolve: Resolver) -> DataFrame:
    """Ranges ``doc``, ``first``, ``last`` of the starts of all windows that also occur earlier.

    ``docs`` has the columns ``doc`` (long, unique, not null) and ``text``.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            found = []
            for part in portions(batch):
                some = windows.runs(units(part["text"].tolist()))
                found.append((some["key"], some["body"], part["doc"].to_numpy()[some["text"]], some["place"]))
            yield from combined(*(np.concatenate(c) for c in zip(*found, strict=True)))

    def combined(key: np.ndarray, body: np.ndarray, doc: np.ndarray, place: np.ndarray) -> Iterator[pd.DataFrame]:
        """Runs of one batch; those repeated within it are already known to be so and need no comparison.

        Ranges of known repeats have a negative place, and their end as body.
        """
        order = np.lexsort((place, doc, body, key))
        key, body, doc, place = key[order], body[order], doc[order], place[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (body[1:] != body[:-1])][: len(key)]
        again = ~new
        if windows.across and len(key):
            again = doc != doc[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        yield pd.DataFrame({"key": key[~again], "body": body[~again], "doc": doc[~again], "place": place[~again]})
        first = place[again] >> 14
        known = spans_of(doc[again], first, first + (place[again] >> 7 & 127))
        spread = joined(known["doc"].view(np.uint64), known["first"].view(np.uint64)).view(np.int64)
        yield pd.DataFrame({"key": spread, "body": known["last"], "doc": known["doc"], "place": ~known["first"]})

    def ranges(doc: np.ndarray, first: np.ndarray, last: np.ndarray | int) -> pd.DataFrame:
        return pd.DataFrame({"doc": doc, "first": first, "last": last})

    def decided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Reads runs sorted by key, body, document and place; holds back only the first class of the last key.

        Gives ranges of repeated windows, and undecided runs: their place, with -1 as ``last``.
        """
        last_key = last_body = first_doc = None
        several, held = False, []
        for batch in batches:
            key, body, doc, place = (batch[c].to_numpy() for c in ("key", "body", "doc", "place"))
            known = place < 0
            yield ranges(doc[known], ~place[known], body[known])
            key, body, doc, place = key[~known], body[~known], doc[~known], place[~known]
            if not len(key):
                continue
            same_key = np.r_[key[0] == last_key, key[1:] == key[:-1]]
            same = same_key & np.r_[body[0] == last_body, body[1:] == body[:-1]]
            at = np.maximum.accumulate(np.where(same, -1, np.arange(len(key))))
            first_docs = np.where(at >= 0, doc[at], first_doc if first_doc is not None else 0)
            again = doc != first_docs if windows.across else same
            start = place[again] >> 14
            yield ranges(doc[again], start, start + (place[again] >> 7 & 127))
            # A key's later classes start with a row of the same key but another body.
            number = np.cumsum(~same_key)
            more = np.zeros(number[-1] + 1, bool)
            more[0] = several
            more[number[same_key & ~same]] = True
            if more[0]:
                yield from held
            if more[0] or number[-1] > 0:
                held = []
            open_number, open_doc, open_place = number[~again], doc[~again], place[~again]
            yield ranges(open_doc[more[open_number]], open_place[more[open_number]], -1)
            several = bool(more[number[-1]])
            if not several:
                rest = open_number == number[-1]
                held.append(ranges(open_doc[rest], open_place[rest], -1))
            last_key, last_body, first_doc = key[-1], body[-1], first_docs[-1]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch) if len(batch) else ():
                texts = units(part["text"].tolist())
                starts = texts.starts
                text = np.repeat(np.arange(len(part)), part["places"].str.len().to_numpy())
                run, first, last, end = windows.pieces(np.concatenate(part["places"].tolist()))
                text = text[run]
                start = starts[text]
                core = ids_at(texts.ids, start + end, range(windows.core))
                found = content(texts, start + first, start + last, start + end, start, start + texts.sizes[text])
                yield pd.DataFrame({"core": core.view(np.int64), "doc": part["doc"].to_numpy()[text], "first": first,
                                    "last": last, "end": end, "content": found})

    def resolved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compares pieces of complete cores; of a core too large for one go, only distinct windows are carried on."""
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= PIECES_AT_ONCE:
                rows = pd.concat(waiting, ignore_index=True)
                marks, useful = compare(rows)
                yield marks
                waiting = [rows[useful & (rows["core"] == rows["core"].iloc[-1]).to_numpy()]]
        if waiting:
            yield compare(pd.concat(waiting, ignore_index=True))[0]

    def compare(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        if len(rows):  # a core with one piece has nothing to compare
            core = rows["core"].to_numpy()
            same = core[1:] == core[:-1]
            several = np.r_[same, False] | np.r_[False, same]
        if not len(rows) or not several.any():
            return ranges(*(np.empty(0, np.int64),) * 3), np.ones(len(rows), bool)
        some = rows[several]
        repeated, found_first = resolve(some)
        piece, window = np.nonzero(repeated)
        start = some["first"].to_numpy()[piece] + window
        useful = np.ones(len(rows), bool)
        useful[several] = found_first
        return pd.DataFrame(spans_of(some["doc"].to_numpy()[piece], start, start)), useful

    rows = docs.mapInPandas(runs, "key long, body long, doc long, place long")
    first_look = materialize(rows.repartition("key").sortWithinPartitions("key", "body", "doc", "place")
                             .mapInPandas(decided, "doc long, first long, last long"))
    undecided = first_look.where("last < 0").groupBy("doc").agg(F.collect_list("first").alias("places"))
    second_look = (docs.join(undecided, "doc").mapInPandas(pieces, "core long, doc long, first long, last long, end long, content binary")
                   .repartition("core").sortWithinPartitions("core", "doc", "first")
                   .mapInPandas(resolved, "doc long, first long, last long"))
    return first_look.where("last >= 0").union(second_look)


def numbered(texts: DataFrame) -> DataFrame:
    """Rows ``doc_id``, ``text`` with a number of their own, ``doc``, that ascends with the id and then the text.

    Equal rows become one, with their count in ``copies``. The numbers are
    written down at once, as they would change if they were made anew.
    """
    # Long texts under one id are told apart by how they start, so that no range bound holds a whole text.
    dealt = texts.withColumn("head", F.substring("text", 1, 64)).repartitionByRange("doc_id", "head")
    rows = dealt.groupBy("doc_id", "head", "text").agg(F.count(F.lit(1)).alias("copies"))
    return materialize(rows.sortWithinPartitions("doc_id", "text")
                       .select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text", "copies"))


def with_repeats(docs: DataFrame, id_col: str, text_col: str, windows: Windows, units: Units, content: Content,
                 resolve: Resolver) -> DataFrame:
    """``doc_id``, ``text`` (never null) and ``spans``: first and last start of each range of repeated windows (or null).

    A document's list of ranges is no longer than its text. Rows with a null
    id are compared with nothing. Of rows that share an id, those with the
    smaller text come first; of equal rows, all but one are repeats from end
    to end. Only where ids occur again do rows get numbers of their own, as
    that takes one more copy of the texts. Both joins need the texts dealt out
    alike, so Spark shuffles them once.
    """
    texts = docs.select(column(docs, id_col).cast("long").alias("doc_id"), text_or_empty(column(docs, text_col)).alias("text"))
    named = texts.where("doc_id is not null")
    shared_ids = not named.groupBy("doc_id").count().where("count > 1").isEmpty()
    named = numbered(named) if shared_ids else named.select(F.col("doc_id").alias("doc"), "text")
    spans = (repeated_windows(named.select("doc", "text"), windows, units, content, resolve).groupBy("doc")
             .agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("spans")))
    found = named.join(spans, "doc", "left")
    if shared_ids:
        whole = F.array(F.lit(0).cast("long"), F.lit(EVERY_START).cast("long"))
        each = F.concat(F.array("spans"), F.array_repeat(whole, (F.col("copies") - 1).cast("int")))
        found = found.select("doc_id", "text", F.explode(each).alias("spans"))
    unnamed = texts.where("doc_id is null").withColumn("spans", F.lit(None).cast("array<long>"))
    return found.withColumnRenamed("doc", "doc_id").union(unnamed)


def covered_units(count: int, width: int, spans: np.ndarray | None) -> np.ndarray:
    """Mask of the units that lie in a window which starts in one of the ranges; ranges may reach past the last window."""
    change = np.zeros(count + 1, np.int64)
    if spans is not None and len(spans) and count >= width:
        np.add.at(change, spans[::2], 1)
        np.add.at(change, np.minimum(spans[1::2] + width, count), -1)
    return np.cumsum(change)[:count] > 0
