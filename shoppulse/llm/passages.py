"""Removes passages of words that occur in earlier documents.

Texts that may share passages are gathered in shards. A shard has a compressed
index of its texts, and each text is searched backwards in it, word by word.
Where ``WIDTH`` words in a row are found in a document with a smaller id, they
are a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.fmindex import FmIndex
from shoppulse.llm.repeats import Texts, Windows, covered_units, joined, with_repeats

#: Words of a passage that count as repeated.
WIDTH = 13
PASSAGES = Windows(width=WIDTH, gram=4, piece=4, across=True)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def word_units(texts: list[str]) -> Texts:
    """Words parted by ASCII white space. A word's identifier is the sum of hashes of its bytes and their places."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    whole = b" ".join([*raw, b""])
    data = np.frombuffer(whole, np.uint8)
    inside = ~IS_SPACE[data]
    change = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begins, ends = change[::2], change[1::2]
    text_ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
    sizes = np.diff(np.searchsorted(begins, text_ends), prepend=0)
    if not len(begins):
        return Texts(whole, np.empty(0, np.uint64), sizes, begins, ends)
    place = np.arange(len(data)) - np.repeat(np.r_[0, begins], np.diff(np.r_[0, begins, len(data)]))
    hashes = joined(place.astype(np.uint64), data.astype(np.uint64))
    hashes[~inside] = 0
    return Texts(whole, np.add.reduceat(hashes, begins), sizes, begins, ends)


def words_of(texts: Texts, first: np.ndarray, last: np.ndarray, end: np.ndarray, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
    """The text of all windows of each piece."""
    begins, ends = texts.begins[first].tolist(), texts.ends[last + WIDTH - 1].tolist()
    return [texts.raw[a:b] for a, b in zip(begins, ends, strict=True)]


def search_shard(pieces: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Searches every window of the pieces in an index of them all; those found in a smaller document are repeats."""
    texts = [c.split() for c in pieces["content"]]
    numbers: dict[bytes, int] = {}
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    # Symbol 0 ends each piece, so that no passage runs from one into the next.
    symbols = np.fromiter((s for words in texts for s in (*(numbers.setdefault(w, len(numbers) + 1) for w in words), 0)),
                          np.int64, int(sizes.sum()) + len(texts))
    starts = np.r_[0, np.cumsum(sizes + 1)][:-1]
    count = sizes - WIDTH + 1
    piece = np.repeat(np.arange(len(texts)), count)
    window = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    index = FmIndex(symbols, WIDTH)
    patterns = np.lib.stride_tricks.sliding_window_view(symbols, WIDTH)[starts[piece] + window]
    low, _ = index.search(patterns)
    doc = pieces["doc"].to_numpy()
    # Equal windows have one range of suffixes; its smallest document is the first to have the passage.
    suffix_doc = np.repeat(doc, sizes + 1)[index.places]
    ranges, back = np.unique(low, return_inverse=True)
    _, high = index.search(patterns[np.unique(back, return_index=True)[1]])
    bounds = np.column_stack([ranges, np.minimum(high, len(suffix_doc) - 1)]).ravel()
    earliest = np.where(high < len(suffix_doc), np.minimum.reduceat(suffix_doc, bounds)[::2],
                        [suffix_doc[a:].min() if b == len(suffix_doc) else 0 for a, b in zip(ranges, high, strict=True)])[back]
    repeated, useful = np.zeros((len(texts), PASSAGES.piece), bool), np.zeros(len(texts), bool)
    again = earliest < doc[piece]
    repeated[piece[again], window[again]] = True
    useful[piece[~again]] = True
    return repeated, useful


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its words without those of passages known from earlier documents.

    Columns: ``doc_id``, ``kept`` (the words left, joined by one space),
    ``n_words`` and ``n_removed``. A word goes if ``WIDTH`` words in a row
    around it also stand in a document with a smaller id. Repeats within one
    document stay.

    Ids are integers; rows with a null id stay whole. Rows that share an id are
    documents of their own: the one with the smaller text is the earlier, and of
    equal rows one stays. Null texts count as empty. Other columns are ignored.
    An empty table gives an empty result.
    """

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            yield pd.DataFrame([cut_one(t, s) for t, s in zip(texts, spans, strict=True)],
                               columns=["kept", "n_words", "n_removed"])

    found = with_repeats(docs, id_col, text_col, PASSAGES, word_units, words_of, search_shard)
    return found.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def cut_one(text: str, spans: np.ndarray | None) -> tuple[str, int, int]:
    words = text.encode("utf-8", "replace").split()
    kept = words if spans is None else list(compress(words, ~covered_units(len(words), WIDTH, spans)))
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)
