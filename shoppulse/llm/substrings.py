"""Removes long substrings that occur earlier in the corpus.

Suffixes are grouped like the buckets of a suffix array under construction:
first by a short gram, then only buckets with several members are refined, by
the identifiers of buckets at later offsets, until equal suffixes agree in
``WIDTH`` bytes. Identifiers of longer grams are built from those of shorter
ones. Being hashes of the text, identifiers mean the same in every task. The
last refinement compares bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.repeats import Texts, Windows, covered_units, with_repeats

#: Bytes of a substring that count as repeated.
WIDTH = 100
PIECE = 16
SUBSTRINGS = Windows(width=WIDTH, gram=24, piece=PIECE, across=False)
EDGE = PIECE - 1


def byte_units(texts: list[str]) -> Texts:
    raw = [t.encode("utf-8", "replace") for t in texts]
    whole = b"".join(raw)
    return Texts(whole, np.frombuffer(whole, np.uint8).astype(np.uint64), np.fromiter(map(len, raw), np.int64, len(raw)),
                 range(len(whole)), range(1, len(whole) + 1))


def edges(texts: Texts, first: np.ndarray, last: np.ndarray, end: np.ndarray, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
    """The bytes before and after the core of each piece; those outside the text belong to no window and are zero."""
    raw, low = texts.raw, end - EDGE
    before = zip(np.maximum(start, low).tolist(), end.tolist(), strict=True)
    after = zip((low + WIDTH).tolist(), np.minimum(stop, end + WIDTH).tolist(), strict=True)
    return [raw[a:b].rjust(EDGE, b"\0") + raw[c:d].ljust(EDGE, b"\0") for (a, b), (c, d) in zip(before, after, strict=True)]


def refine(pieces: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Splits each core's bucket by the bytes around the core; all but the first window of a bucket are repeats.

    Window ``t`` of a piece holds the last ``EDGE - t`` bytes before the core
    and the first ``t`` bytes after it.
    """
    around = np.frombuffer(b"".join(pieces["content"]), np.uint8).reshape(-1, 2 * EDGE)
    around = np.pad(around, ((0, 0), (0, 1)))
    windows = np.lib.stride_tricks.sliding_window_view(around, PIECE, axis=1).copy()
    windows[:, :, -1] = np.arange(PIECE)
    low, high = np.moveaxis(windows.view("<u8"), 2, 0)
    start = (pieces["end"] - EDGE).to_numpy()[:, None] + np.arange(PIECE)
    real = (start >= pieces["first"].to_numpy()[:, None]) & (start <= pieces["last"].to_numpy()[:, None])
    row, window = np.nonzero(real)
    core, low, high = pieces["core"].to_numpy()[row], low[real], high[real]
    order = np.lexsort((high, low, core))
    core, low, high = core[order], low[order], high[order]
    again = np.r_[False, (core[1:] == core[:-1]) & (low[1:] == low[:-1]) & (high[1:] == high[:-1])]
    repeated, useful = np.zeros(real.shape, bool), np.zeros(len(pieces), bool)
    at = order[again]
    repeated[row[at], start[row[at], window[at]] - pieces["first"].to_numpy()[row[at]]] = True
    useful[row[order[~again]]] = True
    return repeated, useful


def without_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its UTF-8 bytes without those of repeated substrings.

    Columns: ``doc_id``, ``kept`` (binary), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs). A byte goes if a substring of ``WIDTH`` bytes
    covers it that also starts earlier: in a document with a smaller id, or
    further left in the same one. The first occurrence stays whole.

    Ids are integers; rows with a null id stay whole. Of rows that share an id,
    the one with the smaller text is the earlier, and of equal rows one stays.
    Null texts count as empty. Other columns are ignored. An empty table gives
    an empty result.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            yield pd.DataFrame([cut_one(t, s) for t, s in zip(texts, spans, strict=True)],
                               columns=["kept", "n_bytes", "n_removed", "n_spans"])

    found = with_repeats(docs, id_col, text_col, SUBSTRINGS, byte_units, edges, refine)
    return found.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def cut_one(text: str, spans: np.ndarray | None) -> tuple[bytes, int, int, int]:
    raw = text.encode("utf-8", "replace")
    if spans is None or not len(spans):
        return raw, len(raw), 0, 0
    gone = covered_units(len(raw), WIDTH, spans)
    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    return kept, len(raw), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
