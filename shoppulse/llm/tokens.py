"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

New words of a batch are encoded together over one pair occurrence index: each
mergeable pair points to all places in the batch where it stands. Active merge
ranks are applied in ascending order; applying one rank merges all its places
at once and files the neighbouring pairs that arise under their own ranks.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from shoppulse.llm.columns import column, text_or_empty

WORD_END = "</w>"
#: Words remembered by one task before it starts afresh.
MAX_KNOWN_WORDS = 400_000
#: Words encoded over one index.
WORDS_AT_ONCE = 250_000
#: Texts that one task returns at a time.
TEXTS_AT_ONCE = 500
#: Composed Latin letters stand below this character; lower-casing is all their normalisation.
AFTER_LATIN = "\u0250"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space for str.split() only; ordinary characters for the vocabulary's own split pattern.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
NOT_SPACE = regex.compile(f"[^{SPACE}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def ascending(parts: list[np.ndarray]) -> np.ndarray:
    """All values of the parts in order, each once."""
    values = np.sort(np.concatenate(parts))
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


class WordBpe:
    """Encoder and decoder for a lower-case byte-pair vocabulary whose last symbol of a word is marked.

    ``path`` is a tokenizer file in JSON whose normaliser composes characters
    and lower-cases, and whose split pattern finds words within white space.
    A merged symbol only takes part in later merges than the one that made it,
    as in every trained vocabulary.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left, self.right, self.merged = (
            np.array([vocab[x] for x in part], np.int32)
            for part in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        keys = self.left.astype(np.int64) << 32 | self.right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int32)
        self.final = np.array([vocab[c + WORD_END] for c in characters], np.int32)
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.ascii_pieces = regex.compile(split)
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.splitter = Split(Regex(split), "removed", invert=True)
        self.names = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where the pair never merges."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as little-endian 32-bit integers."""
        if not pieces:
            return []
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        starts = ends - lengths
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbol = self.inner[data]
        symbol[ends - 1] = self.final[data[ends - 1]]
        after, before = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
        after[ends - 1], before[starts] = -1, -1

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(at: np.ndarray) -> None:
            """Enter the pairs that begin at these places into the index."""
            rank = self.ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for r, part in zip(rank[np.r_[0, cuts]].tolist(), np.split(at, cuts), strict=True):
                if r in places:
                    places[r].append(part)
                else:
                    places[r] = [part]
                    heapq.heappush(active, r)

        file(np.flatnonzero(after >= 0).astype(np.int32))
        while active:
            r = heapq.heappop(active)
            at = ascending(places.pop(r))
            at = at[(symbol[at] == self.left[r]) & (after[at] >= 0)]
            at = at[symbol[after[at]] == self.right[r]]
            if self.left[r] == self.right[r] and len(at) > 1:
                # In a run of one symbol every other pair merges, from the left.
                n = np.arange(len(at))
                first = np.r_[True, after[at[:-1]] != at[1:]]
                at = at[(n - np.maximum.accumulate(np.where(first, n, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[r], -1
            after[at] = after[gone]
            follows = at[after[at] >= 0]
            before[after[follows]] = follows
            leads = before[at]
            file(ascending([leads[leads >= 0], follows]))

        alive = symbol >= 0
        counts = np.add.reduceat(alive, starts, dtype=np.int64)
        ids, stops = symbol[alive].astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def parts(self, text: str) -> list[str]:
        """``text`` cut at special tokens, which stay as parts of their own."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return [text]
        return [p for p in self.special_pattern.split(text) if p]

    def words(self, part: str) -> list[str]:
        """The runs of a part between white space."""
        return NOT_SPACE.findall(part) if SEPARATORS.search(part) else part.split()

    def pieces(self, word: str) -> list[str]:
        """The normalised pieces of a word, by the Unicode tables of the tokenizers library where they matter."""
        lower = word.lower()
        if lower.isalpha() and max(lower) < AFTER_LATIN:
            return [lower]
        if word.isascii():
            return self.ascii_pieces.findall(lower)
        return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))]

    def learn(self, words: set[str]) -> None:
        """Encode the words not known yet, as many in one index as fit."""
        unknown = [w for w in words if w not in self.known]
        for at in range(0, len(unknown), WORDS_AT_ONCE):
            new = unknown[at: at + WORDS_AT_ONCE]
            split = [self.pieces(w) for w in new]
            encoded = iter(self.encode_pieces([p.encode() for pieces in split for p in pieces]))
            for word, pieces in zip(new, split, strict=True):
                self.known[word] = next(encoded) if len(pieces) == 1 else b"".join([next(encoded) for _ in pieces])

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known = {}
        words: set[str] = set()
        for text in texts:
            for part in self.parts(text):
                if part not in self.special:
                    words.update(self.words(part))
        self.learn(words)
        for text in texts:
            yield b"".join([self.special[part] if part in self.special else b"".join([self.known[w] for w in self.words(part)])
                            for part in self.parts(text)])

    def decode(self, ids: bytes) -> str:
        """The tokens' names joined by spaces; the vocabulary has no decoder that would rejoin them."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def token_ids(text: Column, tokenizer_path: str) -> Column:
    """Token ids of each whole text, as little-endian unsigned 32-bit integers in one binary value."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = WordBpe(tokenizer_path)
        for texts in batches:
            for part in batched(bpe.encode_batch(texts.tolist()), TEXTS_AT_ONCE):
                yield pd.Series(part, dtype=object)

    return encode(text_or_empty(text))


def round_trip(text: Column, tokenizer_path: str) -> Column:
    """``token_ids`` of each whole text and ``decoded``, the text that these ids stand for."""

    @F.pandas_udf("token_ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = WordBpe(tokenizer_path)
        for texts in batches:
            for part in batched(bpe.encode_batch(texts.tolist()), TEXTS_AT_ONCE):
                yield pd.DataFrame({"token_ids": part, "decoded": [bpe.decode(ids) for ids in part]})

    return encode_and_decode(text_or_empty(text))


def decoded_text(ids: Column, tokenizer_path: str) -> Column:
    """The text that token ids stand for; null for null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = WordBpe(tokenizer_path)
        for values in batches:
            for part in batched(values, TEXTS_AT_ONCE):
                yield pd.Series([None if v is None else bpe.decode(v) for v in part], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                     ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in the new column ``ids_col``.

    An existing column of that name is replaced. Null and empty texts have no
    tokens (an empty binary value). Rows are never split, joined or dropped.
    ``tokenizer_path`` must be readable on every executor.
    """
    return docs.withColumn(ids_col, token_ids(column(docs, text_col), tokenizer_path))
