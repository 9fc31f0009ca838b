"""Near duplicates by SimHash fingerprints, with candidates from a Golay code.

The binary Golay code has 4096 codewords of 23 bits, and every 23-bit word is
within 3 bits of exactly one. A word is filed under all codewords within 4
bits: 1 where it lies within 2 bits of a codeword, else 6. Two words that
differ in at most 2 bits then always share a codeword.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in
at most 4 bits, then either one segment is equal and another differs in at
most 2 bits, or no segment differs in more than 2. So they share a key made of
a whole segment and a codeword of another, or one made of three codewords.
Such keys have 33 bits and more, so that few unrelated fingerprints meet even
in a corpus of billions. Those that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.columns import column, text_or_empty
from shoppulse.llm.components import connected_components
from shoppulse.llm.exact import one_row_each
from shoppulse.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: First bit and length of each fingerprint segment.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
#: Generator polynomial of the binary Golay code.
GENERATOR = 0b101011100011
CODE_BITS, CHECK_BITS = 23, 11
#: Shingles whose bits are counted at once.
COUNT_AT_ONCE = 1 << 15
#: Groups up to this size are compared by shifting the sorted table against itself.
SMALL_GROUP = 24


def fingerprint(text: str) -> int:
    """SimHash of the text's word shingles: a bit is set where over half of the shingle hashes have it.

    A-Z count as a-z, words are parted by ASCII white space, a text of fewer
    words is one shingle, and a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(SHINGLE_WORDS, len(words))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    spans = zip((ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNT_AT_ONCE):
        part = hashes[at: at + COUNT_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column) -> Column:
    """64-bit fingerprint of each text, as a signed long."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))

    return compute(text_or_empty(text))


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word on division by the generator; 0 for codewords."""
    left = words.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return left


def nearby_errors() -> np.ndarray:
    """For each remainder, the error patterns of at most 4 bits that lead to a codeword; rows are filled up with the first."""
    table: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(CODE_BITS), weight)], np.int64)
        for remainder, pattern in zip(remainders(patterns).tolist(), patterns.tolist(), strict=True):
            table[remainder].append(pattern)
    most = max(map(len, table))
    return np.array([row + row[:1] * (most - len(row)) for row in table], np.int64)


def candidate_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``prints``, key) for every segment with a codeword near another, and every three codewords near all."""
    whole, near, fresh = [], [], []
    for start, length in SEGMENTS:
        words = (prints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << length) - 1)
        found = errors[remainders(words)]
        whole.append(words)
        near.append((words[:, None] ^ found) >> CHECK_BITS)
        fresh.append(np.column_stack([np.ones(len(found), bool), found[:, 1:] != found[:, :1]]))
    rows, keys = [], []
    for number, (i, j) in enumerate(permutations(range(len(SEGMENTS)), 2), start=1):
        at, x = np.nonzero(fresh[j])
        rows.append(at)
        keys.append(number << 36 | whole[i][at] << 12 | near[j][at, x])
    for x, y, z in product(range(errors.shape[1]), repeat=3):
        at = np.flatnonzero(fresh[0][:, x] & fresh[1][:, y] & fresh[2][:, z])
        rows.append(at)
        keys.append(near[0][at, x] << 24 | near[1][at, y] << 12 | near[2][at, z])
    return np.concatenate(rows), np.concatenate(keys)


def different_bits(some: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((some ^ others).view(np.uint64))


def linked_groups(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Sets of distinct fingerprints of one large group that hang together by links.

    Walks from fingerprint to fingerprint and compares each only with those
    not reached yet, so a dense group costs little more than one comparison a row.
    """
    left = prints
    while len(left):
        reached, waiting = [left[0]], [left[0]]
        left = left[1:]
        while waiting and len(left):
            near = different_bits(left, waiting.pop()) <= max_bits
            found, left = left[near], left[~near]
            reached += found.tolist()
            waiting += found.tolist()
        yield np.sort(np.array(reached, np.int64))


def links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints under one key that connect all that are within ``max_bits``.

    ``keys`` ascend and every key is complete.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    one, other = [], []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for shift in range(1, min(SMALL_GROUP, int(sizes.max(initial=0)))):
        at = np.flatnonzero((keys[shift:] == keys[:-shift]) & small[shift:])
        at = at[different_bits(prints[at], prints[at + shift]) <= max_bits]
        one.append(prints[at])
        other.append(prints[at + shift])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        for group in linked_groups(np.unique(prints[start: start + size]), max_bits):
            one.append(group[:-1])
            other.append(group[1:])
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *one]), np.concatenate([empty, *other])


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct fingerprints ``print`` wherever a chain of links does.

    Keys are dealt out by hash and sorted, so a task reads them as a stream
    and holds one group at a time: distinct fingerprints only, 8 bytes each.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        errors = nearby_errors()
        for batch in batches:
            values = batch["print"].to_numpy(np.int64)
            for at in range(0, len(values), 2000):
                part = values[at: at + 2000]
                rows, keys = candidate_keys(part, errors)
                yield pd.DataFrame({"key": keys, "print": part[rows]})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_keys, open_prints = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            keys, prints = batch["key"].to_numpy(), batch["print"].to_numpy()
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            last = open_keys[-1][-1] if len(open_keys[-1]) else None
            if cut or last != keys[-1]:
                # Everything before the batch's last key is complete.
                yield found(np.concatenate([*open_keys, keys[:cut]]), np.concatenate([*open_prints, prints[:cut]]))
                open_keys, open_prints = [], []
            open_keys.append(keys[cut:])
            open_prints.append(prints[cut:])
        yield found(np.concatenate(open_keys), np.concatenate(open_prints))

    def found(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        a, b = links(keys, prints, max_bits)
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return (prints.mapInPandas(keyed, "key long, print long").repartition("key").sortWithinPartitions("key")
            .mapInPandas(compared, "a long, b long").distinct())


def components_of(rows: DataFrame, max_bits: int) -> DataFrame:
    """``print``, its ``component`` and the component's smallest id, ``component_id``, for rows ``doc_id``, ``print``."""
    prints = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(linked_prints(prints.select("print"), max_bits))
    whole = prints.join(parts.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    smallest = whole.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return materialize(whole.join(smallest, "component").select("print", "component", "component_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that a chain of links reaches.
    Documents with one fingerprint are combined first, so copies never form
    pairs. Null and empty texts have fingerprint 0 and are linked like any
    other. Null ids are kept and count only where a component has no other.
    Other columns are ignored. An empty table gives an empty result.
    """
    rows = materialize(docs.select(column(docs, id_col).alias("doc_id"),
                                   fingerprint_column(column(docs, text_col)).alias("print")))
    return rows.join(components_of(rows, max_bits), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id. Columns stay as they are.

    Ids need not be unique: of several rows with that id in a component, one is kept.
    """
    text = column(docs, text_col)
    digest = F.md5(text_or_empty(text))
    rows = materialize(docs.select(column(docs, id_col).alias("doc_id"), digest.alias("digest"), fingerprint_column(text).alias("print")))
    smallest = F.col("doc_id").eqNullSafe(F.col("component_id"))
    # All rows with one id and one text are in one component, so its smallest digest names the text that stays.
    kept = (rows.join(components_of(rows, max_bits), "print").where(smallest)
            .groupBy("component", "doc_id", "digest").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("component").agg(F.min(F.struct("digest", "doc_id", "copies")).alias("k")))
    return one_row_each(docs, kept.select(F.col("k.doc_id").alias("kept_id"), F.col("k.digest").alias("kept_digest"), "k.copies"),
                        id_col, digest)
