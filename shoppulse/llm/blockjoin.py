"""Nearest vectors by a block matrix join: 8-bit products rule out most pairs, the others are computed in full."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.tiles import groups_for, in_tiles
from shoppulse.session import materialize

#: Queries that one task holds, and vectors that it compares them with, at most about.
QUERY_ROWS, GROUP_ROWS = 50_000, 1_000_000
#: Queries and vectors of one product tile.
TILE = 256, 4_096
#: Pairs computed in full at once.
PAIRS = 50_000
#: Integer products of vectors with more components than this no longer fit 32-bit floats.
EXACT_SIZE = 2**24 // 127**2


class Codes:
    """Vectors as 8-bit whole numbers times a scale, with the distance between each vector and its code."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        self.codes = np.rint(vectors / np.maximum(self.scale, np.finfo(float).tiny)).astype(np.int8)
        approximate = self.codes * self.scale
        self.square = (approximate**2).sum(axis=1)
        # The second part covers rounding in the distance of two codes.
        self.error = np.linalg.norm(vectors - approximate, axis=1) + 1e-7 * np.sqrt(self.square)

    def distances(self, other: Codes, own: slice, theirs: slice) -> tuple[np.ndarray, np.ndarray]:
        """Distances between the codes of a tile, and how far the real ones can be off."""
        kind = np.float32 if self.codes.shape[1] <= EXACT_SIZE else np.float64
        product = (self.codes[own].astype(kind) @ other.codes[theirs].astype(kind).T).astype(float)
        product *= -2 * self.scale[own] * other.scale[theirs].T
        product += self.square[own][:, None] + other.square[theirs]
        return np.sqrt(np.maximum(product, 0)), self.error[own][:, None] + other.error[theirs]


class Nearest:
    """The ``k`` nearest vectors of each query so far, in a heap with the farthest on top."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, Codes(vectors), k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.farthest = np.full(len(ids), np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with further vectors."""
        ids, vectors = fewer_copies(ids, vectors, self.k)
        others = Codes(vectors)
        for a in range(0, len(self.ids), TILE[0]):
            for b in range(0, len(ids), TILE[1]):
                self.tile(others, ids, slice(a, a + TILE[0]), slice(b, b + TILE[1]))

    def tile(self, others: Codes, ids: np.ndarray, own: slice, theirs: slice) -> None:
        near, off = self.queries.distances(others, own, theirs)
        itself = self.ids[own][:, None] == ids[theirs]
        limit = self.farthest[own]
        if np.isinf(limit).any() and near.shape[1] > self.k:
            upper = np.where(itself, np.inf, near + off)
            limit = np.minimum(limit, np.partition(upper, self.k - 1, axis=1)[:, self.k - 1])
        # Written so that an overflow, which is no number, leads to the full computation.
        one, two = np.nonzero(~(near - off > limit[:, None]) & ~itself)
        one, two = one + own.start, two + theirs.start
        for at in range(0, len(one), PAIRS):
            q, v = one[at: at + PAIRS], two[at: at + PAIRS]
            exact = np.sqrt(((self.queries.vectors[q] - others.vectors[v]) ** 2).sum(axis=1))
            closer = exact <= self.farthest[q]
            for i, distance, vec_id in zip(q[closer].tolist(), exact[closer].tolist(), ids[v[closer]].tolist(), strict=True):
                heap = self.heaps[i]
                if len(heap) < self.k:
                    heapq.heappush(heap, (-distance, -vec_id))
                else:
                    heapq.heappushpop(heap, (-distance, -vec_id))
                if len(heap) == self.k:
                    self.farthest[i] = -heap[0][0]

    def found(self) -> pd.DataFrame:
        rows = [(query, -vec_id, -distance) for query, heap in zip(self.ids.tolist(), self.heaps, strict=True) for distance, vec_id in heap]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def fewer_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Without copies of a vector that have too many others before them to be among the ``k`` nearest of any query."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    same = np.unique(vectors.view(f"V{vectors.dtype.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)[1].ravel()
    frame = pd.DataFrame({"same": same, "id": ids})
    # A query leaves out the rows with its own id.
    own = frame.groupby(["same", "id"]).cumcount().max() + 1
    some = (frame.groupby("same").cumcount() < k + own).to_numpy()
    return ids[some], vectors[some]


def usable(vector: Column) -> Column:
    """The vector in double precision; null if it is null, zero, or has a null or non-finite component."""
    values = vector.cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & F.exists(values, lambda x: x != 0), values)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors at the smallest Euclidean distance from each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` and ``queries`` have an id and a vector as first and second
    column; others are ignored. All pairs of a block of queries and a group of
    vectors meet in one task, as products of 8-bit codes. Such a product gives
    the distance up to a known error. Only pairs that may still be among the
    nearest are computed in double precision and enter the query's heap, so
    the result is exact.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without an id, and vectors only meet others of their own
    length. A query never finds rows with its own id. Ids need not be unique:
    each row can be found, while an id asks once, with its smallest vector.
    Equal distances rank by smaller id; distances beyond the range of a double
    count as infinite. With fewer than ``k`` candidates all are returned;
    without any the query has no rows.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return (df.select(df[df.columns[0]].cast("long").alias("id"), usable(df[df.columns[1]]).alias("v"))
                .where("id is not null and v is not null"))

    rows = materialize(prepared(vectors))
    asked = materialize(prepared(queries).groupBy("id").agg(F.min("v").alias("v")))
    tiles = in_tiles(rows, asked, groups_for(rows, GROUP_ROWS), 1 + asked.count() // QUERY_ROWS, queries_first=True)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, gathered, nearest = None, [], None
        for batch in batches:
            for (length, others), part in batch.groupby(["size", ~batch["asks"]], sort=True):
                if length != size:
                    if nearest:
                        yield nearest.found()
                    size, gathered, nearest = length, [], None
                if not others:
                    gathered.append(part)
                elif gathered:
                    if not nearest:
                        held = pd.concat(gathered)
                        nearest = Nearest(held["id"].to_numpy(), np.stack(held["v"]), k)
                    nearest.add(part["id"].to_numpy(), np.stack(part["v"]))
        if nearest:
            yield nearest.found()

    found = tiles.mapInPandas(search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
