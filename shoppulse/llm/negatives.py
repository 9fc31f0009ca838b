"""Hard negatives for training retrieval models, found through an inverted multi-index.

A hard negative is a vector of another label that scores just below a positive
of the anchor: close enough to teach something, not so close that its label is
in doubt.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.balltree import EXACT, whole_components
from shoppulse.llm.tiles import groups_for, in_tiles
from shoppulse.session import materialize

#: Rows in one index; a task holds one index.
GROUP_ROWS = 100_000
#: Codewords of each half-space, and rounds of fitting them.
CODEWORDS, ROUNDS = 16, 5
#: A search looks at about so many rows before it checks whether it may stop.
LOOK_ROWS = 1_000


class HalfSpace:
    """Codewords for one half of the vectors, with the distance of the farthest vector from each."""

    def __init__(self, points: np.ndarray) -> None:
        self.words = np.unique(points[np.linspace(0, len(points) - 1, CODEWORDS).astype(int)], axis=0)
        for _ in range(ROUNDS):
            self.nearest(points)
            used = np.bincount(self.word, minlength=len(self.words))
            sums = np.stack([np.bincount(self.word, x, len(self.words)) for x in points.T], 1) if points.shape[1] else self.words
            self.words = np.where(used[:, None] > 0, sums / np.maximum(used, 1)[:, None], self.words)
        self.nearest(points)
        away = np.linalg.norm(points - self.words[self.word], axis=1)
        self.radius = np.zeros(len(self.words))
        np.maximum.at(self.radius, self.word, away)

    def nearest(self, points: np.ndarray) -> None:
        self.word = np.argmin((self.words**2).sum(axis=1) - 2 * points @ self.words.T, axis=1)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codewords from the highest bound down; no half of a vector scores above its codeword's bound."""
        most = self.words @ query + np.linalg.norm(query) * self.radius
        order = np.argsort(-most)
        return order, most[order]


class MultiIndex:
    """Vectors in cells, one for each pair of a first-half and a second-half codeword."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        points, middle = vectors.astype(float), vectors.shape[1] // 2
        self.middle, self.halves = middle, (HalfSpace(points[:, :middle]), HalfSpace(points[:, middle:]))
        columns = len(self.halves[1].words)
        cell = self.halves[0].word * columns + self.halves[1].word
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors, self.points = ids[order], labels[order], vectors[order], points[order]
        self.ends = np.cumsum(np.bincount(cell, minlength=len(self.halves[0].words) * columns))
        self.largest, self.farthest = np.abs(points).max(initial=0), np.linalg.norm(points, axis=1).max(initial=0)

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """First and last row of each cell, and a bound on its scores, from the highest bound down."""
        (one, first), (two, second) = (half.bounds(part) for half, part in
                                       zip(self.halves, (query[:self.middle], query[self.middle:]), strict=True))
        slack = 1e-9 * (1 + np.linalg.norm(query) * self.farthest)
        # Each pair is reached once: along the second half, and along the first half from its start.
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = one[i] * len(two) + two[j]
            yield -bound + slack, self.ends[cell - 1] if cell else 0, self.ends[cell]
            if j + 1 < len(two):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def looks(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows and their scores, a few cells at a time, and a bound on the score of all rows still to come."""
        rows, scores, count = [], [], 0
        point = query.astype(float)
        exact = np.abs(point).max(initial=0) * self.largest * max(1, len(point)) < EXACT
        for bound, start, end in self.cells(point):
            if count >= LOOK_ROWS:
                yield np.concatenate(rows), np.concatenate(scores), bound
                rows, scores, count = [], [], 0
            if end > start:
                rows.append(np.arange(start, end))
                scores.append((self.points[start:end] @ point).astype(np.int64) if exact else self.vectors[start:end] @ query)
                count += end - start
        if count:
            yield np.concatenate(rows), np.concatenate(scores), -np.inf

    def best(self, query: np.ndarray, k: int, fits: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
             least: list[float]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window the ids and scores of its ``k`` best rows.

        ``fits`` says for rows and their scores which of them are in each
        window; no row that scores below ``least`` is. A window is certain once
        no row still to come can enter its ``k`` best.
        """
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in least]
        for rows, scores, rest in self.looks(query):
            for at, inside in enumerate(fits(rows, scores)):
                if inside.any():
                    ids, points = np.r_[found[at][0], self.ids[rows[inside]]], np.r_[found[at][1], scores[inside]]
                    top = np.lexsort((ids, -points))[:k]
                    found[at] = ids[top], points[top]
            # Equal scores can still win by a smaller id.
            if all(rest < low or len(ids) == k and rest < points[-1] for (ids, points), low in zip(found, least, strict=True)):
                break
        return found


def searched(rows: DataFrame, asked: DataFrame, schema: str,
             search: Callable[[MultiIndex, pd.Series], Iterator[tuple]]) -> DataFrame:
    """What ``search`` finds for each anchor of ``asked`` in the index of each group of ``rows``."""
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, gathered, index = None, [], None
        for batch in batches:
            for (length, asks), part in batch.groupby(["size", "asks"], sort=True):
                if length != size:
                    size, gathered, index = length, [], None
                if not asks:
                    gathered.append(part[["id", "label", "v"]])
                elif gathered:
                    if not index:
                        held = pd.concat(gathered)
                        index = MultiIndex(held["id"].to_numpy(), held["label"].to_numpy(), np.stack(held["v"]).astype(np.int64))
                    yield pd.DataFrame([found for anchor in part.itertuples() for found in search(index, anchor)], columns=names)

    return in_tiles(rows, asked, groups_for(rows, GROUP_ROWS), 1, queries_first=False).mapInPandas(run, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90, scale: int = 256) -> DataFrame:
    """The best-scoring vectors of other labels that stay clearly below each positive of each anchor.

    ``vectors`` and ``anchors`` have an id, a vector and a whole-number label as
    their first three columns; others are ignored. Components become
    ``floor(scale * x)`` and a score is an integer inner product with the
    anchor. An anchor's positives are its ``positives`` best rows of its own
    label. For each of them the ``negatives`` best rows of other labels follow
    whose score is ``lowest`` to ``highest`` percent of the positive's.
    Result: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``, ``positive_rank``.

    Every anchor searches an inverted multi-index of each group of vectors. It
    visits cells from the highest possible score down and stops when no further
    cell can change its windows, so the result is exact.

    Rows without an id or label take no part, nor do vectors that are null,
    empty or hold a null or non-finite component; vectors only meet others of
    their own length. Equal scores rank by smaller id. An anchor never finds
    rows with its own id. Ids need not be unique: each row can be found, while
    an id is an anchor once, with its smallest label and vector. Where fewer
    rows fit all are returned, and a positive without negatives has no rows; a
    positive with a score below 0 never has any.
    """
    def prepared(df: DataFrame) -> DataFrame:
        vec_id, vector, label = (df[c] for c in df.columns[:3])
        return (df.select(vec_id.cast("long").alias("id"), whole_components(vector, scale).alias("v"), label.cast("long").alias("label"))
                .where("id is not null and label is not null and size(v) > 0"))

    rows = materialize(prepared(vectors))
    asked = prepared(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("own")).select("id", "own.v", "own.label")

    def same_label(index: MultiIndex, anchor) -> Iterator[tuple]:
        fits = lambda found, scores: [(index.labels[found] == anchor.label) & (index.ids[found] != anchor.id)]
        ((ids, scores),) = index.best(anchor.v.astype(np.int64), positives, fits, [-np.inf])
        return zip([anchor.id] * len(ids), ids, scores)

    def other_labels(index: MultiIndex, anchor) -> Iterator[tuple]:
        bars = anchor.scores.astype(np.int64)

        def fits(found: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
            other = index.labels[found] != anchor.label
            return [other & (lowest * bar <= 100 * scores) & (100 * scores <= highest * bar) for bar in bars]

        windows = index.best(anchor.v.astype(np.int64), negatives, fits, [lowest * bar / 100 if bar >= 0 else np.inf for bar in bars])
        for at, (ids, scores) in enumerate(windows, 1):
            yield from zip([anchor.id] * len(ids), [at] * len(ids), ids, scores)

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = materialize(searched(rows, asked, "anchor_id long, positive_id long, positive_score long", same_label)
                       .withColumn("positive_rank", F.row_number().over(by_score)).where(F.col("positive_rank") <= positives))
    bars = (best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("positive_rank", "positive_score"))).alias("p"))
            .select("id", F.col("p.positive_score").alias("scores")))
    found = searched(rows, asked.join(bars, "id"), "anchor_id long, positive_rank int, negative_id long, negative_score long", other_labels)
    within = Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= negatives)
            .join(best, ["anchor_id", "positive_rank"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", "positive_rank"))
