"""Exact largest inner products by branch and bound over ball trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import materialize

#: Vectors in one tree; a task holds one tree at a time.
SHARD_ROWS = 10_000
LEAF_ROWS = 100
#: Queries searched together.
QUERY_ROWS = 500
#: Inner products below this are exact in floating point.
EXACT = 2.0**52
NO_SCORE = np.iinfo(np.int64).min


class BallTree:
    """Nested balls around integer vectors, for exact search of the ``k`` largest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors, self.points = ids, vectors, vectors.astype(float)
        self.order = np.arange(len(ids))
        self.centre: list[np.ndarray] = []
        self.radius: list[float] = []
        self.rows: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self.root = self.build(0, len(ids))
        self.ids, self.vectors, self.points = ids[self.order], vectors[self.order], self.points[self.order]

    def build(self, start: int, end: int) -> int:
        at = self.order[start:end]
        points = self.points[at]
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        node = len(self.rows)
        self.centre.append(centre)
        self.radius.append(float(away.max()))
        self.rows.append((start, end))
        self.children.append(None)
        if end - start > LEAF_ROWS and away.max() > 0:
            # Cut at the middle of the line between two far points.
            one = points[away.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            self.order[start:end] = at[np.argsort(points @ (other - one), kind="stable")]
            middle = (start + end) // 2
            self.children[node] = self.build(start, middle), self.build(middle, end)
        return node

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors of each query but itself; scores below ``floor`` may be left out."""
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        best = np.full((len(ids), k), NO_SCORE)
        found = np.full((len(ids), k), np.iinfo(np.int64).max)
        small = np.abs(points).max(initial=0) * np.abs(self.points).max(initial=0) * max(1, points.shape[1]) < EXACT
        slack = 1e-9 * (1 + norms * (np.linalg.norm(self.points, axis=1).max(initial=0)))

        def bound(node: int, active: np.ndarray) -> np.ndarray:
            """No vector in the ball scores higher than this."""
            return points[active] @ self.centre[node] + norms[active] * self.radius[node] + slack[active]

        def visit(node: int, active: np.ndarray, most: np.ndarray) -> None:
            # Equal scores can still win by a smaller id.
            active = active[most >= np.maximum(floor[active], best[active, -1])]
            if not len(active):
                return
            if self.children[node] is None:
                scan(*self.rows[node], active)
                return
            left, right = self.children[node]
            one, other = bound(left, active), bound(right, active)
            first = one >= other
            visit(left, active[first], one[first])
            visit(right, active[first], other[first])
            visit(right, active[~first], other[~first])
            visit(left, active[~first], one[~first])

        def scan(start: int, end: int, active: np.ndarray) -> None:
            for a in range(start, end, LEAF_ROWS):
                b = min(end, a + LEAF_ROWS)
                if small:
                    scores = np.rint(points[active] @ self.points[a:b].T).astype(np.int64)
                else:
                    scores = queries[active] @ self.vectors[a:b].T
                scores = np.where(ids[active][:, None] == self.ids[a:b], NO_SCORE, scores)
                all_scores = np.hstack([best[active], scores])
                all_ids = np.hstack([found[active], np.broadcast_to(self.ids[a:b], scores.shape)])
                top = np.lexsort((all_ids, -all_scores.astype(float) if small else ~all_scores), axis=1)[:, :k]
                best[active] = np.take_along_axis(all_scores, top, 1)
                found[active] = np.take_along_axis(all_ids, top, 1)

        everyone = np.arange(len(ids))
        if len(self.ids):
            visit(self.root, everyone, bound(self.root, everyone))
        return found, best


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for a null vector or one with a null or non-finite component."""
    values = vector.cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(values, lambda x: F.floor(x * scale)))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    ``vectors`` and ``queries`` have an id and a vector as first and second
    column. Components become ``floor(scale * x)``. Result: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``; equal scores rank by smaller id.

    Vectors are dealt into shards with a ball tree each, and queries stream
    past the trees in blocks. Each query first searches one shard; its k-th
    score there is shared with all other shards, which skip every ball that
    cannot reach it.

    A vector that is null, or holds a null or non-finite component, takes no
    part, and vectors only meet others of their own length. A query never
    finds rows with its own id. Ids need not be unique: each row can be found,
    while an id asks once, with its smallest vector. With fewer than ``k`` other vectors all are
    returned; without any the query has no rows.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return (df.select(df[df.columns[0]].cast("long").alias("id"), whole_components(df[df.columns[1]], scale).alias("v"))
                .where("id is not null and v is not null"))

    rows = materialize(prepared(vectors))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    trees = rows.select(home.alias("shard"), F.lit(False).alias("asks"), "id", "v", F.lit(None).cast("long").alias("floor"))
    asked = prepared(queries).groupBy("id").agg(F.min("v").alias("v")).withColumn("home", home)
    first = materialize(searched(trees.union(asked.select("home", F.lit(True), "id", "v", F.lit(None).cast("long"))), shards, k))
    if shards > 1:
        reached = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"))
        others = (asked.join(reached, asked["id"] == reached["query_id"], "left")
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
        first = first.union(searched(trees.union(others.select("shard", F.lit(True), "id", "v", "floor")), shards, k))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def searched(rows: DataFrame, shards: int, k: int) -> DataFrame:
    """Best ``k`` of its shard for each query row; in each shard the vectors come first, then the queries as a stream."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, gathered, trees = None, [], {}
        for batch in batches:
            for (shard, size, asks), part in batch.groupby(["shard", "size", "asks"], sort=True):
                if (shard, size) != at:
                    at, gathered, trees = (shard, size), [], {}
                block = np.array(part["v"].tolist(), np.int64).reshape(len(part), size)
                if not asks:
                    gathered.append((part["id"].to_numpy(), block))
                    continue
                if not trees:
                    ids = np.concatenate([np.empty(0, np.int64), *[i for i, _ in gathered]])
                    trees = {at: BallTree(ids, np.concatenate([v for _, v in gathered]))} if len(ids) else {at: None}
                if trees[at] is None:
                    continue
                floor = part["floor"].astype(float).fillna(-np.inf).to_numpy()
                for a in range(0, len(part), QUERY_ROWS):
                    own = part["id"].to_numpy()[a: a + QUERY_ROWS]
                    found, scores = trees[at].search(own, block[a: a + QUERY_ROWS], floor[a: a + QUERY_ROWS], k)
                    real = scores.ravel() != NO_SCORE
                    yield pd.DataFrame({"query_id": np.repeat(own, k)[real], "vec_id": found.ravel()[real], "score": scores.ravel()[real]})

    sized = rows.toDF("shard", "asks", "id", "v", "floor").withColumn("size", F.size("v"))
    return (sized.repartitionById(shards, "shard").sortWithinPartitions("shard", "size", "asks")
            .mapInPandas(search, "query_id long, vec_id long, score long"))
