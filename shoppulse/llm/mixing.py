"""Interleaves document sources by target weights, as a proportionate fair (Pfair) schedule of blocks.

Each source's documents are shuffled and cut into blocks. If all sources were
poured out at once, each at the rate of its weight, every block would flow in a
stretch of slots. It is released in the slot where its stretch begins and due
by the slot where it ends; the released block with the earliest deadline takes
the next slot. After any number of slots a source is then less than one block
away from its target share. When a source runs out, the others share its slots
in proportion to their weights.

Weights are used as given, without rounding, so no error adds up. Time is cut
into windows, in each of which all sources together pour out about the same
number of blocks. What a source has poured at the end of a window differs from
its share by less than one document, so each window is scheduled for itself, in
a task of its own that holds the numbers of its blocks only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.columns import column, free_names
from shoppulse.session import materialize

#: Documents in a block.
BLOCK_DOCS = 16
#: Without given weights, a source's weight grows with its size to this power, which favours small sources.
SIZE_POWER = 0.5
#: About so many documents are numbered by one task at a time.
DOCS_PER_BUCKET = 2_000
#: Buckets that one task adds up.
BUCKETS_PER_PART = 10_000
#: Blocks in a window of the schedule, at most about.
WINDOW_BLOCKS = 10_000
#: Places are numbered within a window by so many bits.
WINDOW_BITS = 24
#: Blocks turned into Python numbers at once.
BLOCKS_AT_ONCE = 100_000
#: Slots by which the ends of a stretch may be off, as they are floating-point numbers.
TOLERANCE = 1e-6


def stretches(weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First slot and deadline of every block, source by source."""
    # A source has run out when all have poured for blocks / weight; until then it takes part in each slot.
    ends = blocks / weights
    order = np.argsort(ends)
    times = np.r_[0, ends[order]]
    rates = np.cumsum(weights[order][::-1])[::-1]
    slots = np.r_[0, np.cumsum(np.diff(times) * rates)]
    weight = np.repeat(weights, blocks)
    block = np.arange(len(weight)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    release = np.floor(np.interp(block / weight, times, slots) + TOLERANCE)
    due = np.ceil(np.interp((block + 1) / weight, times, slots) - TOLERANCE)
    return release.astype(np.int64), due.astype(np.int64)


def schedule(weights: list[float], blocks: list[int]) -> list[np.ndarray]:
    """For each source the slots of its blocks, by earliest deadline among the released ones."""
    sizes = np.array(blocks, np.int64)
    release, due = stretches(np.array(weights, float), sizes)
    total = len(release)
    order = np.argsort(release, kind="stable")

    def by_release() -> Iterator[tuple[int, int]]:
        for at in range(0, total, BLOCKS_AT_ONCE):
            some = order[at: at + BLOCKS_AT_ONCE]
            # Deadline and block as one number.
            yield from zip(release[some].tolist(), (due[some] * total + some).tolist(), strict=True)

    slots, ready, coming = np.empty(total, np.int64), [], by_release()
    after = next(coming, None)
    for slot in range(total):
        while after and (after[0] <= slot or not ready):
            heapq.heappush(ready, after[1])
            after = next(coming, None)
        slots[heapq.heappop(ready) % total] = slot
    return np.split(slots, np.cumsum(sizes))[:len(sizes)]


def scheduled(window: pd.DataFrame) -> pd.DataFrame:
    """The slot of every block in one window of the schedule, from each lane's weight and number of documents."""
    window = window.sort_values("lane")
    blocks = -(-window["docs"].to_numpy() // BLOCK_DOCS)
    slots = schedule(window["weight"].tolist(), blocks.tolist())
    return pd.DataFrame({"w": np.repeat(window["w"].to_numpy(), blocks), "l": np.repeat(window["lane"].to_numpy(), blocks),
                         "b": np.concatenate([np.arange(n) for n in blocks]), "slot": np.concatenate(slots)})


def rows_before(sizes: DataFrame, lane: str, bucket: str) -> DataFrame:
    """For each bucket of a lane the ``rows`` of the lane's earlier buckets, added up in two steps for lanes with very many."""
    sizes = sizes.withColumn("part", F.floor(F.col(bucket) / BUCKETS_PER_PART))
    ahead = lambda at, *by: F.sum("rows").over(Window.partitionBy(*by).orderBy(at)) - F.col("rows")
    parts = sizes.groupBy(lane, "part").agg(F.sum("rows").alias("rows")).select(lane, "part", ahead("part", lane).alias("earlier"))
    return (sizes.withColumn("own", ahead(bucket, lane, "part")).join(parts, [lane, "part"])
            .select(lane, bucket, (F.col("earlier") + F.col("own")).alias("before")))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source_col: str = "source",
                id_col: str = "doc_id", position_col: str = "position") -> DataFrame:
    """``docs`` with each row's place in the mixed order in the new column ``position_col``.

    ``weights`` gives target weights above 0 by source; without it they follow
    the sources' sizes to the power ``SIZE_POWER``. Every source has its own
    weight, however many there are; only those that ``weights`` leaves out are
    mixed as one source, with the mean of the given weights. A null source is a
    source. No row is dropped or repeated. Places ascend but have gaps, as a
    source's last block in a window may be short; rows that are equal in source
    and id may swap places. An empty table gives an empty result.
    """
    lane, bucket, number, window, block, pace = free_names(docs, "lane", "bucket", "number", "window", "block", "pace")
    source, doc_id = column(docs, source_col).cast("string"), column(docs, id_col)
    # A lane is a source, or all those without a given weight.
    own = F.coalesce(F.concat(F.lit("="), source), F.lit("null"))
    if weights is not None:
        given = source.isin([s for s in weights if s is not None]) | (source.isNull() if None in weights else F.lit(False))
        own = F.when(F.coalesce(given, F.lit(False)), own).otherwise(F.lit("rest"))
    # Rows of a lane are numbered in hash order: hash ranges are counted first, so no task numbers a whole lane.
    placed = docs.withColumn(lane, own).withColumn(bucket, F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(max(1, docs.count() // DOCS_PER_BUCKET))))
    sizes = materialize(placed.groupBy(lane, bucket).agg(F.count(F.lit(1)).alias("rows")))
    lanes = sizes.groupBy(lane).agg(F.sum("rows").alias("size"))
    if weights is None:
        lanes = lanes.withColumn("weight", F.pow("size", F.lit(SIZE_POWER)))
    else:
        named = [("null" if s is None else f"={s}", float(w)) for s, w in weights.items()] + [("rest", sum(weights.values()) / len(weights))]
        lanes = lanes.join(docs.sparkSession.createDataFrame(named, f"`{lane}` string, weight double"), lane)
    total = lanes.agg(F.sum("weight")).first()[0] or 1.0
    # Documents that a lane pours into each window, and the part of one by which its windows are shifted, so that
    # not all lanes are rounded alike.
    flow = F.struct((F.col("weight") * (WINDOW_BLOCKS * BLOCK_DOCS / total)).alias("docs"), (F.pmod(F.xxhash64(lane), F.lit(1024)) / 1024).alias("phase"),
                    "weight").alias(pace)
    offsets = materialize(rows_before(sizes, lane, bucket).join(lanes.select(lane, flow), lane))
    within = Window.partitionBy(lane, bucket).orderBy(F.xxhash64(doc_id, F.lit("mix")), doc_id)
    first = lambda at: F.greatest(F.lit(0).cast("long"), F.ceil(at * F.col(pace)["docs"] - F.col(pace)["phase"]))
    near = F.floor((F.col(number) + F.col(pace)["phase"]) / F.col(pace)["docs"])
    numbered = (placed.withColumn(number, F.row_number().over(within)).join(offsets, [lane, bucket])
                .withColumn(number, F.col(number) + F.col("before") - 1)
                # The division may be off by one where a window begins.
                .withColumn(window, F.when(F.col(number) < first(near), near - 1).when(F.col(number) >= first(near + 1), near + 1).otherwise(near))
                .withColumn(number, F.col(number) - first(F.col(window))).withColumn(block, F.floor(F.col(number) / BLOCK_DOCS)))
    plan = (numbered.groupBy(F.col(window).alias("w"), F.col(lane).alias("lane"))
            .agg(F.count(F.lit(1)).alias("docs"), F.first(F.col(pace)["weight"]).alias("weight"))
            .groupBy("w").applyInPandas(scheduled, "w long, l string, b long, slot long"))
    mixed = numbered.join(plan, (F.col(window) == plan["w"]) & (F.col(lane) == plan["l"]) & (F.col(block) == plan["b"]))
    position = F.shiftleft(F.col(window), WINDOW_BITS) + plan["slot"] * BLOCK_DOCS + F.col(number) % BLOCK_DOCS
    return mixed.select(*[column(numbered, c) for c in docs.columns if c != position_col], position.alias(position_col))


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``docs`` sorted into the mixed order; written files follow it. Columns stay as they are."""
    (position,) = free_names(docs, "position")
    mixed = mix_sources(docs, weights, position_col=position)
    return mixed.repartitionByRange(position).sortWithinPartitions(position).drop(position)
