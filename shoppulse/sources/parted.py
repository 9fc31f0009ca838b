"""Tables kept between runs as plain partitioned Parquet.

A table that changes is updated by whole partitions. The new content of the
partitions that an update touches is first written to a folder of its own;
when that is complete, Spark's dynamic partition overwrite puts it in their
place. A stopped update is repeated under its old name: without a complete
folder it starts anew on the unchanged table, else it only repeats the last
step.

A table that only grows gets a partition for each micro-batch, which a
repeated batch overwrites.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.session import materialize, path_exists, remove_dir

BATCH = "batch_id"


class PartedTable:
    """Rows of ``schema`` in partitions by the text columns ``parts``; ``key`` tells rows apart and is never null.

    Within a partition, files hold ranges of ``sort`` (the last key column
    unless given), so that a filter on its first column reads few of them.
    """

    def __init__(self, path: str, schema: T.StructType, parts: tuple[str, ...], key: tuple[str, ...], sort: tuple[str, ...] = ()):
        self.path, self.schema, self.parts, self.key, self.sort = path, schema, parts, key, sort or key[-1:]
        self._made: list[str] = []

    def place(self) -> Column:
        """A row's partition as one text."""
        return F.concat_ws("/", *self.parts)

    def places(self, *rows: DataFrame) -> list[str]:
        """The partitions of some rows."""
        found = reduce(DataFrame.union, [r.select(self.place().alias("place")) for r in rows])
        return sorted(r[0] for r in found.distinct().collect())

    def rows(self, spark: SparkSession, places: Iterable[str] | None = None) -> DataFrame:
        """The table, or some partitions of it. A filter on the columns ``parts`` also reads only those partitions."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        found = spark.read.schema(self.schema).parquet(self.path).where(F.col(self.key[-1]).isNotNull())
        return (found if places is None else found.where(self.place().isin(list(places)))).select(*self.schema.names)

    def replace(self, spark: SparkSession, name: str, content: Callable[[], tuple[list[str], DataFrame]]) -> None:
        """Replace partitions: ``content`` returns which, and all rows that they shall hold.

        Each replaced partition also gets a row without a key, as one without
        any row would be left as it is.
        """
        staged = f"{self.path}.updates/{name}"
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            places, rows = content()
            if not places:
                return
            mark = spark.createDataFrame([tuple(p.split("/")) for p in places], ",".join(f"`{p}` string" for p in self.parts))
            self._write(rows.select(*self.schema.names).unionByName(mark, allowMissingColumns=True)
                        .repartitionByRange(*self.parts, *self.sort).sortWithinPartitions(*self.parts, *self.sort), staged, "static")
            self._made.append(staged)
        self._write(spark.read.schema(self.schema).parquet(staged), self.path, "dynamic")
        # Only the newest update can still be repeated.
        while len(self._made) > 1:
            remove_dir(spark, self._made.pop(0))

    def _write(self, rows: DataFrame, path: str, mode: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*self.parts).parquet(path)

    def put(self, spark: SparkSession, name: str, keys: DataFrame, rows: DataFrame, places: list[str] | None = None) -> list[str]:
        """Replace the rows with the keys of ``keys`` by ``rows``; returns the changed places.

        ``places`` are those of all these rows, old and new. Without it, they are those of ``rows``.
        """
        places = self.places(rows) if places is None else places

        def content() -> tuple[list[str], DataFrame]:
            others = self.rows(spark, places).join(keys.select(*self.key), list(self.key), "left_anti")
            return places, others.unionByName(rows.select(*self.schema.names))

        self.replace(spark, name, content)
        return places

    def upsert(self, spark: SparkSession, rows: DataFrame, order: list[str], smallest: bool = False) -> None:
        """Add ``rows``; of those with one key, the one with the largest (or smallest) ``order`` stays, wherever it was kept.

        Doing so twice changes nothing. Only partitions that get rows or hold
        the keys of ``rows`` are rewritten; to find the latter, the keys of all
        partitions are read, unless the key tells the partition.
        """
        rows = materialize(rows)

        def content() -> tuple[list[str], DataFrame]:
            moved = [] if set(self.parts) <= set(self.key) else [self.rows(spark).join(rows.select(*self.key), list(self.key), "left_semi")]
            places = self.places(rows, *moved)
            return places, best_rows(self.rows(spark, places).unionByName(rows.select(*self.schema.names)), self.key, order, smallest)

        self.replace(spark, uuid.uuid4().hex, content)


def best_rows(rows: DataFrame, key: Iterable[str], order: list[str], smallest: bool = False) -> DataFrame:
    """One row per ``key``: the one with the largest (or smallest) ``order``."""
    rest = [c for c in rows.columns if c not in key]
    best = (F.min_by if smallest else F.max_by)(F.struct(*rest), F.struct(*order))
    return rows.groupBy(*key).agg(best.alias("best")).select(*key, "best.*").select(*rows.columns)


def append_batch(rows: DataFrame, path: str, batch_id: int, parts: Iterable[str] = (), form: str = "parquet") -> None:
    """Add a micro-batch to a table that only grows; a repeated batch replaces what it wrote before."""
    (rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.format(form).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts, BATCH).save(path))


def appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of such a table, with the micro-batch they came in."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)
