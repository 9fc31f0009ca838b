"""Ledger of the streaming jobs: what every micro-batch received, rejected, dropped as repeated and kept.

Each job writes one row for a batch that brought something, as part of the
batch. A batch that is repeated after a stop replaces its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.sources.parted import BATCH, append_batch, appended

COUNTS = ["received", "rejected", "repeated", "kept"]
LEDGER_SCHEMA = T.StructType([*[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("job", T.StringType())])


def record(path: str, job: str, batch_id: int, counts: DataFrame) -> None:
    """Add a batch to the ledger; ``counts`` is one row with ``received``, ``rejected`` and ``kept``."""
    full = counts.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("received", "rejected", "kept")])
    repeated = F.col("received") - F.col("rejected") - F.col("kept")
    append_batch(full.where("received > 0").select("*", repeated.alias("repeated"), F.lit(job).alias("job")), path, batch_id, ["job"])


def batches(spark: SparkSession, *paths: str) -> DataFrame:
    """All rows of some ledgers: one per job and batch."""
    found = [appended(spark, path, LEDGER_SCHEMA).select("job", BATCH, *COUNTS) for path in paths]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def totals(spark: SparkSession, *paths: str) -> DataFrame:
    """Sums over all batches of each job."""
    return batches(spark, *paths).groupBy("job").agg(*[F.sum(c).alias(c) for c in COUNTS])
