"""Start a foreachBatch stream and run it until the available input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def run_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None, available_now: bool = True,
                      processing_time: str = "5 seconds", output_mode: str = "append"):
    """Run ``handler`` per micro-batch; with ``available_now`` stop when input is drained."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")
    return query


def persisted(df: DataFrame) -> DataFrame:
    """Cache a micro-batch that feeds several outputs (freed by the caller)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
