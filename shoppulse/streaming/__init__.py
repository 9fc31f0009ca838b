"""Structured Streaming jobs that keep the serving tables current.

Every job reads a table as a file stream (or Kafka), applies the same
DataFrame operators as the batch jobs inside ``foreachBatch``, and writes each
micro-batch into its own ``batch_id=N`` folder of a keyed table, so a batch
replayed after a failure overwrites exactly its own output. Checkpoints and
tables live under the shared work folder (``spark.checkpoint.dir``).
"""
