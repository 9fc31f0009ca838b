"""shoppulse: real-time shop analytics on Spark.

Daily active devices, order revenue, coupon-abuse alerts and dashboard reports,
computed from raw app-log deliveries and the order database's change log.
Operators are plain DataFrame functions; ``shoppulse.plans`` holds the named
jobs that read the tables of a data folder, and ``shoppulse.streaming`` holds the
Structured Streaming jobs that keep the serving tables current.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
