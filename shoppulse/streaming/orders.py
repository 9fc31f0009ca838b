"""Order streams from the change log: order table, hourly revenue, current state.

An order can return with another creation date, and must then leave its old
one. Spark's state store keeps the last version of each order and the dates it
ever had, so a micro-batch knows which partitions it changes without looking
for the order in the table. For a long history, choose the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.functions.text import mask_phone, try_decimal
from shoppulse.operators import changelog
from shoppulse.sources.parted import BATCH, PartedTable, append_batch, appended
from shoppulse.sources.serving import ORDER_SCHEMA, POSITION
from shoppulse.sources.streams import kafka_publish
from shoppulse.streaming.ledger import record
from shoppulse.streaming.runner import persisted, run_foreach_batch

REJECT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                              T.StructField("order_id", T.StringType()), T.StructField("reason", T.StringType())])
REVENUE_SCHEMA = T.StructType([T.StructField("create_date", T.StringType()), T.StructField("create_hour", T.StringType()),
                               T.StructField("orders", T.LongType()), T.StructField("amount", T.DecimalType(38, 2))])
STATE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in changelog.STATE_COLUMNS]
    + [T.StructField("total_amount", T.DecimalType(18, 2)), T.StructField("consignee_tel", T.StringType()),
       T.StructField("seq", T.LongType()), T.StructField("create_date", T.StringType())])


def inserted_orders(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Only inserts of the order table pass; the filter reaches the file scan."""
    return changelog.select_entries(entries, database, ["order_info"], ["INSERT"])


def last_versions(changes: DataFrame, key: list[Column], place: Column, *more: Column) -> DataFrame:
    """Per key the last version so far, as ``row``, and all ``places`` it ever had; as a stream, for the keys of each batch.

    ``more`` are further aggregates to keep for each key.
    """
    version = F.max_by(F.struct(*changes.columns), F.struct(*POSITION))
    found = changes.groupBy(*[k.alias(f"key{i}") for i, k in enumerate(key)]).agg(version.alias("row"), F.collect_set(place).alias("places"), *more)
    return found.drop(*[f"key{i}" for i in range(len(key))])


def new_rows(arrivals: Column) -> Column:
    """How many change-log rows of a key came first in its latest batch; ``arrivals`` has the place and batch time of each row, repeated ones too."""
    latest = F.array_max(F.transform(arrivals, lambda a: a["at"]))
    rows = lambda some: F.size(F.array_distinct(F.transform(some, lambda a: F.struct(*[a[c].alias(c) for c in POSITION]))))
    return rows(arrivals) - rows(F.filter(arrivals, lambda a: a["at"] < latest))


def put_versions(table: PartedTable, name: str, versions: DataFrame, stay: Column) -> list[str]:
    """Replace what the table holds of some keys by their last versions, where those ``stay``; returns the changed places."""
    places = sorted(r[0] for r in versions.select(F.explode("places")).distinct().collect())
    rows = versions.select("row.*")
    return table.put(versions.sparkSession, name, rows, rows.where(stay), places)


class OrderJob:
    """Inserted orders -> masked order table, one row per id; rejects quarantined.

    The phone is masked before anything is written, and rejects carry only
    their position, id and reason. The table is partitioned by creation date
    and hour, and a micro-batch reads and rewrites only the hours of its orders.
    With ``revenue`` the job also renews the hourly revenue of those dates.
    """

    name = "orders"

    def __init__(self, root: str, revenue: bool = False, database: str = "shop"):
        self.table = PartedTable(f"{root}/orders", ORDER_SCHEMA, ("create_date", "create_hour"), ("id",))
        self.revenue = PartedTable(f"{root}/revenue", REVENUE_SCHEMA, ("create_date",), ("create_date", "create_hour")) if revenue else None
        self.quarantine, self.ledger = f"{root}/quarantine", f"{root}/ledger"
        self.checkpoint = f"{root}/_checkpoint"
        self.database = database

    def candidates(self, stream: DataFrame) -> DataFrame:
        """The stream's orders as texts, with the reason where one cannot be stored."""
        return changelog.order_candidates(inserted_orders(stream, self.database), self.database)

    def handle(self, versions: DataFrame, batch_id: int) -> None:
        versions = persisted(versions)
        try:
            reason = F.col("row.reason")
            rejects = versions.where(reason.isNotNull()).select("row.seq", "row.pos", F.col("row.id").alias("order_id"), reason)
            append_batch(rejects, self.quarantine, batch_id)
            places = put_versions(self.table, str(batch_id), versions.where(reason.isNull()), F.lit(True))
            new = new_rows(F.col("arrivals"))
            first = F.size(F.array_distinct("arrivals.at")) == 1
            record(self.ledger, "orders", batch_id, versions.agg(
                F.sum(new).alias("received"), F.count_if(first & reason.isNotNull()).alias("rejected"), F.count_if(first & reason.isNull()).alias("kept")))
            if self.revenue:
                self._renew_revenue(versions.sparkSession, sorted({p.split("/")[0] for p in places}), batch_id)
        finally:
            versions.unpersist()

    def _renew_revenue(self, spark: SparkSession, dates: list[str], batch_id: int) -> None:
        amounts = self.table.rows(spark).where(F.col("create_date").isin(dates)).groupBy("create_date", "create_hour").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("amount"))
        self.revenue.replace(spark, str(batch_id), lambda: (dates, amounts))

    def run(self, stream: DataFrame, available_now: bool = True):
        # Phones are masked first, as versions are kept in the state store.
        rows = changelog.to_order_table(self.candidates(stream)).withColumn("at", F.current_timestamp())
        accepted = F.col("reason").isNull()
        key = [F.when(accepted, F.col("id")), *[F.when(~accepted, F.col(c)) for c in POSITION]]
        arrivals = F.collect_set(F.struct(*POSITION, "at")).alias("arrivals")
        versions = last_versions(rows, key, F.when(accepted, self.table.place()), arrivals)
        return run_foreach_batch(versions, self.handle, self.checkpoint, self.name + "_revenue" * bool(self.revenue), available_now,
                                 output_mode="update")

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return self.table.rows(spark).select(*changelog.ORDER_TABLE_COLUMNS)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return appended(spark, self.quarantine, REJECT_SCHEMA).drop(BATCH).dropDuplicates(POSITION)

    def revenue_rows(self, spark: SparkSession) -> DataFrame:
        return self.revenue.rows(spark)


class OrderTopicJob(OrderJob):
    """The same from the relay's messages on the order topic; of an id's messages the last one counts."""

    name = "order_topic"

    def candidates(self, stream: DataFrame) -> DataFrame:
        return changelog.message_candidates(stream)


class OrderStateJob:
    """Every insert, update and delete merged into one current row per order id.

    Columns are masked before they are kept. The last change of an id counts; if
    it is a delete, the id leaves the table. A micro-batch rewrites the creation
    dates of the orders that it changes, so a longer trigger interval saves
    work where old orders change often.
    """

    def __init__(self, root: str, database: str = "shop"):
        self.table = PartedTable(f"{root}/state", STATE_SCHEMA, ("create_date",), ("id",))
        self.checkpoint = f"{root}/_checkpoint"
        self.database = database

    def handle(self, versions: DataFrame, batch_id: int) -> None:
        versions = persisted(versions)
        try:
            put_versions(self.table, str(batch_id), versions, ~F.col("deleted"))
        finally:
            versions.unpersist()

    def run(self, stream: DataFrame, available_now: bool = True):
        entries = changelog.select_entries(stream, self.database, ["order_info"])
        a = F.col("a")
        # Orders without a creation date share a partition.
        created = F.substring(F.coalesce(a["create_time"], F.lit("")), 1, 10)
        rows = changelog.order_changes(entries, self.database).where(F.col("id").isNotNull()).select(
            "id", *[a[c].alias(c) for c in changelog.STATE_COLUMNS if c != "id"],
            try_decimal(a["total_amount"]).alias("total_amount"), mask_phone(a["consignee_tel"]).alias("consignee_tel"), *POSITION,
            F.coalesce(F.col("event_type") == "DELETE", F.lit(False)).alias("deleted"),
            F.when(created.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), created).otherwise(F.lit("unknown")).alias("create_date"))
        return run_foreach_batch(last_versions(rows, [F.col("id")], F.col("create_date")), self.handle, self.checkpoint, "order_state",
                                 available_now, output_mode="update")

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return self.table.rows(spark).select(*changelog.STATE_COLUMNS, "total_amount", "consignee_tel", F.col("seq").alias("last_seq"))


RELAY_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                             T.StructField("value", T.StringType())])


class RelayJob:
    """Change-log relay: each inserted shop order row as one flat JSON message on the order topic.

    The topic is a growing table, and with ``kafka_servers`` the messages also
    go to the Kafka topic ``topic``. The stream's checkpoint makes a restart
    resume after the last published entry; a replayed batch overwrites what it
    wrote before.
    """

    def __init__(self, root: str, database: str = "shop", topic: str = "order", kafka_servers: str | None = None):
        self.table = f"{root}/topic"
        self.checkpoint = f"{root}/_checkpoint"
        self.database = database
        self.topic = topic
        self.kafka_servers = kafka_servers

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        messages = changelog.order_relay(batch, self.database)
        append_batch(messages, self.table, batch_id)
        if self.kafka_servers:
            kafka_publish(messages.select(F.lit(self.topic).alias("topic"), "value", F.get_json_object("value", "$.id").alias("key")),
                          self.kafka_servers)

    def run(self, stream: DataFrame, available_now: bool = True):
        return run_foreach_batch(inserted_orders(stream, self.database), self.handle, self.checkpoint, "relay", available_now)

    def published(self, spark: SparkSession) -> DataFrame:
        """The messages with their place in the change log; an entry that was delivered again counts once."""
        return appended(spark, self.table, RELAY_SCHEMA).drop(BATCH).dropDuplicates(POSITION)
