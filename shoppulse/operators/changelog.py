"""Change-log (binlog) operators: filter, flatten, order rows, current state.

Entries repeat only as exact copies (same ``seq``). Filters on the envelope
columns are pushed into the Parquet scan; the row arrays are exploded once.
Per-key winners are picked with ``max`` over a struct led by (seq, pos), an
aggregate that combines partially on the map side, so a hot key is cheap and
a redelivered copy can never change the winner.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.text import (CREATE_TIME_PATTERN, mask_phone, matches, strict_amount,
                                      strict_decimal, strict_int, try_decimal)

ROWDATA = "ROWDATA"
ORDER_COLUMNS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                 "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                 "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
ORDER_TABLE_COLUMNS = ORDER_COLUMNS + ["create_date", "create_hour"]
STATE_COLUMNS = ["id", "order_status", "user_id", "province_id", "create_time", "operate_time", "tracking_no"]


def image_map(image: Column | str) -> Column:
    """``map<string,string>`` of a name/value image; the last pair of a repeated name wins."""
    image = F.col(image) if isinstance(image, str) else image
    named = F.filter(image, lambda p: p["name"].isNotNull())
    last = F.filter(named, lambda p, i: ~F.exists(F.slice(named, i + 2, F.size(named)),
                                                  lambda q: q["name"] == p["name"]))
    return F.when(image.isNull(), F.lit(None)).otherwise(F.map_from_entries(last))


def select_entries(entries: DataFrame, database: str | None = None, tables: Iterable[str] | None = None,
                   event_types: Iterable[str] | None = None) -> DataFrame:
    """Row-data entries of one database, some tables and some operations."""
    cond = F.col("entry_type") == F.lit(ROWDATA)
    if database is not None:
        cond = cond & (F.col("database") == F.lit(database))
    if tables is not None:
        cond = cond & F.col("table_name").isin(list(tables))
    if event_types is not None:
        cond = cond & F.col("event_type").isin(list(event_types))
    return entries.where(cond)


def change_rows(entries: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per element of ``rows``: seq, pos, envelope, before and after images as arrays."""
    out = (entries.select("seq", "execute_ms", "database", "table_name", "event_type",
                          F.posexplode("rows").alias("pos", "r"))
           .select("seq", F.col("pos").cast("int").alias("pos"), "execute_ms", "database", "table_name",
                   "event_type", F.col("r.before").alias("before"), F.col("r.after").alias("after")))
    if dedup:
        # Redelivered entries are exact copies, so their elements are equal rows.
        out = out.distinct()
    return out


def flatten(entries: DataFrame, database: str, tables: Iterable[str], event_types: Iterable[str]) -> DataFrame:
    """Generic flattening: before and after images as maps, one row per changed row."""
    rows = change_rows(select_entries(entries, database, tables, event_types))
    return rows.select("seq", "pos", "execute_ms", "table_name", "event_type",
                       image_map("before").alias("before"), image_map("after").alias("after"))


def order_relay(entries: DataFrame, database: str = "shop", table: str = "order_info") -> DataFrame:
    """Each inserted order row as one flat JSON object (null values as JSON null)."""
    rows = change_rows(select_entries(entries, database, [table], ["INSERT"]))
    return rows.select("seq", "pos", F.to_json(image_map("after")).alias("value"))


def column_inventory(entries: DataFrame) -> DataFrame:
    """Each column seen per database and table, with first and last appearance."""
    rows = change_rows(select_entries(entries))
    images = rows.select("seq", "execute_ms", "database", "table_name",
                         F.explode(F.array(
                             F.struct(F.lit(0).alias("side"), F.col("before").alias("img")),
                             F.struct(F.lit(1).alias("side"), F.col("after").alias("img")))).alias("x"))
    pairs = images.where(F.col("x.img").isNotNull()).select(
        "seq", "execute_ms", "database", "table_name", F.col("x.side").alias("side"),
        F.explode(image_map("x.img")).alias("column", "value"))
    return (pairs.groupBy("database", "table_name", "column")
            .agg(F.min("execute_ms").alias("first_ms"), F.max("execute_ms").alias("last_ms"),
                 F.count(F.lit(1)).alias("images"), F.count_if(F.col("value").isNull()).alias("null_values")))


def order_candidates(entries: DataFrame, database: str = "shop", dedup: bool = False,
                     more: Iterable[str] = ()) -> DataFrame:
    """Inserted order rows with every order column (and ``more`` columns) as text and a reject reason.

    The after image is mapped once.
    """
    rows = change_rows(select_entries(entries, database, ["order_info"], ["INSERT"]), dedup=dedup)
    a = F.col("a")
    return with_reason(rows.select("seq", "pos", image_map("after").alias("a"))
                       .select("seq", "pos", *[a[c].alias(c) for c in [*ORDER_COLUMNS, *more]]))


def message_candidates(messages: DataFrame) -> DataFrame:
    """The same from the relay's flat JSON messages: ``seq`` and ``pos`` give the place in the topic."""
    members = F.from_json("value", ",".join(f"{c} string" for c in ORDER_COLUMNS))
    return with_reason(messages.select("seq", "pos", members.alias("m")).select("seq", "pos", "m.*"))


def with_reason(typed: DataFrame) -> DataFrame:
    """Order texts with ``reason``, null for an order that can be stored.

    The row goes through a one-element ``inline`` so that filters on the reason
    are not pushed below it, which would make Spark read the texts twice.
    """
    reason = (F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("no_id"))
              .when(~matches("create_time", CREATE_TIME_PATTERN), F.lit("bad_create_time"))
              .when(F.col("total_amount").isNotNull() & strict_amount("total_amount").isNull(), F.lit("bad_amount")))
    return typed.select(F.inline(F.array(F.struct(*typed.columns, reason.alias("reason")))))


def order_rejects(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Rejected inserted orders: position, id and reason only, never the payload."""
    cand = order_candidates(entries, database)
    return (cand.where(F.col("reason").isNotNull())
            .select("seq", "pos", F.col("id").alias("order_id"), "reason")
            .dropDuplicates(["seq", "pos"]))


def to_order_table(accepted: DataFrame) -> DataFrame:
    """Typed, masked order rows with creation date and hour; other columns stay as they are."""
    rest = [c for c in accepted.columns if c not in ORDER_COLUMNS]
    return accepted.select(
        *[F.col(c) for c in ORDER_COLUMNS if c not in ("consignee_tel", "total_amount")],
        mask_phone("consignee_tel").alias("consignee_tel"),
        strict_amount("total_amount").alias("total_amount"),
        F.substring("create_time", 1, 10).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
        *rest,
    ).select(*ORDER_TABLE_COLUMNS, *rest)


def latest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the one with the largest ``order`` tuple (partial aggregation)."""
    rest = [c for c in rows.columns if c not in order and c != key]
    best = F.max_by(F.struct(*order, *rest), F.struct(*order)).alias("b")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"b.{c}").alias(c) for c in order + rest])


def order_table(entries: DataFrame, database: str = "shop", keep_position: bool = False,
                more: Iterable[str] = ()) -> DataFrame:
    """Accepted inserted orders, one per id (largest seq, pos), masked and typed, with ``more`` columns as text."""
    cand = order_candidates(entries, database, more=more).where(F.col("reason").isNull()).drop("reason")
    masked = to_order_table(cand)
    out = latest_per_key(masked, "id", ["seq", "pos"])
    cols = [*ORDER_TABLE_COLUMNS, *more, *(["seq", "pos"] if keep_position else [])]
    return out.select(*cols)


def order_changes(entries: DataFrame, database: str = "shop", table: str = "order_info") -> DataFrame:
    """Every change of a table: id from the after image, or the before image for a DELETE."""
    rows = change_rows(select_entries(entries, database, [table]), dedup=False)
    after = image_map("after")
    before = image_map("before")
    return rows.select("seq", "pos", "execute_ms", "event_type", after.alias("a"), before.alias("b")).select(
        "seq", "pos", "execute_ms", "event_type", "a",
        F.when(F.col("event_type") == "DELETE", F.col("b")["id"]).otherwise(F.col("a")["id"]).alias("id"))


def order_state(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Current row per order after every insert, update and delete; deleted ids are absent."""
    changes = order_changes(entries, database).where(F.col("id").isNotNull())
    last = latest_per_key(changes.select("id", "seq", "pos", "event_type", "a"), "id", ["seq", "pos"])
    return state_from_last(last)


def state_from_last(last: DataFrame) -> DataFrame:
    """Project the last change of each order into the current-state columns."""
    a = F.col("a")
    return (last.where(F.coalesce(F.col("event_type") != "DELETE", F.lit(True)))
            .select(F.col("id"), *[a[c].alias(c) for c in STATE_COLUMNS if c != "id"],
                    try_decimal(a["total_amount"]).alias("total_amount"),
                    mask_phone(a["consignee_tel"]).alias("consignee_tel"),
                    F.col("seq").alias("last_seq")))


def order_history(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Every state of every order with the time from which and until which it held.

    A deletion ends the state before it and has no row of its own.
    """
    a = F.col("a")
    changes = (order_changes(entries, database).where(F.col("id").isNotNull())
               .select("id", "seq", "pos", a["order_status"].alias("order_status"), try_decimal(a["total_amount"]).alias("total_amount"),
                       F.col("execute_ms").alias("valid_from_ms"), "event_type").distinct())
    following = F.lead("valid_from_ms").over(Window.partitionBy("id").orderBy("seq", "pos"))
    return (changes.withColumn("valid_to_ms", following)
            .where(F.coalesce(F.col("event_type") != "DELETE", F.lit(True))).drop("event_type"))


def order_outcomes(entries: DataFrame, database: str = "shop") -> DataFrame:
    """What became of each order by its last change: 'deleted', 'cancelled', 'shipped' or 'open'."""
    changes = order_changes(entries, database).where(F.col("id").isNotNull())
    last = latest_per_key(changes.select("id", "seq", "pos", "event_type", F.col("a")["order_status"].alias("status")), "id", ["seq", "pos"])
    return last.select("id", F.when(F.col("event_type") == "DELETE", "deleted").when(F.col("status") == "1003", "cancelled")
                       .when(F.col("status").isin("1004", "1005"), "shipped").otherwise("open").alias("outcome"))


def cancellation_daily(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Per creation date: orders and revenue at creation, and the part that was cancelled or deleted afterwards."""
    cancelled = (F.col("event_type") == "UPDATE") & (F.col("a")["order_status"] == "1003")
    lost = (order_changes(entries, database).where((F.col("event_type") == "DELETE") | cancelled)
            .groupBy("id").agg(F.max("seq").alias("lost_seq")))
    orders = order_table(entries, database, keep_position=True).select("id", "create_date", "total_amount", "seq")
    amount, is_lost = F.coalesce("total_amount", F.lit(0)), F.coalesce(F.col("lost_seq") > F.col("seq"), F.lit(False))
    return orders.join(lost, "id", "left").groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(amount).cast("decimal(38,2)").alias("amount"),
        F.count_if(is_lost).alias("lost_orders"), F.sum(F.when(is_lost, amount).otherwise(0)).cast("decimal(38,2)").alias("lost_amount"))


def alerted_orders_daily(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per creation date: orders, revenue and discounts, and the part from accounts that an alert had named before.

    ``orders`` has ``coupon_reduce_amount`` as text, ``accounts`` the time
    ``first_ts`` of each account's first alert.
    """
    created = F.unix_millis(F.try_to_timestamp(F.concat("create_time", F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss xx")))
    known = accounts.select(F.col("uid").alias("user_id"), "first_ts")
    rows = (orders.select("create_date", "user_id", created.alias("created_ms"), F.coalesce("total_amount", F.lit(0)).alias("amount"),
                          F.coalesce(strict_amount("coupon_reduce_amount"), F.lit(0)).alias("discount"))
            .join(known, "user_id", "left").withColumn("alerted", F.coalesce(F.col("first_ts") <= F.col("created_ms"), F.lit(False))))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")
    return rows.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"), total("amount").alias("amount"), total("discount").alias("discount"),
        F.count_if("alerted").alias("alerted_orders"),
        *[total(F.when(F.col("alerted"), F.col(c))).alias(f"alerted_{c}") for c in ("amount", "discount")])


def order_status_funnel(orders: DataFrame, entries: DataFrame, database: str = "shop") -> DataFrame:
    """Per creation date: orders ever paid, cancelled, shipped, completed or deleted.

    ``entries`` should be the order-table entries only, computed once when
    ``orders`` is derived from them too.
    """
    changes = order_changes(entries, database).where(F.col("id").isNotNull())
    status = F.col("a")["order_status"]
    upsert = F.col("event_type").isin("INSERT", "UPDATE")
    flags = changes.groupBy("id").agg(
        F.max(upsert & (status == "1002")).alias("paid"),
        F.max(upsert & (status == "1003")).alias("cancelled"),
        F.max(upsert & (status == "1004")).alias("shipped"),
        F.max(upsert & (status == "1005")).alias("completed"),
        F.max(F.col("event_type") == "DELETE").alias("deleted"))
    joined = orders.select("id", "create_date").join(flags, "id", "left")
    return joined.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("created"),
        *[F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c)
          for c in ("paid", "cancelled", "shipped", "completed", "deleted")])


def user_state(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Current buyer profile per account after inserts, updates and deletes."""
    changes = order_changes(entries, database, table="user_info").where(F.col("id").isNotNull())
    last = latest_per_key(changes.select("id", "seq", "pos", "event_type", "a"), "id", ["seq", "pos"])
    a = F.col("a")
    return (last.where(F.coalesce(F.col("event_type") != "DELETE", F.lit(True)))
            .select("id", a["login_name"].alias("login_name"), strict_int(a["user_level"]).alias("user_level"),
                    a["birthday"].alias("birthday"), a["gender"].alias("gender")))


def user_changes(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Every change of a buyer profile with its position; ``deleted`` marks removals."""
    changes = order_changes(entries, database, table="user_info").where(F.col("id").isNotNull())
    a = F.col("a")
    return changes.select("id", strict_int(a["user_level"]).alias("user_level"), a["birthday"].alias("birthday"),
                          a["gender"].alias("gender"), "seq", "pos",
                          F.coalesce(F.col("event_type") == "DELETE", F.lit(False)).alias("deleted"))


def inserted_lines(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Every inserted order line with its position; price and units are null where they are no plain numbers."""
    rows = change_rows(select_entries(entries, database, ["order_detail"], ["INSERT"]), dedup=False)
    a = F.col("a")
    return rows.select("seq", "pos", image_map("after").alias("a")).where(a["id"].isNotNull()).select(
        *[a[c].alias(c) for c in ("id", "order_id", "sku_id", "sku_name")],
        strict_amount(a["order_price"]).alias("sku_price"), strict_int(a["sku_num"], "long").alias("sku_num"), "seq", "pos")


def detail_units_by_sku(entries: DataFrame, database: str = "shop") -> DataFrame:
    """Units and revenue per product and creation day from inserted order lines."""
    rows = change_rows(select_entries(entries, database, ["order_detail"], ["INSERT"]), dedup=False)
    a = image_map("after")
    lines = rows.select("seq", "pos", a.alias("a")).select(
        "seq", "pos", F.col("a")["id"].alias("id"), F.col("a")["sku_id"].alias("sku_id"),
        F.col("a")["sku_num"].alias("sku_num_text"), F.col("a")["order_price"].alias("price_text"),
        F.col("a")["create_time"].alias("create_time")).where(F.col("id").isNotNull())
    last = latest_per_key(lines, "id", ["seq", "pos"])
    num = strict_int("sku_num_text", "long")
    price = strict_decimal("price_text", 24, 6)
    ok = last.where(num.isNotNull() & price.isNotNull() & (F.length("create_time") >= 10))
    return (ok.groupBy(F.substring("create_time", 1, 10).alias("create_date"), "sku_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(num).alias("units"),
                 F.sum(price * num).cast("decimal(38,2)").alias("amount")))
