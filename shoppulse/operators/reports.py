"""Dashboard responses over the serving tables: headline, hourly chart, forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.timecols import check_date, previous_date

# Headline rows in display order: (id, label shown on the dashboard).
HEADLINES = [("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "新增交易额")]
METRICS = ("dau", "order_amount")
MONEY = "decimal(38,2)"


def realtime_total(dau: DataFrame, first_seen: DataFrame, orders: DataFrame, date: str) -> DataFrame:
    """Three ordered rows (pos, id, name, value) for one date; 0 when there is no data.

    Each serving table is read for ``date`` only (partition pruning).
    """
    check_date(date)
    d = F.lit(date)
    dau_n = dau.where(F.col("log_date") == d).agg(F.count(F.lit(1)).cast(MONEY)).scalar()
    new_n = first_seen.where(F.col("first_date") == d).agg(F.count(F.lit(1)).cast(MONEY)).scalar()
    amount = orders.where(F.col("create_date") == d).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY)).scalar()
    values = {"dau": dau_n, "new_mid": new_n, "order_amount": amount}
    rows = F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.lit(k).alias("id"), F.lit(name).alias("name"),
                              values[k].alias("value")) for i, (k, name) in enumerate(HEADLINES)])
    return (dau.sparkSession.range(1).select(F.inline(rows))
            .select(F.col("pos").cast("int").alias("pos"), "id", "name", F.col("value").cast(MONEY).alias("value")))


def realtime_total_json(total_rows: DataFrame) -> DataFrame:
    """The headline rows as one JSON array in display order."""
    items = F.transform(F.array_sort(F.collect_list(F.struct("pos", "id", "name", "value"))),
                        lambda r: F.struct(r["id"].alias("id"), r["name"].alias("name"), r["value"].alias("value")))
    return total_rows.agg(F.to_json(items).alias("json"))


def _hourly(dau: DataFrame, orders: DataFrame, days: list[str]) -> DataFrame:
    """(metric, day, hour, value) rows for the given days; one scan of each table."""
    dau_h = (dau.where(F.col("log_date").isin(days))
             .groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
             .agg(F.count(F.lit(1)).cast(MONEY).alias("value")).withColumn("metric", F.lit("dau")))
    amt_h = (orders.where(F.col("create_date").isin(days))
             .groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
             .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("value"))
             .withColumn("metric", F.lit("order_amount")))
    return dau_h.unionByName(amt_h)


def realtime_hour(dau: DataFrame, orders: DataFrame, date: str, metrics=METRICS) -> DataFrame:
    """48 rows: per metric and hour '00'..'23', today's and yesterday's values (0 when none)."""
    check_date(date)
    for m in metrics:
        if m not in METRICS:
            raise ValueError(f"unknown metric {m!r}")
    yday = previous_date(date)
    h = _hourly(dau, orders, [date, yday]).where(F.col("metric").isin(list(metrics)))
    per = h.groupBy("metric", "hour").agg(
        F.sum(F.when(F.col("day") == date, F.col("value"))).alias("today"),
        F.sum(F.when(F.col("day") == yday, F.col("value"))).alias("yesterday"))
    spine = (dau.sparkSession.range(1)
             .select(F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
             .select("metric", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
             .select("metric", F.lpad(F.col("h").cast("string"), 2, "0").alias("hour")))
    return (spine.join(per, ["metric", "hour"], "left")
            .select("metric", "hour", F.coalesce("today", F.lit(0)).cast(MONEY).alias("today"),
                    F.coalesce("yesterday", F.lit(0)).cast(MONEY).alias("yesterday")))


def realtime_hour_json(dau: DataFrame, orders: DataFrame, date: str) -> DataFrame:
    """Per metric: {"today": {HH: v}, "yesterday": {HH: v}} with only hours that have rows."""
    check_date(date)
    yday = previous_date(date)
    h = _hourly(dau, orders, [date, yday])
    entries = h

    def day_map(day: str):
        return F.map_from_entries(F.array_sort(F.collect_list(
            F.when(F.col("day") == day, F.struct("hour", "value")))))

    per = entries.groupBy("metric").agg(day_map(date).alias("today"), day_map(yday).alias("yesterday"))
    spine = dau.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"))
    empty = F.create_map().cast("map<string,decimal(38,2)>")
    doc = F.struct(F.coalesce("today", empty).alias("today"), F.coalesce("yesterday", empty).alias("yesterday"))
    return spine.join(per, "metric", "left").select(
        "metric", F.to_json(doc).alias("json"))


def headline_daily(dau: DataFrame, first_seen: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date with a startup or an order: active devices, new devices, orders and revenue, 0 for what it lacks."""
    figures = {"dau": "long", "new_devices": "long", "orders": "long", "amount": MONEY}
    parts = [dau.groupBy(F.col("log_date").alias("report_date")).agg(F.count(F.lit(1)).alias("dau")),
             first_seen.groupBy(F.col("first_date").alias("report_date")).agg(F.count(F.lit(1)).alias("new_devices")),
             orders.groupBy(F.col("create_date").alias("report_date")).agg(
                 F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.groupBy("report_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in figures.items()])


def hourly_revenue_forecast(orders: DataFrame, half_life_days: float = 7) -> DataFrame:
    """Next day's revenue per hour: the mean of that hour over all days, recent days counting more.

    A day's weight halves every ``half_life_days``. Hours without orders count
    as 0, so a sparse hour is not overstated. The forecast day follows the
    last creation date in the table. Orders with an impossible date, such as
    30 February, are left out.
    """
    orders = orders.withColumn("day", F.col("create_date").try_cast("date")).where("day is not null")
    hourly = orders.select("day", F.col("create_hour").alias("hour"), "total_amount").groupBy(
        "day", "hour").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("amount"))
    span = orders.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    decay = 0.5 ** (1 / half_life_days)
    days = F.datediff("last", "first") + 1
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    spine = span.where("last is not null").select("last", days.alias("history_days"), F.explode(hours).alias("hour"))
    weight = F.pow(F.lit(decay), F.datediff("last", "day"))
    # The weights of all days, with or without orders, add up to this.
    total = (1 - F.pow(F.lit(decay), F.col("history_days"))) / (1 - decay)
    return (spine.join(hourly, "hour", "left").groupBy("last", "history_days", "hour")
            .agg(F.sum(F.col("amount") * weight).alias("weighted"), F.count("amount").alias("days_with_orders"))
            .select(F.date_add("last", 1).cast("string").alias("forecast_date"), "hour",
                    (F.coalesce("weighted", F.lit(0)) / total).cast(MONEY).alias("forecast"), "days_with_orders", "history_days"))
