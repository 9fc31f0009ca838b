"""Chance that a device starts the app again in the coming week.

The model learns from the past alone: the history before the date is cut once
more, activity before that cut gives the features, and startups after it give
the labels. The same features at the date itself are then scored. They fade
with age, so that a shorter history for learning does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.timecols import date_ms
from shoppulse.operators import logs, scoring
from shoppulse.session import materialize

RETURN_DAYS = 7
#: Days after which activity counts by a factor of e less.
FADE_DAYS = [1.0, 3.0, 10.0]
FEATURES = [f"{kind}_{number}" for number in range(len(FADE_DAYS)) for kind in ("startups", "events", "days")] + ["recency"]
DAY_MS = 86_400_000


def daily_activity(requests: DataFrame) -> DataFrame:
    """Startups and events of each device and UTC day (``day``, since 1970), redeliveries included."""
    typed = logs.typed_logs(requests, dedup=False, columns=["mid", "ts"]).where(F.col("reason").isNull())
    day = F.floor(F.col("ts") / DAY_MS).alias("day")
    return typed.groupBy("mid", day).agg(F.count_if(F.col("topic") == logs.STARTUP).alias("startups"),
                                         F.count_if(F.col("topic") == logs.EVENT).alias("events"))


def activity_features(daily: DataFrame, cut: int) -> DataFrame:
    """Per device with activity before day ``cut``: sums that fade with age, and the inverse of the days since the last startup."""
    age = F.lit(cut) - F.col("day")
    sums = []
    for number, fade in enumerate(FADE_DAYS):
        weight = F.exp(-age / fade)
        started = (F.col("startups") > 0).cast("int")
        sums += [F.log1p(F.sum(weight * F.log1p("startups"))).alias(f"startups_{number}"),
                 F.log1p(F.sum(weight * F.log1p("events"))).alias(f"events_{number}"), F.sum(weight * started).alias(f"days_{number}")]
    silence = F.min(F.when(F.col("startups") > 0, age))
    return daily.where(F.col("day") < cut).groupBy("mid").agg(
        *sums, F.coalesce(1 / silence.cast("double"), F.lit(0.0)).alias("recency"))


def with_outcome(rows: DataFrame, daily: DataFrame, first: int, days: int) -> DataFrame:
    """``rows`` with ``label``: 1 where the device has a startup in the ``days`` days from ``first`` on."""
    back = daily.where(F.col("day").between(first, first + days - 1) & (F.col("startups") > 0)).select("mid").distinct()
    return rows.join(back.withColumn("label", F.lit(1.0)), "mid", "left").fillna(0.0, ["label"])


def device_return_score(requests: DataFrame, date: str) -> DataFrame:
    """``mid`` and ``score`` from 0 to 1 for every device with a valid log before ``date``.

    With less than two days of history, or where all devices or none came
    back, there is nothing to learn and every score is 0.5.
    """
    day = date_ms(date) // DAY_MS
    daily = materialize(daily_activity(requests.where(F.col("received_ms") < day * DAY_MS)))
    start = daily.agg(F.min("day")).first()[0]
    horizon = min(RETURN_DAYS, (day - start) // 2) if start is not None else 0
    now = activity_features(daily, day)
    if horizon:
        past = materialize(with_outcome(activity_features(daily, day - horizon), daily, day - horizon, horizon))
        if past.select("label").distinct().count() == 2:
            return scoring.score(scoring.fit(past, FEATURES), now)
    return now.select("mid", F.lit(0.5).alias("score"))


def return_roc_area(scores: DataFrame, requests: DataFrame, date: str) -> float | None:
    """ROC area of ``scores`` against the devices that did come back in the week from ``date`` on."""
    day = date_ms(date) // DAY_MS
    week = requests.where((F.col("received_ms") >= day * DAY_MS) & (F.col("received_ms") < (day + RETURN_DAYS) * DAY_MS))
    return scoring.roc_area(with_outcome(scores, daily_activity(week), day, RETURN_DAYS))
