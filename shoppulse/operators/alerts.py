"""Coupon-abuse alerts over sliding event-time windows.

A window is [end - 300 s, end) for every end on a 5 s grid, so each event lies
in 60 windows. Instead of copying every event 60 times, events are first
aggregated into 5 s panes per device (a partial aggregate). Qualification
(distinct coupon accounts, clicks) is a sweep: each account's presence becomes
merged coverage intervals of window ends, and per-device prefix sums of the
interval markers give runs of qualifying windows. Only the chosen windows
gather their account and action lists, from the two five-minute blocks of panes
that they touch. Work therefore grows with events plus output, not with 60 x events, and
every grouping key includes a pane, block or window, so a device that sends a
large share of the traffic is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.timecols import utc_date
from shoppulse.session import materialize

WINDOW_MS = 300_000
SLIDE_MS = 5_000
MIN_ACCOUNTS = 3
COUPON = "coupon"
CLICK = "clickItem"


def piece_columns(actions: bool = True) -> list[Column]:
    """Coupon accounts and items, clicks and, with ``actions``, the timed action list of a group of events."""
    coupon = F.col("evid") == F.lit(COUPON)
    columns = [F.collect_set(F.when(coupon, F.col("uid"))).alias("cu"), F.collect_set(F.when(coupon, F.col("itemid"))).alias("ci"),
               F.count_if(F.coalesce(F.col("evid") == F.lit(CLICK), F.lit(False))).alias("clicks")]
    if actions:
        columns.append(F.collect_list(F.when(F.col("evid").isNotNull(), F.struct("ts", "req_id", "evid"))).alias("evs"))
    return columns


def panes(events: DataFrame, slide_ms: int = SLIDE_MS, actions: bool = True) -> DataFrame:
    """Per (mid, pane): coupon accounts and items, clicks and, with ``actions``, the timed action list.

    ``events`` has mid, uid, itemid, evid, ts (event time, ms) and req_id. Only
    the action list needs it to have one row per delivery.
    """
    return events.groupBy("mid", F.floor(F.col("ts") / F.lit(slide_ms)).cast("long").alias("pane")).agg(*piece_columns(actions))


def last_window(around: DataFrame, minute: Column) -> DataFrame:
    """The last qualifying window that ends in a minute (its start in ms), from all ``pieces`` that such windows can hold."""
    inside = lambda end: F.filter("pieces", lambda p: (p["start"] >= end - WINDOW_MS) & (p["start"] < end))
    accounts = lambda pieces: F.size(F.array_distinct(F.flatten(F.transform(pieces, lambda p: p["cu"]))))
    qualifies = lambda end: (accounts(inside(end)) >= MIN_ACCOUNTS) & ~F.exists(inside(end), lambda p: p["clicks"] > 0)
    ends = F.filter(F.sequence(minute, minute + 60_000 - SLIDE_MS, F.lit(SLIDE_MS).cast("long")), qualifies)
    # Most groups have too few accounts for any window.
    last = F.when(accounts(F.col("pieces")) >= MIN_ACCOUNTS, F.array_max(ends))
    chosen = around.select("mid", "pieces", last.alias("window_end")).where("window_end is not null")
    return (chosen.select("mid", "window_end", inside(F.col("window_end")).alias("ps"))
            .select("mid", "window_end", F.array_sort(F.array_distinct(F.flatten("ps.cu"))).alias("uids"),
                    F.array_sort(F.array_distinct(F.flatten("ps.ci"))).alias("item_ids"),
                    F.transform(F.array_sort(F.flatten("ps.evs")), lambda e: e["evid"]).alias("events")))


def _coverage_markers(presence: DataFrame, keys: list[str], span: int, delta: str) -> DataFrame:
    """+1/-1 markers of the merged window coverage of each key's presence panes.

    A presence at pane p covers window ends p+1 .. p+span. Per key, a presence
    starts a merged interval when no presence lies in the span before it, and
    ends one when none lies in the span after it; the interval's coverage
    gains +1 at start+1 and loses it at end+span+1. Each test only looks at
    the presence's own block of ``span`` panes and the two neighbouring
    blocks (arrays of at most ``span`` panes), so no key is ever scanned as a
    whole.
    """
    blocks = (presence.withColumn("blk", F.floor(F.col("pane") / F.lit(span)).cast("long"))
              .groupBy(*keys, "blk").agg(F.array_sort(F.collect_set("pane")).alias("arr")))
    prev = blocks.select(*keys, (F.col("blk") + 1).alias("blk"), F.col("arr").alias("prev_arr"))
    nxt = blocks.select(*keys, (F.col("blk") - 1).alias("blk"), F.col("arr").alias("next_arr"))
    near = blocks.join(prev, keys + ["blk"], "left").join(nxt, keys + ["blk"], "left")
    before = F.concat(F.coalesce("prev_arr", F.array().cast("array<bigint>")), F.col("arr"))
    after = F.concat(F.col("arr"), F.coalesce("next_arr", F.array().cast("array<bigint>")))
    rows = near.select(*keys, before.alias("before"), after.alias("after"), F.explode("arr").alias("p"))
    starts = ~F.exists("before", lambda q: (q < F.col("p")) & (q >= F.col("p") - span))
    ends = ~F.exists("after", lambda q: (q > F.col("p")) & (q <= F.col("p") + span))
    marks = F.concat(
        F.when(starts, F.array(F.struct((F.col("p") + 1).alias("pos"), F.lit(1).alias("d"))))
        .otherwise(F.array().cast("array<struct<pos:bigint,d:int>>")),
        F.when(ends, F.array(F.struct((F.col("p") + span + 1).alias("pos"), F.lit(-1).alias("d"))))
        .otherwise(F.array().cast("array<struct<pos:bigint,d:int>>")))
    return rows.select("mid", F.inline(marks)).select("mid", "pos", F.col("d").alias(delta))


def qualifying_segments(pane_rows: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                        min_accounts: int = MIN_ACCOUNTS, block: int = 720) -> DataFrame:
    """(mid, first_end, last_end) runs of window-end panes that qualify.

    Distinct coupon accounts per window = sum of the accounts' coverage
    markers up to the window end; clicks likewise. The running sums are
    prefix sums per device computed in blocks of ``block`` panes (a window per
    block, plus the totals of earlier blocks), so a device with a large share
    of all events is still split into bounded pieces. Between two consecutive
    marker positions the counts are constant, giving segments.
    """
    span = window_ms // slide_ms
    accounts = _coverage_markers(
        pane_rows.select("mid", "pane", F.explode("cu").alias("uid")), ["mid", "uid"], span, "da")
    clicks = _coverage_markers(pane_rows.where(F.col("clicks") > 0).select("mid", "pane"), ["mid"], span, "dc")
    marks = (accounts.withColumn("dc", F.lit(0)).unionByName(clicks.withColumn("da", F.lit(0)))
             .groupBy("mid", "pos").agg(F.sum("da").alias("da"), F.sum("dc").alias("dc"))
             .withColumn("b", F.floor(F.col("pos") / F.lit(block)).cast("long")))
    totals = marks.groupBy("mid", "b").agg(F.sum("da").alias("ta"), F.sum("dc").alias("tc"),
                                           F.min("pos").alias("first_pos"))
    per_mid = Window.partitionBy("mid").orderBy("b")
    earlier = per_mid.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("mid", "b",
                          F.coalesce(F.sum("ta").over(earlier), F.lit(0)).alias("ca"),
                          F.coalesce(F.sum("tc").over(earlier), F.lit(0)).alias("cc"),
                          F.lead("first_pos").over(per_mid).alias("next_block_pos"))
    in_block = Window.partitionBy("mid", "b").orderBy("pos")
    running = in_block.rowsBetween(Window.unboundedPreceding, 0)
    seg = (marks.join(carry, ["mid", "b"])
           .select("mid", "pos",
                   (F.col("ca") + F.sum("da").over(running)).alias("acc"),
                   (F.col("cc") + F.sum("dc").over(running)).alias("clk"),
                   F.coalesce(F.lead("pos").over(in_block), F.col("next_block_pos")).alias("next_pos")))
    return (seg.where((F.col("acc") >= min_accounts) & (F.col("clk") == 0) & F.col("next_pos").isNotNull())
            .select("mid", F.col("pos").alias("first_end"), (F.col("next_pos") - 1).alias("last_end")))


def qualifying_windows(pane_rows: DataFrame, **kw) -> DataFrame:
    """(mid, end_pane) of every window with enough coupon accounts and no click."""
    segs = qualifying_segments(pane_rows, **kw)
    return segs.select("mid", F.explode(F.sequence("first_end", "last_end")).alias("end_pane"))


def last_window_per_minute(segments: DataFrame, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per device and minute of the window end, the qualifying window with the largest end.

    Works on segments: each minute a segment touches contributes the last
    end pane of the segment inside that minute.
    """
    per_minute = 60_000 // slide_ms
    minutes = F.sequence(F.floor(F.col("first_end") / per_minute).cast("long"),
                         F.floor(F.col("last_end") / per_minute).cast("long"))
    return (segments.select("mid", "last_end", F.explode(minutes).alias("minute"))
            .select("mid", "minute", F.least(F.col("last_end"), F.col("minute") * per_minute + per_minute - 1)
                    .alias("end_pane"))
            .groupBy("mid", "minute").agg(F.max("end_pane").alias("end_pane"))
            .select("mid", "end_pane"))


def window_details(windows: DataFrame, pane_rows: DataFrame, window_ms: int = WINDOW_MS,
                   slide_ms: int = SLIDE_MS) -> DataFrame:
    """Attach sorted accounts, coupon items and, where the panes have them, the time-ordered actions to chosen windows.

    Few panes lie near a chosen window; the others are dropped before any list is copied or shuffled.
    """
    span = window_ms // slide_ms
    # A window lies in the block of its first pane and the next one, so each pane is filed under both.
    block = F.floor(F.col("pane") / F.lit(span)).cast("long")
    lists = [c for c in ("cu", "ci", "evs") if c in pane_rows.columns]
    first = F.col("end_pane") - F.lit(span)
    chosen = materialize(windows.withColumn("blk", F.floor(first / F.lit(span)).cast("long")))
    blocks = (pane_rows.select("mid", F.explode(F.array(block - 1, block)).alias("blk"), F.struct("pane", *lists).alias("p"))
              .join(chosen.select("mid", "blk"), ["mid", "blk"], "left_semi")
              .groupBy("mid", "blk").agg(F.collect_list("p").alias("ps")))
    found = (chosen.join(blocks, ["mid", "blk"])
             .select("mid", (F.col("end_pane") * F.lit(slide_ms)).alias("window_end"),
                     F.filter("ps", lambda p: (p["pane"] >= first) & (p["pane"] < F.col("end_pane"))).alias("ps"))
             .withColumn("uids", F.array_sort(F.array_distinct(F.flatten("ps.cu")))))
    actions = [F.transform(F.array_sort(F.flatten("ps.evs")), lambda e: e["evid"]).alias("events")] if "evs" in lists else []
    return found.select("mid", "window_end", F.size("uids").cast("long").alias("accounts"), "uids",
                        F.array_sort(F.array_distinct(F.flatten("ps.ci"))).alias("item_ids"), *actions)


def alert_windows(events: DataFrame, **kw) -> DataFrame:
    """Every qualifying (mid, window_end) with its accounts, items and actions.

    The pane summaries feed both the qualification and the detail join, so
    they are materialised once (the raw events are read and parsed once).
    """
    p = materialize(panes(events))
    return window_details(qualifying_windows(p, **kw), p)


def alerts(events: DataFrame, actions: bool = True) -> DataFrame:
    """At most one alert per device and minute: the last qualifying window of the minute. Reports can do without its ``actions``."""
    p = materialize(panes(events, actions=actions))
    chosen = last_window_per_minute(qualifying_segments(p))
    return to_alert_rows(window_details(chosen, p))


def to_alert_rows(windows: DataFrame) -> DataFrame:
    """Alert documents keyed by ``mid_minute``."""
    minute = F.floor(F.col("window_end") / F.lit(60_000)).cast("long")
    lists = [c for c in ("uids", "item_ids", "events") if c in windows.columns]
    return windows.select(F.concat_ws("_", "mid", minute.cast("string")).alias("alert_id"), "mid", *lists, F.col("window_end").alias("ts"))


def alert_daily_summary(alert_rows: DataFrame) -> DataFrame:
    """Per UTC day (of ts - 1): alerts, devices, accounts, and the device alerted most."""
    from shoppulse.operators.ranking import top_n

    day = alert_rows.withColumn("alert_date", utc_date(F.col("ts") - 1))
    base = day.groupBy("alert_date").agg(F.count(F.lit(1)).alias("alerts"),
                                         F.count_distinct("mid").alias("devices"))
    accounts = (day.select("alert_date", F.explode("uids").alias("uid"))
                .groupBy("alert_date").agg(F.count_distinct("uid").alias("accounts")))
    per_mid = day.groupBy("alert_date", "mid").agg(F.count(F.lit(1)).alias("top_alerts"))
    top = top_n(per_mid, ["alert_date"], [F.col("top_alerts").desc(), F.col("mid").asc()], 1) \
        .select("alert_date", F.col("mid").alias("top_mid"), "top_alerts")
    return (base.join(accounts, "alert_date", "left").join(top, "alert_date")
            .select("alert_date", "alerts", "devices", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
                    "top_mid", "top_alerts"))


def alert_device_ranking(alert_rows: DataFrame, n: int = 20) -> DataFrame:
    """Devices with the most alert minutes, ranks 1..n."""
    from shoppulse.operators.ranking import top_n

    per = alert_rows.groupBy("mid").agg(F.count(F.lit(1)).alias("alerts"), F.min("ts").alias("first_ts"),
                                        F.max("ts").alias("last_ts"))
    acc = (alert_rows.select("mid", F.explode("uids").alias("uid")).groupBy("mid")
           .agg(F.count_distinct("uid").alias("accounts")))
    ranked = top_n(per, [], [F.col("alerts").desc(), F.col("mid").asc()], n)
    return (ranked.join(acc, "mid", "left")
            .select("rank", "mid", "alerts", "first_ts", "last_ts",
                    F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")))


def coupon_abuse_accounts(alert_rows: DataFrame) -> DataFrame:
    """Accounts appearing in alerts, with their alerts, devices and time span."""
    return (alert_rows.select("alert_id", "mid", "ts", F.explode("uids").alias("uid"))
            .groupBy("uid").agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices"),
                                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Each reviewed device's latest review (largest reviewed_ms, then review_id)."""
    return (reviews.groupBy("mid")
            .agg(F.max_by("verdict", F.struct("reviewed_ms", "review_id")).alias("verdict")))


def alert_review_outcomes(alert_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed devices by latest verdict, alerted or not."""
    alerted = alert_rows.select("mid").distinct().withColumn("alerted", F.lit(True))
    v = latest_verdicts(reviews).join(alerted, "mid", "left")
    return (v.groupBy("verdict").agg(F.count(F.lit(1)).alias("devices"),
                                     F.count_if(F.coalesce("alerted", F.lit(False))).alias("alerted"))
            .withColumn("not_alerted", F.col("devices") - F.col("alerted")))


def shared_device_accounts_daily(events: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Per UTC day, devices where three or more accounts took coupons."""
    coupon = F.col("evid") == F.lit(COUPON)
    out = events.groupBy("log_date", "mid").agg(
        F.count_distinct(F.when(coupon, F.col("uid"))).alias("accounts"),
        F.count_if(F.coalesce(coupon, F.lit(False))).alias("coupons"),
        F.count_if(F.coalesce(F.col("evid") == F.lit(CLICK), F.lit(False))).alias("clicks"),
        F.count(F.lit(1)).alias("events"))
    return out.where(F.col("accounts") >= min_accounts).select("log_date", "mid", "accounts", "coupons", "clicks", "events")


def coupon_items_top_daily(events: DataFrame, n: int = 10) -> DataFrame:
    """The n items most taken as coupons each UTC day."""
    from shoppulse.operators.ranking import top_n

    per = (events.where((F.col("evid") == F.lit(COUPON)) & F.col("itemid").isNotNull())
           .groupBy("log_date", "itemid")
           .agg(F.count(F.lit(1)).alias("coupons"), F.count_distinct("uid").alias("accounts")))
    return top_n(per, ["log_date"], [F.col("coupons").desc(), F.col("itemid").asc()], n) \
        .select("log_date", "rank", "itemid", "coupons", "accounts")


def heavy_hitter_items(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Items taking more than ``share`` of all coupon events, with their counts.

    Counts are exact (a partially aggregated group-by: one small row per item
    and task), which satisfies any heavy-hitter error bound; the threshold is
    a count of all coupon events.
    """
    coupons = events.where((F.col("evid") == F.lit(COUPON)) & F.col("itemid").isNotNull())
    per = coupons.groupBy("itemid").agg(F.count(F.lit(1)).alias("est"))
    total = coupons.agg(F.count(F.lit(1))).scalar()
    return per.where(F.col("est") > total * F.lit(share))


def repeat_devices(alert_rows: DataFrame) -> DataFrame:
    """Each alert day of a device but its first, with the day before it and the accounts alerted on both.

    A day is the UTC date of ``ts - 1``, the last moment inside the window.
    """
    days = (alert_rows.select("mid", utc_date(F.col("ts") - 1).alias("alert_date"), F.explode_outer("uids").alias("uid"))
            .groupBy("mid", "alert_date").agg(F.collect_set("uid").alias("uids")))
    before = Window.partitionBy("mid").orderBy("alert_date")
    return (days.withColumn("prev_date", F.lag("alert_date").over(before)).withColumn("prev_uids", F.lag("uids").over(before))
            .where(F.col("prev_date").isNotNull())
            .select("mid", "alert_date", "prev_date", F.datediff(F.to_date("alert_date"), F.to_date("prev_date")).alias("gap_days"),
                    F.array_sort(F.array_intersect("uids", "prev_uids")).alias("shared_uids")))
