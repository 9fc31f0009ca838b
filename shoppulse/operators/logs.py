"""Typing of raw app-log deliveries: startups, events and rejects.

One pass parses each body into a VARIANT and reads the members the jobs use.
Deliveries repeat only as exact copies (same ``req_id``), so de-duplication
happens after projection, on narrow rows, where it costs one shuffle keyed by
``req_id`` (evenly spread, never skewed by a hot device).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import jsoncols as J
from shoppulse.functions.timecols import utc_date, utc_hour

STARTUP = "startup"
EVENT = "event"

STARTUP_COLUMNS = ["req_id", "mid", "uid", "appid", "area", "os", "ch", "type", "vs",
                   "ts", "log_date", "log_hour"]
EVENT_COLUMNS = ["req_id", "mid", "uid", "appid", "area", "os", "ch", "type", "evid",
                 "pgid", "npgid", "itemid", "ts", "log_date", "log_hour"]
REJECT_COLUMNS = ["req_id", "received_ms", "collector", "reason", "log_string"]


def _text(v: Column, name: str) -> Column:
    return J.member_text(v, name)


MEMBERS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "evid", "pgid", "npgid", "itemid"]


def typed_logs(requests: DataFrame, dedup: bool = True, keep_body: bool = False,
               client_ts: bool = False, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per delivery with its verdict and typed members.

    ``columns`` names what the caller reads besides ``req_id``, ``reason`` and
    ``topic``; nothing else is then read from the bodies or shuffled.

    ``reason`` is null for a valid log, 'malformed' when the body is not a JSON
    object, and 'no_mid' when ``mid`` is absent, null, not a string or empty.
    ``topic`` is 'startup' exactly when member ``type`` is the string 'startup'.
    ``ts`` is the receive time; the client's ``ts`` is ignored.

    Each body is parsed once: the VARIANT is its own column, all members are
    read by one cast to a struct of strings (JSON numbers become their
    digits), and only ``mid`` also needs its JSON kind. With ``client_ts`` the
    row also carries the client's ``ts`` when it is a JSON number. The typed row is
    emitted through a one-element ``inline`` so that later filters are not
    pushed below it, which would make Spark parse the body a second time.
    """
    body = ["log_string"] if keep_body else []
    members = [m for m in MEMBERS if columns is None or m in {"mid", "type", *columns}]
    parsed = requests.select("req_id", "received_ms", "collector", "log_string",
                             J.parse("log_string").alias("_v"))
    v = F.col("_v")
    m = J.read(v, "", "struct<" + ",".join(f"{m}:string" for m in members) + ">")
    body_ok = J.is_object("log_string", v)
    mid_ok = J.is_string(J.member(v, "mid"))
    extra = []
    if client_ts:
        ts_value = J.member(v, "ts")
        extra = [F.when(J.is_number(ts_value), J.read(v, ".ts", "double")).alias("client_ts")]
    typed = parsed.select(
        "req_id", "received_ms", "collector", *body, body_ok.alias("_obj"), mid_ok.alias("_mid_str"),
        m.alias("_m"), *extra)
    verdict = [
        F.col("req_id"),
        F.when(~F.col("_obj"), F.lit("malformed"))
        .when(~F.coalesce(F.col("_mid_str") & (F.col("_m.mid") != F.lit("")), F.lit(False)), F.lit("no_mid"))
        .alias("reason"),
        F.when(F.coalesce(F.col("_m.type") == F.lit(STARTUP), F.lit(False)), F.lit(STARTUP))
        .otherwise(F.lit(EVENT)).alias("topic"),
    ]
    other = {
        "received_ms": F.col("received_ms"),
        "collector": F.col("collector"),
        **{c: F.nullif(F.col(f"_m.{c}"), F.lit("")) if c == "uid" else F.col(f"_m.{c}") for c in members},
        "ts": F.col("received_ms"),
        "log_date": utc_date("received_ms"),
        "log_hour": utc_hour("received_ms"),
    }
    out = typed.select(F.inline(F.array(F.struct(
        *verdict, *[value.alias(c) for c, value in other.items() if columns is None or c in columns],
        *body, *(["client_ts"] if client_ts else [])))))
    if dedup:
        # Redeliveries are exact copies, so their typed rows are equal: a hash
        # distinct (partial on the map side) removes them.
        out = out.distinct()
    return out


def startups_of(typed: DataFrame) -> DataFrame:
    """Valid startup logs, with those startup-table columns that ``typed`` has."""
    return typed.where(F.col("reason").isNull() & (F.col("topic") == STARTUP)).select(
        *[c for c in STARTUP_COLUMNS if c in typed.columns])


def events_of(typed: DataFrame) -> DataFrame:
    """Valid event logs (every valid log that is not a startup)."""
    return typed.where(F.col("reason").isNull() & (F.col("topic") == EVENT)).select(
        *[c for c in EVENT_COLUMNS if c in typed.columns])


def session_logs(requests: DataFrame) -> DataFrame:
    """Startups and events of each device in time, with ``evid`` null for startups."""
    typed = typed_logs(requests, columns=["mid", "uid", "evid", "ts"]).where(F.col("reason").isNull())
    return typed.select("req_id", "mid", "uid", F.when(F.col("topic") == EVENT, F.col("evid")).alias("evid"), "topic", "ts")


def topic_and_rejects(requests: DataFrame, topic: str, columns: Iterable[str]) -> DataFrame:
    """The valid logs of one topic and all rejected ones, one row per delivery, from one pass over the bodies.

    Only rejected rows keep their body.
    """
    rejected = F.col("reason").isNotNull()
    typed = typed_logs(requests, dedup=False, keep_body=True, columns=["received_ms", "collector", *columns])
    return (typed.where(rejected | (F.col("topic") == topic))
            .withColumn("log_string", F.when(rejected, F.col("log_string"))).distinct())


def parse_startup_logs(requests: DataFrame) -> DataFrame:
    return startups_of(typed_logs(requests))


def parse_event_logs(requests: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Valid event logs, one per delivery, with ``req_id`` and ``columns`` (all by default)."""
    return events_of(typed_logs(requests, columns=columns))


def log_rejects(requests: DataFrame) -> DataFrame:
    """Deliveries that cannot be typed, with the reason and the body verbatim.

    Only rejected rows carry their (possibly large) body through the shuffle.
    """
    typed = typed_logs(requests, dedup=False, keep_body=True)
    return (typed.where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS)
            .dropDuplicates(["req_id"]))


def startups(requests: DataFrame) -> DataFrame:
    """Startups without the delivery de-duplication, for distinct-based aggregates."""
    return startups_of(typed_logs(requests, dedup=False, columns=STARTUP_COLUMNS))


def events(requests: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Events without the delivery de-duplication, for distinct-based aggregates."""
    return events_of(typed_logs(requests, dedup=False, columns=columns))


def stamp_and_route(requests: DataFrame) -> DataFrame:
    """Collector step per delivery: verdict, topic, UTC day and the stamped body.

    ``value`` is the body with member ``ts`` replaced (or added) by the receive
    time as a JSON number; all other members are kept. ``valid`` is false for a
    body that is not a JSON object (it goes to quarantine instead), and
    ``has_mid`` is true for a log of a known device, which the jobs can type.
    Further columns of ``requests`` stay. Each body is parsed once, as the
    VARIANT is its own column.
    """
    v = F.col("_v")
    typ = _text(v, "type")
    mid = F.when(J.is_string(J.member(v, "mid")), _text(v, "mid"))
    return requests.withColumn("_v", J.parse("log_string")).select(
        *requests.columns,
        J.is_object("log_string", v).alias("valid"),
        F.coalesce(mid != F.lit(""), F.lit(False)).alias("has_mid"),
        F.when(F.coalesce(typ == F.lit(STARTUP), F.lit(False)), F.lit(STARTUP)).otherwise(F.lit(EVENT)).alias("topic"),
        utc_date("received_ms").alias("dt"),
        J.set_member(v, "ts", F.col("received_ms")).alias("value"))
