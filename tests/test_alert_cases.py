"""Hand cases for the sliding-window coupon rule (one device, made-up events)."""

from __future__ import annotations

import pytest

from shoppulse.operators import alerts

T0 = 1_709_251_200_000  # a minute boundary (2024-03-01 00:00:00 UTC)
SCHEMA = "req_id long, mid string, uid string, itemid string, evid string, ts long"

CASES = {
    # name: (events as (account or None or 'click', second), windows, first end s, last end s, alerts)
    "three accounts": ([("A", 1), ("B", 2), ("C", 3)], 60, 5, 300, 6),
    "repeated account": ([("A", 1), ("B", 2), ("B", 3)], 0, None, None, 0),
    "null account": ([("A", 1), ("B", 2), (None, 3)], 0, None, None, 0),
    "click vetoes": ([("A", 1), ("B", 2), ("C", 3), ("click", 4)], 0, None, None, 0),
    "click comes later": ([("A", 1), ("B", 2), ("C", 3), ("click", 20)], 4, 5, 20, 1),
    "click expires": ([("click", 0), ("A", 100), ("B", 101), ("C", 102)], 20, 305, 400, 2),
    "just inside": ([("A", 0), ("B", 100), ("C", 299)], 1, 300, 300, 1),
    "just outside": ([("A", 0), ("B", 100), ("C", 300)], 0, None, None, 0),
}


def _events(spark, spec):
    rows = []
    for i, (who, sec) in enumerate(spec):
        if who == "click":
            rows.append((i, "dev", "Z", "9", "clickItem", T0 + sec * 1000))
        else:
            rows.append((i, "dev", who, "7", "coupon", T0 + sec * 1000))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", list(CASES))
def test_windows_and_alerts(spark, name):
    spec, n_windows, first, last, n_alerts = CASES[name]
    ev = _events(spark, spec)
    wins = alerts.alert_windows(ev).collect()
    assert len(wins) == n_windows
    if n_windows:
        ends = sorted(r["window_end"] for r in wins)
        assert ends[0] == T0 + first * 1000 and ends[-1] == T0 + last * 1000
    got = alerts.alerts(ev).collect()
    assert len(got) == n_alerts
    for a in got:
        assert a["alert_id"] == f"dev_{a['ts'] // 60000}"
        assert a["uids"] == sorted(set(a["uids"])) and len(a["uids"]) >= 3


def test_events_keep_time_order_and_repeats(spark):
    spec = [("A", 1), ("A", 1), ("B", 2), ("C", 3)]
    rows = alerts.alert_windows(_events(spark, spec)).collect()
    assert rows and all(r["events"] == ["coupon"] * 4 for r in rows)
    assert all(r["uids"] == ["A", "B", "C"] and r["accounts"] == 3 for r in rows)


def test_sweep_matches_brute_force_on_random_events(spark):
    import random

    # Made-up events for two devices, generated for the test.
    rnd = random.Random(5)
    rows, rid = [], 0
    for mid in ["d1", "d2"]:
        t = T0
        for _ in range(400):
            t += rnd.choice([1_000, 4_000, 20_000, 120_000, 290_000, 310_000])
            rid += 1
            evid = rnd.choices(["coupon", "clickItem", "addCart"], [8, 1, 2])[0]
            rows.append((rid, mid, rnd.choice(["a", "b", "c", "d", None]), "1", evid, t))
    ev = spark.createDataFrame(rows, SCHEMA)
    want = set()
    for mid in ["d1", "d2"]:
        mine = [r for r in rows if r[1] == mid]
        ends = {(r[5] // 5000 + 1 + k) for r in mine for k in range(60)}
        for e in ends:
            inside = [r for r in mine if e * 5000 - 300_000 <= r[5] < e * 5000]
            accounts = {r[2] for r in inside if r[4] == "coupon" and r[2] is not None}
            if len(accounts) >= 3 and not any(r[4] == "clickItem" for r in inside):
                want.add((mid, e))
    p = alerts.panes(ev)
    for block in (7, 720):
        got = {(r["mid"], r["end_pane"]) for r in alerts.qualifying_windows(p, block=block).collect()}
        assert got == want
