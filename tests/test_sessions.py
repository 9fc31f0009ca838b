"""Sessions stitched across hour buckets equal a sequential scan."""

from __future__ import annotations

import random

from shoppulse.operators.sessions import device_sessions


def _brute(rows):
    out = []
    by_mid: dict = {}
    for r in rows:
        by_mid.setdefault(r[1], []).append(r)
    for mid, logs in by_mid.items():
        logs.sort(key=lambda r: (r[5], r[0]))
        cur = None
        for r in logs:
            if cur is None or r[5] - cur["end"] > 1_800_000:
                cur = {"mid": mid, "start": r[5], "end": r[5], "logs": 0, "startups": 0, "coupons": 0, "uids": set()}
                out.append(cur)
            cur["end"] = r[5]
            cur["logs"] += 1
            cur["startups"] += r[4] == "startup"
            cur["coupons"] += r[3] == "coupon"
            if r[2] is not None:
                cur["uids"].add(r[2])
    return {(s["mid"], s["start"]): (s["end"], s["logs"], s["startups"], s["coupons"], len(s["uids"])) for s in out}


def test_sessions_match_sequential_scan(spark):
    # Made-up logs for three devices, generated for the test.
    rnd = random.Random(3)
    rows, rid = [], 0
    for mid in ["a", "b", "c"]:
        t = 1_709_251_200_000 + rnd.randint(0, 3_000_000)
        for _ in range(300):
            t += rnd.choice([60_000, 600_000, 1_700_000, 1_800_000, 1_800_001, 5_000_000])
            rid += 1
            topic = rnd.choice(["startup", "event"])
            rows.append((rid, mid, rnd.choice(["u1", "u2", None]),
                         None if topic == "startup" else rnd.choice(["coupon", "addCart"]), topic, t))
    df = spark.createDataFrame(rows, "req_id long, mid string, uid string, evid string, topic string, ts long")
    want = _brute(rows)
    for bucket in (60_000, 3_600_000):
        got = {(r["mid"], r["session_start"]): (r["session_end"], r["logs"], r["startups"], r["coupons"], r["accounts"])
               for r in device_sessions(df, bucket_ms=bucket).collect()}
        assert got == want
