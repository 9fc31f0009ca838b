"""Components and PageRank against small in-memory computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoppulse.operators import logs
from shoppulse.plans import alerts as alert_jobs
from shoppulse.plans import engagement
from shoppulse.sources import tables


def test_components_match_union_find(spark, small_dir):
    ev = logs.parse_event_logs(tables.app_requests(spark, small_dir))
    edges = {(r["uid"], r["mid"]) for r in ev.where((F.col("evid") == "coupon") & F.col("uid").isNotNull())
             .select("uid", "mid").collect()}
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        parent[find(("u", u))] = find(("m", m))
    groups: dict = {}
    for u, m in edges:
        groups.setdefault(find(("u", u)), (set(), set()))
        groups[find(("u", u))][0].add(u)
        groups[find(("u", u))][1].add(m)
    want = {}
    for us, ms in groups.values():
        for u in us:
            want[u] = (min(us), len(us), len(ms))
    got = {r["uid"]: (r["component"], r["accounts"], r["devices"])
           for r in alert_jobs.account_device_components(spark, small_dir).collect()}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark, small_dir):
    import numpy as np

    trans = engagement.page_transitions(spark, small_dir).collect()
    pages = sorted({r["pgid"] for r in trans} | {r["npgid"] for r in trans})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for r in trans:
        w[idx[r["npgid"]], idx[r["pgid"]]] += r["transitions"]
    out = w.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        flow = w @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    got = {row["page"]: row["rank"] for row in engagement.page_flow_rank(spark, small_dir).collect()}
    assert set(got) == set(pages)
    assert abs(sum(got.values()) - 1) < 1e-9
    for p in pages:
        assert abs(got[p] - r[idx[p]]) < 1e-9


def test_pagerank_of_a_larger_graph(spark):
    import numpy as np

    from shoppulse.operators.graph import pagerank

    # Made-up graph of 400 pages: loops, a hub and pages without a way out.
    rng = np.random.default_rng(3)
    w = np.zeros((400, 400))
    for _ in range(1500):
        w[rng.integers(0, 400) if rng.random() < 0.8 else 0, rng.integers(0, 330)] += rng.integers(1, 5)
    pages = np.flatnonzero(w.sum(axis=0) + w.sum(axis=1))
    w = w[np.ix_(pages, pages)]
    n, out = len(pages), w.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(300):
        r = 0.15 / n + 0.85 * (w @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + r[out == 0].sum() / n)
    edges = spark.createDataFrame([(int(q), int(p), float(w[p, q])) for p, q in zip(*np.nonzero(w))], "q int, p int, w double")
    got = {row["page"]: row["rank"] for row in pagerank(edges, "q", "p", "w").collect()}
    assert n > 256 and set(got) == set(range(n))
    assert max(abs(got[i] - r[i]) for i in range(n)) < 1e-9


def test_components_of_long_chains_and_stars(spark):
    from shoppulse.operators.graph import bipartite_components

    # Made-up graph: a 40-account chain through shared devices (ids chosen so that
    # the smallest account sits at the far end), a star and an isolated pair.
    chain = [(f"c{39 - i:02d}", f"d{i}") for i in range(40)] + [(f"c{39 - i - 1:02d}", f"d{i}") for i in range(39)]
    star = [(f"s{i}", "hub") for i in range(25)]
    edges = spark.createDataFrame(chain + star + [("x", "lonely")], "uid string, mid string")
    labels, _ = bipartite_components(edges, "uid", "mid")
    got = {r["l"]: r["label"] for r in labels.collect()}
    assert all(got[f"c{i:02d}"] == "c00" for i in range(40))
    assert all(got[f"s{i}"] == "s0" for i in range(25))
    assert got["x"] == "x"
