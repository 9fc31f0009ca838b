"""Exact copies, near copies, repeated substrings and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoppulse.llm import exact, passages, repeats, simhash, substrings
from shoppulse.llm.components import connected_components

SPACE = re.compile("[\x20\x09-\x0d]")


def expected_exact(by_id):
    groups = defaultdict(list)
    for i, text in by_id.items():
        groups[SPACE.sub("", text)].append((-len(text), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(body.encode()).hexdigest())
            for body, g in groups.items() for _, i in g}


@pytest.mark.parametrize("content_hash", [exact.hash_128, lambda body: F.lit(b"same"), lambda body: F.unhex(F.substring(F.md5(body), 1, 2))])
def test_exact_duplicates_also_when_hashes_collide(docs, by_id, content_hash):
    found = {r[0]: tuple(r[1:]) for r in exact.exact_duplicates(docs, content_hash=content_hash).collect()}
    assert found == expected_exact(by_id)


def test_dropping_exact_duplicates_keeps_columns_and_one_row_a_group(docs, by_id):
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, e in expected_exact(by_id).items() if e[2])


@pytest.mark.parametrize("drop", [exact.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_one_row_stays_of_rows_that_share_an_id_or_have_none(drop, spark):
    long, other = "one two three four five six seven", "quite another text with words of its own"
    rows = [(1, long, "b"), (1, long, "a"), (1, long, "a"), (1, other, "c"), (0, other, "d"), (None, "x y", "e"), (None, "x y", "f"),
            (None, "z", "g"), (None, "z", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string").repartition(3)
    assert sorted(map(tuple, drop(docs).collect()), key=str) == sorted(
        [(1, long, "a"), (0, other, "d"), (None, "x y", "e"), (None, "z", "g")], key=str)


def test_one_row_of_each_exact_group_is_marked_as_kept(docs):
    nulls = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    found = exact.exact_duplicates(nulls.union(nulls)).groupBy("text_sha256").agg(
        F.sum(F.col("kept").cast("int")).alias("kept"), F.count("*").alias("rows"), F.first("group_size").alias("size")).collect()
    assert all(r["kept"] == 1 and r["rows"] == r["size"] for r in found) and sum(r["rows"] for r in found) == 2 * docs.count()


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    for n in sorted(nodes):
        waiting = [n] if label[n] == n else []
        while waiting:
            at = waiting.pop()
            for m in nodes:
                if label[m] > n and m != n and linked(at, m):
                    label[m] = n
                    waiting.append(m)
    return label


def test_near_duplicates(docs, by_id):
    prints = {i: slow_fingerprint(t) for i, t in by_id.items()}
    component = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(component.values())


def test_fingerprints_within_four_bits_share_a_key():
    errors, random = simhash.nearby_errors(), np.random.default_rng(5)
    ones = random.integers(0, 2**64, 4000, np.uint64)
    others = ones.copy()
    for flipped in range(4):
        others ^= np.uint64(1) << random.integers(0, 64, len(ones), np.uint64)
    keys = [set(zip(*map(np.ndarray.tolist, simhash.candidate_keys(p.view(np.int64), errors)))) for p in (ones, others)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(ones)))


def test_fingerprints_within_four_bits_share_a_key_and_random_ones_are_linked_as_by_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    chain = [base]
    for _ in range(12):  # chains of up to 12 steps of 0 to 5 bits
        flips = [np.bitwise_xor.reduce(np.array([1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False)], np.uint64)) for _ in base]
        chain.append(chain[-1] ^ np.array(flips, np.uint64).view(np.int64))
    prints = np.unique(np.concatenate(chain)).tolist()
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    expected = smallest_reachable(prints, near)
    edges = simhash.linked_prints(spark.createDataFrame([(p,) for p in prints], "print long"), 4)
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert {p: found.get(p, p) for p in prints} == expected


def test_a_large_group_of_near_copies_is_connected_without_all_pairs():
    prints = np.unique(np.array([1 << a | 1 << b for a in range(60) for b in range(60)], np.int64))
    a, b = simhash.links(np.zeros(len(prints), np.int32), prints, 4)
    assert len(a) == len(prints) - 1 and set(a) | set(b) == set(prints.tolist())


def test_components_of_a_long_path_and_loops(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 900), (501, 500), (500, 501)], "x long, y long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
    assert connected_components(edges.where("x < 0")).count() == 0


def expected_substrings(by_id, width=100):
    seen, out = set(), {}
    for i in sorted(by_id):
        raw = by_id[i].encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - width + 1):
            window = raw[at:at + width]
            if window in seen:
                gone[at:at + width] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        out[i] = (kept, len(raw), int(gone.sum()), len(re.findall("1+", "".join("01"[g] for g in gone.astype(int)))))
    return out


def test_repeated_substrings(docs, by_id):
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
             for r in substrings.without_repeated_substrings(docs).collect()}
    assert found == expected_substrings(by_id)


def expected_passages(by_id, width=13):
    first, out = {}, {}
    for i in sorted(by_id):
        words = re.findall("[^\x20\x09-\x0d]+", by_id[i])
        gone = set()
        for at in range(len(words) - width + 1):
            if first.setdefault(tuple(words[at:at + width]), i) < i:
                gone.update(range(at, at + width))
        out[i] = (" ".join(w for n, w in enumerate(words) if n not in gone), len(words), len(gone))
    return out


def test_repeated_passages(docs, by_id):
    found = {r[0]: tuple(r[1:]) for r in passages.without_repeated_passages(docs).collect()}
    assert found == expected_passages(by_id)


@pytest.mark.parametrize("job, expected", [(substrings.without_repeated_substrings, expected_substrings),
                                           (passages.without_repeated_passages, expected_passages)])
def test_rows_that_share_an_id_are_cut_one_by_one(job, expected, docs):
    some = docs.select((F.col("doc_id") % 40).alias("doc_id"), "text")
    rows = some.union(some.where("doc_id % 3 = 0")).union(some.where("doc_id % 9 = 0"))
    in_order = sorted((r["doc_id"], (r["text"] or "").encode()) for r in rows.collect())
    by_place = expected({n: text.decode() for n, (_, text) in enumerate(in_order)})
    found = [(r[0], bytes(r[1]) if isinstance(r[1], bytearray) else r[1], *r[2:]) for r in job(rows.repartition(6)).collect()]
    assert sorted(found) == sorted((i, *by_place[n]) for n, (i, _) in enumerate(in_order))


def test_runs_hold_every_window_once_also_across_parts(by_id, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 37)
    texts = list(by_id.values())
    found = passages.PASSAGES.runs(passages.word_units(texts))
    starts = sorted((t, s) for t, p in zip(found["text"].tolist(), found["place"].tolist(), strict=True)
                    for s in range(p >> 14, (p >> 14) + (p >> 7 & 127) + 1))
    assert starts == [(t, s) for t, text in enumerate(texts) for s in range(len(text.encode().split()) - 12)]


def test_hot_piece_groups_carry_only_distinct_windows():
    rows = substrings.pd.DataFrame({"core": 1, "doc": range(50), "first": 15, "last": 15, "end": 15, "content": [b"x" * 30] * 50})
    repeated, useful = substrings.refine(rows)
    assert repeated.sum() == 49 and useful.sum() == 1


@pytest.mark.parametrize("job", [exact.exact_duplicates, exact.drop_exact_duplicates, simhash.near_duplicates, simhash.drop_near_duplicates,
                                 substrings.without_repeated_substrings, passages.without_repeated_passages])
def test_empty_tables_and_null_ids(job, docs, no_docs):
    assert job(no_docs).count() == 0
    nulls = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    assert 1 <= job(nulls).count() <= 3
