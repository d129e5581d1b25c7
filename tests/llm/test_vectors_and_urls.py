"""Vector search, near-duplicate vectors and URL verdicts on small rows made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from stationwise.llm import exact_search, near_vectors, url_reputation

SCHEMA = "vec_id long, embedding array<float>, label int, filter string"


def _vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    base[20:40] = base[0] + rng.normal(size=(20, 16)) * 0.25
    base[50] = base[51] = base[0]
    rows = [(k, [float(np.float32(x)) for x in v], k % 2 if k < 20 else 0, "x")
            for k, v in enumerate(base)]
    return [*rows, (100, None, 0, None), (150, [], 0, None), (200, [1.0, None], 0, None),
            (250, [math.nan] * 16, 0, None), (300, [0.0] * 16, 0, None), (350, rows[0][1], None, None)]


def _usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_top_matches_are_exact(spark):
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, v, *_ in _vectors() if _usable(v)}
    want = []
    for q in (k for k in whole if k % 10 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want += [(q, r + 1, k, -s) for r, (s, k) in enumerate(best)]
    table = spark.createDataFrame(_vectors(), SCHEMA)
    got = exact_search.top_matches(table, every=10).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert exact_search.top_matches(table.where("vec_id < 3"), every=1).count() == 6
    assert exact_search.top_matches(table.limit(0)).count() == 0


def test_repeated_rows_ask_once_and_match_each(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.25, 0.0]), (2, [0.25, 0.0]),
            (3, [0.125, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = exact_search.top_matches(table, every=50, k=3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 128 * 256), (0, 2, 2, 64 * 256), (0, 3, 2, 64 * 256)]


def test_near_vectors_match_all_pairs(spark):
    rows = _vectors()
    good = {k: (np.array(v) / np.linalg.norm(v), label) for k, v, label, _ in rows
            if _usable(v) and any(v) and label is not None}
    links = {k: {j for j, (w, other) in good.items() if j != k and other == label and v @ w >= 0.93}
             for k, (v, label) in good.items()}
    root = {k: k for k, *_ in rows}
    for _ in rows:
        for k, near in links.items():
            root[k] = min([root[k], *(root[j] for j in near)])
    table = spark.createDataFrame(rows, SCHEMA)
    got = near_vectors.near_vectors(table).collect()
    assert sum(map(len, links.values())) > 50
    assert sorted(tuple(r) for r in got) == sorted(
        (k, len(links.get(k, ())), root[k], root[k] == k) for k, *_ in rows)
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_rules_come_before_reputation(spark):
    urls = ["http://a.org/x", "HTTP://Sub.Example.ORG/es/1?q", "https://example.org/en/12#t",
            "http://x.com/de/1", "http://x.com/fr/", "http://notorg/x", "no scheme", None,
            "http://bad.net/1://x", "x://h.org", *[f"http://bad.com/de/{k}" for k in range(200)],
            "http://bad.com/en/", "http://fine.com/en/", *[f"http://fine.com/fr/{k}" for k in range(200)]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_reputation.judge_urls(pages).collect()}
    assert len(got) == len(urls)
    assert [(got[k].rule, got[k].verdict) for k in range(5)] == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
        ("com/de/", "block"), ("com/fr/", "allow")]
    assert (got[1].host, got[1].path) == ("sub.example.org", "/es/1")
    assert [(got[k].host, got[k].path, got[k].rule) for k in (6, 7, 9)] == [
        ("", "", None), ("", "", None), ("h.org", "", None)]
    assert got[210].verdict == "block" and got[211].verdict == "allow"
    assert url_reputation.judge_urls(pages.limit(0)).count() == 0
