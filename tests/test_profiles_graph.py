import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from postsearch.operators import graph
from postsearch.schemas import USER

T0 = dt.datetime(2020, 1, 1)


def prof(uid, name, followers=1, location=""):
    return (uid, name, "h", location, "", False, "", followers, 0, 0, 0, 0, T0, False)


def _random_pairs(seed=7, n=25, m=60):
    rnd = random.Random(seed)
    pairs = {}
    for _ in range(m):
        a, b = rnd.randrange(n), rnd.randrange(n)
        pairs[(a, b)] = pairs.get((a, b), 0) + rnd.randint(1, 3)
    return [(a, b, w) for (a, b), w in pairs.items()]


def test_influence_rank_matches_power_iteration(spark):
    pairs = _random_pairs()
    df = spark.createDataFrame(pairs, "user_id bigint, author_id bigint, reposts bigint")
    got = {r["user_id"]: r["score"] for r in graph.influence_rank(df).collect()}
    edges = [(a, b, w) for a, b, w in pairs if a != b]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n) + 0.85 * s[out == 0].sum() / n
        for a, b, w in edges:
            nxt[idx[b]] += 0.85 * s[idx[a]] * w / out[idx[a]]
        s = nxt
    assert set(got) == set(nodes)
    for v in nodes:
        assert got[v] == pytest.approx(s[idx[v]], rel=1e-3)


def test_components_match_union_find(spark):
    pairs = _random_pairs(seed=3, n=40, m=30) + [(99, 99, 1)]
    df = spark.createDataFrame(pairs, "user_id bigint, author_id bigint, reposts bigint")
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b, _ in pairs:
        find(a), find(b)
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in parent:
        comps.setdefault(find(v), []).append(v)
    want = {v: (min(c), len(c)) for c in comps.values() for v in c}
    assert got == want


def test_influence_rank_with_zero_weight_edges(spark):
    # Made-up pairs: node 3's only outgoing link has weight 0.
    df = spark.createDataFrame([(1, 2, 2), (3, 2, 0), (2, 1, 1)],
                               "user_id bigint, author_id bigint, reposts bigint")
    got = {r["user_id"]: r["score"] for r in graph.influence_rank(df).collect()}
    assert set(got) == {1, 2, 3}
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
