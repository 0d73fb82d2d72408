"""Graph algorithms against brute-force versions on small graphs built here."""

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from trackmart.plans import graph as gr


def _edges(spark, pairs):
    rows = [(min(a, b), max(a, b), w) for a, b, w in pairs]
    return spark.createDataFrame(rows, "artist_a string, artist_b string, collaboration_count long")


def _random_graph(seed, n=40, m=70):
    rnd = random.Random(seed)
    names = [f"v{i:02d}" for i in range(n)]
    seen = set()
    pairs = []
    while len(pairs) < m:
        a, b = rnd.sample(names, 2)
        key = (min(a, b), max(a, b))
        if key not in seen:
            seen.add(key)
            pairs.append((a, b, rnd.randint(1, 5)))
    # a hub touching many vertices, and a separate triangle
    for v in names[1:15]:
        key = ("hub", v)
        pairs.append(("hub", v, 1))
    pairs += [("x1", "x2", 1), ("x2", "x3", 2), ("x1", "x3", 1)]
    return pairs


def _adjacency(pairs):
    adj = defaultdict(dict)
    for a, b, w in pairs:
        adj[a][b] = w
        adj[b][a] = w
    return adj


GRAPHS = [_random_graph(1), _random_graph(2, n=30, m=25)]


@pytest.mark.parametrize("pairs", GRAPHS)
def test_components(spark, pairs):
    adj = _adjacency(pairs)
    comp = {}
    for v in sorted(adj):
        if v in comp:
            continue
        seen, queue = {v}, deque([v])
        while queue:
            u = queue.popleft()
            for x in adj[u]:
                if x not in seen:
                    seen.add(x)
                    queue.append(x)
        for u in seen:
            comp[u] = (min(seen), len(seen))
    got = {r.artist_name: (r.component, r.size) for r in gr.connected_components(_edges(spark, pairs)).collect()}
    assert got == comp


@pytest.mark.parametrize("pairs", GRAPHS)
def test_hops(spark, pairs):
    adj = _adjacency(pairs)
    dist = {"hub": 0}
    queue = deque(["hub"])
    while queue:
        u = queue.popleft()
        for x in adj[u]:
            if x not in dist:
                dist[x] = dist[u] + 1
                queue.append(x)
    got = {r.artist_name: r.hops for r in gr.hops_from(_edges(spark, pairs), "hub").collect()}
    assert got == dist


@pytest.mark.parametrize("pairs", GRAPHS)
def test_core_numbers(spark, pairs):
    adj = {v: set(n) for v, n in _adjacency(pairs).items()}
    core, k = {}, 0
    remaining = {v: set(n) for v, n in adj.items()}
    while remaining:
        k = max(k, min(len(n) for n in remaining.values()))
        peel = [v for v, n in remaining.items() if len(n) <= k]
        while peel:
            for v in peel:
                core[v] = k
                for u in remaining.pop(v):
                    if u in remaining:
                        remaining[u].discard(v)
            peel = [v for v, n in remaining.items() if len(n) <= k]
    got = {r.artist_name: r.core for r in gr.core_numbers(_edges(spark, pairs)).collect()}
    assert got == core


@pytest.mark.parametrize("pairs", GRAPHS)
def test_pagerank(spark, pairs):
    adj = _adjacency(pairs)
    names = sorted(adj)
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for u, nbrs in adj.items():
        total = sum(nbrs.values())
        for v, w in nbrs.items():
            m[idx[v], idx[u]] = w / total
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * m @ r
    got = {row.artist_name: row.rank for row in gr.pagerank(_edges(spark, pairs)).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in names:
        assert abs(got[v] - r[idx[v]]) <= 1e-4 * r[idx[v]]


def test_genre_propagation(spark):
    pairs = [("a", "b", 3), ("b", "c", 1), ("a", "d", 1), ("e", "d", 5), ("c", "f", 1)]
    known = spark.createDataFrame([("a", "rock"), ("e", "jazz"), ("a", "pop")], "artist_name string, genre string")
    got = {r.artist_name: (r.genre, r.round) for r in gr.propagate_genres(_edges(spark, pairs), known).collect()}
    # b hears pop and rock from a with equal weight (pop wins by name); d hears jazz (5) over a's genres (1)
    assert got == {"b": ("pop", 1), "d": ("jazz", 1), "c": ("pop", 2), "f": ("pop", 3)}
