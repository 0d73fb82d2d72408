"""Approximate aggregates and sampling against exact answers on data built here."""

import datetime
import random

from pyspark.sql import functions as F

from trackmart.plans import sketches as sk
from trackmart.schemas import TRACK_COLUMNS, TRACK_SCHEMA


def _tracks(spark, n=6000, seed=3):
    """Random track rows made up for the test, with one artist on a third of them."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one artist on a third of all rows, a few common ones, a long tail
        artists = ["Hot"] if rnd.random() < 0.33 else []
        artists.append(rnd.choice(["Mid1", "Mid2", "Mid3"]) if rnd.random() < 0.2 else f"tail{rnd.randint(0, 3000)}")
        genres = ",".join(rnd.sample(["rock", "pop", "jazz", "folk", ""], rnd.randint(0, 3)))
        rec = dict(track_uri=f"t{rnd.randint(0, 2500)}", artist_names=",".join(artists),
                   artist_genres=genres, popularity=rnd.choice([None] + list(range(101))))
        rows.append(tuple(rec.get(c) for c in TRACK_COLUMNS))
    return spark.createDataFrame(rows, TRACK_SCHEMA)


def test_heavy_hitters_bounds(spark):
    tracks = _tracks(spark).repartition(7)
    tokens = tracks.select(F.explode(F.split("artist_names", ",")).alias("a"))
    exact = {r.a: r.n for r in tokens.groupBy("a").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.artist_name: r.share for r in sk.heavy_hitters(tokens, "a", 0.01, capacity=500)
           .withColumnRenamed("a", "artist_name").collect()}
    for a, n in exact.items():
        if n >= 0.01 * total:
            assert a in got
        if n < 0.005 * total:
            assert a not in got
    for a, s in got.items():
        assert abs(s - exact[a] / total) <= 0.001 + 1e-12


def test_distinct_and_quantiles(spark):
    tracks = _tracks(spark)
    g = tracks.select("track_uri", "popularity", F.explode(F.transform(F.split("artist_genres", ","),
                                                                        lambda x: F.trim(x))).alias("genre"))
    exact = {r.genre: r.n for r in g.groupBy("genre").agg(F.count_distinct("track_uri").alias("n")).collect()}
    approx = {r.genre: r.tracks for r in sk.approx_distinct_tracks_by_genre(tracks).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    q = {r.genre: r for r in sk.approx_popularity_quantiles_by_genre(tracks).collect()}
    for genre, row in q.items():
        values = sorted(r.popularity for r in g.where((F.col("genre") == genre) & F.col("popularity").isNotNull())
                        .select("popularity").collect())
        n = len(values)
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            target = -(-int(p * n * 1000) // 1000)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_small_distinct_counts_are_exact(spark):
    rows = [("p1", f"u{i % 37}") for i in range(500)] + [("p2", None), ("p2", "x")]
    df = spark.createDataFrame(rows, "playlist_id string, added_by string")
    got = {r.playlist_id: r.curators for r in sk.approx_distinct_per_group(df, "playlist_id", "added_by", "curators").collect()}
    assert got == {"p1": 37, "p2": 1}


def test_sample_is_seeded_and_stratified(spark):
    tracks = _tracks(spark, n=20000)
    a = sorted(map(tuple, sk.sample_tracks_by_genre(tracks, seed=5).collect()))
    b = sorted(map(tuple, sk.sample_tracks_by_genre(tracks.repartition(3), seed=5).collect()))
    c = sorted(map(tuple, sk.sample_tracks_by_genre(tracks, seed=6).collect()))
    assert a == b and a != c
    pop = tracks.select("track_uri", F.explode(F.transform(F.split("artist_genres", ","),
                                                           lambda x: F.trim(x))).alias("genre")).distinct()
    sizes = {r.genre: r.n for r in pop.groupBy("genre").agg(F.count(F.lit(1)).alias("n")).collect()}
    per = {}
    for g, _ in a:
        per[g] = per.get(g, 0) + 1
    for g, p in sizes.items():
        if p >= 1000:
            assert abs(per.get(g, 0) - 0.1 * p) <= 4 * (0.09 * p) ** 0.5


def test_active_curators_from_daily_sketches(spark):
    rnd, start = random.Random(8), datetime.datetime(2024, 1, 1)
    rows, users = [], {}
    for i in range(12000):  # additions made up for the test; nobody adds jazz for months
        genre = "jazz" if i % 1000 == 0 else rnd.choice(["rock", "pop"])
        day = rnd.choice([0, 90]) if genre == "jazz" else int(rnd.triangular(0, 99, 50))
        user = rnd.choice([None, "", *(f"u{rnd.randint(0, 4000)}" for _ in range(8))])
        at = None if i % 50 == 7 else start + datetime.timedelta(days=day, seconds=rnd.randint(0, 86399))
        rows.append(tuple(dict(artist_genres=f" {genre},,{genre}", added_by=user, added_at=at).get(c) for c in TRACK_COLUMNS))
        if user and at:
            users.setdefault((genre, at.date()), set()).add(user)
    latest, exact = max(d for _, d in users), {}
    for (genre, day), who in users.items():
        for later in range(28):
            if day + datetime.timedelta(later) <= latest:
                exact.setdefault((genre, day + datetime.timedelta(later)), set()).update(who)
    got = {(r.genre, r.day): r.active_curators for r in
           sk.active_curators(sk.daily_curators(spark.createDataFrame(rows, TRACK_SCHEMA))).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(who)) <= (0 if len(who) < 20 else 0.05 * len(who)) for k, who in exact.items())
    assert sk.active_curators(sk.daily_curators(spark.createDataFrame([], TRACK_SCHEMA))).isEmpty()
