"""The popularity model: one bounded prediction per row, and it learns real signal."""

import random

import pytest
from pyspark.sql import functions as F

from trackmart.plans import learning as ml
from trackmart.schemas import TRACK_COLUMNS, TRACK_SCHEMA

FEED = ("track_uri string, popularity int, genres array<string>, duration_ms long, explicit boolean, "
        "release_date string, label string")


@pytest.fixture(scope="module")
def feed(spark):
    """Deliveries whose popularity depends on genre, label and year, with gaps (made up for the test)."""
    rnd, rows = random.Random(9), []
    for i in range(3000):
        genre, label, year = rnd.choice(["rock", "pop", "jazz", "folk"]), rnd.choice(["Red", "Blue", ""]), rnd.randint(1990, 2020)
        popularity = {"rock": 60, "pop": 70, "jazz": 30, "folk": 40}[genre] + 10 * (label == "Red") + (year - 2005) // 2 + rnd.randint(-8, 8)
        rows.append((f"t{i // 2}", popularity if i % 10 else None, [genre], 200_000 if i % 7 else None, i % 5 == 0 if i % 11 else None,
                     str(year) if i % 13 else None, label or (None if i % 3 else "")))
    return ml.release_features(spark.createDataFrame(rows, FEED)).cache()


def test_covers_held_out_rows_and_tracks_without_popularity(spark, feed):
    known = dict(track_uri="a", popularity=5)
    rows = [known, dict(track_uri="b", artist_genres="pop, rock", label="Red"), dict(track_uri=None), dict(track_uri="b")]
    tracks = spark.createDataFrame([tuple(r.get(c) for c in TRACK_COLUMNS) for r in rows], TRACK_SCHEMA)
    found = ml.popularity_model(feed, ml.track_features(tracks)).collect()
    train, held = ml.split_holdout(feed)
    expected = [(r.track_uri, r.popularity) for r in held.collect()] + [("b", None), (None, None), ("b", None)]
    assert sorted(map(repr, expected)) == sorted(repr((r.track_uri, r.popularity)) for r in found)
    assert all(0 <= r.prediction <= 100 for r in found)
    assert not train.join(held, "track_uri", "left_semi").count()
    mean = train.agg(F.avg("popularity")).first()[0]
    scored = [r for r in found if r.popularity is not None]
    assert sum(abs(r.popularity - r.prediction) for r in scored) <= 0.9 * sum(abs(r.popularity - mean) for r in scored)
