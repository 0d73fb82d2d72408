"""Genre inference recovers hidden genres from collaborators, labels and playlists (made-up rows)."""

from trackmart.plans.inference import infer_genres
from trackmart.schemas import ARTIST_SCHEMA, TRACK_COLUMNS, TRACK_SCHEMA


def _row(**kw):
    return tuple(kw.get(c) for c in TRACK_COLUMNS)


def test_infer_genres(spark):
    artists = spark.createDataFrame([
        ("1", "Ann", ["jazz"], 1, 1), ("2", "Bob", ["jazz", "soul"], 1, 1), ("3", "Cy", ["rock"], 1, 1),
        ("4", "Dee", [], 1, 1), ("5", "Eve", [], 1, 1),
    ], ARTIST_SCHEMA)
    tracks = spark.createDataFrame([
        _row(track_uri="t1", artist_names="Dee,Ann", label="Blue"),
        _row(track_uri="t2", artist_names="Dee,Bob", label="Blue"),
        _row(track_uri="t3", artist_names="Cy", label="Loud"),
        _row(track_uri="t4", artist_names="Eve", label="Loud"),
    ], TRACK_SCHEMA)
    edges = spark.createDataFrame([("Ann", "Dee", 1), ("Bob", "Dee", 1)],
                                  "artist_a string, artist_b string, collaboration_count long")
    history = spark.createDataFrame([("p1", "Eve, Cy")], "playlist_id string, artist_names string")
    got = {(r.artist_name, r.rank): (r.genre, round(r.score, 4))
           for r in infer_genres(artists, tracks, edges, history).collect()}
    assert got[("Dee", 1)][0] == "jazz"
    assert got[("Dee", 2)][0] == "soul"
    assert got[("Eve", 1)] == ("rock", 0.5)
    assert ("Ann", 1) not in got
