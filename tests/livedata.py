"""Small landed playlist pages, manifests and lookups built for the live tests.

All ids, names and values are made up for the tests.
"""

import datetime

from trackmart.schemas import ALBUM_SCHEMA, ARTIST_SCHEMA, MANIFEST_SCHEMA, PAGE_SCHEMA

T0 = datetime.datetime(2024, 1, 1, 0, 0, 0)


def track(uri, name, artists, album_id, release="2020-05-01", popularity=50, isrc="I1"):
    credits = [(a, f"artist:{a}", f"Name {a}") for a in artists]
    album = (album_id, f"album:{album_id}", f"Album {album_id}", release)
    return (uri, name, 1, 2, 180000, False, popularity, (isrc,) if isrc else None, credits, album)


def item(t, added_at="2024-01-01T10:00:00Z", added_by="u1"):
    return (added_at, (added_by,) if added_by else None, t)


A = track("track:A", "Alpha", ["a1", "a2"], "alb1", release=" 2020-05")
B = track("track:B", "Beta", ["a3"], "alb3", release="2019")
C = track("track:C", "Gamma", ["a2"], "alb1", popularity=70)
D = track("track:D", "Delta", ["a9"], "alb9", isrc=None)

PAGES = [
    # page_id, snapshot_id, playlist_id, page_no, fetched_at, items
    (1, 10, "P1", 0, T0, [item(A), item(None), item(A), item(B, added_by=None)]),
    (2, 10, "P1", 1, T0, []),
    (3, 20, "P1", 0, T0 + datetime.timedelta(hours=1),
     [item(C), item(A, added_at="2024-01-02T10:00:00Z")]),
    (4, 20, "P1", 0, T0 + datetime.timedelta(hours=2),
     [item(C), item(A, added_at="2024-01-02T10:00:00Z")]),
    (5, 20, "P1", 1, T0 + datetime.timedelta(hours=1), []),
    (6, 30, "P1", 0, T0 + datetime.timedelta(hours=3), [item(D)]),
    (7, 40, "P1", 0, T0 + datetime.timedelta(hours=4), []),
    (8, 15, "P2", 0, T0 + datetime.timedelta(minutes=30), [item(D, added_at="2024-01-01 11:30:00")]),
    (9, 15, "P2", 1, T0 + datetime.timedelta(minutes=31), []),
]

MANIFESTS = [
    # snapshot_id, playlist_id, page_count, item_count, written_at
    (20, "P1", 2, 2, T0 + datetime.timedelta(hours=2)),
    (15, "P2", 2, 1, T0 + datetime.timedelta(hours=2, minutes=1)),
    (10, "P1", 2, 4, T0 + datetime.timedelta(hours=5)),
    (40, "P1", 1, 0, T0 + datetime.timedelta(hours=6)),
    (20, "P1", 2, 2, T0 + datetime.timedelta(hours=7)),
]

ARTISTS = [
    ("a1", "Name a1", ["rock", "pop"], 10, 100),
    ("a2", "Name a2", ["rock"], 20, 200),
    ("a2", "Name a2", ["rock"], 20, 200),
    ("a3", "Name a3", [], 30, 300),
]

ALBUMS = [
    ("alb1", "Album alb1", "album", "2020-05", "Red", [("C", "x"), (None, "y")], 10),
    ("alb1", "Album alb1", "album", "2020-05", "Red", [("C", "x"), (None, "y")], 10),
    ("alb3", "Album alb3", "single", "2019", "", [], 1),
]


def frames(spark):
    return (spark.createDataFrame(PAGES, PAGE_SCHEMA), spark.createDataFrame(MANIFESTS, MANIFEST_SCHEMA),
            spark.createDataFrame(ARTISTS, ARTIST_SCHEMA), spark.createDataFrame(ALBUMS, ALBUM_SCHEMA))
