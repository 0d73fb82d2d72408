"""All fourteen models on a five-row track table with known answers."""

import datetime

import pytest

from trackmart.plans import marts
from trackmart.schemas import TRACK_SCHEMA, TRACK_COLUMNS
from tests.helpers import bag, rows_of

D = datetime.date


def _row(**kw):
    return tuple(kw.get(c) for c in TRACK_COLUMNS)


# A small track table made up for the test, with known answers for every model.
LIVE = [
    _row(track_uri="t1", track_name="Alpha", artist_names="Ann, Bob", artist_genres="pop, rock",
         popularity=80, release_date=D(2020, 5, 1), label="Red"),
    _row(track_uri="t2", track_name="Beta", artist_names="Ann", artist_genres="",
         popularity=50, release_date=D(2020, 1, 1), label=None),
]
HISTORIC = [
    _row(track_uri="t1", track_name="Alpha", artist_names="Ann, Bob", artist_genres="pop,rock",
         popularity=60, release_date=D(2020, 5, 1), label="Red"),
    _row(track_uri="t3", track_name="Gamma", artist_names="Bob,Cy,Ann", artist_genres="rock",
         popularity=51, release_date=None, label="Blue"),
    _row(track_uri="t4", track_name="Alpha", artist_names="Cy", artist_genres=None,
         popularity=None, release_date=D(1999, 12, 31), label="Blue"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    live = spark.createDataFrame(LIVE, TRACK_SCHEMA)
    historic = spark.createDataFrame(HISTORIC, TRACK_SCHEMA)
    return live, historic, marts.combine_tracks(historic, live)


def test_combine_keeps_every_row(feeds):
    _, _, tracks = feeds
    assert tracks.columns == TRACK_COLUMNS
    assert tracks.count() == 5


def test_popular(feeds):
    live, historic, _ = feeds
    assert rows_of(marts.popular_live(live)) == bag([("Alpha", "t1", 80)])
    assert rows_of(marts.popular_historic(historic)) == bag([("Alpha", "t1", 60), ("Gamma", "t3", 51)])


def test_track_genres(feeds):
    assert rows_of(marts.track_genres(feeds[2])) == bag(
        [("Alpha", "pop"), ("Alpha", "rock"), ("Gamma", "rock")])


def test_genre_artist_tracks(feeds):
    got = marts.genre_artist_tracks(feeds[2]).collect()
    assert len(got) == 12


def test_genre_artist_popularity(feeds):
    expected = [("", "Ann", "Beta", 50.0, 50)]
    expected += [(g, a, "Alpha", 70.0, 80) for g in ("pop", "rock") for a in ("Ann", "Bob")]
    expected += [("rock", a, "Gamma", 51.0, 51) for a in ("Ann", "Bob", "Cy")]
    df = marts.genre_artist_popularity(feeds[2])
    assert rows_of(df) == bag(expected)
    got = [(r.genre, r.genre_popularity) for r in df.collect()]
    assert got == sorted(got, key=lambda x: (x[0], -x[1]))


def test_genre_summary(feeds):
    df = marts.genre_summary(feeds[2])
    assert rows_of(df) == bag([("rock", 3, 191 / 3), ("pop", 2, 70.0), ("", 1, 50.0)])
    assert [r.total_tracks for r in df.collect()] == [3, 2, 1]


def test_genre_by_year(feeds):
    assert rows_of(marts.genre_by_year(feeds[2])) == bag(
        [(2020, "pop", 2, 70.0), (2020, "rock", 2, 70.0), (2020, "", 1, 50.0)])


def test_tracks_by_year(feeds):
    df = marts.tracks_by_year(feeds[2])
    assert rows_of(df) == bag([(None, 1, 51.0), (1999, 1, None), (2020, 3, 190 / 3)])
    assert [r.release_year for r in df.collect()] == [None, 1999, 2020]


def test_top_labels(feeds):
    assert rows_of(marts.top_labels(feeds[2])) == bag([("Blue", 2, 51.0), ("Red", 2, 70.0)])


def test_artist_popularity(feeds):
    df = marts.artist_popularity(feeds[2])
    assert rows_of(df) == bag([("Bob", 191 / 3, 2), ("Ann", 60.25, 3), ("Cy", 51.0, 2)])
    assert [r.artist_name for r in df.collect()] == ["Bob", "Ann", "Cy"]


def test_top_artists_by_tracks(feeds):
    df = marts.top_artists_by_tracks(feeds[2])
    assert [tuple(r) for r in df.collect()] == [("Ann", 3), ("Bob", 2), ("Cy", 2)]


def test_artist_collaborations(feeds):
    assert rows_of(marts.artist_collaborations(feeds[2])) == bag([
        ("Ann", "Bob", 2, "Alpha, Gamma"), ("Ann", "Cy", 1, "Gamma"), ("Bob", "Cy", 1, "Gamma")])


def test_artist_label_tracks(feeds):
    expected = [(a, "Red", "Alpha", "t1", D(2020, 5, 1), 1, 2) for a in ("Ann", "Bob")]
    expected += [("Ann", None, "Beta", "t2", D(2020, 1, 1), 0, 1)]
    expected += [(a, "Blue", "Gamma", "t3", None, 2, 1) for a in ("Ann", "Bob", "Cy")]
    expected += [("Cy", "Blue", "Alpha", "t4", D(1999, 12, 31), 0, 1)]
    assert rows_of(marts.artist_label_tracks(feeds[2])) == bag(expected)


def test_name_with_comma_splits_into_two_artists(spark):
    rows = [_row(track_uri="t9", track_name="Odd", artist_names="Earth, Wind & Fire", popularity=10)]
    tracks = spark.createDataFrame(rows, TRACK_SCHEMA)
    names = sorted(r.artist_name for r in marts.artist_popularity(tracks).collect())
    assert names == ["Earth", "Wind & Fire"]


def test_uri_credited_differently_pairs_across_rows(spark):
    rows = [
        _row(track_uri="t1", track_name="A", artist_names="Ann"),
        _row(track_uri="t1", track_name="A", artist_names="Bob"),
    ]
    tracks = spark.createDataFrame(rows, TRACK_SCHEMA)
    assert rows_of(marts.artist_collaborations(tracks)) == bag([("Ann", "Bob", 1, "A")])


def test_doubling_input(feeds):
    _, _, tracks = feeds
    doubled = tracks.unionByName(tracks)
    assert rows_of(marts.track_genres(doubled)) == rows_of(marts.track_genres(tracks))
    assert rows_of(marts.top_artists_by_tracks(doubled)) == rows_of(marts.top_artists_by_tracks(tracks))
    assert rows_of(marts.artist_collaborations(doubled)) == rows_of(marts.artist_collaborations(tracks))
    once = {r.genre: r.total_tracks for r in marts.genre_summary(tracks).collect()}
    twice = {r.genre: r.total_tracks for r in marts.genre_summary(doubled).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
    once = {tuple(r)[:6]: r.track_count for r in marts.artist_label_tracks(tracks).collect()}
    twice = {tuple(r)[:6]: r.track_count for r in marts.artist_label_tracks(doubled).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_top_labels_break_ties_by_name(spark):
    # 25 labels made up for the test, all with two rows: the first 20 by name win
    rows = [_row(track_uri=f"t{i}", label=f"L{i:02d}", popularity=i) for i in range(25) for _ in range(2)]
    tracks = spark.createDataFrame(rows, TRACK_SCHEMA)
    got = [r.label for r in marts.top_labels(tracks).collect()]
    assert got == [f"L{i:02d}" for i in range(20)]
