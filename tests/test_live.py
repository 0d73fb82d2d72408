"""Live ingest and snapshot views over pages built in tests/livedata.py."""

import datetime

import pytest

from trackmart.plans import live as lv
from trackmart.plans import playlists as pl
from tests import livedata


@pytest.fixture(scope="module")
def inputs(spark):
    return livedata.frames(spark)


def test_current_snapshots(inputs):
    pages, manifests, _, _ = inputs
    got = {r.playlist_id: r.snapshot_id for r in lv.current_snapshots(pages, manifests).collect()}
    # 30 has no manifest, 40 is empty: P1 stays on 20
    assert got == {"P1": 20, "P2": 15}


def test_live_rows(inputs):
    rows = sorted(lv.ingest_live(*inputs).collect(), key=lambda r: (r.track_uri, r.added_at))
    assert [(r.track_uri, r.added_at) for r in rows] == [
        ("track:A", datetime.datetime(2024, 1, 2, 10, 0)),
        ("track:C", datetime.datetime(2024, 1, 1, 10, 0)),
        ("track:D", datetime.datetime(2024, 1, 1, 11, 30)),
    ]
    a, c, d = rows
    assert (a.artist_uri, a.artist_names) == ("artist:a1, artist:a2", "Name a1, Name a2")
    assert a.artist_genres == "pop, rock"
    assert a.release_date == datetime.date(2020, 5, 1)
    assert (a.label, a.copyrights) == ("Red", "C x,  y")
    assert (a.disk_number, a.track_number, a.duration_min, a.explicit) == (1, 2, 3.0, False)
    assert c.artist_genres == "rock" and c.popularity == 70
    assert (d.artist_genres, d.label, d.copyrights, d.isrc) == ("", None, None, None)


def test_history_dedupes_within_snapshot(inputs):
    h = lv.snapshot_history(*inputs)
    per = {}
    for r in h.collect():
        per.setdefault(r.snapshot_id, []).append(r.track_uri)
    assert sorted(per) == [10, 15, 20]
    assert sorted(per[10]) == ["track:A", "track:B"]
    assert sorted(per[20]) == ["track:A", "track:C"]
    b = [r for r in h.collect() if r.track_uri == "track:B"][0]
    assert (b.added_by, b.artist_genres, b.label, b.copyrights) == (None, "", "", "")
    assert b.release_date == datetime.date(2019, 1, 1)


def test_incomplete_and_manifest_checks(inputs):
    pages, manifests, _, _ = inputs
    inc = [tuple(r)[:4] for r in pl.incomplete_snapshots(pages, manifests).collect()]
    assert inc == [(30, "P1", 1, 1)]
    got = {(r.snapshot_id, r.page_count, r.item_count): (r.landed_pages, r.landed_items, r.matches)
           for r in pl.manifest_consistency(pages, manifests).collect()}
    assert got == {(20, 2, 2): (2, 2, True), (15, 2, 1): (2, 1, True), (10, 2, 4): (2, 4, True),
                   (40, 1, 0): (1, 0, True)}


def test_late_manifests(inputs):
    _, manifests, _, _ = inputs
    got = [tuple(r) for r in pl.late_manifests(manifests).collect()]
    assert got == [(10, "P1", 20, 3 * 3600)]


def test_unresolved_lookups(inputs):
    pages, manifests, artists, albums = inputs
    arts = {r.artist_id: (r.items, r.snapshots) for r in pl.unresolved_artist_lookups(pages, manifests, artists).collect()}
    assert arts == {"a9": (1, 1)}
    albs = {r.album_id: (r.items, r.snapshots) for r in pl.unresolved_album_lookups(pages, manifests, albums).collect()}
    assert albs == {"alb9": (1, 1)}


def test_snapshot_diff_and_churn(inputs):
    h = lv.snapshot_history(*inputs)
    diff = sorted(tuple(r) for r in pl.playlist_snapshot_diff(h).collect())
    assert diff == [("P1", 20, 10, "track:B", "removed"), ("P1", 20, 10, "track:C", "added")]
    churn = {r.playlist_id: tuple(r)[1:] for r in pl.playlist_churn(h, pl.playlist_snapshot_diff(h)).collect()}
    assert churn == {"P1": (2, 2, 1, 1), "P2": (1, 1, 0, 0)}


def test_reach_and_trend(inputs):
    pages, manifests, _, _ = inputs
    h = lv.snapshot_history(*inputs)
    reach = {r.track_uri: (r.playlists, r.listings)
             for r in pl.track_playlist_reach(h, lv.current_snapshots(pages, manifests)).collect()}
    assert reach == {"track:A": (1, 1), "track:C": (1, 1), "track:D": (1, 1)}
    trend = {r.track_uri: tuple(r)[1:] for r in pl.snapshot_popularity_trend(h, pages).collect()}
    assert trend["track:A"] == (2, 50, 50, 50, 50)


def test_live_rows_do_not_depend_on_partitioning(inputs):
    pages, manifests, artists, albums = inputs
    once = sorted(map(repr, lv.ingest_live(pages, manifests, artists, albums).collect()))
    spread = sorted(map(repr, lv.ingest_live(pages.repartition(7), manifests.repartition(3),
                                             artists.repartition(2), albums).collect()))
    assert once == spread


def test_membership_history(spark):
    # Pages made up for the test: A leaves and returns, snapshot 4 is empty, 5 has no manifest.
    hour = datetime.timedelta(hours=1)
    listed = {1: [livedata.A, livedata.B], 2: [livedata.B, livedata.B], 3: [livedata.A, livedata.B], 4: [], 5: [livedata.C], 6: [livedata.A]}
    pages = [(i, i, "P", 0, livedata.T0 + i * hour, [livedata.item(t) for t in tracks]) for i, tracks in listed.items()]
    pages.append((9, 2, "P", 0, livedata.T0 + 9 * hour, pages[1][5]))
    manifests = [(i, "P", 1, 1, livedata.T0) for i in (1, 2, 3, 4, 6, 6)]
    found = pl.membership_history(spark.createDataFrame(pages, livedata.PAGE_SCHEMA), spark.createDataFrame(manifests, livedata.MANIFEST_SCHEMA))
    at = {i: livedata.T0 + i * hour for i in range(10)}
    assert sorted(tuple(r) for r in found.collect() if r.valid_to) == [
        ("P", "track:A", 1, 1, at[1], at[2]), ("P", "track:B", 1, 3, at[1], at[6])]
    assert [tuple(r) for r in found.where("valid_to is null").collect()] == [("P", "track:A", 3, 6, at[3], None)]
