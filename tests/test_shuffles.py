"""How large plans read and shuffle: short keys travel to the data, and what is read often is stored once."""

import re

import pytest

from trackmart import jobs
from trackmart.plans import live as lv
from trackmart.plans import mart_updates as mu
from trackmart.plans import sketches as sk
from trackmart.schemas import EXPORT_LINE_SCHEMA
from trackmart.sources.files import read_numbered_lines
from trackmart.streaming import hourly, snapshots
from tests import livedata
from tests.test_historic import LINES
from tests.test_plans import _plan


@pytest.fixture
def large(spark):
    """No table counts as small, as with large inputs."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def data(spark, scratch):
    lines = spark.createDataFrame([(i, *line) for i, line in enumerate(LINES)], EXPORT_LINE_SCHEMA)
    names = ("playlist_pages", "snapshot_manifests", "artist_profiles", "album_details", "export_lines")
    for name, df in zip(names, (*livedata.frames(spark), lines)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_current_pages_are_picked_without_a_shuffle(spark, large):
    assert re.search(r"BroadcastHashJoin \[playlist_id.*LeftSemi", _plan(lv.ingest_live(*livedata.frames(spark))))


def test_items_are_shuffled_once_for_both_lookups(spark, large):
    flat = lv.flatten_items(lv.complete_items(*livedata.frames(spark)[:2]))
    joins = re.findall(r"(\w+Join) \[.*LeftOuter", _plan(lv.enrich(flat, *livedata.frames(spark)[2:])))
    plan = _plan(lv.enrich(flat, *livedata.frames(spark)[2:]))
    assert joins and not re.search(r"Exchange hashpartitioning\(artist_ids#\d+, \d+\)", plan)


def test_reach_reads_only_the_items_of_current_snapshots(spark, data, large):
    assert re.search(r"BroadcastHashJoin \[playlist_id.*LeftSemi", _plan(jobs.track_playlist_reach(spark, data)))


def test_curators_are_counted_without_whole_rows(spark):
    assert "copyrights" not in _plan(sk.approx_distinct_curators(lv.snapshot_history(*livedata.frames(spark))))


@pytest.mark.parametrize("job", [jobs.playlist_churn, jobs.playlist_snapshot_diff], ids=lambda job: job.__name__)
def test_snapshots_are_compared_from_stored_tracks(spark, data, job):
    assert "playlist_pages" not in _plan(job(spark, data))


@pytest.mark.parametrize("job", [jobs.artist_collab_kcore, jobs.artist_collab_pagerank], ids=lambda job: job.__name__)
def test_collaborations_are_found_without_whole_rows(spark, data, monkeypatch, job):
    seen, found = [], jobs.marts.artist_collaborations
    monkeypatch.setattr(jobs.marts, "artist_collaborations", lambda tracks: seen.append(_plan(tracks)) or found(tracks))
    job(spark, data)
    assert "keys=[track_uri" in seen[0] and not re.search(r"keys=\[[^\]]*popularity", seen[0])


def test_hops_read_the_feeds_once(spark, data, monkeypatch):
    seen, found = [], jobs.marts.artist_collaborations
    monkeypatch.setattr(jobs.marts, "artist_collaborations", lambda tracks: seen.append(_plan(tracks)) or found(tracks))
    jobs.artist_collab_hops(spark, data)
    assert "playlist_pages" not in seen[0] and "export_lines" not in seen[0]


def test_heavy_hitters_read_the_items_once(spark):
    items = spark.createDataFrame([("a",), ("a",), ("b",)], "item string")
    assert "MapInPandas" not in _plan(sk.heavy_hitters(items, "item", 0.5))


def test_genre_votes_come_from_stored_counts(spark, data):
    assert "playlist_pages" not in _plan(jobs.genre_inference(spark, data))


def test_numbering_lines_does_not_shuffle_them(spark, scratch, large):
    spark.createDataFrame([("a,b",), ("1,2",)], "value string").write.text(f"{scratch}/files")
    assert "SortMergeJoin" not in _plan(read_numbered_lines(spark, f"{scratch}/files"))


def test_marts_are_stored_without_sorting_them(spark, data, monkeypatch):
    seen, store = {}, jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df, table: seen.setdefault(table, _plan(df)) and (
        df if table in jobs.marts.MART_MODELS else store(df, table)))
    jobs.build_marts(spark, data)
    assert jobs.marts.MART_MODELS.keys() <= seen.keys()
    assert not [name for name, plan in seen.items() if "rangepartitioning" in plan]


def test_ranks_are_computed_on_numbered_artists(spark, monkeypatch):
    seen, keep = {}, jobs.gr._checkpoint
    monkeypatch.setattr(jobs.gr, "_checkpoint", lambda df: seen.update(df.dtypes) or keep(df))
    edges = spark.createDataFrame([("a", "b", 1)], "artist_a string, artist_b string, collaboration_count long")
    assert {tuple(r) for r in jobs.gr.pagerank(edges).collect()} == {("a", 0.5), ("b", 0.5)}
    assert seen["src"] == seen["dst"] == "bigint"


def item_fields(spark, data, monkeypatch, job, module, step):
    """The fields of the items in which a stream job looks for new snapshots."""
    seen, find = set(), getattr(module, step)
    monkeypatch.setattr(module, step, lambda new, pages, old: seen.add(pages.schema["items"].dataType.simpleString()) or find(new, pages, old))
    job(spark, data)
    return seen


def test_hourly_runs_find_new_snapshots_without_whole_items(spark, data, monkeypatch):
    assert item_fields(spark, data, monkeypatch, jobs.hourly_live_refresh, hourly, "publications") == {"array<struct<track:struct<uri:string>>>"}


@pytest.mark.parametrize("job", [jobs.stream_live_snapshots, jobs.stream_live_genre_summary], ids=lambda job: job.__name__)
def test_streams_find_new_snapshots_without_whole_items(spark, data, monkeypatch, job):
    assert item_fields(spark, data, monkeypatch, job, snapshots, "published_map") == {"array<struct<track:struct<uri:string>>>"}


def test_equal_rows_of_many_runs_are_brought_together_once(spark, large):
    history = lv.snapshot_history(*livedata.frames(spark))
    rows = spark.createDataFrame(history.collect(), history.schema)
    news = rows.selectExpr("playlist_id", "snapshot_id", "snapshot_id run").distinct()
    changes = mu.live_changes(news, rows, rows.drop("snapshot_id"))
    assert len(re.findall(r"Exchange hashpartitioning\(track_uri", _plan(changes))) == 1
