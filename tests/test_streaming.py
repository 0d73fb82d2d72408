"""Streaming jobs: late, repeated and empty snapshots, restarts and replays."""

import datetime
import os

from trackmart.plans import historic as hist
from trackmart.plans import live as lv
from trackmart.plans import marts
from trackmart.schemas import EXPORT_LINE_SCHEMA, MANIFEST_SCHEMA, PAGE_SCHEMA
from trackmart.streaming import hourly_additions_stream, ingest_export_stream, refresh_live_snapshots
from trackmart.streaming.additions import STATE_PARTS, hourly_additions
from trackmart.streaming.exports import stored_records
from tests import livedata
from tests.helpers import rows_of
from tests.test_historic import LINES


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def _manifest_stream(spark, folder):
    return (spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _refresh(spark, folder, checkpoint, inputs, suffix):
    pages, _, artists, albums = inputs
    q = refresh_live_snapshots(
        _manifest_stream(spark, folder), lambda: pages, lambda: artists, lambda: albums,
        checkpoint, table=f"live_{suffix}", published_table=f"live_{suffix}_published",
        derived={f"live_{suffix}_genres": marts.genre_summary})
    q.awaitTermination()


def test_manifest_stream_keeps_newest_snapshot(spark, scratch):
    inputs = livedata.frames(spark)
    pages, manifests, artists, albums = inputs
    folder, checkpoint = f"{scratch}/manifests", f"{scratch}/checkpoint"
    spark.createDataFrame([], MANIFEST_SCHEMA).write.parquet(f"{folder}/m0")
    # newest first, then a late older one, an empty one and a replay, with a restart between
    for i, row in enumerate(livedata.MANIFESTS, start=1):
        _land(spark, [row], MANIFEST_SCHEMA, folder, f"m{i}")
        _refresh(spark, folder, checkpoint, inputs, "s")
        published = {r.playlist_id: r.snapshot_id for r in spark.table("live_s_published").collect()}
        assert published.get("P1") == 20
    expected = rows_of(lv.ingest_live(pages, manifests, artists, albums))
    assert rows_of(spark.table("live_s")) == expected
    assert rows_of(spark.table("live_s_genres")) == rows_of(marts.genre_summary(spark.table("live_s")))
    # a replay of every manifest changes nothing
    _land(spark, livedata.MANIFESTS, MANIFEST_SCHEMA, folder, "replay")
    _refresh(spark, folder, checkpoint, inputs, "s")
    assert rows_of(spark.table("live_s")) == expected


def test_a_snapshot_belongs_to_the_playlist_of_its_pages(spark, scratch):
    pages, manifests, artists, albums = livedata.frames(spark)
    wrong = [(m[0], "P2" if m[1] == "P1" else "P1", *m[2:]) for m in livedata.MANIFESTS]
    _land(spark, wrong, MANIFEST_SCHEMA, f"{scratch}/manifests", "m")
    _refresh(spark, f"{scratch}/manifests", f"{scratch}/checkpoint", (pages, manifests, artists, albums), "w")
    assert rows_of(spark.table("live_w")) == rows_of(lv.ingest_live(pages, manifests, artists, albums))


def test_export_stream_matches_batch(spark, scratch):
    rows = [(i, f, n, v) for i, (f, n, v) in enumerate(LINES)]
    folder = f"{scratch}/lines"
    files = sorted({r[1] for r in rows})
    for f in files:
        _land(spark, [r for r in rows if r[1] == f], EXPORT_LINE_SCHEMA, folder, f)
    # the first file arrives twice
    _land(spark, [r for r in rows if r[1] == files[0]], EXPORT_LINE_SCHEMA, folder, "again")
    stream = (spark.readStream.schema(EXPORT_LINE_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(folder))
    q = ingest_export_stream(stream, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt",
                             table="historic_stream_test")
    q.awaitTermination()
    batch = hist.ingest_historic(spark.createDataFrame(rows, EXPORT_LINE_SCHEMA))
    stored = stored_records(spark, f"{scratch}/table")
    assert rows_of(stored) == rows_of(batch)
    assert stored.count() == batch.count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3
    # restarting on the same checkpoint does no more work
    q = ingest_export_stream(stream, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt",
                             table="historic_stream_test")
    q.awaitTermination()
    assert stored_records(spark, f"{scratch}/table").count() == batch.count()
    assert spark.table("historic_stream_test").count() == batch.count()


def test_hourly_additions_count_each_item_once(spark, scratch):
    pages = livedata.PAGES
    folder = f"{scratch}/pages"
    for p in pages:
        _land(spark, [p], PAGE_SCHEMA, folder, f"p{p[0]}")
    # page 3 lands again, late
    _land(spark, [pages[2]], PAGE_SCHEMA, folder, "late")
    stream = (spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", 2)
              .option("recursiveFileLookup", "true").parquet(folder))
    hourly_additions_stream(stream, f"{scratch}/ckpt", "hourly_test").awaitTermination()
    expected = rows_of(hourly_additions(spark.createDataFrame(pages, PAGE_SCHEMA)))
    assert rows_of(spark.table("hourly_test")) == expected
    got = {r.window_start: r.additions for r in spark.table("hourly_test").collect()}
    # P1 adds A, B, C and D at 10:00 (pages count whether or not their snapshot is complete),
    # P2 adds D at 11:30 and P1 re-adds A a day later
    assert got == {datetime.datetime(2024, 1, 1, 10): 4, datetime.datetime(2024, 1, 1, 11): 1,
                   datetime.datetime(2024, 1, 2, 10): 1}


def test_hourly_additions_keep_their_state_in_few_parts(spark, scratch):
    _land(spark, livedata.PAGES, PAGE_SCHEMA, f"{scratch}/pages", "all")
    stream = spark.readStream.schema(PAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/pages")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        hourly_additions_stream(stream, f"{scratch}/ckpt", "hourly_parts").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in os.listdir(f"{scratch}/ckpt/state/0") if p.isdigit()]) == STATE_PARTS
