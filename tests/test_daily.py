"""The daily refresh: its log and every mart against full rebuilds, over restarts and replays."""

import datetime
import random

from trackmart import jobs
from trackmart.plans import live as lv
from trackmart.plans import marts
from trackmart.plans import sql as reference_sql
from trackmart.schemas import ALBUM_SCHEMA, ARTIST_SCHEMA, MANIFEST_SCHEMA, PAGE_SCHEMA, TRACK_SCHEMA
from trackmart.streaming import DailyMartRefresh
from tests import livedata
from tests.helpers import bag, rows_of
from tests.test_reference_sql import _duck

DAY = datetime.timedelta(days=1)


def inputs(spark, seed=5):
    """Random playlists made up for the test: few tracks, so that playlists share them, with nulls and odd names."""
    rnd = random.Random(seed)
    tracks = []
    for i in range(12):
        t = list(livedata.track(f"t{i}", rnd.choice(["One", "Two", None, f"N{i}"]), rnd.sample(["a1", "a2", "a3", "a4"], rnd.randint(0, 3)),
                                rnd.choice(["alb1", "alb3", "none"]), rnd.choice(["2020", "2021-02", "bad"]), rnd.choice([None, 10, 55, 90])))
        tracks.append(tuple([None] + t[1:]) if i == 0 else tuple(t))
    pages = [(s, s, f"P{s % 3}", 0, livedata.T0, [livedata.item(t) for t in rnd.sample(tracks, rnd.randint(0, 5))]) for s in range(1, 13)]
    manifests = [(s, "any", 1, 1, livedata.T0 + (s // 2 + rnd.random()) * DAY) for s in [1, 2, 3, 5, 4, 6, 8, 7, 9, 12, 10, 11, 3]]
    artists = [("a1", "A1", ["rock", "pop"], 1, 1), ("a2", "A2", ["rock"], 1, 1), ("a3", "A3", ["jazz"], 1, 1)]
    historic = spark.createDataFrame([], TRACK_SCHEMA).unionByName(lv.ingest_live(
        spark.createDataFrame([(99, 99, "H", 0, livedata.T0, [livedata.item(t) for t in tracks[:4]])], PAGE_SCHEMA),
        spark.createDataFrame([(99, "H", 1, 1, livedata.T0)], MANIFEST_SCHEMA),
        spark.createDataFrame(artists, ARTIST_SCHEMA), spark.createDataFrame(livedata.ALBUMS, ALBUM_SCHEMA)))
    historic = spark.createDataFrame(historic.collect(), TRACK_SCHEMA)
    return (sorted(manifests, key=lambda m: m[4]), historic, spark.createDataFrame(pages, PAGE_SCHEMA),
            spark.createDataFrame(artists, ARTIST_SCHEMA), spark.createDataFrame(livedata.ALBUMS, ALBUM_SCHEMA))


def rebuilt(spark, manifests, historic, *lookups):
    live = lv.ingest_live(lookups[0], spark.createDataFrame(manifests, MANIFEST_SCHEMA), *lookups[1:])
    live = spark.createDataFrame(live.collect(), live.schema)
    return {"live": live, "historic": historic, "tracks": marts.combine_tracks(historic, live)}


def expected_log(spark, manifests, historic, *lookups):
    """Genre summaries of full rebuilds at each midnight, compared with those of the day before."""
    def summary(rows):
        return {r.genre: (r.total_tracks, r.avg_popularity) for r in marts.genre_summary(rows).collect()}

    before, log, night = summary(historic), [], livedata.T0 + DAY
    while night <= manifests[-1][4] + DAY:
        after = summary(rebuilt(spark, [m for m in manifests if m[4] < night], historic, *lookups)["tracks"])
        log += [(night, g, *after.get(g, (0, None)), before.get(g, (0, None))[0])
                for g in {*before, *after} if before.get(g) != after.get(g)]
        before, night = after, night + DAY
    return bag(log)


def test_log_and_marts_equal_full_rebuilds(spark, scratch):
    manifests, historic, *lookups = inputs(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS daily_test")

    def refresh():  # a new one for each step, as after a restart
        return DailyMartRefresh(spark, scratch, lambda: historic, *(lambda x=x: x for x in lookups), database="daily_test")

    for i in (0, 1, 1):  # one batch comes twice
        refresh().step(f"batch {i}", spark.createDataFrame(manifests[7 * i:7 * i + 7], MANIFEST_SCHEMA))
    refresh().finish()
    assert rows_of(refresh().log()) == expected_log(spark, manifests, historic, *lookups)
    feeds = rebuilt(spark, manifests, historic, *lookups)
    assert rows_of(spark.table("daily_test.combine_tracks")) == rows_of(feeds["tracks"])
    for name, (feed, model) in marts.MART_MODELS.items():
        assert rows_of(spark.table(f"daily_test.{name}")) == rows_of(model(feeds[feed])), name


def test_query_leaves_the_marts_of_a_full_build(spark, data_root):
    for database in ("daily_query", "full_build"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    log = jobs.daily_mart_refresh(spark, f"{data_root}/odd", "daily_query")
    expected = _duck(f"{data_root}/odd").execute(reference_sql.statement("daily_mart_refresh")).fetchall()
    assert rows_of(log) == bag(expected)
    jobs.build_marts(spark, f"{data_root}/odd", "full_build")
    for name in ("tracks", "combine_tracks", *marts.MART_MODELS):
        assert rows_of(spark.table(f"daily_query.{name}")) == rows_of(spark.table(f"full_build.{name}")), name
